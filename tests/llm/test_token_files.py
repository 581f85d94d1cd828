"""Test that token files round-trip the exact IDs produced by tokenizing each full text."""

import os
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from matchmart.llm.token_files import (
    decode_shard,
    read_token_files,
    token_digests,
    write_token_files,
)
from matchmart.llm.tokenizing import BatchTokenizer
from tests.comparing import collect_rows, sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, create_docs_df


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_tokenizer_matches_full_text_tokenization(name):
    rng = random.Random(11)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    words = "the The 's ' 12 . é © あ \U0001f41d \0 <|endoftext|>".split()
    fragments = whitespace + [" "] * 30 + words * 2
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    texts += [generate_text(rng, 100_000) for _ in range(2)]
    tokenizer = BatchTokenizer(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    for batches in ([[""], texts[:99], [""], texts[99:]], [[""]], [[" "]]):
        actual = [
            row.tolist()
            for ids in tokenizer.encode([*map(pa.array, batches)])
            for row in ids
        ]
        assert actual == reference_token_ids(tokenizer_path(name), sum(batches, []))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("end_id", [2, 70_000])
def test_round_trip_through_many_shards(spark, tmp_path, end_id):
    rng = random.Random(12)
    output_dir = tmp_path / "token files"
    texts = [
        generate_text(rng, rng.randrange(200)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    rows = sorted(
        [*zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts), *[(7, "a")] * 3]
    )
    docs = create_docs_df(spark, rng.sample(rows, len(rows)) + [(None, "left out")])
    manifest = write_token_files(
        docs, str(output_dir), tokenizer_path(), end_id, shard_bytes=4000
    )

    ids = [
        [*row, end_id]
        for row in reference_token_ids(tokenizer_path(), [t or "" for _, t in rows])
    ]
    offsets = list(accumulate(map(len, ids), initial=0))
    stored_rows = sorted_rows(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "n_tokens", "ids"
    )
    assert stored_rows == list(
        zip(offsets, (doc_id for doc_id, _ in rows), map(len, ids), ids)
    )
    digests = sorted_rows(token_digests(spark, str(output_dir)), "start", "ids_crc32")
    assert digests == [
        (offset, zlib.crc32(np.array(row, "<u4"))) for offset, row in zip(offsets, ids)
    ]

    shards = [path.read_bytes() for path in sorted(output_dir.glob("*.svb"))]
    assert len(shards) == manifest.count() > 16
    assert [
        r.tolist() for shard in shards for _, part in decode_shard(shard) for r in part
    ] == ids
    counts = Counter(token for row in ids for token in row)
    tokens_by_frequency = sorted(counts, key=lambda token: (-counts[token], token))
    assert (
        np.frombuffer(shards[0], "<u4", len(tokens_by_frequency), 12).tolist()
        == tokens_by_frequency
    )
    with pytest.raises(ValueError, match="as long as"):
        list(decode_shard(shards[0][:-1]))


def test_empty_input_writes_empty_manifest_and_existing_directory_raises(
    spark, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    assert (
        collect_rows(
            write_token_files(documents(spark, []), output_dir, tokenizer_path(), 2)
        )
        == []
    )
    assert collect_rows(read_token_files(spark, output_dir)) == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["a"]), output_dir, tokenizer_path(), 2)
