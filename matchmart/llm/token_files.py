"""Read and write token ids as compact binary shards that a trainer can load with only NumPy.

Ids are remapped to their corpus-wide frequency ranks so that most fit in one byte, and the ranks
are encoded with Stream VByte. The output directory holds the shards and ``manifest.parquet``, which
is written last and lists each ``shard`` with its global token offset. Shard layout (little-endian):

    header    b"SVB1", uint32 rank count, uint32 document count
    ranks     uint32 each: the token id of rank 0, 1, ...
    index     per document: int64 doc_id, uint32 token count, uint32 data byte count
    control   per document: one byte per four ids
    data      per document: its ranks, in one to four bytes each
"""

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.llm import stream_vbyte
from matchmart.llm.documents import select_texts, use_small_batches
from matchmart.llm.ragged import (
    Ragged,
    bounded_batches,
    bounded_slices,
    group_batches,
    lengths_to_offsets,
)
from matchmart.llm.tokenizing import BatchTokenizer
from matchmart.operators.aggregates import sum_by
from matchmart.sources.files import StoragePath
from matchmart.sources.scratch import materialize
from matchmart.sources.tables import FileLayout, TableFolder

_MAGIC_BYTES = b"SVB1"
_HEADER_FORMAT = "<4sII"
_INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("n_bytes", "<u4")])
# Each distinct word is tokenized once per batch of this size.
_TOKENIZE_BATCH_BYTES = 1 << 25
_DECODE_BATCH_SIZE = 1 << 18


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 1 << 26,
) -> DataFrame:
    """Write each full text's token ids plus ``end_id`` in ``doc_id`` order and return the manifest.

    ``tokenizer_path`` is a local ``tokenizers`` JSON file. ``output_dir`` must not exist and must be
    accessible to both Spark and PyArrow. Null or empty text produces only ``end_id``. Duplicate
    rows are preserved, and rows with the same id are ordered deterministically. Rows with a null
    id can't be ordered and are dropped. Empty input produces an empty manifest.

    Texts are tokenized once, and only encoded ids are shuffled. Shards roll over at a document
    boundary shortly after ``shard_bytes``. Task retries are idempotent, and each shard is written
    to a temporary file and renamed once complete.
    """
    spark = docs.sparkSession
    location = StoragePath(spark, output_dir)
    if location.exists():
        raise FileExistsError(f"{output_dir} already exists.")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    use_small_batches(spark)
    texts = (
        select_texts(docs)
        .where("doc_id IS NOT NULL")
        .withColumn("text", F.make_valid_utf8("text"))
    )
    tokenize = partial(_tokenize, definition=definition, end_id=end_id)
    tokenized = materialize(
        texts.mapInArrow(tokenize, "doc_id long, id_bytes long, ids binary"),
        FileLayout(codec="zstd"),
    )
    ids_by_rank = _rank_ids_by_frequency(tokenized)
    encoded = tokenized.mapInArrow(
        partial(_encode, ids_by_rank=ids_by_rank),
        "doc_id long, n_tokens long, control binary, data binary",
    )
    write_partition = partial(
        _write_shards, uri=location.uri(), ids_by_rank=ids_by_rank, size=shard_bytes
    )
    sorted_docs = encoded.repartitionByRange("doc_id").sortWithinPartitions(
        *encoded.columns
    )
    shards = sorted_docs.mapInArrow(
        write_partition, "shard string, n_docs long, n_tokens long"
    )

    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    tables = TableFolder(spark, output_dir)
    tables.write("manifest", shards.withColumn("start", start))
    return tables["manifest"]


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start``, ``n_tokens``, ``ids`` and ``shard``.

    ``start`` is the document's global token offset. ``ids`` is an array, or a binary column of
    little-endian uint32 values if ``packed`` is true.
    """
    uri = StoragePath(spark, input_dir).uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _open_folder(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['shard']}") as file:
                content = file.read()
            start = entry["start"]
            for doc_ids, ids in decode_shard(content):
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": start + ids.offsets[:-1],
                        "n_tokens": ids.lengths,
                        "ids": ids.to_bytes() if packed else ids.to_lists(),
                        "shard": pa.repeat(entry["shard"], len(ids)),
                    }
                )
                start += len(ids.values)

    manifest = TableFolder(spark, input_dir)["manifest"]
    ids_type = "binary" if packed else "array<int>"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_shards,
        f"doc_id long, start long, n_tokens long, ids {ids_type}, shard string",
    )


def token_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Like :func:`read_token_files`, but replace each document's packed ids with a CRC-32 checksum."""
    return read_token_files(spark, input_dir, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "shard"
    )


def decode_shard(content: bytes) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Decode a shard, yielding ``doc_id`` values and token ids in batches of documents."""
    magic, n_ranks, n_docs = struct.unpack_from(_HEADER_FORMAT, content)
    if magic != _MAGIC_BYTES:
        raise ValueError("This is not a token shard.")
    sections = np.frombuffer(content, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    ids_by_rank = np.frombuffer(sections, "<u4", n_ranks)
    index = np.frombuffer(sections, _INDEX_DTYPE, n_docs, ids_by_rank.nbytes)
    body = sections[ids_by_rank.nbytes + index.nbytes :]
    lengths = index["n_tokens"].astype(np.int64)
    control_offsets = lengths_to_offsets(stream_vbyte.control_lengths(lengths))
    data_offsets = control_offsets[-1] + lengths_to_offsets(index["n_bytes"])
    if data_offsets[-1] != len(body):
        raise ValueError("The token shard is not as long as its index says.")
    for rows in bounded_slices(lengths_to_offsets(lengths), _DECODE_BATCH_SIZE):
        control, data = (
            body[pos[rows.start] : pos[rows.stop]]
            for pos in (control_offsets, data_offsets)
        )
        ranks = stream_vbyte.decode(control, data, lengths[rows])
        yield index["doc_id"][rows].copy(), ranks.holding(
            ids_by_rank.take(ranks.values)
        )


def _tokenize(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = BatchTokenizer(definition)
    id_dtype = np.min_scalar_type(max(tokenizer.n_ids - 1, end_id))
    for group in group_batches(bounded_batches(batches, "text"), _TOKENIZE_BATCH_BYTES):
        for batch, ids in zip(
            group, tokenizer.encode([batch["text"] for batch in group])
        ):
            ids_with_eos = ids.holding(ids.values.astype(id_dtype)).padded(end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "id_bytes": pa.repeat(id_dtype.itemsize, len(batch)),
                    "ids": ids_with_eos.to_bytes(),
                }
            )


def _unpack_ids(tokenized: pa.RecordBatch) -> Ragged:
    return Ragged.of_bytes(tokenized["ids"], f"u{tokenized['id_bytes'][0]}")


def _rank_ids_by_frequency(tokenized: DataFrame) -> np.ndarray:
    """Return the distinct token ids by descending frequency, breaking ties by id.

    The result is collected to the driver and is bounded by the vocabulary size.
    """

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "ids", 1 << 22):
            counts = np.bincount(_unpack_ids(batch).values)
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

    counts = tokenized.drop("doc_id").mapInArrow(count_ids, "id long, n long")
    totals = sum_by(counts, ["id"], "n").toArrow()
    ranking = totals.sort_by([("n", "descending"), ("id", "ascending")])
    return ranking["id"].to_numpy().astype("<u4")


def _encode(
    batches: Iterator[pa.RecordBatch], ids_by_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    ranks_by_id = np.zeros(int(ids_by_rank.max(initial=0)) + 1, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    for batch in bounded_batches(batches, "ids"):
        ids = _unpack_ids(batch)
        control, data = stream_vbyte.encode(ids.holding(ranks_by_id.take(ids.values)))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": ids.lengths,
                "control": control.to_bytes(),
                "data": data.to_bytes(),
            }
        )


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a:// scheme for S3, whereas PyArrow expects s3://.
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_shards(
    batches: Iterator[pa.RecordBatch], uri: str, ids_by_rank: np.ndarray, size: int
) -> Iterator[pa.RecordBatch]:
    fs, path = _open_folder(uri)
    for shard_idx, group in enumerate(
        group_batches(bounded_batches(batches, "data", size // 16), size)
    ):
        table = pa.Table.from_batches(group)
        control, data = (
            [*map(Ragged.of_bytes, table[column].chunks)]
            for column in ("control", "data")
        )
        index = np.zeros(len(table), _INDEX_DTYPE)
        index["doc_id"], index["n_tokens"] = (
            table["doc_id"].to_numpy(),
            table["n_tokens"].to_numpy(),
        )
        index["n_bytes"] = np.concatenate([chunk.lengths for chunk in data])

        name = f"tokens-{TaskContext.get().partitionId():08}-{shard_idx:06}.svb"
        temp_path = f"{path}/_{name}.{uuid.uuid4().hex}"
        fs.create_dir(path)
        with fs.open_output_stream(temp_path) as file:
            file.write(
                struct.pack(_HEADER_FORMAT, _MAGIC_BYTES, len(ids_by_rank), len(index))
            )
            for section in (
                ids_by_rank,
                index,
                *(chunk.values for chunk in control + data),
            ):
                file.write(section.tobytes())
        fs.move(temp_path, f"{path}/{name}")
        n_tokens = int(index["n_tokens"].sum())
        yield pa.record_batch(
            {"shard": [name], "n_docs": [len(index)], "n_tokens": [n_tokens]}
        )
