"""Batch tokenization using a Hugging Face ``tokenizers`` JSON definition."""

import json
import os
import string
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from matchmart.llm.ragged import Ragged, bounded_slices, lengths_to_offsets

_SPACE = ord(" ")
_DELIMITERS = " \n" + string.punctuation
_IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])
# UTF-8 lead bytes of Unicode whitespace: C2 for two-byte sequences, E1 to E3 for three-byte ones.
_TWO_BYTE_LEAD, _THREE_BYTE_LEAD = 0xC2, 0xE1
_BYTES_PER_CALL = 1 << 16


class BatchTokenizer:
    """A tokenizer that produces the same ids as ``tokenizers``, without adding special tokens.

    Byte-level BPE never merges across word boundaries. For such tokenizers, each distinct word is
    encoded only once per call, which is several times faster.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_word_boundaries(json.loads(definition))
        added_chars = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._stops = bytes(
            chr(byte) in _DELIMITERS and chr(byte) not in added_chars
            for byte in range(256)
        )
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, batches: Sequence[pa.Array]) -> Iterator[Ragged]:
        """Yield the token ids for each batch of texts. Batches must not contain nulls."""
        if not self._by_word:
            yield from (self._whole(texts.to_pylist()) for texts in batches)
            return
        words, text_offsets = zip(*map(self._cut_at_word_ends, batches))
        encoded = pa.chunked_array(words).dictionary_encode()
        ids_by_word = self._words(encoded[:1].combine_chunks().dictionary)
        for offsets, start in zip(text_offsets, lengths_to_offsets([*map(len, words)])):
            ids = ids_by_word.take(
                encoded.slice(start, offsets[-1]).combine_chunks().indices.to_numpy()
            )
            yield Ragged(ids.values, ids.offsets[offsets])

    def _whole(self, texts: Sequence[str]) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return Ragged(
            ids, lengths_to_offsets([len(encoding) for encoding in encodings])
        )

    def _words(self, words: pa.Array) -> Ragged:
        """Return each word's token ids, encoding adjacent words as one string where safe."""
        utf8 = Ragged.of_bytes(words)
        starts = utf8.offsets[:-1]
        needs_split = ~self._is_word_end(utf8.values, starts)
        ids = [np.zeros(0, np.uint32)]
        for rows in bounded_slices(utf8.offsets, _BYTES_PER_CALL):
            bounds = np.union1d(
                starts[rows][needs_split[rows]], utf8.offsets[[rows.start, rows.stop]]
            )
            segments = [
                utf8.values[a:b].tobytes().decode() for a, b in zip(bounds, bounds[1:])
            ]
            ids.append(self._whole(segments).values)
        ids = np.concatenate(ids)
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), utf8.offsets),
        )

    def _cut_at_word_ends(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words, including leading spaces, and each text's offset into the word array."""
        utf8 = Ragged.of_bytes(texts)
        delimiter_idx = np.flatnonzero(
            np.frombuffer(utf8.values.tobytes().translate(self._stops), bool)
        )
        is_boundary = np.zeros(len(utf8.values) + 1, bool)
        is_boundary[delimiter_idx] = self._is_word_end(utf8.values, delimiter_idx)
        is_boundary[utf8.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return Ragged(utf8.values, bounds).to_bytes(), np.searchsorted(
            bounds, utf8.offsets
        )

    def _is_word_end(self, utf8: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Flag positions where punctuation follows a letter or whitespace follows known non-whitespace."""
        current, prev, prev2, prev3 = (
            utf8.take(positions - n, mode="clip") for n in range(4)
        )
        maybe_unicode_space = (prev2 == _TWO_BYTE_LEAD) | (
            prev3 >> 2 == _THREE_BYTE_LEAD >> 2
        )
        is_first_space = (current <= _SPACE) & (prev > _SPACE) & ~maybe_unicode_space
        return np.frombuffer(self._stops, bool).take(current) & (
            is_first_space | _IS_LETTER.take(prev)
        )


def _splits_at_word_boundaries(definition: dict) -> bool:
    """Return whether the tokenizer preserves every byte and uses standard byte-level pre-tokenization."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or not token["content"].isascii()
            for token in definition.get("added_tokens", [])
        )
    )
