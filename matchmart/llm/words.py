"""Vectorized tokenization and shingling into 64-bit hashes, without a Python object per word.

Two different words or shingles collide with a probability of about one in 10^19, and the
operators treat equal hashes as equal text.
"""

import string
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matchmart.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Spark regex matching one word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD = 64
# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
# Strip invisible format characters, treat non-ASCII punctuation, symbols and spaces as separators,
# and tokenize Han and kana per character, since those scripts are written without spaces.
_NORMALIZATION_RULES = (
    (r"\p{Cf}", ""),
    (r"[^\x00-\x7F\pL\pM\pN]", " "),
    (r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "),
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def folded(texts: pa.Array) -> pa.Array:
    """Normalize the Unicode form (NFKC), case and separators of non-null texts."""
    decoded = (
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    texts = pa.array(
        [unicodedata.normalize("NFKC", text).casefold() for text in decoded], "string"
    )
    for pattern, replacement in _NORMALIZATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return texts


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as spans into ``raw`` and ``lowered`` UTF-8 buffers."""

    raw: np.ndarray
    lowered: bytes
    starts: Ragged
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str = string.whitespace) -> "Words":
        """Tokenize non-null texts on ASCII ``separators``. Only A to Z are lowercased."""
        padded = Ragged.of_bytes(texts).padded(_SPACE)
        translation_table = bytes.maketrans(
            (string.ascii_uppercase + separators).encode(),
            (string.ascii_lowercase + " " * len(separators)).encode(),
        )
        # Pad the buffer so an eight-byte read from the start of any word stays in bounds.
        lowered = padded.values.tobytes().translate(translation_table) + b" " * 8
        in_word = np.frombuffer(lowered, np.uint8) != _SPACE
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        starts_by_text = Ragged(starts, np.searchsorted(starts, padded.offsets))
        return cls(padded.values, lowered, starts_by_text, boundaries[1::2] - starts)

    def hashes(self) -> Ragged:
        """Hash each text's lowercased words in order, vectorized over eight-byte chunks."""
        starts, lengths = self.starts.values, self.lengths
        hashes = mix64(self._read(starts, lengths)) + lengths.view(np.uint64) * _STEP
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining = lengths[pending] - offset
            chunks = self._read(starts[pending] + offset, remaining)
            hashes[pending] = mix64(hashes[pending]) ^ chunks
            pending = pending[remaining > 8]
        for index in pending:
            start = starts[index]
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.lowered[start : start + lengths[index]]
            )
        return self.starts.holding(mix64(hashes))

    def endings(self, n_bytes: int) -> Ragged:
        """Hash the last ``n_bytes`` bytes of each word. Supports suffixes of up to eight bytes."""
        suffix_len = np.minimum(self.lengths, n_bytes)
        return self.starts.holding(
            mix64(
                self._read(self.starts.values + self.lengths - suffix_len, suffix_len)
            )
        )

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.lowered) - 7, "<u8", self.lowered, strides=1)
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each text's ``width``-word shingles in order. A shorter, non-empty text yields one."""
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    padded = words.padded(0, width)
    hashes = np.zeros(max(len(padded.values) - width, 0), np.uint64)
    # Accumulate in reverse so zero padding has no effect: the same words hash equally at any width.
    for shift in reversed(range(width)):
        hashes *= _STEP
        hashes += padded.values[shift : shift + len(hashes)]
    return Ragged(
        mix64(hashes[concat_ranges(padded.offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def to_sorted_sets(rows: Ragged) -> Ragged:
    """Deduplicate the values of each row and return them in ascending order."""
    rows = rows.holding(rows.values.copy())
    for row in rows:
        row.sort()
    is_first = np.ones(len(rows.values) + 1, bool)
    is_first[1:-1] = rows.values[1:] != rows.values[:-1]
    is_first[rows.offsets] = True
    return rows.where(is_first[:-1])
