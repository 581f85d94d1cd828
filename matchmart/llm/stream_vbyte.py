"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, as 2-bit codes packed four to a control byte with the
first value in the lowest bits. A lookup table maps each control byte to a mask of the stored bytes
among its values' 16 little-endian bytes, so neither encoding nor decoding branches per value.
"""

import numpy as np

from matchmart.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

_SHIFTS = (0, 2, 4, 6)
_LAST_BYTES = np.arange(256)[:, None] >> np.array(_SHIFTS) & 3
_BYTE_MASKS = (np.arange(4) <= _LAST_BYTES[:, :, None]).reshape(256, 16)
_DATA_LENGTHS = _BYTE_MASKS.sum(axis=1)


def control_lengths(n_values: np.ndarray) -> np.ndarray:
    """Return the number of control bytes needed for rows of ``n_values`` values."""
    return (n_values + 3) // 4


def encode(rows: Ragged) -> tuple[Ragged, Ragged]:
    """Encode each row as control and data bytes, zero-padding it to a multiple of four values."""
    padded = rows.padded(0, -rows.lengths % 4)
    values = padded.values.astype("<u4", copy=False)
    length_codes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(length_codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    data = values.view(np.uint8).compress(_BYTE_MASKS.take(control, axis=0).ravel())
    offsets = padded.offsets // 4
    return Ragged(control, offsets), Ragged(
        data, lengths_to_offsets(_DATA_LENGTHS[control])[offsets]
    )


def decode(control: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Decode rows of the given ``lengths`` from their concatenated control and data bytes."""
    unpacked = np.zeros(16 * len(control), np.uint8)
    unpacked[np.flatnonzero(_BYTE_MASKS.take(control, axis=0))] = data
    starts = 4 * lengths_to_offsets(control_lengths(lengths))[:-1]
    return Ragged(
        unpacked.view("<u4")[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths),
    )
