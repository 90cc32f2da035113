"""Array forms of texts and their words, for the vectorised steps that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this size, which bounds memory and suits the CPU's cache.
SLICE_BYTES = 1 << 19
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SPACE_BYTE = ord(" ")

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_NON_ALNUM_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE_BYTE for b in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_two_byte_casefold_table() -> np.ndarray:
    """For each code point of two UTF-8 bytes: its lower case, or blanks if it is no letter."""
    table = np.full((0x800, 2), SPACE_BYTE, np.uint8)
    for letter in filter(str.isalnum, map(chr, range(0x80, 0x800))):
        lower = letter.lower().encode()
        table[ord(letter)] = list(lower if len(lower) == 2 else letter.encode())
    return table


_TWO_BYTE_CASEFOLD_TABLE = _build_two_byte_casefold_table()


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values, in which every bit affects every other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element of pieces laid end to end, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, laid end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def sliding_uint64_view(data: bytes | np.ndarray, order: str = "<") -> np.ndarray:
    """The number formed by the eight bytes from every position, without copying them."""
    return np.ndarray(len(data) - 7, f"{order}u8", data, strides=(1,))


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive runs of whole texts with about ``limit`` bytes each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    firsts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


class WordBatch(NamedTuple):
    """The words of several texts. Those of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def grams(self, size: int) -> np.ndarray:
        """The hash of ``size`` words from each word on, or of as many as its text has left."""
        left = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.hashes)
        )
        grams = self.hashes
        for step in range(1, size):
            longer = mix64(grams) + np.roll(self.hashes, -step)
            grams = np.where(left > step, longer, grams)
        return mix64(grams)


class TextBatch(NamedTuple):
    """UTF-8 texts laid end to end, each followed by a line feed, the last by some padding too."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        """From strings or binary values. A null is an empty text."""
        values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return cls(
            b"\n".join([*values, b" " * 8]),
            lengths_to_offsets([len(text) + 1 for text in values]),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    def lowered(self) -> np.ndarray:
        """The bytes with A to Z in lower case and all ASCII white space as blanks."""
        return np.frombuffer(self.data.translate(_WHITESPACE_TO_SPACE), np.uint8)

    def folded(self) -> np.ndarray:
        """The bytes in lower case, with punctuation as blanks. Every byte keeps its position.

        Case is folded in the Latin, Greek, Cyrillic and Armenian alphabets.
        """
        data = np.frombuffer(
            bytearray(self.data.translate(_NON_ALNUM_TO_SPACE)), np.uint8
        )
        leads = np.flatnonzero(data >= 0xC2)
        first, second = data[leads], data[leads + 1]
        two = (first < 0xE0) & (second >= 0x80)
        lower = _TWO_BYTE_CASEFOLD_TABLE[
            (first[two].astype(np.int32) & 0x1F) << 6 | second[two] & 0x3F
        ]
        data[leads[two]], data[leads[two] + 1] = lower.T
        # U+2000 to U+203F and U+3000 to U+303F: typographic spaces, dashes, quotes and stops.
        marks = leads[((first == 0xE2) | (first == 0xE3)) & (second == 0x80)]
        data[marks[:, None] + np.arange(3)] = SPACE_BYTE
        return data

    def words(self, spelled: np.ndarray, longest: int | None = None) -> WordBatch:
        """The runs between blanks in ``spelled``, which is :meth:`lowered` or :meth:`folded`.

        A run of more than ``longest`` bytes counts as several words.
        """
        edges = np.flatnonzero(np.diff(spelled != SPACE_BYTE, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        if longest and (ends - starts > longest).any():
            pieces = -((starts - ends) // longest)
            starts = np.repeat(starts, pieces) + concat_ranges(0, pieces) * longest
            ends = np.minimum(starts + longest, np.repeat(ends, pieces))
        hashes = hash_segments(spelled, starts, ends - starts)
        return WordBatch(starts, ends, hashes, np.searchsorted(starts, self.bounds))


def hash_segments(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of all the bytes of each piece of padded ``data``."""
    eights = sliding_uint64_view(data)
    hashes = mix64(eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * HASH_MULTIPLIER
    long = np.flatnonzero(lengths > 8)
    counts = (lengths[long] - 1) // 8
    piece = np.repeat(long, counts)
    offset = 8 * concat_ranges(1, counts)
    rest = (
        eights[starts[piece] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[piece] - offset, 8)]
    )
    rest = mix64(rest + offset.astype(np.uint64) * HASH_MULTIPLIER)
    hashes[long] += np.add.reduceat(rest, lengths_to_offsets(counts)[:-1])
    return hashes
