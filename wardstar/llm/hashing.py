"""Texts as arrays of 64-bit token hashes, for the models that run inside tasks."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_SPACE, _WORD, _MARK = range(3)
_BYTE_CLASS_TABLE = bytes(
    (
        _SPACE
        if char in string.whitespace
        else _MARK if char in string.punctuation else _WORD
    )
    for char in map(chr, range(256))
)

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * used) - 1 for used in range(_LANE_BYTES + 1)], np.uint64
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Tokens(NamedTuple):
    """The tokens of several texts, as offsets into the `data` in which these lie back to back.

    The tokens of text `i` are those from `bounds[i]` up to `bounds[i + 1]`.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """For each token, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A hash of all bytes of each token, which are taken eight at a time."""
        lengths = self.ends - self.starts
        sums = _mix(self._lanes(self.starts, lengths))
        long = np.flatnonzero(lengths > _LANE_BYTES)
        further = (lengths[long] - 1) // _LANE_BYTES
        firsts = np.cumsum(further) - further
        token = np.repeat(long, further)
        skipped = (np.arange(len(token)) - np.repeat(firsts, further) + 1) * _LANE_BYTES
        lanes = self._lanes(self.starts[token] + skipped, lengths[token] - skipped)
        sums[long] += np.add.reduceat(
            _mix(lanes + skipped.astype(np.uint64) * _GOLDEN_RATIO_64), firsts
        )
        return sums + lengths.astype(np.uint64) * _GOLDEN_RATIO_64

    def stem_hashes(self, stem_bytes: int) -> np.ndarray:
        """A hash of each token's first `stem_bytes`, which are at most eight."""
        used = np.minimum(self.ends - self.starts, stem_bytes)
        return _mix(
            self._lanes(self.starts, used) * _GOLDEN_RATIO_64 + np.uint64(stem_bytes)
        )

    def _lanes(self, offsets: np.ndarray, used: np.ndarray) -> np.ndarray:
        at_every_byte = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return at_every_byte[offsets] & _LANE_MASKS[np.minimum(used, _LANE_BYTES)]


def tokenize(texts: Sequence[bytes], marks: bool = True) -> Tokens:
    """Cut UTF-8 texts into words and, with `marks`, runs of ASCII punctuation."""
    data = b" ".join([b"", *texts, b" " * _LANE_BYTES])
    kinds = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    changes = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    wanted = np.flatnonzero(
        kinds[changes] != _SPACE if marks else kinds[changes] == _WORD
    )
    starts = changes[wanted]
    ends = changes[wanted + 1]
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return Tokens(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def ngram_buckets(texts: Sequence[bytes], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket, one of `2 ** bits`, of every unigram and bigram.

    All bigrams that say one token twice share a bucket. A model thus learns what stuttering
    means without having seen it for every word.
    """
    tokens = tokenize(texts)
    unigrams = tokens.hashes()
    owners = tokens.owners()
    second = np.flatnonzero(owners[1:] == owners[:-1]) + 1
    left = unigrams[second - 1]
    right = unigrams[second]
    bigrams = np.where(
        left == right, _GOLDEN_RATIO_64, _mix(left * _GOLDEN_RATIO_64 + right)
    )
    buckets = np.concatenate([unigrams, bigrams]) >> (64 - bits)
    return np.concatenate([owners, owners[second]]), buckets.astype(np.int64)


def _mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)
