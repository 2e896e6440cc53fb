"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a self-indexed sequence representation.

Plane 0 holds the most significant bit of every symbol. The symbols are then stably sorted by that
bit, plane 1 holds their next bit, and so on. With rank and select on the planes, accessing a token,
counting its occurrences and finding its k-th occurrence each take one step per plane.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shelftally.llm import arrays

# Planes are built and decoded in blocks of this many symbols so each block fits in the CPU cache.
_BLOCK_SIZE = 1 << 16
_WORDS_PER_SAMPLE = 8


class BitPlane:
    """A packed bit vector with cumulative popcounts sampled every 512 bits for rank and select."""

    def __init__(self, packed: bytes, length: int):
        self.packed, self.length = packed, length

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        packed = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    @property
    def n_zeros(self) -> int:
        """The number of unset bits."""
        return self.length - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at ``positions``."""
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        sample, offset = np.divmod(positions, 64 * _WORDS_PER_SAMPLE)
        n_bits = np.clip(offset[:, None] - 64 * np.arange(_WORDS_PER_SAMPLE), 0, 64)
        prefix_bits = self._words[sample] << (64 - n_bits).astype(np.uint64)
        return self._ones_before[sample] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        prefix_counts = self._ones_before
        if not bit:
            prefix_counts = (
                64 * _WORDS_PER_SAMPLE * np.arange(len(prefix_counts)) - prefix_counts
            )
        sample = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self._words[sample] if bit else ~self._words[sample]
        counts = np.bitwise_count(words)
        remaining = ranks - prefix_counts[sample]
        skipped = counts.cumsum(axis=1, dtype=np.int16) <= remaining[:, None]
        index = skipped.sum(axis=1)
        remaining -= (counts * skipped).sum(axis=1, dtype=np.int64)
        word = words[np.arange(len(index)), index]
        offset = np.zeros(len(index), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            lower_half_count = np.bitwise_count(word >> offset & ((1 << width) - 1))
            in_upper_half = lower_half_count <= remaining
            offset += in_upper_half * np.uint64(width)
            remaining -= in_upper_half * lower_half_count
        return 64 * (_WORDS_PER_SAMPLE * sample + index) + offset.astype(np.int64)

    @cached_property
    def _words(self) -> np.ndarray:
        sample_bytes = 8 * _WORDS_PER_SAMPLE
        padded = self.packed + bytes(sample_bytes - len(self.packed) % sample_bytes)
        return np.frombuffer(padded, "<u8").reshape(-1, _WORDS_PER_SAMPLE)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return arrays.sizes_to_offsets(
            np.bitwise_count(self._words).sum(axis=1, dtype=np.int64)
        )


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ``length`` tokens, stored as bit planes of their indices in ``alphabet``.

    The alphabet lists the distinct tokens by descending frequency. This minimises the number of
    planes and keeps the high-order planes sparse, so they compress well.
    """

    length: int
    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from a sequence of token ids."""
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = token_to_symbol[tokens], []
        for shift in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            bits = (symbols & (1 << shift)) != 0
            planes.append(
                BitPlane(np.packbits(bits, bitorder="little").tobytes(), len(tokens))
            )
            partitioned = np.empty_like(symbols)
            for block, indices, target in _stable_partition(bits):
                partitioned[target] = symbols[block].take(indices)
            symbols = partitioned
        return cls(len(tokens), alphabet.astype("<u4"), planes)

    def decode(self) -> np.ndarray:
        """Decode the full token sequence."""
        symbols = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            symbols[plane.n_zeros :] |= 1 << shift
            unpartitioned = np.empty_like(symbols)
            for block, indices, target in _stable_partition(plane.bits()):
                unpartitioned[block][indices] = symbols[target]
            symbols = unpartitioned
        return self.alphabet[symbols]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at ``positions``."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            ranks = plane.rank(positions)
            symbols = symbols << 1 | bits
            positions = np.where(bits, plane.n_zeros + ranks, positions - ranks)
        return self.alphabet[symbols]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token`` in the range ``[start, stop)``."""
        return len(
            self._descend(token, start, self.length if stop is None else stop)[1]
        )

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        symbol, match_range = self._descend(token, 0, self.length)
        positions = np.arange(match_range.start, match_range.stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = symbol >> shift & 1
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def _descend(self, token: int, start: int, stop: int) -> tuple[int, range]:
        """Return a token's symbol and the leaf-level range of its matches in ``[start, stop)``."""
        if token not in self.alphabet:
            return 0, range(0)
        symbol = int(np.argmax(self.alphabet == token))
        bounds = np.array([start, stop])
        for plane, shift in zip(self.planes, reversed(range(len(self.planes)))):
            ranks = plane.rank(bounds)
            bounds = plane.n_zeros + ranks if symbol >> shift & 1 else bounds - ranks
        return symbol, range(*bounds)


def _stable_partition(bits: np.ndarray):
    """Yield (block, indices within block, target slice) to stably partition zeros before ones."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _BLOCK_SIZE):
        block = slice(start, start + _BLOCK_SIZE)
        for bit, mask in enumerate((~bits[block], bits[block])):
            indices = np.flatnonzero(mask)
            yield block, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)
