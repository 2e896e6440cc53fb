"""Vectorized word splitting, with words stored as offsets into a shared UTF-8 buffer."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from shelftally.llm.arrays import concat_ranges

_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# UTF-8 lead bytes of characters treated as standalone words: Latin-1 symbols (C2), general
# punctuation and symbols (E2), kana and ideographs (E3 to E9) and full-width forms (EF).
_IS_STANDALONE_LEAD_BYTE = np.isin(np.arange(256), [0xC2, *range(0xE2, 0xEA), 0xEF])


def get_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts`` and each text's offsets."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a zero-copy string array by splitting ``data`` at ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, tab, LF, VT, FF and CR)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` begins at byte ``text_bounds[t]``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace."""
        data, text_offsets = get_utf8_bytes(texts)
        return cls._runs(data, text_offsets, ~is_space(data), text_offsets)

    @classmethod
    def between_punctuation(cls, texts: pa.Array) -> Words:
        """Split on non-alphanumeric ASCII, treating each ideograph or other symbol as a word."""
        data, text_offsets = get_utf8_bytes(texts)
        multibyte_starts = np.flatnonzero(data >= 0xC2)
        standalone = multibyte_starts[_IS_STANDALONE_LEAD_BYTE[data[multibyte_starts]]]
        split_offsets = np.concatenate(
            [text_offsets, standalone, standalone + 2 + (data[standalone] >= 0xE0)]
        )
        return cls._runs(data, text_offsets, _IS_TERM_BYTE[data], split_offsets)

    @classmethod
    def _runs(cls, data, text_offsets, word_mask, split_offsets) -> Words:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
        is_boundary[split_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(word_mask[boundaries[:-1]])
        return cls(data, text_offsets, boundaries[word_runs], boundaries[word_runs + 1])

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def strings(self) -> pa.Array:
        """The words as an Arrow string array."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return to_string_array(self.data, offsets).take(np.arange(1, 2 * len(self), 2))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, used to avoid repeating per-word computations."""
        return self._encoded.dictionary

    @cached_property
    def codes(self) -> np.ndarray:
        """Each word's index in the vocabulary."""
        return self._encoded.indices.to_numpy().astype(np.intp)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within one text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0)
        )

    def char_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return text-relative code point spans covering words ``first`` through ``last``."""
        text_start = self._char_offsets(self.text_bounds[self.text_of(first)])
        start = self._char_offsets(self.starts[first])
        end = self._char_offsets(self.ends[last])
        return start - text_start, end - text_start

    def _char_offsets(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero((self.data & 0xC0) == 0x80)
