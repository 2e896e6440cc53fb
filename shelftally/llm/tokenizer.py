"""Common interface for public tokenizers: ``tokenizers`` (.json) and ``sentencepiece`` (.model).

Token ids match the underlying library, with no special tokens added, truncation or padding.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cache, cached_property, lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelftally.llm import arrays
from shelftally.llm.words import is_space, to_string_array, get_utf8_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Flattened token ids and the offsets that delimit each text's ids.
Encoded = tuple[np.ndarray, np.ndarray]
# Maps the text offset of each stable boundary (one no token can cross) to the preceding token count.
Boundaries = dict[int, int]

_CACHED_WORDS = 500_000
_CACHE_SLOTS = 1 << 21
_WORDS_PER_CALL = 256

# Normalizer and pre-tokenizer steps, with their relevant settings, for which a word's tokens are
# independent of its context. The regex is the standard pattern for BPE with end-of-word suffixes.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_NEUTRAL_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {"type": "NFC"},
)


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition, serialized with each task so executors don't need the file."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | Path, folder: str | None = None) -> TokenizerFile:
        """Read ``path``, resolving relative paths against ``folder`` (default ``$TOKENIZER_DIR``)."""
        file = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
        if file.suffix not in _ENCODERS:
            raise ValueError(f"{file} is neither a .json nor a .model file.")
        return cls(file.suffix, file.read_bytes())

    def encoder(self) -> JsonEncoder | SentencePieceEncoder:
        """Return the encoder, which is cached and shared by tasks in the same process."""
        return _load(self)


class JsonEncoder:
    """Encoder backed by the ``tokenizers`` library."""

    def __init__(self, content: bytes):
        # Disable library parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(content)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._longest_added = max(map(len, added_tokens), default=0)
        self._words = (
            _WordCache(self._tokenizer) if _supports_per_word_encoding(config) else None
        )

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode complete texts into token ids."""
        if self._words is None:
            return _encode_batch(self._tokenizer, texts.to_pylist())
        return self._words.encode(texts)

    def encode_chunk(
        self, text: str, char_ranges: Sequence[range]
    ) -> tuple[int, list[Boundaries]]:
        """Return a text chunk's token count and its stable boundaries in each character range.

        Tokens never span pre-tokens and pre-tokenization is stateless, so two scans that share a
        pre-token boundary agree from that point on. Chunking can corrupt a special token and the
        two adjacent pre-tokens, so boundaries that close to a chunk edge are excluded.
        """
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        offsets = encoding.offsets
        word_ids = encoding.word_ids
        interior = _find_token_range(
            offsets, range(self._longest_added, len(text) - self._longest_added)
        )
        safe_word_ids = (
            range(word_ids[interior[0]] + 2, word_ids[interior[-1]] - 1)
            if interior
            else ()
        )

        def is_stable(i: int) -> bool:
            starts_word = (
                word_ids[i - 1] != word_ids[i] and offsets[i - 1][1] <= offsets[i][0]
            )
            return starts_word and word_ids[i] in safe_word_ids

        return len(offsets), [
            _find_stable_boundaries(offsets, span, is_stable) for span in char_ranges
        ]


class SentencePieceEncoder:
    """Encoder backed by a ``sentencepiece`` model."""

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode complete texts into token ids."""
        return _flatten(self._processor.encode(texts.to_pylist(), num_threads=1))

    def encode_chunk(
        self, text: str, char_ranges: Sequence[range]
    ) -> tuple[int, list[Boundaries]]:
        """Return a text chunk's token count and its stable boundaries in each character range.

        A token cannot span two characters that are never adjacent in any vocabulary piece.
        """
        encoding = self._processor.encode(text, out_type="offset_mapping")
        offsets = encoding["offsets"]
        pieces = encoding["pieces"]
        ids = encoding["ids"]

        def is_stable(i: int) -> bool:
            if not 1 < i < len(ids) - 1 or any(
                map(self._processor.is_byte, ids[i - 1 : i + 1])
            ):
                return False
            return (pieces[i - 1][-1], pieces[i][0]) not in self._neighbours

        return len(ids), [
            _find_stable_boundaries(offsets, span, is_stable) for span in char_ranges
        ]

    @cached_property
    def _neighbours(self) -> set[tuple[str, str]]:
        pieces = map(
            self._processor.id_to_piece, range(self._processor.get_piece_size())
        )
        return set(chain.from_iterable(map(pairwise, pieces)))


_ENCODERS = {".json": JsonEncoder, ".model": SentencePieceEncoder}


@lru_cache(maxsize=2)
def _load(file: TokenizerFile) -> JsonEncoder | SentencePieceEncoder:
    return _ENCODERS[file.suffix](file.content)


class _WordCache:
    """Encodes texts word by word, calling the tokenizer only on cache misses.

    The first words seen are cached in Arrow arrays, which use a third of the memory of a dict. The
    cache is direct-mapped: each word hashes to a single candidate entry.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._entry_of_slot = np.zeros(_CACHE_SLOTS, np.int32)
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([[]], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Encoded:
        data, text_offsets = get_utf8_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = to_string_array(data, word_offsets).dictionary_encode()
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        offsets = np.asarray(ids_per_word.offsets, np.int64)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return np.asarray(ids_per_word.values), offsets

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        hashes = map(xxhash.xxh32_intdigest, np.asarray(words.cast(pa.large_binary())))
        slots = np.fromiter(hashes, np.int64, len(words)) % _CACHE_SLOTS
        entries = self._entry_of_slot[slots]
        is_hit = np.asarray(pc.equal(self._words.take(entries), words))
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        is_alpha = np.asarray(pc.match_substring_regex(words.take(misses), r"^ \pL+$"))
        alpha_misses = misses[is_alpha]
        other_misses = misses[~is_alpha]

        parts = [self._ids.take(entries[hits])]
        for indices, encode in (
            (alpha_misses, _encode_concatenated),
            (other_misses, _encode_batch),
        ):
            strings = np.asarray(words.take(indices)).tolist()
            for start in range(0, len(strings), _WORDS_PER_CALL):
                ids, offsets = encode(
                    self._tokenizer, strings[start : start + _WORDS_PER_CALL]
                )
                parts.append(arrays.list_array(offsets, ids))
        order = np.argsort(
            np.concatenate([hits, alpha_misses, other_misses]), kind="stable"
        )
        ids = pa.concat_arrays(parts).take(order)

        to_cache = misses[entries[misses] == 0][: _CACHED_WORDS - len(self._words)]
        if len(to_cache):
            self._entry_of_slot[slots[to_cache]] = len(self._words) + np.arange(
                len(to_cache)
            )
            self._words = pa.concat_arrays([self._words, words.take(to_cache)])
            self._ids = pa.concat_arrays([self._ids, ids.take(to_cache)])
        return ids


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find text edges, whitespace after non-whitespace, and commas or periods after a letter."""
    space_mask = is_space(data)
    candidates = (
        np.flatnonzero((space_mask | (data == ord(",")) | (data == ord(".")))[2:]) + 2
    )
    prev_bytes = data[candidates - 2].astype(np.intp) << 8 | data[candidates - 1]
    may_end_space, ends_letter = _build_char_suffix_tables()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        space_mask[candidates], ~may_end_space[prev_bytes], ends_letter[prev_bytes]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@cache
def _build_char_suffix_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for byte pairs that may end whitespace or definitely end a letter."""
    may_end_space, ends_letter = np.zeros((2, 256, 256), bool)
    for character in map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)):
        encoded = character.encode()
        suffix = (slice(None), *encoded)[-2:]
        may_end_space[suffix] |= character.isspace()
        ends_letter[suffix] |= (
            len(encoded) <= 2 and (character + character.lower()).isalpha()
        )
    return may_end_space.ravel(), ends_letter.ravel()


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether splitting a text at ``_find_word_boundaries`` preserves its tokenization."""
    steps = [
        *_flatten_steps(config["normalizer"]),
        *_flatten_steps(config["pre_tokenizer"]),
    ]

    def matches_any(step: dict, known_steps: Sequence[dict]) -> bool:
        return any(settings.items() <= step.items() for settings in known_steps)

    def may_cross_boundary(token: dict) -> bool:
        is_context_dependent = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return is_context_dependent or any(
            c.isspace() or c in ",." for c in token["content"]
        )

    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _SPLITTING_STEPS + _NEUTRAL_STEPS) for step in steps)
        and not any(map(may_cross_boundary, config["added_tokens"]))
        and not config["model"].get("dropout")
    )


def _flatten_steps(step: dict | None) -> list[dict]:
    return (
        []
        if step is None
        else step.get("normalizers") or step.get("pretokenizers") or [step]
    )


def _encode_concatenated(tokenizer: Tokenizer, words: list[str]) -> Encoded:
    """Encode words as a single string, which is nearly twice as fast as batch encoding.

    Expects one pre-token per word and falls back to batch encoding if the counts differ.
    """
    encoding = tokenizer.encode("".join(words), add_special_tokens=False)
    offsets = arrays.run_offsets(np.array(encoding.word_ids))
    if len(offsets) != len(words) + 1:
        return _encode_batch(tokenizer, words)
    return np.array(encoding.ids, np.uint32), offsets


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> Encoded:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return _flatten([encoding.ids for encoding in encodings])


def _flatten(rows: list[list[int]]) -> Encoded:
    offsets = arrays.sizes_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
    return np.fromiter(chain.from_iterable(rows), np.uint32, offsets[-1]), offsets


def _find_token_range(offsets: list[tuple[int, int]], span: range) -> range:
    return range(
        bisect_left(offsets, (span.start,)), bisect_left(offsets, (span.stop,))
    )


def _find_stable_boundaries(
    offsets: list[tuple[int, int]], span: range, is_stable
) -> Boundaries:
    return {offsets[i][0]: i for i in _find_token_range(offsets, span) if is_stable(i)}
