"""Split a batch of texts into words, and hash or tokenise each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from beatbook.llm.batches import to_string_list, to_utf8_bytes
from beatbook.llm.scripts import NO_LETTER, get_script_indices

# Tokenizer batch size, limited because the output takes about a kilobyte per word.
_NEW_WORDS = 16_384


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, in reading order."""

    distinct: pa.Array
    codes: np.ndarray  # each word's index in `distinct`
    bounds: np.ndarray  # the words of text i are codes[bounds[i]:bounds[i + 1]]

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return bounds_to_run_indices(self.bounds)


@dataclass(frozen=True)
class LetterWords(Words):
    """Words with their script and their character span within the source text."""

    scripts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def counts_to_bounds(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_run_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each run of integers; an empty run sums to 0."""
    return np.diff(counts_to_bounds(values)[bounds])


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    return np.unique(values, return_counts=True)


def dictionary(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `words`, returning the distinct words and each word's index into them."""
    encoded = pc.dictionary_encode(words)
    return encoded.dictionary, encoded.indices.to_numpy()


def slice_utf8(data: bytes, byte_offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of UTF-8 `data` between consecutive `byte_offsets`."""
    offsets_buffer = pa.py_buffer(byte_offsets.astype(np.int64))
    return pa.LargeStringArray.from_buffers(
        len(byte_offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return Words(
        *dictionary(words.filter(is_nonempty)),
        counts_to_bounds(is_nonempty)[parts.offsets.to_numpy()],
    )


def extract_letter_words(texts: pa.Array) -> LetterWords:
    """Extract each run of same-script letters as a lowercase word."""
    joined = f" {' '.join(to_string_list(texts))} "
    text_starts = 1 + counts_to_bounds(pc.utf8_length(texts).to_numpy() + 1)
    scripts = get_script_indices(joined)
    run_starts = np.concatenate([[0], np.flatnonzero(scripts[1:] != scripts[:-1]) + 1])
    is_word = scripts[run_starts[:-1]] != NO_LETTER
    word_starts = run_starts[:-1][is_word]

    data = joined.encode()
    byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    distinct, codes = dictionary(
        slice_utf8(data, byte_offsets[run_starts]).filter(is_word)
    )
    bounds = word_starts.searchsorted(text_starts)
    return LetterWords(
        distinct=pc.utf8_lower(distinct),
        codes=codes,
        bounds=bounds,
        scripts=scripts[word_starts],
        starts=word_starts - np.repeat(text_starts[:-1], np.diff(bounds)),
        lengths=np.diff(run_starts)[is_word],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(words)), np.uint64, len(words)
    )


def _mix_bits(values: np.ndarray) -> None:
    """Mix the bits of unsigned 64-bit values in place using the SplitMix64 finaliser."""
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31


def hash_windows(
    values: np.ndarray, text_indices: np.ndarray, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of each window of values at the ascending `offsets`.

    Windows that cross a text boundary are excluded.
    """
    span = offsets[-1]
    num_windows = max(0, len(values) - span)
    hashes = np.full(
        num_windows, xxhash.xxh3_64_intdigest(np.array(offsets, "<i8")), np.uint64
    )
    for offset in offsets:
        hashes += values[offset : offset + num_windows]
        _mix_bits(hashes)
    starts = np.flatnonzero(
        text_indices[:num_windows] == text_indices[span : span + num_windows]
    )
    return hashes[starts], starts


def pack_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each run of token ids into one binary value, which Arrow can copy in one operation."""
    buffers = [
        None,
        pa.py_buffer(4 * bounds.astype(np.int64)),
        pa.py_buffer(ids.astype("<i4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def pack_lists(id_lists: Sequence[Sequence[int]]) -> pa.Array:
    """Pack Python lists of token ids with `pack_ids`."""
    list_array = pa.array(id_lists, pa.large_list(pa.int32()))
    return pack_ids(list_array.values.to_numpy(), list_array.offsets.to_numpy())


def expand_ids(packed: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Expand each distinct word's `packed` ids into the full id sequence and per-text bounds."""
    _, offsets_buffer, data = packed.take(words.codes).buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64, len(words.codes) + 1)
    return (
        np.frombuffer(data, "<i4", byte_offsets[-1] // 4),
        byte_offsets[words.bounds] // 4,
    )


class WordEncoder:
    """Caches the packed ids returned by `encode` for up to `capacity` words, in about 100 MB."""

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], capacity: int = 1_500_000
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.large_string())
        self._packed = pack_lists([])
        self._uses = np.zeros(0, np.int32)

    def __call__(self, distinct: pa.Array) -> pa.Array:
        """Return the packed token ids for each of the `distinct` words."""
        if (
            len(self._uses) > self._capacity
            or self._packed.nbytes > 64 * self._capacity
        ):
            self._forget_half()
        distinct = distinct.cast(pa.large_string())
        # Look up the cached words in the input so the hash table is built on the smaller side.
        input_indices = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._uses) + np.arange(len(misses))

        batches = (
            misses[start : start + _NEW_WORDS]
            for start in range(0, len(misses), _NEW_WORDS)
        )
        packed = [self._encode(to_string_list(batch)) for batch in batches]
        self._words = pa.concat_arrays([self._words, misses])
        self._packed = pa.concat_arrays([self._packed, *packed])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        return self._packed.take(cache_indices)

    def _forget_half(self) -> None:
        most_used = self._uses.argsort(kind="stable")[(len(self._uses) + 1) // 2 :]
        self._words, self._packed = self._words.take(most_used), self._packed.take(
            most_used
        )
        self._uses = (self._uses[most_used] + 1) // 2
