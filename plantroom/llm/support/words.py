"""Word splitting and cached encoding. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantroom.llm.support.arrays import lengths_to_offsets

WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_LENGTH = 64


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(parts.values), 0)
    empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    offsets = parts.offsets.to_numpy()
    offsets = offsets - np.searchsorted(empty_indices, offsets)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), parts.values.filter(is_word)
    )


def evict_newest(cache: dict, capacity: int = WORD_CACHE_SIZE) -> None:
    """Evict the newest entries when over capacity, since words seen first tend to be frequent."""
    if len(cache) > capacity:
        for word in list(islice(cache, capacity * 3 // 4, None)):
            del cache[word]


class CachedWordEncoder:
    """Encodes each word as a list of integers, caching the results for frequent words.

    ``encode_words`` takes distinct words and returns each encoding as ``dtype`` array bytes.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], Iterable[bytes]], dtype: type
    ) -> None:
        self._translate = encode_words
        self._dtype = np.dtype(dtype)
        self._memory: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of encoded values and the offsets of each text in it."""
        words = split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        encodings = self._look_up(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        encoded_words = pa.array(encodings, pa.large_binary()).take(
            dict_encoded.indices
        )
        word_offsets = lengths_to_offsets(
            pc.binary_length(encoded_words).to_numpy() // self._dtype.itemsize
        )
        values = np.frombuffer(
            encoded_words.buffers()[2] or b"", self._dtype, word_offsets[-1]
        )
        return values, word_offsets[words.offsets.to_numpy()]

    def _look_up(self, words: list[str]) -> list[bytes]:
        encodings = list(map(self._memory.get, words))
        cache_misses = [
            index for index, encoding in enumerate(encodings) if encoding is None
        ]
        for index, encoding in zip(
            cache_misses, self._translate([words[index] for index in cache_misses])
        ):
            encodings[index] = encoding
            if len(words[index]) <= MAX_CACHED_WORD_LENGTH:
                self._memory[words[index]] = encoding
        evict_newest(self._memory)
        return encodings
