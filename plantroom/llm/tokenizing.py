"""Encode documents as token IDs using the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from plantroom.llm.support.arrays import to_binary_array, lengths_to_offsets
from plantroom.llm.support.batches import get_worker_cached
from plantroom.llm.support.words import CachedWordEncoder

_WORDS_PER_CALL = 200
_WORD_SEPARATOR = "~"
_ID_BYTES = array("I").itemsize
# A fast path is used only if it produces the same IDs as the full tokenizer on this text.
_PROBE_TEXT = " It's  a\ttest, Of.this., And,\n'twas\r\n12 34\x0b?\x0c! e ́ ΟΔΟΣ Σ "

Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class DocumentEncoder:
    """Tokenizes documents in Spark tasks and appends an end-of-document ID to each.

    Only the contents of the vocabulary file are broadcast, so executors need no access to the file.
    """

    definition: Broadcast
    digest: str
    end_id: int
    # The narrowest little-endian dtype that fits every token ID.
    dtype: str

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> DocumentEncoder:
        definition = Path(path).read_bytes()
        max_id = max(end_id, _max_token_id(json.loads(definition)))
        broadcast = spark.sparkContext.broadcast(definition)
        digest = hashlib.sha256(definition)
        return cls(
            broadcast, digest.hexdigest(), end_id, "<u2" if max_id < 2**16 else "<u4"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs, including end IDs, and the offsets of each text."""
        encode_fn = get_worker_cached(
            self.digest, lambda: _build_encode_fn(self.definition.value)
        )
        ids, offsets = encode_fn(texts)
        terminated_ids = np.insert(ids.astype(self.dtype), offsets[1:], self.end_id)
        return terminated_ids, offsets + np.arange(len(offsets))


def _max_token_id(config: dict) -> int:
    """Return the largest token ID. The vocabulary is a token-to-ID map or a list in ID order."""
    vocabulary = config["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return max([max(ids), *(token["id"] for token in config["added_tokens"])])


def _build_encode_fn(definition: bytes) -> Encode:
    # Disable tokenizer parallelism by default because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_full = partial(_encode_full_texts, tokenizer)
    if not getattr(tokenizer.model, "end_of_word_suffix", None):
        return encode_full
    # A tokenizer with an end-of-word suffix may ignore whitespace, which allows per-word caching.
    encode_cached = CachedWordEncoder(partial(_encode_words, tokenizer), np.uintc)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = pa.array(
        [" ".join([_PROBE_TEXT, *added_tokens, *map(str.capitalize, added_tokens)])]
    )
    for fast_path in (
        lambda texts: encode_cached(_normalize_ascii(texts)),
        encode_cached,
    ):
        if np.array_equal(fast_path(probe)[0], encode_full(probe)[0]):
            return fast_path
    return encode_full


def _normalize_ascii(texts: pa.Array) -> pa.Array:
    """Normalize "Word," to "word ," to reduce the number of distinct words. Only affects ASCII."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    buffer = pa.concat_arrays([texts]).buffers()[2] or b""
    data = np.frombuffer(buffer, np.uint8, offsets[-1]).copy()
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    upper_indices = 1 + np.flatnonzero(
        (data[1:-1] >= ord("A")) & (data[1:-1] <= ord("Z"))
    )
    upper_indices = upper_indices[
        (data[upper_indices - 1] == ord(" ")) & is_lower[upper_indices + 1]
    ]
    data[upper_indices] += ord("a") - ord("A")
    punct_indices = 1 + np.flatnonzero(
        ((data[1:] == ord(".")) | (data[1:] == ord(","))) & is_lower[:-1]
    )
    normalized = np.insert(data, punct_indices, ord(" "))
    return to_binary_array(
        normalized, offsets + np.searchsorted(punct_indices, offsets)
    ).view(pa.string())


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Encode words in batches joined by a rare separator, at half the cost of `_encode_texts`.

    If the separator's IDs also appear within a word, the batch falls back to per-word encoding.
    """
    (separator,), encodings = _encode_texts(tokenizer, [_WORD_SEPARATOR]), []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        (encoded_batch,) = _encode_texts(
            tokenizer, [f" {_WORD_SEPARATOR} ".join(batch)]
        )
        parts = encoded_batch.split(separator) if len(separator) == _ID_BYTES else []
        is_valid_split = len(parts) == len(batch) and not any(
            len(part) % _ID_BYTES for part in parts
        )
        encodings += parts if is_valid_split else _encode_texts(tokenizer, batch)
    return encodings


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    id_arrays = [
        np.frombuffer(ids, np.uintc)
        for ids in _encode_texts(tokenizer, texts.to_pylist())
    ]
    return np.concatenate(id_arrays), lengths_to_offsets(
        [len(ids) for ids in id_arrays]
    )
