"""Language identification by kernel ridge regression with a string kernel.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share,
normalized so that self-similarity is 1. Each language is fitted one-vs-rest in the span of a few
landmark texts (the Nystroem method). The normal equations are accumulated on the executors, so the
driver only solves a system whose size is the number of landmarks.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    struct,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import StructType

from plantroom.llm.support.arrays import parent_indices, run_starts
from plantroom.llm.support.batches import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    split_text_blocks,
    select_id_and_text,
    sanitized_text,
)
from plantroom.runtime.scratch import materialize

UNDETERMINED = "und"

# Width of the n-gram hashes. This caps memory at 128 KiB per landmark, regardless of text length,
# and the model size at 4 MiB per language.
_GRAM_BITS = 20
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_CHARS_AT_ONCE = 1 << 20
_TEXTS_PER_PRODUCT = 32
_SUMMING_TASKS = 12
# Noise floor for raw scores: texts in an unknown script score about this much.
_NOISE = 0.05


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and kernel hyperparameters."""

    examples_per_language: int = 2000
    max_languages: int = 256
    landmarks: int = 256
    longest_gram: int = 4
    ridge: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Landmark n-grams and their summed dual weights, with one weight column per language."""

    languages: list[str]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and score. Ties go to the language that sorts first."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_idx = [i for i, text in enumerate(texts) if has_letter(text)]
        if self.languages and valid_idx:
            ngram_sets = [
                extract_ngram_hashes(texts[i], self.longest_gram) for i in valid_idx
            ]
            raw_scores = _multiply_presence_matrix(
                ngram_sets, self.grams, self.weights.__getitem__
            )
            clipped_scores = np.maximum(raw_scores, 0)
            labels[valid_idx] = np.array(self.languages, object)[
                raw_scores.argmax(axis=1)
            ]
            scores[valid_idx] = clipped_scores.max(axis=1) / (
                clipped_scores.sum(axis=1) + _NOISE
            )
        return labels, scores


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling up to ``examples_per_language`` rows per language.

    Texts are sampled by hash and deduplicated. Rows with a null language or no letters are ignored.
    Only the ``max_languages`` most frequent languages are used.
    """
    languages, sample_df = _draw_sample(labelled_df, config)
    landmarks = _Landmarks.choose(sample_df, config)
    if landmarks is None:
        return LanguageModel([], config.longest_gram, np.empty(0), np.empty((0, 0)))
    landmarks_bc = labelled_df.sparkSession.sparkContext.broadcast(landmarks)
    gram_matrix, targets = _normal_equations(
        sample_df, landmarks_bc, languages, config.longest_gram
    )
    landmarks_bc.unpersist()
    regularized_matrix = gram_matrix + config.ridge * landmarks.own_kernel
    dual_weights = np.linalg.lstsq(regularized_matrix, targets, rcond=1e-12)[0]
    return LanguageModel(
        languages, config.longest_gram, landmarks.grams, landmarks.fold(dual_weights)
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

    The score (0 to 1) is the top language's share of all positive raw scores. Null texts and texts
    without letters get `UNDETERMINED` and 0, as do all texts if the model is empty.
    """
    model_bc = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict_block(block: pa.RecordBatch) -> Columns:
        return block["doc_id"], *model_bc.value.predict(block["text"].to_pylist())

    return map_texts(
        select_id_and_text(docs_df),
        predict_block,
        "doc_id long, lang_pred string, score double",
    )


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose `identify_languages` score is at least ``min_score``, with all columns.

    The default threshold keeps a text split evenly between two known languages. An empty model
    drops only texts without letters.
    """
    model_bc = docs_df.sparkSession.sparkContext.broadcast(model)

    def filter_block(block: pa.RecordBatch) -> Columns:
        texts = block["text"].to_pylist()
        if not model_bc.value.languages:
            return [block["row"].filter(list(map(has_letter, texts)))]
        labels, scores = model_bc.value.predict(texts)
        return [block["row"].filter((labels != UNDETERMINED) & (scores >= min_score))]

    rows_df = docs_df.select(struct("*").alias("row"), sanitized_text())
    return map_texts(rows_df, filter_block, StructType([rows_df.schema["row"]])).select(
        "row.*"
    )


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def extract_ngram_hashes(text: str, max_length: int) -> np.ndarray:
    """Return sorted, distinct n-gram hashes, after lowercasing with one space around each word."""
    code_points = _case_folding_table()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    ]
    is_space = code_points == _SPACE
    code_points = code_points[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    unique_hashes = np.empty(0, np.uint32)
    for start in range(0, len(code_points), _CHARS_AT_ONCE):
        window = code_points[start : start + _CHARS_AT_ONCE + max_length - 1]
        hashes = [window * _GRAM_MULTIPLIER]
        for length in range(1, max_length):
            hashes.append((hashes[-1][:-1] ^ window[length:]) * _GRAM_MULTIPLIER)
        unique_hashes = np.sort(
            np.append(unique_hashes, np.concatenate(hashes) >> (32 - _GRAM_BITS))
        )
        unique_hashes = unique_hashes[run_starts(unique_hashes)]
    return unique_hashes


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point table that lowercases letters and marks and maps the rest to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for code_point, character in enumerate(map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[code_point] = ord(character.lower()[0])
    return table


def _multiply_presence_matrix(
    ngram_sets: Sequence[np.ndarray],
    vocab: np.ndarray,
    get_rows: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by a matrix with one row per n-gram.

    Texts are processed in batches, calling ``get_rows`` only for the n-grams in each batch.
    """
    products = []
    for start in range(0, len(ngram_sets), _TEXTS_PER_PRODUCT):
        batch = ngram_sets[start : start + _TEXTS_PER_PRODUCT]
        sizes = [len(ngrams) for ngrams in batch]
        flat_ngrams = np.concatenate(batch)
        vocab_idx = np.minimum(np.searchsorted(vocab, flat_ngrams), len(vocab) - 1)
        in_vocab = vocab[vocab_idx] == flat_ngrams
        unique_idx, column_idx = np.unique(vocab_idx[in_vocab], return_inverse=True)
        presence = np.zeros((len(batch), len(unique_idx)), np.float32)
        presence[parent_indices(sizes)[in_vocab], column_idx] = 1
        products.append(presence @ get_rows(unique_idx) / np.sqrt(sizes)[:, None])
    return np.concatenate(products)


class _Landmarks:
    """Bit-packed n-gram presence matrix for the landmark texts."""

    def __init__(self, ngram_sets: Sequence[np.ndarray]) -> None:
        self.grams = np.unique(np.concatenate(ngram_sets))
        self._scales = 1 / np.sqrt([len(ngrams) for ngrams in ngram_sets])
        self._bits = np.zeros((len(self.grams), (len(ngram_sets) + 7) // 8), np.uint8)
        for i, ngrams in enumerate(ngram_sets):
            self._bits[np.searchsorted(self.grams, ngrams), i // 8] |= 0x80 >> i % 8
        self.own_kernel = self.kernel(ngram_sets)

    @classmethod
    def choose(cls, sample_df: DataFrame, config: TrainingConfig) -> _Landmarks | None:
        """Select landmark texts round-robin across languages."""

        def extract_ngrams(block: pa.RecordBatch) -> Columns:
            texts = block["text"].to_pylist()
            return [
                [
                    extract_ngram_hashes(text, config.longest_gram).tobytes()
                    for text in texts
                ]
            ]

        ranked_df = sample_df.drop("text").orderBy("turn", "lang")
        text_hashes = [row.draw for row in ranked_df.limit(config.landmarks).collect()]
        landmarks_df = map_texts(
            sample_df.filter(col("draw").isin(text_hashes)),
            extract_ngrams,
            "grams binary",
        )
        ngram_buffers = sorted({bytes(row.grams) for row in landmarks_df.collect()})
        return (
            cls([np.frombuffer(buffer, np.uint32) for buffer in ngram_buffers])
            if ngram_buffers
            else None
        )

    def kernel(self, ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return (
            _multiply_presence_matrix(ngram_sets, self.grams, self._rows) * self._scales
        )

    def fold(self, dual_weights: np.ndarray) -> np.ndarray:
        """Return n-gram weights that give ``kernel(...) @ dual_weights`` without the kernel."""
        chunks = np.array_split(np.arange(len(self.grams)), len(self.grams) // 8192 + 1)
        scaled_weights = dual_weights * self._scales[:, None]
        return np.concatenate(
            [self._rows(chunk) @ scaled_weights for chunk in chunks], dtype=np.float32
        )

    def _rows(self, indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            self._bits[indices], axis=1, count=len(self._scales)
        ).astype(np.float32)


def _draw_sample(
    labelled_df: DataFrame, config: TrainingConfig
) -> tuple[list[str], DataFrame]:
    valid_df = labelled_df.select(col("lang").cast("string"), sanitized_text()).filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    max_examples = config.examples_per_language
    hash_range = 1 << 52
    hashed_df = valid_df.withColumn("draw", pmod(xxhash64("text"), lit(hash_range)))
    # Duplicates share a hash and count once, so base the sampling rate on the distinct count.
    distinct_texts = count_distinct("draw").alias("texts")
    counts_df = hashed_df.groupBy("lang").agg(
        F.count("*").alias("rows"), distinct_texts
    )
    top_languages_df = counts_df.orderBy(desc("rows"), "lang").limit(
        config.max_languages
    )
    counts = {row.lang: row.texts for row in top_languages_df.collect()}
    thresholds = map_from_arrays(
        lit(list(counts)).cast("array<string>"),
        lit([hash_range * max_examples / count for count in counts.values()]).cast(
            "array<double>"
        ),
    )
    candidates_df = hashed_df.filter(
        col("draw") < try_element_at(thresholds, "lang")
    ).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample_df = candidates_df.withColumn("turn", rank).filter(
        col("turn") <= max_examples
    )
    return sorted(counts), materialize(sample_df)


def _normal_equations(
    sample_df: DataFrame, landmarks: Broadcast, languages: list[str], longest_gram: int
) -> list[np.ndarray]:
    """Compute K'K and K'Y for the sample-by-landmark kernel matrix K and one-hot labels Y."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        total = 0
        for block in split_text_blocks(batches):
            ngram_sets = [
                extract_ngram_hashes(text, longest_gram)
                for text in block["text"].to_pylist()
            ]
            kernel = landmarks.value.kernel(ngram_sets)
            labels = block["lang"].to_numpy(zero_copy_only=False)[:, None] == np.array(
                languages
            )
            total = total + kernel.T @ np.hstack([kernel, labels])
        if np.ndim(total):
            yield [[total.tobytes()]]

    partial_sums = map_batches(
        sample_df.repartition(_SUMMING_TASKS), sum_partition, "sums binary"
    ).collect()
    num_landmarks = len(landmarks.value.own_kernel)
    return np.hsplit(
        sum(np.frombuffer(row.sums) for row in partial_sums).reshape(num_landmarks, -1),
        [num_landmarks],
    )
