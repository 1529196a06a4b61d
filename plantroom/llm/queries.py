"""Queries that run each corpus operator on a folder of tables, returning hashes of large outputs.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``toxic``) and ``embeddings`` (``vec_id``, ``embedding``). Tokenizers come from ``TOKENIZER_DIR``.
Queries that train a model hold out some documents and flag them for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    col,
    concat,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from plantroom.llm import streaming_bpe
from plantroom.llm.chat_format import (
    join_texts,
    extract_trainable_text,
    read_turns,
    summarize_chats,
)
from plantroom.llm.language_id import identify_languages, train_language_model
from plantroom.llm.near_duplicates import near_duplicate_groups
from plantroom.llm.packing import pack_documents, explode_pieces
from plantroom.llm.ppm import PpmModel
from plantroom.llm.quality_rules import evaluate_quality
from plantroom.llm.token_store import write_token_store
from plantroom.llm.tokenizing import tokenizer_path
from plantroom.llm.toxicity import score_toxicity, train_toxicity_model
from plantroom.llm.unigram_model import UnigramModel
from plantroom.llm.voronoi_join import top_inner_products
from plantroom.runtime.scratch import make_scratch_folder
from plantroom.sources.tables import get_export_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(get_export_path(folder, name))


def token_store_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and read each one back through the index."""
    docs = read_table(spark, folder, "documents")
    store = write_token_store(
        docs, make_scratch_folder(spark), tokenizer_path(WORD_TOKENIZER), END_ID
    )
    return store.fetch(docs).select("doc_id", "start", "n_tokens", _ids_crc32())


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with streaming BPE, and hash both outputs."""
    docs = read_table(spark, folder, "documents")
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return streaming_bpe.round_trip(docs, tokenizer_path(BYTE_TOKENIZER)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    model = train_language_model(docs.filter(~held_out))
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and trainable text parsed from the output.

    Very large conversations are parsed and counted in blocks. Only the two strings to be hashed
    are assembled in full, because a SHA-256 digest cannot be combined from partial digests.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def parse_blocks(blocks: DataFrame) -> DataFrame:
        parsed = {
            "turns": read_turns(col("text")),
            "learned": extract_trainable_text(col("segments")),
        }
        return blocks.withColumns(parsed).withColumns(
            {
                "said": join_texts(transform("turns", serialize_turn)),
                "n_turns": size("turns").cast("long"),
                "loss_chars": length("learned").cast("long"),
                "formatted_chars": length("text").cast("long"),
                "is_valid": size("violations") == 0,
            }
        )

    def sum_counts(counts: Column) -> Column:
        return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)

    combiners = {
        **dict.fromkeys(["said", "learned"], join_texts),
        **dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], sum_counts),
        "is_valid": array_min,
    }
    return summarize_chats(turns, parse_blocks, combiners).select(
        "conv_id",
        "n_turns",
        sha2("said", 256).alias("turns_sha256"),
        "loss_chars",
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "is_valid",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train PPM and unigram models on six sevenths of the documents and score every document."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=7)
    unigram = UnigramModel.train(docs.filter(~held_out))
    ppm = PpmModel.train(docs.filter(~held_out))
    baseline = unigram.score(docs).withColumnRenamed("score", "base_score")
    return baseline.join(ppm.score(docs).drop("doc_id"), "row_key").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the location of each piece."""
    return pack_into_pieces(read_table(spark, folder, "documents")).drop("token_ids")


def pack_into_pieces(docs: DataFrame) -> DataFrame:
    """Return the pieces of the packed sequences in order, with their token ids and checksums."""
    pieces = explode_pieces(
        pack_documents(docs, tokenizer_path(WORD_TOKENIZER), END_ID)
    )
    placement_cols = ["doc_tokens", "sequence_id", "offset"]
    return pieces.select(
        "doc_id", "start", "length", _ids_crc32(), *placement_cols, "token_ids"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labels of two thirds of the documents and score every document."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "insults", "threats"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten neighbors of every hundredth embedding, by integer inner product."""

    def to_fixed_point(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * 1024))

    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", to_fixed_point).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def quality_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes its language and source thresholds."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    results = evaluate_quality(read_table(spark, folder, "documents"))
    return results.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a document hashes to ``fold`` among ``of`` folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _ids_crc32() -> Column:
    return crc32("token_ids").alias("ids_crc32")
