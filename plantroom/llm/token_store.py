"""Token IDs stored in raw binary shards, with a minimal perfect hash index on ``doc_id``.

A store is a directory containing:

- ``shards/*.bin``: raw little-endian token IDs, in ascending order of ``doc_id``;
- ``index/*.mph``: one file per hash partition (``share``) of the keys, with a header, a
  `PerfectHash` and one record per slot holding the key's fingerprint and token location;
- ``catalog/``: the same locations as a Parquet table, used for full scans;
- ``manifest.json``: the token dtype and the committed files. It is written last.

Each task attempt writes to a unique file name, and the manifest lists only the attempts that
Spark accepted, so losing an executor leaves at worst an orphaned file.
"""

from __future__ import annotations

import math
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64

from plantroom.llm.perfect_hash import PerfectHash
from plantroom.llm.support.arrays import mix64
from plantroom.llm.support.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    shuffle_partitions,
    split_runs,
    split_text_blocks,
    total_text_bytes,
    select_id_and_text,
)
from plantroom.llm.tokenizing import DocumentEncoder
from plantroom.runtime import files

SHARD_TEXT_BYTES = 1 << 30
KEYS_PER_INDEX_FILE = 1 << 20

_HEADER = struct.Struct("<8sQ")
_MAGIC = b"TOKMPH01"
_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<u4")]
)
_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_CATALOG_SCHEMA = f"{_LOCATION_SCHEMA}, file string"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"
# These seeds are distinct from those used by any level of a perfect hash.
_FINGERPRINT_SEED, _SHARE_SEED = -2, -3
# Reads are coalesced for documents that start in the same block of this many tokens.
_TOKENS_PER_READ = 1 << 20


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    end_id: int,
    num_shards: int | None = None,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write a store to the new directory ``store_dir``.

    Every row is stored. An empty text is stored as just ``end_id``, and null IDs sort last. Rows
    with the same ID are ordered by a hash of their text, and the index points to the first;
    `TokenStore.scan` returns them all. ``num_shards`` defaults to the number of shuffle
    partitions, or more if a shard would hold over `SHARD_TEXT_BYTES` of text.
    """
    spark = docs.sparkSession
    encoder = DocumentEncoder.load(spark, tokenizer_file, end_id)
    uri = files.qualify_path(spark, store_dir)
    num_shards = num_shards or max(
        shuffle_partitions(spark), total_text_bytes(docs) // SHARD_TEXT_BYTES + 1
    )
    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    texts_df = select_id_and_text(docs).withColumn("tie", xxhash64("text"))
    sorted_df = texts_df.repartitionByRange(
        num_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    locations_df = map_batches(
        sorted_df, partial(_write_shard, uri, encoder), _CATALOG_SCHEMA
    )
    locations_df.write.parquet(f"{store_dir}/catalog")

    catalog_df = _read_catalog(spark, store_dir)
    shard_stats = sorted(
        catalog_df.groupBy("shard", "file")
        .agg(F.sum("n_tokens"), F.count("*"))
        .collect()
    )
    shard_starts = accumulate(
        (n_tokens for _, _, n_tokens, _ in shard_stats), initial=0
    )
    num_index_partitions = max(
        len(shard_stats),
        math.ceil(sum(row[-1] for row in shard_stats) / KEYS_PER_INDEX_FILE),
        1,
    )
    manifest = {
        "dtype": encoder.dtype,
        "end_id": end_id,
        "shards": {
            row.shard: (row.file, start)
            for row, start in zip(shard_stats, shard_starts)
        },
        "index_files": _write_index(catalog_df, uri, num_index_partitions),
    }
    files.read_or_create_json(spark, f"{store_dir}/manifest.json", lambda: manifest)
    return TokenStore.open(spark, store_dir)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. Output rows have ``doc_id``, ``start`` (the global token offset),
    ``n_tokens`` and ``token_ids``, serialized as little-endian unsigned 32-bit integers.
    """

    folder: str
    uri: str
    dtype: np.dtype
    # Each shard's file and the total token count of all preceding shards.
    shards: dict[int, tuple[str, int]]
    # The index file for each hash partition, or None if the partition is empty.
    index_files: list[str | None]

    @classmethod
    def open(cls, spark: SparkSession, store_dir: str) -> TokenStore:
        manifest = files.read_json(spark, f"{store_dir}/manifest.json")
        shards = {
            int(shard_id): tuple(shard)
            for shard_id, shard in manifest["shards"].items()
        }
        uri = files.qualify_path(spark, store_dir)
        dtype = np.dtype(manifest["dtype"])
        return cls(store_dir, uri, dtype, shards, manifest["index_files"])

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token IDs, or None. Reads the files directly, without a Spark job."""
        key = np.array([doc_id], np.int64)
        matched_keys, records = self._locate(
            int(_index_partition_ids(key, len(self.index_files))[0]), key
        )
        if not len(matched_keys):
            return None
        _, shard, offset, n_tokens = records[0].tolist()
        with _open_input(f"{self.uri}/{self.shards[shard][0]}") as shard_file:
            return self._read_ids(shard_file, offset, n_tokens)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return the document for each distinct ``doc_id``, skipping null and unknown IDs."""

        def locate(share: int, batches: Batches) -> Iterator[Columns]:
            for lookup_keys in _iter_column_chunks(
                batches, "doc_id", KEYS_PER_INDEX_FILE
            ):
                matched_keys, records = self._locate(share, lookup_keys)
                yield matched_keys, *(
                    records[name].copy() for name in ("shard", "offset", "n_tokens")
                )

        distinct_df = keys.select(col("doc_id").cast("long")).dropna().distinct()
        partitioned_df = _with_index_partition(distinct_df, len(self.index_files))
        return self._read(
            map_groups(partitioned_df, "share", [], locate, _LOCATION_SCHEMA)
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        """Return all stored rows."""
        return self._read(_read_catalog(spark, self.folder).drop("file"))

    def _locate(self, share: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in index partition ``share``, returning the matched keys and their records."""
        empty_result = keys[:0], np.empty(0, _RECORD_DTYPE)
        if self.index_files[share] is None:
            return empty_result
        uri = f"{self.uri}/{self.index_files[share]}"
        perfect_hash, records_offset = _read_perfect_hash(uri)
        slots = perfect_hash.slots(keys)
        keys, slots = keys[slots >= 0], slots[slots >= 0]
        if not len(keys):
            return empty_result
        min_slot = int(slots.min())
        record_size = _RECORD_DTYPE.itemsize
        with _open_input(uri) as index_file:
            buffer = index_file.read_at(
                (int(slots.max()) + 1 - min_slot) * record_size,
                records_offset + min_slot * record_size,
            )
        records = np.frombuffer(buffer, _RECORD_DTYPE)[slots - min_slot]
        is_match = records["fingerprint"] == mix64(keys, _FINGERPRINT_SEED)
        return keys[is_match], records[is_match]

    def _read(self, locations_df: DataFrame) -> DataFrame:
        num_tasks = max(len(self.shards), 1)
        return map_groups(
            locations_df,
            "shard",
            ["offset"],
            self._read_shard,
            _DOCUMENT_SCHEMA,
            num_tasks,
        )

    def _read_shard(self, shard: int, batches: Batches) -> Iterator[Columns]:
        path, shard_start = self.shards[shard]
        with _open_input(f"{self.uri}/{path}") as shard_file:
            for batch in batches:
                for block in split_runs(
                    batch, batch["offset"].to_numpy() // _TOKENS_PER_READ
                ):
                    offsets, lengths = (
                        block["offset"].to_numpy(),
                        block["n_tokens"].to_numpy(),
                    )
                    starts = offsets - offsets[0]
                    ids = self._read_ids(
                        shard_file, int(offsets[0]), int(starts[-1] + lengths[-1])
                    )
                    doc_tokens = [
                        ids[start : start + length].tobytes()
                        for start, length in zip(starts, lengths)
                    ]
                    yield block["doc_id"], shard_start + offsets, lengths, doc_tokens

    def _read_ids(
        self, shard_file: pa.NativeFile, offset: int, count: int
    ) -> np.ndarray:
        buffer = shard_file.read_at(
            count * self.dtype.itemsize, offset * self.dtype.itemsize
        )
        return np.frombuffer(buffer, self.dtype, count).astype("<u4")


def _write_shard(
    uri: str, encoder: DocumentEncoder, batches: Batches
) -> Iterator[Columns]:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    path = f"shards/{shard:06d}-{uuid.uuid4().hex}.bin"
    with _open_output(f"{uri}/{path}") as shard_file:
        for block in split_text_blocks(batches):
            ids, offsets = encoder.encode(block["text"])
            shard_file.write(ids.tobytes())
            location_cols = (
                [shard] * len(block),
                tokens_written + offsets[:-1],
                np.diff(offsets),
            )
            yield block["doc_id"], *location_cols, [path] * len(block)
            tokens_written += len(ids)


def _write_index(
    catalog_df: DataFrame, uri: str, num_partitions: int
) -> list[str | None]:
    first_location = F.min(F.struct("shard", "offset", "n_tokens")).alias("place")
    locations_df = (
        catalog_df.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(first_location)
        .select("doc_id", "place.*")
    )
    write_fn = partial(_write_index_file, uri)
    schema = "share int, file string"
    paths = dict(
        map_groups(
            _with_index_partition(locations_df, num_partitions),
            "share",
            [],
            write_fn,
            schema,
        ).collect()
    )
    return [paths.get(partition_id) for partition_id in range(num_partitions)]


def _write_index_file(uri: str, share: int, batches: Batches) -> Iterator[Columns]:
    locations = pa.Table.from_batches(batches)
    keys = locations["doc_id"].to_numpy()
    perfect_hash = PerfectHash.build(keys)
    records = np.empty(len(keys), _RECORD_DTYPE)
    slots = perfect_hash.slots(keys)
    records["fingerprint"][slots] = mix64(keys, _FINGERPRINT_SEED)
    for name in ("shard", "offset", "n_tokens"):
        records[name][slots] = locations[name].to_numpy()
    path = f"index/{share:06d}-{uuid.uuid4().hex}.mph"
    hash_bytes = perfect_hash.to_bytes()
    with _open_output(f"{uri}/{path}") as index_file:
        index_file.write(
            _HEADER.pack(_MAGIC, len(hash_bytes)) + hash_bytes + records.tobytes()
        )
    yield [share], [path]


def _index_partition_ids(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    return (mix64(keys, _SHARE_SEED) % np.uint64(num_partitions)).astype(np.int32)


def _with_index_partition(df: DataFrame, num_partitions: int) -> DataFrame:
    def add_partition_id(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield *batch.columns, _index_partition_ids(
                batch["doc_id"].to_numpy(), num_partitions
            )

    return map_batches(df, add_partition_id, df.withColumn("share", lit(0)).schema)


def _iter_column_chunks(
    batches: Batches, column: str, chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield a column's values in arrays of roughly ``chunk_size`` elements."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(batch[column].to_numpy())
        if sum(map(len, buffer)) >= chunk_size:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


@lru_cache(maxsize=64)
def _read_perfect_hash(uri: str) -> tuple[PerfectHash, int]:
    """Return an index file's perfect hash function and the byte offset of its first record."""
    with _open_input(uri) as index_file:
        magic, size = _HEADER.unpack(index_file.read(_HEADER.size))
        if magic != _MAGIC:
            raise ValueError(f"{uri} is not the index of a token store")
        return PerfectHash.from_bytes(index_file.read(size)), _HEADER.size + size


def _read_catalog(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_CATALOG_SCHEMA).parquet(f"{store_dir}/catalog")


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _open_input(uri: str) -> pa.NativeFile:
    fs, path = _file_system(uri)
    return fs.open_input_file(path)


def _open_output(uri: str) -> pa.NativeFile:
    fs, path = _file_system(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path)
