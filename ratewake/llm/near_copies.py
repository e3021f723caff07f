"""Near-duplicate detection with SimHash: documents are grouped into connected components of similar fingerprints."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    lower,
    lpad,
    min_by,
    struct,
)
from xxhash import xxh64_intdigest

from ratewake.llm.components import connected_components
from ratewake.llm.corpus import read_repartitioned
from ratewake.llm.hamming import BITS, find_hamming_edges
from ratewake.llm.rows import (
    max_group_size,
    row_hash,
    materialize_with_row_ids,
    text_or_empty,
)
from ratewake.llm.words import chunk_text
from ratewake.operators.frames import named
from ratewake.operators.lookup import Lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def _shingle_hashes(text: str, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all shingles, one text chunk at a time. On bytes, lower() and split() are ASCII-only."""
    words, has_shingles = [], False
    for chunk in chunk_text(text):
        words += chunk.encode().lower().split()
        if (num_shingles := len(words) - shingle_words + 1) > 0:
            shingles = map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", num_shingles
            )
            words, has_shingles = words[num_shingles:], True
    if words and not has_shingles:
        yield np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], "<u8")


def _fingerprint(text: str, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for hashes in _shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text column's 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each time. A text
    shorter than one shingle is treated as a single shingle; a null text or one with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return compute_fingerprints(text_or_empty(text))


def _group_near_duplicates(
    df: DataFrame, key: str, fingerprint: Column, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint`` with its group's ``size`` and ``first`` key and fingerprint."""
    fingerprints_df = materialize_with_row_ids(
        df.select(named(key).alias("key"), fingerprint.alias("fingerprint")), "serial"
    )
    components = connected_components(
        find_hamming_edges(fingerprints_df, max_distance)
    ).renamed(node="fingerprint")
    labelled_df = components.join(
        fingerprints_df, "fingerprint", spread_by="serial"
    ).withColumn("component", coalesce("component", "fingerprint"))
    sort_key = struct(col("key").isNull().alias("is_missing"), "key", "fingerprint")
    groups_df = labelled_df.groupBy("component").agg(
        F.min(sort_key).alias("first"), count("*").alias("size")
    )
    return (
        Lookup.of(groups_df.filter(col("size") > 1))
        .join(labelled_df, "component", spread_by="serial")
        .withColumns(
            {"first": coalesce("first", sort_key), "size": coalesce("size", lit(1))}
        )
    )


def find_near_duplicates(
    df: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``component_id`` (the smallest key in its group) and ``group_size``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Texts are read once and never
    shuffled, and fingerprints are deduplicated for the search. Texts with no words form a regular group. Duplicate
    rows are all counted; a null key becomes the ``component_id`` only if its group has no non-null key.
    """
    return _group_near_duplicates(
        df, key, simhash(text, shingle_words), max_distance
    ).select(
        col("key").alias(key),
        "fingerprint",
        col("first.key").alias("component_id"),
        col("size").alias("group_size"),
    )


def drop_near_duplicates(
    df: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`find_near_duplicates` group: the one with the smallest key.

    Ties between duplicate keys are broken by fingerprint, then by a hash of all columns.
    """
    fingerprint = simhash(text, shingle_words)
    grouped_df = _group_near_duplicates(df, key, fingerprint, max_distance)
    is_first = col("key").eqNullSafe(col("first.key")) & (
        col("fingerprint") == col("first.fingerprint")
    )
    if max_group_size(df, [key]) <= 1:
        duplicates = Lookup.of(
            grouped_df.filter(~is_first).select(col("key").alias(key))
        )
        return duplicates.join(
            df, key, "left_anti", spread_by=named(key), match_nulls=True
        )
    join_keys = ["key", "fingerprint"]
    packed_df = df.select(
        named(key), fingerprint, struct("*"), row_hash(df.columns)
    ).toDF(*join_keys, "row", "hash")
    deduped_df = packed_df.groupBy(*join_keys).agg(min_by("row", "hash").alias("row"))
    duplicates = Lookup.of(grouped_df.filter(~is_first).select(*join_keys).distinct())
    return duplicates.join(
        deduped_df, join_keys, "left_anti", spread_by="key", match_nulls=True
    ).select("row.*")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = find_near_duplicates(read_repartitioned(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )
