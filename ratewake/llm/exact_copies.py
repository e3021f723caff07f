"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    md5,
    min_by,
    sha2,
    struct,
    unhex,
)

from ratewake.llm.corpus import read_corpus
from ratewake.llm.rows import max_group_size, row_hash, materialize_with_row_ids
from ratewake.operators.frames import named, prefilter_by_keys, unique_column_name
from ratewake.operators.lookup import Lookup

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def md5_bytes(content: Column) -> Column:
    return unhex(md5(content))


def _text_bytes(text: str) -> Column:
    return coalesce(named(text).cast("string"), lit("")).cast("binary")


def find_exact_duplicates(
    df: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    keep: Literal["smallest", "largest"] = "smallest",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` for each row's group of identical texts, and drop the text column.

    Texts that share a hash are grouped by their bytes, so a hash collision never merges different texts. Partial
    aggregation means each task shuffles a text at most once, and unique texts are not shuffled at all as long as
    the duplicate hashes fit in a broadcast. All other steps operate on hashes.

    Null text is treated as empty. A null key is kept only if its group has no other key. Duplicate rows all count
    towards the group size, and every row whose key equals ``keep_id`` is marked as kept.
    """
    base_names = "content", "digest", "serial", "variants"
    content_col, digest_col, row_id_col, variants_col = (
        unique_column_name(name, df) for name in base_names
    )
    hashed = (
        df.withColumn(content_col, _text_bytes(text))
        .withColumn(digest_col, content_hash(col(content_col)))
        .drop(text, "keep_id", "group_size", "kept")
    )
    keep_agg = {"smallest": F.min, "largest": F.max}[keep]

    def group_by_content(candidates: DataFrame) -> DataFrame:
        aggregates = keep_agg(named(key)).alias("keep_id"), count("*").alias(
            "group_size"
        )
        return candidates.groupBy(digest_col, content_col).agg(*aggregates)

    row_digests = materialize_with_row_ids(hashed.drop(content_col), row_id_col)
    duplicate_hashes = Lookup.of(
        row_digests.groupBy(digest_col)
        .count()
        .filter(col("count") > 1)
        .select(digest_col)
    )
    groups = Lookup.of(
        group_by_content(
            prefilter_by_keys(hashed, duplicate_hashes.rows, duplicate_hashes.size)
        )
        .groupBy(digest_col)
        .agg(
            keep_agg("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            count("*").alias(variants_col),
        )
        .filter(col("group_size") > 1),
        collisions=count_if(col(variants_col) > 1),
    )
    has_collision = coalesce(col(variants_col) > 1, lit(False))
    annotated = (
        groups.join(row_digests, digest_col, spread_by=row_id_col)
        .filter(~has_collision)
        .drop(row_id_col, variants_col)
    )
    if groups.measured["collisions"]:
        colliding_hashes = Lookup.of(
            groups.rows.filter(has_collision).select(digest_col)
        )
        colliding = colliding_hashes.join(
            hashed, digest_col, "left_semi", spread_by=named(key)
        )
        resolved = Lookup.of(group_by_content(colliding)).join(
            colliding, [digest_col, content_col], spread_by=named(key)
        )
        annotated = annotated.unionByName(resolved.drop(content_col))
    keep_id = coalesce("keep_id", named(key))
    return annotated.drop(digest_col).withColumns(
        {
            "keep_id": keep_id,
            "group_size": coalesce("group_size", lit(1)),
            "kept": keep_id.eqNullSafe(named(key)),
        }
    )


def drop_exact_duplicates(
    df: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by :func:`find_exact_duplicates`.

    Non-unique keys cannot identify the rows to drop. In that case all rows are grouped and a row hash breaks ties.
    """
    if max_group_size(df, [key]) <= 1:
        annotated = find_exact_duplicates(
            df.select(named(key), named(text)), key=key, text=text, keep=keep
        )
        keys_to_drop = Lookup.of(annotated.filter(~col("kept")).select(named(key)))
        return keys_to_drop.join(
            df, key, "left_anti", spread_by=named(key), match_nulls=True
        )
    keep_agg, null_rank = (
        (min_by, named(key).isNull())
        if keep == "smallest"
        else (max_by, named(key).isNotNull())
    )
    selected_row = keep_agg(
        struct("*"), struct(null_rank, named(key), row_hash(df.columns))
    )
    return (
        df.groupBy(md5_bytes(_text_bytes(text)), _text_bytes(text))
        .agg(selected_row.alias("row"))
        .select("row.*")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the largest id among documents with the same text, and the text's SHA-256."""
    text_sha256 = sha2(coalesce(col("text"), lit("")), 256).alias("text_sha256")
    documents = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "text", text_sha256
    )
    return find_exact_duplicates(documents, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
