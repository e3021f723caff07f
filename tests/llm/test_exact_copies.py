import pytest
from pyspark.sql.functions import octet_length

from ratewake.llm.exact_copies import (
    EXACT_DUPLICATE_GROUPS_SQL,
    drop_exact_duplicates,
    exact_dedup,
    find_exact_duplicates,
    md5_bytes,
)
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    largest_task_share,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_duckdb_query, collect_sorted_tuples

LONG_TEXT = "word " * 300_000
RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def colliding_hash(content):
    return octet_length(content).cast("string").cast("binary")


@pytest.mark.parametrize("content_hash", [md5_bytes, colliding_hash])
def test_groups_only_identical_bytes_despite_hash_collisions(
    spark, either_join, content_hash
):
    texts = [
        "same",
        "Same",
        "same",
        "sam ",
        None,
        "",
        LONG_TEXT + "a",
        LONG_TEXT + "b",
        LONG_TEXT + "a",
        "unique",
        "Same",
    ]
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, texts), content_hash=content_hash),
        *RESULT_COLUMNS,
    ) == [
        (0, 0, 2, True),
        (1, 1, 2, True),
        (2, 0, 2, False),
        (3, 3, 1, True),
        (4, 4, 2, True),
        (5, 4, 2, False),
        (6, 6, 2, True),
        (7, 7, 1, True),
        (8, 6, 2, False),
        (9, 9, 1, True),
        (10, 1, 2, False),
    ]


def test_handles_null_keys_and_duplicate_rows(spark):
    docs_df = table(
        spark,
        "doc_id long, text string",
        [(None, "a"), (5, "a"), (5, "a"), (3, "a"), (None, "b")],
    )
    assert collect_sorted_tuples(
        find_exact_duplicates(docs_df, keep="largest"), *RESULT_COLUMNS
    ) == [
        (None, None, 1, True),
        (None, 5, 4, False),
        (3, 5, 4, False),
        (5, 5, 4, True),
        (5, 5, 4, True),
    ]


@pytest.mark.parametrize("repeats", [1, 2])
def test_keeps_one_complete_row_per_duplicate_group(spark, repeats):
    records = [(None, "a"), (5, "a"), (3, "a"), (4, None), (6, "")] * repeats
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", records), "kept"
    )
    assert collect_sorted_tuples(
        drop_exact_duplicates(docs_df), "doc_id", "text", "kept"
    ) == [(3, "a", "extra"), (4, None, "extra")]
    assert collect_sorted_tuples(
        drop_exact_duplicates(docs_df, keep="largest"), "doc_id", "text"
    ) == [(5, "a"), (6, "")]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    assert_extra_columns_preserved(
        find_exact_duplicates(
            with_conflicting_columns(
                documents(spark, ["a", "a", "b"]), "keep_id", "kept"
            )
        )
    )
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_corpus_groups_match_reference_sql(spark, small_dir):
    assert_same_rows(
        exact_dedup(spark, small_dir),
        run_duckdb_query(small_dir, EXACT_DUPLICATE_GROUPS_SQL),
    )


def test_hot_key_does_not_skew_partitions(spark, as_if_large):
    result_df = find_exact_duplicates(
        table(spark, "doc_id long, text string", [(7, "copy")] * 900)
    )
    assert (
        collect_sorted_tuples(result_df, *RESULT_COLUMNS) == [(7, 7, 900, True)] * 900
    )
    assert largest_task_share(result_df) < 0.5
