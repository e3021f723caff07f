import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from ratewake.llm.corpus import read_corpus
from ratewake.llm.mixing import fixed_weights, mix_sources, source_mix, tempered_weights
from ratewake.llm.rows import row_hash
from tests.llm.samples import (
    assert_efficient_native_plan,
    assert_extra_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, collect_sorted_tuples

SCHEMA = "doc_id long, text string, source string"


def poisson_quantile(rate: float, probability: float) -> int:
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_sample_counts_match_inverse_poisson_cdf_and_source_weights(spark, either_join):
    sources = ["big"] * 3000 + [None] * 400 + ["tiny"] * 2 + ["unwanted"] * 50
    docs_df = table(
        spark,
        SCHEMA,
        [(doc_id, "abc", source) for doc_id, source in enumerate(sources)],
    )
    weights = fixed_weights({"big": 1, None: 1, "tiny": 2, "absent": 5})
    mixed_df = mix_sources(docs_df, weights, size=lit(1), budget=4000)
    actual = collect_sorted_tuples(mixed_df, "doc_id", "copy", "source")

    rates = {"big": 1 / 3, None: 2.5, "tiny": 1000}
    sampling_hash = xxhash64(
        lit("count 0"), row_hash(["doc_id", "text"]), lit(0).cast("long")
    )
    uniform_samples = collect_as_dict(
        docs_df.withColumn("uniform", shiftrightunsigned(sampling_hash, 11) / 2**53),
        "doc_id",
        "uniform",
    )
    assert actual == [
        (doc_id, copy_index, source)
        for doc_id, source in enumerate(sources)
        if source in rates
        for copy_index in range(
            poisson_quantile(rates[source], uniform_samples[doc_id])
        )
    ]
    assert Counter(row[2] for row in actual) == pytest.approx(
        {"big": 1000, None: 1000, "tiny": 2000}, rel=0.12
    )
    assert_efficient_native_plan(mixed_df)


def test_global_order_depends_on_seed_but_not_partitioning(spark):
    docs_df = table(
        spark,
        SCHEMA,
        [(doc_id, "abc", f"source {doc_id // 100}") for doc_id in range(300)],
    )

    def collect_shuffled(df, seed):
        return (
            mix_sources(df, tempered_weights(), seed=seed)
            .select("shuffle_key", "doc_id")
            .collect()
        )

    baseline = collect_shuffled(docs_df, 1)
    assert baseline == sorted(baseline) == collect_shuffled(docs_df.repartition(7), 1)
    assert len({row.doc_id // 100 for row in baseline[:30]}) == 3
    assert [row.doc_id for row in baseline] != [
        row.doc_id for row in collect_shuffled(docs_df, 2)
    ]


def test_samples_duplicate_and_edge_case_rows_independently(spark):
    edge_case_rows = [(None, None, None)] * 900 + [
        (1, "", "a"),
        (2, "long " * 200_000, "b"),
    ]
    mixed_df = mix_sources(
        with_conflicting_columns(table(spark, SCHEMA, edge_case_rows), "rate", "copy"),
        tempered_weights(1),
    )
    copy_index_counts = Counter(
        copy_index
        for copy_index, in collect_sorted_tuples(
            mixed_df.filter("doc_id is null"), "copy"
        )
    )
    assert copy_index_counts[0] == pytest.approx(900 * (1 - math.exp(-1)), rel=0.1)
    assert mixed_df.select("shuffle_key").distinct().count() == mixed_df.count()
    assert_extra_columns_preserved(mixed_df)


def test_high_upsampling_rate_emits_all_copies(spark):
    mixed_df = mix_sources(
        table(spark, SCHEMA, [(1, "a", "only")]),
        tempered_weights(),
        size=lit(1),
        budget=20_000,
    )
    copy_indices = [
        copy_index for copy_index, in collect_sorted_tuples(mixed_df, "copy")
    ]
    assert copy_indices == list(range(len(copy_indices))) and len(
        copy_indices
    ) == pytest.approx(20_000, rel=0.03)


def test_empty_input_or_weights_return_no_rows(spark):
    assert mix_sources(table(spark, SCHEMA, []), tempered_weights()).count() == 0
    assert (
        mix_sources(table(spark, SCHEMA, [(1, "a", "b")]), fixed_weights({})).count()
        == 0
    )
    with pytest.raises(ValueError):
        fixed_weights({"a": -1})


def test_corpus_sources_are_weighted_by_square_root_of_size(spark, small_dir):
    sizes = Counter()
    for source, text in collect_sorted_tuples(
        read_corpus(spark, small_dir, "documents"), "source", "text"
    ):
        sizes[source] += len(text.encode()) + 1
    total_weight = sum(map(math.sqrt, sizes.values()))
    expected_rates = {
        source: math.sqrt(size) / total_weight * sizes.total() / size
        for source, size in sizes.items()
    }
    assert collect_as_dict(
        source_mix(spark, small_dir), "source", "rate"
    ) == pytest.approx(expected_rates)
