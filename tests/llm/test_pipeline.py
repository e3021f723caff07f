from collections import Counter

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from ratewake.llm.corpus import SCHEMAS, read_corpus
from tests.llm.samples import (
    assert_extra_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

BENCHMARK_TEXT = generate_text(1, 40)
CLEAN_DOCS = [
    (doc_id, generate_text(100 + doc_id, 300), "aa", f"source {doc_id % 3}", None)
    for doc_id in range(60)
]
CLEAN_DOCS += [
    (60, generate_text(2, 300), None, None, None),
    (None, generate_text(3, 300), "aa", "source 0", 1),
]
CLEAN_DOCS += [(61, generate_text(4, 200_000), "aa", "source 0", 1)]
NON_ALPHABETIC_DOCS = [
    (70, None, "aa", "source 0", 0),
    (71, "", None, None, 0),
    (72, "12 34", "aa", "source 1", 5),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (80, CLEAN_DOCS[1][1].upper(), "aa", "source 2", None),
    (81, CLEAN_DOCS[-1][1] + " ka", "aa", None, None),
]
CONTAMINATED_DOCS = [
    (
        90,
        f"{generate_text(5, 200)} {BENCHMARK_TEXT} {generate_text(6, 50)}",
        "aa",
        "source 1",
        None,
    )
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(
        spark,
        SCHEMAS["documents"],
        CLEAN_DOCS + NON_ALPHABETIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    table(
        spark, SCHEMAS["benchmark"], [(1, BENCHMARK_TEXT), (2, generate_text(7, 30))]
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, data_dir, tmp_path):
    sharded_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    stage_dirs = sorted(tmp_path.iterdir())
    language_filtered, deduplicated, decontaminated, mixed = (
        Counter(collect_sorted_tuples(spark.read.parquet(str(stage_dir))))
        for stage_dir in stage_dirs[:4]
    )
    assert language_filtered == Counter(CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS)
    assert deduplicated == Counter(CLEAN_DOCS + CONTAMINATED_DOCS)
    assert decontaminated == Counter(CLEAN_DOCS)
    assert set(mixed) < set(CLEAN_DOCS) and max(mixed.values()) > 1
    assert Counter(row[:-2] for row in collect_sorted_tuples(sharded_df)) == mixed

    files = sorted(stage_dirs[3].glob("*.parquet"))
    shuffled_ids = [
        row.doc_id
        for file in files
        for row in spark.read.parquet(str(file)).select("doc_id").collect()
    ]
    shard_assignments = collect_sorted_tuples(sharded_df, "shard", "slot", "doc_id")
    shard_by_doc_id = {doc_id: shard for shard, _, doc_id in shard_assignments}
    assert [doc_id for *_, doc_id in shard_assignments] == sorted(
        shuffled_ids, key=shard_by_doc_id.get
    )


def test_resume_runs_only_incomplete_stages(spark, data_dir, tmp_path, monkeypatch):
    started_stages = []

    def make_drop_stage(doc_id: int):
        return lambda spark, docs_df, input_dir: started_stages.append(
            doc_id
        ) or docs_df.filter(docs_df.doc_id != doc_id)

    stages = [(f"drop{doc_id}", make_drop_stage(doc_id)) for doc_id in (1, 2, 3)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:1])
    first_run_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    (tmp_path / "2_drop2").mkdir()
    (partial_file := tmp_path / "2_drop2" / "part-0.parquet").write_text(
        "made up for the test: a file that was cut off"
    )

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    for _ in range(2):
        resumed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path), resume=True)
        assert collect_sorted_tuples(resumed_df, "doc_id") == collect_sorted_tuples(
            first_run_df.filter("doc_id NOT IN (2, 3)"), "doc_id"
        )
    assert started_stages == [1, 2, 3] and partial_file.exists()
    with pytest.raises(AnalysisException):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, data_dir, name, stage
):
    output_columns = (
        "score",
        "lang_pred",
        "fingerprint",
        "leaks",
        "rate",
        "copy",
        "shuffle_key",
    )
    docs_df = with_conflicting_columns(
        read_corpus(spark, data_dir, "documents"), *output_columns
    )
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.columns == docs_df.columns + ["shard", "slot"] * (
        name == "sharding"
    )
    assert_extra_columns_preserved(
        result_df.filter(
            " AND ".join(f"{column} = 'extra'" for column in output_columns)
        )
    )
    assert stage(spark, table(spark, SCHEMAS["documents"], []), data_dir).count() == 0
