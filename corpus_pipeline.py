"""Five-stage pipeline that turns raw documents into shuffled training shards::

    spark-submit corpus_pipeline.py --data /lake/data --output /lake/corpus/run-1

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame``, where ``sf_dir`` is the data directory. The first
four preserve their input columns and values; the last adds ``shard`` and ``slot``, overwriting any existing
columns with those names. Every stage accepts an empty DataFrame.
"""

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from ratewake.llm import decontamination, language, mixing, near_copies, sharding
from ratewake.llm.corpus import read_corpus, read_repartitioned
from ratewake.operators.frames import named, unique_column_name
from ratewake.session import build_session
from ratewake.sources.files import Location


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents it cannot confidently classify.

    Texts that are null, contain no letters or are mostly in another script are dropped. Unlabelled documents are
    classified by their text like any other.
    """
    return language.filter_by_language(
        docs, language.fit_languages(docs, language.load_multilingual_vocabulary())
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return near_copies.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    benchmark_items = decontamination.prepare_benchmark_items(
        read_corpus(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark_items)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source in proportion to the square root of its size, then shuffle the result.

    Documents with a null source are treated as a separate source. Upsampled copies keep the original document id.
    """
    mix_columns = ["doc_id", "text", "source"]
    extras_column = unique_column_name("others", docs)
    packed_df = docs.select(
        *mix_columns,
        struct(
            *(named(name) for name in docs.columns if name not in mix_columns)
        ).alias(extras_column),
    )
    mixed_df = mixing.mix_sources(packed_df, mixing.tempered_weights())
    return mixed_df.select(*mix_columns, f"{extras_column}.*").select(
        *map(named, docs.columns)
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard by id, with a slot in that shard that follows the mixing stage's shuffle order."""
    return sharding.assign_shards(
        docs, identity=mixing.IDENTITY_COLUMNS, seed=mixing.SEED
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("sharding", assign_shards),
]


def _has_success_marker(directory: Location) -> bool:
    return (directory / "_SUCCESS").exists()


def _resolve_output_dir(output: Location, name: str) -> Location:
    """Return the first of ``name``, ``name.2``, ``name.3``, ... that is complete or does not exist yet."""
    candidates = (
        output / (f"{name}.{attempt}" if attempt > 1 else name) for attempt in count(1)
    )
    return next(
        directory
        for directory in candidates
        if _has_success_marker(directory) or not directory.exists()
    )


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet under ``output_dir`` (a shared scratch directory by default) and read
    back by the next stage, so losing an executor recomputes at most part of one stage. If the whole application
    fails, rerun it on the same input with ``resume`` to reuse the completed stages. Without ``resume``, existing
    output from an earlier run raises an error.
    """
    output = Location.given_or_scratch(spark, output_dir)
    docs = read_repartitioned(spark, sf_dir, "documents")
    for index, (name, stage) in enumerate(STAGES, start=1):
        stage_dir = (
            _resolve_output_dir(output, f"{index}_{name}")
            if resume
            else output / f"{index}_{name}"
        )
        if not (resume and _has_success_marker(stage_dir)):
            stage(spark, docs, sf_dir).write.parquet(stage_dir.uri)
        docs = spark.read.parquet(stage_dir.uri)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="a folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result of every stage"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="continue the interrupted run in the output folder",
    )
    args = parser.parse_args()
    print(
        run(build_session(), args.data, args.output, resume=args.resume).count(),
        "rows were sharded",
    )


if __name__ == "__main__":
    main()
