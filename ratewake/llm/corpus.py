"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ratewake.operators.frames import repartition_if_small
from ratewake.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))


def read_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning across all cores if it has only a few small files."""
    df = read_corpus(spark, data_dir, table)
    return repartition_if_small(df, df.columns[0])
