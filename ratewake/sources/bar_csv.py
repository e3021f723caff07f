"""Parse whole price CSV files into rows of string fields.

Spark's CSV reader assumes the same column order for all files and does not expose line numbers. Headers vary
between deliveries and rejected rows must be traceable to their lines, so files are parsed with column expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    col,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
)

from ratewake.datasets import TEXT, columns
from ratewake.functions.text import concat, empty_to_null
from ratewake.operators.frames import evaluate_once

# CSV header -> Bronze column name.
HEADER_TO_COLUMN = {
    "date": "observation_date",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
}

RAW_SCHEMA = columns(**dict.fromkeys(HEADER_TO_COLUMN.values(), TEXT))

_QUOTE = '"'
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def _split_csv_line(line: Column) -> Column:
    quote_aware_split = regexp_extract_all(concat(",", line), lit(_CSV_FIELD_PATTERN))
    return when(line.contains(_QUOTE), quote_aware_split).otherwise(split(line, ","))


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith(_QUOTE) & cell.endswith(_QUOTE) & (length(cell) > 1)
    unquoted = replace(
        substring(cell, 2, length(cell) - 2), lit(_QUOTE * 2), lit(_QUOTE)
    )
    return when(is_quoted, unquoted).otherwise(cell)


def split_bar_files(files: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per data line, with a 1-based ``row_seq`` and six fields in ``raw``.

    A file with no data lines yields one row with a null ``row_seq``, so it still gets a validation result.
    """
    passthrough_cols = [column for column in files.columns if column != "content"]
    text = regexp_replace("content", r"\A\uFEFF", "")
    header = transform(_split_csv_line(get("lines", 0)), _unquote)
    positions = transform(
        lit(list(HEADER_TO_COLUMN)),
        lambda name: array_position("header", name).cast("int"),
    )
    files = evaluate_once(files, lines=array_remove(split(text, r"\r?\n"), ""))
    files = evaluate_once(evaluate_once(files, header=header), positions=positions)
    lines_df = files.select(
        *passthrough_cols,
        "positions",
        posexplode_outer(F.slice("lines", 2, array_size("lines"))).alias(
            "index", "line"
        ),
    ).withColumn("cells", _split_csv_line(col("line")))
    cells = (
        get("cells", col("positions")[index] - 1)
        for index in range(len(HEADER_TO_COLUMN))
    )
    raw = struct(*(empty_to_null(_unquote(cell)) for cell in cells)).cast(RAW_SCHEMA)
    return lines_df.select(
        *passthrough_cols, (col("index") + 1).alias("row_seq"), raw.alias("raw")
    )
