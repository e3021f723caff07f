"""Mix sources to target weights by Poisson resampling, using only built-in expressions.

A source of a given ``size`` with a target size of ``weight * budget`` is sampled at rate ``weight * budget / size``.
Each document is hashed to a uniform value, and the inverse Poisson CDF for that rate maps the value to a number of
copies. The result is independent of partitioning, so task retries are deterministic.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    map_from_arrays,
    octet_length,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from ratewake.llm.corpus import read_corpus
from ratewake.llm.rows import (
    range_bucket,
    with_duplicate_index,
    replicate,
    row_hash,
    shuffle_key,
    partition_count,
)
from ratewake.operators.frames import named, size_in_bytes, unique_column_name
from ratewake.operators.lookup import Lookup
from ratewake.session import materialize_and_measure

# Maps a source's name and size to its relative weight.
type Weighting = Callable[[Column, Column], Column]

SEED = 0
IDENTITY_COLUMNS = ("doc_id", "text")


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weight sources by name. The None key applies to rows with a null source; unlisted sources get ``default``."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights cannot be negative")
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }

    def get_weight(source: Column, size: Column) -> Column:
        weight_map = map_from_arrays(
            lit(list(named_weights)).cast("array<string>"),
            lit(list(named_weights.values())),
        )
        source_weight = coalesce(
            try_element_at(weight_map, source.cast("string")), lit(float(default))
        )
        return when(source.isNull(), float(weights.get(None, default))).otherwise(
            source_weight
        )

    return get_weight


def tempered_weights(temperature: float = 2.0) -> Weighting:
    """Weight sources by ``size ** (1 / temperature)``: 1 keeps the original mix, and higher values flatten it."""
    return lambda source, size: F.pow(size, 1 / temperature)


def _with_poisson_cdf(rates_df: DataFrame) -> DataFrame:
    """Add a Poisson ``cdf`` array, starting at count ``least``, to each ``(source, target_weight, rate)`` row.

    The truncated tails have probability below 2 ** -53, the resolution of the uniform values. Probabilities are
    accumulated in log space from ``P(k) / P(k - 1) = rate / k`` to stay numerically stable at large rates.
    """
    rate, count = col("rate"), col("count")
    half_width = 9 * sqrt(rate) + 24
    min_count = greatest(floor(rate - half_width), lit(0))
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy(count).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    log_ratio = when(count > min_count, log(rate / count)).otherwise(0.0)
    return (
        rates_df.withColumn(
            "count", explode(sequence(min_count, ceil(rate + half_width)))
        )
        .withColumn("mass", exp(F.sum(log_ratio).over(cumulative_window)))
        .withColumn("below", F.sum("mass").over(cumulative_window))
        .withColumn("cdf", col("below") / F.max("below").over(source_window))
        .groupBy(*rates_df.columns)
        .agg(F.min(count).alias("least"), sort_array(collect_list("cdf")).alias("cdf"))
    )


def mix_sources(
    df: DataFrame,
    weighting: Weighting,
    *,
    source: str = "source",
    identity: Sequence[str] = IDENTITY_COLUMNS,
    size: Column | None = None,
    budget: float | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Resample and globally shuffle the rows so that each source matches its target weight in expectation.

    Weights are fractions of ``size``, which defaults to the UTF-8 byte length of ``text`` plus one so that null and
    empty texts also count. ``budget`` is the expected total size and defaults to the input size. The ``identity``
    columns seed each row's copy count; the first should be the row ID. Adds the source's ``target_weight`` and
    ``rate``, a zero-based ``copy`` index, and the ``shuffle_key`` that the result is sorted by.

    Rows with a null source are treated as a separate source. Sources with a null or zero weight or size are
    dropped, and the remaining weights are normalized to sum to one. Duplicate rows are sampled independently.
    """
    size = coalesce(octet_length("text"), lit(0)) + 1 if size is None else size
    sizes_df = df.groupBy(named(source).alias("source")).agg(
        F.sum(size.cast("double")).alias("size"),
        size_in_bytes(df, *df.columns).alias("bytes"),
    )
    weight = when(col("size") > 0, weighting(col("source"), col("size")))
    weighted_df, totals = materialize_and_measure(
        sizes_df.withColumn("weight", when(weight > 0, weight)),
        weight=F.sum("weight"),
        size=F.sum("size"),
    )
    target_weight = col("weight") / (totals["weight"] or 1.0)
    rate = (
        target_weight
        * ((totals["size"] or 0.0) if budget is None else float(budget))
        / col("size")
    )
    rates_df = weighted_df.filter(rate > 0).select(
        "source", target_weight.alias("target_weight"), rate.alias("rate"), "bytes"
    )

    poisson_col = unique_column_name("poisson", df)
    dup_index_col = unique_column_name("repeat", df)
    min_count = col(poisson_col)["least"]
    cdf = col(poisson_col)["cdf"]
    poisson_struct = struct("least", "cdf", "bytes").alias(poisson_col)
    cdf_lookup = Lookup.of(
        _with_poisson_cdf(rates_df).select(
            "source", "target_weight", "rate", poisson_struct
        ),
        most=F.max(min_count + F.size(cdf)),
        result_bytes=F.sum(col("rate") * col(poisson_col)["bytes"]),
    ).renamed(source=source)

    sample_hash = xxhash64(lit(f"count {seed}"), row_hash(identity), dup_index_col)
    uniform = shiftrightunsigned(sample_hash, 11) / float(2**53)
    indexed_df = with_duplicate_index(
        df.drop("target_weight", "rate", "copy", "shuffle_key"),
        dup_index_col,
        identity[:1],
    )
    copy_counts_df = (
        cdf_lookup.join(
            indexed_df, source, "inner", spread_by=sample_hash, match_nulls=True
        )
        .withColumn("copy", explode(array(uniform)))
        .withColumn(
            "copy",
            min_count + F.size(F.filter(cdf, lambda cum_prob: cum_prob <= col("copy"))),
        )
        .drop(poisson_col)
    )
    sort_key = shuffle_key(identity, shiftleft(dup_index_col, 32) + col("copy"), seed)
    # The keys are uniform, so the partition bounds are known without the sampling pass of a global sort.
    num_partitions = partition_count(
        df.sparkSession, cdf_lookup.measured["result_bytes"] or 0
    )
    return (
        replicate(copy_counts_df, "copy", cdf_lookup.measured["most"] or 0)
        .withColumn("shuffle_key", sort_key)
        .drop(dup_index_col)
        .repartitionById(
            num_partitions, range_bucket(col("shuffle_key"), num_partitions)
        )
        .sortWithinPartitions("shuffle_key")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled, corpus-sized training set, weighting each source by the square root of its size in bytes."""
    return mix_sources(read_corpus(spark, data_dir, "documents"), tempered_weights())
