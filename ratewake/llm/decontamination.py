"""Benchmark decontamination: BM25 retrieval over passages of training text, followed by n-gram overlap verification.

Items are indexed as entries of at most ``ENTRY_WORDS`` words. Texts are split into passages of twice that length
with 50% overlap, so any copy of an entry falls within one passage. A passage retrieves every entry for which it
reaches a minimum fraction of the entry's BM25 self-score. The item's question and answer are then matched word by
word against the context around that passage. Case, punctuation and whitespace are ignored.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sha2,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from ratewake.functions.numbers import total
from ratewake.llm.corpus import read_corpus, read_repartitioned
from ratewake.llm.rows import (
    row_hash,
    broadcast_with_code,
    text_or_empty,
    with_struct_fields,
)
from ratewake.llm.wand import BlockMaxIndex
from ratewake.llm.words import (
    ALPHANUMERIC_CATEGORIES,
    TokenizedTexts,
    split_batches,
    split_words,
)
from ratewake.operators.frames import named, union_all, unique_column_name
from ratewake.operators.lookup import Lookup
from ratewake.session import materialize, materialize_and_measure

ENTRY_WORDS = 64

# The index is broadcast and searched in shards of about this many words, roughly 50 MB each.
SHARD_WORDS = 500_000

# BM25 parameters: term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

_PASSAGES_PER_BATCH = 1024


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for reporting a leak. A word overlaps if it is part of a shared n-gram of ``run_words`` words.

    ``min_score``: the fraction of an entry's BM25 self-score that a passage must reach to retrieve it.
    ``min_overlap``: the fraction of words that must overlap in both the question and the answer.
    ``lone_overlap``, ``lone_words``: the overlap fraction and word count at which either part alone is sufficient.
    ``min_item_words``: shorter items are skipped because they occur in clean text by chance.
    """

    min_score: float = 0.4
    run_words: int = 3
    min_overlap: float = 0.5
    lone_overlap: float = 0.9
    lone_words: int = 13
    min_item_words: int = 4

    def __post_init__(self):
        if not 0 < self.min_score <= 1 or min(self.run_words, self.min_item_words) < 1:
            raise ValueError(
                "min_score must be above 0 and at most 1, and word counts must be positive"
            )

    def overlap(self, part: Sequence[int], context: Sequence[int]) -> float | None:
        """Return the fraction of overlapping words, or None if empty. Parts shorter than an n-gram must match whole."""
        if not part:
            return None
        n = min(self.run_words, len(part))
        context_ngrams = set(zip(*(context[i:] for i in range(n))))
        ngrams = enumerate(zip(*(part[i:] for i in range(n))))
        return len(
            {
                start + i
                for start, ngram in ngrams
                if ngram in context_ngrams
                for i in range(n)
            }
        ) / len(part)

    def confirms(
        self, parts: Sequence[Sequence[int]], overlaps: Sequence[float | None]
    ) -> bool:
        part_stats = [
            (len(part), ratio) for part, ratio in zip(parts, overlaps) if part
        ]
        has_strong_match = any(
            ratio >= self.lone_overlap and round(ratio * size) >= self.lone_words
            for size, ratio in part_stats
        )
        return has_strong_match or all(
            ratio >= self.min_overlap for _, ratio in part_stats
        )


def _passage_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and starting word offset of each passage."""
    counts = np.maximum((np.diff(offsets) - 1) // ENTRY_WORDS, np.diff(offsets) > 0)
    text_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        text_ids,
        offsets[text_ids]
        + (np.arange(len(text_ids)) - (np.cumsum(counts) - counts)[text_ids])
        * ENTRY_WORDS,
    )


class _IndexShard:
    """A subset of the benchmark items and the inverted index of their entries."""

    def __init__(self, items: pa.Table, postings: pa.Table):
        self._items = items.sort_by("item").combine_chunks()
        postings = postings.sort_by(
            [("own_score", "ascending"), ("item", "ascending"), ("entry", "ascending")]
        )
        item_ids = postings["item"].to_numpy()
        terms = postings["term"].combine_chunks().dictionary_encode()
        is_entry_start = (np.diff(item_ids, prepend=-1) != 0) | (
            np.diff(postings["entry"].to_numpy(), prepend=-1) != 0
        )
        self._item_of_entry = np.searchsorted(
            self._items["item"].to_numpy(), item_ids[is_entry_start]
        )
        self._terms = terms.dictionary
        self._index = BlockMaxIndex(
            terms.indices.to_numpy(),
            np.cumsum(is_entry_start) - 1,
            postings["impact"].to_numpy(),
        )
        parts = (self._items[name].combine_chunks() for name in ("question", "answer"))
        self._parts = [
            pa.ListArray.from_arrays(
                part.offsets, pc.index_in(part.values, self._terms)
            )
            for part in parts
        ]

    def _retrieved(
        self, terms: np.ndarray, offsets: np.ndarray, min_score: float
    ) -> Iterator[tuple]:
        """Yield ``(text index, passage start, item index, score)`` for each entry that a passage retrieves."""
        text_ids, starts = _passage_starts(offsets)
        for batch_start in range(0, len(text_ids), _PASSAGES_PER_BATCH):
            batch = slice(batch_start, batch_start + _PASSAGES_PER_BATCH)
            positions = starts[batch, None] + np.arange(2 * ENTRY_WORDS)
            in_text = positions < offsets[text_ids[batch] + 1, None]
            queries = np.where(
                in_text, terms.take(positions, mode="clip"), self._index.no_term
            )
            for query, entry, score in self._index.search(queries, min_score):
                yield int(text_ids[batch_start + query]), int(
                    starts[batch_start + query]
                ), int(self._item_of_entry[entry]), score

    def leaks(
        self, words: TokenizedTexts, thresholds: LeakThresholds
    ) -> list[list[tuple]]:
        """Return the confirmed items for each text, each at the earliest passage with the highest overlap."""
        terms = (
            pc.index_in(words.distinct, self._terms)
            .fill_null(self._index.no_term)
            .to_numpy()[words.codes]
        )
        best = {}
        for text_id, start, item, score in self._retrieved(
            terms, words.offsets, thresholds.min_score
        ):
            parts = [part[item].values.to_numpy().tolist() for part in self._parts]
            margin, (text_start, text_end) = (
                sum(map(len, parts)),
                words.offsets[text_id : text_id + 2].tolist(),
            )
            context = terms[
                max(start - margin, text_start) : min(
                    start + 2 * ENTRY_WORDS + margin, text_end
                )
            ].tolist()
            overlaps = [thresholds.overlap(part, context) for part in parts]
            rank = sum(filter(None, overlaps)), round(score, 6), -start
            if thresholds.confirms(parts, overlaps) and (
                (text_id, item) not in best or rank > best[text_id, item][0]
            ):
                best[text_id, item] = rank, (
                    start - text_start,
                    round(score, 6),
                    *overlaps,
                )
        leaks_by_text = [[] for _ in words.offsets[1:]]
        for (text_id, item), (_, evidence) in best.items():
            leaks_by_text[text_id].append(
                (self._items["item_id"][item].as_py(), *evidence)
            )
        return leaks_by_text


def _tokenize(text: str) -> Column:
    @arrow_udf("array<string>")
    def tokenize_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC_CATEGORIES)
        return pa.ListArray.from_arrays(
            words.offsets.astype(np.int32), words.distinct.take(words.codes)
        )

    return tokenize_batch(text_or_empty(text))


def prepare_benchmark_items(
    items: DataFrame,
    *,
    key: str = "item_id",
    question: str = "text",
    answer: str | None = None,
) -> DataFrame:
    """Return ``(item_id, question, answer)`` with both texts tokenized into words. Null texts become empty arrays.

    Without an ``answer`` column, each item is a completion task: the first half is the question, the rest the answer.
    """
    item_id = named(key).alias("item_id")
    question_words = _tokenize(question)
    if answer:
        return items.select(
            item_id, question_words.alias("question"), _tokenize(answer).alias("answer")
        )
    half = ceil(F.size("words") / 2).cast("int")
    return items.select(item_id, question_words.alias("words")).select(
        "item_id",
        F.slice("words", 1, half).alias("question"),
        F.slice("words", half + 1, half).alias("answer"),
    )


def _build_postings(items: DataFrame, entries: int, words: int) -> DataFrame:
    """Compute each term's ``impact`` per entry: its BM25 weight divided by the entry's self-score, ``own_score``."""
    entry_window = Window.partitionBy("item", "entry")
    term_frequencies = materialize(
        items.select(
            "item",
            "words",
            "entries",
            posexplode(concat("question", "answer")).alias("place", "term"),
        )
        .groupBy(
            "item",
            floor(col("place") * col("entries") / col("words")).alias("entry"),
            "term",
        )
        .agg(count("*").alias("times"))
    )
    idf = log1p((entries - count("*") + 0.5) / (count("*") + 0.5))
    idf_lookup = Lookup.of(term_frequencies.groupBy("term").agg(idf.alias("rarity")))
    saturation = K1 * (1 - B + B * F.sum("times").over(entry_window) * entries / words)
    return (
        idf_lookup.join(term_frequencies, "term", spread_by="item")
        .withColumn(
            "weight",
            col("rarity") * col("times") * (K1 + 1) / (col("times") + saturation),
        )
        .withColumn("own_score", F.sum("weight").over(entry_window))
        .select(
            "item",
            "entry",
            "term",
            "own_score",
            (col("weight") / col("own_score")).alias("impact"),
        )
    )


def _build_index_shards(
    items: DataFrame, thresholds: LeakThresholds, shard_words: int
) -> Iterator[_IndexShard]:
    """Yield the index shards. BM25 statistics are computed over all items, so scores do not depend on sharding."""
    word_count = F.size("question") + F.size("answer")
    item_columns = {
        "item": monotonically_increasing_id(),
        "words": word_count,
        "entries": ceil(word_count / ENTRY_WORDS),
    }
    items, totals = materialize_and_measure(
        items.distinct()
        .withColumns(item_columns)
        .where(col("words") >= thresholds.min_item_words),
        entries=total("entries"),
        words=total("words"),
    )
    num_shards = -(-totals["words"] // shard_words)
    postings = _build_postings(items, **totals)
    postings = materialize(postings) if num_shards > 1 else postings
    for shard_id in range(num_shards):
        in_shard = pmod(xxhash64("item"), lit(num_shards)) == shard_id
        if (
            shard_items := items.where(in_shard)
            .select("item", "item_id", "question", "answer")
            .toArrow()
        ).num_rows:
            yield _IndexShard(shard_items, postings.where(in_shard).toArrow())


def _find_leaks_in_shard(
    spark: SparkSession,
    shard: _IndexShard,
    text: str,
    thresholds: LeakThresholds,
    return_type: DataType,
) -> Column:
    load_shard = broadcast_with_code(spark, shard)
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def search_benchmark(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = load_shard()
        for texts in split_batches(batches):
            yield pa.array(
                index.leaks(split_words(texts, ALPHANUMERIC_CATEGORIES), thresholds),
                arrow_type,
            )

    return search_benchmark(text_or_empty(text))


def _with_leaks(
    df: DataFrame,
    output_col: str,
    items: DataFrame,
    text: str,
    thresholds: LeakThresholds,
    shard_words: int,
) -> DataFrame:
    """Add a leaks column. Scan once per shard so a task holds only one shard, then merge matches by text hash."""
    leak_schema = (
        StructType()
        .add("item_id", items.schema["item_id"].dataType)
        .add("passage_start", "long")
    )
    return_type = ArrayType(
        leak_schema.add("score", "double")
        .add("question_overlap", "double")
        .add("answer_overlap", "double")
    )
    shards = _build_index_shards(items, thresholds, shard_words)
    empty_array = array().cast(return_type)
    searches = [
        _find_leaks_in_shard(df.sparkSession, shard, text, thresholds, return_type)
        for shard in shards
    ] or [empty_array]
    if len(searches) == 1:
        return with_struct_fields(df, struct(sort_array(searches[0]).alias(output_col)))
    digest_col = unique_column_name("digest", df)
    match_col = unique_column_name("found", df)
    hashed = df.withColumn(digest_col, sha2(text_or_empty(text), 256))
    matches = union_all(
        hashed.select(digest_col, explode(search).alias(match_col))
        for search in searches
    ).distinct()
    matches_by_text = Lookup.of(
        matches.groupBy(digest_col).agg(
            sort_array(collect_list(match_col)).alias(match_col)
        )
    )
    joined = matches_by_text.join(hashed, digest_col, spread_by=row_hash(df.columns))
    return joined.withColumn(output_col, coalesce(match_col, empty_array)).drop(
        digest_col, match_col
    )


def find_leaks(
    df: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    thresholds: LeakThresholds = LeakThresholds(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, the items from :func:`prepare_benchmark_items` found in the text.

    A leak is ``(item_id, passage_start, score, question_overlap, answer_overlap)``; the start is a word offset.
    Texts are scanned once per ``shard_words`` words of items; a single shard needs no shuffle.

    Null and empty texts are never flagged, and nothing is flagged if there are no items. Duplicate rows get the
    same result. Duplicate items are reported once, but identical items with different ids are all reported.
    """
    leaks_df = _with_leaks(df, "leaks", items, text, thresholds, shard_words)
    return leaks_df.withColumn("contaminated", F.size("leaks") > 0)


def drop_contaminated(
    df: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    thresholds: LeakThresholds = LeakThresholds(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, leaving the rest unchanged."""
    leaks_col = unique_column_name("leaks", df)
    return (
        _with_leaks(df, leaks_col, items, text, thresholds, shard_words)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it contains."""
    items = prepare_benchmark_items(read_corpus(spark, data_dir, "benchmark"))
    return find_leaks(read_repartitioned(spark, data_dir, "documents"), items).select(
        "doc_id", "contaminated", "leaks"
    )
