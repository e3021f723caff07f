"""Language identification using unigram models that marginalise over all segmentations.

All languages share one fixed public subword vocabulary, and each has its own piece probabilities, fitted by
expectation maximisation (EM). A text's likelihood under a language is computed with the forward algorithm, summing
over all segmentations of its lower-cased words. Digits and punctuation act only as word separators.
"""

import os
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    crc32,
    explode,
    floor,
    get,
    lit,
    log2,
    shiftrightunsigned,
    split,
    when,
)

from ratewake.llm.corpus import read_repartitioned
from ratewake.llm.rows import (
    row_hash,
    broadcast_with_code,
    text_or_empty,
    with_struct_fields,
)
from ratewake.llm.segmentations import Vocabulary, build_lattices
from ratewake.llm.words import (
    LETTER_CATEGORIES,
    TokenizedTexts,
    split_batches,
    split_words,
)
from ratewake.operators.frames import named
from ratewake.session import materialize_and_measure

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Limits the size of the broadcast model, which takes four bytes per piece per language.
MAX_LANGUAGES = 512

# Smoothing: the probability mass distributed uniformly in each language to cover pieces unseen in training.
_UNSEEN_SHARE = 0.01

# Letters below this frequency in a language are assumed to come from quotations and are excluded from its alphabet.
_MIN_LETTER_FREQUENCY = 1e-5

_SAMPLE_BUCKETS_PER_DOUBLING = 16
_LANGUAGES_PER_BATCH = 32
_WORDS_PER_TASK = 25_000


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` is languages x pieces; ``letters`` combines all alphabets."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    letters: str = ""

    def _log_likelihoods(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        """Yield the log likelihoods of all texts for each language. Each distinct word is scored once."""
        for batch_start in range(0, len(self.languages), _LANGUAGES_PER_BATCH):
            batch_log_probs = self.log_probabilities[
                batch_start : batch_start + _LANGUAGES_PER_BATCH
            ]
            word_scores = np.empty(
                (len(batch_log_probs), len(words.distinct)), np.float32
            )
            for chunk, lattice in build_lattices(self.vocabulary, words.distinct):
                word_scores[:, chunk] = [
                    lattice.log_likelihoods(log_probs[lattice.pieces])
                    for log_probs in batch_log_probs
                ]
            yield from map(words.sum_per_text, word_scores)

    def _familiar_shares(self, words: TokenizedTexts) -> np.ndarray:
        """Return each text's alphabet coverage: the fraction of its letters that are in the model's alphabet."""
        lengths = pc.utf8_length(words.distinct).to_numpy()
        in_alphabet = np.isin(
            _code_points("".join(words.distinct.to_pylist())),
            _code_points(self.letters),
        )
        known_letter_counts = np.add.reduceat(
            in_alphabet, np.cumsum(lengths) - lengths, dtype=np.int32
        )
        return words.sum_per_text(known_letter_counts) / np.maximum(
            words.sum_per_text(lengths), 1
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most probable language, scored as posterior probability times alphabet coverage."""
        best_index = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            words = split_words(texts, LETTER_CATEGORIES)
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            log_joint = (
                np.column_stack(list(self._log_likelihoods(words))) + self.log_priors
            )[has_letters]
            best_index[has_letters] = log_joint.argmax(axis=1)
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            score[has_letters] = posterior * self._familiar_shares(words)[has_letters]
        predicted_labels = pa.array([*self.languages, UNDETERMINED]).take(best_index)
        return pa.StructArray.from_arrays(
            [predicted_labels, pa.array(score.round(6))], ["lang_pred", "score"]
        )


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            for texts in split_batches(
                [batch["text"].filter(pc.equal(batch["language"], language))]
            ):
                words = split_words(texts, LETTER_CATEGORIES)
                counts = np.bincount(words.codes, minlength=len(words.distinct))
                languages = pa.repeat(language, len(counts))
                yield pa.record_batch(
                    {"language": languages, "word": words.distinct, "times": counts}
                )


def _expected_piece_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run the E-step. Each task emits, and the driver collects, at most one value per language and piece."""
    load_model = broadcast_with_code(word_counts.sparkSession, model)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_model = load_model()
        log_probs = current_model.log_probabilities.ravel()
        piece_counts = np.zeros(len(log_probs))
        for batch in batches:
            languages = batch["language"].to_numpy()
            frequencies = batch["times"].to_numpy()
            for chunk, lattice in build_lattices(
                current_model.vocabulary, batch["word"]
            ):
                flat_indices = (
                    languages[chunk][lattice.words] * current_model.vocabulary.size
                    + lattice.pieces
                )
                np.add.at(
                    piece_counts,
                    flat_indices,
                    lattice.expected_uses(log_probs[flat_indices], frequencies[chunk]),
                )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts = word_counts.mapInArrow(count_pieces, "cell long, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _collect_alphabet(word_counts: DataFrame) -> str:
    """Return the union of all languages' alphabets. The size of Unicode bounds each window partition and the result."""
    letters = word_counts.withColumn("letter", explode(split("word", "")))
    counts = letters.groupBy("language", "letter").agg(F.sum("times").alias("times"))
    frequencies = counts.withColumn(
        "share", col("times") / F.sum("times").over(Window.partitionBy("language"))
    )
    return "".join(
        sorted(
            frequencies.filter(col("share") >= _MIN_LETTER_FREQUENCY)
            .agg(collect_set("letter"))
            .first()[0]
        )
    )


def _sample_bounds(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Return each label's row ``count`` and the ``last`` bucket that keeps it within ``max_rows``, else its first.

    Sample buckets are coarse, so the cutoff comes from a few hundred counts instead of sorting a language's rows.
    """
    cumulative_count = F.sum("count").over(Window.partitionBy("label").orderBy("draw"))
    last_bucket = coalesce(
        F.max(when(col("so_far") <= max_rows, col("draw"))), F.min("draw")
    )
    bucket_counts = (
        labelled.groupBy("label", "draw").count().withColumn("so_far", cumulative_count)
    )
    return bucket_counts.groupBy("label").agg(
        F.sum("count").alias("count"), last_bucket.alias("last")
    )


def fit_languages(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
    rows_per_language: int = 5_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities for each label using ``iterations`` rounds of expectation maximisation.

    Each language is trained on the full text of at most ``rows_per_language`` rows, sampled by a hash of ``key``;
    rows that share a key are sampled together. Priors come from all labelled rows. Unlabelled rows are ignored,
    and labels with no words are left out of the model. Without labelled rows, the model has no languages.
    """
    uniform = (shiftrightunsigned(row_hash([key]), 11) + 1) / float(2**53)
    sample_bucket = floor(log2(uniform) * _SAMPLE_BUCKETS_PER_DOUBLING)
    labelled = df.select(
        named(label).cast("string"), sample_bucket, text_or_empty(text)
    ).toDF("label", "draw", "text")
    labelled = labelled.filter(col("label").isNotNull())
    labels = (
        _sample_bounds(labelled, rows_per_language)
        .orderBy("label")
        .take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"column {label} holds more than {MAX_LANGUAGES} languages")

    uniform = np.full(
        (len(labels), vocabulary.size), -np.log(vocabulary.size), np.float32
    )
    model = LanguageModel(
        vocabulary,
        [row.label for row in labels],
        np.log([row["count"] for row in labels]),
        uniform,
    )
    if not labels:
        return model
    language_index = (array_position(lit(model.languages), col("label")) - 1).cast(
        "int"
    )
    sample = labelled.filter(
        col("draw") <= get(lit([row.last for row in labels]), language_index)
    )
    word_counts, metrics = materialize_and_measure(
        sample.select(language_index.alias("language"), "text")
        .mapInArrow(_count_words, "language int, word string, times long")
        .groupBy("language", "word")
        .agg(F.sum("times").alias("times")),
        words=count("*"),
        learned=collect_set("language"),
    )
    word_counts = word_counts.coalesce(1 + metrics["words"] // _WORDS_PER_TASK)
    for _ in range(iterations):
        counts = _expected_piece_counts(word_counts, model)
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        smoothed = (1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / vocabulary.size
        model = replace(model, log_probabilities=np.log(smoothed).astype(np.float32))
    fitted_indices = sorted(metrics["learned"])
    fitted_languages = [model.languages[index] for index in fitted_indices]
    log_priors = model.log_priors[fitted_indices]
    log_probs = model.log_probabilities[fitted_indices]
    return LanguageModel(
        vocabulary,
        fitted_languages,
        log_priors,
        log_probs,
        _collect_alphabet(word_counts),
    )


def _predict_language_column(
    spark: SparkSession, model: LanguageModel, text: str
) -> Column:
    load_model = broadcast_with_code(spark, model)

    @arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(load_model().predict, split_batches(batches))

    return predict_language(text_or_empty(text))


def identify_languages(
    df: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, using only each row's full text and no shuffle.

    The score is the language's posterior probability times the fraction of the text's letters that are in the
    model's alphabet. A text in an unknown script therefore gets the closest language, but a score near 0.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties between languages are broken alphabetically. Duplicate rows get the same result.
    """
    return with_struct_fields(
        df, _predict_language_column(df.sparkSession, model, text)
    )


def filter_by_language(
    df: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep the rows, unchanged, in one of ``languages`` (default: all fitted ones) that score at least ``min_score``.

    Null texts and texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return df.filter(text_or_empty(text).rlike(r"\p{L}"))
    prediction = _predict_language_column(df.sparkSession, model, text)
    allowed_languages = list(model.languages if languages is None else languages)
    return df.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= max(min_score, 1e-6))
    )


def language_id(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = read_repartitioned(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_languages(
        documents.filter(~col("held_out")), load_multilingual_vocabulary(tokenizer_dir)
    )
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
