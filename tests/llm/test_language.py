import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewake.llm import words
from ratewake.llm.corpus import read_corpus
from ratewake.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language,
    language_id,
)
from ratewake.llm.segmentations import Lattice, Vocabulary
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, collect_sorted_tuples

PIECES = [
    b" ",
    b"a",
    b"b",
    b" a",
    b"ab",
    b"ba",
    b"aa",
    b"aba",
    b" abab",
    "é".encode(),
    b"\xc3",
    b"\xa9",
]
VOCABULARY = Vocabulary.of(PIECES)
LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"aa": ("ka", "lo", "mi", "ab"), "zz": ("zhé", "wyr", "qux", "ff")}


def segmentations(remaining: bytes) -> list[list[int]]:
    prefix_matches = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if remaining.startswith(piece)
    ]
    return [
        [piece_id, *tail]
        for piece_id, piece in prefix_matches
        for tail in segmentations(remaining[len(piece) :])
    ] or [[]]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("abé", min_size=1, max_size=8), min_size=1, max_size=5),
    st.integers(0, 99),
)
def test_lattice_sums_over_all_segmentations(sample_words, seed):
    log_probs = np.log(np.random.default_rng(seed).dirichlet(np.ones(VOCABULARY.size)))
    lattice = Lattice(VOCABULARY, sample_words)
    word_counts = np.arange(1, len(sample_words) + 1)
    likelihoods, expected_counts = [], Counter()
    for word, count in zip(sample_words, word_counts):
        paths = [
            (path, math.exp(log_probs[path].sum()))
            for path in segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            for piece_id in path:
                expected_counts[piece_id] += count * probability / likelihoods[-1]
    assert lattice.log_likelihoods(log_probs[lattice.pieces]) == pytest.approx(
        np.log(likelihoods)
    )
    actual_counts = np.bincount(
        lattice.pieces,
        lattice.expected_uses(log_probs[lattice.pieces], word_counts),
        len(PIECES),
    )
    assert actual_counts == pytest.approx(
        [expected_counts[piece_id] for piece_id in range(len(PIECES))]
    )


def test_long_word_without_shared_split_point_does_not_underflow():
    lattice = Lattice(VOCABULARY, ["a" * 3000])
    assert (
        -20 * 3001
        < lattice.log_likelihoods(np.full(len(lattice.pieces), -20.0))[0]
        < -20 * 1400
    )


def test_tokenization_is_independent_of_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(words, "STRETCH_CHARS", 7)
    texts = pa.array(["  Éa, B2c--d\te " * 3, None, "", "...", "x"])
    tokenized = words.split_words(texts, words.LETTER_CATEGORIES)
    assert tokenized.distinct.take(tokenized.codes).to_pylist() == [
        "éa",
        "b",
        "c",
        "d",
        "e",
    ] * 3 + ["x"]
    assert tokenized.offsets.tolist() == [0, 15, 15, 15, 15, 16]


def test_splits_oversized_word_without_losing_characters():
    tokenized = words.split_words(
        pa.array(["b " + "é" * 3_000_000, ""]), words.LETTER_CATEGORIES
    )
    assert (
        "".join(tokenized.distinct.take(tokenized.codes).to_pylist())
        == "b" + "é" * 3_000_000
    )
    assert max(map(len, tokenized.distinct.to_pylist())) == words.MAX_WORD_LENGTH


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 60, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (7, "no label", None),
        (8, "1234", "wordless"),
        rows[0],
    ]
    return fit_languages(
        with_conflicting_columns(table(spark, LABELLED_SCHEMA, rows + edge_case_rows)),
        VOCABULARY,
    )


def test_language_identification_handles_edge_case_texts(spark, model):
    mixed_language_text = (
        generate_text(1, 2_000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 300_000, SYLLABLES["zz"])
    )
    texts = [
        None,
        "",
        "12 + 3 = 15!",
        "KALO mika",
        "wyrqux, zhé?",
        "KALO mika",
        mixed_language_text,
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, texts), "score"), model
    )
    assert model.languages == ["aa", "zz"]
    assert list(collect_as_dict(predictions_df, "doc_id", "lang_pred").values()) == [
        "und",
        "und",
        "und",
        "aa",
        "zz",
        "aa",
        "zz",
    ]
    scores = list(collect_as_dict(predictions_df, "doc_id", "score").values())
    assert scores[:3] == [0, 0, 0] and all(0.9 < score <= 1 for score in scores[3:])
    assert_extra_columns_preserved(predictions_df)
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_filters_by_score_and_language_without_modifying_rows(spark, model):
    docs_df = documents(spark, [None, "42", "kalo mika", "wyrqux", "другое"])
    assert collect_sorted_tuples(filter_by_language(docs_df, model, min_score=0.9)) == [
        (2, "kalo mika"),
        (3, "wyrqux"),
    ]
    assert collect_sorted_tuples(
        filter_by_language(docs_df, model, min_score=0.9, languages=["zz"]), "doc_id"
    ) == [(3,)]


def test_unseen_script_lowers_score(spark, model):
    known_text = generate_text(1, 50, SYLLABLES["aa"])
    mixed_script_text = f"{known_text} {'𐌰' * len(known_text.replace(' ', ''))}"
    docs_df = documents(
        spark,
        ["другое письмо", "没有学过的文字", mixed_script_text, f"{known_text} да"],
    )
    scores = list(
        collect_as_dict(identify_languages(docs_df, model), "doc_id", "score").values()
    )
    assert scores == pytest.approx([0, 0, 0.5, 1], abs=0.02)
    assert collect_sorted_tuples(
        filter_by_language(docs_df.filter("doc_id != 2"), model), "doc_id"
    ) == [(3,)]
    assert collect_sorted_tuples(
        identify_languages(documents(spark, [None, "42"]), model), "score"
    ) == [(0,), (0,)]


def test_alphabet_excludes_rare_letters(spark):
    training_df = table(
        spark, LABELLED_SCHEMA, [(1, "ab " * 100_000 + "я", "xx"), (2, "𐌰é", "yy")]
    )
    assert fit_languages(training_df, VOCABULARY, iterations=1).letters == "abé𐌰"


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_languages(
        table(
            spark, LABELLED_SCHEMA, [(1, "same words", "yy"), (2, "same words", "xx")]
        ),
        VOCABULARY,
    )
    assert collect_sorted_tuples(
        identify_languages(documents(spark, ["same"]), tied_model), "lang_pred", "score"
    ) == [("xx", 0.5)]


def test_fit_respects_rows_per_language_limit(spark):
    training_df = table(
        spark,
        LABELLED_SCHEMA,
        [(doc_id, letter * 5, "xx") for doc_id, letter in enumerate("cdefgh")],
    )
    fitted_model = fit_languages(
        training_df, VOCABULARY, rows_per_language=2, iterations=1
    )
    assert (fitted_model.log_probabilities[0] > math.log(0.2)).sum() == 2


def test_empty_model_predicts_undetermined_and_drops_only_non_alphabetic_texts(
    spark, model
):
    empty_model = fit_languages(table(spark, LABELLED_SCHEMA, []), VOCABULARY)
    docs_df = documents(spark, ["words", "42"])
    assert (
        collect_sorted_tuples(
            identify_languages(docs_df, empty_model), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_tuples(
        filter_by_language(docs_df, empty_model), "doc_id"
    ) == [(0,)]
    assert identify_languages(documents(spark, []), model).count() == 0


def test_accuracy_on_held_out_documents(spark, small_dir):
    labels = collect_as_dict(
        read_corpus(spark, small_dir, "documents"), "doc_id", "lang"
    )
    predictions = collect_sorted_tuples(
        language_id(spark, small_dir), "doc_id", "held_out", "lang_pred"
    )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted in predictions
        if held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.2 < len(is_correct) / len(predictions) < 0.3
    )
    assert sum(is_correct) / len(is_correct) > 0.98
