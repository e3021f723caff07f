"""Tests for secret scanning. All keys and passwords are synthetic; most come from a seeded generator."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise, product
from statistics import NormalDist
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import array, avg, col, lit, size

from ratewake.llm import randomness
from ratewake.llm.corpus import read_corpus
from ratewake.llm.secret_scan import (
    compute_rejection_thresholds,
    find_secrets,
    secret_scan,
)
from tests.llm.samples import (
    assert_efficient_native_plan,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, collect_sorted_tuples

HEX_DIGITS = digits + "abcdef"
PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts) -> list[list[tuple[str, int, int]]]:
    secrets_by_doc_id = collect_as_dict(
        find_secrets(documents(spark, texts)), "doc_id", "secrets"
    )
    return [
        [tuple(span.values()) for span in spans] for spans in secrets_by_doc_id.values()
    ]


def generate_random_strings(alphabet: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_pattern_spans_match_reference_regex_search(spark):
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "ſecret",
        " ",
        "=",
        ": ",
        '"',
        "\n",
        "😀",
        "é",
        "x",
    ]
    fragments += ["AKIA", "Q7" * 3, "0f" * 8]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        None,
        "",
        "token: secret: abcdefghij",
        "token=1234567",
        "AKIA" + "A" * 11,
        "AKIA" + "1" * 32,
        "a" * 31,
    ]
    texts += [
        "😀 passwd='12345678' " * 20_000,
        generate_text(1, 200_000) + " apikey=made.up-value",
    ]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))


def test_p_values_match_reference_formulas(spark):
    tokens = [
        *generate_random_strings(HEX_DIGITS, 40, 20),
        "0123456789abcdef" * 2,
        "0f" * 16,
        "a" * 30 + "1",
    ]
    token_col = col("text")
    alphabet_col = lit(HEX_DIGITS)
    normal = NormalDist()
    p_value_fns = (
        randomness.uniformity_p,
        randomness.runs_p,
        randomness.serial_correlation_p,
    )
    result_df = documents(spark, tokens).withColumn(
        "p", array(*(fn(token_col, alphabet_col) for fn in p_value_fns))
    )
    for text, p_values in collect_sorted_tuples(result_df, "text", "p"):
        centered_values, expected_count, num_pairs = (
            [HEX_DIGITS.index(symbol) - 7.5 for symbol in text],
            len(text) / 16,
            len(text) - 1,
        )
        chi_squared = sum(
            (text.count(symbol) - expected_count) ** 2 / expected_count
            for symbol in HEX_DIGITS
        )
        sign_changes = sum(
            (left > 0) != (right > 0) for left, right in pairwise(centered_values)
        )
        correlation = (
            sum(left * right for left, right in pairwise(centered_values))
            / (255 / 12)
            / num_pairs
        )
        expected = [
            normal.cdf(
                -((chi_squared / 15) ** (1 / 3) - 1 + 2 / 135) / math.sqrt(2 / 135)
            ),
            min(
                1,
                2
                * normal.cdf(
                    -(abs(sign_changes - num_pairs / 2) - 0.5)
                    / math.sqrt(num_pairs / 4)
                ),
            ),
            2 * normal.cdf(-abs(correlation) * math.sqrt(num_pairs)),
        ]
        assert p_values == pytest.approx(expected, abs=1e-6)


def test_class_runs_false_rejection_rate_is_within_significance_level(spark):
    alphabets = [alphabet for *_, alphabet in randomness.ENCODINGS]
    tokens = [
        (alphabet, token)
        for alphabet in alphabets
        for token in generate_random_strings(alphabet, 32, 4000)
    ]
    p_value = randomness.class_runs_p(col("token"), col("alphabet"))
    rejection_rate_col = avg((p_value < 0.05).cast("int")).alias("failed")
    tokens_df = table(spark, "alphabet string, token string", tokens)
    rejection_rates = collect_as_dict(
        tokens_df.groupBy("alphabet").agg(rejection_rate_col), "alphabet", "failed"
    )
    assert len(rejection_rates) == len(alphabets) and all(
        0.02 < rate < 0.055 for rate in rejection_rates.values()
    )


def test_class_runs_approximates_exact_tail_probability(spark):
    alphabet = ascii_uppercase + ascii_lowercase + digits
    class_sizes = {"0": 10, "A": 5, "B": 21, "a": 5, "b": 21}

    def score_transition(left: str, right: str) -> int:
        if not (left + right).isalpha():
            return (left + right).isdigit()
        alternates = (left in "aeiouAEIOU") != (right in "aeiouAEIOU")
        return (2 if right.islower() else left.isupper()) + alternates

    def exact_p_value(token: str) -> float:
        path_counts = Counter(
            {(symbol, 0): count for symbol, count in class_sizes.items()}
        )
        for _ in token[1:]:
            prev_counts, path_counts = path_counts, Counter()
            for (prev_symbol, score), symbol in product(prev_counts, class_sizes):
                path_counts[symbol, score + score_transition(prev_symbol, symbol)] += (
                    prev_counts[prev_symbol, score] * class_sizes[symbol]
                )
        observed_score = sum(score_transition(*pair) for pair in pairwise(token))
        return (
            sum(
                count
                for (_, score), count in path_counts.items()
                if score >= observed_score
            )
            / path_counts.total()
        )

    tokens = [
        *generate_random_strings(alphabet, 24, 10),
        "PythonUDFWriterThread",
        "x11ParseStringSchema",
        "x11PARSEFORMATJSONB2",
    ]
    result_df = documents(spark, tokens).withColumn(
        "p", randomness.class_runs_p(col("text"), lit(alphabet))
    )
    assert collect_as_dict(result_df, "text", "p") == pytest.approx(
        {token: exact_p_value(token) for token in tokens}, rel=0.3
    )


def test_infers_narrowest_encoding(spark):
    expected = {
        "a1f0": "hex",
        "A1F0": "hex",
        "QZ27": "base32",
        "qz19": "base36",
        "WORD": "base62",
        "1234": "base62",
    }
    expected |= {"aZ+/": "base64", "aZ-_": "base64url", "a/-b": "mixed"}
    result_df = documents(spark, expected).withColumn(
        "encoding", randomness.run_randomness_tests(col("text"))["encoding"]
    )
    assert collect_as_dict(result_df, "text", "encoding") == expected


def test_detects_random_keys_and_ignores_long_words(spark):
    keys = generate_random_strings(
        HEX_DIGITS.upper(), 40, 150
    ) + generate_random_strings(ascii_uppercase + "234567", 32, 150)
    keys += generate_random_strings(
        ascii_letters + digits, 24, 150
    ) + generate_random_strings(ascii_letters + digits + "+/", 88, 150)
    non_secrets = [
        generate_text(seed, 14).replace(" ", separator)
        for seed in range(100)
        for separator in ("", "_", "/")
    ]
    non_secrets += [
        "Donaudampfschifffahrtsgesellschaft",
        "INTERNATIONALIZATIONS",
        "AbstractSingletonProxyFactoryBean",
    ]
    non_secrets += [
        "ApplyInPandasWithState",
        "PandasOnSparkHistPlot",
        "SQLTransformerExample",
        "PythonUDFWriterThread",
    ]
    non_secrets += ["-" * 80, "12345678901234567890123", "A1" * 20, "x" * 100_000]
    spans_per_doc = collect_secret_spans(
        spark, [f"see {token}." for token in keys + non_secrets]
    )
    is_detected = [
        ("random", 4, 4 + len(key)) in spans for key, spans in zip(keys, spans_per_doc)
    ]
    assert sum(is_detected) / len(keys) > 0.97
    assert [
        token for token, spans in zip(non_secrets, spans_per_doc[len(keys) :]) if spans
    ] == []


def test_thresholds_match_benjamini_hochberg_per_length_bucket(spark):
    tokens = [
        token + "1a" * suffix_repeats
        for length in (20, 60)
        for suffix_repeats, token in enumerate(
            generate_random_strings(HEX_DIGITS, length, 9)
        )
    ]
    docs_df = documents(spark, tokens + tokens[:5])
    p_values = collect_as_dict(
        docs_df.withColumn(
            "p", randomness.run_randomness_tests(col("text"))["p_value"]
        ),
        "text",
        "p",
    )
    expected = {}
    for family, family_tokens in (("hex 1", tokens[:9]), ("hex 2", tokens[9:])):
        levels = sorted(
            (math.floor(-20 * math.log10(p_values[token])) for token in family_tokens),
            reverse=True,
        )
        expected[family] = min(
            level
            for rank, level in enumerate(levels, 1)
            if 10 ** (-level / 20) <= 0.3 * rank / 9
        )
    assert compute_rejection_thresholds(docs_df, false_discovery_rate=0.3) == expected


def test_preserves_extra_columns_and_handles_empty_input(spark):
    result_df = find_secrets(
        with_conflicting_columns(
            documents(spark, ["token=made-up-1"] * 2), "secrets", "token"
        )
    )
    assert collect_sorted_tuples(result_df.select(size("secrets"))) == [(1,), (1,)]
    assert_extra_columns_preserved(result_df)
    assert find_secrets(documents(spark, [])).count() == 0


def test_corpus_scan_matches_reference_span_counts_and_digests(spark, small_dir):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_corpus(spark, small_dir, "documents"), "doc_id", "text"
    ):
        spans = plain_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        counts = Counter(span[0] for span in spans)
        expected.append(
            (doc_id, counts["assign"], counts["access"], counts["hex"], digest)
        )
    scan_df = secret_scan(spark, small_dir)
    assert collect_sorted_tuples(scan_df, *scan_df.columns[:5]) == expected
    assert_efficient_native_plan(scan_df)
