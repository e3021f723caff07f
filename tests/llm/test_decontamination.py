import math
import re
from collections import Counter

import numpy as np
import pytest

from ratewake.llm.corpus import read_corpus
from ratewake.llm.decontamination import (
    benchmark_decontamination,
    prepare_benchmark_items,
    drop_contaminated,
    find_leaks,
)
from ratewake.llm.wand import BlockMaxIndex
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, collect_sorted_tuples

ITEM_SCHEMA = "item_id long, text string"


def leaked_item_ids(leaks_df) -> list[list]:
    return [
        [leak["item_id"] for leak in leaks]
        for leaks in collect_as_dict(leaks_df, "doc_id", "leaks").values()
    ]


@pytest.mark.parametrize("block", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.01, 0.8, 2.0])
def test_block_max_search_matches_exhaustive_scoring(block, threshold):
    rng = np.random.default_rng(block)
    impacts = rng.random((60, 90)) ** 3 * (
        rng.random((60, 90)) < np.geomspace(0.02, 0.9, 60)[:, None]
    )
    index = BlockMaxIndex(*impacts.nonzero(), impacts[impacts > 0], block)
    queries = rng.integers(0, index.no_term + 1, (300, 25))
    queries[0] = index.no_term
    scores = np.array(
        [impacts[sorted(set(query) - {index.no_term})].sum(axis=0) for query in queries]
    )
    hits = sorted(index.search(queries, threshold))
    assert hits and [hit[:2] for hit in hits] == list(
        zip(*(scores >= threshold).nonzero())
    )
    assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= threshold])


def test_detects_item_despite_position_formatting_and_small_edits(spark):
    item = generate_text(1, 64)
    long_item = generate_text(2, 500)
    filler = generate_text(3, 200).split()
    items = prepare_benchmark_items(
        table(
            spark, ITEM_SCHEMA, [(1, item), (2, long_item), (3, generate_text(4, 30))]
        )
    )
    padded_texts = [
        " ".join([*filler[:position], item, *filler[position:]])
        for position in range(0, 201, 5)
    ]
    edited = " ".join(
        "changed" if position % 12 == 5 else word
        for position, word in enumerate(item.split())
    )
    variants = [
        item.upper().replace(" ", "!!\n"),
        edited,
        f"{generate_text(5, 250_000)} {item}",
    ]
    leaks_df = find_leaks(
        documents(spark, [*padded_texts, *variants, f"before {long_item} and {item}"]),
        items,
    )
    assert leaked_item_ids(leaks_df) == [[1]] * (len(padded_texts) + len(variants)) + [
        [1, 2]
    ]
    assert "Exchange" not in get_physical_plan(leaks_df)


def test_verifies_retrieved_passages_by_question_and_answer_overlap(spark):
    short_question = "which river runs through the old town of Exampleton"
    long_question = generate_text(6, 20)
    qa_rows = [
        ("river", short_question, "the Blue Serpentine"),
        ("long", long_question, "forty two"),
    ]
    items = prepare_benchmark_items(
        table(spark, "id string, q string, a string", qa_rows),
        key="id",
        question="q",
        answer="a",
    )
    texts = [
        f"Quiz: {short_question}? It is the Blue Serpentine.",
        f"I wonder {short_question}.",
        f"{short_question} {generate_text(7, 900)} the Blue Serpentine",
        " ".join(reversed(f"{short_question} the Blue Serpentine".split())),
        f"{long_question} and no answer",
    ]
    leaks_df = find_leaks(documents(spark, texts), items)
    assert leaked_item_ids(leaks_df) == [["river"], [], [], [], ["long"]]
    assert [
        collect_as_dict(leaks_df, "doc_id", "leaks")[4][0][f"{part}_overlap"]
        for part in ("question", "answer")
    ] == [1, 0]


def test_sharded_scores_match_normalized_bm25(spark, either_join):
    texts = [generate_text(seed, 20 + seed) for seed in range(12)]
    item_term_counts = [Counter(text.split()) for text in texts]
    mean_length = sum(counts.total() for counts in item_term_counts) / len(
        item_term_counts
    )

    def bm25_weight(term: str, term_counts: Counter) -> float:
        doc_freq = sum(term in counts for counts in item_term_counts)
        saturation = 1.2 * (0.25 + 0.75 * term_counts.total() / mean_length)
        return (
            math.log(1 + (len(item_term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_counts[term]
            / (term_counts[term] + saturation)
        )

    excerpts = [text.split()[2:] for text in texts]
    expected_scores = [
        sum(bm25_weight(term, term_counts) for term in set(excerpt))
        / sum(bm25_weight(term, term_counts) for term in term_counts)
        for excerpt, term_counts in zip(excerpts, item_term_counts)
    ]
    items = prepare_benchmark_items(table(spark, ITEM_SCHEMA, enumerate(texts)))
    leaks_by_doc_id = collect_as_dict(
        find_leaks(documents(spark, map(" ".join, excerpts)), items, shard_words=120),
        "doc_id",
        "leaks",
    )
    assert [
        leak["score"] for leaks in leaks_by_doc_id.values() for leak in leaks
    ] == pytest.approx(expected_scores, abs=1e-6)


def test_handles_edge_case_documents_and_items(spark):
    item = generate_text(8, 30)
    edge_case_items = [
        (1, item),
        (1, item),
        (2, item),
        (3, None),
        (4, ""),
        (5, "yes"),
        (None, generate_text(9, 30)),
    ]
    items = prepare_benchmark_items(
        with_conflicting_columns(
            table(spark, ITEM_SCHEMA, edge_case_items), "words", "question"
        )
    )
    docs_df = with_conflicting_columns(
        documents(spark, [None, "", "yes", item, item, generate_text(9, 30)]), "leaks"
    )
    assert leaked_item_ids(find_leaks(docs_df, items)) == [
        [],
        [],
        [],
        [1, 2],
        [1, 2],
        [None],
    ]
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, items), "doc_id", "leaks"
    ) == [(0, "extra"), (1, "extra"), (2, "extra")]
    assert_extra_columns_preserved(find_leaks(docs_df, items))
    assert find_leaks(documents(spark, []), items).count() == 0
    assert (
        drop_contaminated(
            docs_df, prepare_benchmark_items(table(spark, ITEM_SCHEMA, []))
        ).count()
        == 6
    )


def test_corpus_leaks_match_substring_search(spark, small_dir):
    def read_normalized_texts(table_name: str) -> list[tuple[int, str]]:
        df = read_corpus(spark, small_dir, table_name)
        return [
            (key, " ".join(re.findall(r"[^\W_]+", text.lower())))
            for key, text in collect_sorted_tuples(df, *df.columns[:2])
        ]

    items = read_normalized_texts("benchmark")
    expected = [
        [item_id for item_id, item in items if item in text]
        for _, text in read_normalized_texts("documents")
    ]
    assert (
        any(expected)
        and leaked_item_ids(benchmark_decontamination(spark, small_dir)) == expected
    )
