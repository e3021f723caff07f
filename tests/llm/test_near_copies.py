import random
import re
from collections.abc import Iterable
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from ratewake.llm.components import connected_components
from ratewake.llm.corpus import read_corpus
from ratewake.llm.hamming import BKTree, find_hamming_edges
from ratewake.llm.near_copies import (
    drop_near_duplicates,
    find_near_duplicates,
    simhash_near_dedup,
)
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    largest_task_share,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(
    edges: Iterable[tuple[int, int]],
) -> set[frozenset[int]]:
    component_by_node = {}
    for left, right in edges:
        if right not in component_by_node.get(left, ()):
            merged = component_by_node.get(
                left, frozenset([left])
            ) | component_by_node.get(right, frozenset([right]))
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@given(
    st.lists(st.integers(-128, 127), min_size=1),
    st.integers(-128, 127),
    st.integers(0, 3),
)
def test_bk_tree_radius_search_matches_brute_force(fingerprints, query, radius):
    tree = BKTree(fingerprints[0])
    for fingerprint in fingerprints:
        tree.add(fingerprint)
    assert sorted(tree.within(query, radius)) == sorted(
        {x for x in fingerprints if distance(x, query) <= radius}
    )


@pytest.mark.parametrize(
    ("radius", "broadcast_size"), [(0, 0), (2, 0), (2, 300), (3, 5000)]
)
def test_splitting_or_broadcasting_skewed_shards_preserves_connectivity(
    spark, either_join, radius, broadcast_size
):
    rng = random.Random(1)
    skewed_fingerprints = {
        -(2**62) ^ sum(1 << bit for bit in rng.sample(range(24), rng.randint(2, 5)))
        for _ in range(400)
    }
    fingerprints = [
        *skewed_fingerprints,
        0,
        1,
        -1,
        2**63 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(50)),
    ]
    edges = collect_sorted_tuples(
        find_hamming_edges(
            table(spark, "fingerprint long", zip(fingerprints * 2)),
            radius,
            30,
            broadcast_size,
        )
    )
    assert reference_connected_components(edges) == reference_connected_components(
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    edges = [
        *pairwise(range(200)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (-5, -6),
        (-6, -5),
    ]
    components = connected_components(table(spark, "left long, right long", edges))
    assert reference_connected_components(
        collect_sorted_tuples(components.rows)
    ) == reference_connected_components(edges)
    assert (
        components.count == 502
        and len(set(collect_sorted_tuples(components.rows, "component"))) == 3
    )


def test_edge_case_fingerprints_match_reference_simhash(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one TWO",
        "ÄB c\xa0d e\x0bf\x1cg",
        "a b c a b c a b",
        generate_text(1, 190_000),
    ]
    actual = collect_sorted_tuples(
        find_near_duplicates(
            with_conflicting_columns(documents(spark, texts), "fingerprint")
        )
    )
    assert [row[1] % 2**64 for row in actual] == list(map(plain_fingerprint, texts))
    assert [row[2:] for row in actual[:4]] == [(0, 3), (0, 3), (0, 3), (3, 1)]


def test_keeps_one_row_per_duplicate_group(spark, either_join):
    original = generate_text(2, 4000)
    texts = [
        generate_text(3, 300),
        original + " more",
        original,
        original.upper(),
        "short",
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, texts), "fingerprint")
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [(0,), (1,), (4,)]
    assert_extra_columns_preserved(deduplicated_df)


def test_keeps_one_row_per_group_with_duplicate_or_null_keys(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "other"),
        (None, "a b"),
        (None, "third"),
        (None, "third"),
        (2, "other"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "third"),
        (1, "a b"),
        (1, "other"),
    ]
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_corpus_groups_match_all_pairs_comparison(spark, small_dir):
    texts = collect_sorted_tuples(
        read_corpus(spark, small_dir, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts}
    components = reference_connected_components(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    )
    component_ids = {
        doc_id: min(component) for component in components for doc_id in component
    }
    assert components and collect_sorted_tuples(
        simhash_near_dedup(spark, small_dir), "doc_id", "fingerprint", "component_id"
    ) == [
        (doc_id, f"{fingerprint:016x}", component_ids.get(doc_id, doc_id))
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_hot_key_does_not_skew_partitions(spark, as_if_large):
    result_df = find_near_duplicates(
        table(spark, "doc_id long, text string", [(7, "copy")] * 900)
    )
    assert (
        collect_sorted_tuples(result_df, "doc_id", "component_id", "group_size")
        == [(7, 7, 900)] * 900
    )
    assert largest_task_share(result_df) < 0.5
