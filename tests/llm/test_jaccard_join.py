from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickcast.llm import jaccard_join
from clickcast.llm.components import connected_components
from clickcast.llm.divide_skip import InvertedIndex, merge_skip
from clickcast.llm.frames import scratch_tables
from clickcast.llm.jaccard_join import drop_near_duplicates, jaccard_components
from clickcast.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    generate_prose,
    table,
    split_words,
)

SETS = st.lists(st.sets(st.integers(0, 25), min_size=1), min_size=1, max_size=20)


def brute_force_clusters(
    rows, shingle_size: int = 5, threshold_pct: int = 80
) -> set[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[k : k + shingle_size]) for k in starts}
    roots, n_links = {doc_id: doc_id for doc_id in shingles}, Counter()
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            n_links.update([a, b])
            low, high = sorted([roots[a], roots[b]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return {(k, len(shingles[k]), roots[k], n_links[k]) for k in shingles}


@settings(deadline=None)
@given(SETS, st.integers(1, 8))
def test_merge_skip_matches_full_scan(sets, threshold):
    counts = Counter(doc for postings in sets for doc in postings)
    expected = sorted(item for item in counts.items() if item[1] >= threshold)
    assert (
        list(merge_skip([sorted(postings) for postings in sets], threshold)) == expected
    )


@settings(deadline=None)
@given(SETS, st.sets(st.integers(0, 30)), st.integers(1, 8), st.integers(0, 3))
def test_index_search_returns_all_sets_meeting_overlap_threshold(
    sets, query, threshold, start
):
    start = min(start, len(sets))
    index = InvertedIndex([np.array(sorted(terms), np.uint64) for terms in sets])
    actual = index.search(
        np.array(sorted(query), np.uint64), threshold, start, len(sets)
    )
    overlaps = [(k, len(sets[k] & query)) for k in range(start, len(sets))]
    assert list(zip(*actual)) == [item for item in overlaps if item[1] >= threshold]


@pytest.mark.parametrize(
    ("width", "percent", "shard_shingles", "count_links"),
    [(5, 80, 1000, True), (2, 70, 10**6, True), (5, 80, 300, False)],
)
def test_near_duplicate_clusters_match_brute_force(
    spark, width, percent, shard_shingles, count_links
):
    rng, texts = random.Random(2), []
    for cluster_id, size in enumerate([150, 40, 10, 5, 2, 2, 1, 1]):
        members = [
            f"{generate_prose(20, 99)} {generate_prose(rng.randint(30, 120), cluster_id)}".split()
        ]
        while len(members) < size:
            words = list(rng.choice(members))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 4)] = ["edit"] * rng.randint(0, 2)
            members.append(words)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    texts += ["a b c", "A  b\nC", "a b", "a " * 9, "a " * 5, "a " * 4]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = table(spark, rows)
    actual_df = jaccard_components(
        docs, width, percent, shard_shingles, 40_000, count_links
    )
    expected = [
        row if count_links else row[:-1]
        for row in brute_force_clusters(rows, width, percent)
    ]
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def test_large_cluster_is_connected_without_all_pairs_search(spark, monkeypatch):
    words = generate_prose(124, 8).split()
    n_duplicates = 1500
    route_counts = []
    duplicates = [
        [*words[: k % 124], f"edit{k}", *words[k % 124 + 1 :]]
        for k in range(n_duplicates)
    ]
    # Jaccard similarity is exactly 80% with one cluster member and lower with all the others.
    borderline_doc = duplicates[560] + generate_prose(30, 9).split()
    rows = list(enumerate(map(" ".join, [*duplicates, borderline_doc, words[:60]])))
    original_search = jaccard_join._search

    def search_spy(routes, *args):
        route_counts.append(routes.count())
        return original_search(routes, *args)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    deduplicated_df = drop_near_duplicates(table(spark, rows), shard_shingles=1200)
    assert sorted(collect_by_doc_id(deduplicated_df)) == [0, n_duplicates + 1]
    # The cluster spans 150 shards, so an all-pairs search would need 22,500 routes.
    assert sum(route_counts) < n_duplicates


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(
    spark, cluster_sized
):
    words = generate_prose(104, 1).split()
    other_text = generate_prose(50, 2)
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    rows += [
        (5, other_text),
        (5, other_text),
        (6, other_text),
        (None, other_text),
        (7, None),
        (8, None),
    ]
    actual = Counter(map(tuple, jaccard_components(table(spark, rows)).collect()))
    assert actual == Counter(
        [
            (1, 100, 1, 1),
            (2, 80, 1, 1),
            (3, 79, 3, 0),
            (5, 46, 5, 2),
            (5, 46, 5, 2),
            (6, 46, 5, 2),
        ]
        + [(None, 46, None, 0), (7, 0, 7, 0), (8, 0, 8, 0)]
    )


def test_keeps_one_document_per_cluster(spark):
    text = generate_prose(60, 3)
    rows = [(4, text), (4, text), (5, f"{text} more"), (None, text), (6, ""), (7, "")]
    actual = drop_near_duplicates(table(spark, rows)).collect()
    assert sorted((row.doc_id, row.place) for row in actual) == [
        (k, "extra") for k in (4, 6, 7)
    ]
    assert collect_by_doc_id(jaccard_components(table(spark, []))) == {}


def test_shuffled_chain_forms_one_connected_component(spark):
    chain = random.Random(4).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), (50, 51), (60, 60)]
    edges_df = create_local_df(spark, edges, "node long, other long")
    with scratch_tables(spark, "links") as store:
        roots = sorted(map(tuple, connected_components(edges_df, store).collect()))
    assert roots == [*((node, 0) for node in range(1, 40)), (51, 50)]
