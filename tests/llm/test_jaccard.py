import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm import group_visits
from riskloom.llm.components import find_connected_components
from riskloom.llm.counting import BlockConfig
from riskloom.llm.jaccard import drop_near_duplicates, find_jaccard_components
from riskloom.llm.token_groups import BitmapGroup, TokenSet, SimilaritySearch
from riskloom.sources.scratch import ScratchDir
from tests.llm.support import (
    make_corpus,
    apply_random_edits,
    make_corpus_from_texts,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_dicts, make_df, collect_by_key

MATRIX_SCHEMA = "group_id long, cluster long, bytes long, smallest long, largest long, leading array<long>, members long"


def reference_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_jaccard(texts, width, threshold):
    shingles = {
        doc_id: {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }
        for doc_id, words in (
            (doc_id, words_of(text)) for doc_id, text in texts.items()
        )
    }
    min_similarity = Fraction(str(threshold))
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and overlap >= min_similarity * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    roots = reference_components(shingles, edges)
    endpoints = [node for edge in edges for node in edge]
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": roots[doc_id],
            "n_links": endpoints.count(doc_id),
        }
        for doc_id in shingles
    }


@pytest.fixture(scope="module")
def tangled():
    """Texts by ID: near-duplicate clusters, an overlap chain, filled-in templates, a common passage and edge cases."""
    texts = [
        apply_random_edits(random_text(cluster, 40 + 25 * cluster), n, n % 4)
        for cluster in range(6)
        for n in range(22)
    ]
    chain = random_text("chain", 400).split()
    texts += [" ".join(chain[start : start + 150]) for start in range(0, 200, 5)]
    texts += [
        f"{random_text('form', size)} own{n}"
        for size in (8, 14, 19, 60)
        for n in range(size, size + 4)
    ]
    texts += [random_text("form", 14)] + [
        random_text("hot", 50) + " " + random_text(n, n) for n in range(30)
    ]
    texts += [random_text(n, 25, vocabulary=2) for n in range(40)] + [
        random_text(1, 65)
    ] * 120
    texts += [
        None,
        "",
        " \n",
        "",
        "one",
        "ONE",
        "one two",
        "one\ttwo",
        "two one",
        "É",
        "é",
        random_text("long", 60_000),
    ]
    texts.append(apply_random_edits(texts[-1], 0, 300))
    ids = random.Random(0).sample(range(-1000, 1000), len(texts))
    return dict(zip(ids, texts))


@pytest.mark.parametrize(
    ("width", "threshold", "plan"),
    [
        (3, 0.9, {}),
        (5, 0.8, {"group_tokens": 1000, "blocking": BlockConfig(60_000, fan_in=4)}),
        (2, 0.5, {}),
    ],
)
def test_links_and_components_match_brute_force(
    spark, sliced, tangled, width, threshold, plan
):
    result_df = find_jaccard_components(
        with_conflicting_columns(make_corpus(spark, *tangled.items())),
        width,
        threshold,
        **plan,
    )
    assert collect_by_key(result_df, "doc_id") == brute_force_jaccard(
        tangled, width, threshold
    )


def test_components_of_large_cluster_match_brute_force_without_link_counts(
    spark, sliced, tangled
):
    large_cluster = {
        5000 + n: apply_random_edits(random_text("crowd", 120), n, n % 7)
        for n in range(300)
    }
    texts = tangled | large_cluster
    result_df = find_jaccard_components(
        make_corpus(spark, *texts.items()), 5, 0.8, group_tokens=1000, count_links=False
    )
    expected = {
        doc_id: row["component_id"]
        for doc_id, row in brute_force_jaccard(texts, 5, 0.8).items()
    }
    assert result_df.columns == ["doc_id", "n_shingles", "component_id"]
    assert dict(result_df.select("doc_id", "component_id").collect()) == expected


def test_candidates_exclude_intra_cluster_pairs(spark, monkeypatch):
    monkeypatch.setattr(group_visits, "_GUESTS_PER_PIECE", 16)
    clustered = [(group_id, 0, 500, 10, 10, [7], group_id) for group_id in range(50)]
    unclustered = [
        (50, None, 1, 10, 10, [7], 50),
        (51, None, 2, 9, 9, [7, 8], 51),
        (52, None, 3, 99, 99, [7], 52),
    ]
    with ScratchDir(spark, "test") as scratch:
        candidates = group_visits.generate_all_candidates(
            make_df(spark, MATRIX_SCHEMA, *clustered, *unclustered),
            Fraction(4, 5),
            scratch,
        ).collect()
    expected = [
        (probe_id, host_id) for probe_id in (50, 51) for host_id in range(50)
    ] + [(50, 51)]
    assert sorted(map(tuple, candidates)) == sorted(expected)


def test_each_probe_group_is_paired_once_with_each_clustered_group(
    spark, sliced, monkeypatch
):
    monkeypatch.setattr(group_visits, "_GUESTS_PER_PIECE", 4)
    clustered = [
        (group_id, 0, 500, 10, 10, list(range(100, 130)), group_id)
        for group_id in range(20)
    ]
    probes = [
        (group_id, None, 1, 10, 10, [group_id], group_id)
        for group_id in range(100, 130)
    ]
    with ScratchDir(spark, "test") as scratch:
        candidates = group_visits.generate_all_candidates(
            make_df(spark, MATRIX_SCHEMA, *clustered, *probes), Fraction(4, 5), scratch
        ).collect()
    assert sorted(map(tuple, candidates)) == [
        (probe_id, host_id) for probe_id in range(100, 130) for host_id in range(20)
    ]


def test_hot_token_yields_one_seed_candidate_per_group_split_into_batches(spark):
    matrix_df = make_df(
        spark,
        MATRIX_SCHEMA,
        *(
            (group_id, None, 100, 10, 10, [7, 1000 + group_id // 2], group_id)
            for group_id in range(201)
        ),
    )
    candidates_df = group_visits.generate_seed_candidates(matrix_df)
    assert sorted(map(tuple, candidates_df.collect())) == [
        (group_id, 200) for group_id in range(200)
    ]
    rows = collect_dicts(
        group_visits.batch_candidates(matrix_df, candidates_df, turn_bytes=2000).where(
            "host_id = 200"
        )
    )
    host_batches = sorted(
        (row["turn"], row["unsearched"]) for row in rows if not row["is_guest"]
    )
    probe_batches = [row["turn"] for row in rows if row["is_guest"]]
    assert host_batches == [(batch, batch == 0) for batch in range(10)]
    assert len(probe_batches) == 200 and all(
        0 < probe_batches.count(batch) < 40 for batch in range(10)
    )


def test_threshold_is_inclusive_and_duplicate_or_null_ids_are_handled(spark):
    ten_words = "a b c d e f g h i j"
    nine_words = "a b c d e f g h i"
    eight_words = "a b c d e f g h"
    docs_df = make_corpus(
        spark,
        (3, ten_words),
        (2, nine_words),
        (2, nine_words),
        (1, eight_words),
        (1, "a"),
        (None, ten_words),
    )
    actual = sorted(
        tuple(row.values())
        for row in collect_dicts(find_jaccard_components(docs_df, 1, 0.9))
    )
    assert actual == [(1, 8, 1, 0), (2, 9, 2, 1), (3, 10, 2, 1)]


def test_empty_corpus_preserves_columns(spark):
    docs_df = with_conflicting_columns(make_corpus_from_texts(spark, []))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and collect_dicts(deduplicated_df) == []
    )


def test_upper_bound_prunes_queries_before_searching_group(monkeypatch):
    def make_group(*token_lists):
        return BitmapGroup.of(
            [
                TokenSet(tokens[0], 1, len(tokens), np.array(tokens))
                for tokens in token_lists
            ]
        )

    searched_queries = []
    monkeypatch.setattr(
        SimilaritySearch,
        "_open",
        lambda self, queries, query, *_, **__: searched_queries.append(query) or (),
    )
    search = SimilaritySearch(make_group([1, 2, 3, 4], [3, 4, 5, 6]), Fraction(3, 4))
    list(search.from_outside(make_group([7, 8, 1, 2], [9, 1, 5, 6], [10, 11, 12, 13])))
    assert searched_queries == [1]


def test_output_rows_are_linear_in_clique_size():
    members = [
        TokenSet(n, 1, 100, np.delete(np.arange(101), n % 101)) for n in range(500)
    ]
    search = SimilaritySearch(BitmapGroup.of(members), Fraction(9, 10))
    rows = [*search.among_members(), *search.member_links()]
    assert (
        len(rows) < 2 * len(members)
        and sum(n_links for *_, n_links in rows) == 500 * 499
    )


def test_comparisons_are_linear_in_clique_size_without_link_counts(monkeypatch):
    comparison_counts = []
    original_compare = SimilaritySearch._similar_among
    monkeypatch.setattr(
        SimilaritySearch,
        "_similar_among",
        lambda *args: comparison_counts.append(len(args[1])) or original_compare(*args),
    )
    members = [
        TokenSet(n, 1, 100, np.delete(np.arange(101), n % 101)) for n in range(2000)
    ]
    search = SimilaritySearch(
        BitmapGroup.of(members[:1000]), Fraction(9, 10), counted=False
    )
    edges = [
        row[:2]
        for row in (
            *search.among_members(),
            *search.from_outside(BitmapGroup.of(members[1000:])),
        )
    ]
    assert set(reference_components(range(2000), edges).values()) == {0} and sum(
        comparison_counts
    ) < 20 * len(members)


@pytest.mark.parametrize("seed", range(5))
def test_skipping_connected_members_preserves_edges(seed):
    rng = random.Random(seed)
    members = [
        TokenSet(n, 1, 12, np.array(rng.sample(range(15 + seed), 12)))
        for n in range(400)
    ]

    def find_edges(counted):
        search = SimilaritySearch(
            BitmapGroup.of(members[:250]), Fraction(4, 5), counted
        )
        return [
            row[:2]
            for row in (
                *search.among_members(),
                *search.from_outside(BitmapGroup.of(members[250:])),
            )
        ]

    assert find_edges(counted=False) == find_edges(counted=True) != []


def test_finds_connected_components_across_multiple_tasks(spark):
    nodes = random.Random(1).sample(range(10_000), 400)
    edges = [
        *zip(nodes[:120], nodes[1:121]),
        *((nodes[200], node) for node in nodes[200:]),
    ]
    with ScratchDir(spark, "test") as scratch:
        actual = dict(
            find_connected_components(
                make_df(spark, "a long, b long", *edges), scratch, edges_per_task=100
            ).collect()
        )
    assert actual == {
        node: root
        for node, root in reference_components(nodes, edges).items()
        if node != root
    }
