from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.mixing import compute_capped_targets, materialize_mix, mix_sources
from riskloom.llm.queries import rotating_weights
from riskloom.llm.splitting_tree import get_shard_blocks, compute_shard_quotas
from tests.llm.support import random_text, with_conflicting_columns, words_of
from tests.support import collect_dicts, make_df, collect_by_key
from tests.support import settings as session_settings

DOCS_SCHEMA = "doc_id long, text string, source string"
ROWS = [
    *((n, random_text(n, n % 40), "hot") for n in range(600)),
    *(
        (n, random_text(n, 10 + n % 7), ["B", "a", None, "é"][n % 4])
        for n in range(600, 900)
    ),
    *[
        (900, None, "a"),
        (901, "", "empty"),
        (902, "two\twords", "tiny"),
        (903, random_text(0, 5000), "B"),
    ],
]
SMALL_SHARD_OPTIONS = {"block_words": 64, "shard_words": 2000}


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        with_conflicting_columns(
            make_df(spark, DOCS_SCHEMA, *ROWS, *ROWS[:50], (None, "x", "a"))
        ),
        rotating_weights,
        **SMALL_SHARD_OPTIONS,
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    assert compute_capped_targets([1, 10, 89], [3, 1, 1], Fraction(100), 3) == [
        3,
        30,
        67,
    ]
    assert compute_capped_targets([50, 50, 0, 9], [1, 3, 2, 0], Fraction(100), 3) == [
        25,
        75,
        0,
        0,
    ]
    assert compute_capped_targets([5, 5], [1, 1], Fraction(100), 3) == [15, 15]


def test_sources_meet_targets_and_documents_respect_epoch_cap(mix):
    sources = collect_by_key(mix.sources, "source")
    documents = collect_by_key(mix.documents, "doc_id")
    assert [
        sources[name]["weight"]
        for name in ("B", "a", "empty", "hot", "tiny", "é", None)
    ] == [1, 2, 3, 1, 2, 3, 1]
    assert {doc_id: row["size"] for doc_id, row in documents.items()} == {
        doc_id: len(words_of(text)) for doc_id, text, _ in ROWS
    }
    assert sum(row["target"] for row in sources.values()) == pytest.approx(
        sum(r["size"] for r in documents.values())
    )
    for name, source in sources.items():
        source_docs = [row for row in documents.values() if row["source"] == name]
        assert (
            sum(row["taken"] for row in source_docs)
            == round(source["target"])
            <= 3 * source["source_size"]
        )
        assert all(0 <= row["taken"] <= 3 * row["size"] for row in source_docs)
        assert sum(row["taken"] % max(row["size"], 1) > 0 for row in source_docs) <= 1


def test_samples_are_unique_and_shards_interleave_sources(mix):
    samples = sorted(collect_by_key(mix.draws, "shard", "block", "offset").items())
    assert len({(row["doc_id"], row["epoch"]) for _, row in samples}) == len(samples)
    source_by_doc_id = {doc_id: source for doc_id, _, source in ROWS}
    for shard in {key[0] for key, _ in samples}:
        source_order = [
            source_by_doc_id[row["doc_id"]] for key, row in samples if key[0] == shard
        ]
        assert sum(a != b for a, b in zip(source_order, source_order[1:])) > 8


def test_samples_match_word_by_word_reference(spark, mix):
    def shuffle_key(doc_id):
        hash_seed = xxhash.xxh64_intdigest(bytes(4), 42)
        return int.from_bytes(
            xxhash.xxh64_digest(doc_id.to_bytes(8, "little"), hash_seed),
            "big",
            signed=True,
        )

    sources = sorted(collect_dicts(mix.sources), key=lambda row: row["source_no"])
    targets = [round(source["target"]) for source in sources]
    quotas = np.array([-(-target // 64) for target in targets])
    n_shards = -(-sum(targets) // 2000)
    shard_blocks = (
        enumerate(zip(*get_shard_blocks(quotas, n_shards, shard, 0)))
        for shard in range(n_shards)
    )
    block_locations = {
        block: (shard, position)
        for shard, blocks in enumerate(shard_blocks)
        for position, block in blocks
    }
    expected = {}
    for source_no, source in enumerate(sources):
        source_docs = sorted(
            (row for row in ROWS if row[2] == source["source"]),
            key=lambda row: shuffle_key(row[0]),
        )
        stream = [
            (doc_id, epoch, word)
            for epoch in range(3)
            for doc_id, text, _ in source_docs
            for word in words_of(text)
        ]
        for i, (doc_id, epoch, word) in enumerate(stream[: targets[source_no]]):
            expected.setdefault(
                (doc_id, epoch), (*block_locations[source_no, i // 64], i % 64, [])
            )[-1].append(word)
    actual = collect_by_key(
        materialize_mix(make_df(spark, DOCS_SCHEMA, *ROWS), mix.draws),
        "doc_id",
        "epoch",
    ).items()
    assert {
        key: (row["shard"], row["block"], row["offset"], words_of(row["text"]))
        for key, row in actual
    } == expected
    assert all(row["words"] == len(expected[key][-1]) for key, row in actual)


def test_long_text_is_fully_counted_and_truncated_at_target(spark):
    docs_df = make_df(
        spark,
        f"{DOCS_SCHEMA}, n_chars long",
        (1, " " + "word\n" * 400_000 + " " * 200_000, "a", 0),
    )
    (row,) = collect_dicts(
        materialize_mix(
            docs_df, mix_sources(docs_df, {"a": 1}, budget_share=0.75).draws, "n_chars"
        )
    )
    assert (row["words"], row["n_chars"], row["text"]) == (
        300_000,
        1_500_000,
        " " + "\n".join(["word"] * 300_000),
    )


def test_samples_depend_on_seed_but_not_partitioning(spark, mix):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 37}):
        docs_df = make_df(spark, DOCS_SCHEMA, *reversed(ROWS)).repartition(3)
        mixes = [
            mix_sources(docs_df, rotating_weights, seed=seed, **SMALL_SHARD_OPTIONS)
            for seed in (0, 1)
        ]
        same_seed_samples, other_seed_samples = (
            collect_by_key(result.draws, "doc_id", "epoch") for result in mixes
        )
    assert (
        same_seed_samples
        == collect_by_key(mix.draws, "doc_id", "epoch")
        != other_seed_samples
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "unweighted", "other")]])
def test_samples_nothing_from_empty_or_unweighted_input(spark, rows):
    result = mix_sources(make_df(spark, DOCS_SCHEMA, *rows), {None: 1})
    assert [row["taken"] for row in collect_dicts(result.documents)] == [0] * len(rows)


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 70), min_size=1, max_size=5),
    st.integers(1, 9),
    st.integers(0, 99),
)
def test_each_block_is_assigned_once_and_shards_are_balanced(quotas, n_shards, seed):
    shard_blocks = [
        list(zip(*get_shard_blocks(np.array(quotas), n_shards, shard, seed)))
        for shard in range(n_shards)
    ]
    assert Counter(sum(shard_blocks, [])) == {
        (source, n): 1 for source, quota in enumerate(quotas) for n in range(quota)
    }
    assert max(map(len, shard_blocks)) - min(map(len, shard_blocks)) <= 1


def test_shard_quotas_have_hypergeometric_mean_and_variance():
    counts = [
        compute_shard_quotas(np.array([300, 700]), 10, 6, seed)[1][0]
        for seed in range(1500)
    ]
    assert np.mean(counts) == pytest.approx(30, abs=0.5)
    assert np.var(counts) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.12)


def test_very_large_quotas_split_exactly_with_hypergeometric_variance():
    quotas = np.array([3, 7]) * 10**12
    assert (
        sum(compute_shard_quotas(quotas, 4, shard, 0)[1] for shard in range(4)).tolist()
        == quotas.tolist()
    )
    first_shard_quotas = np.array(
        [compute_shard_quotas(quotas, 2, 0, seed)[1] for seed in range(1500)]
    )
    assert set(first_shard_quotas.sum(axis=1)) == {5 * 10**12}
    assert np.var(first_shard_quotas[:, 0]) == pytest.approx(
        5e12 * 0.3 * 0.7 / 2, rel=0.12
    )
