import math
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from riskloom.llm import toxicity
from riskloom.llm.toxicity import (
    CharNgramHasher,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    make_corpus,
    make_corpus_from_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, make_df, collect_by_key

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic word stems, inserted into texts with varying suffixes.
TOXIC_STEMS = ["grolb", "znark", "blömp"]


def text(n, length=60):
    rng = random.Random(n)
    words = random_text(n, length, vocabulary=400).split()
    for _ in range(3 * (n % 5 == 0)):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(TOXIC_STEMS) + rng.choice(["", "s", "er", "ing"]),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df = make_corpus(
        spark,
        *((n, text(n)) for n in range(600)),
        *((n, text(0)) for n in range(600, 900)),
        (900, None),
    )
    labels = [(n, int(n % 5 == 0 or n >= 600)) for n in range(900)] + [
        (1, 0),
        (900, 0),
        (2, None),
        (3, 7),
        (None, 1),
    ]
    return fit_toxicity_model(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(make_df(spark, LABELS_SCHEMA, *labels)),
    )


def test_classifies_held_out_documents_accurately(spark, classifier):
    scores = collect_by_key(
        score_toxicity(
            make_corpus(spark, *((n, text(n)) for n in range(1000, 1300))), classifier
        ),
        "doc_id",
    )
    assert (
        np.mean([(row["score"] >= 0.5) == (n % 5 == 0) for n, row in scores.items()])
        >= 0.99
    )


def test_drops_long_text_with_toxic_suffix_and_keeps_clean_long_text(spark, classifier):
    long_text = text(1, 100_000)
    rows = [
        (1, long_text),
        (2, f"{long_text} GROLBISH znarked"),
        (3, None),
        (4, ""),
        (4, ""),
        (5, "x"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(make_corpus(spark, *rows))
    filtered_df = drop_toxic(docs_df, classifier)
    assert filtered_df.columns == docs_df.columns and sorted(
        row["doc_id"] for row in collect_dicts(filtered_df)
    ) == [1, 3, 4, 4, 5]


def reference_logit(model, passage):
    """Compute a passage's logit by enumerating and hashing each character n-gram individually."""
    counts = Counter()
    for word in (f" {word} " for word in passage.lower().split()):
        for ngram in (
            word[i : i + n] for n in range(3, 9) for i in range(len(word) - n + 1)
        ):
            ngram_hash = reduce(
                lambda acc, char: (acc + ord(char)) * 0x9E3779B97F4A7C15 % 2**64,
                ngram,
                0,
            )
            counts[ngram_hash >> 42] += 1
    active_features = (
        (counts[bucket], *weights)
        for bucket, weights in zip(model.buckets, model.weights)
        if bucket in counts
    )
    return model.intercept + sum(
        presence_weight + density_weight * n / (n + (len(passage) + 2) / 2000)
        for n, presence_weight, density_weight in active_features
    )


def test_document_score_matches_max_reference_passage_score(spark, classifier):
    texts = ["", text(1000), text(1001), text(1005, 2000), text(1006, 2000)]
    actual = collect_by_key(
        score_toxicity(make_corpus_from_texts(spark, texts), classifier), "doc_id"
    )
    for doc_id, doc_text in enumerate(texts):
        logit = max(
            reference_logit(classifier, passage)
            for passage in toxicity.split_passages(doc_text)
        )
        assert actual[doc_id]["score"] == pytest.approx(1 / (1 + math.exp(-logit)))


@pytest.mark.parametrize("words", [0, 600, 623, 5000])
def test_split_passages_keeps_every_word_intact(words):
    tokens = [f"w{n}" for n in range(words)]
    passages = toxicity.split_passages(" ".join(tokens))
    assert {word for passage in passages for word in passage.split()} == set(
        tokens
    ) and max(map(len, passages)) < 3200


def test_features_are_scaled_by_log_count_ratios(spark):
    examples_df = make_df(
        spark,
        "text string, toxic int",
        ("ab", 1),
        ("ab ab", 1),
        ("ab", 0),
        ("c", 0),
        ("d", 0),
        ("e", 0),
    )
    hasher = CharNgramHasher(4, 4)
    buckets, ratios = toxicity._log_count_ratios(examples_df, hasher, 4, 2, 1)
    assert buckets.tolist() == hasher.present(["AB"])[1].tolist()
    assert ratios[0] == pytest.approx(math.log((2 / 2 + 0.5) / (1 / 4 + 0.5)))


def test_ngrams_respect_word_boundaries_and_density_increases_with_repeats():
    hasher = CharNgramHasher(4, 8)
    assert hasher.present(["ab cd"])[1].tolist() == sorted(
        [*hasher.present(["ab"])[1], *hasher.present(["cd"])[1]]
    )
    assert hasher.present(["ab" + " " * 1996, "ab ab ab" + " " * 1990])[2].tolist() == [
        1 / 2,
        3 / 4,
    ]


def test_ngrams_are_independent_of_other_texts_in_batch():
    texts = ["", "a", "größer", "", "abcabcabc"]
    text_indices, buckets, _ = CharNgramHasher().present(texts)
    for i, doc_text in enumerate(texts):
        assert (
            buckets[text_indices == i].tolist()
            == CharNgramHasher().present([doc_text])[1].tolist()
        )


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    docs_df = make_corpus_from_texts(spark, ["one", None])
    model = fit_toxicity_model(docs_df, make_df(spark, LABELS_SCHEMA, *labels))
    assert [
        0 < row["score"] < 0.5 for row in collect_dicts(score_toxicity(docs_df, model))
    ] == [True, True]
    assert collect_dicts(score_toxicity(make_corpus_from_texts(spark, []), model)) == []
