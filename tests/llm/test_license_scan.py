import random
import re

import pytest

from riskloom.llm import license_scan
from riskloom.llm.license_scan import scan_licenses
from riskloom.llm.license_templates import (
    BASE_PHRASES,
    NOTICES,
    LicenseTemplate,
    create_template_table,
)
from tests.llm.support import (
    make_corpus,
    apply_random_edits,
    lower_ascii,
    make_corpus_from_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, executed_plan, collect_by_key


def tokenize_license(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_phrase_matches(text, templates=BASE_PHRASES):
    words = tokenize_license(text)
    phrases = [
        (template.label, tokenize_license(template.text)) for template in templates
    ]
    return sorted(
        (i, label)
        for label, phrase in phrases
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    )


def test_finds_every_occurrence_of_exact_phrases(spark):
    rng = random.Random(0)
    fragments = [
        "MIT",
        "mit",
        "License",
        "license",
        "Apache",
        "General",
        "public",
        "MİT",
        "é",
        "la",
        "la",
    ]
    separators = [" ", " ", "-", "_\n", "", "\u00a0"]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randrange(60))
        )
        for _ in range(300)
    ]
    texts += [
        None,
        "",
        "mit",
        "general public",
        f"{random_text(0, 100_000)} General Public License",
        "MIT license " * 5000,
    ]
    templates = [
        *BASE_PHRASES,
        LicenseTemplate("echo", "echo", "la la la"),
        LicenseTemplate("one", "one", "É"),
    ]
    actual = collect_by_key(
        scan_licenses(
            with_conflicting_columns(make_corpus_from_texts(spark, texts)),
            create_template_table(spark, templates),
        ),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["n_words"] == len(tokenize_license(text))
        assert sorted(
            (m["start"], m["label"]) for m in actual[doc_id]["matches"]
        ) == reference_phrase_matches(text, templates)


def test_edits_shift_alignment_and_lower_score(spark):
    grant = tokenize_license(NOTICES[0].text)
    edited = (
        grant[:20]
        + ["two", "more"]
        + grant[20:50]
        + grant[53:70]
        + ["other"]
        + grant[71:]
    )
    reordered = [
        word
        for start in range(len(grant) - 6, -1, -6)
        for word in grant[start : start + 6]
    ]
    passages = [grant, edited, grant + grant, grant[3:], grant[:40], reordered]
    texts = [
        " ".join([random_text(0, 0 if passage == grant[3:] else 7), *passage])
        for passage in passages
    ]
    result_df = scan_licenses(
        make_corpus_from_texts(spark, texts), create_template_table(spark)
    )
    actual = {
        doc_id: [tuple(m.values()) for m in row["matches"]]
        for doc_id, row in collect_by_key(result_df, "doc_id").items()
    }
    n_words = len(grant)
    assert actual == {
        0: [(7, 7 + n_words, "mit grant", "mit", 1)],
        1: [(7, 6 + n_words, "mit grant", "mit", pytest.approx(1 - 6 / n_words))],
        2: [
            (7, 7 + n_words, "mit grant", "mit", 1),
            (7 + n_words, 7 + 2 * n_words, "mit grant", "mit", 1),
        ],
        3: [(0, n_words - 3, "mit grant", "mit", pytest.approx(1 - 3 / n_words))],
        4: [],
        5: [],
    }
    assert not re.search("Python|Arrow|Pandas|Cartesian", executed_plan(result_df))


def min_edit_distance(template, words):
    """Return the minimum word-level edit distance between a template and any contiguous span of a text."""
    row = [0] * (len(words) + 1)
    for template_word in template:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != template_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@pytest.mark.parametrize("broadcast_words", [10**6, 0])
def test_notice_score_matches_min_edit_distance_despite_repeated_fragments(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(license_scan, "_BROADCAST_WORDS", broadcast_words)
    rng, cases = random.Random(0), []
    for i in range(84):
        notice = NOTICES[i % len(NOTICES)]
        words = tokenize_license(notice.text)
        body = apply_random_edits(
            " ".join(words), i, i // len(NOTICES) * len(words) // 30
        )
        fragments = words[: rng.randrange(9)], words[len(words) - rng.randrange(9) :]
        cases.append(
            (
                notice,
                [
                    *random_text(i, i % 3 * 20).split(),
                    *fragments[0],
                    *body.split(),
                    *fragments[1],
                ],
            )
        )
    docs_df = make_corpus_from_texts(
        spark, [" ".join(doc_words) for _, doc_words in cases]
    )
    actual = collect_by_key(
        scan_licenses(docs_df, create_template_table(spark)), "doc_id"
    )
    for doc_id, (notice, doc_words) in enumerate(cases):
        words = tokenize_license(notice.text)
        expected_score = 1 - min_edit_distance(words, doc_words) / len(words)
        scores = [
            match["score"]
            for match in actual[doc_id]["matches"]
            if match["template"] == notice.name
        ]
        assert scores == [expected_score] * (
            expected_score >= notice.min_score - 1e-9
        ), doc_id


def test_rows_with_duplicate_ids_are_scanned_independently(spark):
    docs_df = make_corpus(
        spark,
        (1, "MIT License"),
        (1, "MIT License"),
        (1, "no notice"),
        (None, "MIT License"),
    )
    actual = collect_dicts(scan_licenses(docs_df, create_template_table(spark)))
    assert sorted((row["doc_id"], len(row["matches"])) for row in actual) == [
        (1, 0),
        (1, 1),
        (1, 1),
    ]


def test_handles_empty_inputs_and_invalid_templates(spark):
    assert (
        collect_dicts(
            scan_licenses(
                make_corpus_from_texts(spark, []), create_template_table(spark)
            )
        )
        == []
    )
    empty_template_df = create_template_table(
        spark, [LicenseTemplate("none", "none", "...")]
    )
    assert collect_dicts(
        scan_licenses(make_corpus_from_texts(spark, ["a b"]), empty_template_df)
    ) == [{"doc_id": 0, "n_words": 2, "matches": []}]
    with pytest.raises(ValueError, match="min_score"):
        scan_licenses(
            make_corpus_from_texts(spark, []),
            create_template_table(
                spark, [LicenseTemplate("loose", "loose", "a b c d", 0.2)]
            ),
        )
