"""Tests for secret scanning and redaction. All credentials in these tests are fake."""

import random
import re
from pathlib import Path

import pytest

from riskloom.llm.secret_rules import BASE_RULES, DEFAULT_RULES, SecretRule
from riskloom.llm.secret_scan import read_ledger, redact_secrets, scan_secrets
from tests.llm.support import (
    make_corpus,
    make_corpus_from_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, make_df, collect_by_key

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
VERSIONS_SCHEMA = "commit string, file string, text string"


def reference_spans(text):
    """Return the expected spans for the base rules by matching each regex and then filtering on length."""
    text = text or ""
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 32
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, kind, end in sorted(matches)
    ]


def test_span_offsets_match_regex_reference(spark, sliced, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "SeCret",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    fragments += ["abcd", HEX, HEX[:16], "AKIA", "Z9" * 3]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    texts += [
        None,
        "",
        "token=secret: abcdefghij",
        f"{random_text(0, 100_000)} 😀{ACCESS}",
    ]
    texts += [f"{HEX} " * 20_000, *[HEX] * 200]
    actual = collect_by_key(
        scan_secrets(
            with_conflicting_columns(make_corpus_from_texts(spark, texts)),
            str(tmp_path),
            BASE_RULES,
        ),
        "doc_id",
    )
    assert [actual[doc_id]["spans"] for doc_id in range(len(texts))] == [
        reference_spans(text) for text in texts
    ]


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, tmp_path):
    def run_scan(rules, *rows):
        report_df = scan_secrets(
            make_df(spark, VERSIONS_SCHEMA, *rows),
            str(tmp_path),
            rules,
            ["commit", "file"],
        )
        kinds = {
            key: [span["kind"] for span in row["spans"]]
            for key, row in collect_by_key(report_df, "commit", "file").items()
        }
        return kinds, sum(
            len(row["rules"])
            for row in collect_dicts(read_ledger(spark, str(tmp_path)))
        )

    history = [("c1", "a", HEX), ("c2", "a", "pin 1234"), ("c2", None, HEX)]
    pin_rule = SecretRule("pin", r"pin \d{4}")
    longer_pin_rule = SecretRule("pin", r"pin \d{5}")
    first_result = run_scan(BASE_RULES, *history)
    assert first_result == (
        {("c1", "a"): ["hex"], ("c2", "a"): [], ("c2", None): ["hex"]},
        2 * 3,
    )
    assert (
        run_scan(BASE_RULES, *history) == first_result
        and len(list(tmp_path.glob("scan-*"))) == 1
    )

    kinds, n_pairs = run_scan([*BASE_RULES, pin_rule], *history, ("c3", "b", ACCESS))
    assert (kinds["c2", "a"], kinds["c3", "b"], kinds["c1", "a"], n_pairs) == (
        ["pin"],
        ["access"],
        ["hex"],
        3 * 4,
    )
    kinds, n_pairs = run_scan([*BASE_RULES, longer_pin_rule], *history)
    assert (kinds["c2", "a"], n_pairs) == ([], 3 * 4 + 2)


def test_incomplete_scan_is_rerun(spark, tmp_path):
    docs_df = make_corpus_from_texts(spark, [HEX])
    scan_secrets(docs_df, str(tmp_path))
    next(Path(tmp_path).glob("scan-*/_SUCCESS")).unlink()
    assert collect_dicts(read_ledger(spark, str(tmp_path))) == []
    assert collect_dicts(scan_secrets(docs_df, str(tmp_path)))[0]["spans"] == [
        {"kind": "hex", "start": 0, "end": 32}
    ]


def test_redaction_masks_all_secret_kinds_and_preserves_other_text(spark, tmp_path):
    secrets = [
        f'token = "{HEX}',
        ACCESS,
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "ghp_" + "x" * 36,
        "xoxb-made-up-for-tests",
        "AIza" + "x" * 35,
        "eyJhmadeupmadeup.eyJmadeupmadeup." + "x" * 16,
        "://user:made-up@",
    ]
    rows = [
        (n, f"\ufeff😀 {secret} \ufeffé {secret}") for n, secret in enumerate(secrets)
    ]
    rows += [
        (20, None),
        (21, "clean"),
        (21, HEX),
        (21, HEX),
        (None, f"{HEX}{ACCESS}, {HEX}"),
    ]
    docs_df = with_conflicting_columns(make_corpus(spark, *rows))
    redacted_df = redact_secrets(docs_df, str(tmp_path), DEFAULT_RULES, mask="*")
    expected = [(n, "\ufeff😀 * \ufeffé *") for n in range(len(secrets))]
    expected += [(20, None), (21, "clean"), (21, "*"), (21, "*"), (None, "**, *")]
    assert redacted_df.columns == docs_df.columns
    assert sorted(
        ((row["doc_id"], row["text"]) for row in collect_dicts(redacted_df)), key=str
    ) == sorted(expected, key=str)


def test_empty_input_has_no_findings_and_empty_rules_raise(spark, tmp_path):
    assert (
        collect_dicts(scan_secrets(make_corpus_from_texts(spark, []), str(tmp_path)))
        == []
    )
    with pytest.raises(ValueError, match="at least one rule"):
        scan_secrets(make_corpus_from_texts(spark, []), str(tmp_path), [])
