"""Tests for conversation repair. All conversations are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import lru_cache
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import transfers
from riskloom.llm.conversation_repair import repair_conversations
from riskloom.llm.conversations import hash_transcripts
from riskloom.llm.re_pair import re_pair
from riskloom.llm.transfers import (
    EditCosts,
    find_min_cost_repair,
    compute_transfer_tables,
)
from tests.llm.support import (
    TURNS_SCHEMA,
    group_by_conversation,
    with_conflicting_columns,
)
from tests.support import collect_dicts, executed_plan, make_df, collect_by_key

ROLES_BY_INITIAL = {"u": "user", "a": "assistant"}


def classify_turn_faults(rows):
    seen = set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        yield (
            "B"
            if not last_char
            else "D" if (role, text) in seen else "-" if last_char in ".!?" else "T"
        )
        seen.add((role, text))


def brute_force_repair(initials, faults, costs=EditCosts()):
    """Return the cost, audit string and role initials of the optimal repair, without an automaton or matrices."""

    @lru_cache(None)
    def solve(index, roles):
        if index == len(initials):
            suffixes = (
                inserted
                for inserted in ("", "a", "ua")
                if re.fullmatch("(s?(ua)+)?", roles + inserted)
            )
            return min(
                (costs.insert * len(inserted), "I" * len(inserted), inserted)
                for inserted in suffixes
            )
        truncation_penalty = costs.truncated * (faults[index] == "T")
        edits = [(costs.delete, "D", "")]
        if faults[index] in "-T":
            edits += [(truncation_penalty, "K", initials[index] or "?")] + [
                (truncation_penalty + costs.rerole, "R", new_role) for new_role in "ua"
            ]
        return min(
            (
                costs.insert * len(inserted) + cost + rest[0],
                "I" * len(inserted) + edit + rest[1],
                inserted + role + rest[2],
            )
            for inserted, (cost, edit, role) in product(
                ("", "u", "a", "ua", "au"), edits
            )
            if re.fullmatch("s?(ua)*u?", extended_roles := roles + inserted + role)
            for rest in [solve(index + 1, re.sub(".*ua", "ua", extended_roles))]
        )

    for index, roles in product(
        reversed(range(len(initials))), ("", "s", "u", "su", "ua", "uau")
    ):
        solve(index, roles)
    return solve(0, "")


def reference_repair(rows):
    """Return the expected report and repaired turns for one conversation's sorted rows."""
    faults = list(classify_turn_faults(rows))
    initials = [role[:1] for _, role, _ in rows]
    cost, audit, roles = brute_force_repair(initials, faults)
    remaining_rows = iter(rows)
    roles = iter(roles)
    turns = []
    for edit in audit:
        turn, role, text = (None, None, "") if edit == "I" else next(remaining_rows)
        if edit != "D":
            initial = next(roles)
            turns.append(
                (role if edit == "K" else ROLES_BY_INITIAL[initial], text, edit, turn)
            )
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    report = {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            name: faults.count(name[0].upper())
            for name in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            first + second not in ("su", "ua", "au")
            for first, second in pairwise(initials)
        ),
    }
    return report | {"cost": cost, "audit": audit}, turns


def assert_repaired(spark, rows, **options):
    result = repair_conversations(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, *rows)), **options
    )
    report = collect_by_key(result.report, "conv_id")
    turns = defaultdict(list)
    for (conv_id, turn), row in sorted(
        collect_by_key(result.turns, "conv_id", "turn").items()
    ):
        assert turn == len(turns[conv_id])
        turns[conv_id].append(tuple(row.values())[2:])
    expected = group_by_conversation(rows)
    assert report.keys() == expected.keys()
    for conv_id, conv_rows in expected.items():
        expected_report, expected_turns = reference_repair(conv_rows)
        assert (report[conv_id], turns[conv_id]) == (
            {"conv_id": conv_id} | expected_report,
            expected_turns,
        )


def make_edge_case_rows(n_rows, n_conversations, n_turns):
    rng = random.Random(n_rows)
    for i in range(n_rows):
        turn = rng.choice([None, *9 * [rng.randrange(-3, n_turns)]])
        role = rng.choice(
            [*4 * ["user", "assistant"], "system", "tool", "admin", "User", "", None]
        )
        text = rng.choice(
            [
                *6 * [f"Line {i}."],
                f"cut {i}",
                "Again!",
                "again",
                "Why? \r\n",
                " \t",
                "",
                None,
            ]
        )
        yield rng.choice(
            [None, *20 * [rng.randrange(n_conversations)]]
        ), turn, role, text


@pytest.mark.parametrize("stretch_turns", [2, 256])
def test_edge_case_repairs_are_optimal_for_any_chunk_size(spark, stretch_turns):
    rows = list(make_edge_case_rows(1500, 250, 9))
    assert_repaired(spark, rows + rows[:100], stretch_turns=stretch_turns)


def test_repairs_long_conversation_with_long_text_and_many_duplicates(spark):
    rows = [
        *make_edge_case_rows(3000, 1, 3000),
        (0, 5, "user", "é " * 600_000 + "?" + " " * 300_000),
    ]
    assert_repaired(spark, rows + [(0, 7, "assistant", "Copy.")] * 1500)


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(4, 3, 1, 0), EditCosts(0, 0, 1, 0), EditCosts(2, 2, 2, 2)],
)
def test_min_cost_repair_matches_brute_force_on_all_short_sequences(costs):
    symbols = ("s-", "u-", "a-", "o-", "uT", "aT", "aD")
    sequences = [
        "".join(sequence)
        for length in range(1, 5)
        for sequence in product(symbols, repeat=length)
    ]
    for sequence, transfer_table in zip(
        sequences, compute_transfer_tables(sequences, costs)
    ):
        cost, (edit_script,) = find_min_cost_repair([transfer_table], costs)
        assert (cost, re.sub("[ua]", "", edit_script)) == brute_force_repair(
            sequence[::2], sequence[1::2], costs
        )[:2]


def test_inserts_missing_turns_at_start_middle_and_end(spark):
    rows = [(1, 0, "assistant", "A."), (1, 1, "assistant", "B."), (1, 7, "user", "C?")]
    result = repair_conversations(
        make_df(spark, TURNS_SCHEMA, *rows), costs=EditCosts(9, 9, 1), stretch_turns=4
    )
    assert [
        (row["audit"], row["cost"], row["gaps"]) for row in collect_dicts(result.report)
    ] == [("IKIKKI", 3, 5)]
    transcript = "user:\nassistant:A.\nuser:\nassistant:B.\nuser:C?\nassistant:"
    digests = collect_dicts(hash_transcripts(result.turns))
    assert digests == [
        {"conv_id": 1, "sha256": hashlib.sha256(transcript.encode()).hexdigest()}
    ]


def test_handles_empty_input_and_conversations_without_turns(spark):
    result = repair_conversations(
        make_df(spark, TURNS_SCHEMA), make_df(spark, "conv_id int", (3,), (3,), (None,))
    )
    assert [tuple(row.values()) for row in collect_dicts(result.report)] == [
        (3, 0, 0, 0, 0, 0, 0, "")
    ]
    assert (
        collect_dicts(hash_transcripts(result.turns))
        == collect_dicts(repair_conversations(make_df(spark, TURNS_SCHEMA)).report)
        == []
    )


def test_texts_are_scanned_and_shuffled_once(spark, tiny):
    plan = executed_plan(
        repair_conversations(spark.read.parquet(f"{tiny}/conversations.parquet")).turns
    )
    assert plan.count("FileScan") == 1 and not re.search(r"MapInArrow.*\btext#", plan)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=6))
def test_re_pair_round_trips_and_leaves_no_repeated_pairs(sequences):
    grammar = re_pair(sequences, 3)
    expansions = [[0], [1], [2]]
    for first, second in grammar.rules:
        expansions.append(expansions[first] + expansions[second])
    assert [
        sum((expansions[symbol] for symbol in sequence), [])
        for sequence in grammar.sequences
    ] == sequences
    assert (
        max(
            Counter(
                pair for sequence in grammar.sequences for pair in pairwise(sequence)
            ).values(),
            default=1,
        )
        == 1
    )


def test_shared_patterns_are_computed_once(monkeypatch):
    calls, original_then = [], transfers.then
    monkeypatch.setattr(
        transfers, "then", lambda *args: calls.append(args) or original_then(*args)
    )
    compute_transfer_tables(
        ["u-a-" * n_pairs for n_pairs in range(1000, 1020)], EditCosts()
    )
    assert len(calls) < 100
