"""Minimum-cost repair of conversation structure, using dynamic programming over a shared grammar.

Spark encodes each row as a symbol for its role and defect, and each conversation chunk (the ``stretch`` column)
as a sequence of these symbols. Each task compresses its sequences with Re-Pair and evaluates one transfer matrix
per rule, so a pattern shared by many conversations is solved once. The matrices of a conversation's chunks are
then multiplied, and the optimal edits are joined back to the texts, which are shuffled once and never enter Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    flatten,
    get,
    inline,
    least,
    left,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from riskloom.arrow import Columns, append_columns, to_arrow_schema_from_ddl
from riskloom.functions.columns import alias_columns
from riskloom.llm.conversations import (
    CHUNK_KEYS,
    TURNS_PER_CHUNK,
    collect_sorted_chunks,
    assign_turn_chunks,
)
from riskloom.llm.transfers import (
    BLANK,
    DUPLICATE,
    SOUND,
    TRUNCATED,
    EditCosts,
    find_min_cost_repair,
    compute_transfer_tables,
)

_TRANSFER_SCHEMA = (
    "transfer array<array<struct<cost: bigint, state: int, script: string>>>"
)
_PLAN_SCHEMA = "cost bigint, edits array<struct<first_turn: bigint, script: string>>"
_COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_RUNS_PER_GRAMMAR = 10_000
_BYTES_PER_GRAMMAR = 1 << 19


@dataclass(frozen=True)
class RepairResult:
    """Output DataFrames of ``repair_conversations``.

    ``report`` has one row per ``conv_id``. It counts ``gaps`` in the turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` rows, and ``illegal`` pairs of adjacent roles. It also includes the repair's ``cost`` and an
    ``audit`` string with the first letter of each edit, in order.

    ``turns`` holds the repaired conversations: ``conv_id``, ``turn`` renumbered from 0, ``role``, ``text``, the
    ``edit`` that produced the row, and its ``source_turn``, which is null for inserted rows.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame,
    expected_ids: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
    stretch_turns: int = TURNS_PER_CHUNK,
) -> RepairResult:
    """Repair each conversation so it is either empty or an optional system turn followed by user/assistant pairs.

    Roles are identified by their first character. Each row is assigned the first defect that applies: *blank* if
    it contains only ASCII whitespace, *duplicate* if an earlier row has the same role and text, and *truncated*
    if it does not end in one of ``.!?``, ignoring trailing ASCII whitespace. The edits are Keep, Rerole (to user
    or assistant), Delete (always applied to blank and duplicate rows) and Insert (adds an empty turn at any
    position). Ties between minimum-cost repairs are broken by the alphabetically first audit string.

    A ``conv_id`` in ``expected_ids`` that has no rows is reported with zero counts and an empty audit. Texts and
    conversations of any length are repaired in full; ``stretch_turns`` sets the chunk size and does not affect
    the result. Empty input produces empty outputs. See the ``conversations`` module for the handling of nulls,
    ties and duplicate rows.
    """
    chunks = collect_sorted_chunks(assign_turn_chunks(turns, stretch_turns))
    plans = _build_edit_plans(
        _add_transfer_matrices(_encode_symbol_runs(chunks), costs), costs
    )
    report = _build_report(plans)
    if expected_ids is not None:
        ids = (
            expected_ids.select(col("conv_id").cast("long").alias("conv_id"))
            .dropna()
            .distinct()
        )
        report = report.join(ids, "conv_id", "full").fillna(
            dict.fromkeys(_COUNT_COLUMNS, 0) | {"audit": ""}
        )
    return RepairResult(report, _apply_edits(chunks, plans))


def _encode_symbol_runs(chunks: DataFrame) -> DataFrame:
    """Encode each chunk's rows as ``symbols`` and compute the min, max and distinct count of its turn numbers."""
    trimmed_text = rtrim("text", lit(" \t\n\v\f\r"))
    role_initial = left("role", lit(1))
    rows = chunks.select(*CHUNK_KEYS, posexplode("turns").alias("place", "row")).select(
        *CHUNK_KEYS, "place", "row.*"
    )
    position = struct("stretch", "place")
    content_hash = unhex(sha2(concat(F.hex("role"), lit(":"), "text"), 256))
    first_seen = rows.groupBy("conv_id", content_hash).agg(
        F.min(position).alias("first")
    )
    first_seen = first_seen.select("conv_id", "first.*", lit(True).alias("is_first"))

    features = {
        "initial": when(role_initial.isin("s", "u", "a"), role_initial).otherwise("o"),
        "last": right(trimmed_text, lit(1)),
    }
    annotated = rows.select(
        *CHUNK_KEYS, "place", "turn", *alias_columns(features)
    ).join(first_seen, [*CHUNK_KEYS, "place"], "left")
    defect = (
        when(col("last") == "", BLANK)
        .when(col("is_first").isNull(), DUPLICATE)
        .when(~col("last").isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    symbols = sort_array(
        collect_list(struct("place", concat("initial", defect).alias("symbol")))
    )
    return annotated.groupBy(*CHUNK_KEYS).agg(
        array_join(symbols["symbol"], "").alias("symbols"),
        F.min("turn").alias("lowest"),
        F.max("turn").alias("highest"),
        size(collect_set("turn")).alias("numbered"),
    )


def _add_transfer_matrices(symbol_runs: DataFrame, costs: EditCosts) -> DataFrame:
    transfer_type = to_arrow_schema_from_ddl(_TRANSFER_SCHEMA).field(0).type

    def compute_transfers(batch: pa.RecordBatch) -> Columns:
        encoded = batch["symbols"].dictionary_encode()
        transfers = compute_transfer_tables(encoded.dictionary.to_pylist(), costs)
        return {"transfer": pa.array(transfers, transfer_type).take(encoded.indices)}

    return append_columns(
        symbol_runs,
        compute_transfers,
        _TRANSFER_SCHEMA,
        (),
        _RUNS_PER_GRAMMAR,
        _BYTES_PER_GRAMMAR,
    )


def _build_edit_plans(symbol_runs: DataFrame, costs: EditCosts) -> DataFrame:
    """Return one row per conversation with the ``edits`` for each chunk. Like the audit, it takes a few bytes per turn."""

    def compute_plans(batch: pa.RecordBatch) -> Columns:
        columns = {"cost": [], "edits": []}
        for raw_transfers in batch["transfers"].to_pylist():
            transfers = (
                [[route.values() for route in routes] for routes in transfer]
                for transfer in raw_transfers
            )
            cost, scripts = find_min_cost_repair(transfers, costs)
            first_turns = accumulate(
                (sum(map(script.count, "KRI")) for script in scripts), initial=0
            )
            columns["cost"].append(cost)
            columns["edits"].append(list(zip(first_turns, scripts)))
        return columns

    sorted_chunks = sort_array(collect_list(struct("stretch", "symbols", "transfer")))
    num_missing = (
        F.max("highest").cast("decimal(20)") - F.min("lowest") + 1 - F.sum("numbered")
    )
    conversations = symbol_runs.groupBy("conv_id").agg(
        least(coalesce(num_missing, lit(0)), lit((1 << 63) - 1))
        .cast("long")
        .alias("gaps"),
        array_join(sorted_chunks["symbols"], "").alias("symbols"),
        sorted_chunks["stretch"].alias("stretches"),
        sorted_chunks["transfer"].alias("transfers"),
    )
    return append_columns(conversations, compute_plans, _PLAN_SCHEMA, ["transfers"])


def _build_report(plans: DataFrame) -> DataFrame:
    def count_matches(pattern: str) -> Column:
        return regexp_count("symbols", lit(pattern)).cast("long")

    columns = {
        "blank": count_matches(BLANK),
        "duplicate": count_matches(DUPLICATE),
        "truncated": count_matches(TRUNCATED),
        "illegal": expr("length(symbols) div 2")
        - 1
        - count_matches("[sa].(?=u)|u.(?=a)"),
        "audit": translate(array_join("edits.script", ""), "ua", ""),
    }
    return plans.withColumns(columns).select("conv_id", *_COUNT_COLUMNS, "audit")


def _apply_edits(chunks: DataFrame, plans: DataFrame) -> DataFrame:
    """Apply the edit scripts. A *step* is one row's edit plus any insertions before it, or the trailing insertions."""

    def apply_step(step: Column, position: Column) -> Column:
        row = get("turns", position)

        def apply_edit(edit: Column) -> Column:
            is_insert = edit.startswith("I")
            fields = {
                "role": when(edit == "K", row.role)
                .when(edit.endswith("u"), "user")
                .otherwise("assistant"),
                "text": when(is_insert, "").otherwise(row.text),
                "edit": left(edit, lit(1)),
                "source_turn": when(~is_insert, row.turn),
            }
            return struct(*alias_columns(fields))

        return transform(regexp_extract_all(step, lit("K|[RI]."), 0), apply_edit)

    scripts = plans.select(
        "conv_id", inline(arrays_zip(col("stretches").alias("stretch"), "edits"))
    )
    steps = regexp_extract_all("edits.script", lit("(?:I.)*(?:[KD]|R.)|(?:I.)+"), 0)
    rows = chunks.join(scripts.hint("merge"), CHUNK_KEYS).select(
        "conv_id",
        "edits.first_turn",
        posexplode(flatten(transform(steps, apply_step))).alias("place", "row"),
    )
    return rows.select(
        "conv_id", (col("first_turn") + col("place")).alias("turn"), "row.*"
    )
