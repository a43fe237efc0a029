"""Incremental secret scanning over content-addressed blobs, using only DataFrame expressions.

Each file version is keyed by the SHA-256 of its text. The ledger is a Parquet table that records, for each blob,
which rule versions have scanned it and their findings. A scan processes only the (blob, rule version) pairs
missing from the ledger: duplicates are scanned once, unchanged history is skipped, and adding or editing a rule
runs only that rule. The ledger stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    inline,
    inline_outer,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from riskloom.llm.corpus import let, text_or_empty, unique_column_name
from riskloom.llm.secret_rules import DEFAULT_RULES, SecretRule
from riskloom.operators.skew import lookup_join, filter_by_keys
from riskloom.runtime import materialize
from riskloom.sources.output import overwrite_writer, list_committed_folders
from riskloom.sources.scratch import ScratchDir, freeing_shuffles

_FINDINGS_TYPE = "array<struct<rule: bigint, start: bigint, end: bigint>>"
_LEDGER_SCHEMA = f"blob_id binary, rules array<bigint>, findings {_FINDINGS_TYPE}"
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def scan_secrets(
    versions_df: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    path_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update the ledger in ``ledger_dir`` and return the findings for every row of ``versions_df``.

    ``path_cols`` identify where a ``text`` occurs, such as repository, commit and file name; they are passed
    through, including nulls and duplicates. Null text is treated as an empty blob. Each row also gets ``blob_id``
    and ``spans``: ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive), sorted by start
    and then by rule order. A path column named ``blob_id`` or ``spans`` is replaced.
    """
    passthrough_cols = [
        name for name in path_cols if name.lower() not in ("blob_id", "spans")
    ]
    blob_refs_df = materialize(
        versions_df.select(*passthrough_cols, _content_hash().alias("blob_id"))
    )
    _update_ledger(versions_df, blob_refs_df, ledger_dir, rules)
    joined_df = lookup_join(
        blob_refs_df,
        _collect_spans_by_blob(
            read_ledger(versions_df.sparkSession, ledger_dir), rules
        ),
        ["blob_id"],
        "left",
    )
    return joined_df.select(
        *passthrough_cols,
        "blob_id",
        coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span of ``text`` covered by findings with ``mask``, preserving all rows and columns.

    Rows without findings, including those with null text, are unchanged. For redacted rows, ``length_column`` is
    recomputed if ``docs`` has it. Duplicate rows are preserved, and rows with a null ``doc_id`` are also redacted.
    In redacted text, malformed UTF-8 becomes the replacement character.
    """
    id_col, blob_col, spans_col = (
        unique_column_name(docs, name)
        for name in ("found_id", "found_blob", "found_spans")
    )
    flagged_df = scan_secrets(docs, ledger_dir, rules).where(size("spans") > 0)
    findings_df = flagged_df.dropDuplicates(["doc_id", "blob_id"]).toDF(
        id_col, blob_col, spans_col
    )
    result_df = docs.join(
        findings_df,
        col("doc_id").eqNullSafe(col(id_col)) & (_content_hash() == col(blob_col)),
        "left",
    )
    is_clean = col(spans_col).isNull()
    result_df = result_df.withColumn(
        "text",
        when(is_clean, col("text")).otherwise(
            _mask_spans(col("text"), col(spans_col), mask)
        ),
    )
    if length_column in docs.columns:
        length = F.length("text").cast(docs.schema[length_column].dataType)
        result_df = result_df.withColumn(
            length_column, when(is_clean, col(length_column)).otherwise(length)
        )
    return result_df.drop(id_col, blob_col, spans_col)


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read one row per blob and scan: ``blob_id``, the rule versions applied (``rules``) and their ``findings``.

    Each scan writes its own subdirectory. Only committed ones are read, so a failed scan is simply rerun.
    """
    scan_dirs = list_committed_folders(spark, f"{ledger_dir}/scan-*")
    return spark.read.schema(_LEDGER_SCHEMA).parquet(*scan_dirs)


def _content_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _update_ledger(
    versions_df: DataFrame,
    blob_refs_df: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule],
) -> None:
    if not rules or len({rule.version for rule in rules}) < len(rules):
        raise ValueError("A scan needs at least one rule, and no rule twice.")
    spark = versions_df.sparkSession
    rule_versions = array(*(lit(rule.version).cast("long") for rule in rules))
    texts_df = versions_df.select(
        _content_hash().alias("blob_id"), text_or_empty().alias("text")
    )
    with ScratchDir(spark, "secrets") as scratch, freeing_shuffles(spark):
        if list_committed_folders(spark, f"{ledger_dir}/scan-*"):
            unscanned_df = scratch.store(
                _find_unscanned_blobs(
                    blob_refs_df, read_ledger(spark, ledger_dir), rule_versions
                )
            )
            if unscanned_df.isEmpty():
                return
            texts_df = filter_by_keys(
                texts_df, xxhash64("blob_id"), unscanned_df.select(xxhash64("blob_id"))
            )
            pending_df = texts_df.dropDuplicates(["blob_id"]).join(
                unscanned_df, "blob_id"
            )
        else:
            pending_df = texts_df.dropDuplicates(["blob_id"]).withColumn(
                "rules", rule_versions
            )
        overwrite_writer(_scan_blobs(pending_df, rules)).parquet(
            f"{ledger_dir}/scan-{uuid.uuid4().hex}"
        )


def _find_unscanned_blobs(
    blob_refs_df: DataFrame, ledger_df: DataFrame, rule_versions: Column
) -> DataFrame:
    """Return blobs not yet scanned by all ``rule_versions``, with the missing versions in ``rules``."""
    scanned_df = ledger_df.groupBy("blob_id").agg(
        flatten(collect_set("rules")).alias("seen")
    )
    blobs_df = (
        blob_refs_df.select("blob_id").distinct().join(scanned_df, "blob_id", "left")
    )
    missing_versions = coalesce(array_except(rule_versions, "seen"), rule_versions)
    return blobs_df.select("blob_id", missing_versions.alias("rules")).where(
        size("rules") > 0
    )


def _scan_blobs(pending_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build ledger rows from each blob's ``text`` and pending ``rules``. All steps reuse the partitioning by blob."""
    matches_df = pending_df.select(
        "blob_id", "rules", inline_outer(concat(*map(_extract_matches, rules)))
    )
    cumulative_window = (
        Window.partitionBy("blob_id", "rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = matches_df.withColumn(
        "end", F.sum(col("gap") + col("length")).over(cumulative_window)
    )
    finding = struct("rule", (col("end") - col("length")).alias("start"), "end")
    return offsets_df.groupBy("blob_id", "rules").agg(
        collect_list(when(col("counts"), finding)).alias("findings")
    )


def _extract_matches(rule: SecretRule) -> Column:
    """Return the rule's matches if it is pending, each with its length and the length of the preceding gap.

    Spark has no function that returns all match offsets, so split on the pattern to get the gaps. Offsets are
    then a cumulative sum of gap and match lengths.
    """

    def extract_group(index: int) -> Column:
        return regexp_extract_all("text", lit(rule.pattern), index)

    def build_match_structs(full_matches: Column) -> Column:
        gaps = F.slice(split("text", rule.pattern, -1), 1, size(full_matches))
        secrets = (
            extract_group(rule.secret_group) if rule.secret_group else full_matches
        )
        zipped = arrays_zip(
            gaps.alias("gap"), full_matches.alias("whole"), secrets.alias("secret")
        )
        match_structs = transform(
            zipped,
            lambda match, index: struct(
                lit(rule.version).cast("long").alias("rule"),
                index.alias("number"),
                F.length(match["gap"]).alias("gap"),
                F.length(match["whole"]).alias("length"),
                (F.length(match["secret"]) >= rule.min_length).alias("counts"),
            ),
        )
        return when(size(full_matches) > 0, match_structs)

    return coalesce(
        when(
            array_contains("rules", rule.version),
            let(extract_group(0), build_match_structs),
        ),
        array(),
    )


def _collect_spans_by_blob(
    ledger_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Collect the spans found by ``rules`` for each blob that has any, dropping duplicates from concurrent scans."""
    rule_versions = array(*(lit(rule.version).cast("long") for rule in rules))
    kinds = lit([rule.kind for rule in rules])
    findings_df = ledger_df.select("blob_id", inline("findings"))
    findings_df = findings_df.withColumn(
        "turn", array_position(rule_versions, col("rule")).cast("int")
    ).where("turn > 0")
    spans = transform(
        sort_array(collect_set(struct("start", "turn", "end"))),
        lambda span: struct(
            element_at(kinds, span["turn"]), span["start"], span["end"]
        ),
    )
    return findings_df.groupBy("blob_id").agg(spans.cast(_SPANS_TYPE).alias("spans"))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each run of overlapping spans in ``text`` with one ``mask``, in time linear in the text length.

    With starts and ends sorted independently, each unmasked segment lies between an end and the next start.
    UTF-32 uses four bytes per code point, so segments can be sliced by byte offset without rescanning the text.
    """
    ends = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))
    # The character count can be too low for malformed UTF-8, but the byte length always reaches the end of the text.
    starts = array_append(spans["start"], octet_length(text).cast("long"))
    gaps = arrays_zip(ends.alias("start"), starts.alias("end"))
    unmasked_segments = F.filter(gaps, lambda gap: gap["start"] <= gap["end"])

    def extract_segment(utf32: Column, segment: Column) -> Column:
        start, end = (4 * segment[bound].cast("int") for bound in ("start", "end"))
        segment_bytes = substring(utf32, start + 1, end - start)
        # The decoder strips one leading byte-order mark, so prepend one to preserve any that belongs to the text.
        return decode(concat(lit(b"\x00\x00\xfe\xff"), segment_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32: array_join(
            transform(unmasked_segments, lambda s: extract_segment(utf32, s)), mask
        ),
    )
