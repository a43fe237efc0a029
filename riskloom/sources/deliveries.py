"""Strict parsing and validation of cohort CSV lines from untrusted sources.

Spark's CSV reader accepts ``1.2d`` and ``inf`` as numbers, rejects ``52.0`` as an integer and does not
report which field is invalid. This module validates every line against the cohort schema using only
built-in expressions, so the same code works for batch and streaming input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    isnull,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    split,
    transform,
    when,
)

from riskloom.functions.clinical import count_missing
from riskloom.functions.columns import alias_columns, literal_at
from riskloom.spec import CLINICAL_FEATURE_SPEC, COHORT_COLUMNS, LABEL

NULL_TOKENS = ("", "NA", "NaN", "nan")
REQUIRED_COLUMNS = ("patient_id", "dr_grade", LABEL)

# All quantifiers are possessive to prevent backtracking, so matching takes linear time on lines of any length.
_FIELD_PATTERN = r'\G( *+"(?:[^"]++|"")*+" *+|[^,]*+),'
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMBER_PARTS_PATTERN = r"\A[+-]?+([0-9]*+)\.?+([0-9]*+)[eE]?+(.*+)"
_VALUE_PATTERN = f"(?:{'|'.join([_NUMBER_PATTERN, *NULL_TOKENS])})"
_VALID_FIELD_PATTERN = rf'\A *+("?+) *+{_VALUE_PATTERN} *+\1 *+\z'
_SIMPLE_LINE_PATTERN = rf"\A(?:{_VALUE_PATTERN},)*+\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into the typed cohort columns and add an ``outcome``: accepted, rejected or skipped.

    Empty lines and headers are skipped. For a rejected line, ``reason`` is the first rule that fails out of
    field_count, bad_value, missing_required and bad_label, and ``column_name`` is the leftmost column failing it.
    """
    typed_columns = {
        name: _cast_field(index, dtype)
        for index, (name, dtype) in enumerate(COHORT_COLUMNS.items())
    }
    integer_indices = [
        index
        for index, dtype in enumerate(COHORT_COLUMNS.values())
        if dtype != "double"
    ]
    conditions, reasons, column_names = zip(*_rejection_rules())
    is_skipped = col("line_text").isin("", "\r") | col("line_text").startswith(
        "patient_id,"
    )
    first_failed_rule = when(is_skipped, None)
    for index, condition in enumerate(conditions):
        first_failed_rule = first_failed_rule.when(condition, index)

    outcome = (
        when(is_skipped, "skipped")
        .when(isnull("_fault"), "accepted")
        .otherwise("rejected")
    )
    status_columns = {
        "outcome": outcome,
        "reason": literal_at(reasons, "_fault"),
        "column_name": literal_at(column_names, "_fault"),
    }
    return (
        lines.withColumn(
            "_text", concat(regexp_replace("line_text", r"\r\z", ""), lit(","))
        )
        .withColumn("_tokens", _split_fields(col("_text")))
        .withColumn("_numbers", transform("_tokens", _parse_number))
        .withColumn(
            "_whole",
            transform(
                "_tokens",
                lambda token, index: index.isin(integer_indices) & _is_integer(token),
            ),
        )
        .withColumns(typed_columns)
        # Catalyst would inline a projection into every downstream filter; explode ensures each line is parsed once.
        .withColumn("_fault", explode(array(first_failed_rule)))
        .select(*lines.columns, *COHORT_COLUMNS, *alias_columns(status_columns))
    )


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted cohort rows with their source file name and line number."""
    return parsed_df.where(col("outcome") == "accepted").select(
        "file_name", "line_no", *COHORT_COLUMNS
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their rejection reason and raw text."""
    rejected_df = parsed_df.where(col("outcome") == "rejected")
    return rejected_df.select(
        "line_no", "file_name", "reason", "column_name", "line_text"
    )


def summarize_deliveries(parsed_df: DataFrame) -> DataFrame:
    """Count each file's lines by outcome, plus the positive labels and missing features in its accepted rows."""
    is_accepted = col("outcome") == "accepted"
    return parsed_df.groupBy("file_name").agg(
        *(
            count_if(col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in ("skipped", "rejected", "accepted")
        ),
        count_if(is_accepted & (col(LABEL) == 1)).alias("n_positive"),
        F.sum(
            when(is_accepted, count_missing(CLINICAL_FEATURE_SPEC.features)).otherwise(
                0
            )
        ).alias("missing_cells"),
    )


def _rejection_rules() -> Iterator[tuple[Column, str, str | None]]:
    """Yield ``(failure condition, reason, column name)`` for each validation rule, most severe first."""
    yield size("_numbers") != len(COHORT_COLUMNS), "field_count", None
    for index, name in enumerate(COHORT_COLUMNS):
        yield get("_numbers", index).isNotNull() & isnull(name), "bad_value", name
    for name in REQUIRED_COLUMNS:
        yield isnull(name), "missing_required", name
    yield ~col(LABEL).isin(0, 1), "bad_label", LABEL


def _split_fields(line: Column) -> Column:
    """Split a comma-terminated line into fields, stripping surrounding quotes and spaces.

    A malformed field becomes ``Infinity``, which is invalid for every column. Most lines only need a plain split.
    """
    plain_fields = split(left(line, octet_length(line) - 1), ",")
    cleaned_fields = transform(
        regexp_extract_all(line, lit(_FIELD_PATTERN), 1),
        lambda field: when(
            field.rlike(_VALID_FIELD_PATTERN), btrim(field, lit(' "'))
        ).otherwise("Infinity"),
    )
    return when(line.rlike(_SIMPLE_LINE_PATTERN), plain_fields).otherwise(
        cleaned_fields
    )


def _parse_number(token: Column) -> Column:
    return when(~token.isin(*NULL_TOKENS), token.cast("double"))


def _cast_field(index: int, dtype: str) -> Column:
    """Cast the field at ``index`` to ``dtype``, returning null if it is missing or invalid for that type."""
    number = get("_numbers", index)
    token = get("_tokens", index)
    if dtype == "double":
        return when(F.abs(number) < math.inf, number)
    integer_guard = when(~get("_whole", index), None)
    if dtype == "int":
        return integer_guard.when(
            number.between(-(2.0**31), 2.0**31 - 1), number.cast(dtype)
        )
    # Cast via decimal because a double loses precision for large bigint values.
    exact_value = token.try_cast("decimal(38)").try_cast(dtype)
    return integer_guard.when(F.abs(number) < 2.0**53, number.cast(dtype)).when(
        F.abs(number) <= 2.0**63, exact_value
    )


def _is_integer(token: Column) -> Column:
    """Check whether a token is an integer from its digits, since a double may round off a tiny fractional part."""
    integer_part, fraction_part, exponent = (
        regexp_extract(token, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    significant_length = length(rtrim(concat(integer_part, fraction_part), lit("0")))
    exponent_value = coalesce(exponent.try_cast("double"), lit(0.0))
    is_plain_integer = ~(
        token.contains(".") | token.contains("e") | token.contains("E")
    )
    return (
        is_plain_integer
        | (significant_length == 0)
        | (significant_length - length(integer_part) <= exponent_value)
    )
