"""Corpus helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    row_number,
    struct,
    transform,
)

from riskloom.llm.hashing import to_utf8_bytes
from riskloom.operators.skew import filter_by_keys
from riskloom.runtime import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SLICE_BYTES = 1 << 18

Item = TypeVar("Item")


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, preserving all columns."""
    return docs.where(col("doc_id").isNotNull())


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping null ids and replacing null text with an empty string."""
    return drop_null_ids(docs).select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def deduplicate_by_id(docs: DataFrame, order_by: Column | str = "text") -> DataFrame:
    """Keep one row per id, with the highest ``order_by`` value. Rows are partially deduplicated before the shuffle."""
    rank_col = unique_column_name(docs, "turn")
    window = Window.partitionBy("doc_id").orderBy(desc_nulls_last(order_by))
    return (
        drop_null_ids(docs)
        .withColumn(rank_col, row_number().over(window))
        .where(col(rank_col) == 1)
        .drop(rank_col)
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Keep rows whose id is (``left_semi``) or is not (``left_anti``) in ``ids``, preserving column order."""
    join_key = unique_column_name(docs, "listed_id")
    return drop_null_ids(docs).join(
        ids.select(col("doc_id").alias(join_key)), col("doc_id") == col(join_key), how
    )


def deduplicate_excluding_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Apply ``deduplicate_by_id`` and drop ``excluded_ids``. Rows with a unique, non-excluded id can skip the shuffle.

    ``filter_by_keys`` separates those rows from the rest, so more of them are shuffled too when very many ids are
    duplicated or excluded.
    """
    ids = drop_null_ids(docs).select(col("doc_id").cast("long").alias("doc_id"))
    duplicate_ids = ids.groupBy("doc_id").count().where("count > 1").select("doc_id")
    affected_ids = materialize(duplicate_ids.union(excluded_ids.select("doc_id")))
    rows = drop_null_ids(docs).select(
        col("doc_id").cast("long").alias("id"), struct("*").alias("row")
    )
    unaffected, candidates = (
        filter_by_keys(rows, col("id"), affected_ids, how).select("row.*")
        for how in ("left_anti", "left_semi")
    )
    return unaffected.union(
        deduplicate_by_id(filter_by_ids(candidates, excluded_ids, "left_anti"))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it for every element."""
    return transform(array(value), lambda bound: func(bound))[0]


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode non-null texts to strings. Spark does not validate UTF-8, so malformed bytes are replaced with U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a text column into row slices small enough for their intermediate arrays to fit in the CPU cache."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1),
        len(texts),
    ]
    return (
        slice(start, stop)
        for start, stop in zip(boundaries, boundaries[1:])
        if stop > start
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones using ``iter_text_slices``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's rows as dictionaries, converting a few at a time to limit memory use."""
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            yield from batch.slice(start, 64).to_pylist()


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into lists, yielding each as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
