import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from riskloom.llm.corpus import deduplicate_excluding_ids
from riskloom.operators import skew
from tests.support import make_df

SCHEMA = "_sought string, doc_id int, text string, row int, dotted int"
UNIQUE_ROWS = [
    ("kept", n, None if n % 7 == 0 else f"text {n}", n, None) for n in range(10, 200)
]
DUPLICATE_ROWS = [
    ("a", 1, "a", 0, 0),
    ("b", 1, "b", 1, 1),
    ("c", 1, None, 2, 2),
    *[("d", 2, "d", 3, 3)] * 2,
]


@pytest.mark.parametrize("broadcast_keys", [500_000, 0])
def test_drops_excluded_ids_and_deduplicates_remaining_rows(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "_BROADCAST_KEYS", broadcast_keys)
    docs_df = make_df(
        spark, SCHEMA, *UNIQUE_ROWS, *DUPLICATE_ROWS, ("no id", None, "x", 0, 0)
    ).withColumnRenamed("dotted", "a.b")
    result_df = deduplicate_excluding_ids(
        docs_df, spark.range(2, 200, 2).toDF("doc_id")
    )
    assert result_df.dtypes == docs_df.dtypes
    assert sorted(map(tuple, result_df.collect()), key=lambda row: row[1]) == [
        DUPLICATE_ROWS[1],
        *UNIQUE_ROWS[1::2],
    ]


def test_unaffected_rows_are_not_shuffled(spark):
    docs_df = spark.range(0, 400, numPartitions=4).select(
        col("id").alias("doc_id"), lit("text").alias("text")
    )
    result_df = deduplicate_excluding_ids(
        docs_df, spark.range(0, 400, 2).toDF("doc_id")
    ).select("doc_id", spark_partition_id())
    assert sorted(map(tuple, result_df.collect())) == [
        (n, n // 100) for n in range(1, 400, 2)
    ]
