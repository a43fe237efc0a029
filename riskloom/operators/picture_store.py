"""Join records to images of any size without shuffling the images.

Bucketing images by patient would require either a full shuffle or one file per task and bucket. Instead they are
bucketed by source partition: each task's images form one shard (``_shelf``), written as one file of a bucketed
table. A narrow index table maps each patient to a shard. Records look up their shard and are shuffled to it,
while the bucketed side of the join is read without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from riskloom.functions.pictures import parse_patient_id
from riskloom.operators.pictures import select_patient_images
from riskloom.operators.skew import lookup_join, salts_per_key
from riskloom.runtime import get_parallelism, session_settings
from riskloom.sources.buckets import read_buckets, write_buckets
from riskloom.sources.output import write_table

_BUCKETS_PER_TASK = 4
# Allow a join on shard and image file to reuse a side that is partitioned by shard alone.
_BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class ImageStore:
    """A folder with a bucketed image table (``shelves``) and its index (``directory``), reusable across sessions."""

    folder: str

    @classmethod
    def build(
        cls,
        images_df: DataFrame,
        records_df: DataFrame,
        folder: str,
        num_shards: int = 0,
    ) -> ImageStore:
        """Write ``images_df``, which holds raw files or data derived from them, keyed by ``file_name``.

        If ``records_df`` is skewed towards a patient, that patient's image is replicated across several shards so
        that the records can be salted. If ``images_df`` has more partitions than the session's parallelism, pass
        the partition count as ``num_shards`` to limit bucket collisions.
        """
        spark = images_df.sparkSession
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_buckets = min(
            _BUCKETS_PER_TASK * max(get_parallelism(spark), num_shards), max_buckets
        )
        num_salts = salts_per_key(
            records_df.select(col("patient_id").cast("bigint")), ["patient_id"]
        )
        keyed_df = images_df.withColumn("patient_id", parse_patient_id()).where(
            col("patient_id").isNotNull()
        )
        keyed_df = keyed_df.withColumns(
            {
                "_first": spark_partition_id(),
                "_copies": lit(1) if num_salts is None else num_salts,
            }
        )
        sharded_df = keyed_df.withColumn(
            "_shelf", explode(sequence("_first", col("_first") + col("_copies") - 1))
        )
        write_buckets(sharded_df, f"{folder}/shelves", "_shelf", num_buckets)

        originals_df = spark.read.parquet(f"{folder}/shelves").where("_shelf = _first")
        index_df = select_patient_images(
            originals_df.select("file_name", "_first", "_copies")
        ).drop("n_candidates")
        write_table(
            index_df.withColumn("_buckets", lit(num_buckets)), f"{folder}/directory"
        )
        return cls(folder)

    @contextmanager
    def attached(self, records_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the records left-joined to the ``image_file`` and other columns of each patient's image.

        Write or materialize any results inside the ``with`` block; outside it, the images may be shuffled.
        """
        spark = records_df.sparkSession
        index_df = spark.read.parquet(f"{self.folder}/directory")
        (num_buckets,) = index_df.select("_buckets").first() or (1,)
        sharded_df = read_buckets(
            spark, f"{self.folder}/shelves", "_shelf", num_buckets
        )
        images_df = sharded_df.drop(
            "patient_id", "_first", "_copies"
        ).withColumnRenamed("file_name", "image_file")

        row_hash = F.hash(*records_df.columns)
        shard_id = coalesce(col("_first") + pmod(row_hash, "_copies"), row_hash)
        keyed_df = lookup_join(records_df, index_df, ["patient_id"], "left")
        keyed_df = keyed_df.select(
            *records_df.columns, "image_file", shard_id.alias("_shelf")
        ).hint("shuffle_hash")
        joined_df = keyed_df.join(images_df, ["_shelf", "image_file"], "left")
        with session_settings(spark, _BUCKETED_JOIN_CONF):
            yield joined_df.select(
                *records_df.columns, *images_df.drop("_shelf").columns
            )
