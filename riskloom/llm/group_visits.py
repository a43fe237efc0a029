"""Generate candidate group pairs from a token-group matrix and partition them into tasks.

A *candidate* pairs a probe group (``group_id``, the guest) with the host group it is compared against (``host_id``).
Groups whose members are already known to be connected share a ``cluster``; it is null for all other groups.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import ScratchDir

# A prefix token found in more groups than this is hot and indicates a large cluster of near-duplicates.
HOT_TOKEN_THRESHOLD = 8

_GUESTS_PER_PIECE = 1024


def generate_seed_candidates(matrix: DataFrame) -> DataFrame:
    """Pair each group that has a hot prefix token with the highest-weight group sharing its most frequent one."""
    prefix_tokens = _explode_prefix_tokens(matrix)
    token_stats = struct(
        F.count("*").alias("groups"), F.max("weight")["id"].alias("host_id")
    ).alias("crowd")
    hot_tokens = (
        prefix_tokens.groupBy("token")
        .agg(token_stats)
        .where(col("crowd.groups") > HOT_TOKEN_THRESHOLD)
    )
    hot_token_groups = lookup_join(
        prefix_tokens.select("token", "group_id"), hot_tokens, ["token"]
    )
    candidates = hot_token_groups.groupBy("group_id").agg(
        F.max("crowd")["host_id"].alias("host_id")
    )
    return candidates.where(col("group_id") != col("host_id"))


def generate_all_candidates(
    matrix: DataFrame, threshold: Fraction, scratch: ScratchDir
) -> DataFrame:
    """Return all group pairs that could contain a link: those with a common prefix token and compatible sizes.

    The lower-weight group probes the higher-weight one. A cluster is matched as a single host, so its groups are
    never paired with each other. To mitigate skew, the probe groups of very frequent prefix tokens and of
    frequently probed clusters are salted across several tasks.
    """
    prefix_tokens = _explode_prefix_tokens(matrix)
    token_stats = prefix_tokens.groupBy("token").agg(
        ceil(F.count("*") / _GUESTS_PER_PIECE).alias("pieces"),
        (F.min("weight.id") < F.max("weight.id")).alias("shared"),
    )
    prefix_tokens = scratch.store(
        lookup_join(
            prefix_tokens, token_stats.where("shared").drop("shared"), ["token"]
        )
    )
    probes = prefix_tokens.withColumn("piece", _assign_salt("pieces"))
    size_bounds = F.min("smallest").alias("smallest"), F.max("largest").alias("largest")
    hosts = (
        prefix_tokens.groupBy("token", "weight", "pieces")
        .agg(*size_bounds)
        .withColumn("piece", _explode_salts("pieces"))
    )
    is_candidate = (
        (col("guest.weight") < col("host.weight"))
        & (
            col("guest.largest") * threshold.denominator
            >= col("host.smallest") * threshold.numerator
        )
        & (
            col("host.largest") * threshold.denominator
            >= col("guest.smallest") * threshold.numerator
        )
    )
    pairs = (
        probes.alias("guest")
        .join(hosts.alias("host").hint("merge"), ["token", "piece"])
        .where(is_candidate)
    )
    distinct_pairs = scratch.store(
        pairs.select("group_id", col("host.weight.id").alias("host")).distinct()
    )
    salt_counts = distinct_pairs.groupBy("host").agg(
        ceil(F.count("*") / _GUESTS_PER_PIECE).alias("pieces")
    )
    salted_probes = lookup_join(distinct_pairs, salt_counts, ["host"]).withColumn(
        "piece", _assign_salt("pieces")
    )
    host_groups = matrix.select(
        coalesce("cluster", "group_id").alias("host"), col("group_id").alias("host_id")
    )
    salted_hosts = lookup_join(host_groups, salt_counts, ["host"]).withColumn(
        "piece", _explode_salts("pieces")
    )
    return (
        salted_probes.hint("merge")
        .join(salted_hosts, ["host", "piece"])
        .select("group_id", "host_id")
    )


def batch_candidates(
    matrix: DataFrame, candidates: DataFrame, turn_bytes: int
) -> DataFrame:
    """Return host and probe ``members``, partitioned and sorted by ``host_id`` and batch (``turn``), host first.

    A host is replicated once per ``turn_bytes`` of probe groups, so a frequently probed host is spread across many
    tasks. It is flagged ``unsearched`` in one of its batches, unless its members are known to be connected.
    """
    probe_sizes = candidates.join(matrix.select("group_id", "bytes"), "group_id")
    batch_counts = (
        probe_sizes.groupBy("host_id")
        .agg(ceil(F.sum("bytes") / turn_bytes).alias("turns"))
        .where("turns > 1")
    )
    probes = (
        lookup_join(candidates, batch_counts, ["host_id"], "left")
        .fillna(1, ["turns"])
        .hint("merge")
        .join(matrix, "group_id")
    )
    hosts = (
        matrix.withColumnRenamed("group_id", "host_id")
        .join(batch_counts, "host_id", "left")
        .fillna(1, ["turns"])
    )
    needs_self_join = (col("turn") == 0) & col("cluster").isNull()
    hosts = hosts.withColumn("turn", _explode_salts("turns")).select(
        "host_id",
        "turn",
        lit(False).alias("is_guest"),
        needs_self_join.alias("unsearched"),
        "members",
    )
    batches = hosts.union(
        probes.select(
            "host_id", _assign_salt("turns"), lit(True), lit(False), "members"
        )
    )
    return batches.repartition("host_id", "turn").sortWithinPartitions(
        "host_id", "turn", "is_guest"
    )


def _explode_prefix_tokens(matrix: DataFrame) -> DataFrame:
    """Return one row per group and prefix token. A cluster's groups share a ``weight`` above any unclustered group's."""
    is_clustered = col("cluster").isNotNull()
    weight = struct(
        is_clustered.alias("clustered"),
        when(is_clustered, 0).otherwise(col("bytes")).alias("bytes"),
        coalesce("cluster", "group_id").alias("id"),
    )
    weighted = matrix.withColumn("weight", weight)
    return weighted.select(
        explode("leading").alias("token"), "group_id", "weight", "smallest", "largest"
    )


def _assign_salt(count: str) -> Column:
    return pmod(xxhash64("group_id"), col(count))


def _explode_salts(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))
