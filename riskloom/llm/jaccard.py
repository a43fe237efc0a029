"""An exact Jaccard self-join of word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

1. Compute each shingle's document frequency. A shingle unique to one document cannot contribute to an overlap, so
   it only counts toward the set size, and documents with too many unique shingles are pruned immediately.
2. Deduplicate documents with the same set size and shared shingles, keeping one representative. This collapses
   exact duplicates and pages generated from the same template.
3. Pack similar sets into groups of bounded size, each stored as its token union and its members' bitmaps.
4. Each group probes the groups with which it shares a prefix token. Each of its members is a query, whose overlap
   with the host group's union bounds its similarity to all host members; these are compared only if the bound can
   reach the threshold. Grouping affects how much work is pruned, never which links are found.
5. Counting links requires verifying every candidate pair. Finding components does not: one seed candidate per group
   connects most of a large set of near-duplicates, which is then regrouped as a cluster that only the sets outside
   it still have to probe.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit

from riskloom.arrow import to_arrow_schema_from_ddl, map_batches
from riskloom.llm.components import find_connected_components
from riskloom.llm.corpus import deduplicate_excluding_ids, iter_rows, batch_by_size
from riskloom.llm.counting import BlockConfig, CountedBlock, join_counts
from riskloom.llm.group_visits import (
    HOT_TOKEN_THRESHOLD,
    generate_all_candidates,
    generate_seed_candidates,
    batch_candidates,
)
from riskloom.llm.hashing import deduplicate_hashes, hash_shingles
from riskloom.llm.token_groups import (
    BitmapGroup,
    TokenSet,
    SimilaritySearch,
    get_prefix_tokens,
    min_overlap,
    split_by_bitmap_size,
)
from riskloom.operators.skew import lookup_join
from riskloom.runtime import materialize
from riskloom.sources.scratch import ScratchDir

_SETS_SCHEMA = (
    "doc_id long, n_shingles long, twins binary, signature long, shared binary"
)
_MATRIX_SCHEMA = (
    "group_id long, cluster long, bytes long, smallest long, largest long, leading array<long>, "
    "members struct<ids binary, copies binary, sizes binary, union binary, bitmaps binary>"
)
_LINKS_SCHEMA = "id long, other long, n_links long"
_BATCH_BYTES = 4 << 20
# Each set counts as at least this many tokens, which also caps the number of members per group.
_MIN_MEMBER_TOKENS = 256


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_tokens: int = 1 << 20,
    blocking: BlockConfig = BlockConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``, with no false negatives.

    Words are split on ASCII whitespace, with A-Z lower-cased. A document's set contains its distinct
    ``shingle_words``-word shingles, as 64-bit hashes. A shorter document is one shingle; one without words has an
    empty set and is never linked. For duplicate ids, the row with the greatest text is used.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of other documents directly linked to it). ``group_tokens`` caps the total
    tokens of a group's members; like ``blocking``, it affects only the execution plan. If ``count_links`` is false,
    ``n_links`` is omitted and the same components are found without comparing near-duplicates pairwise.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1."
        )
    threshold_fraction = Fraction(threshold).limit_denominator(10**6)
    with ScratchDir(docs.sparkSession, "jaccard") as scratch:
        sets = scratch.store(
            _build_shared_shingle_sets(
                docs, shingle_words, threshold_fraction, blocking
            )
        )
        links = _links(
            _deduplicate_sets(sets),
            threshold_fraction,
            group_tokens,
            count_links,
            scratch,
        )
        roots = find_connected_components(links.select("id", "other"), scratch)
        components = _expand_to_documents(
            sets, _summarize_duplicate_sets(sets, links, roots)
        )
        return materialize(components if count_links else components.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one full row for the smallest id in each component. Documents without words are all kept."""
    components = find_jaccard_components(
        docs, shingle_words, threshold, count_links=False
    )
    return deduplicate_excluding_ids(docs, components.where("doc_id != component_id"))


def _build_shared_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, blocking: BlockConfig
) -> DataFrame:
    """Return each document's set size and, if it can reach the threshold, its shared shingles, rarest first."""

    def build_set_columns(block: CountedBlock) -> dict:
        shingles = block.ngrams
        sizes = block.ngrams.lengths
        shared = shingles.where(block.counts > 1)
        frequencies = block.counts[block.counts > 1]
        columns = {
            name: [None] * len(sizes) for name in ("twins", "signature", "shared")
        }
        for doc_idx in np.flatnonzero(
            (sizes > 0) & (shared.lengths >= min_overlap(sizes, threshold))
        ):
            doc_slice = slice(*shared.bounds[doc_idx : doc_idx + 2])
            order = np.argsort(frequencies[doc_slice], kind="stable")
            tokens = shared.values[doc_slice][order].view("<i8")
            columns["shared"][doc_idx] = tokens.tobytes()
            columns["twins"][doc_idx] = hashlib.sha256(
                sizes[doc_idx].tobytes() + tokens.tobytes()
            ).digest()[:16]
            columns["signature"][doc_idx] = _minhash_signature(
                tokens, frequencies[doc_slice][order]
            )
        return {"doc_id": block.doc_ids, "n_shingles": sizes, **columns}

    return join_counts(
        docs,
        lambda words: deduplicate_hashes(hash_shingles(words, width, keep_short=True)),
        build_set_columns,
        _SETS_SCHEMA,
        blocking=blocking,
    )


def _minhash_signature(tokens: np.ndarray, frequencies: np.ndarray) -> int:
    """Compute a MinHash over tokens of near-median frequency, so it is robust to rare edits and boilerplate."""
    median = frequencies[len(frequencies) // 2]
    start, end = np.searchsorted(frequencies, [median // 4, median * 4])
    return int(tokens[start:end].min())


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Collapse equivalent sets into one row with their smallest ``id`` and their count in ``copies``."""
    first_values = [
        first(name).alias(name) for name in ("n_shingles", "signature", "shared")
    ]
    grouped = sets.where(col("twins").isNotNull()).groupBy("twins")
    return grouped.agg(
        F.min("doc_id").alias("id"), count("*").alias("copies"), *first_values
    ).drop("twins")


def _links(
    members: DataFrame,
    threshold: Fraction,
    group_tokens: int,
    count_links: bool,
    scratch: ScratchDir,
) -> DataFrame:
    """Return edges that span the similarity graph. ``n_links`` sums to each set's link count only if ``count_links``."""

    def search_candidates(matrix: DataFrame, candidates: DataFrame) -> DataFrame:
        return scratch.store(
            _verify_candidates(
                batch_candidates(matrix, candidates, turn_bytes=8 * group_tokens),
                threshold,
                count_links,
            )
        )

    def search_all_candidates(matrix: DataFrame) -> DataFrame:
        return search_candidates(
            matrix, scratch.store(generate_all_candidates(matrix, threshold, scratch))
        )

    unclustered = members.withColumn("cluster", lit(None).cast("long"))
    matrix = scratch.store(
        _build_token_group_matrix(unclustered, threshold, group_tokens)
    )
    if (
        count_links
        or (
            seed_candidates := scratch.store(generate_seed_candidates(matrix))
        ).isEmpty()
    ):
        return search_all_candidates(matrix)
    seed_links = search_candidates(matrix, seed_candidates)
    clustered = members.join(_find_large_clusters(seed_links, scratch), "id", "left")
    return seed_links.union(
        search_all_candidates(
            scratch.store(_build_token_group_matrix(clustered, threshold, group_tokens))
        )
    )


def _find_large_clusters(links: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return ``id`` and ``cluster`` for the sets in connected components larger than ``HOT_TOKEN_THRESHOLD``."""
    children = scratch.store(
        find_connected_components(links.select("id", "other"), scratch)
    ).toDF("id", "cluster")
    large_clusters = (
        children.groupBy("cluster")
        .count()
        .where(col("count") >= HOT_TOKEN_THRESHOLD)
        .select("cluster")
    )
    return lookup_join(children, large_clusters, ["cluster"]).unionByName(
        large_clusters.withColumn("id", col("cluster"))
    )


def _build_token_group_matrix(
    members: DataFrame, threshold: Fraction, group_tokens: int
) -> DataFrame:
    """Build one row per group. Range partitioning spreads a frequent signature across as many tasks as needed."""
    sort_keys = ["cluster", "signature", "n_shingles", "id"]
    arrow_schema = to_arrow_schema_from_ddl(_MATRIX_SCHEMA)

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _build_matrix_row(group, cluster, threshold)
            for (cluster, _), signature_rows in groupby(
                iter_rows(batches), itemgetter("cluster", "signature")
            )
            for group in _group_by_token_budget(signature_rows, group_tokens)
        )
        for batch in batch_by_size(rows, itemgetter("bytes"), _BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    return map_batches(
        members.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        build_partition,
        _MATRIX_SCHEMA,
    )


def _group_by_token_budget(
    rows: Iterable[dict], group_tokens: int
) -> Iterator[Sequence[TokenSet]]:
    """Yield groups of consecutive sets, starting a new group when the token count reaches ``group_tokens``."""
    for batch in batch_by_size(
        map(_row_to_member, rows),
        lambda member: max(member.size, _MIN_MEMBER_TOKENS),
        group_tokens,
    ):
        yield from split_by_bitmap_size(batch)


def _row_to_member(row: dict) -> TokenSet:
    return TokenSet(
        row["id"], row["copies"], row["n_shingles"], np.frombuffer(row["shared"], "<i8")
    )


def _build_matrix_row(
    members: Sequence[TokenSet], cluster: int | None, threshold: Fraction
) -> dict:
    columns = BitmapGroup.of(members).to_columns()
    return {
        "group_id": members[0].id,
        "cluster": cluster,
        "bytes": sum(map(len, columns.values())),
        "smallest": members[0].size,
        "largest": members[-1].size,
        "leading": get_prefix_tokens(members, threshold),
        "members": columns,
    }


def _verify_candidates(
    candidate_batches: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Compare each batch's probe groups against its host in a streaming pass, returning edges and link counts."""

    def iter_links(rows: Iterable[dict]) -> Iterator[tuple[int, int, int]]:
        for _, batch_rows in groupby(rows, itemgetter("host_id", "turn")):
            host = next(batch_rows)
            search = SimilaritySearch(
                BitmapGroup.from_columns(host["members"]), threshold, count_links
            )
            if host["unsearched"]:
                yield from search.among_members()
            for probe in batch_rows:
                yield from search.from_outside(
                    BitmapGroup.from_columns(probe["members"])
                )
            yield from search.member_links()

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = iter_links(iter_rows(batches))
        while chunk := list(islice(links, 1 << 16)):
            yield pa.record_batch(
                list(np.array(chunk, np.int64).T), names=["id", "other", "n_links"]
            )

    return map_batches(candidate_batches, verify_partition, _LINKS_SCHEMA)


def _summarize_duplicate_sets(
    sets: DataFrame, links: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the component id and link count for each deduplication key (``twins``) that has any links."""
    link_counts = links.groupBy(col("id").alias("doc_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    linked = link_counts.join(
        roots.toDF("doc_id", "root").hint("merge"), "doc_id", "left"
    )
    linked = linked.join(sets.select("doc_id", "twins").dropna(), "doc_id")
    return linked.select(
        "twins", coalesce("root", "doc_id").alias("component_id"), "n_links"
    )


def _expand_to_documents(sets: DataFrame, link_summary: DataFrame) -> DataFrame:
    doc_sizes = sets.select("doc_id", "n_shingles", "twins")
    joined = lookup_join(
        doc_sizes.where(col("twins").isNotNull()), link_summary, ["twins"], "left"
    )
    return joined.unionByName(
        doc_sizes.where(col("twins").isNull()), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
