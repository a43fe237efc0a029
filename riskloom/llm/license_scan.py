"""Detect license texts by diagonal voting, using only DataFrame expressions.

Every k-word shingle in a document is hashed and joined to the template positions with the same shingle. A hit
at document word ``i`` and template word ``j`` votes for the diagonal ``i - j``, the offset at which the template
would start. Insertions and deletions shift the diagonal, so votes are summed over a band of diagonals within the
edit budget. The top diagonal of a band with enough votes anchors the template to the text at one word. The span
is then extended in both directions, to the start and end that minimize the word-level edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    decode,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    lpad,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from riskloom.llm.corpus import select_id_and_text, let
from riskloom.operators.skew import filter_by_keys
from riskloom.runtime import materialize, repartition_if_small

# Letters, digits and any non-ASCII character.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_BROADCAST_WORDS = 1_000_000
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ROW_KEYS = ["doc_id", "text_hash"]
_MATCHES_TYPE = "array<struct<start: bigint, end: bigint, template: string, label: string, score: double>>"


def scan_licenses(docs: DataFrame, templates: DataFrame, k: int = 4) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and license ``matches`` for every row, scanning each row's text independently.

    ``templates`` has a unique ``name``, a ``label``, a ``text`` and a ``min_score`` above 0.5. Templates are
    broadcast if they total at most a million words, and use a shuffle join otherwise. A template without words
    matches nothing. Words are sequences of letters, digits and non-ASCII characters, with A-Z lower-cased.

    A match has ``start`` and ``end`` (zero-based word offsets, end exclusive), ``template``, ``label`` and ``score``:
    one minus the word edits per template word. Matches are sorted by these fields and may overlap. For a template
    with a ``min_score`` of 1, every occurrence is found. Short or low-threshold templates use shingles of fewer
    than ``k`` words, so that the allowed edits cannot eliminate all their votes.
    """
    prepared = materialize(_prepare_templates(templates, k))
    total_words, lowest_min_score, widths = prepared.agg(
        F.sum("length"), F.min("min_score"), collect_set("width")
    ).first()
    if widths and lowest_min_score <= 0.5:
        raise ValueError("Templates need a min_score above 0.5.")
    join_hint = "broadcast" if (total_words or 0) <= _BROADCAST_WORDS else "merge"

    rows = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    candidates = materialize(
        _select_candidate_bands(
            _count_diagonal_votes(
                repartition_if_small(rows), prepared, sorted(widths or [k]), join_hint
            )
        )
    )
    candidate_docs = filter_by_keys(rows, col("doc_id"), candidates.select("doc_id"))
    verified = _verify_candidates(
        candidate_docs.join(candidates.hint("shuffle_hash"), _ROW_KEYS),
        prepared.hint(join_hint),
    )
    word_counts = rows.select(
        *_ROW_KEYS,
        regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_words"),
    )
    matches = coalesce("matches", array().cast(_MATCHES_TYPE))
    return word_counts.join(verified, _ROW_KEYS, "left").select(
        "doc_id", "n_words", matches.alias("matches")
    )


def _tokenize(text: str) -> Column:
    return regexp_extract_all(
        translate(text, _UPPER_CASE, _UPPER_CASE.lower()), lit(WORD_PATTERN), 0
    )


def _shingle_hash(start: Column, width: int) -> Column:
    """Hash the ``width`` words beginning at ``start``."""
    return xxhash64(
        lit(width), *(get("words", start + offset) for offset in range(width))
    )


def _encode_words_as_chars(words: Column, vocabulary: Column) -> Column:
    """Encode each word as one character, so that character-level edit distance counts word edits."""
    code_points = transform(
        words,
        lambda word: lpad(F.hex(0x10000 + array_position(vocabulary, word)), 8, "0"),
    )
    return decode(unhex(array_join(code_points, "")), "UTF-32")


def _prepare_templates(templates: DataFrame, k: int) -> DataFrame:
    """Tokenize templates and add each one's edit budget, shingle width and minimum vote count within that budget."""
    tokenized = templates.select(
        "name", "label", "min_score", _tokenize("text").alias("words")
    ).dropna()
    tokenized = (
        tokenized.where(size("words") > 0)
        .distinct()
        .withColumn("length", size("words"))
    )
    max_edits = greatest(
        floor((1 - col("min_score")) * col("length") + 1e-9), lit(0)
    ).cast("int")

    def min_votes(width: Column | int) -> Column:
        return col("length") + 1 - (max_edits + 1) * width

    width = (
        when(min_votes(k) > 0, k).when(min_votes(min(k, 2)) > 0, min(k, 2)).otherwise(1)
    )
    return tokenized.withColumns(
        {"edits": max_edits, "width": width, "least_votes": min_votes(width)}
    )


def _count_diagonal_votes(
    rows: DataFrame, templates: DataFrame, widths: list[int], join_hint: str
) -> DataFrame:
    """Count votes per document, template and diagonal. The ``anchor`` is the median word position of the hits."""

    def explode_shingles(tokenized: DataFrame) -> DataFrame:
        exploded = tokenized.withColumn(
            "place", explode(sequence(lit(0), greatest(size("words") - 1, lit(0))))
        )
        stack_args = [
            arg
            for width in widths
            for arg in (lit(width), _shingle_hash(col("place"), width))
        ]
        hashed = exploded.select(
            "*", stack(lit(len(widths)), *stack_args).alias("run_width", "run")
        )
        return hashed.where(col("place") + col("run_width") <= size("words"))

    template_index = explode_shingles(templates).where(col("run_width") == col("width"))
    template_index = template_index.select(
        "run",
        "name",
        "length",
        "edits",
        "least_votes",
        col("place").alias("template_place"),
    )
    doc_shingles = explode_shingles(
        rows.select(*_ROW_KEYS, _tokenize("text").alias("words"))
    ).select(*_ROW_KEYS, "place", "run")
    diagonal = (col("place") - col("template_place")).alias("diagonal")
    return (
        doc_shingles.join(template_index.hint(join_hint), "run")
        .groupBy(*_ROW_KEYS, "name", "length", "edits", "least_votes", diagonal)
        .agg(
            count("*").alias("votes"),
            expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY place) AS anchor"),
        )
    )


def _select_candidate_bands(votes: DataFrame) -> DataFrame:
    """Collect each document's ``pins``: the top diagonal of each band with enough votes, ties going to the lowest."""
    band = (
        Window.partitionBy(*_ROW_KEYS, "name")
        .orderBy(col("diagonal") / (col("edits") + 0.5))
        .rangeBetween(-1, 1)
    )
    rank_key = struct("votes", -col("diagonal"))
    is_candidate = (F.sum("votes").over(band) >= col("least_votes")) & (
        F.max(rank_key).over(band) == rank_key
    )
    top_diagonals = (
        votes.repartition(*_ROW_KEYS)
        .withColumn("elected", is_candidate)
        .where("elected")
    )
    alignment = struct("name", "diagonal", col("anchor").cast("int").alias("anchor"))
    return top_diagonals.groupBy(*_ROW_KEYS).agg(collect_list(alignment).alias("pins"))


def _verify_candidates(candidates: DataFrame, templates: DataFrame) -> DataFrame:
    words, anchor, diagonal, max_edits = map(
        col, ("words", "anchor", "diagonal", "edits")
    )

    def slice_doc_words(start: Column, end: Column) -> Column:
        positions = sequence(greatest(start, lit(0)), least(end, size("all_words")))
        return transform(
            F.slice(positions, 1, size(positions) - 1),
            lambda position: get("all_words", position),
        )

    template_anchor = anchor - diagonal
    sides = {
        "left": (
            reverse(F.slice(words, 1, template_anchor)),
            reverse(slice_doc_words(diagonal - max_edits, anchor)),
        ),
        "right": (
            F.slice(words, template_anchor + 1, "length"),
            slice_doc_words(anchor, diagonal + col("length") + max_edits),
        ),
    }
    alignments = candidates.select(
        *_ROW_KEYS, _tokenize("text").alias("all_words"), "pins"
    ).select("*", inline("pins"))
    scored = alignments.join(templates, "name").withColumns(
        {name: _prefix_edit_distance(*side) for name, side in sides.items()}
    )
    distance = col("left.distance") + col("right.distance")
    span = anchor - col("left.taken"), anchor + col("right.taken")
    match = struct(*span, "name", "label", 1 - distance / col("length"))
    verified = collect_set(when(distance <= max_edits, match))
    return scored.groupBy(*_ROW_KEYS).agg(
        sort_array(verified).cast(_MATCHES_TYPE).alias("matches")
    )


def _prefix_edit_distance(template_words: Column, doc_words: Column) -> Column:
    """Return the minimum edit ``distance`` from ``template_words`` to a prefix of ``doc_words``.

    ``taken`` is that prefix's length in words. Ties go to the prefix closest in length to ``template_words``.
    """

    def find_best_prefix(pair: Column) -> Column:
        template_length = length(pair.wanted)
        max_length = length(pair.found)

        def score_prefix(prefix_length: Column) -> Column:
            prefix = left(pair.found, prefix_length)
            distance = when(prefix == pair.wanted, 0).otherwise(
                levenshtein(pair.wanted, prefix)
            )
            return struct(
                distance.alias("distance"),
                F.abs(prefix_length - template_length).alias("misfit"),
                prefix_length.alias("taken"),
            )

        lengths = sequence(
            least(greatest(template_length - col("edits"), lit(0)), max_length),
            max_length,
        )
        candidate_lengths = when(
            pair.found.startswith(pair.wanted), array(template_length)
        ).otherwise(lengths)
        return array_min(transform(candidate_lengths, score_prefix))

    encoded = (
        _encode_words_as_chars(side, col("words")).alias(name)
        for name, side in (("wanted", template_words), ("found", doc_words))
    )
    return let(struct(*encoded), find_best_prefix)
