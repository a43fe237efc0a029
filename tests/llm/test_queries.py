"""Tests for the built-in corpus queries and the corpus pipeline on the standard tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskloom.llm import queries, queries_sql
from riskloom.llm.toxicity import fit_toxicity_model, score_toxicity
from riskloom.sources.output import write_table
from tests.llm.support import (
    apply_random_edits,
    make_corpus_from_texts,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_license_scan import tokenize_license, reference_phrase_matches
from tests.llm.test_secret_scan import HEX, reference_spans
from tests.llm.test_token_counts import reference_token_counts
from tests.llm.test_toxicity import text as maybe_toxic
from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_df,
    collect_by_key,
    stored,
)

SQL_BY_QUERY = {
    queries.embedding_neighbours: queries_sql.NEAREST_EMBEDDINGS,
    queries.warc_round_trip: queries_sql.ARCHIVED_PAGES,
    queries.near_duplicate_components: queries_sql.SHINGLE_COMPONENTS,
    queries.near_duplicate_links: queries_sql.SHINGLE_LINKS,
    queries.language_model_scores: queries_sql.BACKOFF_SCORES,
}
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, odd, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{odd}/{name}.parquet'")
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table().to_pylist()
    assert_same_rows(collect_dicts(query(spark, odd)), expected)


def test_secret_findings(spark, odd):
    actual = collect_by_key(queries.secret_findings(spark, odd), "doc_id")
    for doc in stored(odd, "documents"):
        spans, row = reference_spans(doc["text"]), actual[doc["doc_id"]]
        serialized_spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in spans
        )
        assert (row["base_sha256"], row["spans"]) == (
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind)
            for kind in ("assign", "access", "hex")
        )


def test_license_labels(spark, odd):
    actual = collect_by_key(queries.license_labels(spark, odd), "doc_id")
    for doc in stored(odd, "documents"):
        matches, row = reference_phrase_matches(doc["text"]), actual[doc["doc_id"]]
        labels = sorted({label for _, label in matches})
        first_last_offsets = (
            (matches[0][0], matches[-1][0]) if matches else (None, None)
        )
        assert list(row.values())[1:6] == [
            len(tokenize_license(doc["text"])),
            len(matches),
            *first_last_offsets,
            ",".join(labels),
        ]
        assert set(labels) <= set(row["labels"].split(",")) and (
            row["score"] > 0
        ) == bool(row["labels"])


def test_token_length_histogram(spark, tiny):
    actual = {
        row["n_tokens"]: row["n_docs"]
        for row in collect_dicts(queries.token_length_histogram(spark, tiny))
    }
    assert actual == Counter(
        reference_token_counts(doc["text"] for doc in stored(tiny, "documents"))
    )


def test_benchmark_leaks_include_every_verbatim_item(spark, odd):
    items = [item for item in stored(odd, "benchmark") if item["text"]]
    docs = [doc for doc in stored(odd, "documents") if doc["text"]]
    verbatim_pairs = {
        (doc["doc_id"], item["item_id"])
        for doc in docs
        for item in items
        if item["text"] in doc["text"]
    }
    actual = collect_by_key(queries.benchmark_leaks(spark, odd), "doc_id", "item_id")
    assert (
        verbatim_pairs
        and verbatim_pairs <= actual.keys()
        and len(actual) <= 1.2 * len(verbatim_pairs)
    )


def test_source_mix_preserves_corpus_size(spark, odd):
    rows = collect_by_key(queries.source_mix(spark, odd), "doc_id").values()
    assert len(rows) == len(stored(odd, "documents"))
    assert (
        abs(sum(row["taken"] - row["size"] for row in rows))
        <= len({row["source"] for row in rows}) / 2
    )


def test_toxicity_f1_score_on_held_out_documents(spark, data_root):
    predictions = collect_by_key(
        queries.toxicity_scores(spark, f"{data_root}/sf0.1"), "doc_id"
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    labels = [
        label
        for label in stored(f"{data_root}/sf0.1", "labels")
        if predictions[label["doc_id"]]["held_out"]
    ]
    confusion = Counter(
        (label["toxic"], predictions[label["doc_id"]]["predicted"]) for label in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.85
    )


def test_toxicity_prediction_is_robust_to_text_length(spark, large):
    docs_df, labels_df = (
        queries.read_table(spark, large, name) for name in ("documents", "labels")
    )
    model = fit_toxicity_model(docs_df, labels_df.where("doc_id % 5 > 0"))
    held_out = collect_dicts(
        docs_df.join(labels_df, "doc_id").where("doc_id % 5 = 0").orderBy("doc_id")
    )
    clean, toxic = (
        [row["text"] for row in held_out if row["toxic"] == label] for label in (0, 1)
    )
    padding = "\n".join(clean[:50])
    texts = [
        "\n".join(clean),
        *toxic,
        *(f"{padding} {text} {padding[:5000]}" for text in toxic),
    ]
    clean_flagged, *toxic_flagged = (
        score >= 0.5
        for _, score in sorted(
            score_toxicity(make_corpus_from_texts(spark, texts), model).collect()
        )
    )
    assert not clean_flagged and sum(toxic_flagged[len(toxic) :]) >= 0.85 * sum(
        toxic_flagged[: len(toxic)]
    ) > 0.7 * len(toxic)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Path to a synthetic corpus where every fifth of the first 300 documents is toxic and the last few are very long."""
    data_dir = tmp_path_factory.mktemp("planted")
    benchmark_item = random_text("item", 25)
    original = random_text("original", 400, 400)
    texts = {n: maybe_toxic(n) for n in range(300)} | {
        n: apply_random_edits(original, n, n % 2) for n in range(300, 450)
    }
    texts |= {
        500: f"{random_text(500, 80, 400)} {benchmark_item.upper()}",
        501: f"{random_text(501, 50, 400)} {HEX}",
        502: None,
        503: "",
    }
    suffixes = {510: "", 511: maybe_toxic(0), 512: benchmark_item, 514: HEX, 515: ""}
    texts |= {
        n: f"{random_text(n, 60_000, 400)} {suffix}" for n, suffix in suffixes.items()
    } | {513: random_text(510, 59_000, 400)}
    rows = [
        (n, text, "en", [None, "a", "b"][n % 3], len(text or ""))
        for n, text in texts.items()
    ]
    tables = {
        "documents": dict(
            zip(
                ("doc_id", "text", "lang", "source", "n_chars"),
                zip(*rows, rows[1], [None] * 5),
            )
        ),
        "labels": {
            "doc_id": range(220),
            "toxic": [int(n % 5 == 0) for n in range(220)],
        },
        "benchmark": {"item_id": [0], "text": [benchmark_item]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_or_redacts_only_expected_documents(spark, planted, tmp_path):
    docs_df = input_df = with_conflicting_columns(
        queries.read_table(spark, planted, "documents")
    )
    expected_ids = {row["doc_id"] for row in collect_dicts(docs_df)}
    dropped_ids_by_stage = [
        {None, *range(0, 300, 5), 511},
        {*range(301, 450), 513},
        {500, 512},
        set(),
    ]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs_df, expected_ids = (
            write_table(stage(spark, docs_df, planted), f"{tmp_path}/{name}"),
            expected_ids - dropped_ids,
        )
        assert (
            docs_df.dtypes == input_df.dtypes
            and {row["doc_id"] for row in collect_dicts(docs_df)} == expected_ids
        )
    clean_docs = collect_by_key(docs_df, "doc_id")
    assert clean_docs[501]["text"].endswith(" [REDACTED]") and clean_docs[501][
        "n_chars"
    ] == len(clean_docs[501]["text"])
    assert clean_docs[502]["text"] is None and clean_docs[514]["text"].endswith(
        " [REDACTED]"
    )

    samples = collect_by_key(
        corpus_pipeline.mix(spark, docs_df, planted), "shard", "block", "offset"
    ).values()
    for sample in samples:
        full_text = clean_docs[sample["doc_id"]]["text"]
        assert sample["text"] == (
            full_text[: sample["n_chars"]] if sample["is_cut"] else full_text
        )
        assert len(sample["text"].split()) == sample["words"]
    words_per_source = [
        sum(sample["words"] for sample in samples if sample["source"] == source)
        for source in ("a", "b", None)
    ]
    assert words_per_source == pytest.approx(
        [weight * sum(words_per_source) / 6 for weight in (1, 2, 3)], abs=1
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        write_table(make_df(spark, schema), f"{tmp_path}/{name}.parquet")
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []
