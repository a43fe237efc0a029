"""Read and write web pages as dictionary-compressed WARC files (``.warc.zst``).

Each record is a separate Zstandard frame, which allows random access by offset. Small pages compress poorly
on their own, so each file starts with an embedded dictionary trained on its own records.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, sha2, struct, unhex

from riskloom.arrow import to_arrow_schema_from_ddl
from riskloom.llm import warc_format
from riskloom.llm.archive_folder import read_archives, write_archives
from riskloom.llm.corpus import iter_rows, batch_by_size, text_or_empty
from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import ScratchDir, freeing_shuffles

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"
_RECORD_SCHEMA = (
    "archive string, offset long, length long, record_id string, record_type string, page_id long, url string, "
    "payload_bytes long, payload_digest string, refers_to long, payload binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 << 20,
    dictionary_bytes: int = 110 << 10,
    level: int = 3,
    date: datetime | None = None,
    direct: bool = True,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory, ``folder``.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are deduplicated: the
    smallest page id gets a ``response`` record and the other ids get ``revisit`` records that refer to it. Duplicate
    rows produce duplicate records, and rows with a null id are dropped. URLs are percent-encoded as needed, and a
    missing URL defaults to ``urn:page:<id>``. Malformed UTF-8 is preserved in payloads and becomes the replacement
    character in URLs. Each file holds about ``archive_bytes`` of uncompressed records.

    Executors write files directly to their final paths and a manifest commits them, so task retries do not
    duplicate records. Disable ``direct`` if only Hadoop has credentials for the folder (see ``archive_folder``).
    """
    spark = pages.sparkSession
    timestamp = (
        (date or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        records = (_encode_page(page, timestamp) for page in iter_rows(batches))
        for chunk in batch_by_size(records, len, archive_bytes):
            # Each file ends with a line feed, so add a one-byte skippable frame to contain it.
            yield warc_format.compress_archive(
                chunk, dictionary_bytes, level
            ) + warc_format.padding_header(1)

    payload = text_or_empty("html").cast("binary")
    captures = pages.where(col("page_id").isNotNull()).select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    with ScratchDir(spark, "warc") as scratch:
        page_digests = scratch.store(
            captures.where(F.length("payload") >= min_revisit_bytes).drop("payload")
        )
        captures_with_originals = captures.join(
            scratch.store(_find_revisits(page_digests)), ["page_id", "digest"], "left"
        )
        with freeing_shuffles(spark):
            write_archives(captures_with_originals, compress_batches, folder, direct)


def read_warc(
    spark: SparkSession, folder: str, with_payload: bool = True, direct: bool = True
) -> DataFrame:
    """Read the ``.warc.zst`` files in ``folder``, one row per record. Each file must fit in a task's memory.

    ``archive``, ``offset`` and ``length`` locate the record's frame. ``payload_bytes`` and ``payload_digest``
    (hex SHA-256) describe the full payload; they come from the headers for revisits and are computed otherwise.
    A revisit has a null ``payload``, and the page id of its response in ``refers_to``. The job fails if a file
    is corrupt, or is listed in the manifest but missing. Partially written folders are rejected.
    """
    arrow_schema = to_arrow_schema_from_ddl(_RECORD_SCHEMA)

    def iter_records(files: Iterable[tuple[str, pa.Buffer]]) -> Iterator[dict]:
        for path, content in files:
            for offset, length, record in warc_format.decompress_archive(content):
                yield {
                    "archive": path,
                    "offset": offset,
                    "length": length,
                    **_parse_record(record, with_payload),
                }

    def parse_archives(
        files: Iterable[tuple[str, pa.Buffer]],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batch_by_size(
            iter_records(files), lambda row: 512 + len(row["payload"] or b""), 4 << 20
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    records = read_archives(spark, folder, parse_archives, _RECORD_SCHEMA, direct)
    return records if with_payload else records.drop("payload")


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each record, resolving revisits to their response payloads."""
    responses = records.where(col("record_type") == "response")
    revisits = records.where(col("record_type") == "revisit").select(
        "page_id", "url", "payload_digest"
    )
    payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    resolved_revisits = lookup_join(
        revisits, payloads, ["payload_digest"], "left", may_broadcast=False
    )
    columns = ["page_id", "url", col("payload").cast("string").alias("html")]
    return responses.select(*columns).union(resolved_revisits.select(*columns))


def _find_revisits(page_digests: DataFrame) -> DataFrame:
    """Return the pages that duplicate the payload of a page with a smaller id, each with its ``original``."""
    originals = page_digests.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("original"),
        F.max("page_id").alias("last_id"),
    )
    duplicate_digests = originals.where(col("original.page_id") < col("last_id")).drop(
        "last_id"
    )
    revisits = lookup_join(
        page_digests.drop("url"), duplicate_digests, ["digest"]
    ).where(col("page_id") > col("original.page_id"))
    return revisits.distinct()


def _encode_page(page: dict, timestamp: str) -> bytes:
    digest = page["digest"].hex()
    original = page["original"]
    payload = page["payload"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": timestamp,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Date": timestamp,
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = warc_format.encode_message("HTTP/1.1 200 OK", http_headers)
    return warc_format.encode_record(
        headers, http_head if original else http_head + payload
    )


def _make_record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return (
        quote(page["url"], safe=_URI_SAFE_CHARS)
        if page["url"]
        else f"urn:page:{page['page_id']}"
    )


def _parse_record(record: bytes, with_payload: bool) -> dict:
    headers, payload = warc_format.decode_record(record)
    http_headers = {}
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = warc_format.decode_message(payload)
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    declared_digest = (
        declared_digest
        if algorithm == "sha256" and len(declared_digest) == 64
        else None
    )
    if headers["warc-type"] == "revisit":
        payload = None
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = declared_digest
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    if declared_digest not in (None, digest):
        raise ValueError(
            f"The payload of {headers['warc-record-id']} does not have its stated digest."
        )
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "page_id": _parse_optional_int(headers.get("warc-page-id")),
        "url": headers.get("warc-target-uri"),
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_optional_int(headers.get("warc-refers-to-page-id")),
        "payload": payload if with_payload else None,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
