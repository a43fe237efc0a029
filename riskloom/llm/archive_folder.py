"""Read and write archive folders. Executors write files directly to their final paths, and a manifest commits them.

Each task attempt uses unique file names and returns them as rows. Spark commits these rows to the Parquet table
``manifest`` exactly once per task, regardless of retries, and the manifest determines which files are valid.
This avoids renaming archives, which is a copy on object stores, and the driver never lists or accesses them.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.arrow import map_batches
from riskloom.llm.corpus import iter_rows
from riskloom.sources.folders import resolve_folder_uri, read_folder
from riskloom.sources.output import resolve_hadoop_path, write_table

SUFFIX = ".warc.zst"

Batches = Iterator[pa.RecordBatch]
Serializer = Callable[[Batches], Iterator[bytes]]
Parser = Callable[[Iterable[tuple[str, pa.Buffer]]], Batches]

_MANIFEST_SCHEMA = "file_name string, n_bytes long"
_UNFINISHED_MARKER = "_unfinished"
_BYTES_PER_TASK = 64 << 20


def write_archives(
    df: DataFrame, serialize: Serializer, folder: str, direct: bool = True
) -> None:
    """Serialize each partition and write every payload, plus a trailing newline, to its own file in a new ``folder``.

    A marker file flags the folder as unfinished from creation until the write completes. If ``direct`` is false or
    Arrow cannot open the file system, files are written by Spark's text writer and renamed by the driver.
    """
    spark = df.sparkSession
    file_system, marker_path = resolve_hadoop_path(
        spark, f"{folder}/{_UNFINISHED_MARKER}"
    )
    if file_system.exists(marker_path.getParent()):
        raise FileExistsError(f"{folder} exists already.")
    file_system.create(marker_path, False).close()
    if direct and (uri := resolve_folder_uri(spark, folder)):
        _write_in_place(df, serialize, folder, uri)
    else:
        _write_and_rename(df, serialize, folder)
    file_system.delete(marker_path, False)


def read_archives(
    spark: SparkSession, folder: str, parse: Parser, schema: str, direct: bool = True
) -> DataFrame:
    """Apply ``parse`` to the paths and contents of a folder's archives. Raises ``ValueError`` if it is unfinished.

    If there is a manifest, only the files it lists are read, and a missing file or size mismatch fails the job.
    Otherwise, or if ``direct`` is false or Arrow cannot open the file system, Spark lists and reads the folder.
    """
    file_system, unfinished_glob = resolve_hadoop_path(
        spark, f"{folder}/{{{_UNFINISHED_MARKER},_temporary,part-*.txt}}"
    )
    if file_system.globStatus(unfinished_glob):
        raise ValueError(f"The archives in {folder} were not written to their end.")
    manifest_path = resolve_hadoop_path(spark, f"{folder}/manifest")[1]
    if (
        direct
        and (uri := resolve_folder_uri(spark, folder))
        and file_system.isDirectory(manifest_path)
    ):
        qualified_folder = (
            file_system.makeQualified(manifest_path).getParent().toString()
        )
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
        total_bytes = manifest.agg(F.sum("n_bytes")).first()[0] or 0
        repartitioned = manifest.repartition(
            max(
                spark.sparkContext.defaultParallelism,
                math.ceil(total_bytes / _BYTES_PER_TASK),
            )
        )
        return map_batches(
            repartitioned,
            lambda batches: parse(_read_manifest_files(batches, uri, qualified_folder)),
            schema,
        )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return map_batches(
        files.select("path", "content"),
        lambda batches: parse(_iter_binary_files(batches)),
        schema,
    )


def _write_in_place(
    df: DataFrame, serialize: Serializer, folder: str, uri: str
) -> None:
    prefix = f"part-{uuid.uuid4().hex[:12]}-"

    def write_files(batches: Batches) -> Batches:
        file_system, path = fs.FileSystem.from_uri(uri)
        for content in serialize(batches):
            name = f"{prefix}{uuid.uuid4().hex}{SUFFIX}"
            with file_system.open_output_stream(
                f"{path}/{name}", compression=None
            ) as file:
                file.writelines([content, b"\n"])
            yield pa.record_batch({"file_name": [name], "n_bytes": [len(content) + 1]})

    def delete_files(batches: Batches) -> Batches:
        file_system, path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for file in file_system.get_file_info(
                [f"{path}/{name}" for name in batch["file_name"].to_pylist()]
            ):
                if file.is_file:
                    file_system.delete_file(file.path)
            yield batch

    manifest = write_table(
        map_batches(df, write_files, _MANIFEST_SCHEMA), f"{folder}/manifest"
    )
    # Delete orphan files from this write's failed task attempts, so tools that ignore the manifest do not read them.
    written_files = (
        read_folder(df.sparkSession, uri)
        .select("file_name")
        .where(col("file_name").startswith(prefix))
    )
    map_batches(
        written_files.join(manifest, "file_name", "left_anti"),
        delete_files,
        "file_name string",
    ).count()


def _write_and_rename(df: DataFrame, serialize: Serializer, folder: str) -> None:
    """Write with Spark's text writer and rename the output, deleting the empty files left by tasks with no rows."""
    spark = df.sparkSession

    def serialize_batches(batches: Batches) -> Batches:
        return (
            pa.record_batch({"content": [content]}) for content in serialize(batches)
        )

    lines = map_batches(df, serialize_batches, "content binary").select(
        col("content").cast("string")
    )
    lines.write.mode("append").option("maxRecordsPerFile", 1).text(
        folder, compression="none", lineSep="\n"
    )
    file_system, path = resolve_hadoop_path(spark, folder)
    for status in file_system.listStatus(path):
        name = status.getPath().toString()
        if not name.endswith(".txt"):
            continue
        if not status.getLen():
            file_system.delete(status.getPath(), False)
        elif not file_system.rename(
            status.getPath(),
            resolve_hadoop_path(spark, name.removesuffix(".txt") + SUFFIX)[1],
        ):
            raise OSError(f"{name} could not be renamed.")


def _read_manifest_files(
    manifest: Batches, uri: str, qualified_folder: str
) -> Iterator[tuple[str, pa.Buffer]]:
    file_system, path = fs.FileSystem.from_uri(uri)
    for entry in iter_rows(manifest):
        with file_system.open_input_file(f"{path}/{entry['file_name']}") as file:
            content = file.read_buffer()
        if content.size != entry["n_bytes"]:
            raise ValueError(
                f"{entry['file_name']} does not have the size that the manifest states."
            )
        yield f"{qualified_folder}/{entry['file_name']}", content


def _iter_binary_files(batches: Batches) -> Iterator[tuple[str, pa.Buffer]]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield path.as_py(), content.as_buffer()
