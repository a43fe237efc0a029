"""A partitioned data source that lists a folder, for batch and streaming reads.

Spark plans a stream in a process that this package is not shipped to. This module is therefore pickled by value
and must not import anything from the rest of the package.
"""

from __future__ import annotations

import math
import os
import sys
import time
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "modified_at": pa.timestamp("us"), "n_bytes": pa.int64()}
)
_NAMES_PER_BATCH = 10_000


@dataclass
class _ListingPartition(InputPartition):
    """Files in name hash bucket ``lister`` of ``listers`` whose arrival time (ns) is in ``[since, until)``."""

    uri: str
    lister: int
    listers: int
    since: float
    until: float

    def batches(self) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for *row, arrival_ns in self._files()
            if self.since <= arrival_ns < self.until
        )
        while batch := list(islice(rows, _NAMES_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch)), _LISTING_SCHEMA)

    def _is_own(self, file_name: str) -> bool:
        return (
            not file_name.startswith((".", "_"))
            and zlib.crc32(os.fsencode(file_name)) % self.listers == self.lister
        )

    def _files(self) -> Iterator[tuple[str, int, int, int]]:
        """Yield each file's name, mtime, size and arrival time. Local files use ctime for arrival to detect moves."""
        file_system, folder = fs.FileSystem.from_uri(self.uri)
        if isinstance(file_system, fs.LocalFileSystem):
            for entry in os.scandir(folder):
                if self._is_own(entry.name) and entry.is_file():
                    file_stat = entry.stat()
                    yield entry.name, file_stat.st_mtime_ns // 1000, file_stat.st_size, file_stat.st_ctime_ns
            return
        for entry in file_system.get_file_info(fs.FileSelector(folder)):
            if self._is_own(entry.base_name) and entry.is_file:
                yield entry.base_name, entry.mtime_ns // 1000, entry.size, entry.mtime_ns


class _BaseFolderReader:
    def __init__(self, options: dict[str, str]):
        self._options = dict(options)

    def read(self, partition: _ListingPartition) -> Iterator[pa.RecordBatch]:
        return partition.batches()

    def _shares(self, since: float, until: float) -> list[_ListingPartition]:
        num_partitions = int(self._options["listers"])
        return [
            _ListingPartition(
                self._options["path"], index, num_partitions, since, until
            )
            for index in range(num_partitions)
        ]


class _FolderReader(_BaseFolderReader, DataSourceReader):
    def partitions(self) -> list[_ListingPartition]:
        return self._shares(-math.inf, math.inf)


class _FolderStreamReader(_BaseFolderReader, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"until": 0}

    def latestOffset(self) -> dict:
        return {"until": time.time_ns() - round(1e9 * float(self._options["settle"]))}

    def partitions(self, start: dict, end: dict) -> list[_ListingPartition]:
        return self._shares(start["until"], end["until"])


class FolderListing(DataSource):
    """Lists file names, modification times and sizes. Each partition scans the folder and keeps its hash bucket."""

    @classmethod
    def name(cls) -> str:
        return "riskloom_folder"

    def schema(self) -> str:
        return "file_name string, modified_at timestamp_ntz, n_bytes bigint"

    def reader(self, schema: object) -> DataSourceReader:
        return _FolderReader(self.options)

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _FolderStreamReader(self.options)
