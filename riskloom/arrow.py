"""Arrow helpers for running NumPy kernels on DataFrames.

Every Python stage goes through this module, which also ships the package to the workers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.runtime import ship_package

Columns = Mapping[str, Sequence | np.ndarray]

_FLOAT32_MAX = float(np.finfo(np.float32).max)


def to_arrow_schema_from_ddl(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema_from_ddl(schema))
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow record batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[Column | str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must ensure that every group is small."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(func, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup both sides by ``keys`` and apply ``func``. The caller must ensure that every cogroup is small."""
    ship_package(left.sparkSession)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(func, schema)


def map_column(
    spark: SparkSession,
    column: Column,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
) -> Column:
    """Apply ``func`` to one column as an Arrow UDF. It must have type hints. Other columns stay in the JVM."""
    ship_package(spark)
    return arrow_udf(func, return_type)(column)


def append_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    drop: Sequence[str] = (),
    batch_rows: int = 1024,
    batch_bytes: int = 4 << 20,
) -> DataFrame:
    """Append the columns in ``schema`` by calling ``compute`` on batches of at most ``batch_rows`` rows.

    Batches are smaller when rows are large. Columns in ``drop`` are not sent back to the JVM. A 2-D result becomes
    an array column with one array per row. Catalyst cannot prune columns through this step, so ``df`` should
    contain only the required ones.
    """
    retained_cols = [name for name in df.columns if name not in drop]
    added_schema = StructType.fromDDL(schema)
    fields = to_arrow_schema(added_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = max(
                1, min(batch_rows, batch_bytes * batch.num_rows // max(batch.nbytes, 1))
            )
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                values = compute(chunk)
                arrays = [chunk[name] for name in retained_cols] + [
                    _to_arrow(values[f.name], f.type) for f in fields
                ]
                yield pa.record_batch(arrays, names=retained_cols + fields.names)

    return map_batches(
        df,
        process_batches,
        StructType([*(df.schema[name] for name in retained_cols), *added_schema]),
    )


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a column of equal-length float arrays to a float64 matrix.

    Values that overflowed float32 are clamped to its finite range, so that in float64 they saturate the network
    instead of overflowing.
    """
    values = (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
        .astype(np.float64)
    )
    return np.nan_to_num(
        values, copy=False, nan=np.nan, posinf=_FLOAT32_MAX, neginf=-_FLOAT32_MAX
    )


def pack(vector: np.ndarray) -> bytes:
    """Serialize a vector to float32 bytes, which Spark transfers much faster than the equivalent array."""
    return vector.astype("<f4", copy=False).tobytes()


def unpack_vectors(packed: pa.Array, default: np.ndarray | None = None) -> np.ndarray:
    """Deserialize a column of packed vectors into a matrix, replacing nulls with ``default``."""
    fallback = None if default is None else pack(default)
    return np.frombuffer(
        b"".join(value or fallback for value in packed.to_pylist()), "<f4"
    ).reshape(len(packed), -1)


def _to_arrow(values: Sequence | np.ndarray, dtype: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray) and values.ndim == 2:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(
            offsets, values.astype(dtype.value_type.to_pandas_dtype()).ravel(), dtype
        )
    return pa.array(values, dtype)
