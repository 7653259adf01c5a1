"""Run vectorized functions on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimtide import files
from claimtide.llm.arrays import find_run_bounds
from claimtide.runtime import get_application_folder

# One Arrow array, numpy array or list for each column of the declared schema.
Columns = Sequence[pa.Array | np.ndarray | list]

# Vectorized code needs tens of bytes of memory per byte of input text.
BATCH_BYTES = 1 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 64
_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"
_package_upload_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Set a default Arrow batch size limit and distribute this package to the Python workers."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    sc = spark.sparkContext
    with _package_upload_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = f"{get_application_folder(spark)}/{_ARCHIVE_NAME}"
        files.write_new_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualified(spark, path))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's batches, each limited to roughly ``batch_bytes``."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in split_batch(batch, batch_bytes)
        )
        for columns in func(chunks):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch independently."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer column ``key``.

    Unlike ``applyInArrow``, this packs many small groups into one call. The caller must ensure
    that each group fits in memory.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            if buffered_bytes >= batch_bytes:
                last_key = buffer[-1][key][-1].as_py()
                end = int(np.searchsorted(batch[key].to_numpy(), last_key, "right"))
                if end < len(batch):
                    yield func(pa.concat_batches([*buffer, batch[:end]]))
                    buffer, buffered_bytes, batch = [], 0, batch[end:]
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        if buffer:
            yield func(pa.concat_batches(buffer))

    partitioned_df = df.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        partitioned_df, process_partition, schema, max(1, batch_bytes // 4)
    )


def sum_arrays(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Map each batch to an array of ``shape`` with ``func`` and return the element-wise sum.

    Tasks compute partial sums and Spark aggregates them, so only the total is collected.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_sum = sum(map(func, batches), np.zeros(shape)).ravel()
        yield np.flatnonzero(partial_sum), partial_sum[partial_sum != 0]

    cells = map_partitions(df, sum_partition, "cell bigint, value double").groupBy(
        "cell"
    )
    indices, values = cells.sum("value").toArrow().columns
    total = np.zeros(shape)
    total.put(indices.to_numpy(), values.to_numpy())
    return total


def split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into consecutive slices that exceed ``max_bytes`` by at most one row."""
    if "text" in batch.schema.names:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
    else:
        sizes = np.full(len(batch), batch.nbytes // max(1, len(batch)))
    for start, end in zip(
        *find_run_bounds((np.cumsum(sizes) - sizes) // max_bytes), strict=True
    ):
        yield batch[start:end]
