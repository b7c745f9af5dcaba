"""Helpers shared by the text operators: Arrow slices and stored steps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from scorewright.session import new_work_dir

# Text bytes that a task turns into arrays at a time. A longer text is
# handled whole, as a slice of its own.
SLICE_BYTES = 8 << 20
ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def hand_over_few_rows(spark: SparkSession, rows: int = 2000) -> None:
    """Let the session hand at most ``rows`` rows at a time to Python workers.

    Documents are long rows, and a batch of Spark's usual 10,000 is held several
    times over, in the JVM and in the worker. A smaller number stays.
    """
    if not 0 < int(spark.conf.get(ROWS_PER_BATCH)) <= rows:
        spark.conf.set(ROWS_PER_BATCH, str(rows))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with at most ``limit`` text bytes.

    Memory that Arrow holds back goes to the system after every batch, as Spark
    keeps a worker process for later steps.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        del batch
        pa.default_memory_pool().release_unused()


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write a step to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs the tasks of the current
    step, never the steps before it.
    """
    path = f"{new_work_dir(df.sparkSession, label)}/rows"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose rows are ``data[offsets[i]:offsets[i + 1]]``."""
    ends = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data.tobytes())])
