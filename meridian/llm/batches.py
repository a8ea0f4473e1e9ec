"""Run a Python function over document texts in small Arrow slices.

Spark hands a Python worker batches of thousands of rows, whatever their size.
The helpers here cut each batch into slices of a megabyte of text, so a worker's
memory depends on the longest text and not on the batch.
"""

from __future__ import annotations

import gc
import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian import session

#: Text in a slice. Functions that number every word or byte of it need up to a hundred times as much memory.
SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` so that ``column`` holds at most ``limit`` bytes a slice (one row may hold more)."""
    size = pc.binary_length(batch.column(column)).fill_null(0)
    ends = np.cumsum(size.to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[list[bytes | None]], list]],
    result: T.StructType,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """One row per document: its id and the ``result`` columns computed from its UTF-8 text.

    ``make`` runs once per task and returns a function from a list of texts
    (null stays None) to one list or array per column of ``result``. Only the id
    and the text are read, so other columns of ``docs`` never clash.
    """
    read = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    schema = T.StructType([read.schema[id_col], *result])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, out = make(), None
        for batch in batches:
            for part in slices(batch, 1, limit):
                columns = compute(part.column(1).to_pylist())
                out = out or _arrow_schema(schema)
                arrays = [part.column(0).cast(out.field(0).type)]
                arrays += [_column(c, field.type) for c, field in zip(columns, list(out)[1:])]
                yield pa.RecordBatch.from_arrays(arrays, schema=out)

    return read.mapInArrow(run, schema)


def keep_texts(
    docs: DataFrame, make: Callable[[], Callable[[list[bytes | None]], np.ndarray]], text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text the function made by ``make`` accepts."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accept = make()
        for batch in batches:
            for part in slices(batch, place):
                texts = part.column(place).cast(pa.binary()).to_pylist()
                yield part.filter(pa.array(np.asarray(accept(texts), bool)))

    return docs.mapInArrow(run, docs.schema)


def _column(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def stored(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` under ``folder`` on the shared storage and read it back, which cuts its lineage."""
    path = session.join(folder, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of tables that are stored by now.

    It does so once its driver has collected the plans that made them, which an
    idle driver may put off for half an hour. Just after a write its listeners
    still hold the plan, so there is a second collection a moment later.
    """
    for wait in (0.5, 0):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(wait)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Documents with a 0/1 ``label``: at most ``limit`` of them, chosen by a hash of their id.

    Columns doc_id, text, label. The limit bounds what a model is fitted on, so
    the chosen labels are small enough to broadcast.
    """
    chosen = (
        labels.filter(F.col(label).isin(0, 1))
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
