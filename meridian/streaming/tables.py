"""Versioned keyed tables that streaming jobs publish into.

A streaming aggregation keeps its running values in Spark's state store
(checkpointed under the query's checkpoint folder) and emits, per
micro-batch, only the keys that changed (``outputMode("update")``). The
``foreachBatch`` sink folds those rows into a keyed table: the new version is
the previous version without the changed keys, plus the changed rows. Each
version is written to its own folder named by the micro-batch id and counts
only once its ``_SUCCESS`` marker exists, so

* a micro-batch replayed after a failure finds its version complete and
  skips it (each row is applied exactly once), and
* a version cut off by a crash is never read; the replay writes a new one.

Readers take the complete version with the largest batch id. Versions are
immutable, so a reader never sees a half-written table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meridian import session

_VERSION = re.compile(r"^batch_(\d{12})-[0-9a-f]+$")


def _versions(spark: SparkSession, path: str) -> dict[int, str]:
    found: dict[int, str] = {}
    for name in session.list_names(spark, path):
        m = _VERSION.match(name)
        if m:
            folder = session.join(path, name)
            if session.is_complete(spark, folder):
                found[int(m.group(1))] = folder
    return found


def has_version(spark: SparkSession, path: str, batch_id: int) -> bool:
    """True when a complete version for ``batch_id`` exists (a replayed batch finds it)."""
    return batch_id in _versions(spark, path)


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """Folder of the newest complete version (with batch id below ``before``, if given)."""
    versions = {b: p for b, p in _versions(spark, path).items() if before is None or b < before}
    return versions[max(versions)] if versions else None


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The current content of a keyed table; empty with ``schema`` before the first version."""
    folder = latest_version(spark, path)
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder)


def write_version(batch: DataFrame, path: str, batch_id: int) -> bool:
    """Write one version for ``batch_id`` unless a complete one exists; True when written."""
    spark = batch.sparkSession
    if has_version(spark, path, batch_id):
        return False
    batch.write.parquet(session.join(path, f"batch_{batch_id:012d}-{uuid.uuid4().hex[:8]}"))
    return True


def upsert_sink(path: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that replaces the rows of changed keys."""

    def apply(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        if has_version(spark, path, batch_id):
            return
        previous = latest_version(spark, path, before=batch_id)
        merged = changes
        if previous is not None:
            kept = spark.read.parquet(previous).join(changes.select(*keys), keys, "left_anti")
            merged = kept.unionByName(changes)
        write_version(merged, path, batch_id)

    return apply


def append_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each micro-batch as its own folder, once."""

    def apply(rows: DataFrame, batch_id: int) -> None:
        write_version(rows, path, batch_id)

    return apply


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows an ``append_sink`` has written (complete folders only)."""
    folders = sorted(_versions(spark, path).values())
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
