"""Where jobs keep the tables they write.

Iterative jobs write their state after every step and read it back: that cuts
the lineage (so a lost executor never replays earlier steps) and lets a stopped
run resume. The state must live on storage every executor can reach, so it goes
under the shared folder the cluster names in ``spark.checkpoint.dir`` (or the
folder given to ``SparkContext.setCheckpointDir``). Each run takes a fresh,
uniquely named sub-folder and never deletes anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; fails when none is set."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared folder for job state: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/meridian/{job}-{uuid.uuid4().hex[:12]}"


def join(base: str, *parts: str) -> str:
    """Join path parts with '/', which every Hadoop file system accepts."""
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def table(sf_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside the data folder ``sf_dir``."""
    return join(sf_dir, f"{name}.parquet")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly remote) file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside the folder ``path`` (empty if absent)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    return exists(spark, join(path, "_SUCCESS"))


def set_aside(spark: SparkSession, path: str) -> None:
    """Rename whatever stands at ``path`` to ``<path>.replaced-<id>``, so that the path is free and nothing is lost."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p) and not fs.rename(p, p.suffix(f".replaced-{uuid.uuid4().hex[:8]}")):
        raise OSError(f"cannot rename {path}")
