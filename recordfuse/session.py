"""Session settings the jobs rely on."""

from __future__ import annotations

import contextlib
import contextvars
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that let adaptive execution split skewed join partitions and size shuffles at
# run time; hot domains are expected in every source.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}


def apply_adaptive_settings(spark: SparkSession) -> None:
    """Turn on adaptive query execution and skew-join splitting for this session."""
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (`spark.checkpoint.dir`).

    Stage tables and job scratch output live there, so on a cluster it must point at
    storage every executor can reach. Only a local session (as in tests) that names none
    gets a fresh folder of its own; a cluster session without one is an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to shared storage for this session")
        configured = tempfile.mkdtemp(prefix="recordfuse-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as a Parquet table under the session's checkpoint folder and continue
    from the stored copy.

    Used at stage boundaries of multi-stage jobs: a table that later stages read several
    times is computed once, a lost executor only costs the work after the last boundary
    (the lineage is cut there), and the optimizer sees the stored table's real size when it
    plans the next joins.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "recordfuse-stages", uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)  # written and read once or twice: size counts
    made = _STAGES.get()
    if made is not None:
        made.append(path)
    return spark.read.parquet(path)


_STAGES: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("recordfuse_stages", default=None)


@contextlib.contextmanager
def stage_scope(spark: SparkSession):
    """Remove the stage tables that `materialize` writes inside the block when the block
    ends. Use it around work whose results are written out before the block ends, since
    DataFrames read from those stage tables stop working afterwards."""
    made: list[str] = []
    token = _STAGES.set(made)
    try:
        yield
    finally:
        _STAGES.reset(token)
        for path in made:
            fs, hpath = _file_system(spark, path)
            fs.delete(hpath, True)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it names it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's file system."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


@contextlib.contextmanager
def replacing(spark: SparkSession, target: str):
    """Gives a new folder beside `target` to write to, which takes the target's place when the block
    ends well. Until then readers see the earlier output; a block that fails leaves it as it was and
    its own unfinished folder is removed.

    The earlier output is never deleted: it stays beside the target as `_<name>-replaced-<id>` for the
    caller to remove. The exchange is two renames, so it needs storage that renames folders in one
    step (HDFS and local disks do, most object stores don't).
    """
    parent, name = os.path.split(target.rstrip("/"))
    run = uuid.uuid4().hex
    fresh = os.path.join(parent, f"_{name}-unfinished-{run}")
    fs, fresh_path = _file_system(spark, fresh)
    _, target_path = _file_system(spark, target)
    _, replaced_path = _file_system(spark, os.path.join(parent, f"_{name}-replaced-{run}"))
    try:
        yield fresh
    except BaseException:
        fs.delete(fresh_path, True)
        raise
    had_output = fs.exists(target_path)
    if had_output and not fs.rename(target_path, replaced_path):
        raise OSError(f"cannot replace {target}; the new output is in {fresh}")
    if not fs.rename(fresh_path, target_path):
        if had_output:
            fs.rename(replaced_path, target_path)
        raise OSError(f"cannot replace {target}; the new output is in {fresh}")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the checkpoint folder for a job's own outputs."""
    return os.path.join(checkpoint_dir(spark), name, uuid.uuid4().hex)
