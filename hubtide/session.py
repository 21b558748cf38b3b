"""Session settings and shared-storage helpers used by the jobs.

Every job calls :func:`configure` so that parsing behaves the same in any
session: JSON objects with a repeated key keep the last value instead of
failing the load, and batches handed to Python stay small.  No function here reads the session time zone; all UTC
arithmetic lives in :mod:`hubtide.functions.time`.
"""

from __future__ import annotations

import contextlib
import gc
import uuid

from pyspark.sql import SparkSession

_SETTINGS = {
    # A payload with a duplicated key must not fail the whole load.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Python workers hold a few whole batches; long texts would make these large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on and return the session."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextlib.contextmanager
def conf_override(spark: SparkSession, key: str, value: str):
    """Temporarily set one session option, restoring the previous value."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs stage intermediate tables and stream checkpoints below it, because
    it is the one location every executor can reach and that survives the
    loss of an executor.  On a cluster the session must name it.  In local
    mode (one machine, so a local folder is shared by every executor
    thread) a fresh temporary folder is used when none is named.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path and spark.sparkContext.master.startswith("local"):
        import tempfile
        path = tempfile.mkdtemp(prefix="hubtide-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder name below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/hubtide-{purpose}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (metadata call on the driver)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk that finished queries hold.

    Spark deletes a query's shuffle files once its JVM has collected the
    query, which may otherwise take longer than the next steps of a job.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


#: With this option Spark deletes a query's shuffle files as soon as the query has ended.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint()`` at the shared checkpoint folder when
    the context has no checkpoint directory yet."""
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def materialize(df):
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Used where a plan would otherwise recompute the same shuffle for
    several branches; the result survives executor loss and cuts lineage.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def partitions_for(spark: SparkSession, rows: int, rows_per_partition: int = 2_000_000) -> int:
    """Shuffle partitions for ``rows`` rows: about ``rows_per_partition``
    each, never more than the session's ``spark.sql.shuffle.partitions``."""
    limit = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(limit, -(-rows // rows_per_partition)))
