"""Session helpers: a sensible default session and the shared work folder.

Jobs that write tables or cut lineage need a folder every executor can reach. The
library reads ``spark.checkpoint.dir`` (or the checkpoint folder set on the
SparkContext) from the running session; only a local-mode session without one gets a
private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


#: tables written by this process, with their folders
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()

#: whether Spark deletes a query's shuffle files when the query ends
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "lodestar",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run time,
    and splits skewed join partitions (one battle may hold a large share of all
    rows). Timestamps are compared and printed in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs, as the session names it.

    On a cluster the folder must be set (``spark.checkpoint.dir``); a machine-local
    folder would not be visible to other executors. Only a session running in local
    mode with no folder set gets a fresh private temporary folder.
    """
    found = None
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and _is_local(spark):
        found = tempfile.mkdtemp(prefix="lodestar-local-")
        spark.sparkContext.setCheckpointDir(found)
        spark.conf.set("spark.checkpoint.dir", found)
        found = spark.sparkContext.getCheckpointDir() or found
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder on shared storage "
            "(or call spark.sparkContext.setCheckpointDir) before running jobs that "
            "write tables or iterate")
    return found.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/lodestar/{name}/{uuid.uuid4().hex}"


@contextmanager
def shuffle_files_dropped(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query that runs inside, when it ends.

    Otherwise they stay on the executors' disks until the driver happens to collect
    garbage, so a job of many written steps would hold the shuffles of all of them.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder below the checkpoint folder and read it back.

    Used for a job's output tables and for intermediate results read several
    times: the written copy cuts the lineage, so the work behind it runs once and a
    lost executor recomputes from the written files.
    """
    spark = df.sparkSession
    path = new_output_path(spark, name)
    with shuffle_files_dropped(spark):
        df.write.mode("errorifexists").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)  # known, so no job looks it up
    _written[table] = path
    return table


def drop_tables(*tables: DataFrame) -> None:
    """Delete tables that ``write_table`` returned, once everything made from them is written.

    Until then a lost executor's work may have to be done again from them.
    """
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
