"""Where jobs write their tables: a folder under the cluster's checkpoint directory.

Jobs that must persist results (snapshots, stream sinks, correction history)
write below ``spark.checkpoint.dir``, the shared folder the cluster names for
durable intermediate data. A session without that setting is only accepted in
local mode, where a fresh folder is created for it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a new local folder only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="ledgerscope-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return spark.sparkContext.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, for the tables one job run writes."""
    return os.path.join(checkpoint_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session's setting ``name`` is ``value`` inside this block, and what it was after it."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


#: Whether Spark removes a query's shuffle files when it ends, in place of some time after.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df, name: str = "stage"):
    """Write ``df`` as Parquet under the session's checkpoint folder and return the written table.

    Used for small intermediate tables with several consumers (a size check
    and a join, say): the lineage is cut, every consumer reads the same rows,
    and a lost executor does not recompute the inputs. Unlike an eager
    ``checkpoint``, the input is computed once, and reading back with the
    known schema starts no schema-inference job.

    Nothing reads the shuffles behind a written table again, so Spark removes
    their files at once.
    """
    path = new_run_dir(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_status(spark: SparkSession, path: str):
    """The cluster's file system's entry for ``path``, or None where there is none."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(place) if files.exists(place) else None


#: Replies, archives or documents that one task parses where they are dealt out anew.
PARSED_ROWS = 10_000

#: How many times its even share of the rows a core may get before they are dealt out anew.
UNEVEN = 1.25


def spread_for_parsing(df):
    """Deal rows out over all cores when the input's files would leave most of them to a few tasks.

    Parsing JSON bodies, archives and markup is CPU-bound per row. A landing
    folder of many files already scans in parallel and is returned unchanged.
    A large file is split by its size, but a Parquet file's rows all go to the
    splits that hold the middle of a row group, often a single one. So rows are
    counted by task, which reads no bodies.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    by_task = df.groupBy(F.spark_partition_id()).count()
    most, rows = by_task.agg(F.coalesce(F.max("count"), F.lit(0)), F.coalesce(F.sum("count"), F.lit(0))).first()
    if most * cores > UNEVEN * rows:
        return df.repartition(max(cores, rows // PARSED_ROWS))
    return df


#: Rows that one task sorts or removes copies of, so that its memory doesn't grow with the table.
TASK_ROWS = 500_000


def tasks_for(df) -> int:
    """Into how many parts to deal ``df``, a table in files, so that each has about ``TASK_ROWS`` rows."""
    return 1 + df.count() // TASK_ROWS


def read_by_tasks(spark: SparkSession, tasks: int):
    """Queries run inside this block read a table's files by at least ``tasks`` tasks, as far as row groups allow.

    Spark splits files by their compressed size, and 128 MB hold millions of
    ledger rows. A task that deals them out sorts them in memory first.
    """
    return setting(spark, "spark.sql.files.minPartitionNum", str(max(tasks, spark.sparkContext.defaultParallelism)))


def dealt_alike(keys: list[str], table, *others) -> list:
    """``table``, which is in files, and ``others``, dealt out by ``keys`` into the same parts.

    A task then joins or groups about ``TASK_ROWS`` rows of ``table``, however
    large it is. ``table`` should have few rows of each key.
    """
    parts = max(tasks_for(table), table.sparkSession.sparkContext.defaultParallelism)
    return [df.repartition(parts, *keys) for df in (table, *others)]


_SHIPPED: set[str] = set()


def ship_package_to_workers(spark: SparkSession) -> None:
    """Make this package importable by local Python workers, once per Spark application.

    Archive and markup parsing run in Python workers, which import the
    package. On a cluster the package is shipped with ``--py-files`` or
    installed on the executors. A local session started elsewhere may not have
    it on the workers' path, so the package is zipped once into a fresh local
    folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="ledgerscope-code-"), "ledgerscope.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
