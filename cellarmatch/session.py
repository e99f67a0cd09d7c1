"""Session helpers: a tuned session, the shared work folder and stage tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and splits
# skewed partitions at run time; forcing skew handling lets a join on a hot
# key be split even when the next operator then needs one more shuffle.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "cellarmatch", work_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    ``work_dir`` becomes ``spark.checkpoint.dir``: the folder, reachable by
    every executor, in which jobs keep stage tables and publish results.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    if work_dir:
        conf["spark.checkpoint.dir"] = work_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    There is no fallback: a folder on one machine would be invisible to the
    other executors, so a session without the setting gets a clear error.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; start the session with it (or with "
            "build_session(work_dir=...)) and point it at a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def table_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder for a written table or stream state."""
    return os.path.join(work_root(spark), "cellarmatch", *parts)


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder through Hadoop's file API, whatever store holds it."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any store is a folder; false if there is nothing."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(target) and store.getFileStatus(target).isDirectory()


def _write_once(df: DataFrame, path: str) -> None:
    """Write a stage table, and free the disk that its shuffles took.

    Otherwise Spark keeps shuffle files until the driver happens to collect garbage, and
    those of many steps add up. Nothing reads them again once the table is written.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, None)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        if before is None:
            conf.unset(FREE_SHUFFLES)
        else:
            conf.set(FREE_SHUFFLES, before)


class Stages:
    """Stage tables of one run: written, read back, and removed at the end.

    A stage table cuts lineage: the read-back plan is a plain file scan with
    real statistics, so neither recomputation nor optimizer work grows from
    step to step, and a lost executor re-reads files. ``result`` checkpoints
    what the caller returns, after which nothing refers to the stage tables
    and leaving the ``with`` block deletes them. Spark removes the checkpoint
    itself once the DataFrame is garbage, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = table_path(spark, "stages", uuid.uuid4().hex)
        self._count = 0

    def __enter__(self) -> Stages:
        return self

    def __exit__(self, *exc) -> None:
        delete_tree(self.spark, self.root)

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next stage table and read it back."""
        path = os.path.join(self.root, str(self._count))
        self._count += 1
        _write_once(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Detach ``df`` from the stage tables so that it outlives them."""
        return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    For results that are returned while still reading the table; steps that
    end within one call use ``Stages``, which also removes what it wrote.
    """
    spark = df.sparkSession
    path = table_path(spark, "stages", uuid.uuid4().hex)
    _write_once(df, path)
    return spark.read.parquet(path)
