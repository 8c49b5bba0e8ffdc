"""Session helpers: building a session and finding a shared scratch folder.

Jobs that must write files (sinks, saved models, streaming checkpoints) write
below the folder named by ``spark.checkpoint.dir``.  On a cluster that setting
must point at shared storage; it is only filled in here when it is unset and the
session runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
LOCAL_ROOT_CONF = "flightlab.local.checkpoint.root"


def build_session(app_name: str = "flightlab", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC clock, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    master is local, a fresh folder is created once per session; on a cluster an
    unset value is an error, since a machine-local folder would not be shared.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.conf.get(LOCAL_ROOT_CONF, None)
    if not root and spark.sparkContext.getCheckpointDir():
        # A checkpoint folder set with SparkContext.setCheckpointDir is shared storage too.
        root = spark.sparkContext.getCheckpointDir()
        spark.conf.set(LOCAL_ROOT_CONF, root)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster")
        root = tempfile.mkdtemp(prefix="flightlab-")
        spark.conf.set(LOCAL_ROOT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def emptied(table: DataFrame) -> None:
    """Free the space of an intermediate table that this run wrote below ``scratch_path`` and no later step reads."""
    files = table.inputFiles()
    if files:
        # Made in the JVM: createDataFrame starts Python workers of their own, which stay for a while.
        nothing = table.sparkSession.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema))
        nothing.write.mode("overwrite").parquet(os.path.dirname(files[0]))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small intermediate results that several later steps reuse, so an
    executor loss re-reads the checkpoint instead of recomputing the scan.
    """
    checkpoint_root(df.sparkSession)
    # Persist first: writing a reliable checkpoint would otherwise compute the plan twice.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def sized_broadcast(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Broadcast hint for a dimension, applied only when its row count is proven small.

    The dimension is counted first (one pass over a small table); above
    ``max_rows`` the plain DataFrame is returned and Spark chooses a shuffle join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (pandas UDFs, mapInPandas, applyInPandas).

    The package is zipped once per application on the driver, and ``addPyFile`` sends it to the
    executors, whatever kind of address the checkpoint folder has.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="flightlab-"), "flightlab.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.join("flightlab", os.path.relpath(full, package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def ensure_parallelism(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an under-partitioned input over the cluster's cores before CPU-heavy row work.

    A small input stored as one file with one row group is scanned by a single
    task; a round-robin repartition lets every core take part.  Large inputs
    already have more scan partitions than cores, and are returned unchanged,
    so this never adds a shuffle at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
