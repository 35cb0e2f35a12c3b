"""Spark session defaults and the shared scratch folder used to cut lineage.

Every job in this package is declared with the DataFrame API and left to
Catalyst and adaptive query execution.  The defaults below switch on the
runtime features the jobs rely on at scale: adaptive re-planning, coalescing
of small shuffle partitions, skew-join splitting and skew-aware rebalancing
of partitioned writes.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "carlot",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and materialised work tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder).  Only a local-mode session without one gets a private folder; a
    cluster session must name a shared folder, because a machine-local path is
    invisible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carlot-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run's work tables.

    It lies in a folder made here, which is deleted when the session's process ends.
    """
    own = f"{shared_dir(spark).rstrip('/')}/carlot-{purpose}-{uuid.uuid4().hex[:12]}"
    fs, path = file_system(spark, own)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return f"{own}/data"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to a fresh scratch folder and read back, for joins repeated in a loop.

    The next plan then starts from the size of the files.  A checkpoint keeps the size Catalyst guessed, which every
    join multiplies, so that after a dozen rounds the guess alone is a number of megabytes.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as its object."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path
