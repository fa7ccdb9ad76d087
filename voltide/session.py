"""Spark session construction and the shared work folder.

Jobs that write intermediate tables (stored history, factor tables, feature files, streaming
checkpoints) place them under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor and the driver must be able to reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "voltide", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Session with the settings every job here assumes: UTC, AQE, Arrow, no web UI.

    Checkpoints that no DataFrame refers to any more are removed by Spark's own cleaner.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder as a URI with its filesystem's scheme.

    Spark qualifies the configured folder through Hadoop's filesystem, so the same URI means
    the same place for Spark's writers and for code that runs on executors.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured = context.getConf().get(CHECKPOINT_CONF)
        if not configured:
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        context.setCheckpointDir(configured)
    return context.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """The URI of a new, uniquely named folder under the checkpoint folder, for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a URI with the scheme of the filesystem that Spark's writers would use."""
    filesystem, hadoop = _hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """The URI of a folder that is made if it isn't there."""
    filesystem, hadoop = _hadoop_path(spark, path)
    filesystem.mkdirs(hadoop)
    return filesystem.makeQualified(hadoop).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever filesystem the path names."""
    filesystem, hadoop = _hadoop_path(spark, path)
    return filesystem.exists(hadoop)


def files_under(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """URIs of all files under ``folder`` with this suffix, sorted; names that Spark's readers skip are listed too."""
    filesystem, hadoop = _hadoop_path(spark, folder)
    listed, found = filesystem.listFiles(hadoop, True), []
    while listed.hasNext():
        path = listed.next().getPath()
        if path.getName().endswith(suffix):
            found.append(path.toUri().toString())
    return sorted(found)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: its lineage ends there."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
