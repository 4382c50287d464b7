"""Spark session defaults and the shared working folder used for durable outputs.

Jobs in this package write their side outputs (archives, rejects, call logs,
stored results, streaming progress) under one shared folder. On a cluster that
folder is the one named by ``spark.checkpoint.dir``; the session's setting is
always read first and only filled in when it is unset (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Whole texts that a Python process gets at once.
BATCH_TEXTS = 2000


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable job outputs.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset (a local
    run), one private folder is created for the process so that later calls,
    ``DataFrame.checkpoint`` and streaming progress all agree on it.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all machines of the cluster share")
        root = _LOCAL_ROOT.get("root")
        if root is None:
            root = tempfile.mkdtemp(prefix="tessera-")
            _LOCAL_ROOT["root"] = root
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


# Fallback folder for sessions started without spark.checkpoint.dir (local runs).
_LOCAL_ROOT: dict[str, str] = {}


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of one job under the shared folder."""
    return f"{work_root(spark)}/{job}/{run_id or uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, whatever becomes of the executors."""
    work_root(df.sparkSession)
    return df.checkpoint()


def hand_over_few_texts(spark: SparkSession) -> None:
    """From now on, Python gets at most ``BATCH_TEXTS`` rows at once, or fewer if the session says so.

    Spark builds each batch outside its heap and Python holds it whole, so batches of
    10,000 long texts take much memory in both.
    """
    if not 0 < int(spark.conf.get(BATCH_KEY)) <= BATCH_TEXTS:
        spark.conf.set(BATCH_KEY, str(BATCH_TEXTS))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
