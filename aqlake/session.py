"""Session settings and shared storage locations.

Jobs that write (loads, exports, streams) need a shared folder that every
executor can reach. They use, in order of preference:

* the session setting ``aqlake.output.dir`` when a deployment sets one;
* otherwise the session's SQL warehouse folder (``spark.sql.warehouse.dir``),
  which is where managed tables go anyway.

Lineage cuts and streaming checkpoints go under ``spark.checkpoint.dir``. It is
read from the session and only filled in when the cluster leaves it unset.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "aqlake.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job relies on: UTC wall clock, microsecond Parquet timestamps
# (INT96 disables min/max skipping on time filters), adaptive execution with
# skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "aqlake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; every time rule in the library is in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


# Bytes of a packed table that one task takes.
TASK_BYTES = 16 << 20


def small_tasks(spark: SparkSession) -> None:
    """Let each task read and take over at most ``TASK_BYTES``; smaller settings stay.

    Packed readings take some fifty times their size in memory while copies are looked
    for, so tasks of the usual size would need gigabytes.
    """
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        if size(spark.conf.get(key)) > TASK_BYTES:
            spark.conf.set(key, str(TASK_BYTES))


# Bytes of a packed table for each part that a shuffle starts with.
PART_BYTES = 4 << 20


def spread_shuffles(spark: SparkSession, packed: int) -> None:
    """Let shuffles start with a part for every ``PART_BYTES`` of a packed table; larger settings stay.

    The part that a task takes over is never split while rows are grouped, so with a fixed
    number of parts a task's memory would grow with the table. Adaptive execution joins
    parts that turn out small. Streams keep the number set for them.
    """
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    usual, first = int(spark.conf.get("spark.sql.shuffle.partitions")), int(spark.conf.get(key, None) or 0)
    parts = max(-(-packed // PART_BYTES), first)
    if parts > usual or first:
        spark.conf.set(key, str(max(parts, usual)))


def _strip_scheme(path: str) -> str:
    return re.sub(r"^file:(//)?", "", path) if path.startswith("file:") else path


def output_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables and exports."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return _strip_scheme(spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder; set on the context only when the cluster has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return _strip_scheme(current).rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        configured = output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return _strip_scheme(configured).rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """A stable folder name for outputs derived from one input folder.

    Outputs of different input folders must not mix (a stream checkpoint made
    for one export would otherwise replay into another one's table).
    """
    absolute = os.path.abspath(_strip_scheme(data_dir)) if "://" not in data_dir else data_dir
    base = re.sub(r"[^A-Za-z0-9]+", "_", os.path.basename(absolute.rstrip("/"))).strip("_")
    digest = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:10]
    return f"{base or 'data'}_{digest}"


def job_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder owned by one job over one input folder."""
    return f"{output_root(spark)}/aqlake/{dataset_tag(data_dir)}/{job}"


def job_checkpoint(spark: SparkSession, data_dir: str, job: str) -> str:
    """Checkpoint folder owned by one streaming job over one input folder."""
    return f"{checkpoint_root(spark)}/aqlake/{dataset_tag(data_dir)}/{job}"
