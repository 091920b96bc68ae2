"""Session settings and the shared folder where jobs keep the tables they publish."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins from measured sizes,
# coalesces small shuffle partitions and splits skewed ones; dynamic partition overwrite
# lets a job replace only the partitions it rewrites; checkpoint files of intermediates are
# removed once nothing references them. No result depends on the time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "verdant") -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and publish tables below it. A folder registered with
    ``setCheckpointDir`` is used when the setting is absent. When the session
    names neither, a local one gets a folder under its warehouse, registered as the
    checkpoint folder so that later calls agree; on a cluster that is an error, since
    executors would not see each other's files.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.getCheckpointDir():
        configured = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_verdant_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


# Version of the layout of published tables; a new layout is written beside, never over, an old one.
STORE_LAYOUT = "v8"


def store_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder of one job's published tables for one input data folder.

    Keying by the input folder keeps loads of different inputs apart, so a rerun
    over the same input finds its own earlier output and can stay idempotent.
    """
    source_key = hashlib.sha1((data_dir if "://" in data_dir else os.path.abspath(data_dir)).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/verdant/{STORE_LAYOUT}/{source_key}/{job}"

