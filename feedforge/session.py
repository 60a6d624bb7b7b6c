"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every feedforge session should carry.  The codegen limit keeps wide
# generation plans compiled per operator instead of one huge method that the JIT
# refuses to compile; UTC keeps batch-name minutes and landing times comparable.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "feedforge") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write intermediate tables and outputs under.

    This is ``spark.checkpoint.dir``, a path that all executors reach, or else the checkpoint
    folder set on the Spark context.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return d.rstrip("/")


def new_scratch(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of the work folder for one run of a job."""
    import uuid

    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
