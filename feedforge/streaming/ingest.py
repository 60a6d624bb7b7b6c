"""Continuous ingest of landed lines into a target table.

Landed lines arrive as files.  Each micro-batch parses its own lines and writes the good rows, the bad lines and
the list of file copies that it saw, each to a folder of its own number; a micro-batch that runs again replaces
those folders.  Its cost depends on the new lines only, never on what was loaded before.

A file can land again and then replaces its earlier copy.  `read_ingested` settles that: of each (batch, file) it
keeps the rows of the copy with the latest ``landed_at``, whatever order the copies arrived in, and rows that are
listed twice count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.operators import ingest as I
from feedforge.operators.parse import parsed_lines, with_feed
from feedforge.sources.batches import select_batches

LANDED_SCHEMA = "batch string, file string, line_no bigint, line string, landed_at timestamp"
PLACE = ["batch", "file", "line_no", "landed_at"]


def append_micro_batch(landed: DataFrame, epoch_id: int, files: DataFrame, state_dir: str,
                       table_name: str = I.CONTACT_TABLE) -> None:
    """Write the rows, bad lines and file copies of one micro-batch of landed lines.

    The copies are written last: rows whose copy is not listed yet are not read.
    """
    parsed = parsed_lines(with_feed(landed, files).where(F.col("table_name") == table_name))
    good = parsed.where((F.col("line_kind") == "data") & F.col("reason").isNull()).select(
        *PLACE, *[F.get("values", i).cast(t).alias(n) for i, (n, t) in enumerate(I.TARGET_COLUMNS[table_name])],
        F.col("batch").alias("src_batch"), F.current_timestamp().alias("loaded_at"),
        F.lit(epoch_id).cast("bigint").alias("load_attempt_id"))
    parts = {"target": good,
             "quarantine": parsed.where(F.col("reason").isNotNull()).select(*PLACE, "line", "reason"),
             "copies": landed.select("batch", "file", "landed_at").distinct()}
    for name, rows in parts.items():
        rows.write.mode("overwrite").parquet(f"{state_dir}/{name}/epoch={epoch_id}")


def start_ingest(spark: SparkSession, source_dir: str, files: DataFrame, state_dir: str, checkpoint: str,
                 pattern: str = I.CONTACT_PATTERN, table_name: str = I.CONTACT_TABLE,
                 max_files_per_trigger: int = 64, available_now: bool = True):
    """Start the ingest stream over landed-line files in ``source_dir``."""
    stream = spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger) \
        .parquet(source_dir)
    selected = select_batches(stream, pattern).drop("stem")
    writer = (selected.writeStream.foreachBatch(
        lambda df, epoch: append_micro_batch(df, epoch, files, state_dir, table_name))
        .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, state_dir: str, table_name: str = I.CONTACT_TABLE) -> DataFrame:
    """The target's rows from the latest copy of every file; of a repeated row, the one loaded first."""
    columns = [n for n, _ in [*I.TARGET_COLUMNS[table_name], *I.LINEAGE_COLUMNS]]
    copies = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state_dir}/copies")
    if not copies.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(copies):
        return spark.createDataFrame([], I.target_schema(I.TARGET_COLUMNS[table_name]))
    latest = (spark.read.parquet(f"{state_dir}/copies").groupBy("batch", "file")
              .agg(F.max("landed_at").alias("landed_at")))
    rows = spark.read.parquet(f"{state_dir}/target").join(latest, ["batch", "file", "landed_at"], "left_semi")
    first = rows.groupBy("batch", "file", "line_no").agg(F.min_by(F.struct(*columns), "load_attempt_id").alias("row"))
    return first.select("row.*")


def stage_landing(landed: DataFrame, source_dir: str) -> None:
    """Lay landed lines out as files per landing day, the way a landing zone fills; a busy day takes several files."""
    (landed.withColumn("landed_day", F.to_date("landed_at")).repartitionByRange("landed_at", "batch", "file", "line_no")
     .write.mode("errorifexists").partitionBy("landed_day").parquet(source_dir))
