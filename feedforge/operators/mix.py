"""Row slots, the quality mix and fault assignment.

Slots are produced on the executors: each batch row explodes into chunks of at most
``CHUNK`` slots, the chunks are spread over partitions, and each chunk explodes into
its row ids.  No per-batch array larger than a chunk is ever built, so a batch of
billions of rows is split across as many tasks as needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions import draws as D

CHUNK = 1 << 16
ROWS_PER_PARTITION = 100_000


def expand_slots(plan: DataFrame, n_col: str = "n", key_cols=("batch",)) -> DataFrame:
    """One row per slot ``row_id`` in ``[0, n)`` for every plan row (other columns kept).

    A negative count is an error; zero gives no rows.
    """
    n = F.col(n_col).cast("bigint")
    checked = plan.withColumn(n_col, F.when(n < 0, F.raise_error(F.concat(
        F.lit("row count must not be negative, got "), n.cast("string")))).otherwise(n))
    stats = checked.agg(F.sum(n_col).alias("rows"),
                        F.sum(F.ceil(F.col(n_col) / CHUNK)).alias("chunks")).first()
    total, n_chunks = stats["rows"] or 0, stats["chunks"] or 0
    # At least one task per core, at most one per chunk, about ROWS_PER_PARTITION rows each.
    parallelism = plan.sparkSession.sparkContext.defaultParallelism
    parts = max(math.ceil(total / ROWS_PER_PARTITION), parallelism)
    parts = max(1, min(parts, n_chunks))
    chunks = (checked.where(F.col(n_col) > 0)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                          F.ceil(F.col(n_col) / CHUNK).cast("bigint") - 1))))
    # An explicit partition count keeps adaptive execution from merging the tiny chunk
    # rows back into one task.
    chunks = chunks.repartition(parts, *key_cols, "_chunk")
    start = F.col("_chunk") * CHUNK
    end = F.least(start + CHUNK, F.col(n_col)) - 1
    return chunks.withColumn("row_id", F.explode(F.sequence(start, end))).drop("_chunk")


def whole_blocks_count(n: Column) -> Column:
    return F.when(n >= 2, F.ceil((n.cast("bigint") - 1) / 10) * 10).otherwise(F.lit(0)).cast("bigint")


def is_faulty(row_id: Column, k: Column, block=10) -> Column:
    """The last ``k`` slots of every block of ``block`` are faulty."""
    b = block if isinstance(block, Column) else F.lit(block)
    return F.pmod(row_id, b) >= (b - k)


def assign_kind(row_id: Column, k: Column, kinds: Column, seed, stream, block=10) -> Column:
    """``valid`` on valid slots, else one allowed kind drawn uniformly per slot."""
    h = D.cell_hash(seed, stream, row_id, -1, "k")
    return F.when(is_faulty(row_id, k, block), D.kind_draw(kinds, h)).otherwise(F.lit("valid"))


def dense_index(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Number the rows of ``df`` 0..N-1 without moving them to one task.

    Rows keep their partitions: a small per-partition count gives each partition its
    offset, and each row adds its position inside the partition.  Like any numbering
    of an unordered table it relies on the input being read back in the same
    partitions on recomputation, which holds for file scans.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    from pyspark.sql import Window

    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    # one row per input partition: bounded by the partition count, safe to broadcast
    out = tagged.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return out.withColumn(name, F.col("_off") + local).drop("_pid", "_mid", "_off")
