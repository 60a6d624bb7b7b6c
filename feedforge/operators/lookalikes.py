"""Made-up rows whose columns follow the value frequencies of a real table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values are put in order in this many slices, so that no task orders a whole column.
SLICES = 1024
#: Ranges are matched by tiles of this many places, and cut into tiles in blocks of this many tiles.
TILE, BLOCK = 64, 1 << 14


def value_ranges(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Give each value of a column as many places, from ``low`` up to before ``high``, as it has rows."""
    cells = F.array(*(F.struct(F.lit(i).alias("pos"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)))
    counts = (rows.select(F.inline(cells)).groupBy("pos", "value").agg(F.count("*").alias("n"))
              .withColumn("slice", F.pmod(F.xxhash64("value"), F.lit(SLICES))))
    inside = F.sum("n").over(Window.partitionBy("pos", "slice").orderBy("value"))
    across = F.sum("n").over(Window.partitionBy("pos").orderBy("slice"))
    starts = counts.groupBy("pos", "slice").agg(F.sum("n").alias("n")).select("pos", "slice", (across - F.col("n")).alias("start"))
    high = F.col("start") + F.col("upto")
    return (counts.withColumn("upto", inside).join(starts, ["pos", "slice"])
            .select("pos", "value", (high - F.col("n")).alias("low"), high.alias("high")))


def lookalikes(rows: DataFrame, columns: Sequence[str], n: int | None = None, seed: int = 42) -> DataFrame:
    """``n`` rows, as many as ``rows`` has by default, with ``row_id`` and every cell drawn from its column's values.

    Each cell draws a place by a hash of ``seed``, its row and its column, whatever the partitions; nulls and repeated
    values count as often as they occur.  An empty table gives no rows.
    """
    total = rows.count()
    size = 0 if not total else total if n is None else n
    block = F.explode(F.sequence(F.floor(F.col("low") / (TILE * BLOCK)), F.floor((F.col("high") - 1) / (TILE * BLOCK))))
    # the places of a very frequent value are cut into blocks first, which several tasks cut further
    blocks = value_ranges(rows, columns).select("*", block.alias("block")).repartition("pos", "block")
    first = F.greatest(F.floor(F.col("low") / TILE), F.col("block") * BLOCK)
    last = F.least(F.floor((F.col("high") - 1) / TILE), F.col("block") * BLOCK + BLOCK - 1)
    tiles = blocks.select("pos", "value", "low", "high", F.explode(F.sequence(first, last)).alias("tile"))
    draws = (rows.sparkSession.range(size).select(F.col("id").alias("row_id"), F.explode(F.array(*map(F.lit, range(len(columns))))).alias("pos"))
             .withColumn("place", F.pmod(F.xxhash64(F.lit(seed), "pos", "row_id"), F.lit(max(total, 1))))
             .withColumn("tile", F.floor(F.col("place") / TILE)))
    drawn = draws.join(tiles, ["pos", "tile"]).where("place >= low and place < high")
    return drawn.groupBy("row_id").agg(*(
        F.max(F.when(F.col("pos") == i, F.col("value"))).cast(rows.schema[c].dataType).alias(c) for i, c in enumerate(columns)))
