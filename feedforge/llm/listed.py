"""Matching long texts with a list of ids while moving only the texts that may be on it.

A join on the id would send every text across the network.  A bit per hash value of the listed ids tells most other
texts apart where they lie; only the rest are joined.  The bits have a fixed size, so they can be broadcast.  Lists of
far more ids than bits fill them up: all texts are joined then, and the result is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.saved import saved

#: Number of bits as a power of two; 64 of them are one row, so that at most 2**20 rows are broadcast.
BITS = 26


def may_be_listed(docs: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose ``column`` may be in ``ids``, and those whose ``column`` is not.

    ``ids`` has one column of the same name and type.
    """
    def place(df: DataFrame):
        return F.pmod(F.xxhash64(df[column]), F.lit(1 << BITS))

    def bit(at):
        return F.pmod(at, F.lit(64)).cast("int")

    at = place(ids)
    words = (ids.select(F.shiftright(at, 6).alias("word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit(at)).alias("one"))
             .groupBy("word").agg(F.bit_or("one").alias("bits")))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), place(docs).alias("at"))
    known = rows.withColumn("word", F.shiftright("at", 6)).join(F.broadcast(words), "word", "left")
    hit = F.coalesce(F.getbit("bits", bit(F.col("at"))) == 1, F.lit(False))
    return known.where(hit).select("doc.*"), known.where(~hit).select("doc.*")


def listed(docs: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``column`` is in ``ids``."""
    return may_be_listed(docs, column, ids)[0].join(ids, column, "left_semi").select(*docs.columns)


def unlisted(docs: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``column`` is null or not in ``ids``, which is saved first."""
    ids = saved(ids, "ids")
    maybe, rest = may_be_listed(docs, column, ids)
    return rest.union(maybe.join(ids, column, "left_anti").select(*docs.columns))
