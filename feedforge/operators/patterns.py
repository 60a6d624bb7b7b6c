"""The formats that a feed's fields really use, as a few patterns of letters and digits."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.operators.parse import classified, tokenized, with_feed
from feedforge.sources.landed import current_copies

#: Groups that the loose patterns of a field are dealt into by their hash, a power of two.  What is in a rare group is rare.
GROUPS = 256


def with_levels(counts: DataFrame, min_share: float) -> DataFrame:
    """Add ``level`` and ``pattern`` to the counts ``n`` of exact patterns, and the field's ``total`` unless the level is 2.

    A loose pattern (level 1) may still turn out to be rare.  Free text has nearly as many of them as tokens, so they are first
    counted in groups: those in a group that is rare as a whole get ``*`` (level 2) at once, and never have to be shuffled.
    """
    counts = counts.withColumn("loose", F.regexp_replace("exact", r"(?s)(.)\1+", "$1"))
    counts = counts.withColumn("hash", F.xxhash64("loose").bitwiseAND(GROUPS - 1))
    groups = counts.groupBy("stem", "pos", "hash").agg(F.sum("n").alias("in_group"))
    groups = groups.withColumn("total", F.sum("in_group").over(Window.partitionBy("stem", "pos")))
    least = min_share * F.col("total")
    common = groups.where(F.col("in_group") >= least).select("stem", "pos", "hash", "total")
    # At most 1 / min_share rows per field; a shuffle by field would bring all patterns of one to a single task.
    counts = counts.join(F.broadcast(common), ["stem", "pos", "hash"], "left")
    counts = counts.withColumn("level", F.when(F.col("n") >= least, 0).when(F.col("total").isNotNull(), 1).otherwise(2))
    pattern = F.when(F.col("level") == 0, F.col("exact")).when(F.col("level") == 1, F.col("loose")).otherwise("*")
    return counts.withColumn("pattern", pattern)


def field_patterns(landed: DataFrame, files: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Patterns of the tokens of each stem's fields, with the number of ``tokens`` that have them.

    An exact pattern (``level`` 0) has 9 for each digit and A and a for letters.  Tokens with a rare one fall back to a loose
    pattern (1), in which repeats of a character are one; where that is rare too, to ``*`` (2).  A pattern is rare below
    ``min_share`` of the field's tokens.  Tokens are counted per exact pattern first, and later steps work on these counts.
    """
    lines = classified(tokenized(with_feed(current_copies(landed), files))).where("line_kind = 'data' and size(tokens) = n_fields")
    tokens = lines.select("stem", "fields", F.posexplode("tokens").alias("pos", "token")).where("token is not null")
    exact = F.translate("token", digits + ascii_uppercase + ascii_lowercase, "9" * 10 + "A" * 26 + "a" * 26)
    field = F.get("fields", F.col("pos"))["name"]
    counts = tokens.groupBy("stem", "pos", field.alias("field"), exact.alias("exact")).agg(F.count("*").alias("n"))
    loose = with_levels(counts, min_share).groupBy("stem", "pos", "field", "total", "pattern", "level").agg(F.sum("n").alias("n"))
    rare = (F.col("level") == 1) & (F.col("n") < min_share * F.col("total"))
    return loose.groupBy("stem", "pos", "field", F.when(rare, 2).otherwise(F.col("level")).alias("level"),
                         F.when(rare, "*").otherwise(F.col("pattern")).alias("pattern")).agg(F.sum("n").alias("tokens"))
