"""A small set of landed lines per feed that shows every token shape and fault the feed has."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.operators.parse import classified, tokenized, with_feed
from feedforge.operators.profile import shape_class, shape_letters
from feedforge.session import new_scratch
from feedforge.sources.landed import current_copies


def line_features(landed: DataFrame, files: DataFrame) -> DataFrame:
    """One data line for each set of ``features`` that lines of a stem have: the reason not to load it, its class of
    shape, and the letter of the token at each position."""
    lines = classified(tokenized(with_feed(current_copies(landed), files))).where("line_kind = 'data'").withColumn("letters", shape_letters())
    tokens = F.transform("letters", lambda letter, i: F.concat(i.cast("string"), letter))
    shape = F.when(~F.col("unclosed"), F.concat(F.array(F.concat(F.lit("shape "), shape_class(F.col("letters")))), tokens))
    features = F.concat(F.array(F.concat(F.lit("reason "), F.coalesce("reason", F.lit("none")))),
                        F.coalesce(shape, F.array().cast("array<string>")))
    return (lines.groupBy("stem", features.alias("features"))
            .agg(F.min(F.struct("batch", "file", "line_no", "line")).alias("shown")).select("stem", "features", "shown"))


def without_spare(rows: pd.DataFrame) -> pd.DataFrame:
    """The lines that are left after dropping, one by one, those whose features all others have too."""
    left = dict(enumerate(rows["features"]))
    for i in sorted(left, key=lambda i: len(left[i])):
        others = {f for j, features in left.items() if j != i for f in features}
        if others.issuperset(left[i]):
            del left[i]
    return rows.iloc[sorted(left)].drop(columns="features")


def covering_lines(landed: DataFrame, files: DataFrame) -> DataFrame:
    """Lines that together have every feature of their stem's lines, and of which none can be left out.

    In each round every stem takes the line with most features that are still missing, which keeps the number of lines
    within 1 + ln(m) times the least possible, m being the most features of a line.  Lines with equal features count once,
    and what is missing is one short list per stem.
    """
    spark, folder = landed.sparkSession, new_scratch(landed.sparkSession, "cover")
    line_features(landed, files).write.parquet(f"{folder}/lines")
    lines, rounds = spark.read.parquet(f"{folder}/lines"), 0
    chosen = lines.limit(0)
    while True:
        shown = chosen.groupBy("stem").agg(F.array_distinct(F.flatten(F.collect_list("features"))).alias("shown_features"))
        new = F.size(F.array_except("features", F.coalesce("shown_features", F.array().cast("array<string>"))))
        best = (lines.join(shown, "stem", "left").withColumn("new", new).where("new > 0").groupBy("stem")
                .agg(F.max(F.struct("new", "features", "shown")).alias("best")).select("stem", "best.features", "best.shown"))
        best.write.parquet(f"{folder}/chosen/round={rounds}")
        if spark.read.schema(lines.schema).parquet(f"{folder}/chosen/round={rounds}").isEmpty():
            break
        chosen, rounds = spark.read.schema(lines.schema).parquet(f"{folder}/chosen").select(*lines.columns), rounds + 1
    return chosen.select("stem", "shown.*", "features").groupBy("stem").applyInPandas(
        without_spare, "stem string, batch string, file string, line_no bigint, line string")
