"""Finding the descriptor that the lines of an orphan batch fit best."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.operators.parse import feed_catalog, tokenized
from feedforge.operators.profile import shape_class, shape_letters
from feedforge.sources.landed import current_copies


def likely_descriptors(landed: DataFrame, files: DataFrame, orphans: DataFrame) -> DataFrame:
    """For each of the ``orphans`` (column ``batch``) the ``paths`` of the descriptors that most of its lines fit.

    Most lines of valid shape win, then most lines that a known fault explains, then output stems that begin the batch name.
    Lines are split once per delimiter in use and counted by shape.  Only these counts meet the descriptors.
    """
    feeds = feed_catalog(files).select("stem", "path", "delimiter", "fields", "n_fields")
    delimiters = [row["delimiter"] for row in feeds.select("delimiter").distinct().collect()]  # a few, one per kind of feed
    lines = tokenized(current_copies(landed.join(orphans.select("batch"), "batch", "left_semi")).withColumn(
        "delimiter", F.explode(F.array(*map(F.lit, delimiters)).cast("array<string>")))).where("stripped != ''")
    shapes = (lines.groupBy("batch", "delimiter", F.when(~F.col("unclosed"), shape_letters()).alias("letters"))
              .agg(F.count("*").alias("n")))
    taken = (shapes.groupBy("batch", "delimiter").agg(F.sum("n").alias("lines")).groupBy("batch").agg(F.max("lines").alias("lines")))
    kind = F.coalesce(shape_class(F.col("letters")), F.lit("other"))
    fits = (shapes.join(feeds, "delimiter").withColumn("kind", kind).groupBy("batch", "stem", "path").agg(
        F.sum(F.when(F.col("kind") == "valid_shape", F.col("n")).otherwise(0)).alias("valid"),
        F.sum(F.when(F.col("kind") != "other", F.col("n")).otherwise(0)).alias("known")).where("known > 0")
            .withColumn("named", F.startswith(F.lower("batch"), F.lower("stem"))))
    score = F.struct("valid", "known", "named")
    best = fits.groupBy("batch").agg(F.max(score).alias("best"))
    chosen = (fits.join(best, "batch").where(score == F.col("best")).groupBy("batch")
              .agg(F.max("valid").alias("valid_lines"), F.array_sort(F.collect_list("path")).alias("paths")))
    return (orphans.select("batch").distinct().join(taken, "batch", "left").join(chosen, "batch", "left")
            .select("batch", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
                    F.coalesce("paths", F.array().cast("array<string>")).alias("paths")))
