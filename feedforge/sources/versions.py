"""Changes in the field lists of descriptors over time."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.sources.descriptors import parse_descriptors


def type_in(fields: Column, name: Column) -> Column:
    """Declared type of the first field called ``name``; null if there is none."""
    return F.get(F.filter(fields, lambda f: f["name"] == name), F.lit(0))["hive_type"]


def with_previous(versions: DataFrame) -> DataFrame:
    """Add ``version``, counted from 1 per ``name_file``, and the ``previous`` version's fields.

    A series can hold a large part of all versions.  Each month of it is put in order by itself; then the months,
    one row each, hand on their number of versions and their last fields.
    """
    order = F.struct("modified_at", "path", "present", "version_id")
    month = versions.withColumn("month", F.date_trunc("month", "modified_at")).withColumn("order", order)
    inside = Window.partitionBy("name_file", "month").orderBy("order")
    across = Window.partitionBy("name_file").orderBy("month")
    months = month.groupBy("name_file", "month").agg(F.count("*").alias("n"), F.max_by("fields", "order").alias("last"))
    months = months.select("name_file", "month", F.lag("last").over(across).alias("carried"),
                           (F.sum("n").over(across) - F.col("n")).alias("earlier"))
    numbered = month.withColumn("at", F.row_number().over(inside)).withColumn("before", F.lag("fields").over(inside))
    return (numbered.join(months, ["name_file", "month"])
            .withColumn("version", (F.col("earlier") + F.col("at")).cast("int"))
            .withColumn("previous", F.coalesce("before", "carried")))


def descriptor_changes(files: DataFrame, history: DataFrame) -> DataFrame:
    """Fields added, removed or given another type from each version of an output stem's descriptor to the next.

    Descriptors that fail a check other than that of their types are passed over.
    """
    every = (history.select("path", "modified_at", "body", "version_id", F.lit(False).alias("present"))
             .unionByName(files.select("path", "modified_at", "body", F.lit(None).cast("bigint").alias("version_id"),
                                       F.lit(True).alias("present"))))
    parsed = parse_descriptors(every, keep=("modified_at", "version_id", "present")).where(F.col("fields").isNotNull())
    later = with_previous(parsed).where("version > 1")
    names = F.array_union(F.transform("previous", lambda f: f["name"]), F.transform("fields", lambda f: f["name"]))
    pairs = F.transform(names, lambda n: F.struct(n.alias("field"), type_in(F.col("previous"), n).alias("old_type"),
                                                  type_in(F.col("fields"), n).alias("new_type")))
    change = F.when(F.col("old_type").isNull(), "added").when(F.col("new_type").isNull(), "removed").otherwise("type_changed")
    return (later.select("name_file", "version", "path", "modified_at", F.inline(pairs))
            .where(~F.col("old_type").eqNullSafe(F.col("new_type")))
            .select("name_file", "version", "path", "modified_at", "field", change.alias("change"), "old_type", "new_type"))


def best_pairs(weights: dict[tuple[str, str], float]) -> list[tuple[str, str]]:
    """The pairs with the greatest total weight of which no two share a side.

    Adds one pair at a time, along the path of exchanges that gains most, until nothing more is gained.
    """
    taken: dict[str, str] = {}  # right side: left side
    while True:
        gain = {left: (0.0, []) for left, _ in weights if left not in taken.values()}
        best, changed = (1e-9, []), True
        while changed:
            changed = False
            for (left, right), weight in weights.items():
                if left not in gain or taken.get(right) == left:
                    continue
                total, path = gain[left][0] + weight, [*gain[left][1], (left, right)]
                if right not in taken:
                    best = max(best, (total, path), key=lambda option: option[0])
                    continue
                other = taken[right]
                total -= weights[other, right]
                if other not in gain or total > gain[other][0] + 1e-9:
                    gain[other], changed = (total, path), True
        if not best[1]:
            return [(left, right) for right, left in taken.items()]
        taken.update({right: left for left, right in best[1]})


def renamed_fields(changes: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Removed and added fields of one version that are one field renamed.

    Both have the same type and names that are alike: ``similarity`` is one less the share of characters to change, case
    ignored.  A field has one partner at most; of all ways to pair them, the one with the greatest total similarity is taken.
    """
    side = lambda change, kind, name: changes.where(F.col("change") == change).select(
        "name_file", "version", F.col(kind).alias("field_type"), F.col("field").alias(name))
    pairs = side("removed", "old_type", "old_field").join(side("added", "new_type", "new_field"), ["name_file", "version", "field_type"])
    longer = F.greatest(F.char_length("old_field"), F.char_length("new_field"))
    alike = pairs.withColumn("similarity", F.when(longer == 0, 1.0).otherwise(
        1 - F.levenshtein(F.lower("old_field"), F.lower("new_field")) / longer)).where(F.col("similarity") >= min_similarity)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        chosen = best_pairs({(r.old_field, r.new_field): r.similarity for r in rows.itertuples()})
        return rows[[pair in chosen for pair in zip(rows.old_field, rows.new_field)]]

    columns = ["name_file", "version", "old_field", "new_field", "field_type", "similarity"]
    return alike.select(*columns).groupBy("name_file", "version", "field_type").applyInPandas(
        choose, "name_file string, version int, old_field string, new_field string, field_type string, similarity double")
