"""Landed batch files, one row per text line: names, current copies and inventories.

Landed lines are the large table.  Every operator here is either narrow (per-row
expressions) or aggregates with map-side partial aggregation before its shuffle; the
per-file "latest copy" is found by a small per-file aggregate joined back, never by a
window over a file's lines, so a hot batch or file does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.functions import names
from feedforge.sources.batches import select_batches

DEFAULT_PATTERN = r"^(?<filename>feed0[0-9]{2}\.dat).*"


def with_name_parts(landed: DataFrame) -> DataFrame:
    """Add ``stem``, ``valid_pct``, ``fault_pct``, ``name_minute``, ``well_formed``."""
    p = names.parse_batch_name(F.col("batch"))
    return landed.select("*", p["stem"].alias("stem"), p["valid_pct"].alias("valid_pct"),
                         p["fault_pct"].alias("fault_pct"), p["name_minute"].alias("name_minute"),
                         p["well_formed"].alias("well_formed"))


def batch_name_parse(landed: DataFrame) -> DataFrame:
    batches = landed.select("batch").distinct()
    return with_name_parts(batches).select("batch", "stem", "valid_pct", "fault_pct", "name_minute", "well_formed")


def file_copies(landed: DataFrame) -> DataFrame:
    """Per (batch, file): the latest landing time and the number of distinct landings."""
    return landed.groupBy("batch", "file").agg(
        F.max("landed_at").alias("current_landed_at"),
        F.count_distinct("landed_at").alias("copies"))


def current_copies(landed: DataFrame) -> DataFrame:
    """The latest landed copy of each (batch, file), rows listed twice kept once."""
    latest = file_copies(landed)
    cur = (landed.join(latest, ["batch", "file"])
           .where(F.col("landed_at") == F.col("current_landed_at"))
           .drop("current_landed_at"))
    # Rows equal in batch, file, landed_at and line_no are copies of one row, so a
    # plain distinct (a hash aggregate on all columns) removes the repeats.
    return cur.distinct()


def redelivered_file_dedup(landed: DataFrame) -> DataFrame:
    return current_copies(landed).select("batch", "file", "line_no", "line", "landed_at", "copies")


def pattern_scan(landed: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return select_batches(landed, pattern).select("batch", "stem", "file", "line_no", "line", "landed_at")


def batch_inventory(landed: DataFrame) -> DataFrame:
    per_file = file_copies(landed)
    files = per_file.groupBy("batch").agg(
        F.count("*").alias("files"),
        F.sum("copies").alias("deliveries"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("redelivered_files"))
    rows = landed.groupBy("batch").agg(F.count("*").alias("rows"), F.min("landed_at").alias("first_landed_at"),
                                       F.max("landed_at").alias("last_landed_at"))
    # Counting current rows needs the keys only: the line text is never read.
    keys = landed.select("batch", "file", "line_no", "landed_at")
    current = current_copies(keys).groupBy("batch").agg(F.count("*").alias("current_rows"))
    return (rows.join(files, "batch").join(current, "batch", "left")
            .select("batch", "files", F.col("deliveries").cast("bigint").alias("deliveries"), "rows",
                    F.coalesce("current_rows", F.lit(0)).cast("bigint").alias("current_rows"),
                    "redelivered_files", "first_landed_at", "last_landed_at"))


def latest_batch_per_stem(landed: DataFrame) -> DataFrame:
    b = batch_name_parse(landed).where("well_formed")
    return b.groupBy("stem").agg(
        F.max_by("batch", F.struct("name_minute", "batch")).alias("batch"),
        F.max("name_minute").alias("name_minute"),
        F.count("*").alias("batches"))


def batch_landing(landed: DataFrame) -> DataFrame:
    """Per batch: first landing time, with its parsed name."""
    first = landed.groupBy("batch").agg(F.min("landed_at").alias("first_landed_at"), F.count("*").alias("rows"))
    return with_name_parts(first)


def late_batches(landed: DataFrame, max_minutes: int = 1440) -> DataFrame:
    b = batch_landing(landed).where("well_formed")
    lag = F.floor(names.minutes_between(F.col("first_landed_at"), F.col("name_minute"))).cast("bigint")
    return (b.select("batch", "stem", "name_minute", "first_landed_at", lag.alias("lag_minutes"))
            .where(F.col("lag_minutes") > max_minutes))


def landing_lag_quantiles(landed: DataFrame, accuracy: int = 10000) -> DataFrame:
    per_file = landed.groupBy("batch", "file").agg(F.min("landed_at").alias("first_landed_at"))
    per_file = with_name_parts(per_file).where("well_formed")
    lag = names.minutes_between(F.col("first_landed_at"), F.col("name_minute"))
    q = F.percentile_approx(lag, [0.5, 0.95], accuracy)
    return (per_file.groupBy("stem").agg(F.count("*").alias("files"), q.alias("q"))
            .select("stem", "files", F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p95_minutes")))


def missing_batches(landed: DataFrame) -> DataFrame:
    """Gaps in each stem's batches that are longer than its rhythm allows, with the number of batches ``missing`` there.

    The rhythm is the median gap between the run minutes of neighbouring batches.  The time from a stem's last batch to the
    latest landing of all counts as a gap too.  Windows run over batch names, not over lines.
    """
    latest = landed.agg(F.max("landed_at").alias("latest"))  # one row
    by_minute = Window.partitionBy("stem").orderBy("name_minute")
    runs = (batch_name_parse(landed).where("well_formed").select("stem", "name_minute").distinct()
            .withColumn("next_seen", F.lead("name_minute").over(by_minute)))
    gap = F.unix_micros("next_seen") - F.unix_micros("name_minute")
    rhythm = runs.groupBy("stem").agg(F.count("*").alias("n"), F.expr(
        "percentile_disc(0.5) within group (order by unix_micros(next_seen) - unix_micros(name_minute))").cast("bigint").alias("period"))
    gaps = runs.join(rhythm.where("n > 2"), "stem").join(F.broadcast(latest)).withColumn(
        "gap", F.coalesce(gap, F.unix_micros("latest") - F.unix_micros("name_minute")))
    missing = F.expr("(2 * gap - period - 1) div (2 * period)")
    return (gaps.withColumn("missing", missing).where("missing > 0 and 2 * gap > period")
            .select("stem", F.col("name_minute").alias("last_seen"), "next_seen",
                    F.expr("period div 60000000").alias("period_minutes"), "missing"))


# Reference statements (DuckDB, input tables registered as views) for tests.

CURRENT_COPIES_SQL = """
WITH per_file AS (
  SELECT batch, file, max(landed_at) AS current_landed_at, count(DISTINCT landed_at) AS copies
  FROM landed_lines GROUP BY batch, file)
SELECT DISTINCT l.batch, l.file, l.line_no, l.line, l.landed_at, p.copies
FROM landed_lines l
JOIN per_file p ON l.batch = p.batch AND l.file = p.file AND l.landed_at = p.current_landed_at
"""

BATCH_INVENTORY_SQL = """
WITH per_file AS (
  SELECT batch, file, max(landed_at) AS current_landed_at, count(DISTINCT landed_at) AS copies
  FROM landed_lines GROUP BY batch, file),
current_rows AS (
  SELECT l.batch, count(DISTINCT (l.file, l.line_no)) AS current_rows
  FROM landed_lines l
  JOIN per_file p ON l.batch = p.batch AND l.file = p.file AND l.landed_at = p.current_landed_at
  GROUP BY l.batch)
SELECT b.batch, f.files, f.deliveries, b.rows, coalesce(c.current_rows, 0) AS current_rows,
       f.redelivered_files, b.first_landed_at, b.last_landed_at
FROM (SELECT batch, count(*) AS rows, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
      FROM landed_lines GROUP BY batch) b
JOIN (SELECT batch, count(*) AS files, sum(copies) AS deliveries,
             count(*) FILTER (WHERE copies > 1) AS redelivered_files
      FROM per_file GROUP BY batch) f USING (batch)
LEFT JOIN current_rows c USING (batch)
"""

# Well-formed batch names with their stem and run minute (DuckDB regular expressions).
_PARSED_NAMES_SQL = r"""
  SELECT batch,
         regexp_extract(batch, '^(.+?)\.([0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?)-([0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?)\.([0-9]{12})$', 1) AS stem,
         try_strptime(regexp_extract(batch, '\.([0-9]{12})$', 1), '%Y%m%d%H%M') AS name_minute
  FROM (SELECT DISTINCT batch FROM landed_lines)
  WHERE regexp_full_match(batch, '(.+?)\.([0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?)-([0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?)\.([0-9]{12})')
"""

LATEST_BATCH_PER_STEM_SQL = f"""
WITH p AS ({_PARSED_NAMES_SQL}),
ok AS (SELECT * FROM p WHERE name_minute IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY stem ORDER BY name_minute DESC, batch DESC) AS r,
                  count(*) OVER (PARTITION BY stem) AS batches FROM ok)
SELECT stem, batch, name_minute, batches FROM ranked WHERE r = 1
"""

LATE_BATCHES_SQL = f"""
WITH p AS ({_PARSED_NAMES_SQL}),
first AS (SELECT batch, min(landed_at) AS first_landed_at FROM landed_lines GROUP BY batch)
SELECT p.batch, p.stem, p.name_minute, f.first_landed_at,
       CAST(floor((epoch_us(f.first_landed_at) - epoch_us(p.name_minute)) / 60000000.0) AS BIGINT) AS lag_minutes
FROM p JOIN first f USING (batch)
WHERE p.name_minute IS NOT NULL
  AND floor((epoch_us(f.first_landed_at) - epoch_us(p.name_minute)) / 60000000.0) > 1440
"""

MISSING_BATCHES_SQL = f"""
WITH p AS ({_PARSED_NAMES_SQL}),
runs AS (SELECT stem, name_minute, lead(name_minute) OVER (PARTITION BY stem ORDER BY name_minute) AS next_seen
         FROM (SELECT DISTINCT stem, name_minute FROM p WHERE name_minute IS NOT NULL)),
rhythm AS (SELECT stem, quantile_disc(date_diff('minute', name_minute, next_seen), 0.5) AS period
           FROM runs GROUP BY stem HAVING count(*) > 2),
ends AS (SELECT stem, name_minute, next_seen, period,
                coalesce(next_seen, (SELECT max(landed_at) FROM landed_lines)) AS until FROM runs JOIN rhythm USING (stem)),
counted AS (SELECT *, (SELECT count(*) FROM range(1, 1 + greatest(0, date_diff('minute', name_minute, until) // period + 1)) k
                       WHERE epoch_us(name_minute) + k.range * period * 60000000 < epoch_us(until) - period * 30000000) AS missing FROM ends)
SELECT stem, name_minute AS last_seen, next_seen, period AS period_minutes, missing FROM counted WHERE missing > 0
"""
