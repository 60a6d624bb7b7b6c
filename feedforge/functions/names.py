"""Batch names: ``<nameFile>.<p>-<100-p>.<yyyyMMddHHmm>``.

``p`` is the requested valid share as a double, printed as the shortest decimal that
reads back as the same double (``80.0``, ``85.5``, ``0.09999999999999432``); the minute
is the run time in UTC.  Helpers here are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_FORMAT = "yyyyMMddHHmm"
# A number in a batch name: digits, optional fraction, optional exponent.
NUMBER = r"[0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?"
# Whole-name pattern; the lazy stem is the shortest prefix for which the rest matches.
BATCH_NAME_PATTERN = rf"^(.+?)\.({NUMBER})-({NUMBER})\.([0-9]{{12}})\z"


def utc_minute_text(ts: Column) -> Column:
    """``yyyyMMddHHmm`` of an instant, in UTC whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), MINUTE_FORMAT)


def utc_minute_parse(text: Column) -> Column:
    """Instant of a ``yyyyMMddHHmm`` UTC wall-clock text; null when impossible."""
    local = F.try_to_timestamp(text, F.lit(MINUTE_FORMAT))
    return F.from_utc_timestamp(local, F.current_timezone())


def share_text(p: Column) -> Column:
    return p.cast("double").cast("string")


def batch_name(name_file: Column, valid_pct: Column, run_ts: Column) -> Column:
    p = valid_pct.cast("double")
    return F.concat(name_file, F.lit("."), share_text(p), F.lit("-"), share_text(F.lit(100.0) - p),
                    F.lit("."), utc_minute_text(run_ts))


def parse_batch_name(batch: Column) -> Column:
    """``struct<stem, valid_pct, fault_pct, name_minute, well_formed>`` of a batch name."""
    m = batch.rlike(BATCH_NAME_PATTERN)
    minute = utc_minute_parse(F.regexp_extract(batch, BATCH_NAME_PATTERN, 4))
    ok = m & minute.isNotNull()
    return F.struct(
        F.when(ok, F.regexp_extract(batch, BATCH_NAME_PATTERN, 1)).alias("stem"),
        F.when(ok, F.regexp_extract(batch, BATCH_NAME_PATTERN, 2).cast("double")).alias("valid_pct"),
        F.when(ok, F.regexp_extract(batch, BATCH_NAME_PATTERN, 3).cast("double")).alias("fault_pct"),
        F.when(ok, minute).alias("name_minute"),
        F.coalesce(ok, F.lit(False)).alias("well_formed"),
    )


def minutes_between(later: Column, earlier: Column) -> Column:
    """Exact minutes from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)
