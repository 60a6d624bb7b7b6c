"""feedforge: seeded, distributed generation of dirty delimited test feeds, and the
Spark jobs that land, parse, profile and load them.

Generation turns JSON table descriptors into batches of delimited lines in which a
chosen share of rows carries a labelled fault (wrong types, extra columns, nulls, or
a caller-defined fault).  Every random draw is a pure function of
``(seed, stream, row_id, position, tag)``, so the same seed yields the same rows
however Spark partitions the work, and a lost task recomputes identical output.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
