"""Structured Streaming jobs: continuous ingest of landed lines and continuous replay
of generation requests.  Both are exactly-once in effect: every micro-batch rewrites
whole partitions (dynamic partition overwrite) so a replayed micro-batch after a
restart writes the same data again, and the checkpoint keeps the source position."""
