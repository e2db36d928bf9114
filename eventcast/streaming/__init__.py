"""Structured Streaming jobs over landed files.

Every job reads a landing folder with a file stream source, keeps its progress
in a checkpoint under the shared folder and writes idempotently, so stopping,
restarting or replaying a micro-batch never loses or repeats a row:

* append-only tables use the built-in Parquet file sink (exactly once);
* keyed tables updated in place keep their state in Spark's state store and
  write each micro-batch's changed rows to ``updates/batch=<id>``, replacing
  that folder on replay; a read takes the newest row per key;
* the sync jobs write one snapshot per applied run or batch, named by it.
"""
