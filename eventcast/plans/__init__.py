"""Runnable jobs over a folder of tables.

Every public function here takes ``(spark, tables_dir, **parameters)``, reads the
tables it needs from ``tables_dir`` and returns the result as a lazy DataFrame.
Jobs that change tables also write the next snapshot to a fresh folder under the
session's shared checkpoint folder before returning it. Where a result can be
stated in SQL, the module holds that SQL as a constant next to the function;
the tests run it in DuckDB over the same tables and compare.
"""
