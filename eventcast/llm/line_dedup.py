"""Removal of lines that repeat across documents, in DataFrame functions only.

Lines are exploded and hashed; documents are counted per hash; lines of hashes in too many
documents go, and what is left is put together by position. Only hashes travel to be counted:
the text itself moves once, to meet its dropped positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line):
    """The line without blanks at both ends and with A-Z in lower case."""
    line = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def drop_repeated_lines(docs: DataFrame, min_length: int = 20, min_docs: int = 3,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop lines whose key has ``min_length`` code points and is in ``min_docs`` documents.

    The document with the largest ``doc_id`` holding a key keeps all its lines of that key.
    Returns ``doc_id``, ``kept_text``, ``n_lines`` (before dropping), ``n_dropped`` and the
    columns named in ``keep``, a row for each row of ``docs``. A null or empty text is one empty line. Rows that repeat a ``doc_id``
    count as one document; rows without one count as no document, and lose a line only if
    enough others hold it.
    """
    # Packed, so that no column passed along can clash with those used here.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.struct(F.lit(0), *keep).alias("others"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    lines = (texts.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n", -1)))
             .withColumn("key", line_key("col")).where(F.char_length("key") >= min_length)
             # Two hashes with unrelated seeds: 128 bits do not collide at any corpus size.
             .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("key_a"),
                     F.xxhash64(F.lit(1), "key").alias("key_b"))
             .checkpoint())
    # Written out before the join, so that adaptive execution can split a hot key on both sides.
    repeated = (lines.groupBy("key_a", "key_b")
                .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
                .where(F.col("n") >= min_docs).drop("n").checkpoint())
    dropped = (lines.join(repeated, ["key_a", "key_b"])
               .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy("doc_id", "text_hash").agg(F.collect_set("pos").alias("dropped"))
               .withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_hash"}))
    joined = texts.join(dropped, F.col("doc_id").eqNullSafe(F.col("of_id"))
                        & (F.col("text_hash") == F.col("of_hash")), "left")
    split = joined.withColumn("lines", F.split("text", "\n", -1))
    n_dropped = F.coalesce(F.array_size("dropped"), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(0), F.array_size("lines") - 1), F.col("dropped"))
    rest = F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n")
    return split.select(
        "doc_id", F.when(n_dropped == 0, F.col("text")).otherwise(rest).alias("kept_text"),
        F.array_size("lines").cast("long").alias("n_lines"), n_dropped.cast("long").alias("n_dropped"),
        *(F.col("others")[c].alias(c) for c in keep))
