"""Exact removal of equal texts through counting quotient filters.

Each partition counts the fingerprints of its texts in quotient filters, one per range of
fingerprints; the filters of a range merge losslessly. Only texts whose fingerprint was counted
more than once are then compared, byte by byte. Copies are combined where they are read, so a
text with very many copies costs one entry per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast.llm.quotient_filter import QuotientFilter

BROADCAST_ROWS = 2_000_000  # up to so many repeated fingerprints are sent to the scan, some 50 MB in memory
FILTER = "quotient_bits int, occupied binary, run_ends binary, remainders binary, counts binary"


def repeated_fingerprints(fingerprints: DataFrame, per_range: int = 1 << 18) -> DataFrame:
    """The values of the long column ``fingerprint`` that occur more than once.

    The number of fingerprint ranges follows the number of rows, so that a merged filter holds
    about ``per_range`` fingerprints.
    """
    range_bits = max(6, (fingerprints.count() // per_range).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [QuotientFilter.build(b.column(0).to_numpy().view(np.uint64)) for b in batches]
        if not filters:
            return
        merged = QuotientFilter.merge(filters)
        values = merged.fingerprints()
        ranges = values >> np.uint64(64 - range_bits)
        rows = [{"range": int(ranges[part[0]]),
                 **QuotientFilter.build(values[part], merged.counts[part]).to_bytes()}
                for part in np.split(np.arange(len(values)), np.flatnonzero(np.diff(ranges)) + 1)
                if len(part)]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("range", pa.int32()), ("quotient_bits", pa.int32()), *(
                    (name, pa.binary()) for name in ("occupied", "run_ends", "remainders", "counts"))]))

    def merge(table: pa.Table) -> pa.Table:
        merged = QuotientFilter.merge([QuotientFilter.from_bytes(**row)
                                       for row in table.drop_columns("range").to_pylist()])
        return pa.table({"fingerprint": merged.fingerprints()[merged.counts > 1].view(np.int64)})

    return (fingerprints.select("fingerprint").mapInArrow(count, f"range int, {FILTER}")
            .groupBy("range").applyInArrow(merge, "fingerprint bigint"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group rows whose texts are equal once each run of ASCII blanks is one space.

    Returns, for each row, ``doc_id``, ``keep_id`` (smallest ``doc_id`` of its group),
    ``group_size``, ``kept`` (is this the row that stays?) and ``text_sha256`` of the normalised
    text. A null text counts as empty. Rows that share the smallest ``doc_id`` are all kept, as
    they cannot be told apart; a null ``doc_id`` stays only if its whole group has none.
    """
    texts = docs.select("doc_id", F.regexp_replace(F.coalesce("text", F.lit("")),
                                                   r"[\x20\x09-\x0D]+", " ").alias("text"))
    texts = texts.withColumn("fingerprint", F.xxhash64("text"))
    rows = texts.select("doc_id", "fingerprint", F.sha2("text", 256).alias("text_sha256")).checkpoint()
    repeated = repeated_fingerprints(rows).checkpoint()
    # Sent to the scan, they leave unique texts unshuffled and let copies be combined before the shuffle.
    few = repeated.count() <= BROADCAST_ROWS
    suspects = texts.join(F.broadcast(repeated) if few else repeated, "fingerprint", "left_semi")
    groups = (suspects.groupBy("text").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
              .where("n > 1").select(F.sha2("text", 256).alias("text_sha256"), "first_id", "n"))
    joined = rows.join(groups.checkpoint(), "text_sha256", "left")
    keep_id = F.when(F.col("n") > 1, F.col("first_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", keep_id.alias("keep_id"), F.coalesce("n", F.lit(1)).alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
