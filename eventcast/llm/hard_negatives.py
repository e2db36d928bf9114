"""Hard negatives for contrastive training, exact at any size.

Each anchor has positives, the nearest rows of its own label. A hard negative has another label
and lies close to the anchor, but not so close that it may be a positive with a wrong label. All
rows are dealt out in blocks with a cover tree each (see :mod:`eventcast.llm.cover_tree`); blocks
of anchors search every tree, and the best of all trees are kept.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcast.llm.cover_tree import CoverTree, Search

ANCHORS = 16_384             # in a block
ROWS = 4_096, 131_072        # in a block: fewer while there are cores to fill, never more


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of numbers from lists; shorter lists are filled up with zeros."""
    lists = column.combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], column.type)
    sizes = np.diff(lists.offsets.to_numpy())
    found = np.zeros((len(sizes), sizes.max(initial=0)))
    found[np.arange(found.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(False)
    return found


def same_width(*parts: np.ndarray) -> list[np.ndarray]:
    width = max(p.shape[1] for p in parts)
    return [np.pad(p, ((0, 0), (0, width - p.shape[1]))) for p in parts]


def _dealt(rows: DataFrame, blocks: int, others: int, own: str, other: str) -> DataFrame:
    """Rows in ``blocks`` of about equal size, each copied to all blocks of the other side."""
    return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>")))
            .repartition(4 * blocks * others, "anchors", "rows"))


def mine_hard_negatives(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and positive, the closest rows of another label within a band.

    ``rows`` has ``vec_id``, ``label`` and ``vector``, a list of whole numbers whose inner products
    stay below 2 ** 53; ``is_anchor`` is an SQL condition on ``vec_id``. Scores are inner products
    with the anchor, higher first, then smaller ``vec_id``. An anchor has up to ``positives`` other
    rows of its label. For each, up to ``negatives`` rows are returned whose score lies between the
    two percentages of the positive's. Columns: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null take no part, and of rows with the same ``vec_id`` only the least does.
    Shorter vectors count as filled up with zeros.
    """
    rows = (rows.where("vec_id is not null and label is not null and vector is not null")
            .where(~F.exists("vector", lambda x: x.isNull()))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*").checkpoint())
    anchors = rows.where(is_anchor)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n, m = rows.count(), anchors.count()
    blocks = max(1, -(-n // ROWS[1]), min(2 * cores, n // ROWS[0]))
    anchor_blocks = max(1, -(-m // ANCHORS))
    # New column names, as the anchors are some of the same rows.
    trees = _dealt(rows.toDF(*rows.columns), blocks, anchor_blocks, "rows", "anchors").groupBy("anchors", "rows")

    def search(asked: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        dealt = _dealt(asked, anchor_blocks, blocks, "anchors", "rows").groupBy("anchors", "rows")
        return dealt.cogroup(trees).applyInArrow(find, schema)

    def nearest(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
        own, wanted = asked["vec_id"].to_numpy(), asked["label"].to_numpy()
        vectors, queries = same_width(matrix(held["vector"]), matrix(asked["vector"]))
        limits = np.full((len(own), 1), np.inf)
        anchor, _, row, score = Search(CoverTree(vectors), ids, queries, -limits, limits, positives, lambda a, r:
                                       (labels[r] == wanted[a]) & (ids[r] != own[a])).run()
        return pa.table({"vec_id": own[anchor], "positive_id": ids[row], "score": score})

    def within(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
        own, wanted = asked["vec_id"].to_numpy(), asked["label"].to_numpy()
        vectors, queries = same_width(matrix(held["vector"]), matrix(asked["vector"]))
        scores = matrix(asked["scores"]).astype(np.int64)
        # Unused windows of anchors with fewer positives have the score 0 and are left out below.
        used = np.arange(scores.shape[1]) < np.array([len(p) for p in asked["scores"]])[:, None]
        low, high = -(-scores * percent[0] // 100), scores * percent[1] // 100
        anchor, window, row, score = Search(CoverTree(vectors), ids, queries, np.where(used, low, np.inf),
                                            np.where(used, high, -np.inf), negatives,
                                            lambda a, r: labels[r] != wanted[a]).run()
        return pa.table({"anchor_id": own[anchor], "place": window, "negative_id": ids[row], "negative_score": score})

    best = Window.partitionBy("vec_id").orderBy(F.desc("score"), "positive_id")
    close = (search(anchors, nearest, "vec_id bigint, positive_id bigint, score bigint")
             .withColumn("place", F.row_number().over(best) - 1).where(F.col("place") < positives).checkpoint())
    windows = close.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("place", "score"))).alias("found"))
    asked = anchors.join(windows.select("vec_id", F.col("found.score").alias("scores")), "vec_id")
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    found = (search(asked, within, "anchor_id bigint, place bigint, negative_id bigint, negative_score bigint")
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives))
    return (found.join(close.withColumnRenamed("vec_id", "anchor_id"), ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", F.col("score").alias("positive_score"), "negative_score"))
