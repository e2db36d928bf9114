"""Market sync operators: selection, watermark, keyed upsert and status summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcast.functions.times import parse_instant
from eventcast.schemas import (FIRST_SYNC_LOOKBACK_HOURS, KEPT_MARKET_COLUMNS,
                               LANDED_MARKET_COLUMNS, MARKET_COLUMNS, SYNC_OVERLAP_HOURS,
                               SYNC_STATE_KEY)

SYNC_STATUSES = ("settled", "finalized")


def as_column(value: dt.datetime | Column) -> Column:
    """A timestamp parameter as a column (Python datetimes are taken as UTC when naive)."""
    if isinstance(value, Column):
        return value
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def _hours_before(ts: Column, hours: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(hours * 3_600_000_000))


def sync_lower_bound(sync_state: DataFrame, now: dt.datetime | Column) -> DataFrame:
    """One row: ``bound`` = last sync time minus the overlap, else ``now`` minus the
    first-run look-back; ``first_run`` tells which rule applied."""
    last = (sync_state.where((F.col("key") == SYNC_STATE_KEY) & F.col("updated").isNotNull())
            .agg(F.max("updated").alias("_last")))
    return last.select(
        F.coalesce(_hours_before(F.col("_last"), SYNC_OVERLAP_HOURS),
                   _hours_before(as_column(now), FIRST_SYNC_LOOKBACK_HOURS)).alias("bound"),
        F.col("_last").isNull().alias("first_run"),
    )


def wanted_filter() -> Column:
    """Objects of interest whenever they settled: settled or finalized, not a combo, volume
    not 0 (null and negative volumes pass for validation)."""
    return (F.col("status").isin(*SYNC_STATUSES)
            & ~F.coalesce(F.col("is_mve"), F.lit(False))
            & ~F.col("volume").eqNullSafe(0))


def settled_filter(bound: Column) -> Column:
    """Objects the sync accepts: those of :func:`wanted_filter` that settled at or after ``bound``."""
    return wanted_filter() & (parse_instant(F.col("settlement_ts")) >= bound)


def settled_markets(objects: DataFrame, bound: dt.datetime | Column) -> DataFrame:
    """Raw market objects (times as text) that pass :func:`settled_filter`."""
    return objects.where(settled_filter(as_column(bound)))


def settled_since_watermark(objects: DataFrame, sync_state: DataFrame,
                            now: dt.datetime | Column) -> DataFrame:
    """:func:`settled_markets` with the bound computed from the stored watermark.

    The one-row bound is attached with a scalar subquery, evaluated once.
    """
    bound = sync_lower_bound(sync_state, now).select("bound").scalar()
    return objects.where(settled_filter(bound))


def newest_per_ticker(incoming: DataFrame) -> DataFrame:
    """One row per ticker: the newest ``updated_time`` (null oldest), then the later
    ``fetched_at``, ``page_no``, ``position`` and ``page_id``.

    An aggregate, not a window, so repeats of a hot ticker are combined map-side.
    """
    order = F.struct(F.col("updated_time").isNotNull(), "updated_time", "fetched_at",
                     "page_no", "position", "page_id")
    payload = F.struct(*[F.col(c) for c in LANDED_MARKET_COLUMNS[1:]])
    return (incoming.groupBy("ticker")
            .agg(F.max_by(payload, order).alias("_row"))
            .select("ticker", "_row.*"))


def upsert_markets(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The next markets table after merging ``incoming`` market rows into ``stored``.

    For incoming tickers the 15 landed fields are replaced, NULLs included, with no
    check of ``updated_time`` against the stored row; ``series_ticker``,
    ``category`` and ``candles_synced_at`` keep their stored values (NULL for new
    tickers). Stored tickers that are not incoming are unchanged. Applying the same
    rows twice gives the same table and empty input changes nothing.

    Written as an anti-join plus a left join rather than a full outer join, so
    each join may broadcast the incoming side when it is small and the stored
    table is then read without a shuffle.
    """
    return merge_markets(stored, newest_per_ticker(incoming))


def merge_markets(stored: DataFrame, chosen: DataFrame) -> DataFrame:
    """:func:`upsert_markets` with one row per incoming ticker; it is read twice, so write it first."""
    unchanged = stored.join(chosen.select("ticker"), "ticker", "left_anti")
    updated = chosen.join(stored.select("ticker", *KEPT_MARKET_COLUMNS), "ticker", "left")
    return unchanged.select(*MARKET_COLUMNS).unionByName(updated.select(*MARKET_COLUMNS))


def sync_runs(fetched: DataFrame, candidates: DataFrame, sync_state: DataFrame) -> DataFrame:
    """What each sync run accepts when all are applied in order of their first page.

    ``fetched`` has ``run_id`` and ``fetched_at`` of all pages, ``candidates`` the valid objects with
    their ``run_id`` that pass every test but the bound on ``settlement_ts``. A run's bound follows
    from the last run before it that accepted anything. Returns a row for each run that accepts
    something: ``run_id``, ``seq`` (its place in the order), ``bound`` and ``now`` (its last page).

    There is one small row per run, and only these are taken in order.
    """
    overlap, first_lookback = (F.lit(h * 3_600_000_000) for h in (SYNC_OVERLAP_HOURS, FIRST_SYNC_LOOKBACK_HOURS))
    newest = candidates.groupBy("run_id").agg(F.unix_micros(F.max("settlement_ts")).alias("newest"))
    runs = (fetched.groupBy("run_id").agg(F.unix_micros(F.min("fetched_at")).alias("first"),
                                          F.unix_micros(F.max("fetched_at")).alias("now"))
            .join(newest, "run_id", "left").agg(F.sort_array(F.collect_list(F.struct("first", "run_id", "now", "newest"))).alias("runs")))
    last = sync_state.where(F.col("key") == SYNC_STATE_KEY).agg(F.unix_micros(F.max("updated"))).first()[0]

    def follow(state: Column, run: Column) -> Column:
        bound = F.coalesce(state["last"] - overlap, run["now"] - first_lookback)
        accepts = F.coalesce(run["newest"] >= bound, F.lit(False))
        entry = F.struct(run["run_id"].alias("run_id"), bound.alias("bound"), run["now"].alias("now"), accepts.alias("accepts"))
        return F.struct(F.when(accepts, run["now"]).otherwise(state["last"]).alias("last"),
                        F.concat(state["done"], F.array(entry)).alias("done"))

    kind = "array<struct<run_id:bigint,bound:bigint,now:bigint,accepts:boolean>>"
    start = F.struct(F.lit(last).cast("long").alias("last"), F.array().cast(kind).alias("done"))
    return (runs.select(F.posexplode(F.aggregate("runs", start, follow)["done"]).alias("seq", "r")).where("r.accepts")
            .select("r.run_id", "seq", F.timestamp_micros("r.bound").alias("bound"), F.timestamp_micros("r.now").alias("now")))


def accepted_by_runs(candidates: DataFrame, runs: DataFrame) -> DataFrame:
    """The candidates that their run accepts, with its ``seq``."""
    return candidates.join(F.broadcast(runs), "run_id").where(F.col("settlement_ts") >= F.col("bound"))


def newest_of_last_run(accepted: DataFrame) -> DataFrame:
    """One row per ticker: its newest version in the last run that accepted any."""
    order = F.struct("seq", F.col("updated_time").isNotNull(), "updated_time", "fetched_at", "page_no", "position", "page_id")
    row = F.struct(*[F.col(c) for c in LANDED_MARKET_COLUMNS[1:]])
    return accepted.groupBy("ticker").agg(F.max_by(row, order).alias("_row")).select("ticker", "_row.*")


def market_status_summary(markets: DataFrame) -> DataFrame:
    """Market count per exact status text, largest first, ties by status."""
    return (markets.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_first("status")))


def next_sync_state(sync_state: DataFrame, n_incoming: int, now: dt.datetime | Column) -> DataFrame:
    """The state table after a sync of ``n_incoming`` objects at ``now``."""
    row = sync_state.sparkSession.range(1).select(
        F.lit(SYNC_STATE_KEY).alias("key"), F.lit(str(n_incoming)).alias("value"),
        as_column(now).alias("updated"))
    return sync_state.where(F.col("key") != SYNC_STATE_KEY).unionByName(row)
