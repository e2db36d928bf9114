"""Searches, key lookups and keyset paging over stored and landed tables.

These serve the filters of the exchange's listing endpoints over landed data.
Every filter is optional: an omitted filter does nothing, bounds are inclusive,
a NULL value fails any filter on its column and text matches exactly. Key sets
may be Python lists (small) or DataFrames (any size, joined as semi-joins).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcast.operators.markets import as_column
from eventcast.schemas import MARKET_COLUMNS

KeySet = Iterable[str] | DataFrame | None


def _and(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def _bounds(spec: dict[str, tuple[str, str]], values: dict) -> list[Column]:
    conds = []
    for name, (col, op) in spec.items():
        v = values.get(name)
        if v is None:
            continue
        c = F.col(col)
        conds.append(c >= as_column(v) if op == ">=" else c <= as_column(v))
    return conds


def _keep_keys(df: DataFrame, col: str, keys: KeySet) -> DataFrame:
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        # Distinct first: repeated keys collapse map-side before the shuffle, and a
        # small key set can then be broadcast by adaptive execution.
        k = keys.select(F.col(keys.columns[0]).alias(col)).distinct()
        return df.join(k, col, "left_semi")
    return df.where(F.col(col).isin(list(dict.fromkeys(keys))))


def one_row_per_event(events: DataFrame) -> DataFrame:
    """Event listing with repeated copies of an event row collapsed."""
    return events.dropDuplicates(["event_ticker"])


def events_of_series(events: DataFrame, series_ticker: str) -> DataFrame:
    return events.where(F.col("series_ticker") == series_ticker).select("event_ticker")


_MARKET_BOUNDS = {
    "min_created": ("created_time", ">="), "max_created": ("created_time", "<="),
    "min_updated": ("updated_time", ">="),
    "min_close": ("close_time", ">="), "max_close": ("close_time", "<="),
    "min_settled": ("settlement_ts", ">="), "max_settled": ("settlement_ts", "<="),
}


def filter_markets(markets: DataFrame, events: DataFrame | None = None, *,
                   event_ticker: str | None = None, series_ticker: str | None = None,
                   tickers: KeySet = None, status: str | None = None,
                   mve: str | None = None, **bounds: dt.datetime | None) -> DataFrame:
    """Markets matching every given filter (see the module docstring).

    ``series_ticker`` keeps markets whose event belongs to that series in
    ``events``; ``mve`` is ``'exclude'`` or ``'only'`` on an ``is_mve`` column.
    """
    unknown = set(bounds) - set(_MARKET_BOUNDS)
    if unknown:
        raise TypeError(f"unknown filters: {sorted(unknown)}")
    conds = _bounds(_MARKET_BOUNDS, bounds)
    if event_ticker is not None:
        conds.append(F.col("event_ticker") == event_ticker)
    if status is not None:
        conds.append(F.col("status") == status)
    if mve == "exclude":
        conds.append(~F.coalesce(F.col("is_mve"), F.lit(False)))
    elif mve == "only":
        conds.append(F.coalesce(F.col("is_mve"), F.lit(False)))
    elif mve is not None:
        raise ValueError("mve must be 'exclude', 'only' or None")
    out = _keep_keys(markets.where(_and(conds)), "ticker", tickers)
    if series_ticker is not None:
        if events is None:
            raise ValueError("the series filter needs the event listing")
        out = out.join(events_of_series(events, series_ticker), "event_ticker", "left_semi")
    return out


def search_markets(markets: DataFrame, events: DataFrame, **filters) -> DataFrame:
    """Stored markets matching the filters, all columns unchanged."""
    return filter_markets(markets, events, **filters).select(*MARKET_COLUMNS)


def search_events(events: DataFrame, markets: DataFrame, *, status: str | None = None,
                  series_ticker: str | None = None,
                  min_close: dt.datetime | None = None) -> DataFrame:
    """One row per matching event. ``min_close`` keeps an event when at least one of
    its stored markets closes at or after it."""
    conds = []
    if status is not None:
        conds.append(F.col("status") == status)
    if series_ticker is not None:
        conds.append(F.col("series_ticker") == series_ticker)
    out = one_row_per_event(events.where(_and(conds)))
    if min_close is not None:
        closing = markets.where(F.col("close_time") >= as_column(min_close)).select("event_ticker")
        out = out.join(closing, "event_ticker", "left_semi")
    return out.select(*events.columns)


NESTED_MARKET_FIELDS = ["ticker", "status", "close_time", "result", "volume", "open_interest"]


def events_with_markets(events: DataFrame, markets: DataFrame, **filters) -> DataFrame:
    """Matching events with their stored markets nested, sorted by ticker; an event
    without markets has an empty array."""
    found = search_events(events, markets, **filters)
    nested = (markets.join(found.select("event_ticker"), "event_ticker", "left_semi").groupBy("event_ticker")
              .agg(F.sort_array(F.collect_list(F.struct(*NESTED_MARKET_FIELDS))).alias("markets")))
    empty = F.array().cast(nested.schema["markets"].dataType)
    return found.join(nested, "event_ticker", "left").withColumn("markets", F.coalesce(F.col("markets"), empty))


def _tag_match(tags: Iterable[str] | None) -> list[Column]:
    if tags is None:
        return []
    wanted = F.array(*[F.lit(t) for t in dict.fromkeys(tags)]).cast("array<string>")
    return [F.coalesce(F.arrays_overlap(F.col("tags"), wanted), F.lit(False))]


def search_series(series: DataFrame, *, category: str | None = None,
                  tags: Iterable[str] | None = None) -> DataFrame:
    """Series in ``category`` whose tags share at least one element with ``tags``."""
    conds = _tag_match(tags)
    if category is not None:
        conds.append(F.col("category") == category)
    return series.where(_and(conds))


def series_with_volume(series: DataFrame, events: DataFrame, markets: DataFrame,
                       **filters) -> DataFrame:
    """Matching series with the summed volume and count of their events' stored markets."""
    links = one_row_per_event(events).select("event_ticker", "series_ticker")
    per_series = (markets.select("event_ticker", "volume").join(links, "event_ticker")
                  .groupBy("series_ticker")
                  .agg(F.sum("volume").alias("total_volume"), F.count(F.lit(1)).alias("n_markets")))
    return (search_series(series, **filters).join(per_series, "series_ticker", "left")
            .select("series_ticker", "title", "category",
                    F.coalesce("total_volume", F.lit(0)).cast("long").alias("total_volume"),
                    F.coalesce("n_markets", F.lit(0)).cast("long").alias("n_markets")))


def lookup(table: DataFrame, key: str, keys: KeySet) -> DataFrame:
    """Rows of ``table`` whose ``key`` equals one of ``keys`` exactly, once each."""
    return _keep_keys(table, key, keys)


def page_after(df: DataFrame, key: str, cursor, limit: int) -> DataFrame:
    """Keyset paging: the ``limit`` rows with the smallest ``key`` above ``cursor``
    (all rows when the cursor is NULL), in key order. The next cursor is the
    greatest key returned."""
    if limit <= 0:
        raise ValueError("limit must be positive")
    out = df if cursor is None else df.where(F.col(key) > F.lit(cursor))
    return out.orderBy(F.asc(key)).limit(limit)


def fill_series_and_category(markets: DataFrame, events: DataFrame, series: DataFrame) -> DataFrame:
    """Markets with ``series_ticker`` from their event and ``category`` from that
    event's series; the stored value is kept where a link is missing."""
    links = one_row_per_event(events).select("event_ticker", F.col("series_ticker").alias("_s"))
    cats = series.select(F.col("series_ticker").alias("_s"), F.col("category").alias("_c"))
    joined = markets.join(links, "event_ticker", "left").join(cats, "_s", "left")
    return joined.select(*[
        F.coalesce(F.col("_s"), F.col("series_ticker")).alias(c) if c == "series_ticker"
        else F.coalesce(F.col("_c"), F.col("category")).alias(c) if c == "category"
        else F.col(c) for c in MARKET_COLUMNS])


def market_categories(markets: DataFrame, events: DataFrame, series: DataFrame) -> DataFrame:
    """``(ticker, category)`` with the category of the market's event series; NULL
    when a link is missing. The stored ``category`` column is not used."""
    links = one_row_per_event(events).select("event_ticker", "series_ticker")
    cats = series.select("series_ticker", "category")
    return (markets.select("ticker", "event_ticker").join(links, "event_ticker", "left")
            .join(cats, "series_ticker", "left").select("ticker", "category"))
