"""eventcast: Spark jobs for binary event-contract markets.

Loads landed market, trade and price-bar data into typed tables, keeps them
current with idempotent keyed merges (batch or Structured Streaming), and
measures how well market prices forecast outcomes with as-of joins and Brier
scores at horizons from 15 minutes to two weeks before close.
"""

__all__ = ["schemas"]
