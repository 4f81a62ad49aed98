"""Roles of a book's members, resolved from tickers and column order.

- cash: the first member whose ticker, upper-cased, is ``BIL``; else the first whose
  ticker, lower-cased, contains ``cash``; else none. The constraint steps use it.
- regime cash: the first member whose ticker is exactly ``BIL``, else the first member.
- benchmark: the first member whose ticker is exactly ``IEF``, else the first member.

"First" means lowest ``asset_ord``. Tickers are trimmed of white space first. One
grouped aggregate per book: ``min_by`` over ``asset_ord`` restricted to the matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import BOOK, INSTRUMENT
from tidewater.operators.panel import members

# tickers that name a role: the cash sleeve and the benchmark
CASH_TICKER = "BIL"
BENCHMARK_TICKER = "IEF"
CASH_WORD = "cash"


def _first(cond) -> F.Column:
    return F.min_by(F.col(INSTRUMENT), F.when(cond, F.col("asset_ord")))


def asset_roles(book_assets: DataFrame, instruments: DataFrame) -> DataFrame:
    """``book_id, cash_instrument_id, regime_cash_instrument_id, benchmark_instrument_id``."""
    mem = (members(book_assets).select(BOOK, INSTRUMENT, "asset_ord")
           .join(instruments.select(INSTRUMENT, F.trim("ticker").alias("ticker")), INSTRUMENT, "left"))
    t = F.col("ticker")
    anything = F.lit(True)
    return mem.groupBy(BOOK).agg(
        F.coalesce(_first(F.upper(t) == CASH_TICKER),
                   _first(F.lower(t).contains(CASH_WORD))).alias("cash_instrument_id"),
        F.coalesce(_first(t == CASH_TICKER), _first(anything)).alias("regime_cash_instrument_id"),
        F.coalesce(_first(t == BENCHMARK_TICKER), _first(anything)).alias("benchmark_instrument_id"),
    )
