"""tidewater: a Spark-native daily signal, allocation and backtest engine.

Every table is a long DataFrame keyed by ``(book_id, instrument_id, trade_date)``
or by ``(book_id, trade_date)``. Operators are plain ``DataFrame -> DataFrame``
functions built from Spark windows, joins and aggregates, so one code path
serves a single small basket or thousands of books at once.

Packages:

- ``tidewater.sources``   readers, cleaners, upserts and sinks of raw tables
- ``tidewater.functions`` column expressions and window specs shared by operators
- ``tidewater.operators`` panel, window, signal, gate, allocation and performance operators
- ``tidewater.plans``     end-to-end jobs: backtest, report, recommendation, walk-forward
- ``tidewater.streaming`` Structured Streaming ingest of marks and live momentum
"""

from tidewater.config import BacktestConfig

__all__ = ["BacktestConfig"]
