"""Spark jobs against plain SQL statements of the same results, run in DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import compare, duck
from tidewater.plans import expected_sql as X
from tidewater.plans import jobs

KEY = ["book_id", "instrument_id", "trade_date"]

CASES = {
    "marks_ingest": (X.CLEAN_MARKS_SQL, KEY),
    "marks_quality_report": (X.MARKS_QUALITY_REPORT_SQL, ["vendor", "trade_date"]),
    "curve_ingest": (X.CURVE_INGEST_SQL, ["obs_date", "series"]),
    "price_scan": (X.PRICE_SCAN_SQL, KEY),
    "instrument_prices": (X.INSTRUMENT_PRICES_SQL, ["instrument_id", "trade_date"]),
    "panel_densify": (X.PANEL_DENSIFY_SQL, KEY),
    "panel_unpivot": (X.PANEL_UNPIVOT_SQL, KEY),
    "event_blackout_flags": (X.EVENT_BLACKOUT_FLAGS_SQL, ["book_id", "trade_date"]),
    "log_returns": (X.LOG_RETURNS_SQL, KEY),
    "simple_returns": (X.SIMPLE_RETURNS_SQL, KEY),
    "forward_returns": (X.FORWARD_RETURNS_SQL, KEY),
    "rolling_zscore": (X.ROLLING_ZSCORE_SQL, KEY),
    "rolling_sharpe": (X.ROLLING_SHARPE_SQL, KEY),
    "rolling_volatility": (X.ROLLING_VOLATILITY_SQL, KEY),
    "momentum": (X.MOMENTUM_SQL, KEY),
    "asset_roles": (X.ASSET_ROLES_SQL, ["book_id"]),
    "drop_empty_dates": (X.DROP_EMPTY_DATES_SQL, KEY),
    "forward_fill": (X.FORWARD_FILL_SQL, KEY),
    "gap_limited_fill": (X.GAP_LIMITED_FILL_SQL, KEY),
    "panel_gaps": (X.PANEL_GAPS_SQL, ["book_id", "instrument_id"]),
    "curve_panel": (X.CURVE_PANEL_SQL, ["cal_date", "series"]),
    "carry_proxy": (X.CARRY_PROXY_SQL, KEY),
    "blended_score": (X.BLENDED_SCORE_SQL, KEY),
    "momentum_labels": (X.MOMENTUM_LABELS_SQL, KEY),
    "training_set": (X.TRAINING_SET_SQL, KEY),
    "majority_label": (X.MAJORITY_LABEL_SQL, ["book_id", "trade_date"]),
    "breadth": (X.BREADTH_SQL, ["book_id", "trade_date"]),
    "regime_flag": (X.REGIME_FLAG_SQL, ["book_id", "trade_date"]),
    "latest_snapshot": (X.LATEST_SNAPSHOT_SQL, KEY),
    "risk_parity_weights": (X.RISK_PARITY_WEIGHTS_SQL, KEY),
    "gate_overlay": (X.GATE_OVERLAY_SQL, KEY),
    "asset_caps": (X.ASSET_CAPS_SQL, KEY),
    "cash_floor": (X.CASH_FLOOR_SQL, KEY),
    "gross_leverage_cap": (X.GROSS_LEVERAGE_CAP_SQL, KEY),
    "cash_sweep": (X.CASH_SWEEP_SQL, KEY),
    "constrained_weights": (X.CONSTRAINED_WEIGHTS_SQL, KEY),
    "held_weights": (X.HELD_WEIGHTS_SQL, KEY),
    "strategy_returns": (X.STRATEGY_RETURNS_SQL, ["book_id", "trade_date"]),
    "returns_vs_benchmark": (X.RETURNS_VS_BENCHMARK_SQL, ["book_id", "trade_date"]),
    "equity_curve": (X.EQUITY_CURVE_SQL, ["book_id", "trade_date"]),
    "drawdown": (X.DRAWDOWN_SQL, ["book_id", "trade_date"]),
    "strategy_volatility": (X.STRATEGY_VOLATILITY_SQL, ["book_id", "trade_date"]),
    "buy_and_hold_equity": (X.BUY_AND_HOLD_EQUITY_SQL, KEY),
    "panel_align": (X.PANEL_ALIGN_SQL, KEY),
    "returns_file_scan": (X.RETURNS_FILE_SCAN_SQL, ["book_id", "line_no"]),
    "rebased_equity": (X.REBASED_EQUITY_SQL, ["book_id", "trade_date", "line"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    sql, key = CASES[name]
    problems = compare(getattr(jobs, name)(spark, root), duck(root), sql, key)
    assert not problems, problems


@pytest.mark.parametrize("name", ["marks_ingest", "marks_quality_report", "curve_ingest", "momentum",
                                  "panel_gaps", "curve_panel", "carry_proxy", "training_set",
                                  "panel_unpivot", "constrained_weights", "strategy_volatility",
                                  "rebased_equity", "event_blackout_flags", "instrument_prices"])
def test_odd_tables_match_sql(spark, data_dir, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    root = f"{data_dir}/odd"
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    sql, key = CASES[name]
    problems = compare(getattr(jobs, name)(spark, root), duck(root), sql, key)
    assert not problems, problems
