"""Plain SQL statements of what several jobs return, used to check the Spark jobs.

Each constant is one self-contained query over the raw tables registered as views
under their own names (``marks``, ``book_assets``, ``instruments``, ``curve_rates``,
``return_files``). They state results row by row with sliding windows, so they are
slow but direct; the tests run them in an embedded SQL engine and compare.
"""

from __future__ import annotations

# latest version per key, unusable prices as NULL
CLEAN_MARKS_SQL = """
SELECT book_id, instrument_id, trade_date,
       CASE WHEN isfinite(close) AND close > 0 THEN close END AS close,
       CASE WHEN isfinite(adj_close) AND adj_close > 0 THEN adj_close END AS adj_close,
       volume, vendor, received_at
FROM marks
QUALIFY row_number() OVER (PARTITION BY book_id, instrument_id, trade_date ORDER BY received_at DESC) = 1
"""

PRICE_SCAN_SQL = f"""
SELECT book_id, instrument_id, trade_date, adj_close AS price
FROM ({CLEAN_MARKS_SQL}) c
WHERE trade_date >= DATE '2007-01-01'
  AND (book_id, instrument_id) IN (SELECT book_id, instrument_id FROM book_assets)
"""

INSTRUMENT_PRICES_SQL = f"""
SELECT instrument_id, trade_date, median(price) AS price, count(*) AS n_books, max(price) / min(price) - 1 AS spread
FROM ({PRICE_SCAN_SQL}) ps WHERE price IS NOT NULL
GROUP BY instrument_id, trade_date
"""

PANEL_DENSIFY_SQL = f"""
WITH ps AS ({PRICE_SCAN_SQL}),
mem AS (SELECT DISTINCT book_id, instrument_id, asset_ord FROM book_assets),
d AS (SELECT DISTINCT book_id, trade_date FROM ps WHERE price IS NOT NULL)
SELECT d.book_id, m.instrument_id, d.trade_date, m.asset_ord, ps.price
FROM d JOIN mem m ON m.book_id = d.book_id
LEFT JOIN ps ON ps.book_id = d.book_id AND ps.instrument_id = m.instrument_id AND ps.trade_date = d.trade_date
"""

# the wide export turned back into long rows: exactly the priced cells of the dense grid
PANEL_UNPIVOT_SQL = f"""
SELECT book_id, instrument_id, trade_date, price
FROM ({PANEL_DENSIFY_SQL}) g
WHERE price IS NOT NULL
"""

EVENT_BLACKOUT_FLAGS_SQL = f"""
WITH m AS (SELECT DISTINCT ON (meeting_id) * FROM policy_meetings ORDER BY meeting_id, announced_at DESC),
d AS (SELECT DISTINCT book_id, trade_date FROM ({PANEL_DENSIFY_SQL}) g)
SELECT book_id, trade_date,
       EXISTS (SELECT 1 FROM m WHERE starts_on <= ends_on AND date_trunc('week', starts_on) <= date_trunc('week', d.trade_date)
               AND date_trunc('week', ends_on) >= date_trunc('week', d.trade_date)) AS is_meeting_week,
       EXISTS (SELECT 1 FROM m WHERE d.trade_date >= blackout_from AND d.trade_date < starts_on) AS is_blackout
FROM d
"""

LOG_RETURNS_SQL = f"""
SELECT book_id, instrument_id, trade_date,
       ln(price) - lag(ln(price)) OVER (PARTITION BY book_id, instrument_id ORDER BY trade_date) AS log_ret
FROM ({PANEL_DENSIFY_SQL}) g
"""


def _sharpe(w: int) -> str:
    frame = (f"(PARTITION BY book_id, instrument_id ORDER BY trade_date "
             f"ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)")
    return (f"CASE WHEN count(log_ret) OVER {frame} >= {max(5, w // 2)} "
            f"THEN avg(log_ret) OVER {frame} / nullif(stddev_samp(log_ret) OVER {frame}, 0) END")


ROLLING_SHARPE_SQL = f"""
SELECT book_id, instrument_id, trade_date,
       {_sharpe(20)} AS sharpe_20, {_sharpe(60)} AS sharpe_60, {_sharpe(120)} AS sharpe_120
FROM ({LOG_RETURNS_SQL}) r
"""


def _zscore(col: str, n: int = 252) -> str:
    frame = (f"(PARTITION BY book_id, instrument_id ORDER BY trade_date "
             f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)")
    return (f"CASE WHEN {col} IS NOT NULL AND count({col}) OVER {frame} >= {n // 4} "
            f"THEN ({col} - avg({col}) OVER {frame}) / nullif(stddev_samp({col}) OVER {frame}, 0) END")


ROLLING_ZSCORE_SQL = f"""
SELECT book_id, instrument_id, trade_date, {_zscore('price')} AS z
FROM ({PANEL_DENSIFY_SQL}) g
"""

MOMENTUM_SQL = f"""
WITH z AS (
  SELECT book_id, instrument_id, trade_date,
         {_zscore('sharpe_20')} AS z20, {_zscore('sharpe_60')} AS z60, {_zscore('sharpe_120')} AS z120
  FROM ({ROLLING_SHARPE_SQL}) s
), m AS (
  SELECT book_id, instrument_id, trade_date,
         CASE WHEN coalesce(z20, z60, z120) IS NOT NULL
              THEN (coalesce(z20, 0) + coalesce(z60, 0) + coalesce(z120, 0)) / 3.0e0 END AS mom
  FROM z
)
SELECT book_id, instrument_id, trade_date, mom FROM m
QUALIFY count(mom) OVER (PARTITION BY book_id, trade_date) > 0
"""

SIMPLE_RETURNS_SQL = f"""
WITH f AS (
  SELECT book_id, instrument_id, trade_date,
         last_value(price IGNORE NULLS) OVER (PARTITION BY book_id, instrument_id ORDER BY trade_date
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM ({PANEL_DENSIFY_SQL}) g
)
SELECT book_id, instrument_id, trade_date,
       p / nullif(lag(p) OVER (PARTITION BY book_id, instrument_id ORDER BY trade_date), 0) - 1 AS ret
FROM f
"""

ROLLING_VOLATILITY_SQL = f"""
SELECT book_id, instrument_id, trade_date,
       CASE WHEN count(ret) OVER w >= 63 THEN stddev_samp(ret) OVER w * sqrt(252) END AS vol
FROM ({SIMPLE_RETURNS_SQL}) r
WINDOW w AS (PARTITION BY book_id, instrument_id ORDER BY trade_date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)
"""

FORWARD_RETURNS_SQL = f"""
SELECT book_id, instrument_id, trade_date,
       lead(price, 21) OVER (PARTITION BY book_id, instrument_id ORDER BY trade_date) / nullif(price, 0) - 1 AS fwd_ret
FROM ({PANEL_DENSIFY_SQL}) g
"""

CURVE_INGEST_SQL = """
SELECT obs_date, upper(trim(series)) AS series,
       CASE WHEN isnan(rate_pct) THEN NULL ELSE rate_pct END AS rate_pct, published_at
FROM curve_rates
QUALIFY row_number() OVER (PARTITION BY obs_date, upper(trim(series))
                           ORDER BY published_at DESC, rate_pct DESC) = 1
"""

ASSET_ROLES_SQL = """
WITH m AS (
  SELECT DISTINCT a.book_id, a.instrument_id, a.asset_ord, trim(i.ticker) AS ticker
  FROM book_assets a LEFT JOIN instruments i ON i.instrument_id = a.instrument_id
)
SELECT book_id,
       coalesce(arg_min(instrument_id, asset_ord) FILTER (WHERE upper(ticker) = 'BIL'),
                arg_min(instrument_id, asset_ord) FILTER (WHERE contains(lower(ticker), 'cash'))) AS cash_instrument_id,
       coalesce(arg_min(instrument_id, asset_ord) FILTER (WHERE ticker = 'BIL'),
                arg_min(instrument_id, asset_ord)) AS regime_cash_instrument_id,
       coalesce(arg_min(instrument_id, asset_ord) FILTER (WHERE ticker = 'IEF'),
                arg_min(instrument_id, asset_ord)) AS benchmark_instrument_id
FROM m GROUP BY book_id
"""

MARKS_QUALITY_REPORT_SQL = """
WITH v AS (
  SELECT book_id, instrument_id, trade_date, received_at, any_value(vendor) AS vendor, count(*) AS n,
         sum(CASE WHEN adj_close IS NULL OR isnan(adj_close) OR adj_close <= 0 THEN 1 ELSE 0 END) AS n_bad,
         max(received_at) OVER (PARTITION BY book_id, instrument_id, trade_date) AS latest
  FROM marks GROUP BY book_id, instrument_id, trade_date, received_at
)
SELECT vendor, trade_date,
       CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(sum(n - 1) AS BIGINT) AS n_repeats,
       CAST(sum(CASE WHEN received_at < latest THEN 1 ELSE 0 END) AS BIGINT) AS n_superseded,
       CAST(sum(CASE WHEN CAST(timezone('UTC', received_at) AS DATE) - trade_date > 1 THEN n ELSE 0 END) AS BIGINT) AS n_late,
       CAST(sum(n_bad) AS BIGINT) AS n_bad_price
FROM v GROUP BY vendor, trade_date
"""

# the price scan without book-dates on which every price is NULL
DROP_EMPTY_DATES_SQL = f"""
SELECT book_id, instrument_id, trade_date, price FROM ({PRICE_SCAN_SQL}) p
QUALIFY count(price) OVER (PARTITION BY book_id, trade_date) > 0
"""

_RUN = "PARTITION BY book_id, instrument_id ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

FORWARD_FILL_SQL = f"""
SELECT book_id, instrument_id, trade_date, last_value(price IGNORE NULLS) OVER ({_RUN}) AS price
FROM ({PANEL_DENSIFY_SQL}) g
"""

# fill a NULL only from a price at most 5 grid rows back
GAP_LIMITED_FILL_SQL = f"""
WITH r AS (
  SELECT book_id, instrument_id, trade_date, price,
         row_number() OVER (PARTITION BY book_id, instrument_id ORDER BY trade_date) AS rn
  FROM ({PANEL_DENSIFY_SQL}) g
), s AS (
  SELECT *, last_value(CASE WHEN price IS NOT NULL THEN rn END IGNORE NULLS) OVER ({_RUN}) AS src_rn,
            last_value(price IGNORE NULLS) OVER ({_RUN}) AS src
  FROM r
)
SELECT book_id, instrument_id, trade_date,
       coalesce(price, CASE WHEN rn - src_rn <= 5 THEN src END) AS price
FROM s
"""

# completeness per book and instrument; a NULL run is numbered by the count of prices before it
PANEL_GAPS_SQL = f"""
WITH g AS ({PANEL_DENSIFY_SQL}),
r AS (SELECT *, count(price) OVER ({_RUN}) AS run_id FROM g),
runs AS (SELECT book_id, instrument_id, run_id, count(*) AS len FROM r WHERE price IS NULL GROUP BY ALL),
longest AS (SELECT book_id, instrument_id, max(len) AS longest_gap FROM runs GROUP BY ALL)
SELECT g.book_id, g.instrument_id, count(*) AS n_rows, count(*) - count(g.price) AS n_null,
       coalesce(any_value(l.longest_gap), 0) AS longest_gap,
       min(CASE WHEN g.price IS NOT NULL THEN g.trade_date END) AS first_price_date,
       max(CASE WHEN g.price IS NOT NULL THEN g.trade_date END) AS last_price_date
FROM g LEFT JOIN longest l ON l.book_id = g.book_id AND l.instrument_id = g.instrument_id
GROUP BY g.book_id, g.instrument_id
"""

# Monday to Friday from the first to the last observation; latest non-NULL rate at or before the day
CURVE_PANEL_SQL = f"""
WITH cc AS ({CURVE_INGEST_SQL}),
b AS (SELECT min(obs_date) AS lo, max(obs_date) AS hi FROM cc),
days AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS cal_date
         FROM b),
cal AS (SELECT cal_date FROM days WHERE isodow(cal_date) <= 5),
s AS (SELECT DISTINCT series FROM cc),
nn AS (SELECT obs_date, series, rate_pct FROM cc WHERE rate_pct IS NOT NULL),
grid AS (SELECT cal_date, series FROM cal CROSS JOIN s)
SELECT grid.cal_date, grid.series, nn.rate_pct
FROM grid ASOF JOIN nn ON nn.series = grid.series AND nn.obs_date <= grid.cal_date
"""

# carry: mapped series rate times sign on the curve calendar, filled forward, rolling z-score
CARRY_PROXY_SQL = f"""
WITH cc AS ({CURVE_INGEST_SQL}),
cal AS (SELECT DISTINCT obs_date AS trade_date FROM cc),
mem AS (
  SELECT DISTINCT a.book_id, a.instrument_id,
         CASE WHEN upper(trim(i.curve_series)) IN (SELECT series FROM cc) THEN upper(trim(i.curve_series)) END AS s,
         coalesce(i.carry_sign, 1) AS sign
  FROM book_assets a LEFT JOIN instruments i ON i.instrument_id = a.instrument_id
),
cells AS (
  SELECT m.book_id, m.instrument_id, cal.trade_date, m.s, m.sign, cc.rate_pct
  FROM mem m CROSS JOIN cal
  LEFT JOIN cc ON cc.series = m.s AND cc.obs_date = cal.trade_date
),
f AS (
  SELECT book_id, instrument_id, trade_date,
         CASE WHEN s IS NULL THEN 0.0
              ELSE last_value(rate_pct IGNORE NULLS) OVER ({_RUN}) * sign END AS raw
  FROM cells
),
z AS (SELECT book_id, instrument_id, trade_date, {_zscore('raw')} AS carry FROM f)
SELECT * FROM z QUALIFY count(carry) OVER (PARTITION BY book_id, trade_date) > 0
"""

BLENDED_SCORE_SQL = f"""
WITH mom AS ({MOMENTUM_SQL}), car AS ({CARRY_PROXY_SQL}),
car_pairs AS (SELECT DISTINCT book_id, instrument_id FROM car),
shared AS (SELECT DISTINCT m.book_id FROM (SELECT DISTINCT book_id, instrument_id FROM mom) m
           JOIN car_pairs c ON c.book_id = m.book_id AND c.instrument_id = m.instrument_id),
kept AS (SELECT * FROM mom
         WHERE book_id NOT IN (SELECT book_id FROM shared)
            OR (book_id, instrument_id) IN (SELECT book_id, instrument_id FROM car_pairs)),
s AS (SELECT k.book_id, k.instrument_id, k.trade_date, 0.8 * k.mom + 0.2 * coalesce(c.carry, 0.0) AS score
      FROM kept k LEFT JOIN car c
        ON c.book_id = k.book_id AND c.instrument_id = k.instrument_id AND c.trade_date = k.trade_date)
SELECT * FROM s QUALIFY count(score) OVER (PARTITION BY book_id, trade_date) > 0
"""

# 1 when the 21-row forward return agrees in sign with momentum, NULL under the 0.01 hurdle
MOMENTUM_LABELS_SQL = f"""
WITH mom AS ({MOMENTUM_SQL}), fr AS ({FORWARD_RETURNS_SQL}),
l AS (
  SELECT m.book_id, m.instrument_id, m.trade_date,
         CAST(CASE WHEN m.mom IS NULL OR abs(m.mom) <= 0.01 THEN NULL
                   WHEN f.fwd_ret IS NOT NULL AND sign(f.fwd_ret) = sign(m.mom) THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM mom m LEFT JOIN fr f
    ON f.book_id = m.book_id AND f.instrument_id = m.instrument_id AND f.trade_date = m.trade_date
)
SELECT * FROM l QUALIFY count(label) OVER (PARTITION BY book_id, trade_date) > 0
"""

TRAINING_SET_SQL = f"""
SELECT s.book_id, s.instrument_id, s.trade_date, a.asset_ord, s.score, l.label
FROM ({BLENDED_SCORE_SQL}) s
JOIN ({MOMENTUM_LABELS_SQL}) l
  ON l.book_id = s.book_id AND l.instrument_id = s.instrument_id AND l.trade_date = s.trade_date
JOIN (SELECT DISTINCT book_id, instrument_id, asset_ord FROM book_assets) a
  ON a.book_id = s.book_id AND a.instrument_id = s.instrument_id
WHERE s.score IS NOT NULL AND l.label IS NOT NULL
"""

MAJORITY_LABEL_SQL = f"""
SELECT book_id, trade_date, CAST(coalesce(avg(label) > 0.5, false) AS INTEGER) AS label
FROM ({MOMENTUM_LABELS_SQL}) l GROUP BY book_id, trade_date
"""

BREADTH_SQL = f"""
SELECT book_id, trade_date,
       CAST(count(*) FILTER (WHERE mom > 0) AS DOUBLE) / nullif(count(mom), 0) AS breadth
FROM ({MOMENTUM_SQL}) m GROUP BY book_id, trade_date
"""

REGIME_FLAG_SQL = f"""
SELECT book_id, trade_date, avg(score) AS avg_score, coalesce(avg(score) > -0.10, false) AS risk_on
FROM ({BLENDED_SCORE_SQL}) s GROUP BY book_id, trade_date
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT book_id, instrument_id, trade_date, mom FROM ({MOMENTUM_SQL}) m
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY book_id)
"""

_BD = "PARTITION BY book_id, trade_date"

# score times inverse volatility, divided by the book-date's absolute total
RISK_PARITY_WEIGHTS_SQL = f"""
WITH r AS (
  SELECT s.book_id, s.instrument_id, s.trade_date,
         s.score * CASE WHEN v.vol IS NULL THEN 1.0 ELSE 1.0 / (v.vol + 1e-8) END AS r
  FROM ({BLENDED_SCORE_SQL}) s LEFT JOIN ({ROLLING_VOLATILITY_SQL}) v
    ON v.book_id = s.book_id AND v.instrument_id = s.instrument_id AND v.trade_date = s.trade_date
)
SELECT book_id, instrument_id, trade_date,
       coalesce(r / nullif(sum(abs(r)) OVER ({_BD}), 0), 0.0) AS weight
FROM r
"""

# the overlay with the training score as signal (multiplier one), on base rows the training set covers
GATE_OVERLAY_SQL = f"""
WITH base AS ({RISK_PARITY_WEIGHTS_SQL}), tr AS ({TRAINING_SET_SQL}),
kept AS (
  SELECT * FROM base
  WHERE (book_id, trade_date) IN (SELECT book_id, trade_date FROM tr)
    AND (book_id, instrument_id) IN (SELECT book_id, instrument_id FROM tr)
),
j AS (
  SELECT k.book_id, k.instrument_id, k.trade_date, k.weight AS base,
         CASE WHEN t.score IS NULL THEN NULL WHEN t.score < 0 THEN 0.0 ELSE t.score END AS pos
  FROM kept k LEFT JOIN tr t
    ON t.book_id = k.book_id AND t.instrument_id = k.instrument_id AND t.trade_date = k.trade_date
),
s AS (SELECT *, sum(pos) OVER ({_BD}) AS total FROM j)
SELECT book_id, instrument_id, trade_date,
       CASE WHEN total > 0 THEN coalesce(0.3 * base + 0.7 * pos / total, 0.0) ELSE base END AS weight
FROM s
"""

_CAPS = "(SELECT DISTINCT book_id, instrument_id, coalesce(weight_cap, 0.35) AS cap FROM book_assets)"

ASSET_CAPS_SQL = f"""
WITH o AS ({GATE_OVERLAY_SQL}),
c AS (
  SELECT o.book_id, o.instrument_id, o.trade_date, o.weight AS w0,
         CASE WHEN o.weight > k.cap THEN k.cap WHEN o.weight < -k.cap THEN -k.cap ELSE o.weight END AS w
  FROM o LEFT JOIN {_CAPS} k ON k.book_id = o.book_id AND k.instrument_id = o.instrument_id
)
SELECT book_id, instrument_id, trade_date, w AS weight, (w0 IS NULL OR w <> w0) AS capped FROM c
"""

CASH_FLOOR_SQL = f"""
SELECT a.book_id, a.instrument_id, a.trade_date,
       CASE WHEN a.instrument_id = r.cash_instrument_id AND a.weight < 0.01 THEN 0.01 ELSE a.weight END AS weight,
       coalesce(a.instrument_id = r.cash_instrument_id AND a.weight < 0.01, false) AS raised
FROM ({ASSET_CAPS_SQL}) a LEFT JOIN ({ASSET_ROLES_SQL}) r ON r.book_id = a.book_id
"""

GROSS_LEVERAGE_CAP_SQL = f"""
SELECT book_id, instrument_id, trade_date,
       CASE WHEN sum(abs(weight)) OVER ({_BD}) > 1 THEN weight / sum(abs(weight)) OVER ({_BD}) ELSE weight END AS weight
FROM ({CASH_FLOOR_SQL}) f
"""

CASH_SWEEP_SQL = f"""
WITH g AS ({GROSS_LEVERAGE_CAP_SQL}),
s AS (SELECT g.*, r.cash_instrument_id, sum(g.weight) OVER (PARTITION BY g.book_id, g.trade_date) AS total
      FROM g LEFT JOIN ({ASSET_ROLES_SQL}) r ON r.book_id = g.book_id)
SELECT book_id, instrument_id, trade_date,
       CASE WHEN instrument_id = cash_instrument_id AND total < 1 THEN weight + (1 - total) ELSE weight END AS weight
FROM s
"""

BUY_AND_HOLD_EQUITY_SQL = f"""
SELECT book_id, instrument_id, trade_date,
       20000.0 * product(1 + greatest(coalesce(ret, 0.0), -0.99)) OVER ({_RUN}) AS equity
FROM ({SIMPLE_RETURNS_SQL}) r
"""

PANEL_ALIGN_SQL = f"""
WITH g AS ({PANEL_DENSIFY_SQL}), c AS ({CARRY_PROXY_SQL})
SELECT g.book_id, g.instrument_id, g.trade_date, g.price, c.carry
FROM g LEFT JOIN c ON c.book_id = g.book_id AND c.instrument_id = g.instrument_id AND c.trade_date = g.trade_date
WHERE (g.book_id, g.trade_date) IN (SELECT book_id, trade_date FROM c)
  AND (g.book_id, g.instrument_id) IN (SELECT book_id, instrument_id FROM c)
"""

# data lines after the header: edges stripped, blanks and comments skipped, two fields date,number
RETURNS_FILE_SCAN_SQL = r"""
WITH t AS (
  SELECT book_id, line_no, regexp_replace(line, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g') AS txt
  FROM return_files WHERE line_no > 1
), f AS (
  SELECT book_id, line_no, string_split(txt, ',') AS parts FROM t WHERE txt <> '' AND NOT starts_with(txt, '#')
), v AS (
  SELECT book_id, line_no, len(parts) AS n, trim(parts[1]) AS d, trim(parts[2]) AS x FROM f
)
SELECT book_id, line_no, CAST(d AS DATE) AS ret_date, CAST(x AS DOUBLE) AS ret
FROM v
WHERE n = 2
  AND regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(d AS DATE) IS NOT NULL
  AND regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(try_cast(x AS DOUBLE))
"""

# the overlay's weights on risk-off book-dates replaced by the member's defensive weight (unset as 0)
REGIME_OVERRIDE_SQL = f"""
WITH o AS ({GATE_OVERLAY_SQL}), g AS ({REGIME_FLAG_SQL}),
d AS (SELECT DISTINCT book_id, instrument_id, defensive_weight FROM book_assets)
SELECT o.book_id, o.instrument_id, o.trade_date,
       CASE WHEN g.risk_on = false THEN coalesce(d.defensive_weight, 0.0) ELSE o.weight END AS weight
FROM o LEFT JOIN g ON g.book_id = o.book_id AND g.trade_date = o.trade_date
LEFT JOIN d ON d.book_id = o.book_id AND d.instrument_id = o.instrument_id
"""

# caps, cash floor, gross leverage cap and cash sweep, once each, over the regime-adjusted weights
CONSTRAINED_WEIGHTS_SQL = f"""
WITH o AS ({REGIME_OVERRIDE_SQL}),
c AS (
  SELECT o.book_id, o.instrument_id, o.trade_date,
         CASE WHEN o.weight > k.cap THEN k.cap WHEN o.weight < -k.cap THEN -k.cap ELSE o.weight END AS weight
  FROM o LEFT JOIN {_CAPS} k ON k.book_id = o.book_id AND k.instrument_id = o.instrument_id
),
f AS (
  SELECT c.book_id, c.instrument_id, c.trade_date, r.cash_instrument_id,
         CASE WHEN c.instrument_id = r.cash_instrument_id AND c.weight < 0.01 THEN 0.01 ELSE c.weight END AS weight
  FROM c LEFT JOIN ({ASSET_ROLES_SQL}) r ON r.book_id = c.book_id
),
l AS (SELECT *, sum(abs(weight)) OVER ({_BD}) AS gross FROM f),
g AS (
  SELECT book_id, instrument_id, trade_date, cash_instrument_id,
         CASE WHEN gross > 1 THEN weight / gross ELSE weight END AS weight
  FROM l
),
s AS (SELECT *, sum(weight) OVER ({_BD}) AS total FROM g)
SELECT book_id, instrument_id, trade_date,
       CASE WHEN instrument_id = cash_instrument_id AND coalesce(total, 0.0) < 1
            THEN weight + (1 - coalesce(total, 0.0)) ELSE weight END AS weight
FROM s
"""

# target weights on the grid (absent as 0, not carried forward), lagged one grid row
HELD_WEIGHTS_SQL = f"""
WITH g AS ({PANEL_DENSIFY_SQL}), w AS ({CONSTRAINED_WEIGHTS_SQL})
SELECT g.book_id, g.instrument_id, g.trade_date,
       coalesce(lag(coalesce(w.weight, 0.0)) OVER (PARTITION BY g.book_id, g.instrument_id ORDER BY g.trade_date),
                0.0) AS held
FROM g LEFT JOIN w ON w.book_id = g.book_id AND w.instrument_id = g.instrument_id AND w.trade_date = g.trade_date
"""

# held weight times simple return (missing return as 0), summed per book-date, floored at -0.99
STRATEGY_RETURNS_SQL = f"""
WITH h AS ({HELD_WEIGHTS_SQL}), r AS ({SIMPLE_RETURNS_SQL})
SELECT h.book_id, h.trade_date, greatest(sum(h.held * coalesce(r.ret, 0.0)), -0.99) AS ret
FROM h LEFT JOIN r ON r.book_id = h.book_id AND r.instrument_id = h.instrument_id AND r.trade_date = h.trade_date
GROUP BY h.book_id, h.trade_date
"""

_BOOK_RUN = "PARTITION BY book_id ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# the book's benchmark return (floored, NULL kept) beside the strategy return, on dates both have
RETURNS_VS_BENCHMARK_SQL = f"""
WITH s AS ({STRATEGY_RETURNS_SQL}), r AS ({SIMPLE_RETURNS_SQL}), roles AS ({ASSET_ROLES_SQL})
SELECT s.book_id, s.trade_date, s.ret AS strat_ret,
       CASE WHEN r.ret < -0.99 THEN -0.99 ELSE r.ret END AS bench_ret
FROM s
JOIN roles ON roles.book_id = s.book_id
JOIN r ON r.book_id = s.book_id AND r.instrument_id = roles.benchmark_instrument_id AND r.trade_date = s.trade_date
"""

EQUITY_CURVE_SQL = f"""
SELECT book_id, trade_date,
       CASE WHEN ret IS NOT NULL THEN 20000.0 * product(1 + greatest(ret, -0.99)) OVER ({_BOOK_RUN}) END AS equity
FROM ({STRATEGY_RETURNS_SQL}) s
"""

DRAWDOWN_SQL = f"""
SELECT book_id, trade_date, equity / max(equity) OVER ({_BOOK_RUN}) - 1 AS drawdown
FROM ({EQUITY_CURVE_SQL}) e
"""

_BOOK_63 = "PARTITION BY book_id ORDER BY trade_date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW"

STRATEGY_VOLATILITY_SQL = f"""
SELECT book_id, trade_date,
       CASE WHEN count(ret) OVER ({_BOOK_63}) >= 63 THEN stddev_samp(ret) OVER ({_BOOK_63}) * sqrt(252) END AS vol
FROM ({STRATEGY_RETURNS_SQL}) s
"""

# saved returns (the later line of a repeated date) and the benchmark, compounded from 20,000 since 2020-01-01
REBASED_EQUITY_SQL = f"""
WITH f AS (
  SELECT book_id, ret_date AS trade_date, ret FROM ({RETURNS_FILE_SCAN_SQL}) q
  QUALIFY row_number() OVER (PARTITION BY book_id, ret_date ORDER BY line_no DESC) = 1
),
b AS (
  SELECT r.book_id, r.trade_date, r.ret FROM ({SIMPLE_RETURNS_SQL}) r
  JOIN ({ASSET_ROLES_SQL}) roles ON roles.book_id = r.book_id AND r.instrument_id = roles.benchmark_instrument_id
),
d AS (
  SELECT f.book_id, f.trade_date, f.ret AS s, b.ret AS bm
  FROM f JOIN b ON b.book_id = f.book_id AND b.trade_date = f.trade_date
  WHERE f.trade_date >= DATE '2020-01-01'
),
lines AS (
  SELECT book_id, trade_date, 'strategy' AS line, s AS r FROM d
  UNION ALL
  SELECT book_id, trade_date, 'benchmark' AS line, bm AS r FROM d
)
SELECT book_id, trade_date, line,
       CASE WHEN r IS NOT NULL THEN 20000.0 * product(1 + r) OVER (
         PARTITION BY book_id, line ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS equity
FROM lines
"""
