"""Rebalancing thresholds, risk contributions and probability quality on small made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from tidewater.operators import rebalancing

D0 = dt.date(2024, 1, 1)
WEIGHTS = "book_id bigint, instrument_id bigint, trade_date date, weight double"


def weights(spark, rows):
    return spark.createDataFrame([(b, i, D0 + dt.timedelta(d), w) for b, i, d, w in rows], WEIGHTS)


def test_small_moves_add_up_to_a_trade(spark):
    """Each day moves 0.04; the third move is 0.12 away from the weights held and is traded."""
    rows = [(1, 10, day, w) for day, w in enumerate([0.5, 0.54, 0.58, 0.62, 0.66])] + [(1, 11, 3, None), (2, 10, 0, 0.1), (2, 10, 1, 0.2000000001)]
    got = rebalancing.rebalance_beyond(weights(spark, rows), 0.1).orderBy("book_id", "instrument_id", "trade_date").collect()
    assert [(r.weight, r.rebalanced) for r in got[:5]] == [(0.5, True), (0.5, False), (0.5, False), (0.62, True), (0.62, False)]
    assert [r.turnover for r in got[:5]] == pytest.approx([0.5, 0.04, 0.08, 0.12, 0.04])
    # An instrument has a row on all weight dates of its book; a turnover that equals the threshold is no trade.
    assert [(r.target, r.weight) for r in got[5:10]] == [(0, 0)] * 5
    assert [(r.weight, r.rebalanced) for r in got[10:]] == [(0, False), (0.2000000001, True)]


def test_large_books_take_the_same_path(spark):
    rng = np.random.default_rng(4)
    rows = [(b, i, d, float(w)) for b in (1, 2) for d in range(40) for i, w in enumerate(rng.normal(scale=0.03, size=7) + b / 10) if (d + i) % 5]
    alone, spread = (sorted(map(tuple, rebalancing.rebalance_beyond(weights(spark, rows), 0.5, n).collect())) for n in (10_000, 60))
    assert len(alone) == 2 * 40 * 7 and 10 < len({(r[0], r[2]) for r in alone if r[6]}) < 80
    for a, b in zip(alone, spread):
        assert a[:3] == b[:3] and a[6] == b[6] and a[3:6] == pytest.approx(b[3:6])
