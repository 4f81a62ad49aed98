"""Segments of the walk-forward run: saved one by one, reused only for the same rows and settings."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidewater.config import DEFAULT
from tidewater.operators import gate
from tidewater.plans import pipeline

CFG = DEFAULT.with_(n_folds=2)
D0 = dt.date(2024, 1, 1)
ROWS = "book_id bigint, instrument_id bigint, trade_date date, asset_ord int, score double, label int, label_end date"
SCHEDULE = "segment_id int, seg_start date, seg_end date"


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(3)
    scores = [(i, draw.gauss(0, 1)) for i in range(120)]
    return spark.createDataFrame(
        [(1, 10, D0 + dt.timedelta(i), 0, s, int(s + draw.gauss(0, 1) > 0), D0 + dt.timedelta(i + 5)) for i, s in scores], ROWS)


@pytest.fixture(scope="module")
def schedule(spark):
    day = lambda n: D0 + dt.timedelta(n)
    return spark.createDataFrame([(0, day(70), day(100)), (1, day(100), day(130))], SCHEDULE)


@pytest.fixture
def fits(monkeypatch):
    """Sizes of the training sets that were fitted; a fit of more rows than ``limit`` fails."""
    seen, fit = [], gate.fit

    def counted(rows, *rest):
        n = rows.count()
        if n > counted.limit:
            raise RuntimeError("stopped")
        seen.append(n)
        return fit(rows, *rest)

    counted.limit, counted.seen = 1000, seen
    monkeypatch.setattr(gate, "fit", counted)
    return counted


def models(df):
    return sorted(tuple(r) for r in df.collect())


def test_run_after_a_stop_fits_only_the_rest(labelled, schedule, fits):
    whole = models(pipeline.fit_segments(labelled, schedule, CFG, "unbroken"))
    # Labels known on day 70 and day 100: rows of days 0 to 65 and 0 to 95.
    assert sorted(fits.seen) == [66, 96]
    assert len(whole) == 2 * CFG.n_folds
    fits.seen.clear()
    fits.limit = 70
    with pytest.raises(RuntimeError, match="stopped"):
        pipeline.fit_segments(labelled, schedule, CFG, "stopped")
    fits.limit = 1000
    resumed = models(pipeline.fit_segments(labelled, schedule, CFG, "stopped"))
    assert fits.seen == [66, 96]
    assert [r[:2] for r in resumed] == [r[:2] for r in whole]
    for a, b in zip(resumed, whole):
        assert a[2:] == pytest.approx(b[2:], abs=1e-9)


def test_changed_rows_or_settings_are_fitted_again(labelled, schedule, fits):
    first = schedule.filter("segment_id = 0")
    pipeline.fit_segments(labelled, first, CFG, "changing")
    pipeline.fit_segments(labelled, first, CFG, "changing")
    assert len(fits.seen) == 1
    pipeline.fit_segments(labelled.withColumn("score", F.col("score") * 2), first, CFG, "changing")
    pipeline.fit_segments(labelled, first, CFG.with_(l2_penalty=0.5), "changing")
    assert len(fits.seen) == 3
