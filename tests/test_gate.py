"""The gate's fits checked against their optimality conditions, computed with numpy.

At the elastic-net optimum the intercept's gradient is zero and the coefficient's
gradient plus the L2 term is balanced by the L1 subgradient; at the Platt optimum
both gradients of the soft-target cross-entropy are zero.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from tidewater.config import DEFAULT
from tidewater.operators import gate


def _rows(seed: int = 7) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    frames = []
    for book, (n, w, b) in {1: (400, 1.2, -0.3), 2: (150, -0.4, 0.2), 3: (60, 0.0, 0.0)}.items():
        z = rng.normal(size=n)
        y = (rng.random(n) < 1 / (1 + np.exp(-(b + w * z)))).astype(int)
        frames.append(pd.DataFrame({"book_id": book, "fold": np.arange(n) % 5, "z": z, "label": y}))
    # a book whose labels are all 1: none of its folds can be fitted
    frames.append(pd.DataFrame({"book_id": 4, "fold": np.arange(40) % 5, "z": np.linspace(-1, 1, 40), "label": 1}))
    out = pd.concat(frames, ignore_index=True)
    out["book_id"] = out["book_id"].astype("int64")
    out["fold"] = out["fold"].astype("int32")
    return out


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


@pytest.fixture(scope="module")
def fitted(spark):
    pdf = _rows()
    rows = spark.createDataFrame(pdf)
    fitted = gate.fit(rows, ["book_id"], DEFAULT).toPandas()
    return pdf, rows, fitted[["book_id", "fold", "coef", "intercept"]], fitted[["book_id", "fold", "cal_a", "cal_b"]]


def test_fit_meets_elastic_net_optimality(fitted):
    pdf, _, models, _ = fitted
    l1, l2 = DEFAULT.l1_penalty, DEFAULT.l2_penalty
    assert set(models["book_id"]) == {1, 2, 3}
    assert len(models) == 15
    for m in models.itertuples():
        train = pdf[(pdf.book_id == m.book_id) & (pdf.fold != m.fold)]
        p = _sigmoid(m.intercept + m.coef * train.z.to_numpy())
        r = p - train.label.to_numpy()
        g0, g1 = r.sum(), (r * train.z.to_numpy()).sum()
        assert abs(g0) < 1e-6
        if m.coef != 0:
            assert abs(g1 + 2 * l2 * m.coef + l1 * np.sign(m.coef)) < 1e-6
        else:
            assert abs(g1) <= l1 + 1e-9


def test_fits_that_do_not_converge_raise(fitted):
    with pytest.raises(PythonException, match="not converged"):
        gate.fit(fitted[1], ["book_id"], dataclasses.replace(DEFAULT, max_newton_steps=1)).collect()


def test_calibration_meets_platt_optimality(fitted):
    pdf, _, models, calib = fitted
    both = models.merge(calib, on=["book_id", "fold"])
    assert len(both) == len(models)
    for m in both.itertuples():
        held = pdf[(pdf.book_id == m.book_id) & (pdf.fold == m.fold)]
        y = held.label.to_numpy()
        n1, n0 = y.sum(), len(y) - y.sum()
        t = np.where(y == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
        margin = m.intercept + m.coef * held.z.to_numpy()
        r = _sigmoid(m.cal_a * margin + m.cal_b) - t
        assert abs(r.sum()) < 1e-6
        if m.coef != 0:
            assert abs((r * margin).sum()) < 1e-6
        else:
            assert m.cal_a == 0


def test_predict_averages_calibrated_folds(spark, fitted):
    pdf, rows, models, calib = fitted
    both = models.merge(calib, on=["book_id", "fold"])
    out = gate.predict(rows, spark.createDataFrame(both), ["book_id"], DEFAULT).toPandas()
    for book, grp in out.groupby("book_id"):
        mdl = both[both.book_id == book]
        if len(mdl) < 5:
            assert grp.prob.isna().all()
            continue
        z = grp.z.to_numpy()[:, None]
        expected = _sigmoid(mdl.cal_a.to_numpy() * (mdl.intercept.to_numpy() + mdl.coef.to_numpy() * z)
                            + mdl.cal_b.to_numpy()).mean(axis=1)
        assert np.allclose(grp.prob.to_numpy(), expected, rtol=1e-12, atol=1e-12)


TWO = {"z": "coef_score", "z_vol": "coef_vol"}


@pytest.fixture(scope="module")
def two_features() -> pd.DataFrame:
    """Rows with a second, correlated feature, and a book that the second feature tells nothing about."""
    rng = np.random.default_rng(5)
    rows = _rows().query("book_id < 4").copy()
    rows["z_vol"] = 0.6 * rows.z + rng.normal(size=len(rows))
    rows["label"] = (rng.random(len(rows)) < _sigmoid(0.8 * rows.z - 1.1 * rows.z_vol * (rows.book_id != 3))).astype(int)
    return rows


def test_two_features_meet_elastic_net_and_platt_optimality(spark, two_features):
    models = gate.fit(spark.createDataFrame(two_features), ["book_id"], DEFAULT, TWO).toPandas()
    assert len(models) == 15
    for m in models.itertuples():
        group = two_features[two_features.book_id == m.book_id]
        train, held = group[group.fold != m.fold], group[group.fold == m.fold]
        w = np.array([m.coef_score, m.coef_vol])
        miss = _sigmoid(m.intercept + train[["z", "z_vol"]].to_numpy() @ w) - train.label
        assert abs(miss.sum()) < 1e-6
        for c, slope in zip(w, train[["z", "z_vol"]].to_numpy().T @ miss):
            slope += 2 * DEFAULT.l2_penalty * c
            assert abs(slope + DEFAULT.l1_penalty * np.sign(c)) < 1e-6 if c else abs(slope) <= DEFAULT.l1_penalty + 1e-9
        margin, n1 = m.intercept + held[["z", "z_vol"]].to_numpy() @ w, held.label.sum()
        target = np.where(held.label == 1, (n1 + 1) / (n1 + 2), 1 / (len(held) - n1 + 2))
        miss = _sigmoid(m.cal_a * margin + m.cal_b) - target
        assert abs(miss.sum()) < 1e-6 and abs((miss * margin).sum()) < 1e-6


def test_large_groups_get_the_same_models(spark, two_features):
    rows = spark.createDataFrame(pd.concat([two_features, two_features.assign(book_id=9, z=two_features.z * (two_features.fold > 0))])).repartition(5)
    order = ["book_id", "fold"]
    alone = gate.fit(rows, ["book_id"], DEFAULT, TWO).toPandas().sort_values(order)
    spread = gate.fit(rows, ["book_id"], DEFAULT, TWO, rows_in_one_task=200).toPandas().sort_values(order)
    assert len(alone) == 20
    assert np.allclose(alone.to_numpy(float), spread.to_numpy(float), rtol=1e-7, atol=1e-8)


def test_a_tiny_coefficient_is_calibrated(spark):
    """Margins that hardly differ are scaled for the fit, so that it converges."""
    rng = np.random.default_rng(2)
    z = rng.normal(size=400)
    label = (rng.random(400) < 0.5).astype(int)
    sigmoid = gate._fit_group(np.c_[np.ones(400), z], label, np.arange(400) % 5, DEFAULT.with_(l1_penalty=abs((label - 0.5) @ z) * 0.8 - 1e-3))
    assert len(sigmoid) == 5 and all(np.isfinite(m[1:]).all() for m in sigmoid)
    assert any(0 < abs(m[1]) < 0.02 for m in sigmoid)
