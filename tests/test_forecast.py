"""Forecast: the MLlib fit against an independent Newton solve, and the interval's properties."""

import os

import numpy as np
import pytest
from revlens.plans import jobs


def test_fit_matches_newton_solve(spark, data_root):
    run = jobs.ForecastRun(spark, os.path.join(data_root, "sf0.01"))
    train = run.split("train")
    x = np.array([r["feature_vector"] for r in run.model.features(train).select("feature_vector").collect()])
    y = np.array([float(r["won_92d"]) for r in train.select("won_92d").collect()])
    n, k = x.shape
    a = np.hstack([np.ones((n, 1)), x])
    w = np.zeros(k + 1)
    pen = np.eye(k + 1) / n
    pen[0, 0] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        grad = a.T @ (p - y) / n + pen @ w
        hess = (a * (p * (1 - p))[:, None]).T @ a / n + pen
        w -= np.linalg.solve(hess, grad)
    coef = {r["feature"]: r["coefficient"] for r in run.model.coefficients().collect()}
    got = np.array([coef["intercept"]] + [r["coefficient"] for r in run.model.coefficients().collect()[1:]])
    assert np.allclose(got, w, atol=1e-4)


@pytest.mark.parametrize("name", ["roc_auc", "average_precision", "brier_score", "forecast_backtest"])
def test_metrics_run_on_holdout(spark, data_root, name):
    r = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(r) == 1


def test_last_rolling_backtest_is_the_backtest(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = jobs.forecast_rolling_backtest(spark, tables).collect()
    assert len(rows) == 7 and [r["training_rows"] for r in rows] == sorted(r["training_rows"] for r in rows)
    last, back = rows[-1], jobs.forecast_backtest(spark, tables).first()
    assert (last["training_rows"], last["scored_rows"]) == (back["training_rows"], back["holdout_rows"])
    assert last["expected_bookings_usd"] == pytest.approx(back["holdout_expected_bookings_usd"])
    assert last["actual_bookings_usd"] == pytest.approx(back["holdout_actual_bookings_usd"])
    assert last["roc_auc"] == pytest.approx(jobs.roc_auc(spark, tables).first()["roc_auc"])
