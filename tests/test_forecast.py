"""Filters and fits on generated series; the series are made up for the tests."""

import datetime as dt
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from railtally.operators import forecast, panel
from railtally.operators import statespace as ss


def _level_density(z, rho, q, h):
    """Gaussian log density of z under the local-level model, from its covariance."""
    n = len(z)
    var = np.empty(n)
    var[0] = 1.0
    for i in range(1, n):
        var[i] = rho * rho * var[i - 1] + q
    cov = np.empty((n, n))
    for i in range(n):
        for j in range(n):
            lo, hi = min(i, j), max(i, j)
            cov[i, j] = rho ** (hi - lo) * var[lo]
    cov += h * np.eye(n)
    _, logdet = np.linalg.slogdet(cov)
    return -0.5 * (n * math.log(2 * math.pi) + logdet + z @ np.linalg.solve(cov, z))


def test_loss_equals_direct_gaussian_density():
    rng = np.random.default_rng(1)
    z = rng.normal(size=12)
    _, _, loss, n_obs = ss.kalman_filter(z[None, :], np.array([0]), ss.LevelModel(0.9, 0.1, 0.3))
    assert n_obs[0] == 12
    assert -loss[0] == pytest.approx(_level_density(z, 0.9, 0.1, 0.3), rel=1e-10)


def test_gaps_add_nothing_and_skip_update():
    y = np.array([[1.0, np.nan, 2.0]])
    means, var, loss, n_obs = ss.kalman_filter(y, np.array([0]), ss.LevelModel(0.9, 0.1, 0.3))
    assert n_obs[0] == 2
    assert var[0, 2] > var[0, 1]


def test_later_values_never_change_earlier_predictions():
    rng = np.random.default_rng(2)
    y = rng.normal(size=(1, 60))
    y2 = y.copy()
    y2[0, 40:] += 5.0
    for model in (ss.LevelModel(), ss.TrendModel(), ss.SeasonalModel()):
        a = ss.kalman_filter(y, np.array([17000]), model)
        b = ss.kalman_filter(y2, np.array([17000]), model)
        assert np.allclose(a[0][0, :41], b[0][0, :41])
        assert not np.allclose(a[0][0, 41:], b[0][0, 41:])


def _seasonal_series(days, start=dt.date(2015, 1, 1), seed=3):
    rng = np.random.default_rng(seed)
    t = np.arange(days) + (start - dt.date(1970, 1, 1)).days
    return (100 + 0.01 * np.arange(days) + 10 * np.sin(2 * np.pi * t / 7)
            + 20 * np.cos(2 * np.pi * t / 365.25) + rng.normal(scale=1.0, size=days))


def test_seasonal_model_beats_level_on_seasonal_data():
    y = _seasonal_series(3 * 365)
    z = ((y - y.mean()) / y.std())[None, :]
    t0 = np.array([(dt.date(2015, 1, 1) - dt.date(1970, 1, 1)).days])
    seasonal = ss.kalman_filter(z, t0, ss.SeasonalModel(q_level=1e-4, q_slope=1e-6,
                                                        q_transient=1e-3, h=0.01, rho=0.5))
    level = ss.kalman_filter(z, t0, ss.LevelModel(0.98, 0.05, 0.2))
    assert seasonal[2][0] < level[2][0] - 100


def _packed(spark, series):
    rows = [(name, dt.date(2015, 1, 1), [None if np.isnan(v) else float(v) for v in vals])
            for name, vals in series.items()]
    return spark.createDataFrame(rows, "line string, start_date date, values array<double>")


def test_score_series_matches_kernel(spark):
    y = _seasonal_series(200)
    y[[5, 6, 50]] = np.nan
    packed = _packed(spark, {"a": y, "b": y[::-1].copy()})
    got = forecast.score_series(packed, "line", "level", {"rho": 0.9, "q": 0.1, "h": 0.3},
                                split=None).where(F.col("line") == "a").orderBy("date").collect()
    assert len(got) == 197
    mean, sd = ss.standardize(y, np.ones(200, dtype=bool))
    means, var, _, _ = ss.kalman_filter(((y - mean) / sd)[None, :], np.array([16436]),
                                        ss.LevelModel(0.9, 0.1, 0.3))
    observed = np.nonzero(~np.isnan(y))[0]
    assert got[0].date == dt.date(2015, 1, 1)
    assert [r.pred_mean for r in got] == pytest.approx(list(mean + sd * means[0, observed]))


def test_pooled_losses_sum_over_series(spark):
    series = {"a": _seasonal_series(120, seed=4), "b": _seasonal_series(90, seed=5)}
    packed = _packed(spark, series)
    cands = [{"rho": 0.9, "q": 0.01, "h": 0.1}, {"rho": 0.98, "q": 0.1, "h": 1.0}]
    got = {r.candidate: (r.loss, r.n_obs)
           for r in forecast.pooled_losses(packed, "line", "level", cands).collect()}
    for i, c in enumerate(cands):
        total = 0.0
        for y in series.values():
            mean, sd = ss.standardize(y, np.ones(len(y), dtype=bool))
            total += ss.kalman_filter(((y - mean) / sd)[None, :], np.array([0]),
                                      ss.LevelModel(c["rho"], c["q"], c["h"]))[2][0]
        assert got[i] == (pytest.approx(total), 210)


@pytest.mark.parametrize("parts", [ss.Components(), ss.Components(trend=False), ss.Components(seasons=(("week", 7.0, 2),), level=False)])
def test_gradient_equals_finite_differences(parts):
    rng = np.random.default_rng(3)
    y = np.cumsum(rng.normal(size=(3, 120)) * 0.1, axis=1) + rng.normal(size=(3, 120)) * 0.3
    y[rng.random(y.shape) < 0.2] = np.nan
    t0 = np.array([16436, 17000, 17001])
    model = ss.SeasonalModel(**vars(parts))
    loss, slopes, n_obs = ss.loss_gradient(y, t0, model)
    assert loss == pytest.approx(ss.kalman_filter(y, t0, model)[2])
    assert list(n_obs) == list((~np.isnan(y)).sum(axis=1))
    for name in parts.parameters:
        step = getattr(model, name) * 1e-4
        ends = [ss.kalman_filter(y, t0, replace(model, **{name: getattr(model, name) + side}))[2] for side in (step, -step)]
        assert slopes[name] == pytest.approx((ends[0] - ends[1]) / (2 * step), rel=1e-4, abs=1e-4)


def test_pack_series_keeps_gaps(spark):
    rows = [("a", dt.date(2020, 1, 1), 1.0), ("a", dt.date(2020, 1, 4), 4.0)]
    obs = spark.createDataFrame(rows, "line string, date date, rides double")
    packed = panel.pack_series(panel.calendar_panel(obs, "line"), "line").collect()[0]
    assert packed.start_date == dt.date(2020, 1, 1)
    assert packed["values"] == [1.0, None, None, 4.0]


def test_intervals_and_validation_error(spark):
    preds = spark.createDataFrame(
        [("a", dt.date(2019, 1, 1), 10.0, 8.0, 1.0), ("a", dt.date(2019, 1, 2), 0.0, 1.0, 1.0),
         ("a", dt.date(2018, 1, 2), 5.0, 1.0, 1.0)],
        "line string, date date, actual double, pred_mean double, pred_sd double")
    inside = [r.inside for r in forecast.prediction_intervals(preds).orderBy("date").collect()]
    assert inside == [False, False, True]
    err = forecast.validation_error(preds).collect()[0]
    assert (err.n, err.mae, err.mape, err.coverage) == (2, 1.5, 0.2, 0.5)
    assert err.rmse == pytest.approx(math.sqrt((4 + 1) / 2))


@pytest.mark.parametrize("kind, model", [
    ("level", ss.LevelModel(0.9, 0.1, 0.3)),
    ("trend", ss.TrendModel(0.05, 0.001, 0.2)),
    ("seasonal", ss.SeasonalModel()),
])
def test_score_series_matches_kernel_for_every_model(spark, kind, model):
    y = _seasonal_series(120, seed=8)
    y[[3, 4, 60]] = np.nan
    params = {n: getattr(model, n) for n in forecast.PARAMS[kind]}
    packed = _packed(spark, {"a": y})
    got = forecast.score_series(packed, "line", kind, params, split=None).orderBy("date").collect()
    mean, sd = ss.standardize(y, np.ones(120, dtype=bool))
    t0 = np.array([(dt.date(2015, 1, 1) - dt.date(1970, 1, 1)).days])
    means, var, _, _ = ss.kalman_filter(((y - mean) / sd)[None, :], t0, model)
    observed = np.nonzero(~np.isnan(y))[0]
    assert [r.pred_mean for r in got] == pytest.approx(list(mean + sd * means[0, observed]))
    assert [r.pred_sd for r in got] == pytest.approx(list(sd * np.sqrt(var[0, observed])))


def test_constant_series_and_single_observation(spark):
    series = {"flat": np.full(30, 5.0), "one": np.array([7.0])}
    got = forecast.score_series(_packed(spark, series), "line", "level", split=None).collect()
    by = {}
    for r in got:
        by.setdefault(r.line, []).append(r)
    assert len(by["flat"]) == 30 and len(by["one"]) == 1
    # sd 0 is replaced by 1, so predictions approach the constant.
    assert by["flat"][-1].pred_mean == pytest.approx(5.0, abs=0.05)
    assert by["one"][0].pred_mean == pytest.approx(7.0)
    assert all(math.isfinite(r.pred_sd) and r.pred_sd > 0 for r in got)
