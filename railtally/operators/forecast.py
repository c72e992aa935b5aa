"""Scoring and pooled likelihoods of many daily series on Spark.

Series are packed one per row (``panel.pack_points``: start date, length,
observed day offsets and values; or dense ``values`` with nulls at gaps);
``mapInPandas`` hands Arrow batches of them to the batched NumPy filter in
``statespace``. The packing spreads series over a fixed number of partitions,
so scoring adds no shuffle of its own. Each row is bounded by the series'
calendar length, and batches are cut into chunks so a task's memory stays
flat however many series a partition holds. Parameter sets can come
from the call (one set for all series) or from columns (one set per series).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.config import SPLIT_DATE
from railtally.operators import statespace as ss
from railtally.session import ship_package

EPOCH = dt.date(1970, 1, 1)
PARAMS = {
    "level": ("rho", "q", "h"),
    "trend": ("q_level", "q_slope", "h"),
    "seasonal": ("q_level", "q_slope", "q_transient", "h", "rho"),
}
MODELS = {"level": ss.LevelModel, "trend": ss.TrendModel, "seasonal": ss.SeasonalModel}


def _unix_days(values) -> np.ndarray:
    return np.array([(d - EPOCH).days for d in values], dtype=np.int64)


def _dates(days: np.ndarray) -> np.ndarray:
    return days.astype("datetime64[D]").astype(object)


def _matrix(part: pd.DataFrame, extra: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Series of a chunk as a [series, days] matrix, NaN at gaps, and their lengths.

    Accepts dense packing (``values``, nulls at gaps) or sparse packing
    (``n_days``, ``offsets``, ``points``).
    """
    if "offsets" in part.columns:
        lengths = part["n_days"].to_numpy(dtype=np.int64)
        y = np.full((len(part), int(lengths.max(initial=0)) + extra), np.nan)
        for j, (offs, pts) in enumerate(zip(part["offsets"], part["points"])):
            if len(offs):
                y[j, np.asarray(offs, dtype=np.int64)] = np.asarray(pts, dtype=float)
        return y, lengths
    values = part["values"]
    lengths = np.array([len(v) for v in values], dtype=np.int64)
    y = np.full((len(values), int(lengths.max(initial=0)) + extra), np.nan)
    for j, v in enumerate(values):
        if len(v):
            y[j, : len(v)] = np.asarray(v, dtype=float)
    return y, lengths


def _model(kind: str, part: pd.DataFrame, defaults: dict, components: ss.Components | None) -> object:
    args = {} if components is None else vars(components).copy()
    for name in PARAMS[kind]:
        if name in part.columns:
            col = part[name].to_numpy(dtype=float)
            args[name] = np.where(np.isnan(col), defaults.get(name, np.nan), col)
        elif name in defaults:
            args[name] = defaults[name]
    return MODELS[kind](**args)


def _stats(part: pd.DataFrame, y: np.ndarray, t0: np.ndarray, split_day: int | None):
    mean = np.zeros(len(part))
    sd = np.ones(len(part))
    has = "mean" in part.columns and "sd" in part.columns
    for j in range(len(part)):
        if has and not (pd.isna(part["mean"].iloc[j]) or pd.isna(part["sd"].iloc[j])):
            mean[j], sd[j] = float(part["mean"].iloc[j]), float(part["sd"].iloc[j])
            continue
        days = t0[j] + np.arange(y.shape[1])
        use = days < split_day if split_day is not None else np.ones(y.shape[1], dtype=bool)
        mean[j], sd[j] = ss.standardize(y[j], use)
    return mean, sd


def _score_chunk(part: pd.DataFrame, key: str, kind: str, defaults: dict,
                 split_day: int | None, horizon: int, components: ss.Components | None) -> pd.DataFrame:
    y, lengths = _matrix(part, horizon)
    t0 = _unix_days(part["start_date"])
    mean, sd = _stats(part, y, t0, split_day)
    z = (y - mean[:, None]) / sd[:, None]
    means, variances, _, _ = ss.kalman_filter(z, t0, _model(kind, part, defaults, components))
    col = np.arange(y.shape[1])[None, :]
    if horizon:
        mask = (col >= lengths[:, None]) & (col < lengths[:, None] + horizon)
    else:
        mask = ~np.isnan(y)
    rows, cols = np.nonzero(mask)
    out = {
        key: part[key].to_numpy()[rows],
        "date": _dates(t0[rows] + cols),
    }
    if horizon:
        out["horizon"] = (cols - lengths[rows] + 1).astype(np.int32)
    else:
        out["actual"] = y[rows, cols]
    out["pred_mean"] = mean[rows] + sd[rows] * means[rows, cols]
    out["pred_sd"] = sd[rows] * np.sqrt(variances[rows, cols])
    return pd.DataFrame(out)


def score_series(packed: DataFrame, key: str, kind: str = "level", params: dict | None = None,
                 split: dt.date | None = SPLIT_DATE, horizon: int = 0,
                 chunk: int = 128, components: ss.Components | None = None) -> DataFrame:
    """One-step predictions for every observed day of every packed series.

    ``packed`` has ``key``, ``start_date`` and the packed series (sparse or
    dense, see ``_matrix``), optionally per-series
    parameter columns and ``mean``/``sd``. Without them, parameters come from
    ``params`` (or the model defaults) and each series is standardized by the
    mean and population sd of its observed values before ``split``. With
    ``horizon`` > 0, rows are instead the forecasts for the ``horizon`` days
    after each series' last day. ``components`` are the parts of a ``seasonal``
    model, by default all of them.
    """
    defaults = dict(params or {})
    split_day = (split - EPOCH).days if split is not None else None
    key_type = packed.schema[key].dataType.simpleString()
    if horizon:
        schema = (f"{key} {key_type}, date date, horizon int, pred_mean double, pred_sd double")
    else:
        schema = f"{key} {key_type}, date date, actual double, pred_mean double, pred_sd double"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for lo in range(0, len(pdf), chunk):
                part = pdf.iloc[lo: lo + chunk].reset_index(drop=True)
                if len(part):
                    yield _score_chunk(part, key, kind, defaults, split_day, horizon, components)

    ship_package(packed.sparkSession)
    return packed.mapInPandas(run, schema)


def candidate_losses(packed: DataFrame, key: str, kind: str, candidates: Sequence[dict],
                     split: dt.date | None = None, chunk: int = 64) -> DataFrame:
    """Loss and observed days per (candidate, series), for candidates given in the call.

    Each task filters its series under every candidate at once (series times
    candidates form one NumPy batch). Standardization is by each series' own
    observed values (before ``split`` when given).
    """
    names = PARAMS[kind]
    grid = {n: np.array([float(c[n]) for c in candidates]) for n in names}
    n_cand = len(candidates)
    split_day = (split - EPOCH).days if split is not None else None
    key_type = packed.schema[key].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for lo in range(0, len(pdf), chunk):
                part = pdf.iloc[lo: lo + chunk].reset_index(drop=True)
                if not len(part):
                    continue
                y, _ = _matrix(part)
                t0 = _unix_days(part["start_date"])
                mean, sd = _stats(part, y, t0, split_day)
                z = (y - mean[:, None]) / sd[:, None]
                zb = np.repeat(z, n_cand, axis=0)
                tb = np.repeat(t0, n_cand)
                model = MODELS[kind](**{n: np.tile(grid[n], len(part)) for n in names})
                _, _, loss, n_obs = ss.kalman_filter(zb, tb, model)
                yield pd.DataFrame({
                    "candidate": np.tile(np.arange(n_cand, dtype=np.int32), len(part)),
                    key: np.repeat(part[key].to_numpy(), n_cand),
                    "loss": loss, "n_obs": n_obs,
                })

    ship_package(packed.sparkSession)
    return packed.mapInPandas(
        run, f"candidate int, {key} {key_type}, loss double, n_obs bigint")


def pooled_losses(packed: DataFrame, key: str, kind: str, candidates: Sequence[dict],
                  split: dt.date | None = None) -> DataFrame:
    """Per candidate: the loss summed over all series, and observed days."""
    per = candidate_losses(packed, key, kind, candidates, split)
    return per.groupBy("candidate").agg(F.sum("loss").alias("loss"),
                                        F.sum("n_obs").alias("n_obs"))


def with_intervals(predictions: DataFrame, z: float = 1.96) -> DataFrame:
    """Add ``lower``/``upper`` = pred_mean -/+ z * pred_sd."""
    return (predictions
            .withColumn("lower", F.col("pred_mean") - F.lit(z) * F.col("pred_sd"))
            .withColumn("upper", F.col("pred_mean") + F.lit(z) * F.col("pred_sd")))


def prediction_intervals(predictions: DataFrame, key: str = "line", z: float = 1.96) -> DataFrame:
    """Intervals and whether each actual falls inside them."""
    wi = with_intervals(predictions, z)
    return wi.select(key, "date", "actual", "pred_mean", "lower", "upper",
                     ((F.col("lower") <= F.col("actual")) & (F.col("actual") <= F.col("upper")))
                     .alias("inside"))


def validation_error(predictions: DataFrame, key: str = "line", split: dt.date = SPLIT_DATE,
                     z: float = 1.96) -> DataFrame:
    """Per series, one-step error on days from ``split`` on: n, MAE, RMSE, MAPE, coverage."""
    err = F.col("actual") - F.col("pred_mean")
    inside = ((F.col("pred_mean") - F.lit(z) * F.col("pred_sd") <= F.col("actual"))
              & (F.col("actual") <= F.col("pred_mean") + F.lit(z) * F.col("pred_sd")))
    return (predictions.where(F.col("date") >= F.lit(split)).groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(F.col("actual") > 0, F.abs(err) / F.col("actual"))).alias("mape"),
        F.avg(inside.cast("double")).alias("coverage"),
    ))


# Reference SQL (DuckDB, over views ``station_rides`` and ``stops``): the level
# and trend recursions written out as recursive CTEs over the daily panel.

def _sql_parts():
    from railtally.operators.panel import DAILY_PANEL_SQL, STATION_DAILY_PANEL_SQL
    from railtally.operators.splits import TRAINING_WINDOW_SQL
    return DAILY_PANEL_SQL, STATION_DAILY_PANEL_SQL, TRAINING_WINDOW_SQL


_PANEL, _STATION_PANEL, _WINDOW = _sql_parts()

def _stats_sql(key: str) -> str:
    return f"""
SELECT {key},
       coalesce(avg(rides) FILTER (WHERE date < DATE '2019-01-01'), 0.0) AS mu,
       CASE WHEN coalesce(stddev_pop(rides) FILTER (WHERE date < DATE '2019-01-01'), 0) = 0
            THEN 1.0 ELSE stddev_pop(rides) FILTER (WHERE date < DATE '2019-01-01') END AS sd
FROM p GROUP BY {key}
"""


def _z_sql(key: str) -> str:
    return f"""
SELECT p.{key}, p.date, p.rides, (p.rides - s.mu) / s.sd AS z,
       row_number() OVER (PARTITION BY p.{key} ORDER BY p.date) - 1 AS i
FROM p JOIN s USING ({key})
"""


_STATS_SQL = _stats_sql("line")
_Z_SQL = _z_sql("line")


def _level_sql(panel_sql: str, key: str) -> str:
    return f"""
WITH RECURSIVE p AS ({panel_sql}),
s AS ({_stats_sql(key)}),
z AS ({_z_sql(key)}),
f({key}, i, m, pv) AS (
    SELECT {key}, 0, CAST(0.0 AS DOUBLE), CAST(1.0 AS DOUBLE) FROM s
    UNION ALL
    SELECT f.{key}, f.i + 1,
           0.98 * CASE WHEN z.z IS NULL THEN f.m
                       ELSE f.m + f.pv / (f.pv + 0.2) * (z.z - f.m) END,
           0.98 * 0.98 * CASE WHEN z.z IS NULL THEN f.pv
                              ELSE (1 - f.pv / (f.pv + 0.2)) * f.pv END + 0.05
    FROM f JOIN z ON z.{key} = f.{key} AND z.i = f.i
)
SELECT z.{key}, z.date, CAST(z.rides AS DOUBLE) AS actual, s.mu + s.sd * f.m AS pred_mean,
       s.sd * sqrt(f.pv + 0.2) AS pred_sd
FROM z JOIN f ON z.{key} = f.{key} AND z.i = f.i JOIN s ON s.{key} = z.{key}
WHERE z.rides IS NOT NULL
"""


LEVEL_PREDICTIONS_SQL = _level_sql(_PANEL, "line")
STATION_LEVEL_PREDICTIONS_SQL = _level_sql(_STATION_PANEL, "station_id")

# Trend filter state: level l, slope b, covariance entries p00, p01, p11.
_K0, _K1, _V = "(f.p00 / (f.p00 + 0.2))", "(f.p01 / (f.p00 + 0.2))", "(z.z - f.l)"
_UPD = {
    "l": f"f.l + {_K0} * {_V}", "b": f"f.b + {_K1} * {_V}",
    "p00": f"f.p00 * (1 - {_K0})", "p01": f"f.p01 * (1 - {_K0})",
    "p11": f"f.p11 - {_K1} * f.p01",
}
_U = {k: f"(CASE WHEN z.z IS NULL THEN f.{k} ELSE {v} END)" for k, v in _UPD.items()}

TREND_PREDICTIONS_SQL = f"""
WITH RECURSIVE p AS ({_PANEL}),
s AS ({_STATS_SQL}),
z AS ({_Z_SQL}),
f(line, i, l, b, p00, p01, p11) AS (
    SELECT line, 0, CAST(0.0 AS DOUBLE), CAST(0.0 AS DOUBLE), CAST(1.0 AS DOUBLE),
           CAST(0.0 AS DOUBLE), CAST(1.0 AS DOUBLE) FROM s
    UNION ALL
    SELECT f.line, f.i + 1,
           {_U['l']} + {_U['b']},
           {_U['b']},
           {_U['p00']} + 2 * {_U['p01']} + {_U['p11']} + 0.05,
           {_U['p01']} + {_U['p11']},
           {_U['p11']} + 0.001
    FROM f JOIN z ON z.line = f.line AND z.i = f.i
)
SELECT z.line, z.date, z.rides AS actual, s.mu + s.sd * f.l AS pred_mean,
       s.sd * sqrt(f.p00 + 0.2) AS pred_sd
FROM z JOIN f ON z.line = f.line AND z.i = f.i JOIN s ON s.line = z.line
WHERE z.rides IS NOT NULL
"""

PREDICTION_INTERVALS_SQL = f"""
SELECT line, date, actual, pred_mean, pred_mean - 1.96 * pred_sd AS lower,
       pred_mean + 1.96 * pred_sd AS upper,
       (pred_mean - 1.96 * pred_sd <= actual AND actual <= pred_mean + 1.96 * pred_sd) AS inside
FROM ({LEVEL_PREDICTIONS_SQL})
"""

LEVEL_VALIDATION_ERROR_SQL = f"""
SELECT line, count(*) AS n, avg(abs(actual - pred_mean)) AS mae,
       sqrt(avg((actual - pred_mean) * (actual - pred_mean))) AS rmse,
       avg(abs(actual - pred_mean) / actual) FILTER (WHERE actual > 0) AS mape,
       avg(CASE WHEN pred_mean - 1.96 * pred_sd <= actual AND actual <= pred_mean + 1.96 * pred_sd
                THEN 1.0 ELSE 0.0 END) AS coverage
FROM ({LEVEL_PREDICTIONS_SQL})
WHERE date >= DATE '2019-01-01'
GROUP BY line
"""

POOLED_LIKELIHOOD_SQL = f"""
WITH RECURSIVE w AS ({_WINDOW}),
d AS (SELECT line, date, sum(rides) AS rides FROM w GROUP BY line, date),
b AS (SELECT line, min(date) AS lo, max(date) AS hi FROM d GROUP BY line),
cal AS (SELECT line, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
p AS (SELECT cal.line, cal.date, d.rides FROM cal LEFT JOIN d USING (line, date)),
s AS (
    SELECT line, avg(rides) AS mu,
           CASE WHEN coalesce(stddev_pop(rides), 0) = 0 THEN 1.0 ELSE stddev_pop(rides) END AS sd
    FROM p GROUP BY line
),
z AS ({_Z_SQL}),
c AS (
    SELECT * FROM (VALUES (0.9, 0.01, 0.1), (0.9, 0.01, 1.0), (0.9, 0.1, 0.1), (0.9, 0.1, 1.0),
                          (0.98, 0.01, 0.1), (0.98, 0.01, 1.0), (0.98, 0.1, 0.1), (0.98, 0.1, 1.0))
        AS t(rho, q, h)
),
f(rho, q, h, line, i, m, pv, loss, n) AS (
    SELECT c.rho, c.q, c.h, s.line, 0, CAST(0.0 AS DOUBLE), CAST(1.0 AS DOUBLE),
           CAST(0.0 AS DOUBLE), 0
    FROM c, s
    UNION ALL
    SELECT f.rho, f.q, f.h, f.line, f.i + 1,
           f.rho * CASE WHEN z.z IS NULL THEN f.m
                        ELSE f.m + f.pv / (f.pv + f.h) * (z.z - f.m) END,
           f.rho * f.rho * CASE WHEN z.z IS NULL THEN f.pv
                                ELSE (1 - f.pv / (f.pv + f.h)) * f.pv END + f.q,
           f.loss + CASE WHEN z.z IS NULL THEN 0.0
                         ELSE 0.5 * (ln(2 * pi() * (f.pv + f.h))
                                     + (z.z - f.m) * (z.z - f.m) / (f.pv + f.h)) END,
           f.n + CASE WHEN z.z IS NULL THEN 0 ELSE 1 END
    FROM f JOIN z ON z.line = f.line AND z.i = f.i
),
last AS (
    SELECT rho, q, h, line, arg_max(loss, i) AS loss, arg_max(n, i) AS n
    FROM f GROUP BY rho, q, h, line
)
SELECT CAST(rho AS DOUBLE) AS rho, CAST(q AS DOUBLE) AS q, CAST(h AS DOUBLE) AS h,
       sum(loss) AS loss, CAST(sum(n) AS BIGINT) AS n_obs
FROM last GROUP BY rho, q, h
"""
