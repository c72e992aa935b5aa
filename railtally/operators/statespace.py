"""Batched Kalman filtering of daily series with NumPy, run inside Spark tasks.

The recursion is sequential in time within a series, so series are the unit of
parallelism: Spark packs each series into one row and hands Arrow batches of
series to these kernels, which filter a whole batch at once (one NumPy step per
day for all series and parameter sets in the batch).

Models (Harvey 1989; Durbin and Koopman 2012), with t the day number since
1970-01-01 so seasonal phase follows the calendar:

    level:    y = a + e,             a' = rho a + w                      (1 state)
    trend:    y = m + e,             m' = m + b + w1,  b' = b + w2        (2 states)
    seasonal: y = m + a + f(t).c + e, trend and decaying level as above,
              c constant (fixed seasons: sin/cos terms of week and year)  (25 states)

Every day: emit the one-step prediction (mean, variance F) first; if the day is
observed, update with the error v; then apply the transition. A missing day
skips the update and adds nothing to the loss sum of (ln 2 pi F + v^2 / F) / 2.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from railtally.functions.seasonal import SEASONS

LOG_2PI = math.log(2.0 * math.pi)


def _col(value, batch: int) -> np.ndarray:
    arr = np.asarray(value, dtype=float)
    return np.broadcast_to(arr, (batch,)).copy() if arr.ndim == 0 else arr.astype(float)


@dataclass(frozen=True)
class LevelModel:
    """Decaying local level. Parameters may be scalars or arrays over the batch."""

    rho: float | np.ndarray = 0.98
    q: float | np.ndarray = 0.05
    h: float | np.ndarray = 0.2
    n_states: int = 1

    def start(self, batch: int):
        return np.zeros((batch, 1)), np.ones((batch, 1, 1))

    def design(self, t: np.ndarray) -> np.ndarray:
        return np.ones((t.shape[0], 1))

    def obs_var(self, batch: int) -> np.ndarray:
        return _col(self.h, batch)

    def advance(self, x, P):
        rho, q = _col(self.rho, x.shape[0]), _col(self.q, x.shape[0])
        return x * rho[:, None], P * (rho * rho)[:, None, None] + q[:, None, None]


@dataclass(frozen=True)
class TrendModel:
    """Local linear trend: level and slope, both random walks."""

    q_level: float | np.ndarray = 0.05
    q_slope: float | np.ndarray = 0.001
    h: float | np.ndarray = 0.2
    n_states: int = 2

    def start(self, batch: int):
        return np.zeros((batch, 2)), np.broadcast_to(np.eye(2), (batch, 2, 2)).copy()

    def design(self, t: np.ndarray) -> np.ndarray:
        z = np.zeros((t.shape[0], 2))
        z[:, 0] = 1.0
        return z

    def obs_var(self, batch: int) -> np.ndarray:
        return _col(self.h, batch)

    def advance(self, x, P):
        return _advance_trend(x, P, _col(self.q_level, x.shape[0]), _col(self.q_slope, x.shape[0]))


def _advance_trend(x, P, q_level, q_slope):
    """Apply T = [[1, 1], [0, 1]] to the first two states, in place of a matmul."""
    x = x.copy()
    x[:, 0] += x[:, 1]
    P = P.copy()
    P[:, 0, :] += P[:, 1, :]
    P[:, :, 0] += P[:, :, 1]
    P[:, 0, 0] += q_level
    P[:, 1, 1] += q_slope
    return x, P


def fourier(t: np.ndarray, seasons=SEASONS) -> np.ndarray:
    """Seasonal regressors for days ``t``: sin_k, cos_k per season and harmonic."""
    cols = []
    for _, period, harmonics in seasons:
        for k in range(1, harmonics + 1):
            angle = t * (2.0 * math.pi * k / period)
            cols.append(np.sin(angle))
            cols.append(np.cos(angle))
    return np.stack(cols, axis=1)


@dataclass(frozen=True)
class Components:
    """The parts a seasonal model is made of; seasons are (name, period in days, harmonics)."""

    seasons: tuple[tuple[str, float, int], ...] = SEASONS
    trend: bool = True
    level: bool = True

    @property
    def parameters(self) -> tuple[str, ...]:
        """Names of the parameters that these parts have; the others change nothing."""
        return (*(("q_level", "q_slope") if self.trend else ()), *(("q_transient", "rho") if self.level else ()), "h")


@dataclass(frozen=True)
class SeasonalModel:
    """Fixed weekly and yearly seasons, a local linear trend and a decaying level.

    States: trend level, trend slope, transient level, then the constant
    seasonal coefficients. Five parameters are shared by all series. Without
    ``trend`` or ``level``, the states of that part start and stay at zero.
    """

    q_level: float | np.ndarray = 0.01
    q_slope: float | np.ndarray = 1e-4
    q_transient: float | np.ndarray = 0.05
    h: float | np.ndarray = 0.2
    rho: float | np.ndarray = 0.9
    seasons: tuple = SEASONS
    trend: bool = True
    level: bool = True

    @property
    def n_states(self) -> int:
        return 3 + 2 * sum(h for _, _, h in self.seasons)

    def start(self, batch: int):
        k = self.n_states
        known = np.ones(k)
        known[:3] = self.trend, self.trend, self.level
        return np.zeros((batch, k)), np.broadcast_to(np.diag(known), (batch, k, k)).copy()

    def design(self, t: np.ndarray) -> np.ndarray:
        z = np.empty((t.shape[0], self.n_states))
        z[:, 0] = 1.0
        z[:, 1] = 0.0
        z[:, 2] = 1.0
        z[:, 3:] = fourier(t.astype(float), self.seasons)
        return z

    def obs_var(self, batch: int) -> np.ndarray:
        return _col(self.h, batch)

    def advance(self, x, P):
        b = x.shape[0]
        x, P = _advance_trend(x, P, _col(self.q_level, b) * self.trend, _col(self.q_slope, b) * self.trend)
        rho = _col(self.rho, b)
        x[:, 2] *= rho
        P[:, 2, :] *= rho[:, None]
        P[:, :, 2] *= rho[:, None]
        P[:, 2, 2] += _col(self.q_transient, b) * self.level
        return x, P


def kalman_filter(y: np.ndarray, t0: np.ndarray, model) -> tuple[np.ndarray, ...]:
    """Filter a batch of series one step ahead.

    ``y`` is [batch, days] with NaN where unobserved; ``t0`` is each row's first
    day number. Returns the predicted means and variances, both [batch, days],
    and each row's loss and number of observed days.
    """
    batch, days = y.shape
    x, P = model.start(batch)
    h = model.obs_var(batch)
    means = np.empty((batch, days))
    variances = np.empty((batch, days))
    loss = np.zeros(batch)
    n_obs = np.zeros(batch, dtype=np.int64)
    t0 = np.asarray(t0, dtype=np.int64)
    for i in range(days):
        z = model.design(t0 + i)
        pz = np.matmul(P, z[:, :, None])[:, :, 0]
        f = np.einsum("bi,bi->b", z, pz) + h
        mu = np.einsum("bi,bi->b", z, x)
        means[:, i] = mu
        variances[:, i] = f
        yi = y[:, i]
        obs = ~np.isnan(yi)
        if obs.any():
            w = obs.astype(float)
            v = np.where(obs, yi - mu, 0.0)
            gain = pz / f[:, None]
            x = x + gain * (v * w)[:, None]
            P = P - (gain * w[:, None])[:, :, None] * pz[:, None, :]
            loss += w * 0.5 * (LOG_2PI + np.log(f) + v * v / f)
            n_obs += obs
        x, P = model.advance(x, P)
    return means, variances, loss, n_obs


def loss_gradient(y: np.ndarray, t0: np.ndarray, model: SeasonalModel) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray]:
    """Each series' loss, its derivative by every parameter, and its number of observed days.

    The seasonal coefficients never change, so they need no place in the filter. It runs over
    the three moving states alone, for the series and for every seasonal regressor at once, and
    a regression of the series' errors on the regressors' gives the same likelihood (the
    augmented filter; de Jong 1991).

    A second pass goes back over the days and carries the derivatives of the log-likelihood by
    the state: ``r`` by its mean, and ``(r r' - N) / 2`` by its variance (the disturbance
    smoother's recursion; Koopman and Shephard 1992). So a gradient costs about as much as two
    more filter runs, however many parameters there are.
    """
    batch, days = y.shape
    h, rho = model.obs_var(batch), _col(model.rho, batch)
    q_level, q_slope = _col(model.q_level, batch) * model.trend, _col(model.q_slope, batch) * model.trend
    q_transient = _col(model.q_transient, batch) * model.level
    t0 = np.asarray(t0, dtype=np.int64)
    seen = ~np.isnan(y)
    first = int(t0.min())
    calendar = np.arange(first, int(t0.max()) + days)
    regressors = fourier(calendar.astype(float), model.seasons) if model.seasons else np.zeros((len(calendar), 0))
    columns = 1 + regressors.shape[1]

    # Column 0 is the series, the others are the regressors; all share variances and gains.
    x, P = np.zeros((3, batch, columns)), np.zeros((3, 3, batch))
    P[0, 0], P[1, 1], P[2, 2] = model.trend, model.trend, model.level
    errors, levels = np.empty((days, batch, columns)), np.empty((days, batch, columns))
    errors[:, :, 0] = np.where(seen, y, 0.0).T
    gains, covariances, variances = np.empty((days, 3, batch)), np.empty((days, 3, batch)), np.empty((days, batch))
    observed = seen.T.astype(float)
    for i in range(days):
        v = errors[i]
        v[:, 1:] = regressors[t0 - first + i]
        v -= x[0]
        v -= x[2]
        pz = P[:, 0] + P[:, 2]
        f = variances[i] = pz[0] + pz[2] + h
        gain = gains[i] = pz * (observed[i] / f)
        x += gain[:, :, None] * v
        P -= gain[:, None] * pz
        levels[i] = x[2]
        x[0] += x[1]
        x[2] *= rho[:, None]
        P[0] += P[1]
        P[2] *= rho
        # The transition's derivative by rho needs the covariances with the level as it was before.
        covariances[i] = P[:, 2]
        P[:, 0] += P[:, 1]
        P[:, 2] *= rho
        P[0, 0] += q_level
        P[1, 1] += q_slope
        P[2, 2] += q_transient
    precisions = observed / variances

    # The coefficients have variance one before any day is seen.
    by_series = errors.transpose(1, 0, 2)
    weighted = by_series * precisions.T[:, :, None]
    products = np.matmul(weighted.transpose(0, 2, 1), by_series)
    root = np.linalg.cholesky(products[:, 1:, 1:] + np.eye(columns - 1))
    inverse = np.linalg.inv(root).transpose(0, 2, 1)
    coefficients = np.matmul(inverse, np.matmul(inverse.transpose(0, 2, 1), products[:, 1:, :1]))[:, :, 0]
    # What the regressors leave of the series, and the regressors made independent.
    change = np.zeros((batch, columns, columns))
    change[:, 0, 0], change[:, 1:, 0], change[:, 1:, 1:] = 1.0, -coefficients, inverse
    errors = np.ascontiguousarray(np.matmul(by_series, change).transpose(1, 0, 2))
    levels = np.ascontiguousarray(np.matmul(levels.transpose(1, 0, 2), change).transpose(1, 0, 2))
    loss = 0.5 * ((observed * (LOG_2PI + np.log(variances)) + precisions * errors[:, :, 0] ** 2).sum(axis=0)
                  + (coefficients ** 2).sum(axis=1)) + np.log(np.diagonal(root, axis1=1, axis2=2)).sum(axis=1)

    variance_slopes, h_slope, rho_slope = np.zeros((3, batch)), np.zeros(batch), np.zeros(batch)
    r, N = np.zeros_like(x), np.zeros_like(P)
    errors *= precisions[:, :, None]
    for i in range(days - 1, -1, -1):
        gain, covariance = gains[i], covariances[i]
        variance_slopes += np.einsum("kkb->kb", N) - np.einsum("kbc,kbc->kb", r, r)
        rho_slope += (N[2] * covariance).sum(axis=0) - np.einsum(
            "bc,bc->b", r[2], np.einsum("kbc,kb->bc", r, covariance) + levels[i])
        # Back through the transition, then through the day's update.
        r[1] += r[0]
        r[2] *= rho[:, None]
        N[1] += N[0]
        N[:, 1] += N[:, 0]
        N[2] *= rho
        N[:, 2] *= rho
        m = (N * gain).sum(axis=1)
        u = errors[i] - np.einsum("kbc,kb->bc", r, gain)
        d = precisions[i] + (gain * m).sum(axis=0)
        h_slope += d - np.einsum("bc,bc->b", u, u)
        r[0] += u
        r[2] += u
        m[0] -= 0.5 * d
        m[2] -= 0.5 * d
        N[0] -= m
        N[2] -= m
        N[:, 0] -= m
        N[:, 2] -= m
    slopes = dict(zip(("q_level", "q_slope", "q_transient"), 0.5 * variance_slopes)) | {"h": 0.5 * h_slope, "rho": rho_slope}
    return loss, slopes, seen.sum(axis=1)


def standardize(values: np.ndarray, use: np.ndarray) -> tuple[float, float]:
    """Mean and population sd of the observed values where ``use``; sd 1 when 0.

    With no such value, mean 0 and sd 1.
    """
    sel = values[use & ~np.isnan(values)]
    if sel.size == 0:
        return 0.0, 1.0
    mean = float(sel.mean())
    sd = float(sel.std())
    return mean, (sd if sd > 0 else 1.0)
