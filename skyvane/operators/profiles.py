"""Device measure profiles: learned from readings, compared with nominal ones.

A profile is the mean and standard deviation of each measure. Temperature and
pressure use the plain moments. Humidity is clamped to [0, 100] by the
producer, so a 0 means "at most 0" and a 100 "at least 100": its profile is
the censored-normal (Tobit) maximum-likelihood fit.

The data work is one hash aggregation per device (sufficient statistics,
combined map-side); the two-parameter fit then runs per device row in a
vectorised pandas UDF, over one row per device.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyvane.operators.joins import join_small
from skyvane.functions.udf import ship_by_value

ship_by_value(__name__)

HUMD_LO, HUMD_HI = 0.0, 100.0


def _finite(c: str) -> F.Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def profile_stats(readings: DataFrame) -> DataFrame:
    """Per non-null device: readings and the sufficient statistics of each measure."""
    h = _finite("humd")
    exact = F.when((h != HUMD_LO) & (h != HUMD_HI), h)
    interior = F.when((h > HUMD_LO) & (h < HUMD_HI), h)
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in ("temp", "pres"):
        v = _finite(m)
        aggs += [F.avg(v).alias(f"{m}_mean"), F.stddev_pop(v).alias(f"{m}_sd"), F.count(v).alias(f"{m}_values")]
    aggs += [
        F.count(h).alias("humd_values"),
        F.count(F.when(h == HUMD_LO, 1)).alias("humd_low"),
        F.count(F.when(h == HUMD_HI, 1)).alias("humd_high"),
        F.count(exact).alias("humd_exact"),
        F.avg(exact).alias("humd_exact_mean"),
        F.var_pop(exact).alias("humd_exact_var"),
        (F.min(interior) < F.max(interior)).alias("humd_fit_ok"),
    ]
    timed = readings.where(F.col("event_time").isNotNull() & F.col("device").isNotNull())
    return timed.groupBy("device").agg(*aggs)


def _log_cdf(a: float) -> float:
    if a > -30.0:
        return math.log(0.5 * math.erfc(-a / math.sqrt(2.0)))
    return -0.5 * a * a - math.log(-a) - 0.5 * math.log(2.0 * math.pi)


def _mills(a: float) -> float:
    """phi(a) / Phi(a)."""
    if a > -30.0:
        return math.exp(-0.5 * a * a - 0.5 * math.log(2.0 * math.pi) - _log_cdf(a))
    return -a


def _loglik(mu, tau, n_e, mean_e, var_e, n_lo, n_hi, lo, hi):
    """Log-likelihood in (mu, tau = log sigma); -inf outside a sane range."""
    if not (math.isfinite(mu) and -60.0 < tau < 60.0):
        return -math.inf
    sigma = math.exp(tau)
    ll = 0.0
    if n_e > 0:
        ll += -n_e * tau - 0.5 * n_e * (var_e + (mean_e - mu) ** 2) * math.exp(-2.0 * tau)
    if n_lo > 0:
        ll += n_lo * _log_cdf((lo - mu) / sigma)
    if n_hi > 0:
        ll += n_hi * _log_cdf((mu - hi) / sigma)
    return ll


def _gradient(mu, tau, n_e, mean_e, var_e, n_lo, n_hi, lo, hi):
    """Gradient of the log-likelihood in (mu, tau = log sigma)."""
    sigma = math.exp(tau)
    s = n_e * (var_e + (mean_e - mu) ** 2)
    g_mu = n_e * (mean_e - mu) / sigma**2
    g_sigma = -n_e / sigma + s / sigma**3
    if n_lo > 0:
        a = (lo - mu) / sigma
        lam = _mills(a)
        g_mu -= n_lo * lam / sigma
        g_sigma -= n_lo * lam * a / sigma
    if n_hi > 0:
        b = (mu - hi) / sigma
        lam = _mills(b)
        g_mu += n_hi * lam / sigma
        g_sigma -= n_hi * lam * b / sigma
    return np.array([g_mu, g_sigma * sigma])


def censored_normal_fit(n_e, mean_e, var_e, n_lo, n_hi, lo=HUMD_LO, hi=HUMD_HI):
    """Maximum-likelihood (mu, sigma) of a normal censored below lo and above hi.

    ``n_e`` exact values with mean ``mean_e`` and population variance
    ``var_e``; ``n_lo`` values at or below lo; ``n_hi`` at or above hi. Newton
    steps in (mu, log sigma) with a finite-difference Hessian, each step capped
    (at most 1 in log sigma and 5 sigma in mu) and halved until the likelihood
    does not fall.
    """
    mu = mean_e
    tau = 0.5 * math.log(var_e) if var_e > 0 else 0.0
    args = (n_e, mean_e, var_e, n_lo, n_hi, lo, hi)
    ll = _loglik(mu, tau, *args)
    for _ in range(500):
        g = _gradient(mu, tau, *args)
        eps = 1e-6
        h = np.empty((2, 2))
        h[:, 0] = (_gradient(mu + eps, tau, *args) - _gradient(mu - eps, tau, *args)) / (2 * eps)
        h[:, 1] = (_gradient(mu, tau + eps, *args) - _gradient(mu, tau - eps, *args)) / (2 * eps)
        try:
            step = -np.linalg.solve(h, g)
        except np.linalg.LinAlgError:
            step = g.copy()
        if not np.all(np.isfinite(step)) or step @ g <= 0:
            step = g / (np.abs(g).max() + 1.0)
        scale = max(abs(step[0]) / (5.0 * math.exp(tau)), abs(step[1]), 1.0)
        step = step / scale
        t = 1.0
        while t > 1e-12:
            cand_mu, cand_tau = mu + t * step[0], tau + t * step[1]
            cand = _loglik(cand_mu, cand_tau, *args)
            if cand >= ll:
                break
            t *= 0.5
        if t <= 1e-12:
            break
        moved = abs(t * step[0]) + abs(t * step[1])
        mu, tau, ll = cand_mu, cand_tau, cand
        if moved < 1e-13 * (1.0 + abs(mu)):
            break
    return mu, math.exp(tau)


@F.pandas_udf(T.StructType([T.StructField("mean", T.DoubleType()), T.StructField("sd", T.DoubleType())]))
def censored_fit_udf(
    n_e: pd.Series, mean_e: pd.Series, var_e: pd.Series, n_lo: pd.Series, n_hi: pd.Series, ok: pd.Series
) -> pd.DataFrame:
    """Per device row: the censored-normal fit, or nulls when it is not defined."""
    means, sds = [], []
    for ne, me, ve, nl, nh, good in zip(n_e, mean_e, var_e, n_lo, n_hi, ok):
        if not good or pd.isna(good):
            means.append(None)
            sds.append(None)
            continue
        mu, sigma = censored_normal_fit(int(ne), float(me), float(ve), int(nl), int(nh))
        means.append(mu)
        sds.append(sigma)
    return pd.DataFrame({"mean": means, "sd": sds})


def fit_profiles(readings: DataFrame) -> DataFrame:
    """Learned profile per device: readings, mean and deviation of each measure.

    Humidity is null when fewer than two distinct values lie strictly inside
    (0, 100); the other measures are null without values.
    """
    stats = profile_stats(readings)
    fit = censored_fit_udf(
        "humd_exact", "humd_exact_mean", "humd_exact_var", "humd_low", "humd_high",
        F.coalesce(F.col("humd_fit_ok"), F.lit(False)),
    )
    return stats.withColumn("humd_fit", fit).select(
        "device", "readings", "temp_mean", "temp_sd",
        F.col("humd_fit.mean").alias("humd_mean"), F.col("humd_fit.sd").alias("humd_sd"),
        "pres_mean", "pres_sd", "temp_values", "humd_values", "pres_values",
    )


def drift(learned: DataFrame, nominal: DataFrame) -> DataFrame:
    """Per device and measure: nominal and learned profile, and the z-score of
    the learned mean against the nominal one (null when the nominal sd is 0)."""
    both = join_small(learned, nominal.select(
        "device", *[F.col(f"{m}_{s}").alias(f"nominal_{m}_{s}") for m in ("temp", "humd", "pres") for s in ("mean", "sd")]
    ), "device")
    rows = F.array(*[
        F.struct(
            F.lit(m).alias("measure"),
            F.col(f"nominal_{m}_mean").alias("nominal_mean"),
            F.col(f"nominal_{m}_sd").alias("nominal_sd"),
            F.col(f"{m}_mean").alias("learned_mean"),
            F.col(f"{m}_sd").alias("learned_sd"),
            F.col(f"{m}_values").alias("values"),
        )
        for m in ("temp", "humd", "pres")
    ])
    long = both.select("device", F.inline(rows)).where(F.col("learned_mean").isNotNull())
    z = F.when(
        F.col("nominal_sd") != 0,
        (F.col("learned_mean") - F.col("nominal_mean")) / (F.col("nominal_sd") / F.sqrt(F.col("values"))),
    )
    return long.select(
        "device", "measure", "nominal_mean", "nominal_sd", "learned_mean", "learned_sd", "values", z.alias("z")
    )
