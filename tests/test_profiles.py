"""Learned profiles, the censored humidity fit, drift, and simulated readings."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyvane.operators.profiles import censored_normal_fit, drift, fit_profiles


def _log_cdf(z):
    """log Phi(z) for an array, with the tail asymptote where erfc underflows."""
    z = np.asarray(z, dtype=float)
    out = np.empty_like(z)
    tail = z < -30
    mid = ~tail
    out[mid] = np.log(0.5 * np.vectorize(math.erfc)(-z[mid] / math.sqrt(2)))
    zt = z[tail]
    out[tail] = -0.5 * zt * zt - np.log(-zt) - 0.5 * math.log(2 * math.pi)
    return out


def brute_force_fit(values, lo=0.0, hi=100.0):
    """Censored-normal MLE by a wide grid over (mu, log sigma), then zooming in."""
    v = np.asarray(values, dtype=float)
    exact = v[(v != lo) & (v != hi)]
    n_lo, n_hi = int((v == lo).sum()), int((v == hi).sum())

    def ll(mu, tau):
        s = np.exp(tau)
        out = -len(exact) * tau - ((exact[None, :] - mu[:, None]) ** 2).sum(axis=1) / (2 * s * s)
        if n_lo:
            out = out + n_lo * _log_cdf((lo - mu) / s)
        if n_hi:
            out = out + n_hi * _log_cdf((mu - hi) / s)
        return out

    mu_c, tau_c, span_mu, span_tau = 50.0, math.log(30.0), 400.0, 6.0
    for _ in range(60):
        m, t = np.meshgrid(np.linspace(mu_c - span_mu, mu_c + span_mu, 41),
                           np.linspace(tau_c - span_tau, tau_c + span_tau, 41))
        m, t = m.ravel(), t.ravel()
        best = int(np.argmax(ll(m, t)))
        mu_c, tau_c = m[best], t[best]
        span_mu, span_tau = span_mu / 2.5, span_tau / 2.5
    return mu_c, math.exp(tau_c)


def test_censored_fit_matches_brute_force():
    rng = np.random.default_rng(7)
    raw = rng.normal(80.0, 18.0, 3000)
    clamped = np.clip(raw, 0.0, 100.0)
    exact = clamped[(clamped > 0) & (clamped < 100)]
    mu, sigma = censored_normal_fit(len(exact), exact.mean(), exact.var(), int((clamped == 0).sum()), int((clamped == 100).sum()))
    bmu, bsigma = brute_force_fit(clamped)
    assert abs(mu - bmu) / abs(bmu) < 1e-4 and abs(sigma - bsigma) / bsigma < 1e-4
    assert abs(mu - 80.0) < 2.0 and abs(sigma - 18.0) < 2.0


def test_uncensored_fit_is_sample_moments():
    values = np.array([10.0, 20.0, 35.0, 41.0])
    mu, sigma = censored_normal_fit(4, values.mean(), values.var(), 0, 0)
    assert mu == pytest.approx(values.mean(), rel=1e-9) and sigma == pytest.approx(values.std(), rel=1e-7)


def test_fit_profiles_per_device(spark):
    # Made-up readings: device "a" has clamped humidity, "b" one interior value only.
    rng = np.random.default_rng(3)
    hum = np.clip(rng.normal(90, 15, 400), 0, 100)
    rows = [("a", float(h), float(t), 1000.0 + i % 3) for i, (h, t) in enumerate(zip(hum, rng.normal(50, 5, 400)))]
    rows += [("b", 50.0, 1.0, float("nan")), ("b", 100.0, 3.0, None), ("b", float("nan"), None, 2.0), (None, 5.0, 5.0, 5.0)]
    df = spark.createDataFrame(rows, "device string, humd double, temp double, pres double").withColumn(
        "event_time", F.current_timestamp())
    got = {r.device: r for r in fit_profiles(df).collect()}
    assert set(got) == {"a", "b"}
    a = got["a"]
    exact = hum[(hum > 0) & (hum < 100)]
    mu, sigma = brute_force_fit(hum)
    assert a.humd_mean == pytest.approx(mu, rel=1e-4) and a.humd_sd == pytest.approx(sigma, rel=1e-4)
    assert a.temp_sd == pytest.approx(float(np.std([r[2] for r in rows[:400]])), rel=1e-9)
    b = got["b"]
    assert b.readings == 3 and b.humd_mean is None and b.temp_mean == 2.0 and b.temp_sd == 1.0
    assert b.pres_mean == 2.0 and b.humd_values == 2 and len(exact) > 0


def test_drift_z_scores(spark):
    learned = spark.createDataFrame(
        [("a", 10.0, 2.0, 50.0, 5.0, None, None, 100, 100, 0)],
        "device string, temp_mean double, temp_sd double, humd_mean double, humd_sd double, pres_mean double, pres_sd double, temp_values long, humd_values long, pres_values long",
    )
    nominal = spark.createDataFrame([("a", 9.0, 5.0, 50.0, 0.0, 1000.0, 1.0), ("z", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
                                    "device string, temp_mean double, temp_sd double, humd_mean double, humd_sd double, pres_mean double, pres_sd double")
    got = {r.measure: r for r in drift(learned, nominal).collect()}
    assert set(got) == {"temp", "humd"}
    assert got["temp"].z == pytest.approx((10.0 - 9.0) / (5.0 / 10.0))
    assert got["humd"].z is None


def test_censored_fit_with_few_exact_values_and_repeats():
    # Two readings and three clamped at 100, each repeated ten times: the same
    # maximum as without the repeats.
    sd = math.sqrt(625.6305595472907)
    values = [74.8077652070217 - sd, 74.8077652070217 + sd] * 10 + [100.0] * 30
    exact = np.array(values[:20])
    mu, sigma = censored_normal_fit(20, exact.mean(), exact.var(), 0, 30)
    small = censored_normal_fit(2, exact.mean(), exact.var(), 0, 3)
    bmu, bsigma = brute_force_fit(values)
    assert mu == pytest.approx(bmu, rel=1e-4) and sigma == pytest.approx(bsigma, rel=1e-4)
    assert mu == pytest.approx(small[0], rel=1e-9) and sigma == pytest.approx(small[1], rel=1e-9)


@pytest.mark.parametrize("seed", range(12))
def test_censored_fit_on_small_random_samples(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(3, 40))
    values = np.clip(rng.normal(rng.uniform(-20, 120), rng.uniform(1, 60), n), 0, 100)
    exact = values[(values > 0) & (values < 100)]
    if len(np.unique(exact)) < 2:
        return
    mu, sigma = censored_normal_fit(len(exact), exact.mean(), exact.var(), int((values == 0).sum()), int((values == 100).sum()))
    bmu, bsigma = brute_force_fit(values)
    assert math.isfinite(mu) and sigma > 0
    assert mu == pytest.approx(bmu, rel=1e-4, abs=1e-3) and sigma == pytest.approx(bsigma, rel=1e-4)
