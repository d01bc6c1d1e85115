"""The conversion regression matches an independent Newton solve of the same penalised objective."""

import datetime as dt
import os

import numpy as np
import pytest

from builders import journey, ts
from funnelspark.operators import attribution
from funnelspark.sources.tables import load_tables


def newton_fit(x, y, iters=100):
    """Minimise sum of log-loss + 0.5 * |w|^2 (intercept free) by Newton's method."""
    n, k = x.shape
    a = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(k + 1)
    penal = np.eye(k + 1)
    penal[k, k] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-a @ beta))
        grad = a.T @ (p - y) + penal @ beta
        hess = a.T @ (a * (p * (1 - p))[:, None]) + penal
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_coefficients_match_newton(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    feats = attribution.conversion_features(t.contacts, t.opportunities, t.touchpoints)
    pdf = feats.toPandas()
    x = pdf[list(attribution.FEATURES)].to_numpy(dtype=float)
    y = pdf["converted"].to_numpy(dtype=float)
    expected = newton_fit(x, y)
    got = attribution.fit_conversion_model(feats)
    assert got is not None
    fitted = np.array([got[f] for f in attribution.FEATURES] + [got["intercept"]])
    assert np.allclose(fitted, expected, atol=1e-4, rtol=1e-4), (fitted, expected)


def test_data_driven_splits_all_won_revenue(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    dd = attribution.data_driven(t.contacts, t.opportunities, t.touchpoints).collect()
    from funnelspark.operators import prepare
    won = prepare.won_deals(t.contacts, t.opportunities).agg({"amount": "sum"}).first()[0]
    assert abs(sum(r["attributed_revenue"] for r in dd) - won) < 0.01 * len(dd) + 1e-6
    assert {r["model"] for r in dd} == {"data_driven"}


def test_flagged_channels_take_part_without_touches(spark):
    tables = journey(spark, [("Email", ts(1, 1)), ("Direct", ts(1, 2))], 1000.0, dt.date(2024, 2, 1))
    fitted = {"paid_search": 0.1, "events": -0.2, "webinar": 0.0, "email": 0.3, "_positives": 10}
    got = {r["channel"]: r["attributed_revenue"] for r in attribution.data_driven(*tables, fitted).collect()}
    assert got == {"Paid_Search": 100.0, "Events": 200.0, "Webinar": 0.0, "Email": 300.0, "Direct": 400.0}


def damped_newton(x, y, w, iters=200):
    """Newton with step halving on sum w·log-loss + 0.5·|β|², an independent check of the fit."""
    n, k = x.shape
    a = np.hstack([x, np.ones((n, 1))])
    penal = np.eye(k + 1)
    penal[k, k] = 0.0

    def objective(beta):
        eta = a @ beta
        return float(np.sum(w * (np.logaddexp(0.0, eta) - y * eta)) + 0.5 * beta @ penal @ beta)

    beta = np.zeros(k + 1)
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(a @ beta)))
        grad = a.T @ (w * (p - y)) + penal @ beta
        hess = a.T @ (a * (w * p * (1 - p))[:, None]) + penal
        step = np.linalg.solve(hess, grad)
        t = 1.0
        while objective(beta - t * step) > objective(beta) and t > 1e-8:
            t /= 2
        beta = beta - t * step
        if np.max(np.abs(t * step)) < 1e-12:
            break
    return beta


def test_nearly_separable_features_converge(spark):
    # Made-up training rows: conversion almost fully decided by the webinar flag and long journeys.
    rng = np.random.default_rng(3)
    rows = []
    for cid in range(600):
        touches = int(rng.integers(1, 60))
        webinar = int(rng.random() < 0.3)
        converted = int(webinar == 1 and touches > 20) if rng.random() > 0.02 else 1 - int(webinar == 1)
        rows.append((cid, touches, int(rng.integers(1, 6)), int(rng.random() < 0.5), int(rng.random() < 0.2),
                     webinar, int(rng.random() < 0.4), converted))
    feats = spark.createDataFrame(rows, "contact_id long, touch_count long, distinct_channels long, paid_search int, "
                                        "events int, webinar int, email int, converted int")
    x = np.array([r[1:7] for r in rows], dtype=float)
    y = np.array([r[7] for r in rows], dtype=float)
    expected = damped_newton(x, y, np.ones(len(rows)))
    got = attribution.fit_conversion_model(feats)
    fitted = np.array([got[f] for f in attribution.FEATURES] + [got["intercept"]])
    assert np.allclose(fitted, expected, atol=1e-5, rtol=1e-5), (fitted, expected)
    assert got["_positives"] == int(y.sum())
    with pytest.raises(RuntimeError):
        attribution.fit_conversion_model(feats, max_iter=2)


def test_single_label_class_gives_no_model(spark):
    # Made-up rows where nobody converted.
    feats = spark.createDataFrame([(1, 3, 2, 1, 0, 0, 1, 0), (2, 1, 1, 0, 0, 0, 0, 0)],
                                  "contact_id long, touch_count long, distinct_channels long, paid_search int, "
                                  "events int, webinar int, email int, converted int")
    assert attribution.fit_conversion_model(feats) is None
    assert attribution.fit_conversion_model(feats.limit(0)) is None
