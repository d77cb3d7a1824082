"""Moments of all pairs of a market against a plain calculation (returns are made up)."""

import datetime as dt
import random

import numpy as np
import pytest

from tidemark.operators import pairs
from tidemark.operators.pairs import market_pair_moments

START = dt.date(1969, 6, 1)
SCHEMA = "source string, asset string, date date, x double"


def _series():
    rnd = random.Random(3)
    days = {
        "always": range(900),
        "gaps": [d for d in range(900) if rnd.random() < 0.4],
        "ended": range(0, 200),
        "ended-too": range(50, 120),  # shares days with "ended" only far back
        "new": range(890, 900),
        "flat": range(400, 900),
        "once": [700],
    }
    return {name: {d: 0.25 if name == "flat" else rnd.gauss(0, 0.05) for d in ds} for name, ds in days.items()}


@pytest.mark.parametrize("block", [7, 128])
def test_every_pair_uses_its_latest_shared_days(spark, block):
    series = _series()
    rows = [("coin", name, START + dt.timedelta(days=d), x) for name, xs in series.items() for d, x in xs.items()]
    random.Random(1).shuffle(rows)
    got = {(r.asset_a, r.asset_b): r for r in market_pair_moments(spark.createDataFrame(rows, SCHEMA), 30, block).collect()}
    want = {}
    for a in series:
        for b in series:
            shared = sorted(series[a].keys() & series[b].keys())[-30:]
            if a < b and shared:
                want[a, b] = np.array([[series[a][d] for d in shared], [series[b][d] for d in shared]])
    assert set(got) == set(want)
    assert got["ended", "ended-too"].observations == 30
    for pair, values in want.items():
        r = got[pair]
        cov = np.cov(values, bias=True)
        assert r.observations == values.shape[1]
        assert np.allclose([r.var_x, r.cov, r.var_y], [cov[0, 0], cov[0, 1], cov[1, 1]], atol=1e-14)
    assert got["always", "flat"].var_y == 0.0


def test_no_returns_give_no_pairs(spark):
    assert market_pair_moments(spark.createDataFrame([], SCHEMA), 30).count() == 0


def test_groups_of_series_meet_and_weak_pairs_stay_behind(spark, monkeypatch):
    """Series dealt into many groups give each pair once; only pairs that reach both limits are handed on."""
    monkeypatch.setattr(pairs, "GROUP_SERIES", 7)
    rng = np.random.default_rng(5)
    market = rng.normal(0, 0.05, 60)
    series = {f"s{n:02d}": market * (n % 3) + rng.normal(0, 0.03, 60) for n in range(40)}
    rows = [("coin", name, START + dt.timedelta(days=d), float(x)) for name, xs in series.items() for d, x in enumerate(xs[: 20 + len(xs) * (name != "s07")])]
    found = market_pair_moments(spark.createDataFrame(rows, SCHEMA), 50, least_observations=30, least_correlation=0.8).collect()
    names = [name for name in series if name != "s07"]
    want = {(a, b) for a in names for b in names if a < b and np.corrcoef(series[a][-50:], series[b][-50:])[0, 1] >= 0.8}
    assert want and len(found) == len(want)
    assert {(r.asset_a, r.asset_b) for r in found} == want
