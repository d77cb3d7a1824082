"""Property tests on generated tick sets (all values invented by the generator)."""

import datetime as dt
import math

import numpy as np

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import drawdown as D
from tidemark.operators import history as H

DAY = 86_400_000
START = 1_656_633_600_000
FETCHED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

prices = st.one_of(st.floats(min_value=0.01, max_value=1e6), st.just(float("nan")), st.none(), st.just(0.0))
ticks = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 6), st.integers(0, 3), prices, st.integers(0, 2)),
    min_size=1, max_size=40,
)


def _brute(rows):
    versions = {}
    for asset, day, slot, price, version in rows:
        key = (asset, START + day * DAY + slot * 3_600_000)
        if key not in versions or version >= versions[key][0]:
            versions[key] = (version, price)
    first = {}
    for (asset, ms), (_, price) in sorted(versions.items()):
        day = ms // DAY
        if (asset, day) not in first:
            clean = None if price is None or not math.isfinite(price) else price
            first[(asset, day)] = clean
    out = {}
    for asset in {a for a, _ in first}:
        days = sorted(d for a, d in first if a == asset)
        series = [first[(asset, d)] for d in days]
        known = [p for p in series if p is not None]
        ath = max(known) if known else None
        current = series[-1]
        dd = None
        if current is not None and ath not in (None, 0.0):
            dd = float(np.rint((1 - current / ath) * 1000) / 1000)
        out[asset] = (current, ath, dd)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ticks)
def test_drawdown_matches_brute_force_and_stays_in_unit_interval(spark, rows):
    # Versions of one tick differ by fetch time; equal versions are made equal rows.
    canon = {}
    for asset, day, slot, price, version in rows:
        canon[(asset, day, slot, version)] = price
    rows = [(a, d, s, p, v) for (a, d, s, v), p in canon.items()]
    df = spark.createDataFrame(
        [(a, START + d * DAY + s * 3_600_000, p, 1.0, 1.0, "", FETCHED + dt.timedelta(hours=v))
         for a, d, s, p, v in rows],
        "asset string, unix_ms bigint, price double, market_cap double, volume double, utc string, fetched_at timestamp",
    )
    got = {r.asset: (r.current_price, r.ath_price, r.percent_drawdown)
           for r in D.current_drawdown(H.coin_daily(df)).collect()}
    want = _brute(rows)
    assert set(got) == set(want)
    for asset, (current, ath, dd) in got.items():
        w = want[asset]
        assert current == w[0] and ath == w[1]
        if dd is None or w[2] is None:
            assert dd is None and w[2] is None
        else:
            assert math.isclose(dd, w[2], abs_tol=1e-12)
            if current > 0:
                assert 0.0 <= dd <= 1.0
