"""Results stay whole and exact when one asset and one group of copies dominate.

The rows are invented: a hot asset with many ticks a day, one tick stored
hundreds of times, revisions, NaN values and a cold asset.
"""

import datetime as dt
import math
import random

import pandas as pd
import pytest

from tidemark.operators import history as H
from tidemark.operators import stablecoins as S

DAY = 86_400_000
START = 1_656_633_600_000


def _rows():
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for d in range(12):
        for k in range(40):
            ms = START + d * DAY + k * 1_800_000 + rnd.randrange(1000)
            price = rnd.choice([rnd.uniform(10, 20), float("nan"), None]) if k % 7 == 3 else rnd.uniform(10, 20)
            cap = rnd.uniform(1000, 2000)
            vol = rnd.choice([0.0, rnd.uniform(1, 5)])
            fetched = base + dt.timedelta(minutes=rnd.randrange(10_000))
            rows.append(("hot", ms, price, cap, vol, "", fetched))
            if k % 9 == 0:  # a revision fetched later with other values
                rows.append(("hot", ms, rnd.uniform(10, 20), rnd.uniform(1000, 2000), 1.0, "",
                             fetched + dt.timedelta(days=1)))
        rows.append(("cold", START + d * DAY, 1.0 + d / 100, 500.0 + d, 2.0, "", base))
    copy = rows[5]
    rows.extend([copy] * 400)  # one group of exact copies larger than all cold rows
    rnd.shuffle(rows)
    return rows


def _brute_force(rows):
    df = pd.DataFrame(rows, columns=["asset", "unix_ms", "price", "market_cap", "volume", "utc", "fetched_at"])
    df = df.sort_values(["asset", "unix_ms", "fetched_at"]).drop_duplicates(["asset", "unix_ms"], keep="last")
    for c in ("price", "market_cap", "volume"):
        df[c] = df[c].astype(float).where(df[c].astype(float).apply(lambda v: v is not None and math.isfinite(v)))
    df = df.sort_values(["asset", "unix_ms"])
    df["supply"] = (df.market_cap / df.price).where(df.price != 0)
    prev_supply = df.groupby("asset").supply.shift()
    prev_vol = df.groupby("asset").volume.shift()
    df["supply_change"] = ((df.supply - prev_supply) / prev_supply).where(prev_supply != 0)
    df["volume_change"] = ((df.volume - prev_vol) / prev_vol).where(prev_vol != 0)
    df["date"] = pd.to_datetime(df.unix_ms // DAY * DAY, unit="ms").dt.date
    return df.drop_duplicates(["asset", "date"], keep="first")


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-12)


@pytest.mark.parametrize("partitions", [1, 5])
def test_daily_and_tick_changes_match_brute_force(spark, partitions):
    rows = _rows()
    ticks = spark.createDataFrame(
        rows, "asset string, unix_ms bigint, price double, market_cap double, volume double, utc string, fetched_at timestamp"
    ).repartition(partitions)
    expected = _brute_force(rows).set_index(["asset", "date"])
    daily = {(r.asset, r.date): r for r in H.coin_daily(ticks).collect()}
    metrics = {(r.asset, r.date): r for r in S.tick_metrics(H.coin_day_bounds(ticks)).collect()}
    assert set(daily) == set(expected.index) == set(metrics)
    for key, row in expected.iterrows():
        assert daily[key].unix_ms == row.unix_ms
        for c in ("price", "market_cap", "volume"):
            assert _same(daily[key][c], None if pd.isna(row[c]) else row[c]), (key, c)
        for c in ("supply", "supply_change", "volume_change"):
            assert _same(metrics[key][c], None if pd.isna(row[c]) else row[c]), (key, c)
