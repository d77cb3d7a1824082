"""Rule, anomaly and return-analytics jobs against their SQL statements."""

import pytest

from tidemark.plans import anomalies, returns
from tests.conftest import data_folder

CASES = [
    ("rule_bindings", anomalies.rule_bindings, ["metric"]),
    ("anomaly_report", anomalies.anomaly_report, ["metric"]),
    ("alert_outbox", anomalies.alert_outbox, ["recipient"]),
    ("sigma_anomalies", returns.sigma_anomalies, ["source", "asset"]),
    ("return_volatility", returns.return_volatility, ["source", "asset", "lookback"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_bound(spark, scale):
    import math

    folder = data_folder(scale)
    got = returns.return_quantiles_approx(spark, folder).toPandas()
    r = returns.daily_returns(spark, folder).where("rate_of_return is not null").toPandas()
    assert len(got) == r.groupby(["source", "asset"]).ngroups
    for row in got.itertuples():
        values = sorted(r[(r.source == row.source) & (r.asset == row.asset)].rate_of_return)
        n = len(values)
        assert row.n == n
        for name, q in returns.QUANTILES.items():
            v = getattr(row, name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (name, v)
            target = math.ceil(q * n)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1
