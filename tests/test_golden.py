"""Hand-worked cases on small invented inputs, plus order-independence properties.

All rows below are made up for the tests.
"""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators import drawdown as D
from tidemark.operators import history as H
from tidemark.operators import pairs as P
from tidemark.operators import rules as R
from tidemark.operators import stablecoins as S
from tidemark.operators.calendar import align_to_anchor
from tidemark.operators.series import last_row
from tidemark.sources import payloads as PL

TICK_SCHEMA = "asset string, unix_ms bigint, price double, market_cap double, volume double, utc string, fetched_at timestamp"
FETCHED = dt.datetime(2022, 8, 1, tzinfo=dt.timezone.utc)
TICKS = [
    ("big", 1656633600000, 100.0, 1000.0, 10.0),
    ("big", 1656720000000, 200.0, 2200.0, 20.0),
    ("big", 1656763200000, 400.0, 4800.0, 40.0),
    ("big", 1656806400000, 150.0, 2250.0, 30.0),
    ("big", 1656849600000, 50.0, 750.0, 5.0),
    ("peg", 1656720000000, 1.0, 500.0, 0.0),
    ("peg", 1656806400000, 1.0, 750.0, 8.0),
    ("peg", 1656892800000, 1.0, 600.0, 4.0),
]


@pytest.fixture()
def ticks(spark):
    rows = [(a, ms, p, c, v, "", FETCHED) for a, ms, p, c, v in TICKS]
    # An older version of one tick, and an exact copy of another: both must not matter.
    rows.append(("big", 1656720000000, 999.0, 1.0, 1.0, "", FETCHED - dt.timedelta(days=1)))
    rows.append(rows[0])
    return spark.createDataFrame(rows, TICK_SCHEMA)


def _by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_first_tick_of_day_drives_drawdown(ticks):
    daily = H.coin_daily(ticks)
    got = _by(D.current_drawdown(daily), "asset")[("big",)]
    assert (got.current_price, got.ath_price, got.percent_drawdown) == (150.0, 200.0, 0.25)


def test_returns_use_the_previous_daily_row(ticks):
    daily = H.coin_daily(ticks).withColumn("source", F.lit("coin"))
    returns = H.daily_returns(daily).where("asset = 'big'").orderBy("date").collect()
    assert [r.rate_of_return for r in returns] == [None, 1.0, -0.25]


def test_supply_change_is_against_the_previous_tick(ticks):
    metrics = _by(S.tick_metrics(H.coin_day_bounds(ticks)), "asset", "date")
    big = [metrics[("big", dt.date(2022, 7, d))] for d in (1, 2, 3)]
    assert [r.supply for r in big] == [10.0, 11.0, 15.0]
    assert big[0].supply_change is None
    assert math.isclose(big[1].supply_change, 0.1) and math.isclose(big[2].supply_change, 0.25)
    assert [r.volume_change for r in big] == [None, 1.0, -0.25]
    peg = [metrics[("peg", dt.date(2022, 7, d))] for d in (2, 3, 4)]
    assert [r.volume_change for r in peg] == [None, None, -0.5]


def test_alignment_keeps_only_anchor_dates(ticks):
    daily = H.coin_daily(ticks)
    aligned = _by(align_to_anchor(daily, "big", ["price"]), "asset", "date")
    assert sorted(d for a, d in aligned if a == "peg") == [dt.date(2022, 7, d) for d in (1, 2, 3)]
    assert [aligned[("peg", dt.date(2022, 7, d))].price for d in (1, 2, 3)] == [None, 1.0, 1.0]


def test_summary_takes_each_coins_own_latest_day(ticks):
    metrics = S.tick_metrics(H.coin_day_bounds(ticks))
    latest = _by(last_row(metrics, ["asset"], "date", ["price"]), "asset")
    assert latest[("big",)].date == dt.date(2022, 7, 3) and latest[("peg",)].date == dt.date(2022, 7, 4)


def test_basket_ratio_needs_every_member(spark, ticks):
    metrics = S.tick_metrics(H.coin_day_bounds(ticks))
    basket = spark.createDataFrame([("peg",)], "asset string")
    got = S.basket_ratio(metrics, "big", basket).orderBy("date").collect()
    assert [r.ssr for r in got] == [None, 4.4, 3.0]


def test_anchor_without_rows_gives_no_rows(ticks):
    daily = H.coin_daily(ticks)
    assert align_to_anchor(daily, "missing", ["price"]).count() == 0


@pytest.fixture()
def returns(spark):
    days = [dt.date(2022, 7, d) for d in range(1, 6)]
    a = [0.01, 0.02, 0.03, 0.04, 0.05]
    b = [0.04, 0.01, None, 0.03, 0.02]
    rows = []
    for i, d in enumerate(days):
        rows.append(("A", d, a[i]))
        if b[i] is not None:
            rows.append(("B", d, b[i]))
        rows.append(("C", d, 0.0))
    return spark.createDataFrame(rows, "asset string, date date, x double")


def test_correlation_windows_count_shared_rows(returns):
    left = returns.withColumnRenamed("asset", "asset_a")
    right = returns.withColumnRenamed("asset", "asset_b").withColumnRenamed("x", "y")
    paired = P.pair_join(left, right, ["asset_a"], ["asset_b"], ordered=True)
    m = P.latest_window_moments(paired, ["asset_a", "asset_b"], [2, 3, 7])
    stats = m.select("asset_a", "asset_b", "lookback", "observations",
                     P.pearson(F.col("cov"), F.col("var_x"), F.col("var_y")).alias("r"))
    got = _by(stats, "asset_a", "asset_b", "lookback")
    assert math.isclose(got[("A", "B", 2)].r, -1.0)
    assert math.isclose(got[("A", "B", 3)].r, 0.654654, abs_tol=1e-6)
    assert math.isclose(got[("A", "B", 7)].r, -0.282843, abs_tol=1e-6)
    assert got[("A", "B", 7)].observations == 4
    assert got[("A", "C", 7)].r is None and got[("B", "C", 7)].r is None


def test_rule_modes(spark):
    series = spark.createDataFrame(
        [("p", "fixed_eq", 0, "x", 0.8), ("p", "fixed_gt", 0, "x", 0.801), ("p", "fixed_null", 0, "x", None)]
        + [("p", "spike", i, f"d{i}", v) for i, v in enumerate([0.0, 0.0, 0.0, 0.0, 0.0, -6.0])],
        "source string, series string, position int, label string, value double",
    )
    rules = spark.createDataFrame(
        [
            ("r1", "p", "fixed_eq", False, "fixed", 0.8, None, None, "equal is no breach"),
            ("r2", "p", "fixed_gt", False, "fixed", 0.8, None, None, "above"),
            ("r3", "p", "fixed_null", False, "fixed", 0.8, None, None, "missing level"),
            ("r4", "p", "spike", True, "sigma_literal", None, None, None, "sigma as written"),
            ("r5", "p", "spike", True, "sigma", None, -1, None, "latest value"),
            ("r6", "p", "nothing", True, "fixed", 0.1, None, None, "unbound"),
        ],
        "metric string, source string, series string, is_column boolean, mode string, "
        "threshold double, position int, label string, description string",
    )
    got = _by(R.evaluate(R.bind_rules(rules, series)), "metric")
    assert not got[("r1",)].is_anomaly and got[("r2",)].is_anomaly and not got[("r3",)].is_anomaly
    assert math.isclose(got[("r4",)].current_level, 2.449490, abs_tol=1e-6)
    assert math.isclose(got[("r4",)].threshold, 4.898979, abs_tol=1e-6)
    assert not got[("r4",)].is_anomaly
    assert got[("r5",)].current_level == -6.0 and got[("r5",)].is_anomaly
    assert got[("r6",)].current_level is None and not got[("r6",)].is_anomaly


def test_alerts_merge_addresses_and_sort_names(spark):
    report = spark.createDataFrame(
        [("zeta", True), ("Alpha", True), ("beta", False), ("éclair", True)], "metric string, is_anomaly boolean"
    )
    # Invented addresses.
    recipients = spark.createDataFrame(
        [(" Ops@X.invalid", True), ("ops@x.invalid\t", True), ("old@x.invalid", False), ("b@x.invalid", True)],
        "recipient string, active boolean",
    )
    got = R.compose_alerts(report, recipients, "s@x.invalid", "Subj", "Fired: ", "Footer", "Bye").collect()
    assert sorted(r.recipient for r in got) == ["b@x.invalid", "ops@x.invalid"]
    assert {r.body for r in got} == {"Fired: Alpha, zeta, éclair\n\nFooter\nBye"}
    quiet = report.withColumn("is_anomaly", F.lit(False))
    assert R.compose_alerts(quiet, recipients, "s", "t", "i", "f", "g").count() == 0


def test_coin_payload_keeps_timestamps_in_all_three_arrays(spark):
    body = json.dumps({
        "prices": [[1656633600999, 1.5], [1656720000000, 2.0], [1656806400000, 2.5]],
        "market_caps": [[1656633600999, 15], [1656720000000, None], [1656806400000, 25]],
        "total_volumes": [[1656633600999, 3], [1656720000000, 4]],
    })
    # Invented payloads, including an error body, an empty object and a cut-short body.
    payloads = spark.createDataFrame(
        [(1, "c", dt.datetime(2022, 7, 3), 200, body), (2, "d", dt.datetime(2022, 7, 3), 429, '{"error": "rate limited"}'),
         (3, "e", dt.datetime(2022, 7, 3), 200, "{}"), (4, "f", dt.datetime(2022, 7, 3), 200, body[:40])],
        "fetch_id long, asset string, requested_at timestamp, http_status int, body string",
    )
    rows = PL.coin_rows(PL.coin_points(payloads)).orderBy("unix_ms").collect()
    assert [(r.unix_ms, r.price, r.market_cap, r.volume) for r in rows] == [
        (1656633600999, 1.5, 15.0, 3.0), (1656720000000, 2.0, None, 4.0)]
    reasons = {r.fetch_id: r.reason for r in payloads.select(
        "fetch_id", PL.rejection_reason(F.col("http_status"), F.col("body"), "coin").alias("reason")).collect()}
    assert reasons == {1: None, 2: "http_error", 3: "missing_data", 4: "unparseable"}


def test_results_do_not_depend_on_row_order_or_partitioning(spark, ticks):
    base = sorted(tuple(r) for r in H.coin_daily(ticks).collect())
    for n in (1, 3, 7):
        shuffled = ticks.orderBy(F.rand(n)).repartition(n)
        assert sorted(tuple(r) for r in H.coin_daily(shuffled).collect()) == base


def test_matrix_is_symmetric_and_bounded(spark, returns):
    from tidemark.plans.correlation import correlation_long

    members = spark.createDataFrame([(i, a) for i, a in enumerate("ABC")], "position int, asset string")
    long = _by(correlation_long(returns, members, [2, 3, 7]), "lookback", "asset_a", "asset_b")
    for (lb, a, b), row in long.items():
        assert long[(lb, b, a)].correlation == row.correlation
        if row.correlation is not None:
            assert -1.0 <= row.correlation <= 1.0
        if a == b:
            assert row.correlation == 1.0 and row.observations is None
    assert len(long) == 3 * 9


def test_rule_entry_choice_edges(spark):
    # Invented series: a repeated label, and a series of three entries.
    series = spark.createDataFrame(
        [("p", "s", 0, "x", 1.0), ("p", "s", 1, "y", 2.0), ("p", "s", 2, "x", 3.0)],
        "source string, series string, position int, label string, value double",
    )
    rules = spark.createDataFrame(
        [
            ("dup", "p", "s", False, "fixed", 0.0, None, "x", "first of a repeated label"),
            ("neg", "p", "s", False, "fixed", 0.0, -2, None, "second from the end"),
            ("far", "p", "s", False, "fixed", 0.0, -4, None, "before the start"),
            ("nolabel", "p", "s", False, "fixed", 0.0, None, "z", "label not on the page"),
            ("last", "p", "s", False, "fixed", 0.0, None, None, "no label, no position"),
            ("odd", "p", "s", False, "unknown", 0.0, 0, None, "unknown mode"),
        ],
        "metric string, source string, series string, is_column boolean, mode string, "
        "threshold double, position int, label string, description string",
    )
    bound = _by(R.bind_rules(rules, series), "metric")
    assert (bound[("dup",)].selected_label, bound[("dup",)].entry_value) == ("x", 1.0)
    assert (bound[("neg",)].selected_label, bound[("neg",)].entry_value) == ("y", 2.0)
    assert bound[("far",)].selected_label is None and bound[("far",)].bound
    assert bound[("nolabel",)].entry_value is None and bound[("nolabel",)].entries == 3
    assert bound[("last",)].entry_value == 3.0
    report = _by(R.evaluate(R.bind_rules(rules, series)), "metric")
    assert report[("odd",)].current_level is None and not report[("odd",)].is_anomaly
    assert report[("far",)].current_level is None and not report[("far",)].is_anomaly


def test_no_active_recipient_gives_no_messages(spark):
    report = spark.createDataFrame([("r", True)], "metric string, is_anomaly boolean")
    # An invented, inactive address.
    recipients = spark.createDataFrame([("a@x.invalid", False)], "recipient string, active boolean")
    assert R.compose_alerts(report, recipients, "s", "t", "i", "f", "g").count() == 0
