"""Fleet reports; all trips are made up for these tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tests.oracle_compare import assert_same
from tripwright.plans import operations as O
from tripwright.plans import operations_sql as S

CASES = [
    (O.route_travel_times_query, S.ROUTE_TRAVEL_TIMES_SQL),
    (O.quarterly_revenue_growth_query, S.QUARTERLY_REVENUE_GROWTH_SQL),
    (O.reconcile_trip_months_query, S.RECONCILE_TRIP_MONTHS_SQL),
]
TRIP = ("service_type string, pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp_ntz, "
        "dropoff_datetime timestamp_ntz")
START = dt.datetime(2020, 2, 28, 22)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)


def percentile(values, p):
    values = sorted(values)
    at = p * (len(values) - 1)
    low, part = at // 100, at % 100 / 100
    return values[low] + (values[min(low + 1, len(values) - 1)] - values[low]) * part


def test_percentiles_equal_a_sorted_list_also_for_a_busy_route(spark):
    rng = random.Random(1)
    lengths = {(1, 2): [rng.randrange(1, 4000) for _ in range(5000)], (2, 1): [60], (2, 2): [30, 90], (3, None): [60], (5, 5): [0, -60]}
    rows = [("Green", a, b, START, START + dt.timedelta(seconds=s)) for (a, b), all_s in lengths.items() for s in all_s]
    rows += [("Green", 2, 2, START, None), ("Green", 2, 2, None, START)]
    zones = spark.createDataFrame([(1, "East"), (2, "West")], "locationid int, zone string")
    got = {(r.pickup_location_id, r.dropoff_location_id): r for r in O.route_travel_times(spark.createDataFrame(rows, TRIP), zones).collect()}
    assert set(got) == {(1, 2), (2, 1), (2, 2)}
    for route, r in got.items():
        minutes = [s / 60 for s in lengths[route]]
        assert (r.trips, r.median_minutes, r.p90_minutes) == (
            len(minutes), pytest.approx(percentile(minutes, 50)), pytest.approx(percentile(minutes, 90)))
    assert (got[1, 2].pickup_zone, got[1, 2].dropoff_zone) == ("East", "West")


def test_peak_counts_trips_of_earlier_days_and_of_every_moment(spark):
    rng = random.Random(2)
    trips = [(START + dt.timedelta(minutes=rng.randrange(3000)), rng.choice([0, 1, 5, 60, 700, 3000])) for _ in range(200)]
    trips += [(dt.datetime(2020, 3, 8), 10), (dt.datetime(2020, 3, 8, 0, 10), 10), (dt.datetime(2020, 3, 12, 23), 120)]
    rows = [("Green", 1, 1, t, t + dt.timedelta(minutes=m)) for t, m in trips] + [("Yellow", 1, 1, START, START + dt.timedelta(days=900))]
    want, counted = {}, [(a, b) for s, *_, a, b in rows if s == "Green" and b > a]
    for day in {a.date() for a, _ in counted}:
        midnight = dt.datetime.combine(day, dt.time())
        moments = [midnight] + [a for a, _ in counted if a.date() == day]
        under_way = {m: sum(a <= m < b for a, b in counted) for m in moments}
        peak = max(under_way.values())
        want[day] = (len(moments) - 1, peak, min(m for m, n in under_way.items() if n == peak))
    got = O.peak_trips_under_way(spark.createDataFrame(rows, TRIP)).collect()
    assert {r.trip_day: (r.trips_started, r.peak_trips, r.peak_time) for r in got if r.service_type == "Green"} == want
    assert [tuple(r)[1:] for r in got if r.service_type == "Yellow"] == [(START.date(), 1, 1, START)]


def test_growth_compares_with_the_quarter_a_year_before(spark):
    # A gap in 2020, a loss in 2018 and a quarter without amounts.
    revenue = {"2018-02": "-5", "2019-01": "100", "2019-03": "100", "2019-05": "40", "2020-01": "250", "2021-06": "10", "2022-04": None}
    rows = [("A zone", dt.date.fromisoformat(f"{m}-01"), "Green", v and Decimal(v), 2) for m, v in revenue.items()]
    rows += [("A zone", None, "Green", Decimal(7), 1), ("A zone", dt.date(2019, 1, 1), "Yellow", Decimal(1), 1)]
    mart = spark.createDataFrame(rows, "pickup_zone string, revenue_month date, service_type string, "
                                       "revenue_monthly_total_amount decimal(38,3), total_monthly_trips long")
    got = {(r.service_type, str(r.quarter_start)): (r.trips, r.revenue_growth) for r in O.quarterly_revenue_growth(mart).collect()}
    assert got == {
        ("Green", "2018-01-01"): (2, None), ("Green", "2019-01-01"): (4, None), ("Green", "2019-04-01"): (2, None),
        ("Green", "2020-01-01"): (2, 0.25), ("Green", "2021-04-01"): (2, None), ("Green", "2022-04-01"): (2, None),
        ("Yellow", "2019-01-01"): (1, None)}
