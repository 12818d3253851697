import pytest
from pyspark.sql import functions as F

from tests.oracle_compare import assert_same, duck_connection
from tripwright.plans import checks as C
from tripwright.plans import checks_sql as CS
from tripwright.plans import reports as R
from tripwright.plans import reports_sql as RS

CASES = [
    (R.short_trip_count_query, RS.SHORT_TRIP_COUNT_SQL, False),
    (R.longest_trip_day_query, RS.LONGEST_TRIP_DAY_SQL, False),
    (R.top_revenue_zone_on_day_query, RS.TOP_REVENUE_ZONE_ON_DAY_SQL, False),
    (R.largest_tip_dropoff_query, RS.LARGEST_TIP_DROPOFF_SQL, False),
    (R.zero_fare_count_query, RS.ZERO_FARE_COUNT_SQL, False),
    (R.vendors_in_dropoff_range_query, RS.VENDORS_IN_DROPOFF_RANGE_SQL, False),
    (R.top_zone_of_year_query, RS.TOP_ZONE_OF_YEAR_SQL, False),
    (R.trips_in_month_query, RS.TRIPS_IN_MONTH_SQL, False),
    (R.trips_on_day_query, RS.TRIPS_ON_DAY_SQL, False),
    (R.longest_trip_hours_query, RS.LONGEST_TRIP_HOURS_SQL, False),
    (R.least_frequent_zones_query, RS.LEAST_FREQUENT_ZONES_SQL, True),
    (R.distinct_pickup_locations_query, RS.DISTINCT_PICKUP_LOCATIONS_SQL, False),
    (R.fhv_monthly_base_trips_query, RS.FHV_MONTHLY_BASE_TRIPS_SQL, False),
    (C.null_vendor_rows_query, CS.NULL_VENDOR_ROWS_SQL, False),
    (C.repeated_trip_keys_query, CS.REPEATED_TRIP_KEYS_SQL, False),
    (C.unknown_payment_codes_query, CS.UNKNOWN_PAYMENT_CODES_SQL, False),
    (C.orphan_zone_trips_query, CS.ORPHAN_ZONE_TRIPS_SQL, False),
    (C.source_freshness_query, CS.SOURCE_FRESHNESS_SQL, False),
    (C.warehouse_data_tests_query, CS.WAREHOUSE_DATA_TESTS_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, query, sql, ordered):
    assert_same(query(spark, sf001), sql, sf001, ordered=ordered)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = R.distinct_pickup_locations_query(spark, sf001).first().locations
    approx = R.approx_distinct_pickup_locations_query(spark, sf001).first().locations
    assert abs(approx - exact) <= 0.05 * exact


def test_fact_contract_reports_five_missing_columns(spark, sf001):
    rows = C.fact_schema_contract_query(spark, sf001).collect()
    assert sorted(r.column_name for r in rows) == sorted(
        ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone", "trip_duration_minutes"])
    assert all(r.actual_type is None for r in rows)


def test_contract_blocks_mistyped_and_undeclared(spark):
    from tripwright.operators.quality import ContractViolation, check_contract, enforce_contract
    from tripwright.schemas import FACT_TRIPS
    good = spark.createDataFrame([], FACT_TRIPS)
    assert check_contract(spark, good, FACT_TRIPS).count() == 0
    assert enforce_contract(spark, good, FACT_TRIPS) is good
    bad = good.withColumn("vendor_id", F.col("vendor_id").cast("string")).withColumn("extra_col", F.lit(1))
    rows = {r.column_name: r for r in check_contract(spark, bad, FACT_TRIPS).collect()}
    assert rows["vendor_id"].actual_type == "string" and rows["extra_col"].expected_type is None
    with pytest.raises(ContractViolation):
        enforce_contract(spark, bad, FACT_TRIPS)


def test_quality_checks_find_planted_faults(spark):
    from tripwright.operators.quality import DataTest, failure_counts
    df = spark.createDataFrame([(1, "Green"), (1, "Blue"), (None, "Blue"), (2, None)], "k int, s string")
    parent = spark.createDataFrame([(1,)], "k int")
    got = {(r.test, r.column_name): r.failures for r in failure_counts("m", df, [
        DataTest("not_null", "k"), DataTest("unique", "k"),
        DataTest("accepted_values", "s", ["Green"]),
        DataTest("relationships", "k", parent=parent, parent_field="k"),
        DataTest("unique_combination", "k,s")]).collect()}
    assert got == {("not_null", "k"): 1, ("unique", "k"): 1, ("accepted_values", "s"): 1,
                   ("relationships", "k"): 1, ("unique_combination", "k,s"): 0}


def test_null_vendor_law(spark, sf001):
    from tripwright.plans import warehouse as W
    nulls = C.null_vendor_rows_query(spark, sf001).groupBy("service_type").count().collect()
    n = {r.service_type: r["count"] for r in nulls}
    con = duck_connection(sf001)
    raw_green = con.execute("select count(*) from green_trips").fetchall()[0][0]
    assert raw_green - W.stage_green_query(spark, sf001).count() == n.get("green", 0)
