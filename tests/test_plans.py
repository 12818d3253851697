"""Physical-plan properties that matter at scale."""

from tripwright.plans import reports as R
from tripwright.plans import warehouse as W


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_broadcasts_lookups_and_runs_no_python(spark, sf0001):
    plan = _plan(W.monthly_zone_revenue_query(spark, sf0001))
    assert plan.count("BroadcastHashJoin") == 1  # the pickup zone is all that the mart looks up
    assert _plan(W.fact_trips_query(spark, sf0001)).count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "partial_sum" in plan


def test_dedup_limits_rows_before_the_shuffle(spark, sf0001):
    plan = _plan(W.trips_clean_query(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_day_filter_and_column_pruning_reach_the_scan(spark, sf0001):
    plan = _plan(R.trips_on_day_query(spark, sf0001))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in plan


def test_one_column_query_reads_one_column(spark, sf0001):
    plan = _plan(R.distinct_pickup_locations_query(spark, sf0001))
    assert "ReadSchema: struct<PULocationID:string>" in plan
