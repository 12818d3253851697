"""The monthly run against a full build, and the repair of a stored fact."""

from tripwright.operators.merge import create_database, insert_into
from tripwright.plans import fact_loads as FL
from tripwright.plans import warehouse as W
from tripwright.plans.landing import file_name, months
from tripwright.plans.monthly import STAGE, run_month
from tripwright.sources.tables import raw_trips, read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def stored_files(df):
    return {f.rpartition("pickup_month=")[2] for f in df.inputFiles()}


def test_months_in_order_equal_one_build_and_leave_other_months_alone(spark, sf0001):
    lookups = [read_table(spark, sf0001, t) for t in ("zones", "payment_types")]
    raw = {s: raw_trips(spark, sf0001, s) for s in STAGE}
    db = create_database(spark, "test_monthly")
    landed = {s: f"{db}.{s}_tripdata" for s in STAGE}
    before = set()
    for month in months("2019-01", "2019-04"):
        models = run_month(spark, raw, month, db, landed, *lookups)
        files = stored_files(spark.table(f"{db}.fct_monthly_zone_revenue"))
        if before:
            new = W.trips_unioned(*(STAGE[s](spark.table(landed[s]).filter(f"filename = '{file_name(s, month)}'")) for s in STAGE))
            touched = {r[0] for r in FL.with_partition(new).select(FL.PARTITION).distinct().collect()}
            assert {f for f in before if f.partition("/")[0] not in touched} <= files
            assert not {f for f in before if f.partition("/")[0] in touched} & files
        before = files
    trips = W.trips_unioned(*(STAGE[s](spark.table(landed[s])) for s in STAGE))
    fact = W.fact_trips(W.trips_clean(trips, lookups[1]), lookups[0])
    assert rows(models["fact_trips"]) == rows(fact)
    mart = rows(models["monthly_zone_revenue"])
    assert mart == rows(W.monthly_zone_revenue(fact))
    assert models["data_test_results"].count() == 33

    n_landed = [spark.table(t).count() for t in landed.values()]
    again = run_month(spark, raw, "2019-04", db, landed, *lookups)
    assert rows(again["monthly_zone_revenue"]) == mart
    assert [spark.table(t).count() for t in landed.values()] == n_landed


def test_repair_mends_missing_outdated_and_surplus_trips(spark, sf0001):
    fresh = W.TripWarehouse(spark, sf0001).fact().checkpoint()
    table = f"{create_database(spark, 'test_repair')}.fct"
    # Made-up damage: March lost its trips, April has wrong tips, May a wrong flag, and a trip of 1999 is surplus.
    month = "date_format(pickup_datetime, 'yyyy-MM')"
    stored = fresh.filter(f"{month} is distinct from '2019-03'").selectExpr(*[{
        "tip_amount": f"if({month} = '2019-04', null, tip_amount) as tip_amount",
        "store_and_fwd_flag": f"if({month} = '2019-05', '?', store_and_fwd_flag) as store_and_fwd_flag"}.get(c, c) for c in W.FACT])
    surplus = stored.limit(1).selectExpr(*[{
        "trip_id": "'none' as trip_id", "pickup_datetime": "timestamp_ntz'1999-01-01 00:00:00' as pickup_datetime"}.get(c, c) for c in W.FACT])
    FL.write_fact(spark, stored.unionByName(surplus), table)
    files = stored_files(spark.table(table))

    report = FL.repair_fact(spark, fresh, table).collect()
    count = lambda condition: fresh.filter(condition).count()
    assert sum(r.trips for r in report) == fresh.count()
    assert {str(r.pickup_month)[:7] for r in report if r.added} == {"2019-03"}
    assert sum(r.added for r in report) == count(f"{month} = '2019-03'")
    assert sum(r.corrected for r in report) == count(f"{month} = '2019-04' and tip_amount is not null")
    assert rows(FL.read_fact(spark, table)) == rows(fresh)
    kept = {f for f in files if f[:7] not in ("2019-03", "2019-04", "2019-05", "1999-01")}
    assert kept <= stored_files(spark.table(table))

    once = stored_files(spark.table(table))
    assert all(r.added == r.corrected == 0 for r in FL.repair_fact(spark, fresh, table).collect())
    assert stored_files(spark.table(table)) == once


def test_trips_without_pickup_time_are_repaired_too(spark, sf0001):
    some = W.TripWarehouse(spark, sf0001).fact().limit(5).checkpoint()
    timeless = some.selectExpr(*[{"pickup_datetime": "cast(null as timestamp_ntz) as pickup_datetime"}.get(c, c) for c in W.FACT])
    table = f"{create_database(spark, 'test_repair_null')}.fct"
    FL.write_fact(spark, timeless.limit(2), table)
    assert [(r.pickup_month, r.trips, r.corrected) for r in FL.repair_fact(spark, timeless.filter("true"), table).collect() if r.added]
    assert FL.read_fact(spark, table).count() == 5
    # Without any fresh trip the partition ends up empty.
    FL.repair_fact(spark, timeless.limit(0), table)
    assert FL.read_fact(spark, table).count() == 0


def test_upsert_keeps_stored_rows_of_a_null_partition(spark):
    from tripwright.operators.merge import create_table, upsert_partitions
    table = f"{create_database(spark, 'test_null_partition')}.t"
    schema = "k int, v string, p string"
    create_table(spark, table, spark.createDataFrame([], schema).schema, partition_by=["p"])
    insert_into(spark, spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y")], schema), table)
    upsert_partitions(spark, spark.createDataFrame([(2, "new", "x"), (4, "d", None)], schema), table, "k")
    assert sorted(tuple(r)[:2] for r in spark.table(table).collect()) == [(1, "a"), (2, "new"), (3, "c"), (4, "d")]
