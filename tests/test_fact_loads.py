import pytest

from tests.oracle_compare import assert_same
from tripwright.plans import fact_loads as FL
from tripwright.plans import fact_loads_sql as S
from tripwright.plans.warehouse import TripWarehouse

CASES = [
    (FL.fact_trips_incremental_query, S.FACT_TRIPS_INCREMENTAL_SQL),
    (FL.fact_trips_add_columns_query, S.FACT_TRIPS_ADD_COLUMNS_SQL),
    (FL.fact_trips_full_refresh_query, S.FACT_TRIPS_FULL_REFRESH_SQL),
    (FL.replace_trips_in_interval_query, S.REPLACE_TRIPS_IN_INTERVAL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_fact_load_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001).select(S.TRIP_COLUMNS), sql, sf001)


def test_later_files_add_trips(spark, sf0001):
    first = TripWarehouse(spark, sf0001, files_upto="2019-08").fact().count()
    assert FL.fact_trips_incremental_query(spark, sf0001).count() > first
    added = FL.fact_trips_add_columns_query(spark, sf0001)
    assert added.filter("payment_type_description is null").count() == first < added.count()


def _ids(df):
    return sorted(r.trip_id for r in df.select("trip_id").collect())


def test_incremental_rerun_changes_nothing(spark, sf0001):
    from tripwright.operators.merge import create_database
    db = create_database(spark, "test_incr")
    table = f"{db}.fct"
    FL.write_fact(spark, TripWarehouse(spark, sf0001, files_upto="2019-08").fact(), table)
    FL.load_incremental(spark, TripWarehouse(spark, sf0001).fact(), table)
    once = _ids(FL.read_fact(spark, table))
    FL.load_incremental(spark, TripWarehouse(spark, sf0001).fact(), table)
    assert _ids(FL.read_fact(spark, table)) == once


def test_empty_fact_loads_everything(spark, sf0001):
    from tripwright.operators.merge import create_database
    db = create_database(spark, "test_empty")
    table = f"{db}.fct"
    FL.create_fact_table(spark, table)
    fact = TripWarehouse(spark, sf0001).fact()
    FL.load_incremental(spark, fact, table)
    assert _ids(FL.read_fact(spark, table)) == _ids(fact)


def test_interval_replacement_clears_emptied_partitions_and_is_idempotent(spark, sf0001):
    from pyspark.sql import functions as F
    from tripwright.operators.merge import create_database, replace_time_interval
    db = create_database(spark, "test_interval")
    table = f"{db}.fct"
    fact = TripWarehouse(spark, sf0001).fact()
    FL.write_fact(spark, fact, table)
    fresh = FL.with_partition(fact.filter(F.lit(False)))
    replace_time_interval(spark, fresh, table, "pickup_datetime", "2019-03-01", "2019-05-01",
                          FL.months_touched)
    left = FL.read_fact(spark, table)
    assert left.filter("pickup_datetime >= '2019-03-01' and pickup_datetime < '2019-05-01'").count() == 0
    assert left.count() == fact.filter(
        "pickup_datetime < '2019-03-01' or pickup_datetime >= '2019-05-01' or pickup_datetime is null").count()
    replace_time_interval(spark, FL.with_partition(fact), table, "pickup_datetime", "2019-03-01",
                          "2019-05-01", FL.months_touched)
    once = _ids(FL.read_fact(spark, table))
    replace_time_interval(spark, FL.with_partition(fact), table, "pickup_datetime", "2019-03-01",
                          "2019-05-01", FL.months_touched)
    assert _ids(FL.read_fact(spark, table)) == once == _ids(fact)


def test_materialize_kinds(spark):
    from tripwright.operators.merge import create_database, materialize, reload_staging
    db = create_database(spark, "test_materialize")
    df = spark.createDataFrame([(1, "a", "2020-01-01 00:00:00")], "k int, v string, t string") \
        .selectExpr("k", "v", "cast(t as timestamp_ntz) t")
    assert materialize(spark, df, "v_test", "view").count() == 1
    t = materialize(spark, df, f"{db}.inc", "incremental", key="k", cursor="t")
    later = spark.createDataFrame([(2, "b", "2020-02-01 00:00:00"), (3, "c", "2019-01-01 00:00:00")],
                                  "k int, v string, t string").selectExpr("k", "v", "cast(t as timestamp_ntz) t")
    t = materialize(spark, later, f"{db}.inc", "incremental", key="k", cursor="t")
    assert sorted(r.k for r in t.collect()) == [1, 2]
    t = materialize(spark, later, f"{db}.inc", "incremental", full_refresh=True, key="k", cursor="t")
    assert sorted(r.k for r in t.collect()) == [2, 3]
    reload_staging(spark, df.select("k", "v", "t"), f"{db}.inc", ["k", "v", "t"])
    assert [r.k for r in spark.table(f"{db}.inc").collect()] == [1]


def test_staging_reload_replaces_every_partition_and_may_read_the_table(spark):
    from tripwright.operators.merge import create_database, create_table, reload_staging
    from tripwright.session import new_work_dir
    db, schema = create_database(spark, "test_reload"), "k int, v string, p string"
    for name, parts in (("flat", []), ("parted", ["p"])):
        table = f"{db}.{name}"
        create_table(spark, table, spark.createDataFrame([], schema).schema, partition_by=parts,
                     location=new_work_dir(spark, name))
        reload_staging(spark, spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], schema), table, ["k", "v", "p"])
        reload_staging(spark, spark.table(table).filter("k = 2"), table, ["k", "p"])
        assert [tuple(r) for r in spark.table(table).select("k", "v", "p").collect()] == [(2, None, "y")]
