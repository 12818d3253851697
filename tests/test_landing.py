import glob

import pytest
from pyspark.sql import functions as F

from tests.oracle_compare import assert_same
from tripwright.operators.merge import create_database
from tripwright.plans import landing as L
from tripwright.plans import landing_sql as S
from tripwright.session import local_path
from tripwright.sources.tables import read_table

CASES = [
    (L.land_yellow_month_query, S.LAND_YELLOW_MONTH_SQL),
    (L.land_green_month_query, S.LAND_GREEN_MONTH_SQL),
    (L.backfill_yellow_months_query, S.BACKFILL_YELLOW_MONTHS_SQL),
    (L.rows_by_source_file_query, S.ROWS_BY_SOURCE_FILE_SQL),
    (L.land_yellow_month_binary_key_query, S.LAND_YELLOW_MONTH_BINARY_KEY_SQL),
    (L.convert_fhv_year_to_parquet_query, S.CONVERT_FHV_YEAR_TO_PARQUET_SQL),
    (L.load_trip_years_with_counts_query, S.LOAD_TRIP_YEARS_WITH_COUNTS_SQL),
    (L.load_lookup_seeds_query, S.LOAD_LOOKUP_SEEDS_SQL),
    (L.external_and_native_tables_query, S.EXTERNAL_AND_NATIVE_TABLES_SQL),
    (L.partition_trips_by_dropoff_day_query, S.PARTITION_TRIPS_BY_DROPOFF_DAY_SQL),
    (L.repartition_trips_parquet_query, S.REPARTITION_TRIPS_PARQUET_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)


def _landed_rows(spark, table):
    return sorted(tuple(r) for r in spark.table(table).select("unique_row_id", "filename").collect())


def test_month_by_month_equals_backfill_and_reruns_add_nothing(spark, sf0001):
    raw = read_table(spark, sf0001, "yellow_trips")
    months = L.months("2019-01", "2019-06")
    db = create_database(spark, "test_landing")
    one_by_one, backfilled = f"{db}.by_month", f"{db}.backfilled"
    for m in months:
        L.land_month(spark, raw, "yellow", m, one_by_one)
    L.backfill_months(spark, raw, "yellow", months[0], months[-1], backfilled)
    before = _landed_rows(spark, one_by_one)
    assert before == _landed_rows(spark, backfilled)
    L.land_month(spark, raw, "yellow", months[2], one_by_one)
    L.backfill_months(spark, raw, "yellow", months[0], months[-1], backfilled)
    assert _landed_rows(spark, one_by_one) == before
    assert _landed_rows(spark, backfilled) == before


def test_insert_only_keeps_repeats_within_a_batch(spark):
    from tripwright.operators.merge import create_table, merge_insert_only
    db = create_database(spark, "test_merge")
    table = f"{db}.t"
    create_table(spark, table, spark.createDataFrame([], "k string, v int").schema)
    batch = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, v int")
    merge_insert_only(spark, batch, table, "k")
    merge_insert_only(spark, batch, table, "k")
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [("a", 1), ("a", 1), ("b", 2)]


def test_dropoff_partition_filter_prunes(spark, sf0001):
    stored = L.partition_trips_by_dropoff_day_query(spark, sf0001)
    q = L.vendors_in_range_partitioned(stored, "2019-03-01", "2019-03-15")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan
    files = q._jdf.queryExecution().optimizedPlan().toString()
    assert "dropoff_date" in files


def test_repartition_writes_exactly_four_files(spark, sf0001):
    df = L.repartition_trips_parquet_query(spark, sf0001)
    paths = {local_path(p).rsplit("/", 1)[0] for p in df.inputFiles()}
    assert len(paths) == 1
    assert len(glob.glob(paths.pop() + "/part-*.parquet")) == 4


def test_convert_skips_present_periods(spark, sf0001):
    raw = read_table(spark, sf0001, "fhv_trips")
    from tripwright.session import new_work_dir
    dataset = new_work_dir(spark, "test_fhv") + "/ds"
    first = L.convert_to_parquet(spark, raw, "fhv", dataset).count()
    again = L.convert_to_parquet(spark, raw, "fhv", dataset).count()
    assert first == again == raw.count()


def test_binary_key_is_sixteen_bytes(spark, sf0001):
    df = L.land_yellow_month_binary_key_query(spark, sf0001)
    assert df.select(F.length("unique_row_id").alias("n")).distinct().collect()[0].n == 16


def test_large_batch_merge_reads_bucketed_target_without_shuffle(spark, sf0001):
    from tripwright.operators.merge import bucket_spec, merge_insert_only
    raw = read_table(spark, sf0001, "yellow_trips")
    db = create_database(spark, "test_buckets")
    table = f"{db}.landed"
    L.create_landed_table(spark, table, "yellow", buckets=4)
    assert bucket_spec(spark, table) == (["unique_row_id"], 4)
    L.backfill_months(spark, raw, "yellow", "2019-01", "2019-06", table, buckets=4)
    batch = L.tag_rows(L.read_month_files(raw, "yellow", ["2019-07"]), "yellow")
    target_keys = spark.table(table).select("unique_row_id")
    plan = batch.join(target_keys, "unique_row_id", "left_anti")._jdf.queryExecution() \
        .executedPlan().toString()
    target_side = plan[plan.rindex("SortMergeJoin"):].split("+- Sort", 2)[-1]
    assert "Bucketed: true" in target_side and "Exchange" not in target_side
    before = spark.table(table).count()
    new_rows = batch.join(spark.table(table).select("unique_row_id"), "unique_row_id", "left_anti").count()
    merge_insert_only(spark, batch, table, "unique_row_id", max_broadcast_rows=0)
    merge_insert_only(spark, batch, table, "unique_row_id", max_broadcast_rows=0)
    assert spark.table(table).count() == before + new_rows


def test_earliest_file_of_each_id_is_kept_without_shuffling_rows(spark):
    from tripwright.plans.landing import first_holders

    # Made-up ids: "a" is held by three files, "b" twice by one, "c" by one.
    rows = [("a", "m2", 1), ("a", "m1", 2), ("a", "m1", 3), ("a", "m3", 4), ("b", "m3", 5), ("b", "m3", 6), ("c", "m2", 7)]
    kept = first_holders(spark.createDataFrame(rows, "unique_row_id string, filename string, x int"))
    assert sorted(r.x for r in kept.collect()) == [2, 3, 5, 6, 7]
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


def test_tasks_write_their_own_rows_of_each_partition(spark):
    from tripwright.operators.merge import create_table, insert_into
    table = f"{create_database(spark, 'test_insert')}.t"
    rows = spark.range(0, 60, 1, 3).selectExpr("id", "concat('m', id % 2) as month")
    create_table(spark, table, rows.schema, partition_by=["month"])
    insert_into(spark, rows, table)
    # Three tasks hold rows of both months; shuffled rows would meet in one file per month.
    assert len(spark.table(table).inputFiles()) == 6
    assert sorted(tuple(r) for r in spark.table(table).collect()) == sorted(tuple(r) for r in rows.collect())
