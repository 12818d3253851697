import json

import pytest

from tripwright.operators.merge import create_database
from tripwright.plans.feeds import crawl_trip_feed, feed_records
from tripwright.session import local_path, new_work_dir
from tripwright.sources.files import scan_csv_typed, scan_json, write_parquet
from tripwright.sources.paged import fetch_crawl


def _fake_feed(crawl_id, page):
    # Made-up feed for the test: five pages of two records, then an empty page.
    if page > 5:
        return 200, "[]"
    recs = [{"vendor_name": f"V{page}", "trip_dropoff_datetime": "2009-06-01 00:10:00",
             "tip_amt": float(i), "payment_type": "Cash"} for i in range(2)]
    return 200, json.dumps(recs)


def test_paged_feed_is_read_in_parallel_waves_and_stops(spark):
    log = new_work_dir(spark, "test_pages") + "/log"
    pages = fetch_crawl(spark, _fake_feed, 7, log, wave=4, pages_per_task=2)
    assert sorted(r.page for r in pages.select("page").collect()) == list(range(1, 9))
    records = feed_records(pages).collect()
    assert len(records) == 10 and {r.page for r in records} == {1, 2, 3, 4, 5}


def test_csv_typed_reads_declared_types_and_ignores_surplus_fields(spark):
    from pyspark.sql import types as T
    folder = local_path(new_work_dir(spark, "test_csv"))
    with open(f"{folder}/zones.csv", "w") as fh:
        # Made-up lookup rows; the last line carries a surplus field.
        fh.write("locationid,borough,zone\n1,Airfield,Old Hollin\n265,N/A,NA\n7,Eastmere,West,extra\n")
    schema = T.StructType([T.StructField("locationid", T.IntegerType()),
                           T.StructField("borough", T.StringType()),
                           T.StructField("zone", T.StringType())])
    rows = sorted(tuple(r) for r in scan_csv_typed(spark, f"{folder}/zones.csv", schema).collect())
    assert rows == [(1, "Airfield", "Old Hollin"), (7, "Eastmere", "West"), (265, "N/A", "NA")]


def test_csv_typed_fails_on_bad_values(spark):
    from pyspark.sql import types as T
    folder = local_path(new_work_dir(spark, "test_csv_bad"))
    with open(f"{folder}/bad.csv", "w") as fh:
        fh.write("locationid\nnot-a-number\n")
    schema = T.StructType([T.StructField("locationid", T.IntegerType())])
    with pytest.raises(Exception):
        scan_csv_typed(spark, f"{folder}/bad.csv", schema).collect()


def test_json_selector_and_parquet_files(spark):
    folder = local_path(new_work_dir(spark, "test_json"))
    with open(f"{folder}/doc.json", "w") as fh:
        json.dump({"products": [{"brand": "A", "price": 1.5}, {"price": 2.0}]}, fh, indent=2)
    df = scan_json(spark, f"{folder}/doc.json", "products")
    assert sorted((r.price, r.brand) for r in df.collect()) == [(1.5, "A"), (2.0, None)]
    write_parquet(df, f"{folder}/out", files=2)
    assert spark.read.parquet(f"{folder}/out").count() == 2


def test_external_csv_table_over_files_in_place(spark):
    from pyspark.sql import types as T
    from tripwright.sources.files import external_table
    folder = local_path(new_work_dir(spark, "test_ext"))
    for month, rows in (("01", "1,a\n2,b\n"), ("02", "3,c,surplus\n")):
        with open(f"{folder}/trips_{month}.csv", "w") as fh:
            # Made-up monthly files for the test.
            fh.write("id,name\n" + rows)
    with open(f"{folder}/notes.txt", "w") as fh:
        fh.write("not a trip file\n")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    db = create_database(spark, "test_ext")
    df = external_table(spark, f"{db}.trips", folder, "csv", schema,
                        {"header": "true", "pathGlobFilter": "trips_*.csv"})
    assert sorted(tuple(r) for r in df.collect()) == [(1, "a"), (2, "b"), (3, "c")]


def _fake_search(crawl_id, page):
    # Made-up search feed for the test: 250 records reported, 100 a page.
    docs = [{"title": f"t{page}-{i}"} for i in range(100 if page < 3 else 50)]
    return 200, json.dumps({"numFound": 250, "docs": docs})


def test_counted_crawl_reads_pages_from_the_reported_total(spark):
    from tripwright.sources.paged import fetch_counted_crawl
    log = new_work_dir(spark, "test_counted") + "/log"
    pages = fetch_counted_crawl(spark, _fake_search, 3, log, pages_per_task=1)
    assert sorted(r.page for r in pages.collect()) == [1, 2, 3]


def test_failed_fetches_are_retried_and_logged(spark):
    import os
    marks = local_path(new_work_dir(spark, "test_retry_marks"))

    def flaky_feed(crawl_id, page):
        # Made-up feed for the test: every page fails once, then answers.
        mark = os.path.join(marks, f"{crawl_id}-{page}")
        if not os.path.exists(mark):
            open(mark, "w").close()
            return 500, '{"error": "busy"}'
        return _fake_feed(crawl_id, page)

    log = new_work_dir(spark, "test_retry") + "/log"
    pages = fetch_crawl(spark, flaky_feed, 9, log, wave=8, pages_per_task=4)
    statuses = sorted((r.page, r.http_status) for r in pages.collect())
    assert (1, 500) in statuses and (1, 200) in statuses
    assert len(feed_records(pages).collect()) == 10


def _troubled_feed(crawl_id, page):
    """Made-up feed: crawl 1 answers 404 after its end, 2 has a page that never succeeds,
    3 is long, 4 is empty, 5 answers with an object, 6 fails only after its end."""
    last = {1: 3, 2: 9, 3: 45, 4: 0, 5: 9, 6: 4}[crawl_id]
    if page > last + 1 and crawl_id in (1, 6):
        return (404 if crawl_id == 1 else 500), "gone"
    if (crawl_id, page) == (2, 4):
        return 500, "[]"
    if (crawl_id, page) == (5, 2):
        return 200, '{"error": "busy"}'
    return 200, json.dumps([{"vendor_name": f"{crawl_id}-{page}-{i}"} for i in range(2)] if page <= last else [])


def test_only_complete_crawls_are_stored(spark):
    table = f"{create_database(spark, 'test_crawl')}.rides"
    report = crawl_trip_feed(spark, _troubled_feed, [1, 2, 3, 4, 5, 6, 6], table, wave=8)
    assert {r.crawl_id: tuple(r)[1:] for r in report.collect()} == {
        1: (True, 3, 6), 2: (False, 0, 0), 3: (True, 45, 90), 4: (True, 0, 0), 5: (False, 0, 0), 6: (True, 4, 8)}
    stored = spark.table(table).groupBy("crawl_id").count().collect()
    assert dict(map(tuple, stored)) == {1: 6, 3: 90, 6: 8}


def test_one_crawl_may_fail_after_its_end_but_not_before(spark):
    log = new_work_dir(spark, "test_404") + "/log"
    assert len(feed_records(fetch_crawl(spark, _troubled_feed, 1, log).filter("http_status = 200")).collect()) == 6
    with pytest.raises(RuntimeError, match="page 4 of crawl 2"):
        fetch_crawl(spark, _troubled_feed, 2, log)
