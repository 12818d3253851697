"""Landing and converting gzip CSV files; all rows are made up for these tests."""

import csv
import gzip

from tripwright.operators.merge import create_database
from tripwright.plans.csv_files import convert_csv_inferred, land_csv_files
from tripwright.plans.landing import RAW
from tripwright.session import local_path, new_work_dir


def write_csv(folder, name, columns, rows):
    with gzip.open(f"{local_path(folder)}/{name}.gz", "wt", newline="") as fh:
        out = csv.writer(fh, lineterminator="\n")
        out.writerow(columns)
        out.writerows(rows)


def trip(service, **values):
    """A raw trip with only the given fields; texts that need it come out quoted."""
    return [values.get(name, "") for name in RAW[service].names]


def landed(spark, table, *columns):
    return sorted((tuple(r) for r in spark.table(table).select(*columns).collect()), key=str)


def test_files_land_once_with_every_text_as_delivered(spark):
    folder, db = new_work_dir(spark, "test_land_csv"), create_database(spark, "test_land_csv")
    flag = ' N, "quoted"\nand\r\nbroken '
    a = trip("yellow", VendorID="1", tpep_pickup_datetime="2019-01-01 00:00:01", fare_amount="7.0", store_and_fwd_flag=flag)
    b = trip("yellow", VendorID="2", tpep_pickup_datetime="2019-01-01 00:00:02", fare_amount="1.0E7")
    write_csv(folder, "yellow_tripdata_2019-02.csv", RAW["yellow"].names, [a, b, b])
    write_csv(folder, "yellow_tripdata_2019-01.csv", RAW["yellow"].names, [a, a])
    write_csv(folder, "yellow_tripdata_2019-03.csv", RAW["yellow"].names, [])
    write_csv(folder, "green_tripdata_2019-01.csv", RAW["green"].names, [trip("green", PULocationID="007")])
    tables = {s: f"{db}.{s}" for s in ("yellow", "green")}
    report = sorted(tuple(r) for r in land_csv_files(spark, folder, tables).collect())
    assert report == [
        ("green", "green_tripdata_2019-01.csv", 1, 1), ("yellow", "yellow_tripdata_2019-01.csv", 2, 2),
        ("yellow", "yellow_tripdata_2019-02.csv", 3, 2), ("yellow", "yellow_tripdata_2019-03.csv", 0, 0)]
    rows = landed(spark, tables["yellow"], "filename", "VendorID", "store_and_fwd_flag", "fare_amount", "payment_type")
    assert rows == sorted([("yellow_tripdata_2019-01.csv", "1", flag, 7.0, None)] * 2
                          + [("yellow_tripdata_2019-02.csv", "2", None, 1.0e7, None)] * 2, key=str)
    assert landed(spark, tables["green"], "PULocationID") == [("007",)]

    again = land_csv_files(spark, folder, tables).collect()
    assert {r.filename: r.landed_rows for r in again} == dict.fromkeys((f for _, f, *_ in report), 0)
    assert landed(spark, tables["yellow"], "filename", "VendorID", "store_and_fwd_flag", "fare_amount", "payment_type") == rows


def test_quoted_empty_text_is_not_missing(spark):
    from tripwright.sources.files import scan_csv_text
    folder = new_work_dir(spark, "test_empty_text")
    with open(f"{local_path(folder)}/x.csv", "w") as fh:
        fh.write('a,b\n"",1\n,2\n')
    assert sorted(tuple(r)[::-1] for r in scan_csv_text(spark, folder, ["a", "b"]).collect()) == [("1", ""), ("2", None)]


def test_types_are_the_narrowest_that_fit_every_row(spark):
    folder, target = new_work_dir(spark, "test_infer"), new_work_dir(spark, "test_inferred")
    columns = ["id", "rate", "when", "note", "none"]
    write_csv(folder, "a.csv", columns, [["1", "1", "2019-01-01 00:00:00", "x\ny", ""], ["", "2", "", "", ""]] * 2)
    write_csv(folder, "b.csv", columns, [[str(2**63), "1", "2019-13-01 00:00:00", "1", ""], ["5", "1.0", "", "", ""]])
    write_csv(folder, "c.csv", ["rate", "id"], [["1.5e3", "-7"]])

    def types():
        found = {}
        for r in convert_csv_inferred(spark, folder, target).collect():
            found.setdefault(r.filename, {})[r.column_name] = r.data_type
        return found

    first = types()
    assert first == {
        "a.csv": {"id": "bigint", "rate": "bigint", "when": "timestamp", "note": "string", "none": "string"},
        "b.csv": {"id": "double", "rate": "double", "when": "string", "note": "bigint", "none": "string"},
        "c.csv": {"rate": "double", "id": "bigint"}}
    stored = lambda name: spark.read.parquet(f"{target}/files/filename={name}")
    assert [stored(n).count() for n in first] == [4, 2, 1]
    assert dict(stored("a.csv").dtypes) == {"id": "bigint", "rate": "bigint", "when": "timestamp_ntz", "note": "string", "none": "string"}
    assert [tuple(r) for r in stored("c.csv").select("rate", "id").collect()] == [(1500.0, -7)]

    # A converted file is left alone, also when its delivery changes; a new one is added.
    write_csv(folder, "a.csv", columns, [["x"] * 5])
    write_csv(folder, "d.csv", ["id"], [["1"]])
    assert types() == first | {"d.csv": {"id": "bigint"}}
    assert stored("a.csv").count() == 4
