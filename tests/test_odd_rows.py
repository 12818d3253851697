"""Queries without reference SQL, run on the tables with NULLs, repeated rows
and repeated keys: they finish and keep their laws."""

import os

import pytest
from pyspark.sql import functions as F

from tripwright.plans import checks as C
from tripwright.plans import reports as R
from tripwright.plans import retrieval as RT
from tripwright.streaming import jobs as J


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def test_index_documents_on_odd_rows(spark, odd):
    store = RT.index_documents_query(spark, odd, chunk_words=50)
    assert store.filter(F.col("chunk_text") == "").count() == 0
    assert store.select(F.size("embedding").alias("n")).distinct().collect()[0].n == RT.EMBED_DIM
    assert store.groupBy("doc_id", "chunk_no").count().filter("count > 1").count() == 0


def test_prompts_and_estimates_on_odd_rows(spark, odd):
    prompts = RT.assemble_prompts_query(spark, odd).collect()
    assert prompts and all(p.prompt.startswith(RT.SYSTEM_MESSAGE) for p in prompts)
    exact = R.distinct_pickup_locations_query(spark, odd).first().locations
    approx = R.approx_distinct_pickup_locations_query(spark, odd).first().locations
    assert abs(approx - exact) <= 0.05 * exact
    assert C.fact_schema_contract_query(spark, odd).count() == 5


def test_late_event_job_on_odd_rows(spark, odd):
    counts = J.stream_late_event_drop_query(spark, odd)
    valid = J.decode_ride_messages_query(spark, odd).filter(
        (F.col("topic") == "rides") & F.col("is_valid") & F.col("event_time").isNotNull()).count()
    assert 0 < counts.agg(F.sum("num_trips")).first()[0] <= valid
