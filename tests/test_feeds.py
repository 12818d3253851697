import pytest

from tests.oracle_compare import assert_same
from tripwright.plans import feeds as FD
from tripwright.plans import feeds_sql as S

CASES = [
    (FD.load_taxi_api_feed_query, S.LOAD_TAXI_API_FEED_SQL, False),
    (FD.payment_share_query, S.PAYMENT_SHARE_SQL, True),
    (FD.dataset_span_and_tips_query, S.DATASET_SPAN_AND_TIPS_SQL, False),
    (FD.load_book_search_query, S.LOAD_BOOK_SEARCH_SQL, False),
    (FD.top_authors_query, S.TOP_AUTHORS_SQL, True),
    (FD.product_columns_with_default_query, S.PRODUCT_COLUMNS_WITH_DEFAULT_SQL, False),
    (FD.avg_price_by_brand_query, S.AVG_PRICE_BY_BRAND_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_matches_sql(spark, data_root, folder, query, sql, ordered):
    import os
    d = os.path.join(data_root, folder)
    assert_same(query(spark, d), sql, d, ordered=ordered)


def _pages(spark, rows):
    return spark.createDataFrame(
        rows, "crawl_id bigint, page int, fetched_at timestamp, http_status int, body string")


def test_feed_stops_at_first_empty_or_missing_page(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    rec = '[{"vendor_name": "A", "tip_amt": 1.0}]'
    rows = [(1, 1, t, 200, rec), (1, 2, t, 500, "error"), (1, 2, t + dt.timedelta(seconds=1), 200, rec),
            (1, 3, t, 200, "[]"), (1, 4, t, 200, rec),
            (2, 1, t, 200, rec), (2, 3, t, 200, rec)]
    got = sorted((r.crawl_id, r.page) for r in FD.feed_records(_pages(spark, rows)).collect())
    assert got == [(1, 1), (1, 2), (2, 1)]


def test_feed_fails_on_body_that_is_not_an_array(spark):
    import datetime as dt
    rows = [(1, 1, dt.datetime(2026, 1, 1), 200, '{"vendor_name": "A"}')]
    with pytest.raises(Exception):
        FD.feed_records(_pages(spark, rows)).collect()


def test_payment_shares_sum_to_one(spark, sf001):
    total = sum(r.share for r in FD.payment_share_query(spark, sf001).collect())
    assert abs(total - 1.0) < 1e-9
