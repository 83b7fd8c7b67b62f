"""Hand-built rows for the tricky semantics: money, missing values, text, ties, sessions."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlake.functions import iso_date, iso_timestamp, long_english_date, standard_city, to_usd
from martlake.operators import catalog, clickstream, quality, sales
from martlake.plans import order_feed
from martlake.sources import RAW_SCHEMAS, csv_scan, schema_of

ORDERS = RAW_SCHEMAS["purchases"]
FEED = "seq BIGINT, order_id BIGINT, order_date STRING, amount DOUBLE"


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def test_currency_rounds_half_up_in_decimal(spark):
    df = spark.createDataFrame([(3.75,), (15.75,), (25.5,)], "amount double")
    got = [r[0] for r in df.select(to_usd("amount")).collect()]
    assert got == [Decimal("0.05"), Decimal("0.19"), Decimal("0.31")]


def test_missing_nan_zero_negative_amounts_are_skipped(spark):
    feed = spark.createDataFrame([(1, 1, "2024-01-01", float("nan")), (2, 2, "2024-01-01", None),
                                  (3, 3, "2024-01-01", 0.0), (4, 4, "2024-01-01", -1.0),
                                  (5, 5, "2024-01-01", 2.0)], FEED)
    assert [r.order_id for r in order_feed.etl_clean(feed).collect()] == [5]


def test_feed_with_a_repeat_and_bad_amounts(spark):
    rows = [(1, 7, "2023-05-02", 250.0), (2, 7, "2023-05-02", 250.0), (3, 8, "2023-05-09", None),
            (4, 9, "2023-06-11", -30.0), (5, 10, "2023-06-12", 99.5)]
    out = {r.order_id: r.amount_usd for r in order_feed.etl_clean(spark.createDataFrame(rows, FEED)).collect()}
    assert out == {7: Decimal("3.00"), 10: Decimal("1.19")}


def test_first_valid_line_wins(spark):
    feed = spark.createDataFrame([(1, 7, "2024-01-01", -1.0), (2, 7, "2024-01-01", 5.0),
                                  (3, 7, "2024-01-01", 9.0)], FEED)
    assert [r.amount for r in order_feed.etl_clean(feed).collect()] == [Decimal("5.00")]
    reasons = {r.seq: r.reason for r in order_feed.quarantine_reasons(feed).collect()}
    assert reasons == {1: "non_positive_amount", 3: "duplicate_order"}


def test_quarantine_and_load_partition_every_line(spark):
    feed = spark.createDataFrame([(1, 1, "bad", 3.0), (2, 1, "2024-01-01", 3.0), (3, 2, None, 1.0),
                                  (4, 2, "2024-01-02", float("nan")), (5, 3, "2024-02-30", 1.0),
                                  (6, 3, "2024-01-03", 1.0), (7, 3, "2024-01-03", 2.0)], FEED)
    loaded = order_feed.etl_clean(feed).count()
    quarantined = order_feed.quarantine_reasons(feed).count()
    assert loaded + quarantined == feed.count()


def test_csv_reading_keeps_quotes_and_newlines(spark, tmp_dir):
    path = os.path.join(tmp_dir, "c.csv")
    with open(path, "w") as f:
        f.write('customer_id,customer_name,city\n1,"O""Neil","Line one\nline two"\n2,NA,x\n')
    df = csv_scan(spark, path, schema="customer_id long, customer_name string, city string")
    rows = {r.customer_id: r for r in df.collect()}
    assert rows[1].customer_name == 'O"Neil' and rows[1].city == "Line one\nline two"
    assert rows[2].customer_name is None
    with pytest.raises(quality.MissingColumnsError):
        quality.require_columns(df, ["customer_id", "email"], "customers")


def test_valid_and_invalid_orders_are_not_complements(spark):
    df = _orders(spark, [(1, 1, 1, None, Decimal("1.00"), "2024-01-01", "PAID"),
                         (2, 1, 1, 2, Decimal("0.00"), "2024-01-01", "PAID"),
                         (3, 1, 1, 0, Decimal("1.00"), "2024-01-01", "PAID")])
    assert [r.order_id for r in quality.invalid_orders(df).collect()] == [3]
    assert [r.order_id for r in quality.valid_orders(df).collect()] == [2]


def test_city_title_case(spark):
    df = spark.createDataFrame([("\twinston-salem\t",), ("o'fallon",), (None,), ("  LAKE  tessaly ",)], "c string")
    assert [r[0] for r in df.select(standard_city("c")).collect()] == [
        "Winston-Salem", "O'Fallon", None, "Lake  Tessaly"]


def test_strict_dates_and_times(spark):
    df = spark.createDataFrame([("2024-02-30",), ("2024-02-29",), ("2024-1-5",), (" 2024-01-05",)], "s string")
    assert [r[0] for r in df.select(iso_date("s")).collect()] == [None, dt.date(2024, 2, 29), None, None]
    ts = spark.createDataFrame([("2024-01-01 10:00:00.5",), ("2024-01-01T10:00:00",), ("1700000000",),
                                ("2024-13-01 10:00:00",)], "s string")
    got = [r[0] for r in ts.select(iso_timestamp("s")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 10, 0, 0, 500000), None, None, None]
    titles = spark.createDataFrame([(" September 5, 2021",), ("Sep 25, 2021",), ("february 3, 2020",)], "s string")
    assert [r[0] for r in titles.select(long_english_date("s")).collect()] == [dt.date(2021, 9, 5), None, None]


def test_products_with_null_order_id_count_as_ordered(spark):
    products = spark.createDataFrame([(1, "a", "x"), (2, "b", "x")], schema_of("products"))
    orders = _orders(spark, [(None, 1, 1, 1, Decimal("1.00"), "2024-01-01", "PAID")])
    assert [r.product_id for r in sales.products_never_ordered(products, orders).collect()] == [2]


def test_category_share_true_division_and_zero_total(spark):
    products = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], schema_of("products"))
    orders = _orders(spark, [(1, 1, 1, 1, Decimal("1.00"), "2024-01-01", "PAID"),
                             (2, 1, 2, 3, Decimal("1.00"), "2024-01-01", "PAID")])
    got = {r.category: r.contribution_percentage for r in sales.category_revenue_share(orders, products).collect()}
    assert got == {"x": 25.0, "y": 75.0}
    zero = _orders(spark, [(1, 1, 1, 1, Decimal("0.00"), "2024-01-01", "PAID")])
    assert [r.contribution_percentage for r in sales.category_revenue_share(zero, products).collect()] == [None]


def test_orphan_orders_count_in_months_not_customers(spark):
    customers = spark.createDataFrame([(1, "Ann", "a@x", "c", "2020-01-01")], schema_of("shoppers"))
    orders = _orders(spark, [(1, 2, 1, 1, Decimal("5.00"), "2024-01-01", "PAID")])
    assert sales.customer_revenue(orders, customers).count() == 0
    assert [r.monthly_revenue for r in sales.monthly_revenue(orders).collect()] == [Decimal("5.00")]


def test_growth_uses_previous_month_with_sales_and_rolling_rows(spark):
    orders = _orders(spark, [(1, 1, 1, 1, Decimal("100.00"), "2024-01-10", "PAID"),
                             (2, 1, 1, 1, Decimal("150.00"), "2024-03-10", "PAID")])
    growth = {r.sales_month: r.mom_growth_percentage for r in sales.mom_growth(orders).collect()}
    assert growth == {"2024-01": None, "2024-03": 50.0}
    days = [(i, 1, 1, 1, Decimal(str(i)), f"2024-{i:02d}-01", "PAID") for i in range(1, 9)]
    rolled = sales.rolling_average_sales(_orders(spark, days)).orderBy("order_date").collect()
    assert rolled[-1].rolling_7d_avg == pytest.approx(sum(range(2, 9)) / 7)


def test_namesakes_collapse_in_consecutive_months(spark):
    customers = spark.createDataFrame([(1, "Kim", "a", "c", None), (2, "Kim", "b", "c", None)], schema_of("shoppers"))
    orders = _orders(spark, [(1, 1, 1, 1, Decimal("1.00"), "2023-12-05", "PAID"),
                             (2, 1, 1, 1, Decimal("1.00"), "2024-01-05", "PAID"),
                             (3, 2, 1, 1, Decimal("1.00"), "2023-12-05", "PAID"),
                             (4, 2, 1, 1, Decimal("1.00"), "2024-01-07", "PAID")])
    assert [r.customer_name for r in sales.consecutive_month_customers(orders, customers).collect()] == ["Kim"]


def test_rank_ties_share_and_leave_gaps(spark):
    customers = spark.createDataFrame([(i, f"c{i}", f"e{i}", "x", None) for i in (1, 2, 3, 4)],
                                      schema_of("shoppers"))
    orders = _orders(spark, [(1, 2, 1, 1, Decimal("10.00"), "2024-01-01", "PAID"),
                             (2, 1, 1, 1, Decimal("10.00"), "2024-01-01", "PAID"),
                             (3, 3, 1, 1, Decimal("5.00"), "2024-01-01", "PAID"),
                             (4, 4, 1, None, Decimal("5.00"), "2024-01-01", "PAID")])
    ranks = {r.customer_id: r.revenue_rank for r in sales.customer_revenue_rank(orders, customers).collect()}
    assert ranks == {1: 1, 2: 1, 3: 3, 4: 4}
    assert sales.top_customers(orders, customers, 1).collect()[0].customer_id == 1


def _clicks(spark, rows):
    df = spark.createDataFrame(rows, "event_id long, customer_id long, event_timestamp string, "
                                     "page_url string, device_type string")
    return quality.clean_web_events(df)


def test_sessions_exact_thirty_minutes_continue(spark):
    events = _clicks(spark, [(1, 1, "2024-01-01 00:00:00", "/a", "mobile"),
                             (2, 1, "2024-01-01 00:30:00", "/b", "mobile"),
                             (3, 1, "2024-01-01 01:00:00.000001", "/c", "tablet"),
                             (4, 2, "2024-01-01 00:00:00", "/a", None)])
    ids = {r.event_id: r.session_id for r in clickstream.sessionize(events).collect()}
    assert ids == {1: 1, 2: 1, 3: 2, 4: 3}
    stats = clickstream.bounce_rate(events).first()
    assert (stats.total_sessions, stats.bounced_sessions, stats.bounce_rate) == (3, 2, 66.67)
    share = {r.device_type: r.traffic_percentage for r in clickstream.device_share(events).collect()}
    assert share == {"mobile": pytest.approx(200 / 3), "tablet": pytest.approx(100 / 3)}


def test_sessions_on_empty_input(spark):
    events = _clicks(spark, [(1, 1, "bad", "/a", "mobile")])
    assert clickstream.bounce_rate(events).first().bounce_rate == 0.0
    assert clickstream.session_count(events).first().total_sessions == 0


def test_duplicate_keys_include_null_group(spark):
    df = spark.createDataFrame([(1, "a", "x@y", "c", None), (2, "b", "x@y", "c", None),
                                (3, "c", None, "c", None), (4, "d", None, "c", None),
                                (5, "e", "X@y", "c", None)], schema_of("shoppers"))
    assert sorted(r.customer_id for r in quality.duplicate_rows(df, ["email"]).collect()) == [1, 2, 3, 4]


def test_lead_actor_first_or_second_only(spark):
    titles = spark.createDataFrame(
        [(1, "Movie", "A", None, "X, Dario Velcourt", None, 2020, None, None, "Dramas", "d"),
         (2, "Movie", "B", None, "Dario Velcourt,Y", None, 2021, None, None, "Dramas", "d"),
         (3, "Movie", "C", None, "X, Y, Dario Velcourt", None, 2022, None, None, "Dramas", "d"),
         (4, "Movie", "D", None, None, None, 2023, None, None, "Dramas", "d")], schema_of("titles"))
    assert [r.title for r in catalog.lead_actor_titles(titles, "Dario Velcourt").collect()] == ["B", "A"]
