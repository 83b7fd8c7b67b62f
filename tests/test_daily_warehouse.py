"""Daily star-schema loads and the order file's run from CSV, on rows made up for the tests."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlake.operators.quality import MissingColumnsError
from martlake.plans import order_feed
from martlake.plans.daily_warehouse import load_delivery
from martlake.sources import csv_sink

LINES = "order_id BIGINT, customer_id BIGINT, product_id BIGINT, quantity INT, unit_price DECIMAL(10,2), order_date STRING, payment_status STRING"


@pytest.fixture()
def database(spark):
    name = f"case_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


@pytest.fixture(scope="module")
def people(spark):
    shoppers = spark.createDataFrame([(1, "Ann", "a@example.com", " pune ", "2024-01-01")],
                                     "customer_id BIGINT, customer_name STRING, email STRING, city STRING, signup_date STRING")
    return shoppers, spark.createDataFrame([(7, "Cup", "Home")], "product_id BIGINT, product_name STRING, category STRING")


def line(order, customer=1, date="2024-01-05", status="Paid", product=7, price="2.50"):
    return order, customer, product, 2, Decimal(price), date, status


# Repeats in and across files, a newer status, missing dates and statuses, lines without ids
FILES = {
    "a": [line(1), line(1), line(2, date=None), line(3, date="2024-02-30"), line(4, customer=None), line(None)],
    "b": [line(1), line(1, status="Refunded"), line(2, date=None), line(5, date="2024-02-01", status=None)],
    "c": [],
    "d": [line(5, date="2024-02-01", status="UNKNOWN"), line(6, date="2023-12-31", product=8)],
}
FACT = {(1, 20240105, "Paid"), (1, 20240105, "Refunded"), (2, None, "Paid"), (3, None, "Paid"),
        (5, 20240201, "UNKNOWN"), (6, 20231231, "Paid")}


@pytest.mark.parametrize("order", ["abcd", "dcba", "aabbcdab"])
def test_fact_holds_each_row_once_in_any_order(spark, database, people, order):
    for name in order:
        load_delivery(spark, spark.createDataFrame(FILES[name], LINES), name, *people, database)
    fact = [(r.order_id, r.date_key, r.payment_status) for r in spark.table(f"{database}.fact_sales").collect()]
    assert len(fact) == len(FACT) and set(fact) == FACT
    dates = [(r.date_key, str(r.date), r.year, r.month, r.day) for r in spark.table(f"{database}.dim_date").collect()]
    assert sorted(dates) == [(20231231, "2023-12-31", 2023, 12, 31), (20240105, "2024-01-05", 2024, 1, 5), (20240201, "2024-02-01", 2024, 2, 1)]
    assert spark.table(f"{database}.dim_customer").first().city == "Pune"
    assert spark.table(f"{database}.dim_product").count() == 1
    log = spark.table(f"{database}.load_log").orderBy("loaded_at").collect()
    assert [(r.delivery, r.rows_delivered, r.outcome) for r in log] == [(n, len(FILES[n]), "loaded") for n in order]


def test_a_file_without_customers_changes_no_table(spark, database, people):
    load_delivery(spark, spark.createDataFrame(FILES["a"], LINES), "a", *people, database)
    tables = ("fact_sales", "staging_purchases", "dim_customer", "dim_product", "dim_date")
    before = [sorted(spark.table(f"{database}.{t}").collect(), key=repr) for t in tables]
    with pytest.raises(MissingColumnsError):
        load_delivery(spark, spark.createDataFrame(FILES["b"], LINES).drop("customer_id"), "b", *people, database)
    assert [sorted(spark.table(f"{database}.{t}").collect(), key=repr) for t in tables] == before
    log = spark.table(f"{database}.load_log").where("delivery = 'b'").first()
    assert log.rows_delivered == 4 and "customer_id" in log.outcome


def test_order_file_run_shows_all_loads_and_can_be_repeated(spark, database, tmp_dir):
    rows = [(1, 1, "2024-01-01", 10.0), (2, 1, "2024-01-02", 99.0), (3, 2, "no date", 20.0), (4, 2, "2024-01-01", 30.0),
            (5, 3, None, 5.0), (6, 4, "2024-01-01", None), (7, 5, "2024-01-01", -1.0)]
    # Four files, so that their order counts
    lines = spark.createDataFrame(rows, "seq INT, order_id BIGINT, order_date STRING, amount DOUBLE")
    csv_sink(lines.repartitionByRange(4, "seq").sortWithinPartitions("seq").drop("seq"), f"{tmp_dir}/orders")
    events = [(1, 10.0), (1, 10.0), (6, 100.0), (7, 0.0)]
    (spark.createDataFrame(events, "order_id BIGINT, amount DOUBLE")
     .withColumn("timestamp", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")).write.parquet(f"{tmp_dir}/events"))
    for _ in range(2):
        stream = spark.readStream.schema("order_id BIGINT, amount DOUBLE, timestamp TIMESTAMP_NTZ").parquet(f"{tmp_dir}/events")
        out = order_feed.csv_warehouse_run(spark, f"{tmp_dir}/orders", stream, database, f"{tmp_dir}/run")
        found = {r.order_id: tuple(None if v is None else float(v) for v in r[1:]) for r in out.collect()}
        assert found == {1: (0.12, 0.12, 2, 0.24), 2: (0.36, 0.24, 0, None), 3: (None, 0.06, 0, None), 6: (None, None, 1, 1.2)}
