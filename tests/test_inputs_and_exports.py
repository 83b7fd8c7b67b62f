"""Tables of several files, missing columns, repeated exports and exact percentages."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlake.functions.money import percent
from martlake.functions.parsing import iso_date
from martlake.jobs import orders, quality
from martlake.operators import clickstream
from martlake.operators.graph import page_rank
from martlake.operators.quality import MissingColumnsError
from martlake.plans import shop
from martlake.sources import csv_scan, csv_sink, partitioned_write


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_stream_reads_a_table_of_several_files(spark, small, tmp_dir):
    spark.read.parquet(f"{small}/order_events.parquet").repartition(3).write.parquet(f"{tmp_dir}/order_events.parquet")
    one, many = (orders.stream_clean_order_events(spark, d) for d in (small, tmp_dir))
    assert many.count() > 0 and one.exceptAll(many).count() == 0 == many.exceptAll(one).count()


@pytest.mark.parametrize("job,table,column", [
    (quality.shop_ingest_validate, "shoppers", "email"), (quality.clickstream_sessionize_export, "web_events", "page_url")])
def test_jobs_fail_when_a_file_lacks_a_column(spark, small, tmp_dir, job, table, column):
    for name in ("shoppers", "products", "purchases", "web_events"):
        rows = spark.read.parquet(f"{small}/{name}.parquet").limit(50)
        (rows.drop(column) if name == table else rows).write.parquet(f"{tmp_dir}/{name}.parquet")
    with pytest.raises(MissingColumnsError):
        job(spark, tmp_dir)


def test_second_export_leaves_no_old_partition(spark, tmp_dir):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, k string")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        partitioned_write(rows, f"{tmp_dir}/t", ["k"])
        partitioned_write(rows.where("k = 'a'"), f"{tmp_dir}/t", ["k"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_dir}/t").collect()] == [(1, "a")]


def test_empty_device_survives_the_export(spark, tmp_dir):
    events = spark.createDataFrame([(1, 5, "2024-01-01 10:00:00", "/", ""), (2, 5, "2024-01-01 10:01:00", "/", None)],
                                   "event_id long, customer_id long, event_timestamp string, page_url string, device_type string")
    back = shop.export_web_events_by_day_device(spark, events, f"{tmp_dir}/e").orderBy("event_id").collect()
    assert [r.device_type for r in back] == ["", None]


def test_percent_rounds_once(spark):
    rows = [("4999.96", "100000000.00", 0.0), ("5000.00", "100000000.00", 0.01), ("-1.00", "8.00", -12.5), ("1.00", "0.00", None),
            ("-0.01", "200.00", -0.01)]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b, _ in rows], "a decimal(20,2), b decimal(20,2)")
    assert [r[0] for r in df.select(percent("a", "b")).collect()] == [want for _, _, want in rows]


def test_date_followed_by_a_line_break_is_no_date(spark):
    assert spark.range(1).select(iso_date(F.lit("2024-01-01\n"))).first()[0] is None


def test_csv_round_trip_loses_nothing(spark, tmp_dir):
    # Made-up texts with all that a CSV file can trip over.
    texts = [" outer ", "", None, "a\nb", "a\r\nb", 'say "x", y', "\\", "NA", "\t", "é", "'", '"', "#", "\\N"]
    df = spark.createDataFrame(list(enumerate(texts)), "n long, t string")
    csv_sink(df, f"{tmp_dir}/c")
    assert {r.n: r.t for r in csv_scan(spark, f"{tmp_dir}/c", "n long, t string", null_tokens=()).collect()} == dict(enumerate(texts))
    nulled = {r.n: r.t for r in csv_scan(spark, f"{tmp_dir}/c").collect()}
    assert nulled[7] is None and nulled[1] is None and nulled[0] == " outer "


def test_missing_marks_leave_number_columns_numbers(spark, tmp_dir):
    with open(f"{tmp_dir}/n.csv", "w") as f:
        f.write("a,b,c\n1,1.5,x\nNA,n/a,2\n")
    assert csv_scan(spark, f"{tmp_dir}/n.csv").dtypes == [("a", "bigint"), ("b", "double"), ("c", "string")]


def test_large_csv_tables_are_many_compressed_files(spark, tmp_dir):
    csv_sink(spark.range(2_100_000).coalesce(1), f"{tmp_dir}/c")
    files = [f for f in os.listdir(f"{tmp_dir}/c") if f.startswith("part-")]
    assert len(files) == 3 and all(f.endswith(".csv.gz") for f in files)
    assert csv_scan(spark, f"{tmp_dir}/c", "id long").agg(F.count("id"), F.sum("id")).first()[:] == (2_100_000, 2_099_999 * 1_050_000)


def counted(df):
    """``df`` and a counter of the rows that are read from it."""
    rows = df.sparkSession.sparkContext.accumulator(0)

    def run(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    return df.mapInArrow(run, df.schema), rows


def test_sessions_and_page_ranks_read_their_input_no_more_often_than_needed(spark):
    visits = spark.range(60).selectExpr("id AS event_id", "id % 7 AS customer_id", "'/a' AS page_url", "'web' AS device_type",
                                        "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, id * id) AS event_timestamp")
    events, read = counted(visits)
    numbered = clickstream.sessionize(events).localCheckpoint()
    # Once for the activity of each half hour and once for the events themselves.
    assert read.value == 2 * 60
    assert clickstream.bounce_rate(numbered).collect() == clickstream.bounce_rate(visits).collect()
    edges, read = counted(spark.range(5).selectExpr("id AS src", "(id + 1) % 5 AS dst", "1L AS weight"))
    assert page_rank(edges).count() == 5
    assert read.value == 5


def test_traffic_figures_count_sessions_once(spark):
    events, read = counted(spark.range(9).selectExpr("id AS event_id", "id AS session_id", "'web' AS device_type"))
    figures = {(r.metric, r.item): r.value for r in shop.traffic_figures(events).collect()}
    assert figures == {("total_sessions", None): 9.0, ("bounce_rate", None): 100.0, ("traffic_percentage", "web"): 100.0}
    # The other two passes are for the devices and their total.
    assert read.value <= 3 * 9
