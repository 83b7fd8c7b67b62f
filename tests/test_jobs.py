"""Batch jobs: stored outputs, failure modes and the shape of their plans."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from martlake.jobs import clickstream as click_jobs
from martlake.jobs import orders as order_jobs
from martlake.jobs import quality as quality_jobs
from martlake.jobs import sales as sales_jobs
from martlake.operators import clickstream
from martlake.operators.quality import MissingColumnsError, clean_web_events
from martlake.plans import order_feed, shop
from martlake.session import local_path
from martlake.sources import read_table, read_tables


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partitioned_export_prunes_by_date(spark, small, tmp_dir):
    out = os.path.join(tmp_dir, "events")
    back = shop.export_web_events_by_day_device(spark, read_table(spark, small, "web_events"), out)
    one_day = back.where(F.col("event_date") == F.lit("2023-03-01").cast("date"))
    plan = _plan(one_day)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert one_day.count() == back.where(F.to_date("event_timestamp") == F.lit("2023-03-01")).count()
    folders = os.listdir(out)
    assert any(f.startswith("event_date=") for f in folders)
    assert back.count() == clean_web_events(read_table(spark, small, "web_events")).count()


def test_footprint_matches_files_on_disk(spark, small, tmp_dir):
    stored, report = shop.clickstream_export(spark, read_table(spark, small, "web_events"), tmp_dir)
    sizes = {r.format: r for r in shop.format_footprint(spark, report["csv_path"], report["parquet_path"]).collect()}
    for fmt, path in (("csv", report["csv_path"]), ("parquet", report["parquet_path"])):
        on_disk = sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(local_path(path))
                      for f in files if not f.startswith((".", "_")))
        assert sizes[fmt].size_mib == pytest.approx(on_disk / 1048576)
        assert sizes[fmt].row_count == stored.count()
    csv_back = shop.read_sessionized_csv(spark, report["csv_path"])
    assert csv_back.exceptAll(stored).count() == 0 and stored.exceptAll(csv_back).count() == 0


def test_ingest_fails_on_missing_table_or_column(spark, small, tmp_dir):
    partial = os.path.join(tmp_dir, "partial")
    os.makedirs(partial)
    for name in ("shoppers", "purchases", "products"):
        shutil.copytree(os.path.join(small, f"{name}.parquet"), os.path.join(partial, f"{name}.parquet")) \
            if os.path.isdir(os.path.join(small, f"{name}.parquet")) else \
            shutil.copy(os.path.join(small, f"{name}.parquet"), partial)
    with pytest.raises(FileNotFoundError):
        shop.ingest_validate(spark, partial)
    no_email = spark.read.parquet(os.path.join(small, "shoppers.parquet")).drop("email")
    with pytest.raises(MissingColumnsError):
        shop.check_required_columns({"shoppers": no_email})


def test_staging_load_rejects_missing_customer_column(spark, small, tmp_dir):
    folder = os.path.join(tmp_dir, "raw")
    spark.read.parquet(os.path.join(small, "purchases.parquet")).drop("customer_id") \
        .write.parquet(os.path.join(folder, "purchases.parquet"))
    with pytest.raises(MissingColumnsError):
        shop.staging_load(spark, folder, os.path.join(tmp_dir, "staged"), poke_seconds=0.1, timeout_seconds=1)
    assert not os.path.exists(os.path.join(tmp_dir, "staged"))
    with pytest.raises(TimeoutError):
        shop.wait_for_input(spark, os.path.join(tmp_dir, "never"), poke_seconds=0.1, timeout_seconds=0.3)


def test_staging_reports_extracted_rows(spark, small, tmp_dir):
    staged, report = shop.staging_load(spark, small, os.path.join(tmp_dir, "s"), poke_seconds=0.1)
    assert report["extracted_rows"] == read_table(spark, small, "purchases").count()
    assert staged.count() == staged.distinct().count()


def test_elt_keeps_raw_table_untouched(spark, small):
    raw = read_table(spark, small, "order_feed")
    spark.sql("CREATE DATABASE IF NOT EXISTS elt_case")
    first = order_feed.batch_elt(spark, raw, "elt_case.raw", "elt_case.clean").collect()
    assert spark.table("elt_case.raw").exceptAll(raw).count() == 0
    assert len(first) == len({r.order_id for r in first})
    again = order_feed.batch_elt(spark, raw, "elt_case.raw", "elt_case.clean").collect()
    assert sorted(again) == sorted(first)


def test_etl_reports_counts(spark, small, tmp_dir):
    raw = read_table(spark, small, "order_feed")
    stored, report = order_feed.batch_etl(spark, raw, os.path.join(tmp_dir, "c"), os.path.join(tmp_dir, "q"))
    quarantined = spark.read.parquet(os.path.join(tmp_dir, "q")).count()
    assert report == {"rows_extracted": raw.count(), "rows_kept": stored.count()}
    assert report["rows_kept"] + quarantined == report["rows_extracted"]


def test_session_plans_partition_events_by_customer_and_slot(spark, small):
    gaps = _plan(click_jobs.event_gaps(spark, small))
    assert "hashpartitioning(customer_id" in gaps
    assert "SinglePartition" not in gaps
    plan = _plan(click_jobs.sessionize_clicks(spark, small))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    # the only single-partition step is the prefix sum over per-partition totals
    assert plan.count("Exchange SinglePartition") <= 1


def test_reports_pre_aggregate_before_joining(spark, small):
    plan = _plan(sales_jobs.customer_revenue(spark, small))
    agg_at = plan.find("partial_sum")
    assert agg_at >= 0
    assert "PythonUDF" not in plan
    scan = sales_jobs.top_customers_by_revenue(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<customer_id:bigint,quantity:int,unit_price:decimal(10,2)>" in scan


def test_shop_clean_tables_store_clean_rows(spark, small, tmp_dir):
    tables = read_tables(spark, small)
    report = {r.table_name: r for r in shop.clean_tables(spark, tables, tmp_dir).collect()}
    stored = spark.read.parquet(os.path.join(tmp_dir, "web_events"))
    assert report["web_events"].rows_out == stored.count() == clean_web_events(tables["web_events"]).count()
    assert quality_jobs.clean_shoppers(spark, small).count() == report["shoppers"].rows_out


def test_reconcile_shows_duplicates_as_stream_difference(spark, small):
    rows = {r.output_name: r for r in order_jobs.reconcile_order_outputs(spark, small).collect()}
    assert rows["etl"].not_in_etl == 0
    assert rows["stream"].row_count >= rows["stream"].distinct_orders
