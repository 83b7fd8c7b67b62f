"""Retention, rolling visitors, unusual days, automated accounts, page moves and the catalog report."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martlake.jobs import catalog, insights
from martlake.operators import analytics, clickstream
from martlake.operators.quality import clean_web_events
from martlake.sources import csv_sink, read_table

EVENTS = "event_id bigint, customer_id bigint, event_timestamp timestamp_ntz, page_url string, device_type string"


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_rolling_visitors_are_near_exact_counts(spark, folder):
    events = clean_web_events(read_table(spark, folder, "web_events"))
    seen = {}
    for day, customer in events.select(F.to_date("event_timestamp"), "customer_id").distinct().collect():
        seen.setdefault(day, set()).add(customer)
    found = {r["event_date"]: r["visitors_estimate"] for r in insights.rolling_28day_visitors(spark, folder).collect()}
    assert found.keys() == seen.keys()
    for day, estimate in found.items():
        exact = len(set().union(*(seen.get(day - dt.timedelta(n), set()) for n in range(28))))
        assert estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact


def test_planted_days_are_found_and_ordinary_ones_are_not(spark):
    # Two years of a weekly rhythm with a season and some noise, made up for the test
    start = dt.date(2023, 1, 1)
    rows = []
    for i in range(730):
        value = (1000 + 500 * (i % 7 == 5)) * (1 + 0.3 * (i / 365)) * (1 + 0.05 * ((i * 7919 % 101) / 50 - 1))
        value *= {200: 3.0, 400: 0.2}.get(i, 1.0)
        if i != 300:
            rows.append((start + dt.timedelta(i), "sales", value))
    found = analytics.unusual_days(spark.createDataFrame(rows, "day date, measure string, value double")).collect()
    assert {((r["day"] - start).days, r["score"] > 0) for r in found} == {(200, True), (300, False), (400, False)}


def test_only_the_crawler_looks_automated(spark, folder):
    events = clean_web_events(read_table(spark, folder, "web_events"))
    busiest = events.groupBy("customer_id").count().orderBy(F.desc("count")).first()["customer_id"]
    assert [r["customer_id"] for r in insights.automated_traffic_accounts(spark, folder).collect()] == [busiest]


def test_moves_between_pages_stay_within_a_session(spark):
    at = dt.datetime(2024, 1, 1, 10)
    visits = [(1, 7, 0, "a"), (2, 7, 10, "b"), (3, 7, 35, "a"), (4, 7, 36, "b"), (5, 7, 90, "c"), (6, 8, 91, "a"), (7, 8, 92, None),
              (8, 8, 93, "b")]
    events = spark.createDataFrame([(e, c, at + dt.timedelta(minutes=m), p, None) for e, c, m, p in visits], EVENTS)
    moves = {(r["src"], r["dst"]): r["weight"] for r in clickstream.page_moves(events).collect()}
    assert moves == {("a", "b"): 2, ("b", "a"): 1}


def test_catalog_report_from_csv_holds_every_figure(spark, folder, tmp_dir):
    csv_sink(read_table(spark, folder, "titles"), f"{tmp_dir}/titles.csv")
    found = {}
    for r in catalog.catalog_csv_report(spark, f"{tmp_dir}/titles.csv").collect():
        found.setdefault(r["report"], []).append((r["item"], r["value"]))
    assert found["missing_directors"] == [(None, catalog.missing_directors(spark, folder).first()[0])]
    assert found["average_show_seasons"] == [(None, catalog.average_show_seasons(spark, folder).first()[0])]
    assert found["titles_added_between"] == [(None, catalog.titles_added_between(spark, folder).count())]
    assert dict(found["monthly_title_additions"]) == {
        f"{r['year']}-{r['month']:02}": r["title_count"] for r in catalog.monthly_title_additions(spark, folder).collect()}
    for report in ("latest_horror_titles", "lead_actor_titles", "title_lookup"):
        listed = [(r["title"], r["release_year"]) for r in getattr(catalog, report)(spark, folder).collect()]
        assert sorted(found.get(report, [])) == sorted(listed)
