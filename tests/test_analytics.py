"""Open-ended analytics measured by held-out accuracy on data with a known structure."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from martlake.operators import analytics
from martlake.operators.quality import clean_purchases, clean_web_events
from martlake.functions import line_revenue
from martlake.sources import RAW_SCHEMAS, read_table


def test_forecast_beats_the_mean_on_held_out_weeks(spark):
    # made-up daily revenue: upward trend plus a weekday pattern plus noise
    rnd = random.Random(4)
    start = dt.date(2024, 1, 1)
    days = [(start + dt.timedelta(days=i),
             1000 + 3 * i + [0, 50, 80, 40, 20, 300, 250][(start + dt.timedelta(days=i)).weekday()]
             + rnd.gauss(0, 20)) for i in range(182)]
    train, held = days[:154], days[154:]
    daily = spark.createDataFrame(train, "day date, revenue double")
    forecast = {r.forecast_date: r.forecast_revenue
                for r in analytics.forecast_daily_revenue(daily, horizon=28).collect()}
    assert sorted(forecast) == [d for d, _ in held]
    mean = sum(v for _, v in train) / len(train)
    model_err = sum(abs(forecast[d] - v) for d, v in held) / len(held)
    mean_err = sum(abs(mean - v) for _, v in held) / len(held)
    assert model_err < 0.25 * mean_err


def test_propensity_ranks_held_out_buyers_higher(spark):
    # made-up browsing: buyers view the cart and more products
    rnd = random.Random(9)
    rows, buyers, eid = [], [], 0
    for cust in range(1, 401):
        buys = rnd.random() < 0.5
        if buys:
            buyers.append((cust,))
        t = dt.datetime(2024, 1, 1) + dt.timedelta(hours=cust)
        for _ in range(rnd.randint(2, 6) + (4 if buys else 0)):
            eid += 1
            t += dt.timedelta(minutes=rnd.choice([2, 5, 45]))
            page = rnd.choice(["/cart", "/product/1", "/product/2"] if buys else ["/", "/help", "/product/3"])
            rows.append((eid, cust, t.strftime("%Y-%m-%d %H:%M:%S"), page, "mobile"))
    events = spark.createDataFrame(rows, RAW_SCHEMAS["web_events"])
    features = analytics.session_features(analytics.browsing_cells(clean_web_events(events)))
    known = F.abs(F.xxhash64("customer_id")) % 1000 < 600
    scored = analytics.purchase_propensity(features.where(known), spark.createDataFrame(buyers, "customer_id long"),
                                           features.where(~known))
    bought, held = {c for c, in buyers}, scored.collect()
    pos = [r.purchase_probability for r in held if r.customer_id in bought]
    neg = [r.purchase_probability for r in held if r.customer_id not in bought]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    auc = wins / (len(pos) * len(neg))
    assert auc > 0.8


def test_rfm_scores_follow_cut_points(spark):
    rows = []
    for cust in range(1, 201):
        for k in range(cust % 7 + 1):
            rows.append((cust * 100 + k, cust, 1, 1 + cust % 5, Decimal("10.00"),
                         (dt.date(2024, 6, 30) - dt.timedelta(days=cust % 90 + k)).isoformat(), "PAID"))
    orders = clean_purchases(spark.createDataFrame(rows, RAW_SCHEMAS["purchases"]))
    seg = analytics.rfm_segments(orders).collect()
    assert len(seg) == 200
    by_f = sorted(seg, key=lambda r: r.frequency)
    assert by_f[0].f_score <= by_f[-1].f_score
    by_r = sorted(seg, key=lambda r: r.recency_days)
    assert by_r[0].r_score >= by_r[-1].r_score
    assert all(1 <= r.r_score <= 5 and 1 <= r.f_score <= 5 and 1 <= r.m_score <= 5 for r in seg)
    assert {r.segment for r in seg} <= {name for name, _ in analytics.SEGMENT_RULES} | {"needs_attention"}
    assert not math.isnan(float(seg[0].monetary))


def test_forecast_beats_the_mean_on_shop_revenue(spark, data_root):
    orders = clean_purchases(read_table(spark, f"{data_root}/sf0.1", "purchases")).where("order_date IS NOT NULL")
    daily = orders.groupBy(F.col("order_date").alias("day")).agg(F.sum(line_revenue()).alias("revenue")).toPandas().sort_values("day")
    past, held = daily[:-28], daily[-28:]
    rows = spark.createDataFrame([(d, float(v)) for d, v in zip(past.day, past.revenue)], "day date, revenue double")
    forecast = {r.forecast_date: r.forecast_revenue for r in analytics.forecast_daily_revenue(rows, horizon=28).collect()}
    mean = float(past.revenue.astype(float).mean())
    errors = [(abs(forecast[d] - float(v)), abs(mean - float(v))) for d, v in zip(held.day, held.revenue)]
    assert sum(e for e, _ in errors) < sum(e for _, e in errors)


def test_an_order_exported_twice_counts_once(spark):
    rows = [(1, 1, 1, 2, Decimal("10.00"), "2024-06-01", s) for s in ("PENDING", "PAID")]
    got = analytics.rfm_segments(clean_purchases(spark.createDataFrame(rows, RAW_SCHEMAS["purchases"]))).first()
    assert (got.frequency, got.monetary) == (1, Decimal("20.00"))
