"""Corrected summaries, amount histories, matched arrivals and baskets on made-up rows, compared with plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from martlake.operators.shopping import bought_together
from martlake.plans import order_corrections as plan
from martlake.plans.order_feed import quarantine_reasons, reconcile

FEED = "seq BIGINT, order_id BIGINT, order_date STRING, amount DOUBLE"


def order_file(seed):
    rng = random.Random(seed)
    dates = ["2024-01-01", "2024-01-02", "2024-02-30", None, "2024-01-03"]
    return [(seq, rng.choice([None, *range(12)]), rng.choice(dates), rng.choice([5.0, 5.0, 7.25, 0.0, -1.0, None, float("nan")]))
            for seq in range(1, 80)]


def valid(lines):
    return [(seq, order, date, amount) for seq, order, date, amount in lines if amount is not None and amount > 0]


@pytest.mark.parametrize("arrival", [[0, 1, 2, 3], [0, 0, 1, 2, 0, 1, 3, 3]])
def test_corrections_equal_a_full_recomputation(spark, tmp_dir, arrival):
    lines = order_file(1)
    for delivery in arrival:
        part = spark.createDataFrame(lines[delivery * 20:delivery * 20 + 20], FEED)
        plan.apply_corrections(spark, part, delivery, f"{tmp_dir}/summary")
        plan.add_amount_versions(spark, part, delivery, f"{tmp_dir}/history")

    last = {order: (date, amount) for _, order, date, amount in valid(lines) if date and date != "2024-02-30"}
    days = defaultdict(list)
    for date, amount in last.values():
        days[date].append(amount)
    got = spark.read.parquet(f"{tmp_dir}/summary/summary").collect()
    assert {str(r.order_date): (r.orders, float(r.revenue)) for r in got} == {d: (len(a), sum(a)) for d, a in days.items()}

    history = plan.amount_history(spark, f"{tmp_dir}/history").collect()
    for seq in (1, 20, 21, 45, 79):  # the state at any line can be read back
        state = {order: amount for s, order, _, amount in valid(lines) if s <= seq}
        held = [r for r in history if r.valid_from <= seq and (r.valid_to is None or r.valid_to > seq)]
        assert Counter((r.order_id, float(r.amount)) for r in held) == Counter(state.items())


def test_deliveries_without_valid_lines_change_nothing(spark, tmp_dir):
    for delivery, lines in enumerate([[], [(1, 1, "2024-01-01", 3.0)], [(2, 1, "bad", None)]]):
        part = spark.createDataFrame(lines, FEED)
        plan.apply_corrections(spark, part, delivery, f"{tmp_dir}/summary")
        plan.add_amount_versions(spark, part, delivery, f"{tmp_dir}/history")
    assert [(r.orders, float(r.revenue)) for r in spark.read.parquet(f"{tmp_dir}/summary/summary").collect()] == [(1, 3.0)]
    assert plan.amount_history(spark, f"{tmp_dir}/history").count() == 1


def test_orders_without_an_id_are_equal_to_each_other(spark):
    lines = [(1, None, "2024-01-01", 5.0), (2, None, "2024-01-01", 6.0), (3, 4, "2024-01-01", 6.0)]
    assert [(r.seq, r.reason) for r in quarantine_reasons(spark.createDataFrame(lines, FEED)).collect()] == [(2, "duplicate_order")]
    etl = spark.createDataFrame([(None, 1.0), (1, None), (2, 3.0)], "order_id BIGINT, amount_usd DOUBLE")
    other = spark.createDataFrame([(None, 1.0), (1, None), (1, 3.0)], "order_id BIGINT, amount_usd DOUBLE")
    assert {r.output_name: r.not_in_etl for r in reconcile({"etl": etl, "elt": other}).collect()} == {"etl": 0, "elt": 1}


@pytest.mark.parametrize("block", [500, 3])
def test_products_bought_together_equal_all_pairs(spark, block):
    rng = random.Random(6)
    rows = [(rng.randrange(40), int(rng.paretovariate(0.6)) % 30) for _ in range(300)] + [(99, p) for p in range(30)] + [(50, None)]
    baskets, shared = defaultdict(set), defaultdict(Counter)
    for customer, product in rows:
        if product is not None:
            baskets[customer].add(product)
    for basket in baskets.values():
        for a, b in permutations(basket, 2):
            shared[a][b] += 1
    expected = {(a, i, b, n) for a, others in shared.items()
                for i, (b, n) in enumerate(sorted(others.items(), key=lambda p: (-p[1], p[0]))[:5], 1)}
    got = bought_together(spark.createDataFrame(rows, "customer_id BIGINT, product_id BIGINT"), block=block).collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected)
