"""Recommendations equal a count over all rules, also for customers with many products, however the rules travel."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from cartwheel.operators.shop_planning import LEAST_BASKETS, LEAST_TOGETHER, recommended


def expected_rows(orders: list[tuple[str, set[str]]], top: int) -> set[tuple]:
    single = Counter(p for _, items in orders for p in items)
    both = Counter(pair for _, items in orders for pair in permutations(items, 2))
    rules = {(a, b): (round(n * len(orders) / (single[a] * single[b]), 6), n) for (a, b), n in both.items()
             if min(single[a], single[b]) >= LEAST_BASKETS and n >= LEAST_TOGETHER}
    out = set()
    for customer in {c for c, _ in orders if c}:
        has = set().union(*(items for c, items in orders if c == customer))
        ways = sorted((-lift, -n, b, a) for (a, b), (lift, n) in rules.items() if a in has and b not in has)
        best = {}
        for lift, n, b, a in ways:
            best.setdefault(b, (a, -lift, -n))
        out |= {(customer, rank, b, *best[b]) for rank, b in enumerate(list(best)[:top], 1)}
    return out


@pytest.mark.parametrize("most_sent", [0, 1_000_000])
def test_few_rules_per_product_are_enough(spark, most_sent):
    draw = random.Random(3)
    products = [f"Product {i:02d}" for i in range(24)]
    orders = [(f"c{min(draw.randrange(40), draw.randrange(40))}" if i % 9 else "", set(draw.sample(products, draw.randint(1, 6))))
              for i in range(500)]
    rows = [(i, customer, "\n".join(f"{p} x1" for p in sorted(items))) for i, (customer, items) in enumerate(orders)]
    frame = spark.createDataFrame(rows, "order_id long, customer_key string, line_items string")
    got = recommended(frame, 3, most_sent).select("customer_id", "rank", "product_name", "because_of", "lift", "bought_together")
    assert {tuple(row) for row in got.collect()} == expected_rows(orders, 3)
