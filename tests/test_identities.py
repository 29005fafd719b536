"""Identifiers of one person against a plain union of sets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cartwheel.operators.identities import customer_identities, people

SCHEMA = "order_id long, customer_link_id string, customer_id string"


def plain_people(rows: list[tuple]) -> set[tuple]:
    orders = defaultdict(set)
    for order, link, number in rows:
        for kind, text in (("link:", link), ("id:", number)):
            if text and text.strip(" "):
                orders[order].add(kind + text.strip(" "))
    groups: list[set] = []
    for names in filter(None, orders.values()):
        touched = [g for g in groups if g & names]
        groups = [g for g in groups if not g & names] + [set(names).union(*touched)]
    return {(name, min(group), sum(name in names for names in orders.values()),
             sum(bool(names & group) for names in orders.values())) for group in groups for name in group}


def test_people_of_made_up_orders(spark):
    draw = random.Random(3)
    rows = [(draw.randrange(150), draw.choice([None, "", "  ", f"L{draw.randrange(90)} "]), draw.choice([None, str(draw.randrange(90))]))
            for _ in range(200)]
    # A long chain of orders, each of which shares one identifier with the next, and one identifier on many orders.
    rows += [(1000 + i, f"chain{(i + 1) // 2:03}", f"chain{i // 2:03}") for i in range(120)]
    rows += [(5000 + i, "often", f"guest{i}") for i in range(300)] + [(9000, None, None), (9001, "alone", "")]
    got = people(spark.createDataFrame(rows + rows[:50], SCHEMA)).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_people(rows)
    assert people(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_people_of_the_order_export(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{tables_dir}/order_export.parquet").select("order_id", "customer_link_id", "customer_id").collect()
    assert {tuple(r) for r in customer_identities(spark, tables_dir).collect()} == plain_people([tuple(r) for r in rows])
