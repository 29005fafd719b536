"""Which customer identifiers belong to the same person.

Shop customers turn up under a link id, a customer id or both, and either may change over time. Identifiers that
occur on the same order are one person's, and so are those connected through a chain of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import require_checkpoint_dir
from cartwheel.sources.tables import read_table


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node that it is connected with.

    Alternates two steps until nothing changes (large star and small star): link each node's larger neighbours, then
    its smaller ones, with the smallest neighbour. Chains of any length shrink in few rounds, and a node with many
    links is no long list: its smallest neighbour is a grouped minimum that is joined back.
    """
    require_checkpoint_dir(links.sparkSession)
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().checkpoint()
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (links.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).distinct().checkpoint())
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return nodes.join(links, nodes["node"] == links["a"], "left").select("node", F.coalesce("b", "node").alias("root"))


def people(orders: DataFrame) -> DataFrame:
    """One row per identifier: its person, its orders and the person's orders. ``orders`` may hold all exported versions."""
    def named(kind: str, column: str) -> F.Column:
        text = F.trim(column)
        return F.when(text != "", F.concat(F.lit(kind), text))

    identifiers = F.array_compact(F.array(named("link:", "customer_link_id"), named("id:", "customer_id")))
    seen = orders.select("order_id", F.explode(identifiers).alias("identifier")).distinct()
    first = seen.groupBy("order_id").agg(F.min("identifier").alias("first"))
    persons = connected(seen.join(first, "order_id").select(F.col("identifier").alias("a"), F.col("first").alias("b")))
    # All identifiers of an order have the same person, so each order counts once by its first one.
    totals = (first.groupBy("first").agg(F.count("*").alias("n")).join(persons, F.col("first") == F.col("node"))
              .groupBy("root").agg(F.sum("n").alias("person_orders")))
    return (seen.groupBy("identifier").agg(F.count("*").alias("n_orders"))
            .join(persons, F.col("identifier") == F.col("node")).join(totals, "root")
            .select("identifier", F.col("root").alias("person_id"), "n_orders", "person_orders"))


def customer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people(read_table(spark, tables_dir, "order_export"))
