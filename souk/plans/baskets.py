"""Products that end up in the same orders, for recommendations and bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.plans.marts import delivered_orders

BLOCK_PRODUCTS = 200


def delivered_baskets(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``order_id, product_id``: the different products of each delivered order."""
    bought = items.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    return bought.join(delivered_orders(orders).select("order_id"), "order_id", "left_semi")


def product_pairs(baskets: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """``product_a, product_b`` once for every basket that holds both, ``product_a`` being the smaller.

    Products of a basket are dealt to blocks of about ``block``, and any two blocks meet under a
    key of their own. So a huge order is paired by many tasks, while an ordinary one is a single
    block and takes part in the join once.
    """
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("order_id")) / block)
    dealt = baskets.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks"))
    lower = dealt.select(
        "order_id", F.col("own").alias("low"), F.explode(F.expr("sequence(own, blocks - 1)")).alias("high"),
        F.col("product_id").alias("one"),
    )
    upper = dealt.select(
        "order_id", F.explode(F.expr("sequence(0L, own)")).alias("low"), F.col("own").alias("high"),
        F.col("product_id").alias("other"),
    )
    # Within one block every pair shows up twice; between two blocks once, in either order.
    return (
        lower.join(upper, ["order_id", "low", "high"])
        .where("one < other OR low < high")
        .select(F.least("one", "other").alias("product_a"), F.greatest("one", "other").alias("product_b"))
    )


def products_bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How often two products share a delivered order, and how much more often than by chance.

    One row per pair that shares any: ``orders_together``; ``orders_a`` and ``orders_b``, the
    orders with each product; and ``lift``, the first against what independent sales would give.
    Pairs and products are counted by partial aggregates, so a product that half of all orders
    hold costs no task more than one count per partner.
    """
    baskets = delivered_baskets(orders, items)
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    together = product_pairs(baskets).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    all_orders = baskets.select(F.count_distinct("order_id")).scalar()
    return (
        together.join(sold.toDF("product_a", "orders_a"), "product_a")
        .join(sold.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * all_orders / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
    )
