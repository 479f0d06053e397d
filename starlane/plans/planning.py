"""Reports for planning: products bought together, and sales to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.functions.columns import month_start
from starlane.operators.joins import sent_if_small
from starlane.plans.sales import read_sales_lines
from starlane.session import reliable_checkpoint
from starlane.sources.feeds import read_table

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL AND quantity > 0),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT product_a, product_b, p.orders, p.orders / na.orders AS confidence_a_b, p.orders / nb.orders AS confidence_b_a,
       p.orders * (SELECT count(DISTINCT order_id) FROM b) / (na.orders::DOUBLE * nb.orders) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""


def bought_together(order_items: DataFrame, min_orders: int = 2, block: int = 200) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold together.

    An order holds a product once, however many lines name it; returns and NULL products don't
    count. Products in fewer orders than a pair needs are dropped before pairs are made. The
    products of an order are cut into blocks of about ``block``, and each pair of blocks is a
    group of its own, so a very large order is spread over many tasks.
    """
    held = order_items.where("order_id is not null and product_id is not null and quantity > 0")
    baskets = reliable_checkpoint(held.select("order_id", "product_id").distinct())
    products = reliable_checkpoint(baskets.groupBy("product_id").agg(F.count("*").alias("n")))
    # The catalogue is sent to the baskets, so the orders of a popular product stay spread over many tasks.
    frequent = baskets.join(sent_if_small(products.where(F.col("n") >= min_orders)), "product_id", "left_semi")
    blocks = frequent.groupBy("order_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("size")).where("size > 1")
    placed = frequent.join(blocks.drop("size"), "order_id").withColumn("own", F.expr("cast(pmod(hash(product_id), blocks) as int)"))
    # A pair of blocks (i, j) with i <= j takes one product from each; within a block, i = j.
    x = placed.withColumn("j", F.explode(F.expr("sequence(own, blocks - 1)"))).select("order_id", F.col("own").alias("i"), "j", F.col("product_id").alias("x"))
    y = placed.withColumn("i", F.explode(F.expr("sequence(0, own)"))).select("order_id", "i", F.col("own").alias("j"), F.col("product_id").alias("y"))
    met = x.join(y, ["order_id", "i", "j"]).where("i < j or x < y")
    pairs = met.groupBy(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b")).agg(F.count("*").alias("orders"))
    pairs = pairs.where(F.col("orders") >= min_orders)
    for side in ("a", "b"):
        pairs = pairs.join(sent_if_small(products.toDF(f"product_{side}", f"n_{side}")), f"product_{side}")
    every = baskets.select(F.countDistinct("order_id")).first()[0]
    return pairs.select(
        "product_a", "product_b", "orders", (F.col("orders") / F.col("n_a")).alias("confidence_a_b"), (F.col("orders") / F.col("n_b")).alias("confidence_b_a"),
        (F.col("orders") * F.lit(float(every)) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Market baskets: pairs of products bought in one order, and how much more often than by chance."""
    return bought_together(read_table(spark, root, "order_items"))


def forecast_units(lines: DataFrame, start: dt.date, months: int = 3) -> DataFrame:
    """Units that each store will sell per month from ``start``, the first day of a month.

    The season comes from all stores together: what they sold in the same month a year earlier,
    times their growth since then, measured over the last three months. A store gets its share of
    the last twelve months. So one store's chance results hardly move its forecast. Without sales
    a year earlier, the average of the last three months stands in. Only lines before ``start``
    are read. Returns store_id, month and units for every store that sold anything before.
    """
    before = lines.where(F.col("order_date") < F.lit(start))
    sold = before.groupBy("store_id", month_start("order_date").alias("month")).agg(F.sum("quantity").alias("units"))
    ago = F.expr(f"12 * (year(date'{start}') - year(month)) + month(date'{start}') - month(month)")
    # A row per store and month: small, however many lines there are.
    sold = reliable_checkpoint(sold.withColumn("ago", ago))
    total = {r["ago"]: r["units"] or 0 for r in sold.where("ago <= 15").groupBy("ago").agg(F.sum("units").alias("units")).collect()}
    units = lambda low, high: sum(total.get(k, 0) for k in range(low, high + 1))
    recent, earlier, year = units(1, 3), units(13, 15), units(1, 12)
    forecast = []
    for k in range(months):
        then = total.get(12 - k, 0)
        expected = then * recent / earlier if then > 0 and earlier > 0 else recent / 3
        number = start.year * 12 + start.month - 1 + k
        forecast.append(F.struct(F.lit(dt.date(number // 12, number % 12 + 1, 1)).alias("month"), F.lit(max(0.0, expected / max(1, year))).alias("rate")))
    own = F.greatest(F.coalesce(F.sum(F.when(F.col("ago") <= 12, F.col("units"))), F.lit(0)), F.lit(0))
    stores = sold.groupBy("store_id").agg(own.alias("own")).withColumn("f", F.explode(F.array(*forecast)))
    return stores.select("store_id", "f.month", (F.col("own") * F.col("f.rate")).alias("units"))


def store_sales_forecast(spark: SparkSession, root: str, start: dt.date = dt.date(2023, 10, 1)) -> DataFrame:
    """Forecast of each store's monthly unit sales for the quarter from ``start``."""
    return forecast_units(read_sales_lines(spark, root), start)
