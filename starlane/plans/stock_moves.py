"""Stock between stores and over time: what went missing, and what to move where."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlane.functions.columns import utc_date
from starlane.plans.sales import DEFAULT_STOCK_DATE, SALES_LINES_SQL, product_stock_cover, read_sales_lines
from starlane.sources.feeds import read_table

STOCK_COUNT_DIFFERENCES_SQL = SALES_LINES_SQL + """,
counts AS (
  SELECT store_id, product_id, landed_at, min(quantity) AS quantity FROM stocks WHERE quantity IS NOT NULL GROUP BY ALL
),
spans AS (
  SELECT *, lag(quantity) OVER w AS previous, lag(landed_at) OVER w AS since
  FROM counts WINDOW w AS (PARTITION BY store_id, product_id ORDER BY landed_at)
)
SELECT s.store_id, s.product_id, s.landed_at AS counted_at, s.previous AS previous_quantity, s.quantity,
       units AS units_sold, s.quantity - s.previous + units AS difference
FROM (
  SELECT s.store_id, s.product_id, s.landed_at, s.previous, s.quantity, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units
  FROM spans s LEFT JOIN lines l ON l.store_id = s.store_id AND l.product_id = s.product_id
   AND l.order_date >= CAST(timezone('UTC', s.since) AS DATE) AND l.order_date < CAST(timezone('UTC', s.landed_at) AS DATE)
  WHERE s.since IS NOT NULL GROUP BY 1, 2, 3, 4, 5
) s
"""


def count_differences(stocks: DataFrame, lines: DataFrame) -> DataFrame:
    """Each stock count against the one before and the sales in between.

    Sales are summed per store, product and day before they meet the counts, so a best-seller
    brings one row per day. Counts and days then run through one window that keeps a running total
    of units; the total at a count less that at the count before is what was sold between them.
    A day's sales come after its counts. Counts without a quantity, store or product are left out.
    """
    pair = ["store_id", "product_id"]
    counts = stocks.where("quantity is not null and store_id is not null and product_id is not null and landed_at is not null")
    counts = counts.groupBy(*pair, "landed_at").agg(F.min("quantity").alias("quantity")).withColumn("day", utc_date())
    sold = lines.groupBy(*pair, F.col("order_date").alias("day")).agg(F.sum("quantity").alias("units"))
    by_time = Window.partitionBy(*pair).orderBy("day", F.asc_nulls_last("landed_at"))
    both = counts.unionByName(sold, allowMissingColumns=True)
    total = F.coalesce(F.sum("units").over(by_time.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    seen = both.withColumn("total", total).where("landed_at is not null")
    seen = seen.withColumn("previous_quantity", F.lag("quantity").over(by_time)).withColumn("units_sold", F.col("total") - F.lag("total").over(by_time))
    return seen.where("previous_quantity is not null").select(
        *pair, F.col("landed_at").alias("counted_at"), "previous_quantity", "quantity", "units_sold",
        (F.col("quantity") - F.col("previous_quantity") + F.col("units_sold")).alias("difference"))


def stock_count_differences(spark: SparkSession, root: str) -> DataFrame:
    """How much came in (positive) or went missing (negative) between two counts of a product in a store."""
    return count_differences(read_table(spark, root, "stocks"), read_sales_lines(spark, root))


def plan_transfers(balances: DataFrame) -> DataFrame:
    """Transfers that move as much spare stock as possible to stores that run short.

    ``balances`` has one row per store_id and product_id with ``balance``: spare units if positive,
    missing units if negative. For each product, the spare units of its stores are laid end to end
    on one line and the missing units on another; where a piece of one lies beside a piece of the
    other, that many units move. So a product costs a sort of its stores, not all pairs of them.
    """
    sides = balances.where("balance <> 0").select("product_id", "store_id", (F.col("balance") > 0).alias("spare"), F.abs("balance").alias("units"))
    along = Window.partitionBy("product_id", "spare").orderBy("store_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = sides.repartition("product_id").withColumn("end", F.sum("units").over(along))
    # From the far end backwards, the last store seen on a side is the one whose piece covers the place.
    back = Window.partitionBy("product_id").orderBy(F.desc("end"), "spare")
    nearest = lambda spare: F.last(F.when(F.col("spare") == spare, F.col("store_id")), ignorenulls=True).over(
        back.rowsBetween(Window.unboundedPreceding, 0))
    pieces = ends.select("product_id", nearest(True).alias("from_store_id"), nearest(False).alias("to_store_id"),
                         (F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0))).alias("units"))
    return pieces.where("units > 0 and from_store_id is not null and to_store_id is not null")


def stock_transfer_plan(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_STOCK_DATE) -> DataFrame:
    """Transfers of each product from stores with more than 90 days of sales in stock to those with less."""
    cover = product_stock_cover(spark, root, as_of).where("store_id is not null and product_id is not null")
    pairs = cover.groupBy("store_id", "product_id").agg(
        F.min("quantity").alias("quantity"), F.max("units_90d").alias("units"), F.max(F.col("quantity").isNull()).alias("unknown"))
    balance = F.greatest("quantity", F.lit(0)) - F.greatest("units", F.lit(0))
    return plan_transfers(pairs.where("not unknown").select("store_id", "product_id", balance.alias("balance")))
