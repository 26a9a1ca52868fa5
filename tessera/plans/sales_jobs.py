"""Sales and user activity: revenue by nation, and the clicks that led to purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import utc_instant
from tessera.operators.attribution import credit_last_before
from tessera.plans.tables import load


def nation_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per nation and year of its customers' orders, beside that of the calendar year before.

    Sales whose order, customer or nation is unknown are reported under a null nation, those without
    an order date under a null year, so the revenue adds up to that of all priced sales.
    """
    price = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    # Summed per order first: the joins then carry one row per order.
    sales = load(spark, data_dir, "lineitem").where(price.isNotNull()).groupBy("l_orderkey").agg(F.sum(price).alias("revenue"))
    orders = load(spark, data_dir, "orders").select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("year"))
    customers = load(spark, data_dir, "customer").select("c_custkey", "c_nationkey")
    nations = load(spark, data_dir, "nation").join(
        load(spark, data_dir, "region"), F.col("n_regionkey") == F.col("r_regionkey"), "left").select(
            "n_nationkey", F.col("n_name").alias("nation"), F.col("r_name").alias("region"))
    by_customer = (sales.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left")
                   .groupBy("o_custkey", "year").agg(F.sum("revenue").alias("revenue")))
    yearly = (by_customer.join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
              .join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
              .groupBy("region", "nation", "year").agg(F.sum("revenue").alias("revenue")))
    in_order = Window.partitionBy("region", "nation").orderBy("year")
    follows = F.lag("year").over(in_order) == F.col("year") - 1
    return yearly.withColumn("previous_revenue", F.when(follows, F.lag("revenue").over(in_order)))


NATION_REVENUE_SQL = """
WITH yearly AS (
  SELECT r_name AS region, n_name AS nation, year(o_orderdate)::INTEGER AS year, sum(l_extendedprice * (1 - l_discount)) AS revenue
  FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
  LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey
  WHERE l_extendedprice IS NOT NULL AND l_discount IS NOT NULL GROUP BY ALL)
SELECT y.region, y.nation, y.year, y.revenue, p.revenue AS previous_revenue
FROM yearly y LEFT JOIN yearly p ON p.nation IS NOT DISTINCT FROM y.nation AND p.year = y.year - 1
"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the user's last click before it, to see which clicks pay."""
    events = load(spark, data_dir, "events")
    credited = credit_last_before(events.withColumn("ts", utc_instant(events, "ts")), "purchase", "click")
    return credited.select(F.col("event_id").alias("purchase_id"), "user_id", F.col("ts").alias("purchased_at"), "value",
                           F.col("cause.event_id").alias("click_id"), F.col("cause.ts").alias("clicked_at"))


PURCHASE_ATTRIBUTION_SQL = """
WITH clicks AS (
  SELECT user_id, ts, max(event_id) AS event_id FROM events WHERE event_type = 'click' AND ts IS NOT NULL GROUP BY user_id, ts)
SELECT p.event_id AS purchase_id, p.user_id, p.ts AS purchased_at, p.value, c.event_id AS click_id, c.ts AS clicked_at
FROM (SELECT * FROM events WHERE event_type = 'purchase') p ASOF LEFT JOIN clicks c ON p.user_id = c.user_id AND p.ts >= c.ts
"""


# Jobs of this module that take (session, data folder).
JOBS = ("nation_revenue_report", "purchase_attribution")
