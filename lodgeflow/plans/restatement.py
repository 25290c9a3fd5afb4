"""How booked revenue grew with each delivery, and what later corrections changed of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.functions import expressions as E
from lodgeflow.operators.dedup import latest_per_key
from lodgeflow.plans import tables
from lodgeflow.plans.model_sql import BRONZE_BOOKINGS_SQL

MONEY = "decimal(28,2)"


def restated_revenue(bronze: DataFrame) -> DataFrame:
    """Revenue per booking month after every delivery, split into that of new bookings and changes of known ones.

    The newest row of a booking within a delivery is its state after that delivery, since loads only take later rows.
    So each state is compared with the booking's one before, and months add up these differences.  Cancelled bookings and
    those without a date count nowhere, a missing amount counts as 0.
    """
    keyed = bronze.where("booking_id is not null").withColumn("state", F.struct("booking_id", "delivery_no"))
    cancelled = F.coalesce(F.lower(F.trim("booking_status")) == "cancelled", F.lit(False))
    amount = F.coalesce(E.total_amount(), F.lit(0)).cast(MONEY)
    states = latest_per_key(keyed, "state").select("booking_id", "delivery_no", F.when(
        ~cancelled & F.col("booking_date").isNotNull(), F.struct(E.month_key("booking_date").alias("month"), amount.alias("amount"))).alias("now"))
    earlier = Window.partitionBy("booking_id").orderBy("delivery_no")
    parts = states.select("delivery_no", "now", F.lag("now").over(earlier).alias("before"), (F.row_number().over(earlier) == 1).alias("new"))
    changes = parts.select("delivery_no", "new", F.explode(F.array(F.struct("now.month", "now.amount"), F.struct(
        F.col("before.month").alias("month"), (-F.col("before.amount")).alias("amount")))).alias("part")).where("part.month is not null")
    summed = changes.groupBy("delivery_no", F.col("part.month").alias("booking_month")).agg(
        *[F.sum(F.when(F.col("new") == is_new, F.col("part.amount")).otherwise(0)).cast(MONEY).alias(name)
          for name, is_new in (("new_revenue", True), ("restated_revenue", False))])
    runs = bronze.agg(F.explode(F.sequence(F.lit(1), F.max("delivery_no"))).alias("delivery_no"))
    # One row per delivery and month, so the running sums are over few rows.
    grid = summed.select("booking_month").distinct().join(F.broadcast(runs)).join(summed, ["delivery_no", "booking_month"], "left").fillna(
        0, ["new_revenue", "restated_revenue"])
    so_far = Window.partitionBy("booking_month").orderBy("delivery_no")
    revenue = F.sum(F.col("new_revenue") + F.col("restated_revenue")).over(so_far)
    return grid.select("delivery_no", "booking_month", revenue.cast(MONEY).alias("revenue"), "new_revenue", "restated_revenue")


def revenue_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue per delivery and booking month, with the parts that are new and restated."""
    return restated_revenue(tables.bronze(spark, sf_dir, "bookings"))


REVENUE_RESTATEMENT_SQL = f"""
WITH bronze AS ({BRONZE_BOOKINGS_SQL}),
runs AS (SELECT unnest(generate_series(1, (SELECT max(delivery_no) FROM bronze))) AS run),
states AS (
  SELECT run, booking_id, strftime(booking_date, '%Y-%m') AS booking_month,
         coalesce(round(nights_booked * booking_amount, 2) + service_fee + cleaning_fee, 0) AS amount,
         booking_date IS NOT NULL AND lower(trim(coalesce(booking_status, ''))) <> 'cancelled' AS counts,
         min(delivery_no) OVER (PARTITION BY run, booking_id) = run AS is_new
  FROM runs JOIN bronze ON delivery_no <= run WHERE booking_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run, booking_id ORDER BY created_at DESC NULLS LAST, listing_id DESC NULLS LAST,
    booking_date DESC NULLS LAST, nights_booked DESC NULLS LAST, booking_amount DESC NULLS LAST, service_fee DESC NULLS LAST,
    cleaning_fee DESC NULLS LAST, booking_status DESC NULLS LAST, delivery_no DESC, source_file DESC) = 1
),
months AS (SELECT DISTINCT booking_month FROM states WHERE counts),
totals AS (
  SELECT run, m.booking_month, coalesce(sum(amount), 0) AS revenue, coalesce(sum(amount) FILTER (WHERE is_new), 0) AS new_revenue
  FROM runs CROSS JOIN months m LEFT JOIN states s USING (run, booking_month) WHERE coalesce(counts, true) GROUP BY ALL
),
filled AS (
  SELECT run, booking_month, coalesce(revenue, 0) AS revenue, coalesce(new_revenue, 0) AS new_revenue
  FROM runs CROSS JOIN months LEFT JOIN totals USING (run, booking_month)
)
SELECT run, booking_month, revenue, new_revenue,
       revenue - coalesce(lag(revenue) OVER (PARTITION BY booking_month ORDER BY run), 0) - new_revenue
FROM filled"""
