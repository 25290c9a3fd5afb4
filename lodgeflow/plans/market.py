"""Market, host and listing reports over the silver tables and the OBT."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.functions import expressions as E
from lodgeflow.functions import stats as S
from lodgeflow.operators.dedup import latest_per_key
from lodgeflow.plans import tables
from lodgeflow.sources.schemas import KEYS

# Share of all OBT rows from which a listing counts as hot.
HOT_LISTING_SHARE = 0.01
# Hosts in the top-hosts report.
TOP_HOSTS = 10
# Quantiles of the price-quantile report and the relative rank error allowed.
PRICE_QUANTILES = [0.10, 0.25, 0.50, 0.75, 0.90]
QUANTILE_ACCURACY = 10000


def monthly_revenue_by_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bookings, nights, revenue and unpriced bookings per month and normalized status."""
    o = tables.obt(spark, sf_dir)
    return (
        o.where(F.col("booking_date").isNotNull())
        .groupBy(E.month_key("booking_date").alias("booking_month"), E.normalized_status().alias("status"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.coalesce(F.sum("nights_booked"), F.lit(0)).cast("bigint").alias("nights"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
            F.count_if(F.col("total_amount").isNull()).alias("unpriced_bookings"),
        )
    )


def city_market_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bookings, distinct listings and price mean and median per country and city."""
    known = tables.obt(spark, sf_dir).where(F.col("city").isNotNull())
    place = F.struct("country", "city").alias("place")
    # Listings are counted by themselves; beside them, the median would be collected per listing.
    listings = known.groupBy(place).agg(F.count_distinct("listing_id").alias("listings"))
    figures = known.groupBy(place).agg(
        F.count(F.lit(1)).alias("bookings"),
        S.mean("price_per_night").alias("avg_price"),
        S.median("price_per_night").alias("median_price"),
    )
    return figures.join(listings, "place").select("place.*", "bookings", "listings", "avg_price", "median_price")


def host_portfolio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per silver host: current listings, OBT bookings and booked revenue.

    Listings and bookings are counted per host id before joining, so each join sees one
    row per host and the host with the most bookings never sits whole in one task.
    """
    hosts = tables.silver(spark, sf_dir, "hosts").select("host_id", "host_name")
    listings = tables.silver(spark, sf_dir, "listings").groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"))
    booked = tables.obt(spark, sf_dir).where(F.col("host_id").isNotNull()).groupBy("host_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("total_amount").alias("revenue"))
    return hosts.join(listings, "host_id", "left").join(booked, "host_id", "left").select(
        "host_id", "host_name",
        F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


def top_hosts_by_bookings(spark: SparkSession, sf_dir: str, top: int = TOP_HOSTS) -> DataFrame:
    """The hosts with the most OBT bookings, ranked; ties go to the smaller host id.

    Counts are aggregated per host first; the ordered limit keeps the top rows of each
    partition before merging, so only ``top`` rows per partition move, and the ranking
    runs over the ``top`` rows that remain.
    """
    counts = tables.obt(spark, sf_dir).where(F.col("host_id").isNotNull()).groupBy("host_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.max("host_name").alias("host_name"))
    leaders = counts.orderBy(F.desc("bookings"), "host_id").limit(top)
    w = Window.orderBy(F.desc("bookings"), "host_id")
    return leaders.select(F.row_number().over(w).cast("int").alias("rank"), "host_id", "host_name", "bookings")


def property_room_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current listings and mean price per normalized property type and room type."""
    l = tables.silver(spark, sf_dir, "listings")
    return l.groupBy(F.lower(F.trim("property_type")).alias("property_type"), "room_type").agg(
        F.count(F.lit(1)).alias("listings"), S.mean("price_per_night").alias("avg_price"))


def hot_listing_skew_report(spark: SparkSession, sf_dir: str, share: float = HOT_LISTING_SHARE) -> DataFrame:
    """Listings holding at least ``share`` of all OBT rows.

    Counts per listing aggregate partially before the shuffle; the total is a scalar
    subquery over the same table, evaluated once.
    """
    o = tables.obt(spark, sf_dir)
    total = o.agg(F.count(F.lit(1))).scalar()
    counts = o.where(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(F.count(F.lit(1)).alias("bookings"))
    return counts.where(F.col("bookings") >= total * share).select(
        "listing_id", "bookings", (F.col("bookings") / total).alias("share"))


def silver_listings_truncate_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price band of current listings under the truncating cast, and whether it differs
    from the rounded band."""
    l = tables.silver(spark, sf_dir, "listings")
    tag = E.price_tag("price_per_night", "truncate")
    return l.select(
        "listing_id", "price_per_night", tag.alias("price_per_night_tag"),
        (tag != F.col("price_per_night_tag")).alias("tag_differs"),
    )


def price_quantiles_approx(spark: SparkSession, sf_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate price quantiles per country over current listings.

    The quantile sketch has fixed size per group, so one country with most listings still
    costs bounded memory.
    """
    l = tables.silver(spark, sf_dir, "listings").where(F.col("price_per_night").isNotNull())
    qs = F.percentile_approx(F.col("price_per_night").cast("double"), PRICE_QUANTILES, accuracy)
    out = l.groupBy("country").agg(F.count(F.lit(1)).alias("n"), qs.alias("qs"))
    names = ["p10", "p25", "p50", "p75", "p90"]
    return out.select("country", "n", *[F.col("qs")[i].alias(n) for i, n in enumerate(names)])


def host_name_cleaning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Names of current hosts trimmed and upper-cased, from the bronze name before its
    spaces become underscores."""
    cur = latest_per_key(tables.bronze(spark, sf_dir, "hosts"), KEYS["hosts"])
    return cur.select("host_id", E.trim_upper("host_name").alias("host_name_clean"))
