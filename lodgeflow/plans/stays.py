"""Reports on stays: occupancy of listings, and bookings with the attributes that held on their date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions import expressions as E
from lodgeflow.operators.joins import JoinSpec, hot_keys, join_chain
from lodgeflow.plans import tables
from lodgeflow.plans.builds import warehouse
from lodgeflow.plans.history_sql import DIM_HOSTS_SNAPSHOT_SQL, DIM_LISTINGS_SNAPSHOT_SQL
from lodgeflow.plans.model_sql import OBT_SQL
from lodgeflow.plans.models import ROWS_PER_TASK


def occupancy(obt: DataFrame) -> DataFrame:
    """Nights taken per listing and month, nights taken more than once, and the share of the month that is taken.

    A booking takes ``nights_booked`` nights from its date on, also those of the next month.  Cancelled bookings and
    rows without a listing, a date or a night count for nothing.  The nights of a booking within a month are the bits of one
    number, so a booking gives a row per month and not one per night.
    """
    cancelled = F.coalesce(F.lower(F.trim("booking_status")) == "cancelled", F.lit(False))
    stays = obt.where("listing_id is not null and booking_date is not null and nights_booked >= 1").where(~cancelled).select(
        "listing_id", F.col("booking_date").alias("first"), F.date_add("booking_date", F.col("nights_booked") - 1).alias("last"))
    parts = stays.select("*", F.explode(F.expr("sequence(trunc(first, 'MM'), last, interval 1 month)")).alias("month")).select(
        "listing_id", "month", F.greatest("first", "month").alias("first"), F.least("last", F.last_day("month")).alias("last"))
    nights = parts.select("listing_id", "month", F.expr(
        "shiftleft(shiftleft(1L, datediff(last, first) + 1) - 1, day(first) - 1)").alias("nights"))
    # One shuffle serves both steps; the bookings of a frequent listing are spread by month.
    same = nights.repartition("listing_id", "month").groupBy("listing_id", "month", "nights").agg(
        (F.count(F.lit(1)) > 1).alias("repeated"))
    taken = same.groupBy("listing_id", "month").agg(F.expr("""aggregate(collect_list(struct(nights, repeated)),
        struct(0L as once, 0L as again), (found, stay) -> struct(found.once | stay.nights as once,
            found.again | if(stay.repeated, stay.nights, found.once & stay.nights) as again))""").alias("taken"))
    months = taken.select("listing_id", F.last_day("month").alias("last"), F.bit_count("taken.once").alias("booked_nights"),
                          F.bit_count("taken.again").alias("overbooked_nights"))
    return months.select("listing_id", E.month_key("last").alias("month"), "booked_nights", "overbooked_nights",
                         (F.col("booked_nights") / F.dayofmonth("last")).alias("occupancy"))


def listing_occupancy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly occupancy of every listing in the one big table."""
    return occupancy(tables.obt(spark, sf_dir))


def _versions(history: DataFrame, key: str, **columns: str) -> DataFrame:
    """All versions of a key in one array.  A key has at most one version per delivery."""
    version = F.struct("valid_from", "valid_to", *[F.col(c).alias(name) for name, c in columns.items()])
    return history.groupBy(key).agg(F.collect_list(version).alias("versions"))


def with_history(obt: DataFrame, dim_listings: DataFrame, dim_hosts: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Every booking with the listing and host attributes that held at the start of its booking date.

    Where no version was in force, or the id or date is NULL, the attributes are NULL.  A listing has one host in all
    rows of the one big table, so versions of hosts are joined to listings first and bookings are shuffled once;
    a listing with more than ``rows_per_task`` bookings is split over several tasks.
    """
    hosts = _versions(dim_hosts, "host_id", superhost="is_superhost", quality="response_rate_quality")
    listings = _versions(dim_listings, "listing_id", tag="price_per_night_tag")
    known = obt.where("listing_id is not null").groupBy("listing_id").agg(F.max("host_id").alias("host_id"))
    both = join_chain([
        JoinSpec(known, "k", {"listing_id": "listing_id"}),
        JoinSpec(listings, "l", {"listing_versions": "versions"}, join_on=("k.listing_id", "listing_id")),
        JoinSpec(hosts, "h", {"host_versions": "versions"}, join_on=("k.host_id", "host_id")),
    ])
    own = ["booking_id", "listing_id", "host_id", "booking_date", "total_amount"]
    rows = join_chain([
        JoinSpec(obt.select(*own), "b", {c: c for c in own}),
        JoinSpec(both, "v", {c: c for c in ("listing_versions", "host_versions")}, join_on=("b.listing_id", "listing_id"),
                 hot=hot_keys(obt, "listing_id", rows_per_task), spread_by="b.booking_id"),
    ])
    day = F.col("booking_date").cast("timestamp_ntz")
    listing, host = (F.get(F.filter(c, lambda v: (v["valid_from"] <= day) & (day < v["valid_to"])), 0)
                     for c in ("listing_versions", "host_versions"))
    return rows.select(*own, listing["tag"].alias("tag_then"), listing["valid_from"].alias("listing_valid_from"),
                       host["superhost"].alias("superhost_then"), host["quality"].alias("response_quality_then"),
                       host["valid_from"].alias("host_valid_from"))


def bookings_with_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored bookings with the listing and host attributes of their booking date."""
    wh = warehouse(spark, sf_dir)
    return with_history(wh.obt(), wh.dimension("dim_listings"), wh.dimension("dim_hosts"))


LISTING_OCCUPANCY_SQL = f"""
WITH big AS ({OBT_SQL}),
nights AS (
  SELECT listing_id, CAST(unnest(generate_series(booking_date::TIMESTAMP, booking_date::TIMESTAMP + to_days(nights_booked - 1), INTERVAL 1 DAY)) AS DATE) AS night
  FROM big WHERE listing_id IS NOT NULL AND booking_date IS NOT NULL AND nights_booked >= 1
    AND lower(trim(coalesce(booking_status, ''))) <> 'cancelled'),
taken AS (SELECT listing_id, night, count(*) AS n FROM nights GROUP BY ALL)
SELECT listing_id, strftime(night, '%Y-%m') AS month, count(*) AS booked_nights, count(*) FILTER (n > 1) AS overbooked_nights,
  count(*) / day(last_day(min(night))) AS occupancy
FROM taken GROUP BY listing_id, month
"""

BOOKINGS_WITH_HISTORY_SQL = f"""
WITH big AS ({OBT_SQL}), listing_versions AS ({DIM_LISTINGS_SNAPSHOT_SQL}), host_versions AS ({DIM_HOSTS_SNAPSHOT_SQL})
SELECT b.booking_id, b.listing_id, b.host_id, b.booking_date, b.total_amount, l.price_per_night_tag, l.valid_from,
  h.is_superhost, h.response_rate_quality, h.valid_from
FROM big b
LEFT JOIN listing_versions l ON l.listing_id = b.listing_id AND l.valid_from <= b.booking_date AND b.booking_date < l.valid_to
LEFT JOIN host_versions h ON h.host_id = b.host_id AND h.valid_from <= b.booking_date AND b.booking_date < h.valid_to
"""
