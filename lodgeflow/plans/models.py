"""Silver and gold models of the rental warehouse.

Silver keeps the current version of each key with derived columns; the one big table
(OBT) attaches each booking's listing and host; the fact table projects keys and measures.
All functions are lazy DataFrame transformations; writing is left to the caller.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import expressions as E
from lodgeflow.operators.dedup import latest_per_key
from lodgeflow.operators.joins import JoinSpec, hot_keys, hottest, join_chain
from lodgeflow.sources.schemas import FACT_COLUMNS, HISTORY_FEEDS, KEYS, OBT_COLUMNS


def silver_bookings(bronze: DataFrame) -> DataFrame:
    """Current booking versions with ``total_amount`` added; delivery columns dropped."""
    cur = latest_per_key(bronze, KEYS["bookings"])
    return project_silver_bookings(cur)


def project_silver_bookings(cur: DataFrame, *more: Column) -> DataFrame:
    return cur.select(
        "booking_id", "listing_id", "booking_date",
        E.total_amount().alias("total_amount"),
        "nights_booked", "booking_amount", "service_fee", "cleaning_fee", "booking_status", "created_at", *more,
    )


def silver_listings(bronze: DataFrame, cast_mode: str = "round") -> DataFrame:
    """Current listing versions with the price band tag of the whole-number price."""
    cur = latest_per_key(bronze, KEYS["listings"])
    return project_silver_listings(cur, cast_mode)


def project_silver_listings(cur: DataFrame, cast_mode: str = "round", *more: Column) -> DataFrame:
    return cur.select(
        "listing_id", "host_id", "property_type", "room_type", "city", "country",
        "accommodates", "bedrooms", "bathrooms", "price_per_night",
        E.price_tag("price_per_night", cast_mode).alias("price_per_night_tag"),
        "created_at", *more,
    )


def silver_hosts(bronze: DataFrame) -> DataFrame:
    """Current host versions with spaces in names made underscores and the response band."""
    cur = latest_per_key(bronze, KEYS["hosts"])
    return project_silver_hosts(cur)


def project_silver_hosts(cur: DataFrame, *more: Column) -> DataFrame:
    return cur.select(
        "host_id",
        E.underscore_name("host_name").alias("host_name"),
        "host_since", "is_superhost", "response_rate",
        E.response_quality("response_rate").alias("response_rate_quality"),
        "created_at", *more,
    )


SILVER_BUILDERS = {"bookings": silver_bookings, "listings": silver_listings, "hosts": silver_hosts}
SILVER_PROJECTIONS = {
    "bookings": project_silver_bookings,
    "listings": project_silver_listings,
    "hosts": project_silver_hosts,
}


def silver_rows(entity: str, newest: DataFrame, cast_mode: str = "round", *more: Column) -> DataFrame:
    """Silver rows of an entity from the newest version of each key, with ``more`` columns."""
    if entity == "listings":
        return project_silver_listings(newest, cast_mode, *more)
    return SILVER_PROJECTIONS[entity](newest, *more)


# Bookings of one listing that a task joins; a listing with more is split over several tasks.
ROWS_PER_TASK = 1_000_000


def obt(bookings: DataFrame, listings: DataFrame, hosts: DataFrame, rows_per_task: int = ROWS_PER_TASK,
        counts: DataFrame | None = None) -> DataFrame:
    """The one big table: one row per silver booking, 27 columns.

    Listings left-join their host first, and bookings then left-join the result on
    ``listing_id``.  So bookings are shuffled once, and an unknown listing leaves listing
    and host columns NULL while an unknown host keeps its id with NULL host columns.

    A listing with more than ``rows_per_task`` bookings is split over one join task per that
    many rows by a hash of the booking id, and its one row is copied to each of them.
    Bookings without a listing are spread by the same hash.  ``counts`` has the bookings of each listing as ``n``, if
    they are known.
    """
    hot = hot_keys(bookings, "listing_id", rows_per_task) if counts is None else hottest(counts, "listing_id", rows_per_task)
    listed = with_hosts(listings, hosts)
    return join_chain([
        JoinSpec(bookings, "b", {c: c for c in bookings.columns}),
        JoinSpec(listed, "d", {c: c for c in listed.columns if c != "listing_id"}, join_on=("b.listing_id", "listing_id"),
                 hot=hot, spread_by="b.booking_id"),
    ]).select(*OBT_COLUMNS)


def with_hosts(listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Silver listings with the attributes of their host, named as in the one big table."""
    return join_chain([
        JoinSpec(listings, "l", {
            "listing_id": "listing_id", "host_id": "host_id", "property_type": "property_type", "room_type": "room_type",
            "city": "city", "country": "country", "accommodates": "accommodates",
            "bedrooms": "bedrooms", "bathrooms": "bathrooms", "price_per_night": "price_per_night",
            "price_per_night_tag": "price_per_night_tag", "listing_created_at": "created_at",
        }),
        JoinSpec(hosts, "h", {
            "host_name": "host_name", "host_since": "host_since", "is_superhost": "is_superhost",
            "response_rate": "response_rate", "response_rate_quality": "response_rate_quality",
            "host_created_at": "created_at",
        }, join_on=("l.host_id", "host_id")),
    ])


def fact(obt_df: DataFrame) -> DataFrame:
    """Booking fact: keys and measures of the OBT, unchanged."""
    return obt_df.select(*FACT_COLUMNS)


# Inputs of the three dimension histories: the columns each takes from the OBT, with the
# column that dates a version.
DIMENSION_FEEDS = {name: {"key": columns[0], "columns": columns, "updated_at": columns[-1]}
                   for name, columns in HISTORY_FEEDS.items()}


def dimension_feed(obt_df: DataFrame, dimension: str) -> DataFrame:
    """A dimension's input from the OBT: one row per key with a non-NULL key and time.

    Listings and hosts repeat once per booking in the OBT; ``distinct`` collapses the
    repeats with a partial aggregate before the shuffle, so a listing that holds many
    bookings costs one row per input partition.
    """
    spec = DIMENSION_FEEDS[dimension]
    feed = obt_df.select(*spec["columns"]).where(
        F.col(spec["key"]).isNotNull() & F.col(spec["updated_at"]).isNotNull()
    )
    if dimension != "dim_bookings":
        feed = feed.distinct()
    return feed


def reached_listings(silver: dict[str, DataFrame], changed: dict[str, DataFrame]) -> DataFrame:
    """The listings, with their hosts, whose history a run may have to extend.

    These are the listings that changed, those of changed hosts and those that changed bookings name, as far as any
    booking names them.  ``changed`` has the newest rows of the changed keys by entity.  Of the bookings only the
    distinct listing ids are shuffled.
    """
    listings = silver["listings"]
    touched = [changed[e].select("listing_id") for e in ("bookings", "listings") if e in changed]
    if "hosts" in changed:
        touched.append(listings.join(changed["hosts"].select("host_id"), "host_id", "left_semi").select("listing_id"))
    named = silver["bookings"].select("listing_id").distinct()
    keys = reduce(DataFrame.unionByName, touched).distinct().join(named, "listing_id", "left_semi")
    return with_hosts(listings.join(keys, "listing_id", "left_semi"), silver["hosts"])
