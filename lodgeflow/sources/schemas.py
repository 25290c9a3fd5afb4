"""Declared schemas of the staged, bronze, silver and gold tables.

Staged tables carry one row per record of a delivered file, plus the delivery number and
the file path.  Bronze has the staged columns unchanged; silver drops the two delivery
columns and adds derived ones; the OBT and fact columns follow the silver tables.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
TOTAL = DecimalType(18, 2)
BATHS = DecimalType(3, 1)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Columns of each entity as a delivered CSV file writes them, in file order.
HOST_FIELDS = [
    ("host_id", LongType()),
    ("host_name", StringType()),
    ("host_since", DateType()),
    ("is_superhost", BooleanType()),
    ("response_rate", IntegerType()),
    ("created_at", TimestampNTZType()),
]
LISTING_FIELDS = [
    ("listing_id", LongType()),
    ("host_id", LongType()),
    ("property_type", StringType()),
    ("room_type", StringType()),
    ("city", StringType()),
    ("country", StringType()),
    ("accommodates", IntegerType()),
    ("bedrooms", IntegerType()),
    ("bathrooms", BATHS),
    ("price_per_night", MONEY),
    ("created_at", TimestampNTZType()),
]
BOOKING_FIELDS = [
    ("booking_id", LongType()),
    ("listing_id", LongType()),
    ("booking_date", DateType()),
    ("nights_booked", IntegerType()),
    ("booking_amount", MONEY),
    ("service_fee", MONEY),
    ("cleaning_fee", MONEY),
    ("booking_status", StringType()),
    ("created_at", TimestampNTZType()),
]
DELIVERY_FIELDS = [("delivery_no", IntegerType()), ("source_file", StringType())]

ENTITY_FIELDS = {"hosts": HOST_FIELDS, "listings": LISTING_FIELDS, "bookings": BOOKING_FIELDS}
CSV_SCHEMAS = {name: _schema(*fields) for name, fields in ENTITY_FIELDS.items()}
STAGING_SCHEMAS = {name: _schema(*fields, *DELIVERY_FIELDS) for name, fields in ENTITY_FIELDS.items()}

# Entity key of each staged table.
KEYS = {"hosts": "host_id", "listings": "listing_id", "bookings": "booking_id"}

SILVER_BOOKINGS = _schema(
    ("booking_id", LongType()),
    ("listing_id", LongType()),
    ("booking_date", DateType()),
    ("total_amount", TOTAL),
    ("nights_booked", IntegerType()),
    ("booking_amount", MONEY),
    ("service_fee", MONEY),
    ("cleaning_fee", MONEY),
    ("booking_status", StringType()),
    ("created_at", TimestampNTZType()),
)
SILVER_LISTINGS = _schema(
    ("listing_id", LongType()),
    ("host_id", LongType()),
    ("property_type", StringType()),
    ("room_type", StringType()),
    ("city", StringType()),
    ("country", StringType()),
    ("accommodates", IntegerType()),
    ("bedrooms", IntegerType()),
    ("bathrooms", BATHS),
    ("price_per_night", MONEY),
    ("price_per_night_tag", StringType()),
    ("created_at", TimestampNTZType()),
)
SILVER_HOSTS = _schema(
    ("host_id", LongType()),
    ("host_name", StringType()),
    ("host_since", DateType()),
    ("is_superhost", BooleanType()),
    ("response_rate", IntegerType()),
    ("response_rate_quality", StringType()),
    ("created_at", TimestampNTZType()),
)
SILVER_SCHEMAS = {"bookings": SILVER_BOOKINGS, "listings": SILVER_LISTINGS, "hosts": SILVER_HOSTS}

# The one big table: the columns of a booking, its listing and its host, in order.
OBT_SCHEMA = _schema(
    *[(f.name, f.dataType) for f in SILVER_BOOKINGS],
    *[(f.name.replace("created_at", "listing_created_at"), f.dataType) for f in SILVER_LISTINGS[1:]],
    *[(f.name.replace("created_at", "host_created_at"), f.dataType) for f in SILVER_HOSTS[1:]],
)
OBT_COLUMNS = OBT_SCHEMA.names

# Columns of the booking fact table, in order.
FACT_COLUMNS = [
    "booking_id", "listing_id", "host_id", "total_amount", "nights_booked", "booking_amount",
    "service_fee", "cleaning_fee", "accommodates", "bedrooms", "bathrooms", "price_per_night",
    "response_rate",
]

# Columns that each dimension history takes from the one big table; the last one dates a version.
HISTORY_FEEDS = {
    "dim_bookings": ["booking_id", "booking_date", "booking_status", "created_at"],
    "dim_listings": ["listing_id", "property_type", "room_type", "city", "country", "price_per_night_tag",
                     "listing_created_at"],
    "dim_hosts": ["host_id", "host_name", "host_since", "is_superhost", "response_rate_quality", "host_created_at"],
}
HISTORY_SCHEMAS = {name: _schema(
    *[(c, OBT_SCHEMA[c].dataType) for c in columns], ("scd_id", StringType()),
    *[(c, TimestampNTZType()) for c in ("updated_at", "valid_from", "valid_to")]) for name, columns in HISTORY_FEEDS.items()}
