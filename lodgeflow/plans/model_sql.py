"""DuckDB statements of the warehouse tables, used to check the Spark plans.

Each statement reads the staged tables ``bookings``, ``listings`` and ``hosts`` as views.
Bronze is stated with a running maximum over deliveries and silver with a ranking window,
a different route from the Spark code, so agreement is evidence rather than repetition.
"""

from __future__ import annotations

from lodgeflow.sources.schemas import STAGING_SCHEMAS

# Columns of each staged table in table order, for the ranking that breaks ties.
_STAGED_COLUMNS = {name: [f.name for f in schema] for name, schema in STAGING_SCHEMAS.items()}
_KEYS = {"bookings": "booking_id", "listings": "listing_id", "hosts": "host_id"}


def _bronze_cte(entity: str) -> str:
    return f"""
{entity}_runs AS (
  SELECT delivery_no,
         delivery_no = 1 AS first_run,
         max(batch_max) OVER (ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
  FROM (SELECT delivery_no, max(created_at) AS batch_max FROM {entity} GROUP BY delivery_no)
),
bronze_{entity} AS (
  SELECT s.* FROM {entity} s JOIN {entity}_runs r USING (delivery_no)
  WHERE r.first_run OR s.created_at > coalesce(r.mark_before, TIMESTAMP '1900-01-01 00:00:00')
),
current_{entity} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY {_KEYS[entity]}
      ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in ["created_at"] + [c for c in _STAGED_COLUMNS[entity] if c not in (_KEYS[entity], "created_at")])}
    ) AS rn
    FROM bronze_{entity} WHERE {_KEYS[entity]} IS NOT NULL
  ) WHERE rn = 1
)"""


SILVER_SELECTS = {
    "bookings": """
silver_bookings AS (
  SELECT booking_id, listing_id, booking_date,
         CAST(round(nights_booked * booking_amount, 2) + service_fee + cleaning_fee AS DECIMAL(18,2)) AS total_amount,
         nights_booked, booking_amount, service_fee, cleaning_fee, booking_status, created_at
  FROM current_bookings
)""",
    "listings": """
silver_listings AS (
  SELECT listing_id, host_id, property_type, room_type, city, country, accommodates, bedrooms,
         bathrooms, price_per_night,
         CASE WHEN round(price_per_night, 0) < 100 THEN 'low'
              WHEN round(price_per_night, 0) < 200 THEN 'medium' ELSE 'high' END AS price_per_night_tag,
         created_at
  FROM current_listings
)""",
    "hosts": """
silver_hosts AS (
  SELECT host_id, replace(host_name, ' ', '_') AS host_name, host_since, is_superhost, response_rate,
         CASE WHEN response_rate > 95 THEN 'VERY GOOD' WHEN response_rate > 80 THEN 'GOOD'
              WHEN response_rate > 60 THEN 'FAIR' ELSE 'POOR' END AS response_rate_quality,
         created_at
  FROM current_hosts
)""",
}

# Bronze, current-version and silver CTEs of one entity.
def silver_ctes(*entities: str) -> str:
    return ",".join(_bronze_cte(e) + "," + SILVER_SELECTS[e] for e in entities)


OBT_CTE = """
obt AS (
  SELECT b.*, l.host_id, l.property_type, l.room_type, l.city, l.country, l.accommodates, l.bedrooms,
         l.bathrooms, l.price_per_night, l.price_per_night_tag, l.created_at AS listing_created_at,
         h.host_name, h.host_since, h.is_superhost, h.response_rate, h.response_rate_quality,
         h.created_at AS host_created_at
  FROM silver_bookings b
  LEFT JOIN silver_listings l ON b.listing_id = l.listing_id
  LEFT JOIN silver_hosts h ON l.host_id = h.host_id
)"""

# Prefix defining bronze_*, current_*, silver_* and obt for a statement that follows.
WAREHOUSE_WITH = "WITH " + silver_ctes("bookings", "listings", "hosts") + "," + OBT_CTE

REPORT_BASE_CTE = """
base AS (
  SELECT accommodates, bedrooms, bathrooms, price_per_night, price_per_night_tag, host_name,
         coalesce(is_superhost, false) AS is_superhost, response_rate, response_rate_quality,
         CAST(host_since AS TIMESTAMP) AS host_since, CAST(booking_date AS TIMESTAMP) AS booking_date,
         strftime(booking_date, '%Y-%m') AS booking_month,
         CASE WHEN coalesce(is_superhost, false) THEN 'Superhost' ELSE 'Non-Superhost' END AS superhost_label
  FROM obt
),
f AS (
  SELECT * FROM base
  WHERE price_per_night_tag IS NOT NULL AND bedrooms IS NOT NULL AND booking_month IS NOT NULL
)"""

# Prefix defining the warehouse, the report base ``base`` and its default selection ``f``.
REPORT_WITH = WAREHOUSE_WITH + "," + REPORT_BASE_CTE

SILVER_BOOKINGS_SQL = "WITH " + silver_ctes("bookings") + " SELECT * FROM silver_bookings"
SILVER_LISTINGS_SQL = "WITH " + silver_ctes("listings") + " SELECT * FROM silver_listings"
SILVER_HOSTS_SQL = "WITH " + silver_ctes("hosts") + " SELECT * FROM silver_hosts"
BRONZE_BOOKINGS_SQL = "WITH " + _bronze_cte("bookings") + " SELECT * FROM bronze_bookings"
BRONZE_LISTINGS_SQL = "WITH " + _bronze_cte("listings") + " SELECT * FROM bronze_listings"
BRONZE_HOSTS_SQL = "WITH " + _bronze_cte("hosts") + " SELECT * FROM bronze_hosts"
OBT_SQL = WAREHOUSE_WITH + " SELECT * FROM obt"
FACT_SQL = WAREHOUSE_WITH + """
SELECT booking_id, listing_id, host_id, total_amount, nights_booked, booking_amount, service_fee,
       cleaning_fee, accommodates, bedrooms, bathrooms, price_per_night, response_rate
FROM obt"""
