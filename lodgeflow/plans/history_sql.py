"""DuckDB statements of the type-2 histories and the reports over them, used to check the
stored, run-by-run histories.

The route differs from the Spark pipeline: silver is restated for every run k at once by
ranking all bronze rows of deliveries up to k, the OBT of every run follows, and a key's
versions are the distinct feed timestamps over all runs, each closed by the next one
(``lead``).  This holds because a key's feed timestamp never decreases from run to run.
"""

from lodgeflow.plans.model_sql import _KEYS, _STAGED_COLUMNS, _bronze_cte


def _silver_per_run(entity: str, alias: str, select: str) -> str:
    key = _KEYS[entity]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in
                      ["created_at"] + [c for c in _STAGED_COLUMNS[entity] if c not in (key, "created_at")])
    return f"""
{alias} AS (
  SELECT k, {select} FROM (
    SELECT r.k, b.*, row_number() OVER (PARTITION BY r.k, b.{key} ORDER BY {order}) AS rn
    FROM runs r JOIN bronze_{entity} b ON b.delivery_no <= r.k WHERE b.{key} IS NOT NULL
  ) WHERE rn = 1
)"""


HISTORY_WITH = "WITH " + ",".join(_bronze_cte(e) for e in ("bookings", "listings", "hosts")) + """,
runs AS (
  SELECT DISTINCT delivery_no AS k FROM (
    SELECT delivery_no FROM bookings UNION ALL SELECT delivery_no FROM listings UNION ALL SELECT delivery_no FROM hosts)
),""" + _silver_per_run("bookings", "sb", "booking_id, listing_id, booking_date, booking_status, created_at") + "," + \
    _silver_per_run("listings", "sl", """listing_id, host_id, property_type, room_type, city, country,
      CASE WHEN round(price_per_night, 0) < 100 THEN 'low' WHEN round(price_per_night, 0) < 200 THEN 'medium'
           ELSE 'high' END AS price_per_night_tag, created_at""") + "," + \
    _silver_per_run("hosts", "sh", """host_id, replace(host_name, ' ', '_') AS host_name, host_since, is_superhost,
      CASE WHEN response_rate > 95 THEN 'VERY GOOD' WHEN response_rate > 80 THEN 'GOOD'
           WHEN response_rate > 60 THEN 'FAIR' ELSE 'POOR' END AS response_rate_quality, created_at""") + """,
obt_k AS (
  SELECT sb.k, sb.booking_id, sb.listing_id, sb.booking_date, sb.booking_status, sb.created_at,
         sl.host_id, sl.property_type, sl.room_type, sl.city, sl.country, sl.price_per_night_tag,
         sl.created_at AS listing_created_at, sh.host_name, sh.host_since, sh.is_superhost,
         sh.response_rate_quality, sh.created_at AS host_created_at
  FROM sb LEFT JOIN sl ON sl.k = sb.k AND sl.listing_id = sb.listing_id
          LEFT JOIN sh ON sh.k = sb.k AND sh.host_id = sl.host_id
),
feed_bookings AS (
  SELECT DISTINCT booking_id, booking_date, booking_status, created_at AS ts FROM obt_k WHERE created_at IS NOT NULL
),
feed_listings AS (
  SELECT DISTINCT listing_id, property_type, room_type, city, country, price_per_night_tag, listing_created_at AS ts
  FROM obt_k WHERE listing_id IS NOT NULL AND listing_created_at IS NOT NULL
),
feed_hosts AS (
  SELECT DISTINCT host_id, host_name, host_since, is_superhost, response_rate_quality, host_created_at AS ts
  FROM obt_k WHERE host_id IS NOT NULL AND host_created_at IS NOT NULL
),
dim_bookings AS (
  SELECT booking_id, booking_date, booking_status, ts AS created_at,
         md5(CAST(booking_id AS VARCHAR) || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S')) AS scd_id,
         ts AS updated_at, ts AS valid_from,
         coalesce(lead(ts) OVER (PARTITION BY booking_id ORDER BY ts), TIMESTAMP '9999-12-31 00:00:00') AS valid_to
  FROM feed_bookings
),
dim_listings AS (
  SELECT listing_id, property_type, room_type, city, country, price_per_night_tag, ts AS listing_created_at,
         md5(CAST(listing_id AS VARCHAR) || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S')) AS scd_id,
         ts AS updated_at, ts AS valid_from,
         coalesce(lead(ts) OVER (PARTITION BY listing_id ORDER BY ts), TIMESTAMP '9999-12-31 00:00:00') AS valid_to
  FROM feed_listings
),
dim_hosts AS (
  SELECT host_id, host_name, host_since, is_superhost, response_rate_quality, ts AS host_created_at,
         md5(CAST(host_id AS VARCHAR) || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S')) AS scd_id,
         ts AS updated_at, ts AS valid_from,
         coalesce(lead(ts) OVER (PARTITION BY host_id ORDER BY ts), TIMESTAMP '9999-12-31 00:00:00') AS valid_to
  FROM feed_hosts
)"""

DIM_BOOKINGS_SNAPSHOT_SQL = HISTORY_WITH + " SELECT * FROM dim_bookings"
DIM_LISTINGS_SNAPSHOT_SQL = HISTORY_WITH + " SELECT * FROM dim_listings"
DIM_HOSTS_SNAPSHOT_SQL = HISTORY_WITH + " SELECT * FROM dim_hosts"

SNAPSHOT_RUN_SQL = HISTORY_WITH + """
SELECT 'dim_bookings' AS dimension, count(*) AS versions,
       count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31') AS open_versions, count(DISTINCT booking_id) AS keys
FROM dim_bookings
UNION ALL
SELECT 'dim_listings', count(*), count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31'), count(DISTINCT listing_id)
FROM dim_listings
UNION ALL
SELECT 'dim_hosts', count(*), count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31'), count(DISTINCT host_id)
FROM dim_hosts"""

DIM_HOSTS_AS_OF_SQL = HISTORY_WITH + """
SELECT host_id, host_name, host_since, is_superhost, response_rate_quality, valid_from FROM dim_hosts
WHERE valid_from <= TIMESTAMP '2023-07-01 00:00:00' AND TIMESTAMP '2023-07-01 00:00:00' < valid_to"""

BOOKING_STATUS_CHANGES_SQL = HISTORY_WITH + """
SELECT from_status, to_status, count(*) AS transitions FROM (
  SELECT lag(booking_status) OVER w AS from_status, booking_status AS to_status, row_number() OVER w AS n
  FROM dim_bookings WINDOW w AS (PARTITION BY booking_id ORDER BY valid_from)
) WHERE n > 1 GROUP BY ALL"""

LISTING_TAG_CHANGES_SQL = HISTORY_WITH + """
SELECT from_tag, to_tag, count(*) AS moves FROM (
  SELECT lag(price_per_night_tag) OVER w AS from_tag, price_per_night_tag AS to_tag, row_number() OVER w AS n
  FROM dim_listings WINDOW w AS (PARTITION BY listing_id ORDER BY valid_from)
) WHERE n > 1 GROUP BY ALL"""

SUPERHOST_STATUS_CHANGES_SQL = HISTORY_WITH + """
SELECT month, change, count(*) AS hosts FROM (
  SELECT strftime(valid_from, '%Y-%m') AS month,
         CASE WHEN NOT coalesce(lag(is_superhost) OVER w, false) AND coalesce(is_superhost, false) THEN 'gained'
              WHEN coalesce(lag(is_superhost) OVER w, false) AND NOT coalesce(is_superhost, false) THEN 'lost' END AS change,
         row_number() OVER w AS n
  FROM dim_hosts WINDOW w AS (PARTITION BY host_id ORDER BY valid_from)
) WHERE n > 1 AND change IS NOT NULL GROUP BY ALL"""
