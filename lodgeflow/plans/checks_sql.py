"""DuckDB statements of the data tests, analyses, staging reports and market reports,
used to check the Spark jobs.  Each reads the staged tables as views."""

from lodgeflow.plans.model_sql import WAREHOUSE_WITH, _bronze_cte, silver_ctes

_STAGED_BOOKING_COLUMNS = ("booking_id, listing_id, booking_date, nights_booked, booking_amount, service_fee, "
                           "cleaning_fee, booking_status, created_at, delivery_no, source_file")

SOURCE_AMOUNT_RULE_SQL = "SELECT * FROM bookings WHERE booking_amount < 100"

KEY_UNIQUENESS_CHECK_SQL = """
SELECT 'bookings' AS table_name, booking_id AS key_value, count(*) AS occurrences FROM bookings
WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1
UNION ALL
SELECT 'listings', listing_id, count(*) FROM listings WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1
UNION ALL
SELECT 'hosts', host_id, count(*) FROM hosts WHERE host_id IS NOT NULL GROUP BY host_id HAVING count(*) > 1"""

NULL_KEY_CHECK_SQL = """
SELECT 'bookings' AS table_name, count(*) FILTER (WHERE booking_id IS NULL) AS null_key_rows, count(*) AS rows FROM bookings
UNION ALL SELECT 'listings', count(*) FILTER (WHERE listing_id IS NULL), count(*) FROM listings
UNION ALL SELECT 'hosts', count(*) FILTER (WHERE host_id IS NULL), count(*) FROM hosts"""

ORPHAN_REFERENCES_SQL = "WITH " + silver_ctes("bookings", "listings", "hosts") + """
SELECT 'bookings.listing_id' AS relation, booking_id AS child_id, listing_id AS parent_id FROM silver_bookings b
WHERE listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_listings l WHERE l.listing_id = b.listing_id)
UNION ALL
SELECT 'listings.host_id', listing_id, host_id FROM silver_listings l
WHERE host_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_hosts h WHERE h.host_id = l.host_id)"""

_FRESH = """
SELECT '{t}' AS table_name, max(created_at) AS newest_created_at,
       epoch_us(TIMESTAMP '2025-01-01 00:00:00' - max(created_at)) / 3.6e9 AS age_hours
FROM {t}"""

SOURCE_FRESHNESS_SQL = "WITH a AS (" + " UNION ALL ".join(_FRESH.format(t=t) for t in ("bookings", "listings", "hosts")) + """)
SELECT table_name, newest_created_at, age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 72 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM a"""

DQ_TEST_SUITE_SQL = None  # composed of the checks above; tested through them

NIGHTS_FIVE_BOOKINGS_SQL = "WITH " + _bronze_cte("bookings") + " SELECT * FROM bronze_bookings WHERE nights_booked = 5"
NIGHTS_NOT_FIVE_BOOKINGS_SQL = "WITH " + _bronze_cte("bookings") + " SELECT * FROM bronze_bookings WHERE nights_booked <> 5"
BOOKING_COLUMNS_PROJECTION_SQL = "WITH " + _bronze_cte("bookings") + \
    " SELECT nights_booked, booking_id, booking_amount FROM bronze_bookings"

LATEST_BOOKINGS_FROM_STAGING_SQL = f"""
SELECT {_STAGED_BOOKING_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY created_at DESC NULLS LAST,
    listing_id DESC NULLS LAST, booking_date DESC NULLS LAST, nights_booked DESC NULLS LAST,
    booking_amount DESC NULLS LAST, service_fee DESC NULLS LAST, cleaning_fee DESC NULLS LAST,
    booking_status DESC NULLS LAST, delivery_no DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM bookings WHERE booking_id IS NOT NULL) WHERE rn = 1"""

_REPEATS = """
SELECT '{t}' AS table_name, delivery_no, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows,
       (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t} x WHERE x.delivery_no = g.delivery_no)
          WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) >= 2)) AS keys_with_versions
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) g GROUP BY delivery_no"""

REPEATED_ROWS_REPORT_SQL = " UNION ALL ".join(
    _REPEATS.format(t=t, k=k) for t, k in (("bookings", "booking_id"), ("listings", "listing_id"), ("hosts", "host_id")))

_AUDIT = """
SELECT '{t}' AS table_name, s.delivery_no, count(*) AS rows_offered,
  count(*) FILTER (WHERE r.first_run OR s.created_at > coalesce(r.mark_before, TIMESTAMP '1900-01-01')) AS rows_appended,
  CASE WHEN bool_or(r.first_run) THEN NULL ELSE max(r.mark_before) END AS mark_before,
  count(*) FILTER (WHERE NOT r.first_run AND s.created_at IS NULL) AS rows_null_created_at,
  count(*) FILTER (WHERE NOT r.first_run AND s.created_at <= coalesce(r.mark_before, TIMESTAMP '1900-01-01')) AS rows_not_after_mark
FROM {t} s JOIN {t}_runs r USING (delivery_no) GROUP BY s.delivery_no"""

_RUNS = ",".join(_bronze_cte(t).split(",\nbronze_")[0] for t in ("bookings", "listings", "hosts"))

BRONZE_LOAD_AUDIT_SQL = "WITH " + _RUNS + " " + " UNION ALL ".join(
    _AUDIT.format(t=t) for t in ("bookings", "listings", "hosts"))

_LATE = """
SELECT '{t}' AS table_name, s.{k} AS record_id, s.created_at, s.delivery_no, s.source_file,
  CASE WHEN s.created_at IS NULL THEN 'null_created_at' ELSE 'not_after_mark' END AS reason, r.mark_before
FROM {t} s JOIN {t}_runs r USING (delivery_no)
WHERE NOT r.first_run AND (s.created_at IS NULL OR s.created_at <= coalesce(r.mark_before, TIMESTAMP '1900-01-01'))"""

LATE_ROWS_SKIPPED_SQL = "WITH " + _RUNS + " " + " UNION ALL ".join(
    _LATE.format(t=t, k=k) for t, k in (("bookings", "booking_id"), ("listings", "listing_id"), ("hosts", "host_id")))

MONTHLY_REVENUE_BY_STATUS_SQL = WAREHOUSE_WITH + """
SELECT strftime(booking_date, '%Y-%m') AS booking_month,
       CASE WHEN lower(trim(booking_status)) IS NULL OR lower(trim(booking_status)) = '' THEN 'unknown'
            ELSE lower(trim(booking_status)) END AS status,
       count(*) AS bookings, coalesce(sum(nights_booked), 0) AS nights,
       coalesce(sum(total_amount), 0)::DECIMAL(28,2) AS revenue,
       count(*) FILTER (WHERE total_amount IS NULL) AS unpriced_bookings
FROM obt WHERE booking_date IS NOT NULL GROUP BY ALL"""

CITY_MARKET_SUMMARY_SQL = WAREHOUSE_WITH + """
SELECT country, city, count(*) AS bookings, count(DISTINCT listing_id) AS listings,
       sum(price_per_night)::DOUBLE / nullif(count(price_per_night), 0) AS avg_price,
       quantile_cont(price_per_night::DOUBLE, 0.5) AS median_price
FROM obt WHERE city IS NOT NULL GROUP BY country, city"""

HOST_PORTFOLIO_SQL = WAREHOUSE_WITH + """
SELECT h.host_id, h.host_name,
       (SELECT count(*) FROM silver_listings l WHERE l.host_id = h.host_id) AS listings,
       (SELECT count(*) FROM obt o WHERE o.host_id = h.host_id) AS bookings,
       (SELECT coalesce(sum(total_amount), 0) FROM obt o WHERE o.host_id = h.host_id)::DECIMAL(28,2) AS revenue
FROM silver_hosts h"""

TOP_HOSTS_BY_BOOKINGS_SQL = WAREHOUSE_WITH + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, host_id)::INT AS rank, host_id, max(host_name) AS host_name,
         count(*) AS bookings
  FROM obt WHERE host_id IS NOT NULL GROUP BY host_id) WHERE rank <= 10"""

PROPERTY_ROOM_MIX_SQL = "WITH " + silver_ctes("listings") + """
SELECT lower(trim(property_type)) AS property_type, room_type, count(*) AS listings,
       sum(price_per_night)::DOUBLE / nullif(count(price_per_night), 0) AS avg_price
FROM silver_listings GROUP BY ALL"""

HOT_LISTING_SKEW_REPORT_SQL = WAREHOUSE_WITH + """
SELECT listing_id, count(*) AS bookings, count(*) / (SELECT count(*) FROM obt)::DOUBLE AS share
FROM obt WHERE listing_id IS NOT NULL GROUP BY listing_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM obt)"""

SILVER_LISTINGS_TRUNCATE_TAGS_SQL = "WITH " + silver_ctes("listings") + """
SELECT listing_id, price_per_night,
       CASE WHEN trunc(price_per_night) < 100 THEN 'low' WHEN trunc(price_per_night) < 200 THEN 'medium' ELSE 'high' END
         AS price_per_night_tag,
       (CASE WHEN trunc(price_per_night) < 100 THEN 'low' WHEN trunc(price_per_night) < 200 THEN 'medium' ELSE 'high' END)
         <> price_per_night_tag AS tag_differs
FROM silver_listings"""

HOST_NAME_CLEANING_SQL = "WITH " + _bronze_cte("hosts") + """
SELECT host_id, upper(trim(host_name, ' ')) AS host_name_clean FROM current_hosts"""
