"""DuckDB statements of the dashboard reports, used to check the Spark reports.

Each reads the staged tables as views and restates the warehouse with ``REPORT_WITH``.
Means are exact sums divided once, matching the Spark reports.
"""

from lodgeflow.plans.model_sql import REPORT_WITH

_MEAN_PRICE = "sum(price_per_night)::DOUBLE / nullif(count(price_per_night), 0)"
_MEDIAN_PRICE = "quantile_cont(price_per_night::DOUBLE, 0.5)"

REPORT_BASE_SQL = REPORT_WITH + " SELECT * FROM base"

FILTER_OPTIONS_SQL = REPORT_WITH + """
SELECT (SELECT list(DISTINCT price_per_night_tag ORDER BY price_per_night_tag) FROM base WHERE price_per_night_tag IS NOT NULL) AS price_tags,
       (SELECT list(DISTINCT booking_month ORDER BY booking_month) FROM base WHERE booking_month IS NOT NULL) AS months,
       (SELECT min(bedrooms) FROM base) AS min_bedrooms,
       (SELECT max(bedrooms) FROM base) AS max_bedrooms"""

RECORD_COUNTS_SQL = REPORT_WITH + """
SELECT (SELECT count(*) FROM f) AS shown, (SELECT count(*) FROM base) AS total"""

_KPIS = f"""
SELECT count(*) AS total_bookings, count(DISTINCT host_name) AS unique_hosts,
       {_MEAN_PRICE} AS avg_price, {_MEDIAN_PRICE} AS median_price,
       sum(is_superhost::INT)::DOUBLE / count(*) * 100 AS superhost_rate,
       sum(accommodates)::DOUBLE / nullif(count(accommodates), 0) AS avg_guests"""

DASHBOARD_KPIS_SQL = REPORT_WITH + _KPIS + " FROM f"

KPIS_FILTERED_SQL = REPORT_WITH + _KPIS + """
FROM base
WHERE price_per_night_tag IN ('medium', 'high') AND superhost_label = 'Superhost'
  AND bedrooms BETWEEN 1 AND 3 AND booking_month BETWEEN '2023-01' AND '2023-12'"""

MONTHLY_BOOKING_TREND_SQL = REPORT_WITH + f"""
SELECT booking_month, count(price_per_night) AS bookings, {_MEAN_PRICE} AS avg_price
FROM f WHERE price_per_night IS NOT NULL GROUP BY booking_month"""

MONTHLY_TREND_BY_SEGMENT_SQL = REPORT_WITH + f"""
SELECT booking_month, price_per_night_tag, count(price_per_night) AS bookings, {_MEAN_PRICE} AS avg_price
FROM f WHERE price_per_night IS NOT NULL GROUP BY booking_month, price_per_night_tag"""

PRICE_BY_BEDROOMS_SQL = REPORT_WITH + f"""
SELECT bedrooms, {_MEAN_PRICE} AS avg_price FROM f GROUP BY bedrooms"""

SEGMENT_SHARE_SQL = REPORT_WITH + """
SELECT price_per_night_tag, count(*) AS bookings, count(*) * 100.0 / (SELECT count(*) FROM f) AS pct
FROM f GROUP BY price_per_night_tag"""

RESPONSE_QUALITY_SHARE_SQL = REPORT_WITH + """
SELECT response_rate_quality, count(*) AS bookings,
       round_even(count(*) * 100.0 / (SELECT count(*) FROM f WHERE response_rate_quality IS NOT NULL), 1) AS pct
FROM f WHERE response_rate_quality IS NOT NULL GROUP BY response_rate_quality"""

SUPERHOST_PRICING_SQL = REPORT_WITH + f"""
SELECT superhost_label, {_MEAN_PRICE} AS avg_price, {_MEDIAN_PRICE} AS median_price
FROM f GROUP BY superhost_label"""

SEGMENT_SUMMARY_SQL = REPORT_WITH + f"""
SELECT price_per_night_tag, superhost_label, count(price_per_night) AS bookings,
       {_MEAN_PRICE} AS avg_price, {_MEDIAN_PRICE} AS median_price,
       sum(bedrooms)::DOUBLE / count(bedrooms) AS avg_bedrooms,
       sum(accommodates)::DOUBLE / nullif(count(accommodates), 0) AS avg_guests
FROM f GROUP BY price_per_night_tag, superhost_label"""

HOST_TENURE_PRICE_SQL = REPORT_WITH + f"""
SELECT host_name, {_MEAN_PRICE} AS avg_price, count(price_per_night) AS bookings,
       arg_min(superhost_label, (host_since, superhost_label)) AS superhost_label,
       year(min(host_since))::INT AS host_year
FROM f WHERE host_since IS NOT NULL AND host_name IS NOT NULL GROUP BY host_name"""

PRICE_SPREAD_BOX_SQL = REPORT_WITH + """,
q AS (
  SELECT price_per_night_tag, count(*) AS n, min(price_per_night::DOUBLE) AS min,
         quantile_cont(price_per_night::DOUBLE, 0.25) AS q1, quantile_cont(price_per_night::DOUBLE, 0.5) AS median,
         quantile_cont(price_per_night::DOUBLE, 0.75) AS q3, max(price_per_night::DOUBLE) AS max
  FROM f WHERE price_per_night IS NOT NULL GROUP BY price_per_night_tag
)
SELECT q.*,
  (SELECT min(price_per_night::DOUBLE) FROM f WHERE f.price_per_night_tag = q.price_per_night_tag
     AND price_per_night::DOUBLE >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  (SELECT max(price_per_night::DOUBLE) FROM f WHERE f.price_per_night_tag = q.price_per_night_tag
     AND price_per_night::DOUBLE <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
FROM q"""

PRICE_DENSITY_VIOLIN_SQL = REPORT_WITH + """,
p AS (SELECT price_per_night_tag AS tag, price_per_night::DOUBLE AS v FROM f WHERE price_per_night IS NOT NULL),
s AS (
  SELECT tag, count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS sd,
         quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
  FROM p GROUP BY tag HAVING max(v) > min(v)
),
hh AS (
  SELECT tag, n, lo, hi,
         greatest(coalesce(1.059 * least(sd, iqr / 1.349) * pow(n::DOUBLE, -0.2), 0), (hi - lo) / 100.0) AS h
  FROM s
),
g AS (
  SELECT tag, n, h, i::INT AS point_index,
         (lo - 2 * h) + i * ((hi + 2 * h) - (lo - 2 * h)) / 49 AS x
  FROM hh, range(50) t(i)
)
SELECT g.tag AS price_per_night_tag, point_index, x,
       sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN p ON p.tag = g.tag
GROUP BY g.tag, point_index, x, n, h"""

SEGMENT_SUMMARY_DISPLAY_SQL = None  # display text is checked in the unit tests

RAW_RECORDS_SQL = REPORT_WITH + """
SELECT host_name AS host, superhost_label AS host_type, price_per_night, price_per_night_tag AS segment,
       bedrooms AS beds, bathrooms AS baths, accommodates AS guests, response_rate_quality AS response_quality,
       booking_month AS month
FROM f"""
