"""Column expressions of the pipeline and the dashboard.

Every function takes and returns ``Column`` objects built from ``pyspark.sql.functions``,
so the work stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mark used when a target table exists but holds no timestamp, and the end of an open
# history interval.
MARK_FLOOR = "1900-01-01 00:00:00"
OPEN_END = "9999-12-31 00:00:00"

# Price band edges on the whole-number price: below 100 low, below 200 medium, else high.
PRICE_BANDS = [(100, "low"), (200, "medium")]
PRICE_BAND_ELSE = "high"

# Response-rate bands: above 95, above 80, above 60, otherwise POOR.
RESPONSE_BANDS = [(95, "VERY GOOD"), (80, "GOOD"), (60, "FAIR")]
RESPONSE_BAND_ELSE = "POOR"

SUPERHOST = "Superhost"
NON_SUPERHOST = "Non-Superhost"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def multiply(x, y, precision: int = 2) -> Column:
    """Product of two columns rounded half away from zero to ``precision`` places."""
    return F.round(col(x) * col(y), precision)


def total_amount(nights="nights_booked", amount="booking_amount",
                 service="service_fee", cleaning="cleaning_fee") -> Column:
    """Rounded nights x amount plus both fees; NULL when any input is NULL."""
    total = multiply(nights, amount) + col(service) + col(cleaning)
    return total.try_cast("decimal(18,2)")


def whole_price(c, mode: str = "round") -> Column:
    """Price as a whole number: ``round`` halves away from zero, ``truncate`` drops the fraction."""
    if mode == "round":
        return F.round(col(c), 0)
    if mode == "truncate":
        return col(c).cast("bigint")
    raise ValueError(f"unknown cast mode {mode!r}")


def price_tag(c="price_per_night", mode: str = "round") -> Column:
    """Price band of a nightly price; a NULL price falls in the last band."""
    v = whole_price(c, mode)
    out = None
    for edge, label in PRICE_BANDS:
        out = F.when(v < edge, label) if out is None else out.when(v < edge, label)
    return out.otherwise(PRICE_BAND_ELSE)


def response_quality(c="response_rate") -> Column:
    """Band of a response rate in percent; NULL and out-of-range rates band like any other."""
    out = None
    for edge, label in RESPONSE_BANDS:
        out = F.when(col(c) > edge, label) if out is None else out.when(col(c) > edge, label)
    return out.otherwise(RESPONSE_BAND_ELSE)


def underscore_name(c="host_name") -> Column:
    """Every space replaced by an underscore; nothing trimmed."""
    return F.translate(col(c), " ", "_")


def trim_upper(c) -> Column:
    """Leading and trailing spaces removed and letters upper-cased; NULL stays NULL."""
    return F.upper(F.trim(col(c)))


def month_key(c="booking_date") -> Column:
    """Year and month as ``yyyy-MM`` text."""
    return F.date_format(col(c), "yyyy-MM")


def to_flag(c="is_superhost") -> Column:
    """Boolean with NULL read as false."""
    return F.coalesce(col(c).cast("boolean"), F.lit(False))


def superhost_label(c="is_superhost") -> Column:
    return F.when(to_flag(c), SUPERHOST).otherwise(NON_SUPERHOST)


def normalized_status(c="booking_status") -> Column:
    """Status trimmed and lower-cased; NULL or empty becomes ``unknown``."""
    s = F.lower(F.trim(col(c)))
    return F.when(s.isNull() | (s == ""), "unknown").otherwise(s)


def ts_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def version_id(key, ts) -> Column:
    """Lower-case hex MD5 of the key as text, a pipe, and the timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.md5(F.concat_ws("|", col(key).cast("string"), F.date_format(col(ts), "yyyy-MM-dd HH:mm:ss")))


def round_even(c, places: int) -> Column:
    """Round halves to even, as the dashboard's percentages do (6.25 gives 6.2)."""
    return F.bround(col(c), places)


def format_measure(c, places: int, prefix: str = "", suffix: str = "", commas: bool = False) -> Column:
    """Number as display text with a fixed number of decimals.

    Rounds the exact binary double, halves to even; a NULL shows as ``nan``.
    """
    text = F.format_number(col(c).cast("double"), places)
    if not commas:
        text = F.translate(text, ",", "")
    return F.concat(F.lit(prefix), F.coalesce(text, F.lit("nan")), F.lit(suffix))
