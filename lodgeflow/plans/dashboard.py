"""Dashboard reports over the one big table.

The report base keeps eleven OBT columns and derives the booking month and a host label.
Filters narrow it; every report is an aggregate over the filtered rows.  Each row is a
booking, so means are weighted by bookings and cancelled bookings count.  Grouped reports
leave out NULL group keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import expressions as E
from lodgeflow.functions import stats as S

PRICE = "price_per_night"
TAG = "price_per_night_tag"
LABEL = "superhost_label"
MONTH = "booking_month"

REPORT_BASE_COLUMNS = [
    "accommodates", "bedrooms", "bathrooms", PRICE, TAG, "host_name", "is_superhost",
    "response_rate", "response_rate_quality", "host_since", "booking_date", MONTH, LABEL,
]


def report_base(obt: DataFrame) -> DataFrame:
    """Eleven OBT columns, dates as midnight timestamps, NULL superhost as false, plus month and label."""
    return obt.select(
        "accommodates", "bedrooms", "bathrooms", PRICE, TAG, "host_name",
        E.to_flag("is_superhost").alias("is_superhost"),
        "response_rate", "response_rate_quality",
        F.col("host_since").try_cast("timestamp_ntz").alias("host_since"),
        F.col("booking_date").try_cast("timestamp_ntz").alias("booking_date"),
        E.month_key("booking_date").alias(MONTH),
        E.superhost_label("is_superhost").alias(LABEL),
    )


@dataclass(frozen=True)
class Filters:
    """A dashboard selection.

    ``None`` selects a dimension's full domain, which still leaves out rows whose value is
    NULL; an empty list selects everything, NULLs included.  Bedroom and month bounds are
    inclusive.
    """

    segments: tuple[str, ...] | None = None
    host_types: tuple[str, ...] | None = None
    bedrooms: tuple[int, int] | None = None
    months: tuple[str, str] | None = None

    def predicate(self):
        conds = []
        if self.segments is None:
            conds.append(F.col(TAG).isNotNull())
        elif len(self.segments) > 0:
            conds.append(F.col(TAG).isin(list(self.segments)))
        if self.host_types:
            conds.append(F.col(LABEL).isin(list(self.host_types)))
        if self.bedrooms is None:
            conds.append(F.col("bedrooms").isNotNull())
        else:
            conds.append(F.col("bedrooms").between(*self.bedrooms))
        if self.months is None:
            # Same rows as a non-NULL month, stated on the stored column so the scan can use it.
            conds.append(F.col("booking_date").isNotNull())
        else:
            conds.append(F.col(MONTH).between(*self.months))
            span = _month_span(*self.months)
            if span is not None:
                # The equivalent date range, which reaches the Parquet scan and skips row groups.
                conds.append((F.col("booking_date") >= F.lit(span[0]).cast("timestamp_ntz"))
                             & (F.col("booking_date") < F.lit(span[1]).cast("timestamp_ntz")))
        out = F.lit(True)
        for c in conds:
            out = out & c
        return out


DEFAULT_FILTERS = Filters()


def _month_span(lo: str, hi: str) -> tuple[str, str] | None:
    """First day of month ``lo`` and first day after month ``hi``, for ``yyyy-MM`` bounds."""
    import re

    if not (re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", lo) and re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", hi)):
        return None
    year, month = int(hi[:4]), int(hi[5:])
    year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    if year > 9999:
        return None
    return f"{lo}-01 00:00:00", f"{year:04d}-{month:02d}-01 00:00:00"


def apply_filters(base: DataFrame, filters: Filters = DEFAULT_FILTERS) -> DataFrame:
    """Rows of the report base within the selection, as one pushed-down predicate."""
    return base.where(filters.predicate())


def filter_options(base: DataFrame) -> DataFrame:
    """Choices over all base rows: sorted distinct tags and months, and the bedroom range."""
    return base.agg(
        F.array_sort(F.collect_set(TAG)).alias("price_tags"),
        F.array_sort(F.collect_set(MONTH)).alias("months"),
        F.min("bedrooms").alias("min_bedrooms"),
        F.max("bedrooms").alias("max_bedrooms"),
    )


def record_counts(base: DataFrame, filters: Filters = DEFAULT_FILTERS) -> DataFrame:
    """Rows in the selection against all rows, in one pass."""
    return base.agg(
        F.count_if(filters.predicate()).alias("shown"),
        F.count(F.lit(1)).alias("total"),
    )


def kpis(df: DataFrame) -> DataFrame:
    """Headline figures: bookings, distinct host names, price mean and median, superhost
    percentage and mean capacity.

    Host names are counted by themselves; beside them, the median would be collected per name.
    """
    names = df.agg(F.count_distinct("host_name")).scalar()
    return df.agg(
        F.count(F.lit(1)).alias("total_bookings"),
        S.mean(PRICE).alias("avg_price"),
        S.median(PRICE).alias("median_price"),
        (S.mean(F.col("is_superhost").cast("int")) * 100.0).alias("superhost_rate"),
        S.mean("accommodates").alias("avg_guests"),
    ).select("total_bookings", names.alias("unique_hosts"), "avg_price", "median_price", "superhost_rate", "avg_guests")


def kpis_approx(df: DataFrame, rsd: float = 0.01, accuracy: int = 10000) -> DataFrame:
    """Headline figures with a sketch-based distinct count and an approximate median.

    Both sketches have fixed size per task, so the figures cost the same memory for any
    selection size; the other figures stay exact.
    """
    return df.agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.approx_count_distinct("host_name", rsd).alias("unique_hosts"),
        S.mean(PRICE).alias("avg_price"),
        F.percentile_approx(F.col(PRICE).cast("double"), 0.5, accuracy).alias("median_price"),
        (S.mean(F.col("is_superhost").cast("int")) * 100.0).alias("superhost_rate"),
        S.mean("accommodates").alias("avg_guests"),
    )


def monthly_trend(df: DataFrame) -> DataFrame:
    """Per month: count and mean of non-NULL prices; months with no price are left out."""
    return (
        df.where(F.col(MONTH).isNotNull() & F.col(PRICE).isNotNull())
        .groupBy(MONTH)
        .agg(F.count(PRICE).alias("bookings"), S.mean(PRICE).alias("avg_price"))
        .orderBy(MONTH)
    )


def monthly_trend_by_segment(df: DataFrame) -> DataFrame:
    """Per month and price band: count and mean of non-NULL prices."""
    return (
        df.where(F.col(MONTH).isNotNull() & F.col(TAG).isNotNull() & F.col(PRICE).isNotNull())
        .groupBy(MONTH, TAG)
        .agg(F.count(PRICE).alias("bookings"), S.mean(PRICE).alias("avg_price"))
        .orderBy(MONTH, TAG)
    )


def price_by_bedrooms(df: DataFrame) -> DataFrame:
    """Mean price per bedroom count, ordered by mean price with NULL means last."""
    return (
        df.where(F.col("bedrooms").isNotNull())
        .groupBy("bedrooms")
        .agg(S.mean(PRICE).alias("avg_price"))
        .orderBy(F.asc_nulls_last("avg_price"), "bedrooms")
    )


def segment_share(df: DataFrame) -> DataFrame:
    """Bookings and percentage share per price band, largest first."""
    counts = df.where(F.col(TAG).isNotNull()).groupBy(TAG).agg(F.count(F.lit(1)).alias("bookings"))
    return counts.select(TAG, "bookings", S.share_pct("bookings").alias("pct")).orderBy(F.desc("bookings"), TAG)


def response_quality_share(df: DataFrame) -> DataFrame:
    """Bookings per response band and their share, rounded to one place with halves to even."""
    q = "response_rate_quality"
    counts = df.where(F.col(q).isNotNull()).groupBy(q).agg(F.count(F.lit(1)).alias("bookings"))
    return counts.select(
        q, "bookings", E.round_even(S.share_pct("bookings"), 1).alias("pct")
    ).orderBy(F.desc("bookings"), q)


def superhost_pricing(df: DataFrame) -> DataFrame:
    """Mean and median price per host label."""
    return (
        df.where(F.col(LABEL).isNotNull())
        .groupBy(LABEL)
        .agg(S.mean(PRICE).alias("avg_price"), S.median(PRICE).alias("median_price"))
        .orderBy(LABEL)
    )


def segment_summary(df: DataFrame) -> DataFrame:
    """Per price band and host label: priced bookings, mean and median price, mean bedrooms
    and guests."""
    return (
        df.where(F.col(TAG).isNotNull() & F.col(LABEL).isNotNull())
        .groupBy(TAG, LABEL)
        .agg(
            F.count(PRICE).alias("bookings"),
            S.mean(PRICE).alias("avg_price"),
            S.median(PRICE).alias("median_price"),
            S.mean("bedrooms").alias("avg_bedrooms"),
            S.mean("accommodates").alias("avg_guests"),
        )
        .orderBy(TAG, LABEL)
    )


def segment_summary_approx(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The segment summary with a fixed-memory approximate median per group."""
    return (
        df.where(F.col(TAG).isNotNull() & F.col(LABEL).isNotNull())
        .groupBy(TAG, LABEL)
        .agg(
            F.count(PRICE).alias("bookings"),
            S.mean(PRICE).alias("avg_price"),
            F.percentile_approx(F.col(PRICE).cast("double"), 0.5, accuracy).alias("median_price"),
            S.mean("bedrooms").alias("avg_bedrooms"),
            S.mean("accommodates").alias("avg_guests"),
        )
        .orderBy(TAG, LABEL)
    )


def segment_summary_display(summary: DataFrame) -> DataFrame:
    """The segment summary as display text: money with a dollar sign and two decimals,
    means with one."""
    return summary.select(
        F.col(TAG).alias("segment"),
        F.col(LABEL).alias("host_type"),
        "bookings",
        E.format_measure("avg_price", 2, prefix="$").alias("avg_price"),
        E.format_measure("median_price", 2, prefix="$").alias("median_price"),
        E.format_measure("avg_bedrooms", 1).alias("avg_bedrooms"),
        E.format_measure("avg_guests", 1).alias("avg_guests"),
    )


def host_tenure(df: DataFrame) -> DataFrame:
    """Per host name with a joining date: mean price, priced bookings, and the label and
    joining year of the row with the smallest (host_since, label).

    Hosts that share a name merge into one row, as on the dashboard.
    """
    first = F.min(F.struct(F.col("host_since"), F.col(LABEL))).alias("_first")
    return (
        df.where(F.col("host_since").isNotNull() & F.col("host_name").isNotNull())
        .groupBy("host_name")
        .agg(S.mean(PRICE).alias("avg_price"), F.count(PRICE).alias("bookings"), first)
        .select(
            "host_name", "avg_price", "bookings",
            F.col(f"_first.{LABEL}").alias(LABEL),
            F.year("_first.host_since").alias("host_year"),
        )
        .orderBy("host_name")
    )


BOX_COLUMNS = ["n", "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker"]


def price_spread(df: DataFrame) -> DataFrame:
    """Box statistics of price per band.

    Quartiles are exact linear-interpolation percentiles; whiskers are the most extreme
    prices within 1.5 IQR of the quartiles.  One aggregate gives the quartiles, a second
    pass over the band's prices finds the whiskers; the quartile rows (one per band) are
    joined back by broadcast.
    """
    prices = df.where(F.col(TAG).isNotNull() & F.col(PRICE).isNotNull()).select(
        TAG, F.col(PRICE).cast("double").alias("p")
    )
    quart = prices.groupBy(TAG).agg(
        F.count("p").alias("n"), F.min("p").alias("min"), S.quantiles("p", [0.25, 0.5, 0.75]).alias("qs"),
        F.max("p").alias("max"),
    ).select(TAG, "n", "min", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
             F.col("qs")[2].alias("q3"), "max")
    fences = quart.select(
        TAG,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi_fence"),
    )
    whiskers = prices.join(F.broadcast(fences), TAG).groupBy(TAG).agg(
        F.min(F.when(F.col("p") >= F.col("lo_fence"), F.col("p"))).alias("lower_whisker"),
        F.max(F.when(F.col("p") <= F.col("hi_fence"), F.col("p"))).alias("upper_whisker"),
    )
    return quart.join(whiskers, TAG).select(TAG, *BOX_COLUMNS).orderBy(TAG)


def price_density(df: DataFrame, points: int = 50) -> DataFrame:
    """Gaussian kernel density of price per band on an even grid: the violin outline.

    Bandwidth is the normal-reference rule 1.059 * min(sd, IQR/1.349) * n^(-1/5), at least
    1/100 of the range; the grid runs from min - 2h to max + 2h.  Prices are first counted
    per distinct value, so the kernel sum runs over distinct prices times grid points, and
    the per-band grid (``points`` rows per band) is broadcast.  A band with one distinct
    price has no curve.
    """
    prices = df.where(F.col(TAG).isNotNull() & F.col(PRICE).isNotNull()).select(
        TAG, F.col(PRICE).cast("double").alias("p")
    )
    counts = prices.groupBy(TAG, "p").agg(F.count(F.lit(1)).alias("w"))
    stats = prices.groupBy(TAG).agg(
        F.count("p").alias("n"), F.min("p").alias("lo"), F.max("p").alias("hi"),
        F.stddev_samp("p").alias("sd"), S.quantiles("p", [0.25, 0.75]).alias("qs"),
    ).where(F.col("hi") > F.col("lo"))
    iqr = F.col("qs")[1] - F.col("qs")[0]
    spread = F.least(F.col("sd"), iqr / 1.349)
    h = 1.059 * spread * F.pow(F.col("n").cast("double"), -0.2)
    h = F.greatest(F.coalesce(h, F.lit(0.0)), (F.col("hi") - F.col("lo")) / 100.0)
    grid = stats.select(TAG, "n", "lo", "hi", h.alias("h")).select(
        TAG, "n", "h",
        (F.col("lo") - 2 * F.col("h")).alias("x0"),
        (F.col("hi") + 2 * F.col("h")).alias("x1"),
    ).select(
        TAG, "n", "h", "x0", "x1", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index")
    ).select(
        TAG, "n", "h", "point_index",
        (F.col("x0") + F.col("point_index") * (F.col("x1") - F.col("x0")) / (points - 1)).alias("x"),
    )
    z = (F.col("x") - F.col("p")) / F.col("h")
    kernel = F.col("w") * F.exp(-0.5 * z * z)
    dens = counts.join(F.broadcast(grid), TAG).groupBy(TAG, "point_index", "x", "n", "h").agg(
        F.sum(kernel).alias("ksum")
    )
    norm = F.col("n") * F.col("h") * F.lit((2 * 3.141592653589793) ** 0.5)
    return dens.select(
        TAG, F.col("point_index").cast("int").alias("point_index"), "x", (F.col("ksum") / norm).alias("density")
    ).orderBy(TAG, "point_index")


def raw_records(df: DataFrame) -> DataFrame:
    """Filtered bookings with nine renamed display columns."""
    return df.select(
        F.col("host_name").alias("host"),
        F.col(LABEL).alias("host_type"),
        F.col(PRICE).alias("price_per_night"),
        F.col(TAG).alias("segment"),
        F.col("bedrooms").alias("beds"),
        F.col("bathrooms").alias("baths"),
        F.col("accommodates").alias("guests"),
        F.col("response_rate_quality").alias("response_quality"),
        F.col(MONTH).alias("month"),
    )
