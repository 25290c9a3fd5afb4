"""Dashboard jobs: each reads the staged tables of a folder and returns one report.

Reports read the stored OBT when the warehouse is current and otherwise plan it from the
staged tables in the same job (see ``tables``); either way a report is one Spark plan from
Parquet scan to aggregate, and only aggregated rows leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.plans import dashboard as D
from lodgeflow.plans import tables

# A narrowed selection: upper price bands, superhosts, one to three bedrooms, one year.
NARROWED = D.Filters(
    segments=("medium", "high"), host_types=("Superhost",), bedrooms=(1, 3), months=("2023-01", "2023-12")
)


def base(spark: SparkSession, sf_dir: str) -> DataFrame:
    return D.report_base(tables.obt(spark, sf_dir))


def default_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    return D.apply_filters(base(spark, sf_dir))


def report_base(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The dashboard's row set: one row per booking, eleven OBT columns plus month and label."""
    return base(spark, sf_dir)


def filter_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price bands, months and the bedroom range a user can choose from."""
    return D.filter_options(base(spark, sf_dir))


def record_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows shown under the default selection against all rows."""
    return D.record_counts(base(spark, sf_dir))


def dashboard_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headline figures of the default selection."""
    return D.kpis(default_selection(spark, sf_dir))


def kpis_filtered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headline figures of a narrowed selection."""
    return D.kpis(D.apply_filters(base(spark, sf_dir), NARROWED))


def kpis_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headline figures with sketch-based distinct hosts and median price."""
    return D.kpis_approx(default_selection(spark, sf_dir))


def monthly_booking_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Priced bookings and mean price per month."""
    return D.monthly_trend(default_selection(spark, sf_dir))


def monthly_trend_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Priced bookings and mean price per month and price band."""
    return D.monthly_trend_by_segment(default_selection(spark, sf_dir))


def price_by_bedrooms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean price per bedroom count."""
    return D.price_by_bedrooms(default_selection(spark, sf_dir))


def segment_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bookings and share per price band."""
    return D.segment_share(default_selection(spark, sf_dir))


def price_spread_box(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Box statistics of price per band."""
    return D.price_spread(default_selection(spark, sf_dir))


def price_density_violin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kernel density of price per band on a 50-point grid."""
    return D.price_density(default_selection(spark, sf_dir))


def superhost_pricing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean and median price per host label."""
    return D.superhost_pricing(default_selection(spark, sf_dir))


def response_quality_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bookings and rounded share per response band."""
    return D.response_quality_share(default_selection(spark, sf_dir))


def host_tenure_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per host name: mean price, priced bookings, label and joining year."""
    return D.host_tenure(default_selection(spark, sf_dir))


def segment_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per price band and host label: priced bookings, price mean and median, mean bedrooms
    and guests.  The flagship report."""
    return D.segment_summary(default_selection(spark, sf_dir))


def segment_summary_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The segment summary with an approximate median."""
    return D.segment_summary_approx(default_selection(spark, sf_dir))


def segment_summary_display(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The segment summary as display text."""
    return D.segment_summary_display(D.segment_summary(default_selection(spark, sf_dir)))


def raw_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The default selection's bookings with nine display columns."""
    return D.raw_records(default_selection(spark, sf_dir))


def _long(report: str, df: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    """A report in long form: one row per key and metric, values as doubles."""
    key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys]) if keys else F.lit("")
    pairs = F.create_map(*[x for m in metrics for x in (F.lit(m), F.col(m).cast("double"))])
    return df.select(F.lit(report).alias("report"), key.alias("item"), F.explode(pairs).alias("metric", "value"))


# Groupings of the one-pass dashboard aggregate: report name and its grouping columns.
GROUPINGS = {
    "kpis": [],
    "monthly_trend": [D.MONTH],
    "price_by_bedrooms": ["bedrooms"],
    "segment_share": [D.TAG],
    "superhost_pricing": [D.LABEL],
    "response_quality_share": ["response_rate_quality"],
    "segment_summary": [D.TAG, D.LABEL],
}
GROUPING_KEYS = [D.MONTH, "bedrooms", D.TAG, D.LABEL, "response_rate_quality"]


def _gid(cols: list[str]) -> int:
    """``grouping_id()`` of a grouping: one bit per key left out, first key highest."""
    n = len(GROUPING_KEYS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(GROUPING_KEYS) if k not in cols)


def dashboard_aggregate(f: DataFrame) -> DataFrame:
    """Every grouped figure of the dashboard in one aggregate over the selection.

    The groupings are grouping sets of one aggregate: each row is expanded once per
    grouping and aggregated partially before the shuffle, so the selection is scanned once
    and only one row per group and partition moves.  ``gid`` tells the groupings apart.
    Sums stay exact and are divided once, as in the single reports.  Every aggregate is
    hash-based, so the expanded rows are never sorted.
    """
    price = F.col(D.PRICE)
    return f.groupingSets([tuple(c) for c in GROUPINGS.values()], *GROUPING_KEYS).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("rows"),
        F.count(price).alias("prices"),
        F.sum(price).alias("price_sum"),
        F.percentile(price.cast("double"), F.lit(0.5)).alias("median_price"),
        F.sum("bedrooms").alias("bedroom_sum"), F.count("bedrooms").alias("bedroom_n"),
        F.sum("accommodates").alias("guest_sum"), F.count("accommodates").alias("guest_n"),
        F.sum(F.col("is_superhost").cast("int")).alias("superhosts"),
    )


def _epoch():
    return F.lit("1970-01-01").cast("date")


def host_aggregate(f: DataFrame) -> DataFrame:
    """Per host name: rows with a joining date, their priced bookings and price sum, and
    the smallest (joining date, label) among them.

    The pair is packed into one number, day number times two plus one for ``Superhost``
    (which sorts after ``Non-Superhost``), so its minimum is a hash aggregate.
    """
    tenure_row = F.col("host_since").isNotNull()
    tenure_price = F.when(tenure_row, F.col(D.PRICE))
    packed = F.date_diff(F.col("host_since").cast("date"), _epoch()).cast("long") * 2 + \
        F.when(F.col(D.LABEL) == "Superhost", 1).otherwise(0)
    return f.where(F.col("host_name").isNotNull()).groupBy("host_name").agg(
        F.count_if(tenure_row).alias("tenure_rows"),
        F.sum(tenure_price).alias("tenure_price_sum"), F.count(tenure_price).alias("tenure_prices"),
        F.min(F.when(tenure_row, packed)).alias("tenure_first"),
    )


def _ratio(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den))


def _grouping(agg: DataFrame, report: str) -> DataFrame:
    cols = GROUPINGS[report]
    out = agg.where(F.col("gid") == _gid(cols))
    for c in cols:
        out = out.where(F.col(c).isNotNull())
    return out


def _share(df: DataFrame, count: str):
    return F.col(count) * 100.0 / F.sum(count).over(Window.partitionBy())


def refresh(base_df: DataFrame, filters: D.Filters = D.DEFAULT_FILTERS) -> DataFrame:
    """Every filter choice, count, KPI and report of one selection, as one long frame
    (report, item, metric, value).

    The grouped reports all come from one grouping-sets aggregate over the selection and
    one per-host aggregate; box whiskers and the density curve take one more pass each, and
    the filter choices and counts one pass over the base.  All parts are unioned, so one action computes the whole
    dashboard and only aggregated rows come back.
    """
    f = D.apply_filters(base_df, filters)
    agg = dashboard_aggregate(f)
    opts = D.filter_options(base_df)
    kpis = _grouping(agg, "kpis").select(
        F.col("rows").alias("total_bookings"),
        F.lit(None).cast("double").alias("unique_hosts"),
        _ratio("price_sum", "prices").alias("avg_price"), "median_price",
        (_ratio("superhosts", "rows") * 100.0).alias("superhost_rate"),
        _ratio("guest_sum", "guest_n").alias("avg_guests"))
    hosts = host_aggregate(f)
    names = hosts.agg(F.count(F.lit(1)).alias("unique_hosts"))
    first_day = F.date_add(_epoch(), F.floor(F.col("tenure_first") / 2).cast("int"))
    tenure = hosts.where(F.col("tenure_rows") > 0).select(
        "host_name",
        F.when(F.pmod("tenure_first", F.lit(2)) == 1, "Superhost").otherwise("Non-Superhost").alias(D.LABEL),
        F.year(first_day).alias("host_year"),
        _ratio("tenure_price_sum", "tenure_prices").alias("avg_price"), F.col("tenure_prices").alias("bookings"))
    quality = _grouping(agg, "response_quality_share")
    parts = [
        opts.select(F.lit("filter_options").alias("report"), F.explode("price_tags").alias("item"),
                    F.lit("price_tag").alias("metric"), F.lit(None).cast("double").alias("value")),
        opts.select(F.lit("filter_options").alias("report"), F.explode("months").alias("item"),
                    F.lit("month").alias("metric"), F.lit(None).cast("double").alias("value")),
        _long("filter_options", opts, [], ["min_bedrooms", "max_bedrooms"]),
        _long("record_counts", D.record_counts(base_df, filters), [], ["shown", "total"]),
        _long("kpis", kpis, [], ["total_bookings", "avg_price", "median_price", "superhost_rate", "avg_guests"]),
        _long("kpis", names, [], ["unique_hosts"]),
        _long("monthly_trend", _grouping(agg, "monthly_trend").where(F.col("prices") > 0).select(
            D.MONTH, F.col("prices").alias("bookings"), _ratio("price_sum", "prices").alias("avg_price")),
            [D.MONTH], ["bookings", "avg_price"]),
        _long("price_by_bedrooms", _grouping(agg, "price_by_bedrooms").select(
            "bedrooms", _ratio("price_sum", "prices").alias("avg_price")), ["bedrooms"], ["avg_price"]),
        _long("segment_share", _grouping(agg, "segment_share").select(
            D.TAG, F.col("rows").alias("bookings"), _share(agg, "rows").alias("pct")), [D.TAG], ["bookings", "pct"]),
        _long("price_spread", D.price_spread(f), [D.TAG], D.BOX_COLUMNS),
        _long("price_density", D.price_density(f), [D.TAG, "point_index"], ["x", "density"]),
        _long("superhost_pricing", _grouping(agg, "superhost_pricing").select(
            D.LABEL, _ratio("price_sum", "prices").alias("avg_price"), "median_price"),
            [D.LABEL], ["avg_price", "median_price"]),
        _long("response_quality_share", quality.select(
            "response_rate_quality", F.col("rows").alias("bookings"), F.bround(_share(quality, "rows"), 1).alias("pct")),
            ["response_rate_quality"], ["bookings", "pct"]),
        _long("host_tenure", tenure, ["host_name", D.LABEL, "host_year"], ["avg_price", "bookings"]),
        _long("segment_summary", _grouping(agg, "segment_summary").select(
            D.TAG, D.LABEL, F.col("prices").alias("bookings"), _ratio("price_sum", "prices").alias("avg_price"),
            "median_price", _ratio("bedroom_sum", "bedroom_n").alias("avg_bedrooms"),
            _ratio("guest_sum", "guest_n").alias("avg_guests")),
            [D.TAG, D.LABEL], ["bookings", "avg_price", "median_price", "avg_bedrooms", "avg_guests"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(~((F.col("report") == "kpis") & (F.col("metric") == "unique_hosts") & F.col("value").isNull()))


def dashboard_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole dashboard for the default selection in one job, in long form
    (report, item, metric, value)."""
    return refresh(base(spark, sf_dir))
