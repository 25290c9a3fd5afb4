"""Every figure of the dashboard for one selection of bookings, as one table in long form."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lodgeflow.plans import dashboard as D
from lodgeflow.plans.reports import NARROWED, base
from lodgeflow.session import checkpoint_root

#: Name, function and key columns of each report over a selection.
REPORTS = (
    ("dashboard_kpis", D.kpis, ()),
    ("monthly_booking_trend", D.monthly_trend, ("booking_month",)),
    ("price_by_bedrooms", D.price_by_bedrooms, ("bedrooms",)),
    ("segment_share", D.segment_share, ("price_per_night_tag",)),
    ("price_spread_box", D.price_spread, ("price_per_night_tag",)),
    ("price_density_violin", D.price_density, ("price_per_night_tag", "point_index")),
    ("superhost_pricing", D.superhost_pricing, ("superhost_label",)),
    ("response_quality_share", D.response_quality_share, ("response_rate_quality",)),
    ("host_tenure_price", D.host_tenure, ("host_name",)),
    ("segment_summary", D.segment_summary, ("price_per_night_tag", "superhost_label")),
)


def long_form(df: DataFrame, report: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per row and non-key column of a report: figures in ``value``, texts in ``label``."""
    def cell(name: str):
        text = isinstance(df.schema[name].dataType, StringType)
        return F.struct(F.lit(name).alias("measure"),
                        (F.lit(None) if text else F.col(name)).cast("double").alias("value"),
                        (F.col(name) if text else F.lit(None)).cast("string").alias("label"))

    row_key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    cells = F.array(*[cell(c) for c in df.columns if c not in keys])
    return df.select(F.lit(report).alias("report"), row_key.alias("row_key"), F.inline(cells))


def _choices(base_df: DataFrame) -> DataFrame:
    """Filter choices: a row per bound, and one per entry of each list."""
    options = D.filter_options(base_df)
    lists = [options.select(F.lit("filter_options").alias("report"), F.explode(c).alias("row_key")).select(
        "report", "row_key", F.lit(c).alias("measure"), F.lit(None).cast("double").alias("value"), F.col("row_key").alias("label"))
        for c in ("price_tags", "months")]
    return reduce(DataFrame.unionByName, lists, long_form(options.select("min_bedrooms", "max_bedrooms"), "filter_options"))


def refresh_selection(base_df: DataFrame, filters: D.Filters, folder: str) -> DataFrame:
    """Compute all reports for a selection of the report base.

    The selection is written to ``folder``/selection once, and all reports read it from there; ``folder``/records
    gets its rows as they are shown in the dashboard's table.  Filter choices and the total count cover the whole base.
    """
    spark = base_df.sparkSession
    D.apply_filters(base_df, filters).write.parquet(f"{folder}/selection")
    selection = spark.read.parquet(f"{folder}/selection")
    D.raw_records(selection).write.parquet(f"{folder}/records")
    parts = [long_form(report(selection), name, keys) for name, report, keys in REPORTS]
    return reduce(DataFrame.unionByName, parts, _choices(base_df)).unionByName(
        long_form(D.record_counts(base_df, filters), "record_counts"))


def dashboard_refresh_filtered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole dashboard for superhosts' medium and high-priced places of one to three bedrooms in 2023."""
    folder = f"{checkpoint_root(spark)}/lodgeflow/selections/{uuid.uuid4().hex}"
    return refresh_selection(base(spark, sf_dir), NARROWED, folder)
