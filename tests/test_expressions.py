from decimal import Decimal

from pyspark.sql import functions as F

from lodgeflow.functions import expressions as E


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_price_tag_round_and_truncate_edges(spark):
    prices = [Decimal("99.49"), Decimal("99.50"), Decimal("199.49"), Decimal("199.50"), Decimal("200.00"),
              Decimal("0.00"), Decimal("9999999999.99"), None]
    df = one_column(spark, prices, "decimal(12,2)")
    rows = df.select(E.price_tag("v", "round").alias("r"), E.price_tag("v", "truncate").alias("t")).collect()
    assert [r.r for r in rows] == ["low", "medium", "medium", "high", "high", "low", "high", "high"]
    assert [r.t for r in rows] == ["low", "low", "medium", "medium", "high", "low", "high", "high"]


def test_response_quality_bands_including_null_and_out_of_range(spark):
    rates = [96, 95, 81, 80, 61, 60, None, -5, 150]
    rows = one_column(spark, rates, "int").select(E.response_quality("v").alias("q")).collect()
    assert [r.q for r in rows] == ["VERY GOOD", "GOOD", "GOOD", "FAIR", "FAIR", "POOR", "POOR", "POOR", "VERY GOOD"]


def test_total_amount_rounds_product_then_adds_fees_and_propagates_null(spark):
    df = spark.createDataFrame(
        [(5, Decimal("99.99"), Decimal("10.00"), Decimal("20.00")),
         (2, Decimal("100.00"), Decimal("5.00"), Decimal("0.00")),
         (1, Decimal("120.50"), Decimal("5.00"), None),
         (None, Decimal("250.00"), Decimal("15.00"), Decimal("30.00"))],
        "nights_booked int, booking_amount decimal(12,2), service_fee decimal(12,2), cleaning_fee decimal(12,2)")
    rows = df.select(E.total_amount().alias("t")).collect()
    assert [r.t for r in rows] == [Decimal("529.95"), Decimal("205.00"), None, None]
    assert df.select(E.total_amount()).schema[0].dataType.simpleString() == "decimal(18,2)"


def test_name_rewrites(spark):
    # Made-up names with leading, doubled and trailing spaces and non-ASCII letters.
    names = ["  Ana  Maria Lee ", "Dee, Jr", "élodie", None]
    rows = one_column(spark, names, "string").select(
        E.underscore_name("v").alias("u"), E.trim_upper("v").alias("c"),
        E.trim_upper(E.trim_upper("v")).alias("cc")).collect()
    assert [r.u for r in rows] == ["__Ana__Maria_Lee_", "Dee,_Jr", "élodie", None]
    assert [r.c for r in rows] == ["ANA  MARIA LEE", "DEE, JR", "ÉLODIE", None]
    assert [r.cc for r in rows] == [r.c for r in rows]


def test_format_measure_rounds_binary_value_half_even(spark):
    df = spark.createDataFrame([(2.25, 2.5, 1234567.891, 2.675, None)], "a double, b double, c double, d double, e double")
    row = df.select(
        E.format_measure("a", 1).alias("a"), E.format_measure("b", 0).alias("b"),
        E.format_measure("c", 2, prefix="$").alias("c"), E.format_measure("d", 2).alias("d"),
        E.format_measure("e", 2, prefix="$").alias("e"), E.round_even(F.lit(6.25), 1).alias("r"),
    ).first()
    assert (row.a, row.b, row.c, row.d, row.e, row.r) == ("2.2", "2", "$1234567.89", "2.67", "$nan", 6.2)


def test_flag_and_label(spark):
    rows = one_column(spark, [True, False, None], "boolean").select(
        E.to_flag("v").alias("f"), E.superhost_label("v").alias("l")).collect()
    assert [(r.f, r.l) for r in rows] == [(True, "Superhost"), (False, "Non-Superhost"), (False, "Non-Superhost")]


def test_version_id_is_md5_of_key_and_time(spark):
    import datetime
    import hashlib

    ts = datetime.datetime(2024, 4, 1, 0, 0)
    row = spark.createDataFrame([(2, ts)], "k bigint, t timestamp_ntz").select(E.version_id("k", "t").alias("id")).first()
    assert row.id == hashlib.md5(b"2|2024-04-01 00:00:00").hexdigest()
