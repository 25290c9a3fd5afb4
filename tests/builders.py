"""Small staged tables built for the tests, written as Parquet like the real deliveries."""

import datetime as dt
import os
from decimal import Decimal

from lodgeflow.sources.schemas import STAGING_SCHEMAS


def d(text):
    return None if text is None else dt.date.fromisoformat(text)


def t(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def m(text):
    return None if text is None else Decimal(text)


# Made-up hosts, listings and bookings over three deliveries, with a shared name, a quoted
# comma, a NULL rate, a host that only ties the mark, a late row, exact repeats, NULL keys
# and timestamps, an unknown host and an unknown listing.
HOSTS = [
    (1, "Ana Maria Lee", d("2015-03-01"), True, 96, t("2024-01-01 00:00:00"), 1, "hosts/d001/a.csv"),
    (2, "Bo Chen", d("2018-07-15"), False, 95, t("2024-01-01 00:00:00"), 1, "hosts/d001/a.csv"),
    (3, "Bo Chen", d("2020-01-10"), True, 80, t("2024-01-01 00:00:00"), 1, "hosts/d001/a.csv"),
    (4, "Dee, Jr", None, False, 60, t("2024-01-01 00:00:00"), 1, "hosts/d001/a.csv"),
    (5, "Eli", d("2021-05-05"), None, None, t("2024-01-01 00:00:00"), 1, "hosts/d001/a.csv"),
    (None, "No Key", d("2021-05-05"), False, 50, t("2024-01-01 00:00:00"), 1, "hosts/d001/a.csv"),
    (2, "Bo Chen", d("2018-07-15"), True, 99, t("2024-04-01 00:00:00"), 2, "hosts/d002/a.csv"),
    (6, "Fay", d("2022-02-02"), False, 70, t("2024-01-01 00:00:00"), 2, "hosts/d002/a.csv"),
    (3, "Bo  Chen", d("2020-01-10"), False, 85, t("2024-05-01 00:00:00"), 3, "hosts/d003/a.csv"),
]
LISTINGS = [
    (10, 1, "Apartment", "Entire home", "Paris", "FR", 2, 1, Decimal("1.0"), m("99.49"), t("2024-01-02 00:00:00"), 1, "l/1"),
    (11, 2, "Apartment", "Private room", "Paris", "FR", 2, 1, Decimal("1.0"), m("99.50"), t("2024-01-02 00:00:00"), 1, "l/1"),
    (12, 3, "House", "Entire home", "Lyon", "FR", 4, 2, Decimal("1.5"), m("199.50"), t("2024-01-02 00:00:00"), 1, "l/1"),
    (13, 4, "House", "Entire home", "Rome", "IT", 6, 3, Decimal("2.0"), m("200.00"), t("2024-01-02 00:00:00"), 1, "l/1"),
    (14, 99, "Condo", "Entire home", "Rome", "IT", 3, 2, Decimal("1.0"), None, t("2024-01-02 00:00:00"), 1, "l/1"),
    (15, 5, "Condo", "Private room", "Oslo", "NO", 1, 1, Decimal("1.0"), m("100.00"), t("2024-01-02 00:00:00"), 1, "l/1"),
    (10, 1, "Apartment", "Entire home", "Paris", "FR", 2, 1, Decimal("1.0"), m("90.00"), t("2024-04-01 00:00:00"), 2, "l/2"),
    (12, 3, "House ", "Entire home", "Lyon", "FR", 4, None, Decimal("1.5"), m("250.00"), t("2024-06-01 00:00:00"), 3, "l/3"),
]
BOOKINGS = [
    (100, 10, d("2024-01-05"), 5, m("99.99"), m("10.00"), m("20.00"), "confirmed", t("2024-01-05 00:00:00"), 1, "b/1"),
    (101, 10, d("2024-01-20"), 2, m("100.00"), m("5.00"), m("0.00"), "confirmed", t("2024-01-20 00:00:00"), 1, "b/1"),
    (101, 10, d("2024-01-20"), 2, m("100.00"), m("5.00"), m("0.00"), "confirmed", t("2024-01-20 00:00:00"), 1, "b/1"),
    (102, 11, d("2024-01-31"), 1, m("120.50"), m("5.00"), None, "cancelled", t("2024-01-31 00:00:00"), 1, "b/1"),
    (103, 12, d("2024-02-01"), 3, m("200.00"), m("15.00"), m("30.00"), "confirmed", t("2024-02-01 00:00:00"), 1, "b/1"),
    (104, 13, d("2024-02-10"), None, m("250.00"), m("15.00"), m("30.00"), "confirmed", t("2024-02-10 00:00:00"), 1, "b/1"),
    (105, 14, d("2024-03-01"), 5, None, m("8.00"), m("12.00"), "confirmed", None, 1, "b/1"),
    (106, 77, d("2024-03-02"), 4, m("80.00"), m("8.00"), m("12.00"), "confirmed", t("2024-03-02 00:00:00"), 1, "b/1"),
    (101, 10, d("2024-01-20"), 2, m("100.00"), m("5.00"), m("0.00"), "cancelled", t("2024-04-02 00:00:00"), 2, "b/2"),
    (107, 15, d("2024-04-03"), 1, m("100.00"), m("5.00"), m("5.00"), "confirmed", t("2024-04-03 00:00:00"), 2, "b/2"),
    (108, 10, d("2024-03-02"), 1, m("110.00"), m("5.00"), m("5.00"), "confirmed", t("2024-03-02 00:00:00"), 2, "b/2"),
    (109, 10, d("2024-04-04"), 1, m("110.00"), m("5.00"), m("5.00"), "confirmed", None, 2, "b/2"),
    (None, 10, d("2024-04-05"), 1, m("110.00"), m("5.00"), m("5.00"), "confirmed", t("2024-04-05 00:00:00"), 2, "b/2"),
    (102, 12, d("2024-01-31"), 1, m("120.50"), m("5.00"), m("1.00"), " Confirmed", t("2024-06-02 00:00:00"), 3, "b/3"),
    (110, 12, d("2024-06-03"), 2, m("300.00"), m("5.00"), m("1.00"), "", t("2024-06-03 00:00:00"), 3, "b/3"),
]


def write_staged(spark, folder):
    """Write the three built tables as ``<folder>/<name>.parquet``; returns the folder."""
    for name, rows in (("hosts", HOSTS), ("listings", LISTINGS), ("bookings", BOOKINGS)):
        spark.createDataFrame(rows, STAGING_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
