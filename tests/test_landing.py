"""CSV line parsing of landing files on small built lines, odd ones included."""

import datetime as dt
from decimal import Decimal

from lodgeflow.sources import landing

HOSTS = "landing/hosts/d049/hosts_000.csv"
BOOKINGS = "landing/bookings/d049/bookings_000.csv"


def lines(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no int, line string")


def test_hosts_records_quotes_booleans_and_quarantine(spark):
    # Made-up host records; some are deliberately malformed.
    rows = [
        (HOSTS, 1, "host_id,host_name,host_since,is_superhost,response_rate,created_at"),
        (HOSTS, 2, '1,"Mei ""Sunny"" Lin",,false,87,2025-02-24 00:42:06'),
        (HOSTS, 3, '2,"Dee, Jr",2021-04-16,TRUE,98,2025-01-18 03:25:54'),
        (HOSTS, 4, ""),
        (HOSTS, 5, "3,Eli,2021-02-30,false,90,2025-01-01 00:00:00"),
        (HOSTS, 6, '"4,Unclosed,2021-01-01,false,90,2025-01-01 00:00:00'),
        (HOSTS, 7, "5,Too,Many,2021-01-01,false,90,2025-01-01 00:00:00"),
        (HOSTS, 8, "6,Rate,2021-01-01,false,n/a,2025-01-01 00:00:00"),
        (HOSTS, 9, "7,Bool,2021-01-01,yes,90,2025-01-01 00:00:00"),
        (HOSTS, 10, '"8","All Quoted","2020-01-01","False","","2025-01-02 10:00:00"'),
        (HOSTS, 11, " 9 ,Spaced,2021-01-01,false,90,2025-01-01 00:00:00"),
    ]
    df = lines(spark, rows)
    parsed = {r.line_no: r for r in landing.parse_entity(df, "hosts").collect()}
    assert sorted(parsed) == [2, 3, 10]
    assert parsed[2].host_name == 'Mei "Sunny" Lin' and parsed[2].host_since is None and parsed[2].is_superhost is False
    assert parsed[3].host_name == "Dee, Jr" and parsed[3].is_superhost is True
    assert parsed[10].host_id == 8 and parsed[10].response_rate is None
    assert parsed[10].created_at == dt.datetime(2025, 1, 2, 10, 0)
    bad = {r.line_no: r for r in landing.quarantine(df).collect()}
    assert sorted(bad) == [5, 6, 7, 8, 9, 11]
    assert bad[6].entity == "hosts" and bad[6].line == rows[5][2]


def test_bookings_numbers_must_fit_their_type(spark):
    # Made-up booking records with number formats that must be rejected.
    head = "booking_id,listing_id,booking_date,nights_booked,booking_amount,service_fee,cleaning_fee,booking_status,created_at"
    rows = [
        (BOOKINGS, 1, head),
        (BOOKINGS, 2, "1,10,2025-01-05,5,99.99,10.00,,confirmed,2025-01-05 10:00:00"),
        (BOOKINGS, 3, "2,10,2025-01-05,5,1,5,10.00,,confirmed,2025-01-05 10:00:00"),
        (BOOKINGS, 4, '3,10,2025-01-05,5,"1,5",10.00,1.00,confirmed,2025-01-05 10:00:00'),
        (BOOKINGS, 5, "4,10,2025-01-05,5,99.999,10.00,1.00,confirmed,2025-01-05 10:00:00"),
        (BOOKINGS, 6, "5,10,2025-01-05,5,99.9,10.00,1.00, Pending ,2025-01-05 10:00:00"),
        (BOOKINGS, 7, "6,10,2025-13-05,5,99.9,10.00,1.00,confirmed,2025-01-05 10:00:00"),
        (BOOKINGS, 8, "99999999999999999999,10,2025-01-05,5,99.9,10.00,1.00,confirmed,2025-01-05 10:00:00"),
        (BOOKINGS, 9, "7,10,2025-01-05,5,99.9,10.00,1.00,confirmed,2025-01-05 25:00:00"),
    ]
    df = lines(spark, rows)
    parsed = {r.line_no: r for r in landing.parse_entity(df, "bookings").collect()}
    assert sorted(parsed) == [2, 6]
    assert parsed[2].cleaning_fee is None and parsed[2].booking_amount == Decimal("99.99")
    assert parsed[6].booking_status == " Pending "
    assert sorted(r.line_no for r in landing.quarantine(df).collect()) == [3, 4, 5, 7, 8, 9]


def test_every_data_line_lands_in_exactly_one_place(spark):
    import os

    from tests.conftest import data_dir

    df = spark.read.parquet(os.path.join(data_dir("odd"), "landing_lines.parquet"))
    data = landing.records(df).select("source_file", "line_no")
    parsed = None
    for e in landing.ENTITIES:
        p = landing.parse_entity(df, e).select("source_file", "line_no")
        parsed = p if parsed is None else parsed.unionByName(p)
    placed = parsed.unionByName(landing.quarantine(df).select("source_file", "line_no"))
    assert placed.count() == data.count()
    assert placed.distinct().count() == data.distinct().count()
    assert data.subtract(placed).count() == 0


def test_landing_deliveries_continue_the_bronze_load(spark):
    import os

    from lodgeflow.plans import landing_jobs
    from tests.conftest import data_dir
    from tests.test_operators import brute_loads

    folder = data_dir("sf0.001")
    out = landing_jobs.landing_bronze_load(spark, folder)
    staged = spark.read.parquet(os.path.join(folder, "bookings.parquet"))
    landed = landing_jobs.landing_deliveries(landing_jobs.landing_lines(spark, folder), "bookings")
    assert landed.where("delivery_no IS NULL").count() == 0
    rows = [tuple(r) for r in staged.unionByName(landed).collect()]
    cols = staged.columns
    key = [cols.index(c) for c in ("booking_id", "booking_status", "created_at", "delivery_no")]
    simple = [(r[key[0]], r[key[1]], r[key[2]], r[key[3]]) for r in rows]
    expected = sorted(brute_loads(simple), key=repr)
    got = sorted(((r.booking_id, r.booking_status, r.created_at, r.delivery_no) for r in out.collect()), key=repr)
    assert got == expected
    assert out.where("delivery_no > 48").count() > 0


def test_empty_first_fields_wide_lines_and_line_ends(spark):
    # Made-up host records with rare shapes.
    rows = [
        (HOSTS, 2, ",No Id,2021-01-01,false,90,2025-01-01 00:00:00"),
        (HOSTS, 3, "1," * 20000),
        (HOSTS, 4, '"' + '""' * 20000 + '",x'),
        (HOSTS, 5, "2,Return,2021-01-01,false,90,2025-01-01 00:00:00\r"),
        (HOSTS, 6, ",,,,,"),
        ("landing/hosts/d049/header_only.csv", 1, "host_id,host_name"),
    ]
    df = lines(spark, rows)
    parsed = {r.line_no: r for r in landing.parse_entity(df, "hosts").collect()}
    assert sorted(parsed) == [2, 6] and parsed[2].host_id is None and parsed[2].host_name == "No Id"
    assert sorted(r.line_no for r in landing.quarantine(df).collect()) == [3, 4, 5]
    report = sorted(tuple(r) for r in landing.file_report(df).collect())
    assert report == [("landing/hosts/d049/header_only.csv", "hosts", 0, 0), (HOSTS, "hosts", 2, 3)]


def test_rejected_lines_are_explained_and_repaired(spark):
    # Made-up records with one fault each.
    rows = [("landing/hosts/d049/a.csv", i, line) for i, line in enumerate([
        "host_id,host_name,host_since,is_superhost,response_rate,created_at",
        '7,"Ann ""A"", B",2020-13-01,true,n/a,2025-01-02 03:04:05',
        'x,Bob,2020-01-01,true,90,2025-01-02 03:04:05',
        '8,"Cid,2020-01-01,true,90,2025-01-02 03:04:05',
        '8,"Cid"x,2020-01-01,true,90,2025-01-02 03:04:05',
        "9,Dan,2020-01-01,true,90",
        "10,Eve,2020-01-01,true,90,2025-01-02 03:04:05",
    ], 1)]
    found = landing.repairs(lines(spark, rows))
    assert {r.line_no: (r.reason, r.bad_columns, r.repaired, r.fields) for r in found.collect()} == {
        2: ("bad_value", ["host_since", "response_rate"], True, ["7", 'Ann "A", B', None, "true", None, "2025-01-02 03:04:05"]),
        3: ("bad_value", ["host_id"], False, None),
        4: ("quoting", [], False, None),
        5: ("quoting", [], False, None),
        6: ("field_count", [], False, None),
    }
    [saved] = landing.repaired_records(found, "hosts").collect()
    assert (saved.host_id, saved.host_name, saved.host_since, saved.is_superhost) == (7, 'Ann "A", B', None, True)


def test_quotes_inside_plain_fields_are_text(spark):
    # Made-up host record.
    df = lines(spark, [(HOSTS, 2, '4,Al "Bo" Li,2021-01-01,false,90,2025-01-01 00:00:00')])
    assert [r.host_name for r in landing.parse_entity(df, "hosts").collect()] == ['Al "Bo" Li']
    assert landing.quarantine(df).count() == 0


def test_files_read_in_parts_keep_line_numbers_and_load_once(spark, scratch_dir):
    import os

    from lodgeflow.streaming.files import LandingLoad

    def write(name, n):
        # Made-up hosts; every tenth line is malformed.
        path = os.path.join(scratch_dir, "in", f"landing/hosts/{name}.csv")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("host_id,host_name,host_since,is_superhost,response_rate,created_at\n")
            f.writelines("bad\n" if i % 10 == 0 else f"{i},Ann,,true,{i % 100},2025-01-01 00:00:00\n" for i in range(2, n + 1))

    write("d001/large", 5000)
    write("d001/small", 3)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20000)
    try:
        load = LandingLoad(spark, os.path.join(scratch_dir, "out")).load_files(os.path.join(scratch_dir, "in"))
        assert spark.read.parquet(os.path.join(scratch_dir, "out/lines")).select("path", "block").distinct().count() > 5
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert load.table("raw/hosts").where("host_id != line_no").count() == 0
    assert load.table("quarantine").where("line_no % 10 != 0").count() == 0
    expected = [("landing/hosts/d001/large.csv", "hosts", 4499, 500), ("landing/hosts/d001/small.csv", "hosts", 2, 0)]
    assert sorted(map(tuple, load.report().collect())) == expected
    write("d002/new", 11)
    again = LandingLoad(spark, os.path.join(scratch_dir, "out")).load_files(os.path.join(scratch_dir, "in"))
    assert sorted(map(tuple, again.report().collect())) == [*expected, ("landing/hosts/d002/new.csv", "hosts", 9, 1)]
    assert again.table("raw/hosts", after=0).count() == 9 and again.last_batch() == 1
