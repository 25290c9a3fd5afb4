import datetime as dt

from lodgeflow.plans import stays

OBT = ("booking_id long, listing_id long, host_id long, booking_date date, nights_booked int, booking_status string, "
       "total_amount decimal(18,2)")


def day(text):
    return dt.date.fromisoformat(text)


def time(text):
    return dt.datetime.fromisoformat(text)


def test_nights_count_once_in_their_own_month(spark):
    rows = [(1, 5, 1, day("2024-02-28"), 3, "confirmed", None), (2, 5, 1, day("2024-03-01"), 1, None, None),
            (3, 5, 1, day("2024-03-02"), 9, " Cancelled ", None), (4, 5, 1, day("2024-03-02"), 0, "", None),
            (5, None, 1, day("2024-03-02"), 1, "", None), (6, 5, 1, None, 1, "", None), (7, 5, 1, day("2024-03-02"), None, "", None)]
    found = stays.occupancy(spark.createDataFrame(rows, OBT))
    assert sorted(map(tuple, found.collect())) == [(5, "2024-02", 2, 0, 2 / 29), (5, "2024-03", 1, 1, 1 / 31)]


def test_overlapping_stays_take_each_night_once(spark):
    rows = [(1, 5, 1, day("2023-12-30"), 65, "confirmed", None), (2, 5, 1, day("2024-01-31"), 2, "", None),
            (3, 6, 1, day("2024-01-01"), 31, "", None), (4, 6, 1, day("2024-01-01"), 31, "", None), (5, 6, 1, day("2024-01-31"), 1, "", None)]
    found = stays.occupancy(spark.createDataFrame(rows, OBT))
    assert sorted(map(tuple, found.collect())) == [
        (5, "2023-12", 2, 0, 2 / 31), (5, "2024-01", 31, 1, 1.0), (5, "2024-02", 29, 1, 1.0), (5, "2024-03", 3, 0, 3 / 31),
        (6, "2024-01", 31, 31, 1.0)]


def test_stays_are_shuffled_once_and_not_by_night(spark):
    rows = [(i, i, 1, day("2024-01-01"), 20, "", None) for i in range(50)]
    found = stays.occupancy(spark.createDataFrame(rows, OBT))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    final = plan.split("Initial Plan")[0]
    assert final.count("Exchange hashpartitioning") == 1 and "night#" not in final


def test_attributes_are_those_of_the_booking_date(spark):
    rows = [(1, 5, 8, day("2024-01-01"), 1, "", None), (2, 5, 8, day("2024-02-01"), 1, "", None), (3, 5, 8, day("2024-02-02"), 1, "", None),
            (4, 5, 8, None, 1, "", None), (5, None, None, day("2024-02-02"), 1, "", None), (6, 6, 9, day("2024-02-02"), 1, "", None),
            (6, 6, 9, day("2024-02-02"), 1, "", None)]
    first, second, end = time("2024-01-01 00:00:01"), time("2024-02-02"), time("9999-12-31")
    listings = spark.createDataFrame([(5, "low", first, second), (5, None, second, end)],
                                     "listing_id long, price_per_night_tag string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    hosts = spark.createDataFrame([(8, True, "GOOD", second, end), (9, False, None, first, end)],
                                  "host_id long, is_superhost boolean, response_rate_quality string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    for rows_per_task in (2, 1_000_000):
        found = stays.with_history(spark.createDataFrame(rows, OBT), listings, hosts, rows_per_task)
        assert sorted((r[0], *r[5:]) for r in found.collect()) == [
            (1, None, None, None, None, None), (2, "low", first, None, None, None), (3, None, second, True, "GOOD", second),
            (4, None, None, None, None, None), (5, None, None, None, None, None)] + [(6, None, None, False, None, first)] * 2
