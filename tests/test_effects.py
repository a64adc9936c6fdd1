"""Effects against comparison groups, on hand-worked rows made up for the tests."""

from datetime import date, datetime, timedelta

from basketlens.operators import effects

SALES = "customer_id string, order_date date, product_id int"
JOINED = date(2024, 2, 10)


def day(offset):
    return JOINED + timedelta(offset)


def loyalty(spark, sales, members):
    menu = spark.createDataFrame([(1, "tea", 10), (2, "soup", 3), (2, "soup", 3), (3, "staff meal", None)],
                                 "product_id int, product_name string, price int")
    table = spark.createDataFrame(members, "customer_id string, join_date date")
    return [tuple(r) for r in effects.loyalty_programme_effect(spark.createDataFrame(sales, SALES), menu, table)
            .orderBy("join_month").collect()]


def test_members_are_set_against_customers_outside(spark):
    span = [("x", day(-40), 9), ("x", day(70), 9)]  # a customer who buys nothing on the menu
    sales = span + [
        ("a", day(-29), 1), ("a", day(-28), 1), ("a", day(0), 1), ("a", day(0), 1), ("a", day(27), 1), ("a", day(28), 1),
        ("b", day(-1), 2), ("b", None, 1), ("y", day(-3), 1), ("y", day(5), 1), ("y", day(5), 2), ("y", day(20), 3),
        ("undated", day(3), 1), (None, day(3), 1), (effects.WALK_IN, day(3), 1)]
    members = [("a", JOINED), ("a", day(5)), ("b", JOINED), ("silent", JOINED), ("early", day(-13)), ("late", day(44)), ("undated", None),
               ("march", day(43)), (effects.WALK_IN, JOINED)]
    february = (date(2024, 2, 1), 3, round((20 - 6) / 3, 6), 3.0, round(14 / 3 - 3, 6))  # others: +6 over two customers
    march = (date(2024, 3, 1), 1, 0.0, 0.0, 0.0)
    assert loyalty(spark, sales, members) == [february, march]


def test_no_others_and_no_sales(spark):
    sales = [("a", day(-40), 1), ("a", day(1), 1), ("a", day(40), 1)]
    assert loyalty(spark, sales, [("a", JOINED)]) == [(date(2024, 2, 1), 1, 10.0, None, None)]
    assert loyalty(spark, [], [("a", JOINED)]) == []


def test_campaign_visits_meet_visits_of_the_same_hours(spark):
    at = lambda d, h: datetime(2024, 4, d, h, 30)
    visits = {  # 8 April is a Monday
        "in-1": (at(8, 9), 1), "in-2": (at(8, 9), 0), "in-3": (at(9, 9), 1), "no-control": (at(8, 11), 1),
        "out-1": (at(15, 9), 1), "out-2": (at(22, 9), 0), "out-3": (at(1, 9), 0), "out-4": (at(1, 9), 0),
        "out-5": (at(16, 9), 0), "other-hour": (at(15, 10), 1)}
    rows = [(v, 1, t) for v, (t, _) in visits.items()] + [(v, 3, t + timedelta(days=1)) for v, (t, buy) in visits.items() if buy]
    events = spark.createDataFrame(rows + rows[:3] + [(None, 3, at(8, 9)), ("untimed", 3, None)],
                                   "visit_id string, event_type int, event_time timestamp_ntz")
    run = (at(8, 0), at(9, 12))
    campaigns = spark.createDataFrame([("Fish", *run), ("Fish", *run), ("Fish", at(8, 5), at(8, 20)), ("Quiet", at(8, 11), at(8, 12))],
                                      "campaign_name string, start_date timestamp_ntz, end_date timestamp_ntz")
    got = [tuple(r) for r in effects.campaign_uplift_same_weeks(events, campaigns).collect()]
    assert got == [("Fish", 3, round(200 / 3, 6), round(50 / 3, 6), 50.0)]
