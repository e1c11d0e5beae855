from pyspark.sql import functions as F

from orderstar.functions import labels
from orderstar.functions.dates import date_key, is_weekend, parse_date, parse_order_timestamp
from orderstar.functions.hashing import record_hash
from orderstar.functions.money import money_mean, money_sum, round_half_even, total_from_units
from orderstar.functions.text import clean_email, clean_name


def test_round_half_even_follows_numpy(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (-0.125,), (0.135,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [0.12, 1.01, 2.68, -0.12, 0.14]


def test_money_sum_rounds_ties_to_even_exactly(spark):
    # 0.125 + 0.0 = 0.125 -> 0.12; 0.135 -> 0.14; three thirds of a cent sum exactly
    df = spark.createDataFrame(
        [("a", 0.125), ("b", 0.135), ("c", 0.0033), ("c", 0.0033), ("c", 0.0034), ("d", -0.125), ("e", None)],
        "g string, x double",
    )
    got = dict(df.groupBy("g").agg(money_sum(F.col("x"))).collect())
    assert got == {"a": 0.12, "b": 0.14, "c": 0.01, "d": -0.12, "e": 0.0}


def test_money_mean_is_exact_and_null_when_empty(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 2.0), ("b", None), ("c", 0.0025), ("c", 0.0)], "g string, x double")
    got = dict(df.groupBy("g").agg(money_mean(F.col("x"))).collect())
    # 5/3 = 1.6666 -> 1.67; mean 0.00125 -> 0.0 (half to even at 2 decimals)
    assert got == {"a": 1.67, "b": None, "c": 0.0}


def test_total_from_units_handles_large_and_negative_sums(spark):
    from decimal import Decimal

    rows = [(Decimal("123456789012345678905000"),), (Decimal(-50000),), (Decimal(-150000),), (Decimal(-250000),)]
    df = spark.createDataFrame(rows, "u decimal(38,0)")
    got = [r[0] for r in df.select(total_from_units(F.col("u"))).collect()]
    # Sums are in 1/10000 units: -50000 units is -5.00; the large sum keeps its cents exactly
    assert got == [1.2345678901234568e19, -5.0, -15.0, -25.0]


def test_money_sum_does_not_depend_on_partitioning(spark):
    rows = [(i % 7, (i * 37 % 1000) / 100 + 0.005) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, x double")
    a = sorted(df.repartition(1).groupBy("g").agg(money_sum(F.col("x"))).collect())
    b = sorted(df.repartition(13, "x").groupBy("g").agg(money_sum(F.col("x"))).collect())
    assert a == b


def test_clean_name_title_cases_runs_of_letters(spark):
    # Made-up names for the test.
    df = spark.createDataFrame(
        [("\to'neil mary-jane \n",), ("TOMAS O'BRIEN",), ("3rd ána",), ("  li rao ",), (None,), ("ΔΗΜΗΤΡΗΣ",)],
        "n string",
    )
    got = [r[0] for r in df.select(clean_name(F.col("n"))).collect()]
    assert got == ["O'Neil Mary-Jane", "Tomas O'Brien", "3Rd Ána", "Li Rao", None, "Δημητρης"]


def test_clean_email_lowers_then_strips(spark):
    # Made-up address for the test.
    df = spark.createDataFrame([("  ALICE@EXAMPLE.TEST\t",), (None,)], "e string")
    assert [r[0] for r in df.select(clean_email(F.col("e"))).collect()] == ["alice@example.test", None]


def test_date_parsing_accepts_only_the_two_forms(spark):
    texts = ["2023-01-15", "2023-01-15 10:11:12", "2023-02-30", "15/01/2023", "junk", None, "2023-1-5", "2023-01-15T10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(parse_order_timestamp(F.col("s")).cast("string"), parse_date(F.col("s")).cast("string")).collect()
    assert [r[0] for r in got] == ["2023-01-15 00:00:00", "2023-01-15 10:11:12", None, None, None, None, None, None]
    assert [r[1] for r in got] == ["2023-01-15", None, None, None, None, None, None, None]


def test_weekend_and_date_key(spark):
    df = spark.createDataFrame([("2023-01-15",), ("2023-01-16",), (None,)], "s string").select(
        parse_order_timestamp(F.col("s")).alias("d")
    )
    got = df.select(is_weekend(F.col("d")), date_key(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(True, 20230115), (False, 20230116), (False, None)]


def test_labels(spark):
    df = spark.createDataFrame([(1234567.5, 25.0, 1234.0), (-1234.0, None, 1_249_999.0)], "r double, m double, x double")
    got = df.select(
        labels.rupees(F.col("r")), labels.percent(F.col("m")), labels.rupees_millions(F.col("x")),
        labels.count_label(F.lit(1234567)),
    ).collect()
    assert tuple(got[0]) == ("₹1,234,568", "25.0%", "₹0.0M", "1,234,567")
    assert tuple(got[1]) == ("₹-1,234", None, "₹1.2M", "1,234,567")


def test_record_hash_separates_moved_values(spark):
    df = spark.createDataFrame([("a", None, "x"), (None, "a", "x"), ("a", None, "x"), (None, None, None)], "n string, c string, s string")
    h = [r[0] for r in df.select(record_hash(F.col("n"), F.col("c"), F.col("s"))).collect()]
    assert h[0] == h[2] and h[0] != h[1] and h[3] not in (h[0], h[1]) and all(h)


def test_a_date_followed_by_a_line_break_is_no_date(spark):
    from orderstar.functions.dates import parse_date, parse_order_timestamp

    df = spark.createDataFrame([("2023-01-15\n",), ("2023-01-15",)], "s string")
    rows = df.select(parse_date(F.col("s")).alias("d"), parse_order_timestamp(F.col("s")).alias("t")).collect()
    assert [r.d is None and r.t is None for r in rows] == [True, False]


def test_storage_text_of_local_times_ignores_the_session_zone(spark):
    from orderstar.sources.layers import storage_cast

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # 02:30 did not exist in New York on this day
        row = storage_cast(spark.sql("SELECT TIMESTAMP_NTZ'2023-03-12 02:30:00' AS t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.t == "2023-03-12 02:30:00"
