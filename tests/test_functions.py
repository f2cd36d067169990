"""Test column expressions against Python arithmetic and date calculations."""

import hashlib
import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from barmart.functions import dates
from barmart.functions.decimals import exact_difference, round_cast, rounded_quotient
from barmart.functions.keys import any_field_differs, normalised_key, surrogate_key
from barmart.functions.prices import clipped, close_change_pct, intraday_return
from barmart.functions.trading_days import TradingCalendar
from barmart.schemas import PRICE
from barmart.sources.catalog import Sources
from tests.support import make_df


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


def price(number):
    return F.lit(None if number is None else str(number)).cast(PRICE)


def to_date_key(day):
    return day.year * 10000 + day.month * 100 + day.day


@pytest.mark.parametrize("places", [2, 6, 8])
def test_rounded_quotient_is_exact_at_and_near_ties(spark, places):
    rng = random.Random(places)
    unscaled_operands = []
    for _ in range(3000):
        half_step = rng.randrange(1, 10 ** rng.randint(1, 11))
        odd_multiplier = 2 * rng.randrange(10 ** rng.randint(1, 16)) + 1
        numerator = odd_multiplier * half_step + rng.choice(
            [-1, 0, 1, rng.randrange(half_step)]
        )
        unscaled_operands.append(
            (
                numerator * rng.choice([1, -1]),
                2 * half_step * 10**places * rng.choice([1, -1]),
            )
        )
    rows = [(Decimal(f"{n}e-8"), Decimal(f"{d}e-8")) for n, d in unscaled_operands]
    operands = make_df(spark, "n decimal(38,8), d decimal(38,8)", rows)

    quotient = rounded_quotient(F.col("n"), F.col("d"), DecimalType(38, places))
    for n, d, result in operands.select("*", quotient).collect():
        exact = Fraction(n) / Fraction(d) * 10**places
        rounded = math.floor(abs(exact) + Fraction(1, 2)) * (1 if exact >= 0 else -1)
        assert Fraction(result) * 10**places == rounded


@pytest.mark.parametrize("operands", [(1, 0), (None, 1), (1, None)])
def test_rounded_quotient_is_null_for_zero_divisor_or_null_operand(spark, operands):
    assert (
        evaluate_column(spark, rounded_quotient(*map(price, operands), PRICE)) is None
    )


def test_exact_difference_preserves_scale_at_max_precision(spark):
    left, right = (
        F.lit(text).cast("decimal(38,8)") for text in ("1.00000003", "1.00000001")
    )
    assert evaluate_column(spark, exact_difference(left, right)) == Decimal(
        "0.00000002"
    )


def test_round_cast_rounds_ties_away_from_zero_and_raises_on_overflow(spark):
    assert evaluate_column(
        spark, round_cast(price("-2.345"), DecimalType(4, 2))
    ) == Decimal("-2.35")
    with pytest.raises(ArithmeticException):
        evaluate_column(spark, round_cast(price("99.995"), DecimalType(4, 2)))


@pytest.mark.parametrize(
    ("close", "previous", "percent"),
    [
        (9, 6, 50),
        (5, 0, 0),
        (5, None, 0),
        (None, None, 0),
        (None, 4, None),
        (1, -2, -150),
    ],
)
def test_close_change_pct(spark, close, previous, percent):
    assert (
        evaluate_column(spark, close_change_pct(price(close), price(previous)))
        == percent
    )


def test_close_change_pct_raises_on_overflow(spark):
    with pytest.raises(ArithmeticException):
        evaluate_column(spark, close_change_pct(price(1000), price("0.00000001")))


@pytest.mark.parametrize(
    ("open_price", "close", "share"), [(8, 9, 0.125), (0, 9, 0), (8, None, 0)]
)
def test_intraday_return(spark, open_price, close, share):
    assert (
        evaluate_column(spark, intraday_return(price(open_price), price(close)))
        == share
    )


@pytest.mark.parametrize(
    ("value", "held"), [(0.5, 0.2), (-3.0, -0.2), (0.1, 0.1), (None, None)]
)
def test_clipped(spark, value, held):
    assert evaluate_column(spark, clipped(F.lit(value).cast("double"))) == held


@given(st.dates(date(2, 1, 1), date(9998, 1, 1)), st.integers(-200, 20_000))
def test_first_date_on_or_after_key_returns_earliest_matching_date(day, key_offset):
    key = to_date_key(day) - key_offset
    first_date = dates.first_date_on_or_after_key(key)
    assert to_date_key(first_date) >= key
    assert first_date == date.min or to_date_key(first_date - timedelta(1)) < key


def test_date_key_round_trip(spark):
    days = spark.range(-20_000, 40_000).select(F.date_from_unix_date("id").alias("day"))
    assert days.filter(
        dates.date_from_key(dates.date_key("day")) != F.col("day")
    ).isEmpty()


def test_calendar_parts_and_date_parts_use_different_conventions(spark):
    sunday = F.lit(date(2024, 12, 29))
    monday = F.lit(date(2024, 12, 30))
    assert tuple(
        evaluate_column(spark, F.struct(*dates.calendar_parts(sunday).values()))
    ) == (
        1,
        "Sunday",
        29,
        364,
        52,
        12,
        "December",
        4,
        2024,
    )
    assert tuple(
        evaluate_column(spark, F.struct(*dates.date_parts(monday).values()))
    ) == (
        1,
        "Mon",
        30,
        365,
        1,
        12,
        "Dec",
        4,
        2024,
    )


@pytest.mark.parametrize(
    ("micros", "millis"), [(0, "000"), (40_000, "040"), (999_999, "999")]
)
def test_timestamps_in_dst_gap_are_not_shifted(spark, micros, millis):
    timestamp = dates.audit_timestamp(datetime(2026, 3, 8, 2, 30, 0, micros))
    assert (
        evaluate_column(spark, dates.format_timestamp(timestamp))
        == f"2026-03-08 02:30:00.{millis}"
    )
    assert evaluate_column(spark, dates.hour_start(timestamp)) == datetime(
        2026, 3, 8, 2
    )


def test_timezone_aware_run_time_is_converted_to_utc():
    noon_in_tokyo = datetime(2026, 1, 1, 12, tzinfo=timezone(timedelta(hours=9)))
    assert dates.resolve_run_time(noon_in_tokyo) == datetime(2026, 1, 1, 3)


def test_surrogate_key_distinguishes_null_positions(spark):
    text, null = F.lit("É"), F.lit(None)
    assert (
        evaluate_column(spark, surrogate_key(text, F.lit(7)))
        == hashlib.md5("É-7".encode()).hexdigest()
    )
    assert evaluate_column(
        spark, surrogate_key(text, null) != surrogate_key(null, text)
    )


def test_normalised_key_only_trims_spaces_and_lowercases_ascii(spark):
    assert evaluate_column(spark, normalised_key(F.lit("  ÉA b\t "))) == "Éa b\t"


@pytest.mark.parametrize(
    ("old", "new", "changed"),
    [(1, 1, False), (None, None, False), (None, 1, True), (1, 2, True)],
)
def test_change_detection_is_null_safe(spark, old, new, changed):
    before, after = (F.struct(price(value).alias("close")) for value in (old, new))
    assert (
        evaluate_column(spark, any_field_differs(before, after, ["close"])) is changed
    )


@pytest.mark.parametrize(
    "holidays", [(), (date(2024, 1, 15), date(2024, 1, 13), date(2023, 1, 2))]
)
def test_days_between_matches_brute_force_trading_day_count(spark, holidays):
    calendar = TradingCalendar(holidays, date(2024, 1, 4), date(2024, 1, 24))
    days = [date(2023, 12, 28) + timedelta(n) for n in range(35)]
    trading_days = [
        day
        for day in days
        if calendar.start <= day < calendar.end
        and day.weekday() < 5
        and day not in holidays
    ]
    date_ranges = make_df(
        spark, "a date, b date", [(a, b) for a in days for b in days if a <= b]
    )
    start, end = F.col("a"), F.col("b")
    result = date_ranges.select(
        "*", calendar.days_between(start, end), calendar.is_trading_day(start)
    )
    for a, b, count, is_trading_day in result.collect():
        assert (count, is_trading_day) == (
            sum(a < day <= b for day in trading_days),
            a in trading_days,
        )


def test_default_holidays_match_vendor_calendar(spark, sample_dir):
    assert (
        Sources.in_folder(spark, sample_dir).calendar() == Sources(spark, {}).calendar()
    )
