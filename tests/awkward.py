"""Small source tables covering edge cases. All rows, including malformed ones, are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barmart.schemas import COMPANY_PROFILE_SCHEMA, SOURCE_SCHEMAS

# The last two symbols sort differently by UTF-8 bytes than by UTF-16 code units.
SYMBOLS = [
    "AAA",
    "aaa",
    "AAA ",
    "",
    "BBB",
    "C-1",
    "FLAT",
    "THIN",
    "TINY",
    "HUGE",
    "Ａ",
    "😀",
]

FIRST_DAY = date(2024, 10, 1)
LAST_LOADED_DAY = date(2026, 1, 15)

# One extract falls in a daylight-saving gap, and two fall on the same day.
EXTRACT_TIMES = [
    datetime(2025, 3, 9, 2, 30, 0, 120_000),
    datetime(2025, 6, 2),
    datetime(2025, 6, 2, 0, 0, 0, 999_999),
    datetime(2025, 11, 2, 1, 30),
    datetime(2026, 4, 11),
]

RAW_CSV_LINES = [
    None,
    "",
    " \r ",
    "\t",
    ",,,,,,,",
    ",,,,,,",
    ",,,,,,,,",
    "Symbol, DATE ,open,high,low,close,volume,AdjClose\r",
    "ſymbol,date,open,high,low,close,volume,adjclose",
    "😀" * 16 + ",2024-02-29,1,1,1,1,1,1",
    "A" * 17 + ",x,x,1,1,1,1,1",
    *(
        f"A,{day},1,1,1,1,1,1"
        for day in (
            "2025-02-29",
            "2026-2-03",
            "0000-01-01",
            "1582-10-10",
            "2026-02-03\n",
            "٢٠٢٦-02-03",
        )
    ),
    *(
        f" a ,2026-02-03,{number},,,,,"
        for number in (
            *("1.", ".5", "+1", "1e3", "NaN", "١", "1\n", "-0", "0" * 50 + "1"),
            *("0.000000005", "-0.000000005", "0.00000000" + "4" + "9" * 60),
            "9999999999.999999994",
            "9999999999.999999995",
            "-10000000000",
        )
    ),
    "A,2026-02-03,,,,," + "9" * 30 + ".5,",
    "A,2026-02-03,,,,,,1" + "0" * 30,
]


def write_tables(output_dir, **table_rows):
    """Write all source tables to Parquet from row tuples. Omitted tables are written empty."""
    for name, schema in SOURCE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in table_rows.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(output_dir, seed=7):
    """Write source tables with ties, nulls, duplicates, conflicting rows and extreme values.

    The history has a high-water mark in January, and the feed is out of order.
    """
    rng = random.Random(seed)
    days = [
        FIRST_DAY + timedelta(n) for n in range((LAST_LOADED_DAY - FIRST_DAY).days + 1)
    ]
    history = [
        _random_bar(rng, symbol, day)
        for symbol in [*SYMBOLS, None]
        for day in [*days, date(1924, 2, 29), None]
        for _ in range(
            rng.choice([0] * 9 + [1] if symbol == "THIN" else [0, 1, 1, 1, 1, 2])
        )
    ]
    feed_days = [
        *days,
        *(LAST_LOADED_DAY + timedelta(n) for n in range(-20, 30) for _ in range(9)),
    ]
    feed = [
        (
            feed_id,
            datetime(2026, 3, 7, 22) + timedelta(minutes=30 * rng.randrange(60)),
            *_random_bar(
                rng,
                rng.choice([*SYMBOLS, "NEW", None]),
                rng.choice([*feed_days, *[None] * 9]),
            ),
        )
        for feed_id in rng.sample(range(-50, 5000), 900)
    ]
    return write_tables(
        output_dir,
        stock_history=rng.sample(
            history + history[::25], len(history) + len(history[::25])
        ),
        bar_feed=feed,
        symbols=_generate_rows_with_duplicates(rng, _random_listing),
        company_profile=_generate_rows_with_duplicates(rng, _random_profile),
        symbol_extracts=[
            (t, *row)
            for t in EXTRACT_TIMES
            for row in _generate_rows_with_duplicates(rng, _random_listing)
        ],
        profile_extracts=[
            (t, *row)
            for t in EXTRACT_TIMES
            for row in _generate_rows_with_duplicates(rng, _random_profile)
        ],
        bar_lines=[
            (number, "made/up.csv", line)
            for number, line in enumerate(RAW_CSV_LINES * 2)
        ],
        market_holidays=[(date(2025, 1, 1),), (date(2025, 7, 5),), (date(1900, 1, 1),)],
    )


def _random_bar(rng, symbol, day):
    def maybe_corrupt(value):
        return rng.choice([None, Decimal(0), -value]) if rng.random() < 0.06 else value

    def random_price():
        if symbol == "FLAT":
            return Decimal("2.5")
        if symbol == "TINY":
            return Decimal(rng.randrange(1, 9)).scaleb(-8)
        if symbol == "HUGE":
            return Decimal(4 * 10**17 + rng.randrange(10**16)).scaleb(-8)
        return Decimal(
            rng.choice([5120, 5120, 5125, 5130, 5135] * 20 + [25600, 51200])
        ).scaleb(-3)

    volume = Decimal(
        rng.choice(["0.07"] * 12 + ["0.35", "0.35000001", "12345678901234.56789012"])
    )
    if symbol == "BBB" and day and day.month == 5:
        return symbol, day, *[None] * 6
    return (
        symbol,
        day,
        *(maybe_corrupt(random_price()) for _ in range(4)),
        maybe_corrupt(volume),
        maybe_corrupt(random_price()),
    )


def _random_listing(rng, symbol):
    name = rng.choice([f"{symbol} plc"] * 5 + ["", None])
    return symbol, name, rng.choice([*"XXXXXXY", "", None])


def _random_profile(rng, symbol):
    values = {
        "symbol": symbol,
        "companyname": rng.choice(
            [f"{symbol}'s"] * 30 + [" Émile", "éMILE ", "émile", " ", None]
        ),
        "industry": rng.choice(["Nails"] * 12 + ["", None]),
        "website": rng.choice([None] * 20 + ["émile", "w" * 64, "w" * 64 + " "]),
        "description": rng.choice(
            ['Makes "nails".\nAnd pins.'] * 12 + ["😀" * 2048, "", None]
        ),
        "sector": rng.choice(["Metal"] * 12 + ["metal", "", None]),
        "beta": rng.choice([Decimal("1.5"), None]),
        "mktcap": rng.choice([*map(Decimal, (10**30, 7, 7, 9, -1)), None]),
        "lastdiv": rng.choice([Decimal("0.25"), None]),
        "dcf": rng.choice(
            [Decimal(0), Decimal(0), Decimal("5.13"), Decimal(-9_000_000_000), None]
        ),
    }
    return tuple(values.get(name) for name in COMPANY_PROFILE_SCHEMA.names)


def _generate_rows_with_duplicates(rng, make_row):
    rows = [
        make_row(rng, symbol)
        for symbol in [*SYMBOLS, "UNTRADED", " new", None]
        for _ in range(rng.choice([0, 2] + [1] * 9))
    ]
    return rows + rng.sample(rows, 2)
