"""Schema-valid edge-case rows. All data, including the malformed text, is synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

from tests.builders import (
    HEADER,
    make_bar,
    make_download,
    day_file_name,
    line,
    make_raw_tables,
    score,
    make_random_walk_bars,
    make_zip,
)

DAYS = [date(2024, 12, 1) + timedelta(offset) for offset in range(304)]
LATE = datetime(2025, 10, 2, tzinfo=UTC)
# The fullwidth letter sorts before the emoji by code point, but after it in UTF-16.
SYMBOLS = [
    "",
    " PAD",
    "abc",
    "NA",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{ROCKET}",
    "ſilver",
]


def _build_stock_bars() -> list[dict]:
    rng = random.Random(1)
    rows = [
        row
        for seed, symbol in enumerate(SYMBOLS)
        for row in make_random_walk_bars(symbol, DAYS, seed)
    ]
    for row in rng.sample(rows, 60):
        row[rng.choice(["open_price", "prev_close", "close_price"])] = rng.choice(
            [None, 0.0]
        )
    for row in rng.sample(rows, 12):
        row["volume"] = rng.choice([None, 0, -500])
    rows += (
        make_random_walk_bars("TWIN1", DAYS, 50)
        + make_random_walk_bars("TWIN2", DAYS, 50)
        + make_random_walk_bars("xGoLdx", DAYS[::3], 51)
    )
    rows += [make_bar("STILL", day, volume=0) for day in DAYS]
    rows += [make_bar("STEADY", day, 10.1, volume=2**53 + 1) for day in DAYS]
    rows += [
        make_bar("HOT", day, 10.0 + version % 3, company="NOTE")
        for day in DAYS
        for version in range(9)
    ]
    rows += [
        make_bar("SPLIT", DAYS[0], 100.0),
        make_bar("SPLIT", DAYS[1], 21.0, prev_close=20.0),
        make_bar("SPLIT", DAYS[9], 15.0, prev_close=14.7),
        make_bar(
            "SPLIT",
            DAYS[10],
            150.0,
            prev_close=150.0,
            high_price=1.0,
            traded_value=None,
        ),
        make_bar("YEARLY", date(2024, 1, 1), 50.0),
        make_bar("YEARLY", date(2024, 12, 30), 40.0),
        make_bar("YEARLY", date(2024, 12, 31), 45.0),
        make_bar(None, DAYS[0], traded_value=1e18, open_price=-0.05),
        make_bar("UNDATED", None, company="LINK 0"),
        make_bar(
            "ELSEWHERE",
            DAYS[0],
            table_name="Stock_table_1",
            file_name="é b=c%20[1]:*.csv",
        ),
        make_bar("abc", DAYS[100], 55.0, loaded_at=LATE),
        make_bar("NA", DAYS[100], 55.0, loaded_at=LATE, row_id=-1),
        make_bar(" PAD", DAYS[100], loaded_at=LATE, high_price=None),
        make_bar("HALF", date(2019, 1, 1)),
        make_bar("HALF", date(2019, 1, 2), file_name=day_file_name(date(2019, 1, 1))),
        make_bar("HALF", None, file_name=day_file_name(date(2019, 1, 1))),
    ]
    company_names = ["", None, 'A "B", C', "#1 \\ CO", "TWO\nLINES", "NAMES"]
    company_names += ["é", "e\N{COMBINING ACUTE ACCENT}", "é"]
    rows += [
        make_bar("NAMES", day, company=name) for day, name in zip(DAYS, company_names)
    ]
    rows += [
        make_bar(
            f"CHAIN{index * 7 % 12}", DAYS[offset], company=f"LINK {index + offset}"
        )
        for index in range(12)
        for offset in (0, 1)
    ]
    return rows


def _build_processed_rows() -> list[dict]:
    return [
        make_bar("HALF", date(2019, 1, 1), 11.0, company=None),
        make_bar("HALF", date(2019, 1, 1), 12.0, trades=None),
        make_bar(None, date(2019, 1, 1), company=" x" * 20_000),
        make_bar("WRONG", date(2019, 2, 2), file_name=day_file_name(date(2019, 2, 1))),
        make_bar("NEVER", None, file_name="nse_2019-02-30.csv"),
        make_bar("\N{ROCKET} ", date(2019, 3, 1), company="", volume=2**63 - 1),
    ]


def _build_raw_tables() -> dict[str, list[dict]]:
    trade_date = date(2020, 7, 8)
    dates = [
        "8/7/2020",
        "08-07-2020 0:00",
        " 8-jUL-2020\t",
        "2020-7-8 10:30:00",
        "31-02-2020",
        "",
    ]
    dates += ["8/7/2020 0:00", "8-July-2020", "20-07-08", "2020/07/08", "8-Foo-2020"]
    volumes = [
        "1200.0",
        "1.2E3",
        "+7",
        " 8 ",
        "1.5",
        "120e-1",
        "-",
        "NaN",
        '"1,204"',
        '"9"',
        "",
    ]
    volumes += [
        "9223372036854775807",
        "9223372036854775808",
        "1e999",
        ".5",
        "5.",
        "0x10",
        "1d",
    ]
    tables = make_raw_tables(
        {
            day_file_name(trade_date): [
                HEADER,
                *[line(f"D{index}", text) for index, text in enumerate(dates)],
                *[
                    line(f"V{index}", trade_date, text)
                    for index, text in enumerate(volumes)
                ],
                f'{trade_date},"Q,1","say ""hi""",1.015,0.125,0.545,-0.001,1e2,1,1,1',
                f'{trade_date},B"C"D,"",0,11,9,10,0,1,Infinity,1',
                f"{trade_date},,SHORT",
                f'{trade_date},OPEN,"quote',
                line("LONG", trade_date) + ",",
                HEADER,
                ",",
                " \t",
                None,
            ],
            "9_7_2020.csv": [
                f'\N{BYTE ORDER MARK}"SERIES", Close ,{HEADER},SYMBOL',
                *[
                    f"{series},1,{line('X', trade_date)},S{series}"
                    for series in ("EQ", "eq", "", " EQ\t")
                ],
            ],
            "09_07_2020.csv": [HEADER],
            "_उद्योग {a}/b.csv": [HEADER, line("X", trade_date)],
            "123__x.csv": [""],
        }
    )
    tables["raw_lines"] += make_raw_tables(
        {"unlisted.csv": [HEADER, line("X", trade_date), ""]}
    )["raw_lines"]
    return tables


def _build_downloads() -> list[dict]:
    friday = date(2026, 1, 2)
    saturday = date(2026, 1, 3)
    volumes = ["-", -5, 0, 7, 7, "7.0", 2**63 - 1]
    lines = [line(symbol, friday, volume) for symbol in SYMBOLS for volume in volumes]
    lines += [
        "",
        f'{friday},"A,""B"""',
        '"open',
        line("LONG", friday) + ",",
        line("xEtF", friday),
    ]
    downloads = [
        make_download(friday, make_zip(f"{HEADER}\n{line('REPLACED', friday)}")),
        make_download(
            friday,
            make_zip("\r\n".join([HEADER, *lines, line("MISDATED", saturday)]), HEADER),
        ),
        make_download(friday, b"<html>Busy</html>"),
        make_download(
            friday,
            make_zip("SYMBOL, SERIES, CLOSE, Volume\nA, EQ\t, 1.005, 7\nB,, 1, 1"),
            2,
        ),
        make_download(saturday, make_zip(f"{HEADER}\n{line('WEEKEND', saturday)}")),
    ]
    return [row | {"fetched_at": datetime(2026, 1, 4, tzinfo=UTC)} for row in downloads]


def _scores() -> list[dict]:
    rng = random.Random(2)
    stocks = [*SYMBOLS, "TWIN1", "TWIN2", "STILL", "HOT", "UNKNOWN", None]
    values = [-5.0, 0.0, 9.99, 10.0, 99.9, 100.0, 100.0, 1e300, None]
    rows = [
        score(
            stock,
            day,
            rng.choice(values),
            expected_return=rng.choice([-1.5, 0.0, 2.0, None]),
        )
        for day in [date(2000, 1, 1), *DAYS[::9], *DAYS[::27], date(2030, 1, 1), None]
        for stock in stocks
    ]
    return rows + rows[::5] + [score("STILL", date(2024, 12, 2), 1.0)]


def build_edge_case_tables() -> dict[str, list[dict]]:
    edge_case_stocks = [*SYMBOLS[:4], "TWIN1", "TWIN2", "STILL", "STEADY", None]
    stock_master = [
        {"stock": stock, "sector": "Odd", "market_cap": None}
        for stock in edge_case_stocks
    ]
    stock_master += [
        {"stock": "abc", "sector": "odd", "market_cap": "Small"},
        {"stock": "HOT", "sector": "", "market_cap": "Two\nlines"},
        {"stock": "ſilver", "sector": None, "market_cap": "Large"},
    ]
    return {
        "day_archives": _build_downloads(),
        "stock_bars": _build_stock_bars(),
        "processed_rows": _build_processed_rows(),
        "stock_scores": _scores(),
        "stock_master": stock_master,
        **_build_raw_tables(),
    }
