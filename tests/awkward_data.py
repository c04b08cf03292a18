"""Small edge-case input tables with many ties, gaps, duplicates and malformed values.

All data is synthetic, including the corrupted strings. Values are sampled from short lists
so that rows collide and exercise every tie-breaking rule.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tests.support import (
    COUNTRY_ROWS,
    GDP,
    INFLATION,
    UNEMPLOYMENT,
    make_indicator_response,
    make_observation,
    make_rate_response,
    make_raw_rate,
    make_staged_file,
)

COUNTRIES = [
    *COUNTRY_ROWS,
    ("CIV", "Côte d'Azur, North", "CIF", "Far"),
    ("TWN", "Côte d'Azur, North", "TWF", "Far"),
    ("LON", "Lonely", "LOF", None),
    ("NEW", "Newcomer", "NWF", "Far"),
]
INDICATORS = [
    (code, "label") for code in (GDP, UNEMPLOYMENT, INFLATION, "FLAT", "NEVER")
]

NAMES = [
    None,
    "",
    "egypt ",
    "Egypt, Rep.",
    " Egypt",
    "CÔTE D'AZUR, NORTH",
    'a "b"\\\r\nc',
]
RATES = [
    None,
    "",
    "N/A",
    "NaN",
    "Infinity",
    "0",
    "0.0004",
    "-1.0005",
    "3,75",
    " 3.6725 ",
    "1e-05",
    "2.5E1",
]
RATES += [
    "+.5",
    "7.",
    "99999.9994",
    "99999.9995",
    "1e999",
    "0x10",
    "5d",
    "\t2",
    "2\n",
    "٣",
]
DATES = [
    None,
    "",
    "2021",
    "2021-02-30",
    "2021-2-1",
    "2021/02/01",
    "2021-02-01\n",
    "2021-02-01 00:00:00",
    "2021-13-01",
]
DATES += ["1899-12-01", "2101-01-01", "2020-02-29", "2021-03-15", "2021-03-31"]
YEARS = [
    None,
    "",
    "2020Q1",
    "2020.0",
    " 2020 ",
    "+2020",
    "02020",
    "1899",
    "2101",
    "1234567890",
    "2020\n",
]
LOAD_TIMESTAMPS = [
    None,
    "unknown",
    "2021-02-30T00:00:00",
    "2021-03-01T00:00:00",
    "2021-03-01 00:00:00.0",
    "2021-03-14T02:30:00",
]
LOAD_TIMESTAMPS += [
    "2021-03-01T00:00:00.000001",
    "2019-12-31 23:59:59.999999",
    "2024-06-01T12:00:00",
    "2024-06-01T12:00:00Z",
]

RATE_BODIES = [
    *(
        None,
        "",
        "<html>",
        "null",
        "[]",
        "{'rates':{}}",
        '{"rates":{}}',
        '{"timestamp":1}',
        '{"rates":{"EGP":1}}',
    ),
    '{"timestamp":1,"rates":[1]}',
    '{"timestamp":null,"rates":{"EGP":1}}',
    '{"timestamp":1,"rates":{"EGP":1',
    '{"timestamp":1,"rates":{"EGP":1}} x',
    '[{"timestamp":1,"rates":{"EGP":1}}]',
    '{"timestamp":"soon","rates":{"EGP":1,"SAR":2,"EGP":3}}',
]
INDICATOR_BODIES = [
    *(
        None,
        "",
        "<html>",
        "{}",
        "[]",
        '[{"message":"no"}]',
        "[{},null]",
        "[{},[]]",
        "[{},[ ]]",
        "[{},[{}]",
    ),
    *(
        '[{"pages":2},[{}]] x',
        '[{"pages":2},[null]]',
        '[{"pages":"2"},[{}]]',
        '[{"pages":2},{"a":1}]',
    ),
    json.dumps([{"pages": 1}, json.dumps([make_observation(2020, 1)])]),
]


def _generate_raw_rates(rng: random.Random) -> list[tuple]:
    months = [
        f"{year}-{month:02d}-01" for year in range(2014, 2026) for month in range(1, 13)
    ]
    shocks = [rng.gauss(0.01, 0.04) for _ in months]
    rows = []
    for _, name, currency, _ in COUNTRIES[:-1]:
        follows_shocks = currency not in ("SAR", "AED", "KWD")
        noise_stddev = {"AED": 0.004, "QAR": 0.01, "KWD": 0.05}.get(currency, 0)
        rate = 4.0
        for month, shock in zip(months, shocks):
            rate *= math.exp(follows_shocks * shock + rng.gauss(0, noise_stddev))
            outlier_factor = 10 if noise_stddev and rng.random() < 0.01 else 1
            if currency in ("CIF", "TWF") or rng.random() > 0.04:
                rows.append(
                    make_raw_rate(
                        currency, month, round(rate * outlier_factor, 4), name
                    )
                )
    currencies = ["EGP", "KWD", "egp", "EGP ", "XXX", "YYY", "", None]
    for _ in range(150):
        rate_date = rng.choice(rng.choice([DATES, months[-4:]]))
        rows.append(
            make_raw_rate(
                rng.choice(currencies), rate_date, rng.choice(RATES), rng.choice(NAMES)
            )
        )
    return [*rows, *rng.sample(rows, 60), (None,) * 6, (None,) * 6]


def _generate_raw_indicators(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(2500):
        country = rng.choice(
            ["EGY", "EGY", "SAU", "ARE", "QAT", "KWT", "CIV", "LON", "WLD", "egy", None]
        )
        code = rng.choice(
            [GDP, GDP, UNEMPLOYMENT, INFLATION, INFLATION, "FLAT", "unlisted", None]
        )
        year = (
            rng.choice(YEARS) if rng.random() < 0.1 else str(rng.randrange(2012, 2026))
        )
        value = rng.choice([1.5, 2.5, 2.5, 7.0, 7.0, 40.0, rng.uniform(1, 9)])
        if rng.random() < 0.12:
            value = rng.choice([None, math.nan, math.inf, 0.0, -3.0, -100.0])
        names = rng.choice(NAMES), rng.choice(["Old name", "New name", None])
        rows.append(
            (
                country,
                names[0],
                code,
                names[1],
                year,
                0.1 if code == "FLAT" else value,
                rng.choice(LOAD_TIMESTAMPS),
            )
        )
    return [*rows, *rng.sample(rows, 100), (None,) * 7]


def _random_timestamp(rng: random.Random) -> str:
    """Return a timestamp near a year boundary or the North American daylight saving time gap."""
    start = rng.choice([datetime(2025, 12, 31, 23, 20), datetime(2021, 3, 14, 1, 50)])
    return (
        start
        + timedelta(minutes=10 * rng.randrange(8), microseconds=rng.choice([0, 0, 1]))
    ).isoformat()


def _random_http_status(rng: random.Random) -> int | None:
    return rng.choice([200, 200, 200, 200, 399, 400, 503, None])


def _generate_rate_responses(rng: random.Random) -> list[tuple]:
    rows = []
    for response_id in rng.sample(range(1, 10_000), 160):
        currencies = rng.sample(["EGP", "SAR", "KWD", "NWF", "XXX", "egp", ""], 2)
        rates = {
            currency: rng.choice([10, 10.999, 11, 11.0005, 9, "9.9", "N/A", 0, None])
            for currency in currencies
        }
        content = RATE_BODIES[len(rows)] if len(rows) < len(RATE_BODIES) else rates
        status = _random_http_status(rng) if content is rates else 200
        run_date = rng.choice(
            [
                "2021-03-15",
                "2025-11-30",
                "2025-12-01",
                "2026-01-01",
                "2026-02-28",
                "1899-12-31",
            ]
        )
        request_id = rng.randrange(1, 40)
        attempt = rng.randrange(1, 4)
        rows.append(
            make_rate_response(
                response_id,
                run_date,
                content,
                _random_timestamp(rng),
                status,
                request_id,
                attempt,
            )
        )
    return [*rows, *rng.sample(rows, 20)]


def _generate_indicator_responses(rng: random.Random) -> list[tuple]:
    rows = []
    for response_id in rng.sample(range(1, 10_000), 140):
        series = rng.choice(["EGY", "SAU", "NEW", ""]), rng.choice([GDP, "FLAT"])
        years = rng.choices([2024, 2025, 2026, "2020Q1", " 2024 ", ""], k=3)
        observations = [
            make_observation(year, rng.choice([2.5, 7, "7.0", 0, -1e-7, None]), *series)
            for year in years
        ]
        if rng.random() < 0.25:
            invalid_fields = [
                {"value": "n.a."},
                {"value": True},
                {"country": None},
                {"country": "Egypt"},
                {"date": None},
            ]
            observations.append(
                rng.choice(
                    [
                        None,
                        5,
                        "text",
                        {},
                        *(
                            {**observations[0], **override}
                            for override in invalid_fields
                        ),
                    ]
                )
            )
        content = (
            INDICATOR_BODIES[len(rows)]
            if len(rows) < len(INDICATOR_BODIES)
            else observations
        )
        status = _random_http_status(rng) if content is observations else 200
        pagination = rng.choice([0, 1, 1, 2, 3, 9]), rng.choice(
            [0, 1, 3, 12, 10_001, 2.5, None]
        )
        rows.append(
            make_indicator_response(
                response_id,
                content,
                _random_timestamp(rng),
                status,
                rng.randrange(1, 6),
                *pagination,
                series,
            )
        )
    return [*rows, *rng.sample(rows, 20)]


def _generate_staged_files(rng: random.Random) -> list[tuple]:
    texts = [
        "Egypt",
        "",
        '""',
        " padded ",
        '"a, ""b"""',
        '"two\r\nlines"',
        'mid"quote',
        "bare\rreturn",
        "back\\slash",
    ]
    currencies = ["EGP", "SAR", "ZZZ", ""]
    dates = ["2025-12-01", "2030-01-01", "x", ""]
    values = ["1.5", '"-2e3"', " 4 ", "", "", "7", "NaN"]
    field_choices = {
        "exchange_rate_raw": [texts, currencies, values, ["7"], dates, texts],
        "indicator_raw": [["EGY", ""], texts, [GDP], texts, ["2025"], values, texts],
    }
    rows = []
    for file_id in rng.sample(range(1, 1000), 120):
        target, newline = rng.choice(list(field_choices)), rng.choice(
            ["\n", "\r\n", "\n\n"]
        )
        records = newline.join(
            ",".join(map(rng.choice, field_choices[target]))
            for _ in range(rng.randrange(4))
        )
        records += rng.choice(
            [
                "",
                newline,
                newline,
                newline,
                newline,
                newline,
                ",",
                '\n"open',
                '\n"a"b,1,1,1,1,1',
                "\n ",
            ]
        )
        target = target if rng.random() < 0.95 else "other"
        rows.append(
            make_staged_file(
                file_id, target, records, _random_timestamp(rng), rng.choice("ab")
            )
        )
    return [
        *rows,
        *((1000 + row[0], *row[1:]) for row in rows[:25]),
        (*make_staged_file(0, "indicator_raw", "")[:4], ""),
    ]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "countries": COUNTRIES,
        "indicators": INDICATORS,
        "exchange_rate_raw": _generate_raw_rates(rng),
        "indicator_raw": _generate_raw_indicators(rng),
        "fx_responses": _generate_rate_responses(rng),
        "indicator_responses": _generate_indicator_responses(rng),
        "staged_files": _generate_staged_files(rng),
    }
