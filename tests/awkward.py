"""Generators for four small raw tables that cover the source's edge cases. All data is synthetic,
and the malformed values are intentional.

One hot permit has a third of the rows, one row has hundreds of duplicates, many restaurants share
coordinates or a street, ties are common, and every column has nulls.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from platewatch.functions.text import MISSING_TOKENS
from platewatch.schema import COMPUTED_COLUMNS, DATA_COLUMNS
from tests.builders import DEFAULT_CITATION, export_table, response, table

HOT_PERMIT = "40000000"
PERMITS = [str(number) for number in range(1, 130)] + [
    "007",
    " 7",
    "é1",
    "\U0001f374",
    "\uff11",
]
TYPES = [
    "Routine / First visit",
    "Routine / Follow-up",
    "New / First visit",
    "New / Follow-up",
    "Desk",
    "first visit",
]
CUISINES = (
    ["Thai"] * 6
    + ["Pizza"] * 6
    + ["Café", "Cafe", "thai", "Tai", "Thaai", "Tahi", "Zebra", "Éclair", "NONE"]
)
NAMES = [
    "Big  Bun",
    "BIG BUN",
    "big\xa0bun",
    "Straße 1",
    "STRASSE 1",
    'Say "Hi", Ltd',
    "Solo",
    "a\\b",
    " NA ",
]
BOROUGHS = [
    "Manhattan",
    "QUEENS",
    "queens",
    "Bronx",
    "Staten Island",
    "Brooklyn",
    "0",
    "Bklyn",
    "a/b=c%20",
    "unknown",
]
COORDINATES = [
    (40.7, -74.0),
    (40.7, -74.0),
    (40.704, -74.0),
    (89.9995, 10.0),
    (-16.5, 179.9995),
    (0.0, 0.0),
]

EDGE_CASE_VALUES = {
    "camis": [" 1", "01"],
    "dba": ["NAN", " nan ", "\u2003Solo\n", "\x1cSolo", " "],
    "boro": ["00", "0.0", " 0 ", "-0e5", "none", " bronx\t"],
    "zipcode": ["0", "0.0", " N/A ", "10001.0", "1234", "10001\n"],
    "phone": ["0000000000", "no phone", "12345678901"],
    "cuisine_description": [" Thai\xa0", "None ", " NA "],
    "violation_code": ["04l", " 04L"],
    "violation_description": ['a "b", c\r\nd\\', '\ufeff#\x00"', "long " * 3000, "?!"],
    "critical_flag": ["not-critical", " CRITICAL ", "  ", "o'CLOCK 2nd"],
    "score": [
        "12.0",
        "+12",
        "012",
        "1e2",
        "-1",
        "12.5",
        "12d",
        "inf",
        " 7 ",
        "1e400",
        "120e-1",
        ".0",
        "1" + "0" * 19,
    ],
    "grade": ["a", "A ", "Z"],
    "latitude": ["91", "abc", "0", "-0", "4.07e1"],
}
EDGE_CASE_DATES = [
    "1900-01-01T08:00:00",
    "1/1/1900",
    "1900-01-01x",
    "2023-02-30",
    "31/12/2023",
    "12/30/2011",
    "2/29/2024",
]


def write_tables(folder: Path) -> None:
    rng = random.Random(7)
    snapshot = [
        row
        for _ in range(1500)
        for row in _generate_visit(rng, date(2022, 1, 1), days=1090)
    ]
    snapshot += (
        [snapshot[5]] * 400
        + [{}, {}]
        + [row | {"dba": f" {row['dba']} "} for row in snapshot[:60]]
    )
    rng.shuffle(snapshot)
    numbered_rows = [
        row
        | {
            "row_seq": 3 * index - 50,
            COMPUTED_COLUMNS[0]: rng.choice(["7", "7", "07", "7.0", "8"]),
        }
        for index, row in enumerate(snapshot)
    ]
    rng.shuffle(numbered_rows)
    tables = {
        "citations": table("citations", numbered_rows),
        "citation_updates": table("citation_updates", _generate_updates(rng, snapshot)),
        "api_responses": table("api_responses", _generate_responses(rng, snapshot)),
        "export_files": export_table(*_generate_exports(rng, snapshot)),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")


def _generate_visit(
    rng: random.Random, start_date: date, days: int, permits: list[str] = PERMITS
) -> list[dict]:
    camis = HOT_PERMIT if rng.random() < 1 / 3 else rng.choice(permits)
    visit_date = start_date + timedelta(rng.randrange(0, days, 5))
    visit_fields = _generate_restaurant(
        random.Random(camis if rng.random() < 0.95 else rng.random())
    ) | {
        "camis": camis,
        "inspection_date": _format_date_randomly(rng, visit_date),
        "inspection_type": rng.choice(TYPES),
        "action": rng.choice(["Cited", "Cited", "Closed", "Reopened"]),
        "score": str(rng.choice([0, 10, 20, 30, 50])),
        "grade": rng.choice(["A", "B", "C", None]),
        "grade_date": _format_date_randomly(
            rng, visit_date + timedelta(rng.choice([-1, 0, 0, 0]))
        ),
        "record_date": _format_date_randomly(
            rng, visit_date + timedelta(rng.choice([-5, 0, 5, 300]))
        ),
    }
    violations = [
        {
            "violation_code": code,
            "violation_description": code and f"Finding {code} seen",
            "critical_flag": "Critical" if code in ("02B", "04L") else "Not Critical",
        }
        for code in rng.choices(
            ["02B", "04L", "06C", "08A", "10F", "10F", None], k=rng.randint(1, 5)
        )
    ]
    return [_corrupt_row(rng, visit_fields | violation) for violation in violations]


def _generate_restaurant(rng: random.Random) -> dict:
    latitude, longitude = rng.choice(COORDINATES)
    jitter = rng.choice([0, 0.001, 0.004])
    return {
        "dba": rng.choice(NAMES),
        "boro": rng.choice(BOROUGHS),
        "building": str(rng.randrange(60)),
        "street": rng.choice(["Main St", " MAIN  st", "Side St"]),
        "zipcode": "01101",
        "phone": f"555{rng.randrange(150):07}",
        "cuisine_description": rng.choice(CUISINES),
        "latitude": f"{latitude + jitter * rng.uniform(-1, 1):.6f}",
        "longitude": f"{(longitude + jitter * rng.uniform(-1, 1) + 180) % 360 - 180:.6f}",
        "nta": rng.choice(["N1", "N2", "n1", "N3"]),
        "council_district": rng.choice(["03", "3"]),
    }


def _format_date_randomly(rng: random.Random, day: date) -> str:
    variants = [
        f"{day}T00:00:00.000",
        f"{day.month}/{day.day}/{day.year}",
        f" {day} ",
        f"{day} 13:30:00.000001",
    ]
    return rng.choices(variants, weights=[6, 1, 1, 2])[0]


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    for name in DATA_COLUMNS:
        if rng.random() < 0.05:
            edge_cases = (
                EDGE_CASE_DATES
                if name.endswith("_date")
                else EDGE_CASE_VALUES.get(name, [])
            )
            row[name] = rng.choice([None, rng.choice(MISSING_TOKENS), *edge_cases])
    return row


def _generate_updates(rng: random.Random, snapshot: list[dict]) -> list[dict]:
    permits = PERMITS[:40] + ["new1", "new2"]
    visits = [_generate_visit(rng, date(2024, 6, 1), 400, permits) for _ in range(250)]
    visits += [[row | {"score": rng.choice(["5", None])}] for row in snapshot[:80]]
    visits += [[row] for row in snapshot[80:140]] + visits[:40] + [visits[3] * 100]
    visits += [
        [snapshot[0] | {"cuisine_description": name}]
        for name in ("Soup", " Bao", "Soup", "Arepa")
    ]
    rows = []
    for visit in visits:
        published_at = datetime(2025, 1, 1) + timedelta(rng.randrange(0, 100, 10))
        for row in visit:
            received_at = published_at + timedelta(hours=rng.choice([1, 23, 24, 900]))
            rows.append(
                row | {"batch_date": published_at.date(), "received_at": received_at}
            )
    rng.shuffle(rows)
    return [row | {"update_seq": 7 * index} for index, row in enumerate(rows)]


def _generate_responses(rng: random.Random, snapshot: list[dict]) -> list[dict]:
    records = [
        {k: v for k, v in _corrupt_row(rng, dict(row)).items() if v is not None}
        for row in snapshot[:1530]
    ]
    multi_page_pull = [
        response(1, offset, records[offset : offset + 50], limit=50)
        for offset in range(0, 1530, 50)
    ]
    citation = DEFAULT_CITATION
    edge_case_json = (
        ' [{"camis":"x","camis":"9","score":1.20E1,"dba":"\\u00e9\\n\\"","boro":"","grade":null,"open":true,'
        '"inspection_date":"N/A","location_point":{"at":[-0.10,"\\u00e9",null]},":@computed_region_f5dn_yrer":1}]\n'
    )
    malformed_bodies = [
        "[1]",
        "[null]",
        "{}",
        "[{}] x",
        "[{'a':1}]",
        '[{"a":NaN}]',
        "[{},]",
        '[{"a"',
        "",
        None,
        "null",
    ]
    return [
        *multi_page_pull,
        *multi_page_pull[:3],
        *[
            response(2, 0, "oops", attempt, status)
            for attempt, status in [(1, 500), (2, None)]
        ],
        response(2, 0, [citation, citation | {"open": False}], attempt=3),
        response(2, 0, "needless retry", attempt=4),
        response(2, 2, edge_case_json),
        response(2, 4, "after the end"),
        response(3, 0, [citation, citation]),
        response(3, 2, [citation], attempt=5),
        response(4, 0, [citation, citation, citation]),
        response(5, 0, []),
        response(6, 0, [{"camis": "1", "DBA": "x", "score": None}]),
        response(7, 0, [], limit=0),
        response(8, 0, [{"camis": "1", "dba": "x", "boro": "y"}, {}]),
        response(8, 9, [{"inspection_date": "?", "score": 7, "grade": ["A"]}]),
        *[response(20 + index, 0, body) for index, body in enumerate(malformed_bodies)],
    ]


def _generate_exports(rng: random.Random, snapshot: list[dict]) -> list[str | None]:
    def to_csv(
        rows: list[dict], columns: list[str], header: list[str], **dialect
    ) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, **dialect).writerows(
            [header, *[[row.get(name) for name in columns] for row in rows]]
        )
        return buffer.getvalue()

    columns = list(DATA_COLUMNS)
    shuffled_columns = rng.sample(columns, len(columns))
    header = "camis,dba,boro,inspection_date,score,grade"
    return [
        to_csv(snapshot[:200], columns, columns, lineterminator="\n"),
        "\ufeff"
        + to_csv(
            snapshot[100:300],
            shuffled_columns,
            [n.upper().replace("_", " \xa0") for n in shuffled_columns],
            quoting=1,
        ),
        f'\n\r\n{header},Zip-Code,Seats (In),:@computed_region_f5dn_yrer\r\n1,"a\n\nb"\n\n2,5" pie,,,,,07,4,1\n""\n ',
        f"{header},Seats (In),position\n1,,,,1e2,,4,N/A\n1,,,,100,,5,9223372036854775808\n1,,,,100,,4",
        f'{header}\n1,"never closed\n2,b',
        f"{header}\n1,2,3,4,5,6,",
        f"{header},#,GRADE\n1",
        "camis,Score*\n1,2\n",
        header,
        ",\n",
        "\ufeff",
        "\n\n",
        "",
        None,
    ]
