"""Small synthetic test tables covering edge cases: nulls, duplicates, ties, hot keys and malformed text."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from rosterflow.schemas import CUSTOMER_FIELDS, STAGED_FIELDS

TEXTS = [
    *(
        "",
        " ",
        "A",
        "a",
        " a ",
        "00501",
        "12343",
        "NULL",
        "None",
        "\\N",
        "\\",
        '"',
        '""',
        "'",
        'q"r,s',
        "firstname",
    ),
    *(
        "line\nbreak",
        "cr\rlf\r\n",
        "tab\t",
        "\x1f",
        "#",
        "é",
        "é",
        "\xa0",
        "\u200b",
        "＊",
        "🌿",
        "é" * 129,
    ),
]
WORDS = {
    "firstname": "Zoë",
    "lastname": "Δ",
    "city": 'St. "A", B',
    "state": " S",
    "country": "Å",
    "domain": "b.test",
}
EMAILS = [
    "@",
    "a@",
    "@b",
    "@@@",
    "a@b",
    " A@B ",
    "a@b.test",
    "A@B.TEST",
    "a@b.test\n",
    "a@b..test",
    "é@b.test",
]
PHONES = [
    "123456",
    "1234567",
    "123-4567x89",
    "(123) 4567X1",
    "1234567x",
    "x1234567",
    "1" * 15,
    "1" * 16,
    "١٢٣٤٥٦٧",
]
ZIPCODES = ["12345", " 12345 ", "12345-6789", "12345-678", "1234", "12345\n"]
COUNTRY_IDS = [
    "7",
    " 007 ",
    "+7",
    "-7",
    "7.0",
    "7e1",
    "",
    "\t7",
    "2147483647",
    "2147483648",
    "-2147483648",
    "+",
    None,
]
BODIES = [
    *(
        None,
        "",
        " \t\r\n",
        "\xa0",
        "{}",
        " { } ",
        "null",
        "true",
        "12",
        '"text"',
        "[]",
        '[{"city":"A"}]',
        "{bad",
    ),
    *(
        "{'city':'A'}",
        '{city:"A"}',
        '{"city":NaN}',
        '{"city":"A",}',
        '{"city":"A"} ok',
        "{}{}",
        "{},{}",
        "{}]}",
        "1,2",
    ),
    *(
        '{"city":"a\nb"}',
        '{"city":"a\n}',
        '{"city":01}',
        '{"city":"A"',
        '{"city":"\\x41"}',
        '{"city":[1,]}',
    ),
    '{"city":"A","city":"B","state":1,"state":null,"City":"C"}',
    '{"zipcode":501,"phone":-2.5,"city":{"z": [1, "é"], "a": null},"state":[ ],"country":false,"email":"501"}',
    '{"c\\u0069ty":"escaped","":"no name","a.b":1,"a b":"2","q\\"":true,"q\\u0022 ":{},"id":"x","ID":"y","only":null}',
]
PAYLOADS = [
    *(
        None,
        "",
        "{}",
        "[]",
        "{'city': 'A'",
        '{"city":1}',
        "{'city': 1}",
        '{"city":"A"} ok',
        "{'city': null}",
    ),
    *(
        '{"city": None}',
        '{"city":"A",}',
        "{'city': 'None', 'state': None, 'city': \"it's\"}",
        "{'city': '\\d\\x41'}",
    ),
]
RESPONSES = [
    (200, None),
    (302, None),
    (600, None),
    (None, None),
    (200, ""),
    *[(500, None), (None, "reset")] * 4,
]
HEADER = ",".join(STAGED_FIELDS)
HEADERS = [
    HEADER,
    ",".join(f'"{name}"' for name in STAGED_FIELDS),
    "city,city,City, state",
    'a"b,city',
    HEADER + ",",
]
CSV_FIELDS = [
    "",
    " ",
    "a",
    " 007 ",
    '""',
    '"a,b"',
    '"a\\"b"',
    '"a\\\\"',
    '"a\\nb"',
    "a\\",
    "é",
    "\t",
] * 4
BROKEN_CSV_FIELDS = ['"open', 'a"b', '"a"b', ' "a"', '"a\\"', '"a""b"']

# The log timestamps span the hour skipped by New York's daylight saving transition.
START = datetime(2025, 3, 9, 1, 50)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table. As the jobs expect, keys are non-null and equal keys mean duplicate rows."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_customer(nullable: bool = True) -> tuple:
        edge_cases = {
            "email": EMAILS * 3,
            "phone": PHONES * 3,
            "zipcode": ZIPCODES * 4,
            "country": ["Hot"] * 15,
        }
        return tuple(
            choice(TEXTS + edge_cases.get(field, []) + [None] * 4 * nullable)
            for field in CUSTOMER_FIELDS
        )

    def make_timestamp() -> datetime:
        return START + timedelta(
            seconds=choice(range(0, 6000, 150)), microseconds=choice([0, 0, 1, 999_999])
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows + rows[::5], len(rows) + len(rows[::5]))

    customers = [make_customer() for _ in range(25)] + [("",) * 8, (None,) * 8]
    ids = [f"id{n}" for n in range(70)] + ["", "ID0", "é", "🌿", "＊", "x" * 257]
    match_chain = [
        (
            f"link{n * 37 % 61}",
            "C",
            "L",
            f"c{n // 2}@b",
            f"555000{(n + 1) // 2}",
            *[None] * 4,
        )
        for n in range(60)
    ]

    def to_dict(customer: tuple) -> dict:
        return {
            name: value
            for name, value in zip(CUSTOMER_FIELDS, customer)
            if value != "" or rng.random() < 0.5
        }

    def make_csv_line() -> str:
        return ",".join(
            choice(CSV_FIELDS * 4 + BROKEN_CSV_FIELDS)
            for _ in range(choice([1, 8, 9, 9, 9, 10]))
        )

    def make_attempt(attempt_id: int) -> tuple:
        response = choice(RESPONSES)
        return (
            attempt_id,
            choice([1, 1, 2, 3]),
            choice(range(-5, 200)),
            make_timestamp(),
            choice([None, 5, 80, 10_000]),
            *response,
        )

    def make_write(write_id: int) -> tuple:
        kind = choice(["put", "update", "update", "delete", "PUT"])
        values = [
            value if kind != "update" or rng.random() < 0.3 else None
            for value in choice(customers[-4:])
        ]
        return (
            write_id,
            choice([*ids[:15], "new1", "new2", "new3", *["id0"] * 9]),
            make_timestamp(),
            kind,
            *values,
        )

    files = [
        [
            "",
            header,
            *[
                choice([make_csv_line(), make_csv_line(), header, "", "  "])
                for _ in range(30)
            ],
        ]
        for header in HEADERS
    ]
    files += [[HEADER], ["", " "], [HEADER, ",,,,,,,,"]]
    bodies = (
        BODIES
        + [
            json.dumps(to_dict(choice(customers)), indent=choice([None, 1]))
            for _ in range(60)
        ]
        + ["{}"] * 45
    )
    payloads = PAYLOADS + [
        choice([repr, json.dumps])(to_dict(choice(customers))) for _ in range(70)
    ]
    codes = [
        None,
        "",
        "200",
        "500 fault",
        "5000",
        "500\n",
        "504 timed out",
        "Timed Out",
        "port 443",
        " 200",
    ]
    statuses = ["success", "failed", "failed", "failure", "Failed", None]

    return {
        "word_lists": [
            (2 * n + k, f, w + "x" * k)
            for n, (f, w) in enumerate(WORDS.items())
            for k in range(2)
        ],
        "new_customers": [
            (row_id, *make_customer(nullable=False)) for row_id in range(-20, 100)
        ],
        "staged_customers": [
            (n, choice([1, 1, 2, 3]), *make_customer(), choice(COUNTRY_IDS))
            for n in range(-60, 120)
        ],
        "staged_lines": [
            (n, i * 2 + 1, text)
            for n, file in enumerate(files)
            for i, text in enumerate(file)
        ][::-1],
        "send_attempts": add_duplicates(
            [make_attempt(n) for n in range(200)]
            + [(200, 9, 1, START, None, None, None)]
        ),
        "delivery_outcomes": [
            (n, choice([1, 2]), choice(statuses), text, choice(codes))
            for n, text in enumerate(payloads)
        ],
        "api_requests": add_duplicates(
            [
                (
                    n,
                    choice([None, 1, 1, 1, 2]),
                    make_timestamp(),
                    choice([None, True, False]),
                    choice([None, [], ["é", None]]),
                    body,
                )
                for n, body in enumerate(bodies)
            ]
        ),
        "stored_customers": [
            (record_id, *choice(customers + customers[:1] * 12)) for record_id in ids
        ]
        + match_chain,
        "store_writes": add_duplicates([make_write(n) for n in range(160)]),
        "store_export": [(f"id{n}", body) for n, body in enumerate(bodies)],
        "warehouse_customers": add_duplicates(
            [
                (
                    record_id,
                    *choice(customers[:2] + customers[-2:]),
                    START + timedelta(days=7 * week),
                )
                for record_id in [*ids[10:], "gone1", "gone2"]
                for week in range(4)
                if rng.random() < 0.6
            ]
        ),
        "match_labels": [
            (n, choice([*ids, "gone1"]), choice(ids), choice([True, False, None]))
            for n in range(80)
        ],
    }


def write_tables(tables: dict[str, list[tuple]], output_dir, like: str) -> str:
    """Write one Parquet file per table, using the schema of the matching file in the ``like`` directory."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet").remove_metadata()
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
