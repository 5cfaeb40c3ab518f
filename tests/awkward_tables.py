"""Small, randomly generated insurer tables in which nearly every row is an edge case.

All names, addresses and texts are synthetic, and the malformed lines are intentional.
Values are drawn from small pools so that ties, overlaps and hash collisions are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dimkeeper import OPEN_END

KEYS = [None, "", "null", "7", "07", "7 ", "7_A", "é", "😀", "￮", *map(str, range(20))]
NAMES = [
    None,
    "",
    " ",
    "null",
    "a_",
    "a",
    "Mika",
    " Mika ",
    "Mika Quill",
    "Mika Mika",
    "😀",
    "￮",
]
EMAILS = [None, "", "_b", "b", "null", " A@x", "a@X ", "É@x", "é@x"]
GENDERS = [None, "", "Female", "female", "n/a", "null"]
COUNTIES = [
    None,
    "",
    "01",
    "1",
    "a/b=c:5%",
    "D'x",
    " x ",
    "${x}",
    "é",
    "a\\b",
    "[x]",
    "null",
]
LIMITS = [None, "", "1", "1.0", " -2.50 ", "1.234", "tbd", "1\n", "1234567890123", "٣"]
ENTITY_TYPES = [
    None,
    "",
    "PERSON",
    "PERSON",
    "ORG",
    "NORP",
    "GPE",
    "LANGUAGE",
    "DATE",
    "person",
]
TEXT_FRAGMENTS = [
    "Mika",
    "Mika ",
    "Quill ",
    "Quill",
    "New ",
    "a",
    "a ",
    "a_",
    " ",
    "  ",
    "-",
    ". ",
    "\n",
]
TEXT_FRAGMENTS += [
    "😀",
    "é",
    "\xa0",
    "Averyveryverylongword ",
    "Averyveryverylongworm ",
]
FIELDS = [
    "",
    "1",
    "2",
    "3",
    "4",
    " 1",
    '"1"',
    '""',
    "null",
    "a_",
    "_",
    'a"b',
    '"a,|\tb"',
    r'"\"\\\n"',
]
MALFORMED_FIELDS = ['"open', '"a"b', '"a" ', '"', '"a\\"', '"a""b"']
LOAD_DATES = [
    date(2024, 1, 1),
    date(2024, 1, 2),
    date(2024, 1, 8),
    date(2024, 2, 1),
    date(2024, 3, 9),
]
DAYS = [
    anchor + timedelta(days=offset)
    for anchor in (
        date(2021, 1, 1),
        date(2022, 12, 31),
        date(2023, 6, 30),
        date(2024, 1, 1),
    )
    for offset in range(-5, 6)
]

CONFIG = [
    (9, 1, "people.csv", 1, "crm", "shadowed", "id", None),
    (2, 1, "people.csv", 2, "crm", "person", "id", " activeflag ,, gender"),
    (3, 1, "policies.csv", 1, "Sales Dept", "policy", "policy_id", "county,statecode"),
    (4, 1, "_limits [1].dat", 1, "Sales Dept", "Policy", "statecode, policy_id", ""),
    (5, 1, "ids.txt", 2, "crm", "known_id", "id", None),
    (6, 1, "other.csv", 2, "crm", "person", "id", "gender"),
    (7, None, "untyped.csv", None, "crm", "untyped", "id", None),
    (8, 1, "flagged.csv", 1, "crm", "flagged", "id", "activeflag"),
    (10, 1, "nowhere.csv", 1, "", "nowhere", "id", None),
    (11, 1, None, 1, "crm", "nameless", " , ", None),
]
PERSON_HEADER = ["id", "first_name", "email", "gender"]
POLICY_HEADER = ["policy_id", "statecode", "county", "eq_site_limit"]
FILES = [
    ("people.csv", ",", ["first_name", "email", "gender"]),
    ("in/people.csv", "|", ["gender", "id", "email", "first_name"]),
    ("in/policies.csv", ",", POLICY_HEADER),
    ("in/_limits [1].dat", "|", POLICY_HEADER),
    ("in/people.csv", "\t", [*PERSON_HEADER, "id"]),
    ("in/ids.txt", ",", ["id"]),
    ("in/other.csv", ",", PERSON_HEADER),
    ("in/policies.csv", "\t", POLICY_HEADER[::-1]),
    ("in/people.csv", ",", PERSON_HEADER),
    ("in/untyped.csv", ",", PERSON_HEADER),
    ("in/flagged.csv", ",", PERSON_HEADER),
    ("in/nowhere.csv", ",", PERSON_HEADER),
    ("in/", ",", [*POLICY_HEADER, "a.b c"]),
    ("in/_limits [1].dat", ",", POLICY_HEADER),
    ("in/ids.txt", "|", ["id"]),
    ("in/policies.csv", ",", POLICY_HEADER),
    ("in/people.csv", ",", PERSON_HEADER),
]


def write_edge_case_tables(output_dir: Path, reference_dir: Path, seed: int) -> str:
    """Write the tables to ``output_dir``, using the schemas of the tables in ``reference_dir``."""
    for name, rows in _generate_tables(random.Random(seed)).items():
        schema = pq.read_schema(reference_dir / f"{name}.parquet")
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def make_key() -> str | None:
        return "7" if rng.random() < 1 / 3 else choice(KEYS)

    def make_timestamp() -> datetime:
        return datetime.combine(choice(LOAD_DATES), datetime.min.time()) + timedelta(
            hours=choice([0, 23, 24, 26, 900]), microseconds=choice([-1, 0, 1])
        )

    def make_text(max_fragments: int) -> str | None:
        return (
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))
            if rng.random() < 0.95
            else None
        )

    def make_token() -> tuple | None:
        fields = (
            choice([None, "", "Mi", "ka ", "New Mika ", *TEXT_FRAGMENTS]),
            choice(ENTITY_TYPES),
            choice([None, *"BBIIO"]),
        )
        return fields if rng.random() < 0.95 else None

    def make_line(separator: str, header: list[str]) -> str:
        fields = rng.choices(FIELDS, k=len(header) + choice([0] * 8 + [-1, 1]))
        if rng.random() < 0.1:
            fields.insert(rng.randint(0, len(fields)), choice(MALFORMED_FIELDS))
        edge_case_lines = [
            "",
            " \t",
            "\x0c",
            "#1",
            "a\rb",
            "1\r",
            separator.join(header),
        ]
        return separator.join(fields) if rng.random() < 0.9 else choice(edge_case_lines)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    def make_rows_with_ids(count: int, make_row) -> list[tuple]:
        return [
            (row_id, *make_row()) for row_id in rng.sample(range(-count, count), count)
        ]

    persons = [(choice(NAMES), choice(EMAILS), choice(GENDERS)) for _ in range(4)]
    persons += [("a_", "b", None), ("a", "_b", ""), ("a", "_b", "null")]
    policies = [
        (choice([None, "", "FL", "fl"]), county, choice(LIMITS))
        for county in COUNTIES * 2
    ]
    coverages = [
        (
            choice([None, *DAYS]),
            choice([None, None, choice(DAYS)]),
            choice([None, True, False]),
        )
        for _ in range(3)
    ]

    def make_person_version() -> tuple:
        name, email, gender = (
            choice(persons) if rng.random() < 0.7 else (choice(NAMES), None, None)
        )
        start = choice(DAYS)
        end = choice(
            [
                OPEN_END,
                choice(DAYS),
                *[start + timedelta(days=n) for n in (-1, 0, 1, 3)],
            ]
        )
        return (
            choice([make_key(), make_key(), "gone"]),
            name,
            email,
            "k",
            "r",
            start,
            end,
            choice([0, 1, 2]),
            gender,
        )

    def make_policy() -> tuple:
        state, county, limit = choice(policies)
        return (
            choice([make_key(), str(rng.randint(20, 40))]),
            state,
            limit,
            "k",
            "r",
            county,
        )

    def make_site() -> tuple:
        perils = choice([None, [], [None], ["a", "b"], ["b", "a"]])
        address = choice([None, (None, None), ("a", None)])
        policy_fields = choice([None, "7", "7", "07"]), choice([None, Decimal("1.50")])
        site_key = choice([None, "7", "7_A"]), choice([None, "1", "A_1"])
        return (
            choice(DAYS[:12]),
            *site_key,
            *policy_fields,
            *choice(coverages),
            perils,
            address,
        )

    def make_claim() -> tuple:
        amount = choice([None, Decimal("-1.25"), Decimal("999999999999.99")])
        return (
            make_key(),
            choice([make_key(), make_key(), "new"]),
            choice([None, OPEN_END, *DAYS]),
            make_timestamp(),
            amount,
        )

    files = [
        (3 * i - 5, path, choice(LOAD_DATES), separator, separator.join(header))
        for i, (path, separator, header) in enumerate(FILES)
    ]
    non_empty_files = rng.sample(files, len(files) - 2)

    def make_landing_line() -> tuple:
        landing_id, _, _, separator, header = choice(non_empty_files)
        return landing_id if rng.random() < 0.99 else 999, make_line(
            separator, header.split(separator)
        )

    return {
        "load_config": CONFIG,
        "landing_files": files,
        "landing_lines": [
            (n * 5_000, *rest)
            for n, *rest in make_rows_with_ids(300, make_landing_line)
        ],
        "policy_feed": make_rows_with_ids(
            70,
            lambda: (
                choice(LOAD_DATES),
                make_timestamp(),
                make_key(),
                *choice(policies),
            ),
        ),
        "policy_dim": add_duplicates([make_policy() for _ in range(60)]),
        "person_feed": make_rows_with_ids(
            300,
            lambda: (
                choice(LOAD_DATES),
                make_timestamp(),
                make_key(),
                *choice(persons),
            ),
        ),
        "person_dim": add_duplicates([make_person_version() for _ in range(300)]),
        "site_feed": make_rows_with_ids(50, make_site),
        "claims": add_duplicates(make_rows_with_ids(400, make_claim)),
        "case_notes": make_rows_with_ids(
            120,
            lambda: (rng.randint(1, 50), make_key(), make_timestamp(), make_text(25)),
        ),
        "tagged_texts": make_rows_with_ids(
            80, lambda: (choice([None, [], *[[make_token() for _ in range(25)]] * 8]),)
        ),
        "gazetteer": add_duplicates(
            [(make_text(3), choice(ENTITY_TYPES)) for _ in range(60)]
        ),
        "documents": make_rows_with_ids(30, lambda: (make_text(25), "en", "test", 0)),
    }
