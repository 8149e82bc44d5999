"""Small test tables sampled from edge-case values. All data, including corruption, is synthetic."""

import codecs
import math
import random
from datetime import date
from decimal import Decimal

from holdings_spark.schemas import (
    ASSETS,
    BANKS,
    CATALOGS,
    EXTRACT_FILES,
    EXTRACT_LINES,
    INTERNATIONAL,
    LOCAL,
    PROFILES,
    RAW_INTERNATIONAL,
    RAW_LOCAL,
    SEGMENTS,
    get_column_names,
)

HOT_CLIENT = 7
CLIENTS = [*range(-2, 60), 2**63 - 1, -(2**63)]
DATES = [
    date(1, 1, 1),
    date(2023, 11, 30),
    date(2024, 1, 30),
    date(2024, 1, 31),
    date(2024, 2, 15),
    date(2024, 2, 29),
    date(2024, 5, 31),
    *[date(2024, 6, 1)] * 4,
]
AMOUNTS = [
    None,
    None,
    *map(
        Decimal,
        "0 0 5 5 -5 -5 0.5 2.5 1.5 -0.3 -0.004 0.125 0.135 1234567.891 77.7777".split(),
    ),
]
CLASSES = [
    None,
    "",
    "FICs",
    "FICs",
    "FICS",
    "Renta Variable",
    "Renta Fija",
    "Sin clasificar",
    "—",
]
NAMES = [
    None,
    "",
    "Fondo A",
    "fondo a",
    "Fondo A ",
    'Note "B", 7',
    "債券",
    "～",
    "😀",
    "x\ny",
]
ASSET_NAMES = {
    "1001": "Fondo A",
    "1002": "Fondo A",
    "1004": "Acción, B ",
    "1007": "",
    "NA": "NA",
}
PROFILE_NAMES = {
    "1466": "Sin",
    "1467": "Ágil",
    "1468": "Zeta",
    "1469": "Zeta",
    "1470": "",
}
BANK_NAMES = {"PN": "Personas", "PR": "Élite", "XX": ""}

MISSING = [None, "", "NaN", "#N/A N/A", "null", " ", "none"]
ID_CELLS = [
    *"7 7 7 7 7 8 9 10 11 12 17.0 17.5 2.5E+12 1.7e1 -3 +4 1E5 CL-9 ٣".split(),
    *"7FICs 8FICs 9223372036854775807 9223372036854775808".split(),
    *"1.00000E+07 9999995 9999994 10000049 10000050 1.23457E+12 1234565000000 5.00000E+03".split(),
    "7Renta Variable",
    "7Renta Fija",
    " 12 ",
    "7\n",
    "7FICs\n",
]
NUMBER_CELLS = [
    *"250000 2500.50 7.00 100000 100.5 1004 1468 10007 -0 -12.30 .5 5. 0.00005 -0.00005".split(),
    *"1e3 1.5E-2 +8 9999999999999999.99994 9999999999999999.99995 1,5 - . 1e inf 0x10".split(),
    " 42 ",
    "42\n",
    "\t42",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def sample_client_id() -> int:
        return HOT_CLIENT if rng.random() < 1 / 3 else choice(CLIENTS)

    def sample_value(common_values: list, edge_cases: list = ()) -> str | None:
        return (
            choice(common_values)
            if rng.random() < 0.85
            else choice([*edge_cases, *MISSING])
        )

    def sample_date_parts() -> tuple:
        return (
            sample_value(["2024"], ["2024.0", "24", "0000", "0001", "2024\n"]),
            sample_value(["2", "5", "6"], ["02", "5.0", "13", "0", "051", "5x", ".5"]),
            sample_value(["1", "15", "29"], ["31", "1.0", "0000007", " 1", "ññ"]),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 20
        return rng.sample(rows, len(rows))

    def make_raw_local_row() -> tuple:
        return (
            *sample_date_parts(),
            sample_value(ID_CELLS),
            sample_value(
                CLASSES, ["1004", "10000003", "123456", "12345", "123456\n", "#x"]
            ),
            sample_value(
                ["1007", "1004", "10007", None], ["FICs", "350000.25", ".......", "ZZ"]
            ),
            sample_value(NUMBER_CELLS),
            sample_value(["1467", "1468", None], ["PN", "PR", "98000.75", "😀😀"]),
            sample_value(["PN", "PR", None], ["1468", "2024", "pn"]),
            sample_value(["2024"], ["PR", "11"]),
            sample_value(["5", "4"]),
        )

    def make_raw_international_row() -> tuple:
        return (
            *sample_date_parts(),
            sample_value(ID_CELLS),
            sample_value(["AAA", "Desconocido"]),
            sample_value(
                ["C1"], ['"', '""', "a\r\nb", "c\rd", "\\", '\\"', "\N{BOM}C1"]
            ),
            sample_value(["I1"], [" I1 ", ",", "\n"]),
            sample_value(NAMES),
            sample_value(["5", "5.0", "0.000000005"], NUMBER_CELLS),
            sample_value(NUMBER_CELLS),
            sample_value(
                ["3/5/2030", "12/31/2030"],
                ["2/30/2030", "1/1/0000", "3/5/30", "3/5/2030 "],
            ),
            sample_value(
                ["0", "4.5"], ["12/31/2030", "3/5/2030", "x 1/15/20301 y", "n/d"]
            ),
        )

    def make_local_row() -> tuple:
        return (
            *sample_date_parts(),
            sample_client_id(),
            choice(CLASSES),
            choice(
                [
                    "1001",
                    "1002",
                    "1004",
                    "1007",
                    "1007",
                    "NA",
                    "1004.0",
                    " 1004",
                    "",
                    None,
                ]
            ),
            choice(AMOUNTS),
            choice(
                ["1466", "1467", "1467", "1468", "1469", "1470", "1468.0", "", None]
            ),
            choice(["PN", "PR", "XX", "pn", "11", None]),
            "2024",
            "5",
            choice(DATES),
        )

    def make_international_row() -> tuple:
        security_index = rng.randrange(120)
        return (
            *sample_date_parts(),
            sample_client_id(),
            choice(["AAA", "Desconocido", None]),
            choice(
                [
                    f"X{security_index}",
                    f"X{security_index}",
                    f"X{security_index}",
                    "" if security_index < 9 else "a:b" * security_index,
                    None,
                ]
            ),
            choice([f"X{security_index}", f"X{security_index + 1}", None]),
            choice(NAMES),
            choice([None, Decimal(0), Decimal(3)]),
            choice(AMOUNTS),
            choice(
                [
                    None,
                    date(2020, 1, 1),
                    date(2030, 3, 5),
                    date(2030, 1, 1),
                    date(9999, 12, 31),
                ]
            ),
            choice([None, Decimal(0), Decimal("4.125"), Decimal("-0.00000001")]),
            choice(DATES),
        )

    def make_segment_row(client_id: int) -> tuple:
        edge_cases = [None, math.nan, math.inf, -math.inf]
        aum = rng.lognormvariate(10, 2) if rng.random() < 0.8 else choice(edge_cases)
        percentages = choice([100.0, rng.uniform(0, 100), math.nan]), choice(
            [0.0, 0.0, 100.0, None]
        )
        return (
            client_id,
            choice([0, 0, 0, 1, 5, -1, None]),
            aum,
            choice([1, 2, 9, None]),
            *percentages,
        )

    # A later date containing only an uncatalogued asset code must not become the current date.
    uncatalogued_row = (
        "2025",
        "1",
        "1",
        1,
        None,
        "?",
        None,
        None,
        None,
        None,
        None,
        date(2025, 1, 1),
    )
    return {
        RAW_LOCAL: add_duplicates(
            [make_raw_local_row() for _ in range(900)] + [(None,) * 11]
        ),
        RAW_INTERNATIONAL: add_duplicates(
            [make_raw_international_row() for _ in range(700)] + [(None,) * 12]
        ),
        LOCAL: add_duplicates(
            [make_local_row() for _ in range(700)] + [uncatalogued_row]
        ),
        INTERNATIONAL: add_duplicates([make_international_row() for _ in range(400)]),
        SEGMENTS: [
            *map(make_segment_row, [*CLIENTS[12:], 900, 901]),
            (902, 9, None, None, None, None),
        ],
        ASSETS: list(ASSET_NAMES.items()),
        PROFILES: list(PROFILE_NAMES.items()),
        BANKS: list(BANK_NAMES.items()),
        EXTRACT_LINES: [
            line
            for delivery_id in range(40)
            for line in _generate_delivery_lines(rng, delivery_id)
        ],
    }


def _generate_delivery_lines(rng: random.Random, delivery_id: int) -> list[tuple]:
    edge_case_fields = [
        b"",
        b"NA",
        b'"NA"',
        b'""',
        b'""""',
        b'"a,b"',
        b'a"b',
        b' "a',
        "é".encode(),
        b"7",
    ]
    malformed_fields = [
        b'"open',
        b'"a"b',
        b'"a" ',
        b"\xf3n",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b"a\rb",
    ]
    lines = [(delivery_id, "leeme.txt", 1, b"nota")]
    for file_name, table in EXTRACT_FILES.items():
        if delivery_id == 0 or rng.random() < 0.15:
            continue
        columns = rng.sample(
            get_column_names(table), len(get_column_names(table)) - (rng.random() < 0.1)
        )
        header_fields = (
            rng.choice([c, c, c.upper(), f" {c} ", f'"{c}"']) for c in columns
        )
        header = ",".join(header_fields).encode()
        if rng.random() < 0.2:
            suffix = rng.choice(
                [b",extra", b",", b',"', b"\xff", b"," + columns[0].encode()]
            )
            header = rng.choice(
                [b"", None, *[codecs.BOM_UTF8 + header, header + suffix] * 4]
            )
        if header is not None:
            lines.append((delivery_id, file_name, 1, header))
        edge_case_rate = 0.05 if table in CATALOGS else 0.2
        for line_number in range(2, rng.choice([2, 6, 12])):
            n_fields = max(len(columns) + rng.choice([0] * 25 + [1, 1, 1, -1]), 0)
            fields = [
                (
                    rng.choice(edge_case_fields)
                    if rng.random() < edge_case_rate
                    else b"%d" % rng.randrange(200)
                )
                for _ in range(n_fields)
            ]
            if fields and rng.random() < 0.15:
                fields[rng.randrange(n_fields)] = rng.choice(malformed_fields)
            content = rng.choice([b",".join(fields)] * 12 + [b"", header or b""])
            lines.append((delivery_id, file_name, line_number, content))
    return lines
