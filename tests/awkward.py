"""Edge-case input tables with frequent ties, malformed keys and corrupted values.

All data is synthetic, and the text is corrupted on purpose. Values are sampled from short
lists so that rows often match on some columns and differ on others.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from rosterlake.sources.feeds import CITATIONS, HOURS, PROVIDERS, STAFFING
from tests.builders import (
    make_citation_row,
    make_staffing_row,
    make_drive_export,
    make_provider_row,
)

KEYS = [f"{number:06d}" for number in range(1, 25)]
EDGE_CASE_KEYS = ["1", " 2 ", "0000031", "4a", "4A", "é5", '"6"', "\t7", "", "  ", None]
STATES = ["QV", "XA", "01"]
EDGE_CASE_STATES = [
    "qv",
    " QV ",
    "1",
    "a/b",
    "x=y",
    "O'K",
    "{%}",
    "..",
    "É",
    "",
    " ",
    None,
]
NUMBERS = [
    "0",
    "8",
    "8.00",
    "12.5",
    "0.1",
    "0.2",
    "0.3",
    "30.005",
    "2.245",
    "41.99",
    "100",
]
EDGE_CASE_NUMBERS = [
    "-8",
    "-0",
    "+5",
    "5.",
    ".5",
    "1.5E1",
    "25e-1",
    " 7\t",
    "7\n",
    "0.1234567",
]
INVALID_NUMBERS = [
    "NaN",
    "Infinity",
    "1,234.5",
    "8d",
    "0x10",
    "٣",
    "1e",
    "-",
    "n/a",
    "",
    None,
]
EDGE_CASE_DATES = [
    "2024-01-20",
    "02/29/2024",
    "20240301.0",
    "20230229",
    "2024011",
    " 20240101",
    "",
    None,
]
NAMES = [
    "O'VARREL GLEN CARE CENTER",
    "ELM, INC.",
    'THE "OAKS"',
    "ÉTÉ",
    "elm",
    "😀",
    "ﬁ",
    "",
]
LOAD_TIMESTAMPS = [
    datetime(2023, 12, 1),
    datetime(2024, 1, 1, 23, 59, 59),
    datetime(2024, 2, 15, 3),
]
# Nearby points across the date line and around a pole, plus a line of facilities about 2 km apart.
COORDINATES = [
    ("10", "179.995"),
    ("10", "-179.99"),
    ("89.99", "0"),
    ("89.99", "180"),
    ("91", "0"),
] + [
    (f"{40 + 0.02 * step:.2f}", "-100") for step in (0, 0, 1, 2, 3, 4, 7, 8, 12, 13, 30)
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    staffing = generator.staffing(3000)
    return {
        "staffing_raw": staffing
        + generator.sample(staffing, 200)
        + [make_staffing_row()] * 1500,
        "staffing_amendments": generator.staffing(400) + generator.sample(staffing, 50),
        "providers_raw": generator.providers(90),
        "citations_raw": generator.citations(500),
        **generator.export(),
    }


class _RandomDataGenerator(random.Random):
    def mostly(
        self, common_values: list, edge_cases: list, edge_case_rate: float = 0.1
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def number(self) -> str | None:
        return self.mostly(NUMBERS, EDGE_CASE_NUMBERS + INVALID_NUMBERS, 0.2)

    def date(self) -> date:
        return date(2023, 12, 10) + timedelta(self.randrange(85))

    def dressed(self, row: dict) -> dict:
        """Randomly wrap values in extra quotes and spaces."""
        return {
            name: (
                self.mostly(["{}"], ['"{}"', '" {}" ']).format(value)
                if value
                else value
            )
            for name, value in row.items()
        }

    def staffing(self, num_rows: int) -> list[dict]:
        return [
            make_staffing_row(
                self.choice(LOAD_TIMESTAMPS),
                provnum=self.mostly([KEYS[facility_index]], EDGE_CASE_KEYS),
                provname=self.mostly(NAMES, [None]),
                state=self.mostly([STATES[facility_index % 3]], EDGE_CASE_STATES, 0.05),
                workdate=self.mostly([f"{self.date():%Y%m%d}"], EDGE_CASE_DATES),
                mdscensus=self.mostly(["12", "30", "120"], [self.number()], 0.3),
                **{name: self.number() for name in HOURS},
            )
            for facility_index in self.choices(range(20), k=num_rows)
        ]

    def providers(self, num_rows: int) -> list[dict]:
        def generate_values() -> dict:
            latitude, longitude = self.mostly(COORDINATES, [(None, "5"), ("5", "n/a")])
            return {
                "ccn": self.mostly(KEYS[2:], EDGE_CASE_KEYS),
                "provider_name": self.mostly(NAMES, [None]),
                "city_town": self.choice(["ASH", "ash", "", None]),
                "state": self.mostly(STATES, EDGE_CASE_STATES, 0.3),
                "zip_code": self.choice(["501", "12345-6789", "", None]),
                "ownership_type": self.choice(["Non profit", "For profit", "", None]),
                "number_of_certified_beds": self.mostly(
                    ["32", "12.7", "80"], ["-1", "3e9", "x"]
                ),
                "total_nursing_staff_turnover": self.number(),
                "registered_nurse_turnover": self.number(),
                "latitude": latitude,
                "longitude": longitude,
            }

        return [
            make_provider_row(
                self.choice(LOAD_TIMESTAMPS), **self.dressed(generate_values())
            )
            for _ in range(num_rows)
        ]

    def citations(self, num_rows: int) -> list[dict]:
        def generate_values() -> dict:
            edge_case_dates = [
                "2024-1-5",
                "2024-02-30",
                "2024-01-05 00:00:00",
                "2021-03-01",
                None,
            ]
            return {
                "ccn": self.mostly([*KEYS[:12], "999999"], EDGE_CASE_KEYS),
                "survey_date": self.mostly([str(self.date())], edge_case_dates, 0.2),
                "deficiency_tag_number": self.number(),
                "scope_severity_code": self.choice(
                    ["A", "D", "F", "G", "l", "GG", "M", "", None]
                ),
                "deficiency_description": self.choice(
                    ['a, "b"\nc', "x\r\n\ny", "\\", "z" * 9000]
                ),
                "deficiency_category": self.choice(["Meals", "MEALS", " ", None]),
                "inspection_cycle": self.choice(["1", "2", "1.0", "?", None]),
                "standard_deficiency": self.choice(["Y", "y", "N", None]),
                "complaint_deficiency": self.choice(["Y", "N", "Yes"]),
            }

        return [
            make_citation_row(**self.dressed(generate_values()))
            for _ in range(num_rows)
        ]

    def export(self) -> dict[str, list[dict]]:
        standard_layout = list(STAFFING.headers.items())
        shuffled_layout = self.sample(standard_layout, 15)
        drifted_layout = [
            (name, header.upper())
            for name, header in shuffled_layout
            if name != "cy_qtr"
        ]
        drifted_layout += [
            ("provname", "State"),
            ("state", "Batch No."),
            ("state", "ingestion_date"),
        ]
        mixed_type_records = [
            "1,2147483648,1.5,2024-02-29,,1",
            "-007,9, NaN ,2024-01-01,,2024-01-01",
            "+3",
        ]
        return make_drive_export(
            self.file(
                "PBJ_Daily_Nurse_Staffing_a.csv", standard_layout, self.staffing(300)
            ),
            self.file(
                "PBJ Daily Nurse Staffing é😀.CSV", drifted_layout, self.staffing(300)
            )
            | {"modified_time": LOAD_TIMESTAMPS[0]},
            self.file("NH_ProviderInfo", PROVIDERS.headers.items(), self.providers(40)),
            self.file(
                "NH_HealthCitations.v2.csv",
                CITATIONS.headers.items(),
                self.citations(80),
            ),
            {
                "file_name": "PBJ_Daily_Nurse_Staffing_b",
                "header_line": "a",
                "records": ["", "  "],
            },
            {
                "file_name": "PBJ_Daily_Nurse_Staffing c",
                "header_line": "a",
                "records": ["1"],
            },
            {"file_name": "PBJ_Daily_Nurse_Staffing_c.csv", "header_line": None},
            {
                "file_name": "NH_ProviderInfo",
                "header_line": "a",
                "trashed": True,
                "records": ["1"],
            },
            {
                "file_name": "draft",
                "header_line": "a",
                "folder": "inbox/x",
                "records": ["1,2"],
            },
            {"file_name": "note.csv", "header_line": "a", "mime_type": "text/plain"},
            {"file_name": "blank.csv", "header_line": "  ", "records": ["1"]},
            {
                "file_name": "types.csv.csv",
                "header_line": 'a,A,"c,""d",,e`.,f',
                "records": mixed_type_records,
            },
            {
                "file_name": "..",
                "header_line": "only",
                "records": ['""', "#1", "\t", "only", ","],
            },
            {
                "file_name": ".csv",
                "header_line": "x,y",
                "records": [",", " ,", '"\n",""'],
            },
        )

    def file(self, file_name: str, layout, rows: list[dict]) -> dict:
        column_names, headers = zip(*layout)

        def format_csv_line(fields) -> str:
            buffer = io.StringIO()
            quoting = self.mostly([csv.QUOTE_MINIMAL], [csv.QUOTE_ALL])
            csv.writer(buffer, quoting=quoting).writerow(fields)
            return buffer.getvalue().removesuffix("\r\n")

        def make_record(row: dict) -> str:
            fields = [row.get(column) for column in column_names]
            return format_csv_line(
                self.mostly([fields], [fields[:-3], [*fields, "extra", ""], []])
            )

        return {
            "file_name": file_name,
            "header_line": format_csv_line(headers),
            "records": map(make_record, rows),
        }
