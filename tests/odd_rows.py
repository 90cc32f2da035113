"""Generate a full set of small input tables with many nulls, ties, duplicates and malformed strings.

The data is synthetic, and the corrupt values and records are intentional. Values are sampled
from short lists so that they collide far more often than in real data.
"""

from __future__ import annotations

import calendar
import csv
from datetime import date
from random import Random

from tests.builders import to_csv_record
from tillhouse import schemas
from tillhouse.schemas import FIELD_TYPES, LOCATION_FIELDS, MEASURE_FIELDS, Table

DAYS = [date.fromisoformat(day) for day in """
        2012-06-30 2014-12-30 2014-12-31 2015-01-01 2015-01-29 2015-01-30 2015-07-04 2015-12-31
        2016-01-01 2016-02-29 2016-03-01 2016-12-31 2017-01-01
    """.split()]
CHOICES = {
    "order_id": [f"{prefix}-{number}" for prefix in "Oo" for number in range(20)],
    "order_date": DAYS,
    "ship_date": DAYS[-4:],
    "ship_mode": ["Ground", "ground", "Air"],
    "customer_id": [f"{prefix}-{number}" for prefix in "Cc" for number in range(7)],
    "customer_name": [
        "Zoë Vale",
        "Zoe\u0308 Vale",
        'Kim "K" Lund',
        "\U0001f600",
        "\uff5e",
    ],
    "segment": ["Consumer", "consumer", "Corporate"],
    "country": ["Northland", "Southland"],
    "city": ["Oakby", "OAKBY"],
    "state": ["Lakeshire", "lakeshire", "Åland"],
    "postal_code": ["01234"],
    "region": ["West", "East"],
    "product_id": [f"{prefix}-{number}" for prefix in "Pp" for number in range(7)],
    "category": ["Technology", "technology", "Furniture"],
    "sub_category": ["Phones", "Chairs", "Desks", "Lamps", "Mats", "mats"],
    "product_name": [
        "Chair, pine",
        "CHAIR, PINE",
        'Desk 48"',
        "Mat\\",
        "a\tb",
        "Lamp" * 200,
        "#1",
    ],
    "sales": [
        "0",
        "0.0001",
        "10",
        "10",
        "100",
        "100",
        "33.3333",
        "25000",
        "25000",
        "-5",
    ],
    "quantity": [1, 1, 2, 2, 3, 3, 7, 2147483647, 2147483647, 0],
    "discount": [
        "0",
        "0",
        "0.20",
        "0.20",
        "0.21",
        "0.50",
        "0.50",
        "0.51",
        "1",
        "1.01",
        "-0.10",
    ],
    "profit": ["0", "1", "1", "10", "-10", "-0.0001", "-900"],
}
EDGE_CASE_STRINGS = [
    "",
    "  ",
    "n/a",
    "1.0",
    "1e2",
    ".5",
    "1,020.50",
    "NaN",
    "7\r",
    "2/30/2015",
    "3/7/2015",
]
MALFORMED_RECORDS = ["", "1,2,3", "," * 21, '"open' + "," * 20, 'in"side' + "," * 20]
FILE_NAMES = [
    "a.csv",
    "B.csv",
    "b c+%41.csv",
    "été.csv",
    "sub/x=1.csv",
    "_*[d].csv",
    "",
]

BIG_KEY = 2**40


def tables(seed: int) -> dict[Table, list]:
    """Generate the rows for every input table."""
    generator = _RowGenerator(seed)
    return {
        schemas.EXTRACT_LINES: generator.extract_lines(),
        schemas.STAGING_SALES: [
            {
                "staged_id": 3 * n,
                "load_no": generator.choice([-1, 2, 9, 10, 11]),
                **generator.raw_line(90),
            }
            for n in range(100)
        ],
        schemas.BRONZE_SALES: [
            {
                "bronze_id": 7 * n - 20,
                "load_timestamp": generator.load_time(),
                **generator.raw_line(60),
            }
            for n in range(200)
        ],
        schemas.ORDER_LINES: generator.order_lines(),
        schemas.FACT_SALES: [generator.fact_row(BIG_KEY + n) for n in range(300)],
        schemas.DIM_CUSTOMER: generator.members(
            "customer_id", "customer_name", "segment"
        ),
        schemas.DIM_PRODUCT: generator.members(
            "product_id", "category", "sub_category", "product_name"
        ),
        schemas.DIM_LOCATION: [
            (
                key,
                generator.choice(CHOICES["country"]),
                *map(generator.value, LOCATION_FIELDS[1:]),
            )
            for key in range(40)
        ],
        schemas.DIM_SHIP_MODE: [(0, "Ground"), (1, "Air")],
        schemas.DIM_DATE: [date_row(day) for day in DAYS[:-1]],
        schemas.KPI_REQUESTS: [
            (-1, date.min, date.max),
            *map(generator.request, range(25)),
        ],
    }


def date_row(day: date) -> tuple:
    """Return the date dimension row for the given day."""
    month_fields = (day.month, calendar.month_name[day.month], (day.month + 2) // 3)
    weekday_fields = (calendar.day_name[day.weekday()], day.weekday() >= 5)
    return (
        int(day.strftime("%Y%m%d")),
        day,
        day.day,
        *month_fields,
        day.year,
        *weekday_fields,
    )


class _RowGenerator(Random):
    def sometimes(self, probability: float) -> bool:
        return self.random() < probability

    def value(self, field: str, null_probability: float = 0.15) -> object:
        return None if self.sometimes(null_probability) else self.choice(CHOICES[field])

    def typed_line(self) -> dict:
        return {field: self.value(field, 0.04) for field in CHOICES}

    def raw_line(self, num_row_ids: int) -> dict:
        id_format = self.choice(["{}", "{}", "{}", "0{}", "+{}"])
        raw = {
            "row_id": id_format.format(self.randrange(num_row_ids)),
            **self.typed_line(),
        }
        for field in FIELD_TYPES:
            if self.sometimes(0.2 if field == "row_id" else 0.04):
                raw[field] = self.choice(
                    [None, None, f" {raw[field]} ", *EDGE_CASE_STRINGS]
                )
        return raw

    def load_time(self) -> str:
        return self.choice(
            ["2016-03-13 02:30", "2016-09-30 23:59:59.999999", "2016-10-01 00:00"]
        )

    def order_lines(self) -> list[dict]:
        payloads = [self.typed_line() for _ in range(120)]
        payloads += [{**payloads[0], "city": city} for city in ("", "Oakby ", None)]
        row_ids = self.sample(range(BIG_KEY + 250, BIG_KEY + 500), 160)
        return [{"row_id": row_id, **self.choice(payloads)} for row_id in row_ids]

    def extract_lines(self) -> list[tuple]:
        files = {name: [self.record() for _ in range(12)] for name in FILE_NAMES}
        files.update(
            {
                f"bad-{n}": [self.record(), text]
                for n, text in enumerate(MALFORMED_RECORDS)
            }
        )
        files["only a header"] = []
        return [
            (name, line_no, text)
            for name, records in files.items()
            for line_no, text in enumerate(
                [self.choice(["", '\ufeff"Row']), *records], start=1
            )
        ]

    def record(self) -> str:
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        return to_csv_record(self.raw_line(120), quoting) + self.choice(["", "\r"])

    def fact_row(self, row_id: int) -> dict:
        return {
            "row_id": row_id,
            "order_id": self.choice(CHOICES["order_id"]),
            "customer_key": BIG_KEY + min(self.randrange(18), self.randrange(18)),
            "product_key": BIG_KEY + self.randrange(14),
            "location_key": self.randrange(42),
            "ship_mode_key": self.randrange(3),
            "date_key": date_row(self.choice(DAYS))[0],
            **{field: self.value(field) for field in MEASURE_FIELDS},
        }

    def members(self, natural_key: str, *attributes: str) -> list[tuple]:
        return [
            (BIG_KEY + offset, member_id, *map(self.value, attributes))
            for offset, member_id in enumerate(CHOICES[natural_key][:12])
        ]

    def request(self, request_id: int) -> tuple:
        period = (self.value("order_date"), self.value("order_date"))
        category = self.choice([None, "Toys", *CHOICES["category"]])
        return (
            request_id,
            *period,
            self.choice([None, -1, 0, 1, 2, 3, 2147483647]),
            category,
        )
