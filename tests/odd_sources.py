"""Generate small source tables that consist mostly of edge cases.

All names, addresses and phone numbers are synthetic, and the text is deliberately malformed.
Keys have low cardinality, so they repeat within and across loads, and are skewed to one hot key.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.plans.food.feeds import FEEDS

# With this seed, half of the order lines reach the fact table and the rest cover every gap type.
SEED = 12

# The second timestamp falls in a DST gap in the test session's time zone.
LOAD_TIMES = [
    datetime(2025, 2, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 1, 0, 0, 0, 250_000),
]
FILES = ["initial/a.csv", "delta/b.csv.gz", "../odd name [1]+é%41:*.csv"]

MISSING_VALUES = [None, "", "NULL", "\\N", "null", "  "]
TEXTS = [
    "Aa",
    " Aa ",
    'say "hi", ok',
    "two\r\nlines",
    "back\\slash\\",
    "#ルヴォ",
    "x" * 600,
]
NUMBERS = [
    "0",
    "0.004",
    "12.345",
    "-12.345",
    " 99.995 ",
    "1e1",
    "+.5",
    "7.",
    "1,250",
    "9" * 30,
]
DATES = [
    "2024-02-29",
    "2024-03-04",
    "3/2/2024",
    "1-mAR-2024",
    "2023-02-29",
    "1900-01-01",
    "2024",
]
TIMES = [
    "2024-03-10 02:30:00",
    " 2025-09-30 23:59:59 ",
    "2025-08-01T01:00:00",
    "2024-11-03 01:30:00.123456789",
    "2022-12-31T23:30:00.5-05:30",
    "2025-01-01T00:10:00Z",
    "1998-03-01",
    "2035-01-01",
    "2024-13-01 00:00:00",
]
FIELD_VALUES = {
    "city": ["Mumbai", " New Delhi", "Delhi", "Agra", "mumbai"],
    "state": ["Delhi", "Maharashtra ", "Goa", "goa"],
    "primaryflag": ["Y", " yes ", "1", "True", "N"],
    "availability": ["true", " FALSE ", "yes"],
    "deliverystatus": ["Delivered", "Delivered", " Delivered ", "delivered"],
    **dict.fromkeys(["dob", "anniversary"], DATES),
    "orderdate": TIMES
    + [f"{year}-0{month}-15" for year in (2021, 2024, 2025) for month in "126"],
    **dict.fromkeys(["deliverydate", "createddate", "modifieddate"], TIMES),
    **dict.fromkeys(
        "pricing_for_2 latitude longitude price rating totalamount quantity subtotal".split(),
        NUMBERS,
    ),
}
KEY_CARDINALITIES = {
    "orderid": 40,
    "deliveryid": 50,
    "orderitemid": 300,
    "addressid": 20,
}
FEED_RECORD_COUNTS = {
    "orders": 200,
    "delivery": 250,
    "order-items": 400,
    "customer-address": 40,
}

MONEY_TYPE = pa.decimal128(12, 2)
COLUMN_TYPES = {
    **dict.fromkeys(
        ["booking_amount", "service_fee", "cleaning_fee", "price_per_night"], MONEY_TYPE
    ),
    **dict.fromkeys(
        ["nights_booked", "accommodates", "bedrooms", "bathrooms", "response_rate"],
        pa.int32(),
    ),
}


class _SourceDataGenerator(Random):
    def maybe(self, values: list, invalid_values: list = (None,)):
        return self.choice(invalid_values if self.random() < 0.08 else values)

    def key(self, cardinality: int) -> int | None:
        return self.maybe(
            [-1, self.randrange(cardinality), self.randrange(cardinality)]
        )

    def rows(self, num_rows: int, row_factory) -> list[dict]:
        return [
            {"loaded_at": self.choice(LOAD_TIMES), **row_factory()}
            for _ in range(num_rows)
        ]

    def numbered(self, rows: list[dict], filed: bool = False) -> list[dict]:
        row_numbers = self.sample(range(-len(rows), len(rows)), len(rows))
        rows = [
            {"row_no": row_number, **row} for row_number, row in zip(row_numbers, rows)
        ]
        return (
            [{**row, "src_file": self.choice(FILES)} for row in rows] if filed else rows
        )

    def food_field(self, feed_name: str, field_name: str) -> str | None:
        if field_name == "customerid":
            return self.maybe([f"c{self.key(5)}", f" c{self.key(5)} "], MISSING_VALUES)
        if field_name.endswith("id"):
            key = self.key(KEY_CARDINALITIES.get(field_name, 5)) or 0
            return self.maybe(
                [f"{key}", f" {key} ", f"{key}.0"], [*MISSING_VALUES, f"{key}\t", "77"]
            )
        if feed_name == "location" and field_name.endswith("date"):
            return self.maybe(TIMES[:2], TIMES + MISSING_VALUES)
        return self.maybe(FIELD_VALUES.get(field_name, TEXTS), MISSING_VALUES)

    def food_feed(self, feed) -> list[dict]:
        def generate_record() -> dict:
            return {
                field.raw: self.food_field(feed.name, field.raw)
                for field in feed.fields
            }

        # Resent records differ in at most one field, which is set to a missing-value marker.
        records = [
            generate_record() for _ in range(FEED_RECORD_COUNTS.get(feed.name, 24))
        ]
        blankable_fields = [field.raw for field in feed.fields[2:]]

        def generate_resent_record() -> dict:
            return self.choice(records) | {
                self.choice(blankable_fields): self.choice(MISSING_VALUES)
            }

        rows = self.rows(
            len(records) * 3,
            lambda: self.choice([self.choice(records), generate_resent_record()]),
        )
        return [{"feed": feed.name, **row} if feed.source.feed else row for row in rows]

    def hotel_line(self) -> dict:
        def sample_field(*values: str) -> str:
            return self.maybe(values, ["", "NULL", '"null"', '""', " ", "\\N"])

        stay_dates = [*DATES, "2025-08-01", "8/3/2025"]
        line = ",".join(
            [
                sample_field("B1", "B2", " B1", '"B1"', "#3"),
                sample_field("H1", 'H"2', "H\\"),
                sample_field(
                    "rio de-la (sur)", " RIO DE-LA (SUR) ", "o'île", '"a, ""b"""'
                ),
                sample_field("G1"),
                sample_field("ada lo", '"lo, ada"', "é" * 3000),
                sample_field(" Ada@Mail.Test ", "a.b@c", "a@b@.", "none"),
                sample_field(*stay_dates),
                sample_field(*stay_dates),
                sample_field("Suite", "suite"),
                sample_field("2", "2.5", "-1", "two"),
                sample_field(*NUMBERS, "-0.40", "-0.50").replace(",", ""),
                sample_field("EUR"),
                sample_field("Cancelled", "CONFIRMD", "confirmeeed ", "Confirmed"),
            ]
        )
        malformed_lines = [
            None,
            "",
            " ",
            line + ",",
            line[:20],
            f'"{line}',
            f'"a"{line}',
            f"a\nb{line}",
        ]
        return {"csv_line": self.maybe([line], malformed_lines)}

    def created_at(self) -> datetime | None:
        return self.maybe(
            [datetime(2024, 1, 1) + timedelta(days=int(self.expovariate(0.2)))]
        )

    def rental(self, num_rows: int, row_factory) -> list[dict]:
        rows = self.rows(
            num_rows, lambda: {**row_factory(), "created_at": self.created_at()}
        )
        for row in rows:
            if row["created_at"] and self.random() < 0.8:
                row["created_at"] += timedelta(
                    days=25 * LOAD_TIMES.index(row["loaded_at"])
                )
        return rows

    def money(self) -> Decimal | None:
        return self.maybe(
            [Decimal(text) for text in "-3.25 0 99.49 99.50 199.5 200".split()]
        )

    def booking(self) -> dict:
        return {
            "booking_id": self.maybe([f"b{self.key(15)}", "B1", "b1 "]),
            "listing_id": self.key(14),
            "booking_date": self.maybe([date(2024, 1, 1), date(2024, 5, 5)]),
            "nights_booked": self.maybe([-1, 0, 1, 1, 3]),
            **{
                name: self.money()
                for name in ("booking_amount", "service_fee", "cleaning_fee")
            },
            "booking_status": self.maybe(["confirmed", "cancelled"]),
        }

    def rental_master(self) -> dict:
        return {
            "feed": self.choice(["listing", "listing", "host", "host", "other"]),
            "listing_id": self.key(12),
            "host_id": self.key(10),
            **{
                name: self.maybe(["a", "A"])
                for name in "property_type room_type city".split()
            },
            "country": self.maybe(["x"]),
            **{
                name: self.maybe([1, 2])
                for name in ("accommodates", "bedrooms", "bathrooms")
            },
            "price_per_night": self.money(),
            "host_name": self.maybe([" Ada  Lo ", "Bo\tLi"]),
            "host_since": self.maybe([date(2020, 1, 1)]),
            "is_superhost": self.maybe([True, False]),
            "response_rate": self.maybe([60, 61, 80, 81, 95, 96]),
        }

    def movie_master(self) -> dict:
        return {
            "feed": self.choice(
                ["movie", "movie", "link", "release", "genome_tag", "other"]
            ),
            "movieid": self.key(30),
            "title": self.maybe([" sci-fi (the) o'er ", "80S ÉTÉ\tx", "", '"a"&b/c']),
            "genres": self.maybe(["A|B", "A|A| a|", ""]),
            "imdbid": self.key(9),
            "tmdbid": self.key(9),
            "release_date": self.maybe([date(1995, 1, 1), date(2001, 12, 31)]),
            "tagid": self.key(8),
            "tag": self.maybe(["dark", "DARK ", "feel-good", ""]),
        }

    def activity(
        self, value_column: str, values: list, num_rows: int, users: int, movies: int
    ) -> list[dict]:
        rows = self.rows(
            num_rows, lambda: {"userid": self.key(users), "movieid": self.key(movies)}
        )
        for row in rows:
            epoch_seconds = 10 * LOAD_TIMES.index(row["loaded_at"]) + self.randrange(
                -5, 12
            )
            row |= {
                value_column: self.maybe(values),
                "unix_time": self.maybe([epoch_seconds], [None, 2**60]),
            }
        return rows

    def score(self) -> dict:
        relevance = self.maybe(
            [0.00004, 0.00005, 0.12345, 0.9], [None, 0.0, -1.0, float("nan")]
        )
        return {"movieid": self.key(25), "tagid": self.key(10), "relevance": relevance}

    def sales_change(self) -> dict:
        return {
            "change_action": self.choice(
                ["INSERT"] * 3 + ["UPDATE", "DELETE", "insert"]
            ),
            "is_update": self.random() < 0.3,
            "date_text": self.maybe(
                [*DATES[:3], f"2025-08-{self.randrange(10, 33)}"], MISSING_VALUES
            ),
            "sales_text": self.maybe(NUMBERS, MISSING_VALUES + TEXTS),
        }


def generate_edge_case_tables(seed: int = SEED) -> dict[str, pa.Table]:
    """Generate the twelve source tables, keyed by table name."""
    generator = _SourceDataGenerator(seed)
    food_tables = {}
    for feed in FEEDS:
        food_tables.setdefault(feed.source.table, []).extend(generator.food_feed(feed))
    food_tables["food_masters"] += generator.rows(
        2, lambda: {"feed": "other", "menuid": "1"}
    )
    hotel_rows = generator.numbered(
        generator.rows(200, generator.hotel_line), filed=True
    )
    header_only = {
        "row_no": 999,
        "loaded_at": datetime(2025, 5, 1),
        "src_file": "delta/empty.csv",
    }
    ratings = [0.5, 2.0, 3.5, 5.0, 7.0, float("nan"), float("inf")]
    tables = {
        **{
            name: generator.numbered(rows, filed=True)
            for name, rows in food_tables.items()
        },
        "hotel_csv_lines": [*hotel_rows, header_only],
        "rental_bookings": generator.numbered(generator.rental(90, generator.booking)),
        "rental_masters": generator.numbered(
            generator.rental(150, generator.rental_master)
        ),
        "movie_masters": [generator.movie_master() for _ in range(120)],
        "movie_ratings": generator.activity(
            "rating", ratings, 1200, users=40, movies=30
        ),
        "movie_tags": generator.activity(
            "tag", ["a", "A", "", "3a"], 150, users=3, movies=3
        ),
        "movie_genome_scores": [generator.score() for _ in range(150)],
        "daily_sales_changes": generator.numbered(
            generator.rows(300, generator.sales_change)
        ),
    }
    return {name: _to_arrow_table(rows) for name, rows in tables.items()}


def _to_arrow_table(rows: list[dict]) -> pa.Table:
    columns = dict.fromkeys(name for row in rows for name in row)
    return pa.table(
        {
            c: pa.array([row.get(c) for row in rows], COLUMN_TYPES.get(c))
            for c in columns
        }
    )


def write_edge_case_sources(
    folder: Path, row_filter: Callable[[str, dict], bool] | None = None
) -> str:
    """Write the tables to ``folder``, optionally filtered by ``row_filter(table_name, row)``, and return its path."""
    for name, table in generate_edge_case_tables().items():
        mask = [
            row_filter is None or row_filter(name, row) for row in table.to_pylist()
        ]
        pq.write_table(table.filter(mask), folder / f"{name}.parquet")
    return str(folder)
