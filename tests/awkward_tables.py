"""Generators for small edge-case tables: nulls, ties, duplicates, extremes and malformed text.

All data here, including the corrupted text, is synthetic test data.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_IDS = [
    "0000000000",
    "",
    "a;b",
    "a\nb",
    "Case",
    "case",
    "case ",
    "é",
    "é",
    "ｚ",
    "📶",
]
CLIENTS = EDGE_CASE_IDS + [f"client-{number}" for number in range(110)]
SKEWED_CLIENT_IDS = [None, "0000000000", "newcomer", "client-1"]
PAGES = ["", "/", "/é", '/q="x"', "/a b", "/ ", "/ｚ", "/📶"] + [
    f"/p/{n}" for n in range(12)
]
UNKNOWN_PAGES = ["/P/1", "/p/1 ", "/a;7", "/a\rb", "/x|y", "/new"]
CATEGORIES = [1, 1, 2, 3, 4, 5, 6, 12, 99, 100, 101, 0, -1]
VISIT_AGES_DAYS = [-1, 0, 1, 2, 3, 4, 13, 14, 29, 30, 45, 58]
BAD_DATES = [
    "31/02/2013",
    "1/1/13",
    "01/01/0000",
    " 1/9/2013",
    "1/9/2013\n",
    "",
    "٣/9/2013",
]
EDGE_CASE_DATES = ["29/02/2012", "1/1/0001", "10/10/1582", "31/12/9999"]
EDGE_CASE_INTEGERS = [
    "+7",
    "007",
    "-0",
    "2147483647",
    "-2147483648",
    "0000000000012",
    "-3",
]
BAD_INTEGERS = ["2147483648", "-2147483649", " 7", "7.0", "", "+", "7\n", "٣"]
BAD_FLAGS = ["yes", "1", "", " true", "true\n", "falſe"]
EDGE_CASE_NUMBERS = ["-2.0", "1.25E7", "3", "1E-400", "2.5E120", "-0.0"]
BAD_NUMBERS = ["NaN", "1,5", "1E999", " 1.0", "", "1.", "1e5", "1.0d"]

VIEW_TYPE = pa.struct(
    {"page": pa.string(), "category_id": pa.int32(), "freq": pa.int32()}
)
VISIT_TYPE = pa.struct(
    {
        "cookie": pa.string(),
        "date": pa.string(),
        "is_verified": pa.bool_(),
        "views": pa.list_(VIEW_TYPE),
    }
)
SIZE_COLUMNS = ["range_days", "range_weeks", "range_months", "category_count"]
COLUMN_TYPES = {
    "visits": pa.list_(VISIT_TYPE),
    **dict.fromkeys(["category_id", *SIZE_COLUMNS], pa.int32()),
}


class Dice(Random):
    """Generates random column values for the test tables."""

    def rarely(self, edge_cases: list, default, probability: float = 0.02):
        return self.choice(edge_cases) if self.random() < probability else default

    def nullable(self, value, probability: float = 0.02):
        return self.rarely([None], value, probability)

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def client(self) -> str:
        return self.rarely(EDGE_CASE_IDS, self.choice(CLIENTS), 0.2)

    def cookie(self) -> str:
        return self.rarely(["", "shared", "k\x04\x05"], f"k{self.randrange(400)}", 0.08)

    def page(self) -> str:
        return self.rarely(UNKNOWN_PAGES, self.choice(PAGES))

    def day(self) -> date:
        return date(2013, 9, 20) - timedelta(self.choice(VISIT_AGES_DAYS))

    def date_text(self) -> str:
        day = self.day()
        formatted = self.choice(
            [f"{day:%d/%m/%Y}", f"{day.day}/{day.month}/{day.year}"]
        )
        return self.rarely(BAD_DATES + EDGE_CASE_DATES, formatted, 0.06)

    def integer_text(self, default: int) -> str:
        return self.rarely(
            BAD_INTEGERS, self.rarely(EDGE_CASE_INTEGERS, str(default), 0.1), 0.005
        )

    def flag_text(self) -> str:
        return self.rarely(BAD_FLAGS, self.choice(["true", "false", "TRUE", "False"]))

    def joined(self, separator: str, parts: list[str]) -> str:
        text = separator.join(parts) + self.rarely([separator, separator * 2], "", 0.1)
        corrupted = [text[: len(text) // 2], separator + text, f"{text}{separator}x"]
        return self.rarely(corrupted, text, 0.01)

    def stored_history(self) -> str:
        def generate_view() -> str:
            numbers = map(
                self.integer_text, (self.choice(CATEGORIES), self.randint(0, 4))
            )
            return self.joined("\x05", [self.page(), *numbers])

        def generate_visit() -> str:
            views = self.joined("\x04", self.some(generate_view, 4))
            return self.joined(
                "\x03", [self.cookie(), self.date_text(), self.flag_text(), views]
            )

        return self.joined("\x02", self.some(generate_visit, 6))

    def partner_history(self) -> str:
        def generate_visit() -> str:
            views = self.some(
                lambda: self.joined("*", [self.page(), self.integer_text(2)]), 3
            )
            return self.joined(
                "^", [self.date_text(), self.cookie(), self.joined("$", views)]
            )

        return self.joined("|", self.some(generate_visit, 3))

    def struct(self, **fields) -> dict | None:
        nullable_fields = {
            name: self.nullable(value, 0.01) for name, value in fields.items()
        }
        return self.nullable(nullable_fields, 0.01)

    def typed_visit(self) -> dict | None:
        def generate_view() -> dict | None:
            page = self.rarely(["/\x02", "/$"], self.page(), 0.01)
            freq = self.choice([1, -2, 2**31 - 1])
            return self.struct(
                page=page, category_id=self.choice(CATEGORIES), freq=freq
            )

        return self.struct(
            cookie=self.cookie(),
            date=self.date_text(),
            is_verified=True,
            views=self.some(generate_view, 3),
        )


def store_cells(dice: Dice):
    for client_id in CLIENTS:
        for _ in range(60 if client_id == "0000000000" else dice.randint(1, 3)):
            version = 1_377_993_600_000 + dice.randint(-20, 20) * 900_000
            values = {
                "isfictif": dice.flag_text(),
                "isvalid": dice.flag_text(),
                "visites": dice.stored_history(),
            }
            for qualifier, value in values.items():
                yield {
                    "row_key": client_id,
                    "family": dice.rarely(["crm", "Navi"], "navi"),
                    "qualifier": qualifier,
                    "value": dice.nullable(value),
                    "version": version,
                }
    yield {
        "row_key": "noted",
        "family": "crm",
        "qualifier": "note",
        "value": None,
        "version": -1,
    }


def page_hits(dice: Dice):
    for hit_id in dice.sample(range(10_000), 900):
        hit_time = datetime.combine(dice.day(), datetime.min.time()) + timedelta(
            seconds=dice.choice([0, 1, 599, 600, 3599, 3600, 7300, 86_399])
        )
        hit = {
            "hit_id": hit_id,
            "client_id": dice.rarely(SKEWED_CLIENT_IDS, dice.client(), 0.7),
            "cookie": dice.rarely([None, "", "shared", "ｚ", "📶"], dice.cookie(), 0.8),
            "hit_time": hit_time,
            "is_verified": dice.choice([True, False, False, None]),
            "page": dice.rarely([None, "/\x03", *UNKNOWN_PAGES], dice.page(), 0.1),
            "category_id": dice.nullable(dice.choice(CATEGORIES), 0.2),
            "received_at": hit_time,
        }
        yield from [hit] * dice.choice([1, 1, 1, 3])


def client_records(dice: Dice):
    for record_id in range(120):
        yield {
            "record_id": record_id,
            "client_id": dice.rarely([None, "newcomer"], dice.client(), 0.08),
            "is_fictive": dice.nullable(False),
            "is_valid": dice.nullable(True),
            "visits": dice.nullable(dice.some(dice.typed_visit, 3)),
            "version": 1_377_993_600_000 + dice.randint(-20, 30) * 900_000,
        }


def partner_rows(dice: Dice):
    def generate_row() -> tuple:
        client_id = dice.rarely([None, "partner-only"], dice.client(), 0.1)
        return client_id, dice.nullable(dice.partner_history())

    rows = [generate_row() for _ in range(80)]
    for row_id, (client_id, history) in enumerate(
        [*rows, *rows[:15], ("no-visits", "")]
    ):
        yield {"row_id": row_id, "client_id": client_id, "history": history}


def dictionary_files(dice: Dice):
    lines = [("broken", "page;category"), ("", "/;1"), ("007", "/;2")]
    for name, pages in (
        ("main", PAGES),
        ("revised", [*PAGES[1:], "/new"]),
        ("a/b=é", PAGES),
    ):
        lines += [
            (name, invalid_line)
            for invalid_line in ("", "/new", "/new;;1", "page;category")
        ]
        for page in pages * 2:
            lines.append(
                (
                    name,
                    f"{page};{dice.choice(CATEGORIES)}" + dice.choice(["", ";", ";x"]),
                )
            )
            lines.append((name, f"{page};{dice.choice(BAD_INTEGERS[:6])}"))
    for line_no, (name, line) in enumerate(lines):
        file_name = dice.choice(["map-2", "map-10", "Map", "_map é"])
        yield {
            "line_no": line_no,
            "dictionary": name,
            "file_name": file_name,
            "line": line,
        }


def score_archive(dice: Dice):
    for line_no in range(160):
        scores = [dice.choice(["0.0", "1.0", "2.0", "5.0", "9.0"]) for _ in range(9)]
        scores += [
            "3.0",
            *["0.0"] * 90,
            dice.rarely(EDGE_CASE_NUMBERS + BAD_NUMBERS, "1.0", 0.4),
        ]
        line = dice.joined(";", [dice.client().replace("\n", ""), *scores])
        yield {
            "line_no": line_no,
            "file_name": "scores",
            "line": dice.rarely(["", ";;"], line),
        }


def campaign_responses(dice: Dice):
    for contact_id in range(200):
        campaign = dice.choice(["renewal", "upgrade", "upgrade", "ignored"])
        yield {
            "contact_id": contact_id,
            "client_id": dice.rarely(
                [None, "stranger", "client-2"], dice.client(), 0.3
            ),
            "campaign": campaign,
            "sent_on": dice.day(),
            "responded": dice.choice([campaign != "ignored", False, None]),
        }


def advertisers(dice: Dice):
    columns = ["advertiser", "activity", "dictionary", "as_of", *SIZE_COLUMNS]
    for row in [
        ("defaults", "browse", "main", "20/09/2013", None, None, None, None),
        ("o'brien/${x}", "browse", "a/b=é", "1/9/2013", 1000, 1, 2, 1),
        ("wide", "browse", "revised", "21/9/2013", 1, 1, 1, 101),
        ("other-kind", "Browse", "main", "20/09/2013", 4, 2, 1, 100),
        ("no-pages", "browse", "broken", "20/09/2013", 4, 2, 1, 100),
        ("no-dictionary", "browse", None, "20/09/2013", 4, 2, 1, 100),
        ("bad-date", "browse", "main", "31/09/2013", 4, 2, 1, 100),
        ("too-wide", "browse", "main", "20/09/2013", 4, 2, 1, 1001),
    ]:
        yield dict(zip(columns, row))


def events(dice: Dice):
    edge_case_props = [
        None,
        "{}",
        '{"k": 007}',
        '{"k": 2147483647}',
        '{"k": %s}' % ("9" * 30),
        "٣ 5 6",
    ]
    for _ in range(200):
        yield {
            "event_id": dice.randint(-20, 20),
            "ts": dice.nullable(
                datetime(2024, 1, 31) - timedelta(hours=dice.randint(-30, 800))
            ),
            "user_id": dice.nullable(dice.randint(-2, 8)),
            "props": dice.rarely(
                edge_case_props, f'{{"k": {dice.choice([0, 1, 99, 100])}}}', 0.3
            ),
        }


TABLE_GENERATORS = (
    store_cells,
    page_hits,
    client_records,
    partner_rows,
    dictionary_files,
    score_archive,
    campaign_responses,
    advertisers,
    events,
)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write each table to ``output_dir`` as Parquet, with its rows in random order."""
    for generate_rows in TABLE_GENERATORS:
        rng = Dice(seed)
        rows = list(generate_rows(rng))
        rng.shuffle(rows)
        columns = {
            name: pa.array([row[name] for row in rows], COLUMN_TYPES.get(name))
            for name in rows[0]
        }
        pq.write_table(
            pa.table(columns), output_dir / f"{generate_rows.__name__}.parquet"
        )
