"""Synthetic input tables, sampled from small pools of edge-case values to force collisions.

All data is generated for the tests, including the deliberately corrupted CSV text.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from stockloom.layout import CATALOG_COLUMNS, CATALOG_HEADERS
from tests.support import SIZES

# Just before the daylight saving time gap in the session time zone.
START_TIME = datetime(2024, 3, 10, 1, 50)

FEED_IDS = [1, 1, 1, 2, 2, 3, -4, 2**40]
STYLE_CODES = [
    "AB1",
    "ab1",
    "AB2",
    "AB12",
    "BA1",
    "C",
    "MQ-1",
    "mq-2",
    "É7",
    "é7",
    "straße",
    "007",
]
STYLE_CODES += [
    "ＡＢ",
    "\U0001f600B1",
    "Z,1",
    'Q"1',
    "#9",
    "AB1-S",
    "K\\",
    "L\r\n1",
    "",
]
STYLE_ANNOTATIONS = [""] * 12 + [
    "(x)",
    " (x)",
    "(a)b(c)",
    "(open",
    "()",
    "(a\nb)",
    "(a\rb)",
    "\t",
    "\xa0",
    "-",
]
STYLE_PADDING = [""] * 12 + [" ", "\u3000", "(n) ", "\ufeff"]
QUANTITIES = [
    None,
    None,
    None,
    "",
    "",
    "0",
    "0",
    "1",
    "2",
    "2",
    "3",
    "5",
    "5",
    "40",
    "4000",
    "-2",
]
EDGE_CASE_QUANTITIES = [
    "n/a",
    " ",
    "2.5",
    ".5",
    "3.",
    "1e2",
    "+4",
    " 7\t",
    "4\xa0",
    "-0",
    "NaN",
    "inf",
]
EDGE_CASE_QUANTITIES += ["5d", "1,200", "1e999", "１", "0x1F", "1e-3", "6\n"]
HANDLES = [
    None,
    "",
    "a",
    "A",
    "b",
    "c ",
    "#d",
    "e,f",
    'g"',
    "h\ni",
    "\uffee",
    "\U00010000",
]
HANDLES += [f"h{number}" for number in range(25)]
FLAGS = ["TRUE"] * 6 + ["FALSE"] * 2 + ["true", " TRUE", "", None]
LOG_TIMES = ["2024-03-10 02:30:00", "2024-03-10 03:00:05", "2024-01-02 03:04:05"] * 2
LOG_TIMES += [
    None,
    "",
    "2024-02-30 00:00:00",
    "2024-1-2 03:04:05",
    "2024-01-02T03:04:05",
]
MESSAGES = (
    ["Started app"] * 3 + ["Finished app"] * 4 + ["Started export", "started app", None]
)


def generate_edge_case_tables(seed=1):
    """Generate rows for every input table. Streaming tables are sorted by arrival time."""
    generator = _RandomRowGenerator(seed)
    catalog = [
        {"row_ord": n, "feed_id": generator.feed(5)} | generator.listing()
        for n in generator.ids(260)
    ]
    sheet = [
        {"row_ord": n, "feed_id": generator.feed(6)} | generator.line()
        for n in generator.ids(200)
    ]
    return {
        "feeds": [
            {"feed_id": 1, "wholesaler_id": 7, "location_name": 'Yard, "back"\r\nrow'},
            {"feed_id": 2, "wholesaler_id": 7, "location_name": ""},
            {"feed_id": 3, "wholesaler_id": None, "location_name": " 倉庫 "},
            {"feed_id": 5, "wholesaler_id": 7, "location_name": None},
            {"feed_id": 6, "wholesaler_id": 8, "location_name": "SKU"},
            {"feed_id": 9, "wholesaler_id": 8, "location_name": "Idle"},
        ],
        "stock_sheet": sheet,
        "shop_catalog": catalog,
        "stock_history": generator.delivered(generator.history()),
        "tab_files": generator.delivered(
            [generator.file(n) for n in generator.ids(120)]
        ),
        "shop_levels": [generator.reading(n) for n in generator.ids(300)],
        "catalog_edits": generator.delivered(
            [generator.edit(n, catalog[:40]) for n in generator.ids(260)]
        ),
        "refresh_requests": generator.delivered(
            [generator.flag_write(n) for n in generator.ids(500)]
        ),
        "run_log": [generator.log_entry(n) for n in generator.ids(300)],
        "match_reviews": [generator.review(n) for n in generator.ids(80)],
    }


class _RandomRowGenerator(random.Random):
    def ids(self, count):
        return self.sample(range(-count, 20 * count), count)

    def feed(self, *extra_ids):
        return self.choice([*FEED_IDS, *extra_ids])

    def time(self, num_steps, **step):
        return START_TIME + self.randrange(num_steps) * timedelta(**step)

    def delivered(self, rows):
        with_duplicates = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(with_duplicates)
        return sorted(with_duplicates, key=lambda row: row["received_at"])

    def delay(self, limit):
        edge_case_delays = [
            limit,
            limit + timedelta(microseconds=1),
            30 * limit,
            -limit,
            limit / 2,
        ]
        return self.choice([timedelta(0)] * 5 + edge_case_delays)

    def style(self):
        if self.random() < 0.04:
            return None
        return (
            self.choice(STYLE_PADDING)
            + self.choice(STYLE_CODES)
            + self.choice(STYLE_ANNOTATIONS)
        )

    def sku(self):
        style = self.style()
        suffix = self.choice(["-"] * 8 + ["_", " "]) + self.choice(
            [*SIZES, "S", "M", "RED"]
        )
        return style if not style or self.random() < 0.1 else style + suffix

    def count(self):
        return self.choice(EDGE_CASE_QUANTITIES if self.random() < 0.1 else QUANTITIES)

    def line(self):
        sold_out = self.random() < 0.3
        cells = {
            size: self.choice([None, "0"]) if sold_out else self.count()
            for size in SIZES
        }
        one_size = self.count() if self.random() < 0.4 else None
        return {
            "style_no": self.style(),
            "size_f": one_size,
            **cells,
            "total": self.count(),
        }

    def listing(self):
        option_names = [None, "", "Size", " size", "Color"]
        option_values = [None, "", "S", "s", "M", "0\r"]
        cells = {
            name: self.choice(option_names if "name" in name else option_values)
            for name in CATALOG_COLUMNS
        }
        title = self.choice([None, "", "Tee", "tee", "Top"])
        return cells | {
            "handle": self.choice(HANDLES),
            "title": title,
            "sku": self.sku(),
        }

    def history(self):
        rows = []
        for feed_id in sorted({*FEED_IDS, 6}):
            sheet = []
            for day in sorted(self.sample(range(20), 1 if feed_id == 3 else 9)):
                counted_at = START_TIME + timedelta(
                    days=day, minutes=self.choice([0, 30])
                )
                if self.random() < 0.8 or not sheet:
                    sheet = [
                        self.line() for _ in range(self.choice([1, 15, 30, 30, 31]))
                    ]
                for cells in self.sample(sheet, len(sheet)):
                    received_at = counted_at + self.delay(timedelta(hours=24))
                    timestamps = {"counted_at": counted_at, "received_at": received_at}
                    rows.append({"feed_id": feed_id} | timestamps | cells)
        return [
            {"row_ord": n} | row
            for n, row in zip(self.ids(len(rows)), rows, strict=True)
        ]

    def file(self, file_id):
        tab = self.choice(["stock", "catalog"])
        if tab == "stock":
            sizes = self.sample(
                ["S", "m", "xl ", "37,5", '32"', "2-3Y", "M"], self.randrange(4)
            )
            header = ["STYLE NO", "SIZE F", *sizes, "TOTAL"]
            records = [
                list(self.line().values())[: len(header)]
                for _ in range(self.randrange(30))
            ]
        else:
            columns = self.sample(CATALOG_COLUMNS, self.choice([8, 9, 9]))
            header = [*(CATALOG_HEADERS[name] for name in columns), "quantity"]
            listings = [self.listing() for _ in range(self.randrange(30))]
            records = [[listing[name] for name in columns] for listing in listings]
        header = self.choice(
            [header] * 12 + [header[::-1], [*header, ""], header[:2] + header[1:]]
        )
        records += self.choice([[]] * 6 + [[["short"]], [[""]], [[]], [["long"] * 12]])
        return {
            "file_id": file_id,
            "feed_id": self.feed(*range(10, 16)),
            "tab_name": self.choice([tab] * 12 + ["Stock", None]),
            "received_at": self.time(6, hours=1),
            "csv_text": self.damaged(self.csv_text([header, *records])),
        }

    def csv_text(self, records):
        lines = []
        for record in records:
            buffer = io.StringIO()
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, quoting=quoting).writerow(record)
            lines.append(buffer.getvalue().removesuffix("\r\n"))
        line_ending = self.choice(["\n", "\r\n"])
        return (
            self.choice(["", "", "\ufeff", line_ending])
            + line_ending.join(lines)
            + self.choice(["", line_ending])
        )

    def damaged(self, text):
        position = self.randrange(len(text))
        corrupted = [
            text[:position] + chars + text[position:] for chars in ('"', "\r", '""')
        ]
        return self.choice(
            [text] * 24 + corrupted + [None, "\ufeff\r\n\n", text + "\r", " "]
        )

    def reading(self, level_id):
        return {
            "level_id": level_id,
            "feed_id": self.feed(5),
            "sku": self.sku(),
            "available": self.choice([None, -1, 0, 2, 5, 40]),
            "updated_at": self.time(3, minutes=20),
        }

    def edit(self, edit_id, catalog_lines):
        target = self.choice(catalog_lines)
        renamed = target | {
            "sku": self.choice(["R1", "r1 ", "R2", "R3", "R4", "R5", "", None])
        }
        return self.choice([target, renamed, renamed, self.listing()]) | {
            "edit_id": edit_id,
            "feed_id": self.choice([target["feed_id"]] * 9 + [6]),
            "row_ord": target["row_ord"],
            "is_delete": self.random() < 0.15,
            "edited_at": self.time(12, minutes=10),
            "received_at": self.time(50, hours=1),
        }

    def flag_write(self, request_id):
        set_at = self.time(500, seconds=30) + timedelta(
            microseconds=self.choice([0, 0, 0, 1])
        )
        return {
            "request_id": request_id,
            "feed_id": self.feed(5, 6),
            "flag": self.choice(FLAGS),
            "set_at": set_at,
            "received_at": set_at + self.delay(timedelta(hours=1)),
        }

    def log_entry(self, row_ord):
        return {
            "row_ord": row_ord,
            "feed_id": self.feed(6, *range(20, 30)),
            "job_key": self.choice([None, 1, 8, 9, 37]),
            "start_time": self.choice(LOG_TIMES),
            "end_time": self.choice(LOG_TIMES),
            "message": self.choice(MESSAGES),
        }

    def review(self, review_id):
        return {
            "review_id": review_id,
            "feed_id": self.feed(),
            "stock_sku": self.sku(),
            "catalog_sku": self.sku(),
            "proposed_at": self.time(20, days=-1),
            "same_item": self.choice([True, False, None]),
        }
