"""Synthetic feeds covering the edge cases the schemas allow; all corrupted text here is synthetic test data.

One skewed order id accounts for a third of the order rows and a third of the deliveries. Sequence order differs
from arrival order, timestamps are coarse-grained to produce ties and exact boundary values, and every column has
nulls and malformed values.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from dockledger.feeds import DELIVERIES, ORDERS, Feed
from tests.support import write_feeds

NUM_ROWS = 2400
SKEWED_ORDER_ID = "PO7"

_DAYS = [
    datetime.fromisoformat(start_date) + timedelta(days=offset)
    for start_date in (
        "2023-11-28",
        "2024-01-29",
        "2024-02-27",
        "2024-03-08",
        "2024-03-29",
    )
    for offset in range(5)
]
_EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "po12",
    "PO-12",
    "PO012",
    "PO12 ",
    "PO12\n",
    "ＰＯ12",
    "\U0001f4e6",
    "NA",
    "PO" + "9" * 18,
]
_EDGE_CASE_DATES = [
    None,
    "",
    "tbd",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 23:59:60",
    "9999-12-31",
    "2024-3-1",
    "2024-03-01",
    " 2024-03-01 10:00:00",
    "2024-03-01 10:00:00\n",
    "2024-03-01T10:00",
    "01.03.2024 10:00:00",
    "2024/03/01",
    "1677-12-31 23:59:59",
    "２０２４-03-01",
    "2024-03-10 02:30:00",
    "2023-06-01 00:00:00",
]
_STATUSES = [
    None,
    "",
    "Open",
    "OPEN",
    "created ",
    "\xa0Confirmed\r\n",
    "In Progress",
    "IN_PROGRESS",
    "CONFİRMED",
    "opne",
    "Late",
    "On Time",
    "ONTIME",
    "\tcomplete",
    "Completed",
    "delivred",
    "l\U0001f4e6te",
    '#a, "b" \\',
    "a\rb",
    "NA",
]
_FILE_NAMES = [
    "a.csv",
    "a.csv.1",
    "B b+%41.csv",
    "_late.csv",
    "sub/x=1.csv",
    "",
    "ｚ.csv",
    "\U0001f4e6.csv",
    "12",
]


class _FeedGenerator(random.Random):
    def mostly(
        self, default: object, alternatives: list, probability: float = 0.06
    ) -> object:
        return self.choice(alternatives) if self.random() < probability else default

    def later(self, timestamp: datetime) -> datetime:
        minutes = self.choice([0, 0, 10, 30, 60, 360, 1440, 2880, 10080, 43200, -1440])
        return timestamp + timedelta(
            minutes=minutes, seconds=self.mostly(0, [-1, 1], 0.2)
        )

    def placed(self, number: int) -> datetime:
        day = self.mostly(_DAYS[number**2 % 31 % len(_DAYS)], _DAYS, 0.3)
        return day + timedelta(minutes=self.choice([0, 10, 30, 360, 720]))

    def quantity(self) -> int | None:
        return self.mostly(
            self.choice([10, 10, 12, 15]), [None, 0, -10, 90, 4000, 10**15 - 1], 0.12
        )

    def order(self) -> dict:
        order_number = self.randrange(900)
        ordered_at = self.placed(order_number)
        due_at = ordered_at + timedelta(days=self.choice([-1, 0, 2, 2, 5]))
        return {
            "order_id": self.mostly(
                self.mostly(f"PO{order_number}", _EDGE_CASE_IDS),
                [SKEWED_ORDER_ID],
                1 / 3,
            ),
            "plant_id": self.mostly(f"P{order_number % 3}", [None, "", "p1"]),
            "supplier_id": self.mostly(
                f"S{order_number % 7}", [None, "", "ｚ", "\U0001f4e6", "a=b"], 0.1
            ),
            "material_id": self.mostly(f"M{order_number % 2}", [None, "", "M9"]),
            "order_date": self.mostly(str(ordered_at), _EDGE_CASE_DATES),
            "expected_delivery_date": self.mostly(str(due_at.date()), _EDGE_CASE_DATES),
            "quantity": self.quantity(),
            "status": self.mostly("Open", _STATUSES, 0.3),
            "updated_at": self.mostly(str(self.later(ordered_at)), _EDGE_CASE_DATES),
            "received_at": self.later(ordered_at),
        }

    def delivery(self) -> dict:
        order_number = self.randrange(1000)
        delivered_at = self.placed(order_number) + timedelta(
            days=self.choice([-1, 0, 1, 2, 3, 9])
        )
        return {
            "delivery_id": self.mostly(
                f"GR{self.randrange(20_000)}", [None, "", "GR7", "GR7", "GR7"]
            ),
            "order_id": self.mostly(
                self.mostly(f"PO{order_number}", [*_EDGE_CASE_IDS, "p o 5", "--"]),
                [SKEWED_ORDER_ID],
                0.4,
            ),
            "delivery_date": self.mostly(str(delivered_at), _EDGE_CASE_DATES),
            "delivered_quantity": self.quantity(),
            "delivery_status": self.choice(_STATUSES),
            "updated_at": self.mostly(str(self.later(delivered_at)), _EDGE_CASE_DATES),
            "received_at": self.later(delivered_at),
        }

    def feed(self, records: list[dict]) -> list[dict]:
        """Append duplicates of some records, then assign random ``seq`` values independent of arrival time."""
        for _ in range(len(records) // 8):
            original = self.choice(records[-200:])
            delay = timedelta(hours=self.choice([0, 20, 24, 25]))
            records.append({**original, "received_at": original["received_at"] + delay})
        seq_numbers = self.sample(range(-1000, 100_000), len(records))
        return [{**record, "seq": seq} for record, seq in zip(records, seq_numbers)]

    def field(self, value: object) -> str:
        text = (
            self.choice(["", "NA", "#N/A N/A"])
            if value is None
            else str(value).replace("\n", " ")
        )
        if isinstance(value, int):
            text = self.mostly(
                text,
                [f"{text}.0", f"{text}.5", f" {text}", f"+{text}", f"{text}0", "1e3"],
            )
        needs_quotes = '"' in text or "," in text or self.random() < 0.05
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def lines(self, feed: Feed, records: list[dict]) -> list[tuple]:
        malformed_header_lines = [
            ("broken.csv", 1, f'"{feed.key}'),
            ("broken.csv", 2, "x"),
        ]
        archive = [
            ("blank.csv", 1, " "),
            *malformed_header_lines,
            ("bare.csv", 0, feed.key),
        ]
        for file_index, file_name in enumerate(_FILE_NAMES):
            column_names = self.sample(
                [*feed.columns, "extra", feed.quantity, ""], len(feed.columns) + 3
            )
            header = [
                name for name in column_names if name != "updated_at" or file_index % 3
            ]
            lines = ["", "  "][: file_index % 3] + [
                self.choice(["", "\N{BOM}"]) + ",".join(map(self.field, header))
            ]
            for record in records[file_index :: 3 * len(_FILE_NAMES)]:
                line = ",".join(self.field(record.get(name, 1)) for name in header)
                malformed_lines = [
                    "",
                    "   ",
                    "\t",
                    line[:25],
                    f"{line},x",
                    f'{line}"',
                    f'"{line}',
                    f'"a"b{line}',
                ]
                lines.append(self.mostly(line, malformed_lines, 0.1))
            line_number_gap = 200_000 if file_index == 2 else 7
            archive += [
                (file_name, line_number_gap * min(i, 5) + i, line)
                for i, line in enumerate(lines)
            ]
        self.shuffle(archive)
        return archive


def write_edge_case_feeds(output_dir: Path, seed: int) -> str:
    generator = _FeedGenerator(seed)
    orders = generator.feed([generator.order() for _ in range(NUM_ROWS)])
    valid_fields = {
        "order_date": "2024-02-28 00:00:00",
        "expected_delivery_date": "2024-03-09",
        "quantity": 500,
    }
    orders.append(
        {
            **generator.order(),
            **valid_fields,
            "order_id": SKEWED_ORDER_ID,
            "seq": 100_000,
        }
    )
    deliveries = generator.feed([generator.delivery() for _ in range(NUM_ROWS)])
    return write_feeds(
        output_dir,
        orders,
        deliveries,
        generator.lines(ORDERS, orders),
        generator.lines(DELIVERIES, deliveries),
    )
