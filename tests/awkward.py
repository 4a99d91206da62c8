"""Generate a small synthetic extract with a high proportion of edge cases.

It contains many nulls, ties, duplicate keys, extreme integers and dates, and strings that are hard to parse.
"""

from __future__ import annotations

import datetime as dt
import random

from quayside.schemas import CORE_DATASETS, Dataset
from tests.support import timestamp_at

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

REGIONS = ["NA", "EU", "LATAM", "APAC", "na", "NA ", ""]
PLANTS = [None, "EU-1", "EU-2", "NA-1", "APAC-1", "eu-1", ""]
PRODUCTS = [
    "A",
    "a",
    ' can, 12" \\ tall ',
    "two\r\nlines\n",
    "café",
    "café",
    "～",
    "\U0001f96b",
]
SLA_DAYS = [None, -1, 2, 5, 5, 5]
LEAD_TIMES = [None, None, -70, -2, 0, 1, 2, 3, 5, 6, 8, 13, 400]

# Short date ranges around a slice boundary, a year end, a leap day, the models' cutoff and the epoch.
DAYS = [
    dt.date.fromisoformat(start) + dt.timedelta(days=offset)
    for start in (
        "1969-12-29",
        "2023-03-29",
        "2023-12-29",
        "2024-02-26",
        "2024-06-27",
        "2024-09-28",
    )
    for offset in range(6)
]


def _random_order_row(rng: random.Random) -> tuple:
    order_date = rng.choice(DAYS)
    requested_date, delivery_date = (
        None if days is None else order_date + dt.timedelta(days=days)
        for days in (rng.choice(SLA_DAYS), rng.choice(LEAD_TIMES))
    )
    return (
        2**40 + rng.randrange(1500),
        rng.choice([*REGIONS, "NA", "EU", None, "MARS"]),
        rng.choice([*PRODUCTS, "A", "A", "A", None, "unknown"]),
        order_date,
        requested_date,
        dt.date.max if rng.random() < 0.003 else delivery_date,
        rng.choice([None, -3, 0, 1, 7, 7, 250, INT_MAX]),
    )


def _random_production_row(rng: random.Random) -> tuple:
    quantities = [None, 0, 1, 8, 40, 41, -8, INT_MAX, INT_MIN]
    capacities = [None, 0, 8, 40, 16_000, -8, INT_MAX, INT_MIN]
    site = rng.choice(REGIONS), rng.choice(PRODUCTS)
    return (
        rng.choice(DAYS),
        rng.choice(PLANTS),
        *site,
        rng.choice(quantities),
        rng.choice(capacities),
    )


def _random_inventory_row(rng: random.Random) -> tuple:
    region = rng.choice(REGIONS)
    product = rng.choice(PRODUCTS)
    stock = rng.choice(
        [
            None,
            None,
            None,
            INT_MIN,
            -20,
            -5,
            0,
            1,
            25,
            50,
            75,
            100,
            105,
            120,
            200,
            INT_MAX,
        ]
    )
    capacity = rng.choice([None, None, INT_MIN, -10, 0, 100, 100, 100, 100, INT_MAX])
    return (
        rng.choice(DAYS),
        region,
        product,
        7 if (region, product) == ("APAC", "A") else stock,
        capacity,
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 30
    rng.shuffle(all_rows)
    return all_rows


def _generate_change_feed(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return _with_duplicates(
        rng,
        [
            (update_id, timestamp_at(rng.randrange(3)), *row)
            for update_id, row in enumerate(rows)
        ],
    )


def _generate_csv_text(rng: random.Random, dataset: Dataset, rows: list[tuple]) -> str:
    """Render rows as CSV in a random dialect, corrupting about half of the files at a random position."""
    header = rng.sample([*dataset.columns, "remark"], k=len(dataset.columns) + 1)
    quote_all = rng.random() < 0.3

    def format_field(value) -> str:
        text = "" if value is None else str(value).replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or "," in text or '"' in text
            else text
        )

    records = [
        {
            name: value
            for name, value in zip(dataset.columns, row)
            if rng.random() > 0.03
        }
        for row in rows
    ]
    lines = [header, *([record.get(name) for name in header] for record in records)]
    text = rng.choice(["\n", "\r\n", "\n\n"]).join(
        ",".join(map(format_field, line)) for line in lines
    )
    if rng.random() < 0.6:
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(['"', ",", " ", "9", "-", "\n", "\r", "+", "٣", ".0", '""'])
            + text[position:]
        )
    return text + rng.choice(["", "\n", "\r\n"])


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    row_factories = {
        "orders": _random_order_row,
        "production": _random_production_row,
        "inventory": _random_inventory_row,
    }
    tables = {
        name: _with_duplicates(rng, [make_row(rng) for _ in range(2000)])
        for name, make_row in row_factories.items()
    }
    tables["order_updates"] = _generate_change_feed(
        rng, [_random_order_row(rng) for _ in range(500)]
    )
    tables["inventory_updates"] = _generate_change_feed(
        rng, [_random_inventory_row(rng) for _ in range(500)]
    )
    csv_files = [
        (
            dataset.name,
            _generate_csv_text(
                rng,
                dataset,
                [
                    row_factories[dataset.name](rng)
                    for _ in range(rng.choice([0, 1, 5, 60]))
                ],
            ),
        )
        for dataset in CORE_DATASETS * 80
    ]
    csv_files += [
        ("orders", ""),
        ("inventory", "\r\n\n"),
        ("Orders", csv_files[0][1]),
        ("returns", "a,b\n1,2"),
        *csv_files[:9],
    ]
    tables["export_files"] = [
        (file_id, name, f"{file_id}.csv", text)
        for file_id, (name, text) in enumerate(csv_files)
    ]
    return tables
