"""Input table builders for tests. All customers, payment tokens, sales and data quality issues are synthetic."""

import random
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillcast.sources.schemas import (
    FEED_COLUMNS,
    LINE_COLUMNS,
    SETTING_COLUMNS,
    SHORT_NAMES,
    TRAIT_COLUMNS,
    TRAITS,
)

RUN_DATE = date(2022, 9, 30)
SHARED_TOKEN = "00000000042"
EDGE_CASE_STRINGS = [
    "",
    " ",
    "007",
    "7",
    "007 ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "back\\slash",
    "null",
]
EDGE_CASE_STRINGS += ["é", "é", "\U0001f600", "ｚ"]
INVALID_NUMBERS = [None, "", " ", "NaN", "Infinity", "-inf", "N/A", "$2.49", "1,5"]
INVALID_NUMBERS += ["1d", "2f", "0x1p3", "1e999", "\t1", "1 2"]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULT_RUN_CONFIG = {
    "daypart_name": "All",
    "time_decay_factor": "0",
    "product_universe_size": "125",
    "run_date": "9/30/2022",
    "measure_accuracy": "1",
    "content_filtering_ratio": "0.5",
    "new_items_only": "0",
    "specific_product": "",
    "specific_cluster": "",
    "date_training_cutoff": "9/30/2022",
}


def make_order_line(
    customer_id,
    order_id,
    order_date,
    item_id="A",
    line_no=1,
    gross_sales="1.00",
    **overrides,
) -> dict:
    """Build an order line keyed by the library's short column names. ``order_date`` may be an MM-DD string in 2022."""
    if isinstance(order_date, str):
        order_date = date.fromisoformat(f"2022-{order_date}")
    return {
        "customer_id": customer_id,
        "order_id": order_id,
        "line_no": line_no,
        "order_date": order_date,
        "daypart": "Lunch",
        "item_id": item_id,
        "modifier_code": "N/A",
        "quantity_text": "1",
        "price_text": gross_sales,
        "gross_sales": None if gross_sales is None else Decimal(gross_sales),
    } | overrides


def make_feed_record(delivery_id: int, hour_offset: int, order_line: dict) -> dict:
    """Build a feed record for an order line, sent ``hour_offset`` hours after the start of 2023."""
    return order_line | {
        "delivery_id": delivery_id,
        "sent_at": datetime(2023, 1, 1) + timedelta(hours=hour_offset),
    }


def item(item_id, *traits: str, **overrides) -> dict:
    """Build a row of the product traits table."""
    return (
        {"item_id": item_id}
        | {trait: int(trait in traits) for trait in TRAITS}
        | overrides
    )


def run(name: str, **overrides) -> list[dict]:
    """Build the settings rows for one run, applying ``overrides`` to the defaults."""
    return [
        {"run_name": name, "setting_field": setting, "setting_value": value}
        for setting, value in (DEFAULT_RUN_CONFIG | overrides).items()
    ]


def write_table(path: Path, rows: list[dict], columns: dict[str, str]) -> None:
    """Write rows as one Parquet file with the warehouse's column names."""
    path.parent.mkdir(parents=True, exist_ok=True)
    arrays = {
        name: pa.array(
            [row.get(SHORT_NAMES.get(name, name)) for row in rows],
            ARROW_TYPES[data_type],
        )
        for name, data_type in columns.items()
    }
    pq.write_table(pa.table(arrays), path)


@dataclass
class ShopDataset:
    """In-memory rows for the four input tables."""

    lines: list[dict] = field(default_factory=list)
    traits: list[dict] = field(default_factory=list)
    feed: list[dict] = field(default_factory=list)
    settings: list[dict] = field(default_factory=list)

    def write(self, data_dir: Path) -> str:
        write_table(data_dir / "pos_lines.parquet", self.lines, LINE_COLUMNS)
        write_table(data_dir / "product_traits.parquet", self.traits, TRAIT_COLUMNS)
        write_table(data_dir / "pos_feed.parquet", self.feed, FEED_COLUMNS)
        write_table(data_dir / "run_settings.parquet", self.settings, SETTING_COLUMNS)
        return str(data_dir)


def _orders(rng: random.Random, item_ids: list[str]) -> list[dict]:
    customers = [
        *EDGE_CASE_STRINGS,
        *(f"{number:011d}" for number in range(100, 150)),
        None,
    ]
    visits = [(SHARED_TOKEN, rng.randrange(365), item_ids) for _ in range(350)]
    for customer in customers:
        favourites, interval_days = rng.sample(item_ids, 5), rng.choice(
            [9, 16, 30, 45, 80, 400]
        )
        days = range(
            rng.randrange(320), rng.choice([200, 365, 365, 365]), interval_days
        )
        visits += [
            (customer, day + rng.randrange(3), favourites + rng.sample(item_ids, 1))
            for day in days
        ]
    rng.shuffle(visits)
    lines = []
    for order_id, (customer, day, candidate_items) in enumerate(visits):
        daypart = rng.choice(
            ["Breakfast", "Breakfast", "Lunch", "Lunch", "Dinner", "BREAKFAST", None]
        )
        for line_no in range(1, rng.randint(2, 5)):
            quantity = rng.choice(
                ["1", "1", "1", "2", " 1 ", "0", "-1", "0.125", "1e1"]
            )
            price = rng.randint(0, 900) / 100
            line = make_order_line(
                customer,
                order_id,
                date(2022, 1, 1) + timedelta(day),
                rng.choice(candidate_items),
                line_no,
            )
            amounts = {
                "price_text": f"{price:.2f}",
                "gross_sales": Decimal(f"{float(quantity) * price + 0:.2f}"),
            }
            lines.append(
                line
                | amounts
                | {"quantity_text": quantity, "daypart": daypart, "actpromoqty": 0}
            )
    return lines


def _random_defect(rng: random.Random) -> dict:
    return rng.choice(
        [
            {"quantity_text": rng.choice(INVALID_NUMBERS)},
            {"price_text": rng.choice(INVALID_NUMBERS)},
            {"modifier_code": rng.choice(["M1", "n/a", "N/A ", "", None])},
            {"item_id": rng.choice(["unlisted", "i001", "I001 ", None])},
            {
                "order_date": rng.choice(
                    [
                        None,
                        RUN_DATE,
                        RUN_DATE + timedelta(1),
                        date(2022, 10, 20),
                        date(2022, 3, 1),
                    ]
                )
            },
            {"customer_id": rng.choice([None, "007", SHARED_TOKEN])},
            {"gross_sales": None},
            {"acttax": Decimal("0.10")},
            {"actpromoqty": None, "actmodqty": 0},
            {},
        ]
    )


def make_dirty_dataset(seed: int = 1) -> ShopDataset:
    """Generate a year of sales with every defect type, more items than the product universe size and one skewed payment token."""
    rng = random.Random(seed)
    item_ids = [*EDGE_CASE_STRINGS, *(f"I{number:03d}" for number in range(130))]
    traits = [
        item(item_id, *rng.sample(TRAITS[:9], 3))
        for item_id in [*item_ids, "never sold", "cash only", "autumn special"]
    ]
    traits += [
        traits[20],
        item("I001", "egg"),
        item("I002", food=None),
        item(None, "food"),
    ]

    lines = [
        row | _random_defect(rng) if rng.random() < 0.1 else row
        for row in _orders(rng, item_ids)
    ]
    lines += [row | _random_defect(rng) for row in rng.sample(lines, 200)] + [
        lines[0]
    ] * 50
    lines += [
        make_order_line(None, -1, "05-05", "cash only", gross_sales="90000.00"),
        make_order_line("007", -2, "11-11", "autumn special"),
    ]
    lines += [make_order_line("corrected away", -3, "06-06", "I003")]
    lines += [
        make_order_line("7", -4, "02-02", "I004"),
        make_order_line("7", -4, "02-02", "I005", line_no=65),
    ]
    rng.shuffle(lines)

    corrections = [row | _random_defect(rng) for row in rng.sample(lines, 80) * 2]
    january_customers = ["newcomer", "007", SHARED_TOKEN, None]
    january_lines = [
        make_order_line(
            january_customers[order % 4],
            10_000 + order,
            date(2023, 1, 1 + order % 3),
            rng.choice(item_ids),
            line_no,
        )
        for order in range(20)
        for line_no in (1, 2)
    ]
    feed_lines = [
        *corrections,
        *january_lines,
        january_lines[0] | {"item_id": "I009"},
        make_order_line("newcomer", -3, "06-07", "I003"),
    ]
    feed = [
        make_feed_record(delivery_id, rng.choice([0, 30, 30, 80]), row)
        for delivery_id, row in enumerate(feed_lines)
    ]
    feed += rng.sample(feed, 20)
    rng.shuffle(feed)
    return ShopDataset(lines, traits, feed)
