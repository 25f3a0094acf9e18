"""Small e-commerce test datasets. All rows, including the corrupted payloads, are synthetic."""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    **dict.fromkeys(
        ["ts", "arrived_at", "as_of", "starts_at", "ends_at"], _TIMESTAMP_TYPE
    ),
    **dict.fromkeys(
        ["version", "discount_bps", "priority", "rank", "partition_no"], pa.int32()
    ),
    **dict.fromkeys(
        [
            "event_type",
            "op",
            "category",
            "brand",
            "reason",
            "record_key",
            "payload",
            "arm",
        ],
        pa.string(),
    ),
    "in_stock": pa.bool_(),
    "dump_date": pa.date32(),
}
_RECORD_COLUMNS = "log_offset partition_no record_key payload arrived_at"
_TABLE_COLUMNS = {
    "clickstream": "event_id ts user_id product_id event_type value_cents arrived_at",
    "product_change": "product_id version ts op category brand price_cents in_stock arrived_at",
    "promo_rule": "rule_id version ts op category brand min_price_cents discount_bps priority"
    " starts_at ends_at arrived_at",
    "catalog_dump": "product_id dump_date category brand price_cents in_stock",
    "recommendation_log": "user_id as_of rank product_id score reason price_cents rule_id"
    " final_price_cents batch_id",
    "promo_trial": "purchase_id ts product_id arm",
    "clickstream_wire": _RECORD_COLUMNS,
    "product_change_wire": _RECORD_COLUMNS,
    "promo_rule_wire": _RECORD_COLUMNS,
}

TICK = timedelta(microseconds=1)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file with the table's schema; missing values become null."""
    columns = _TABLE_COLUMNS[table].split()
    schema = pa.schema(
        [(name, _COLUMN_TYPES.get(name, pa.int64())) for name in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write all tables to `folder` and return its path; omitted tables are written empty."""
    for table in _TABLE_COLUMNS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_table(data_dir: str, table: str) -> list[dict]:
    """Read a table from `data_dir` as a list of row dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def event(event_id, ts, user_id=1, product_id=1, event_type="view", **others) -> dict:
    """Build a clickstream event whose arrival time defaults to its event time."""
    row = {"event_id": event_id, "ts": ts, "user_id": user_id, "product_id": product_id}
    return {
        **row,
        "event_type": event_type,
        "value_cents": None,
        "arrived_at": ts,
        **others,
    }


def change(product_id, version, ts, op="upsert", **others) -> dict:
    """Build a product change record, defaulting to in stock at 1000 cents."""
    row = {"product_id": product_id, "version": version, "ts": ts, "op": op}
    listing = {
        "category": "toys",
        "brand": "Acme",
        "price_cents": 1000,
        "in_stock": True,
    }
    return {**row, **listing, "arrived_at": ts, **others}


def rule(rule_id, version, ts, op="upsert", **others) -> dict:
    """Build a promo rule change record, defaulting to 10% off all products all year."""
    row = {"rule_id": rule_id, "version": version, "ts": ts, "op": op}
    terms = {
        "category": None,
        "brand": None,
        "min_price_cents": 0,
        "discount_bps": 1000,
    }
    campaign = {"priority": 1, "starts_at": at(), "ends_at": at(days=366)}
    return {**row, **terms, **campaign, "arrived_at": ts, **others}


def make_impression(user_id, batch_id, rank, product_id, as_of, **others) -> dict:
    """Build a log row for a published recommendation."""
    row = {"user_id": user_id, "as_of": as_of, "rank": rank, "product_id": product_id}
    pricing = {"price_cents": 1000, "rule_id": None, "final_price_cents": 1000}
    return {
        **row,
        "score": 1,
        "reason": "trending",
        **pricing,
        "batch_id": batch_id,
        **others,
    }


def make_record(log_offset, row: dict, **others) -> dict:
    """Build a topic record with `row` as its JSON payload, serializing timestamps in UTC+02:00."""
    tz = timezone(timedelta(hours=2))
    fields = {
        name: value.astimezone(tz).isoformat() if isinstance(value, datetime) else value
        for name, value in row.items()
        if name != "arrived_at"
    }
    metadata = {"log_offset": log_offset, "partition_no": 0, "record_key": None}
    return {
        **metadata,
        "payload": json.dumps(fields),
        "arrived_at": row["arrived_at"],
        **others,
    }


class _RandomValueGenerator(random.Random):
    """Samples from small value sets so that ties and exact boundary values occur often."""

    users = [7] * 5 + [-3, 0, 1, 2, 3, 4, 5, 2**62]
    products = [101] * 4 + [-1, 0, 1, 2, 3, 4, 5, 6, 8, 9, 2**62]
    names = [
        "toys",
        "toys",
        "toys",
        "Toys",
        "toys ",
        "",
        "caf\u00e9",
        "cafe\u0301",
        None,
    ]
    delays = [timedelta(0)] * 8 + [
        timedelta(minutes=10),
        timedelta(minutes=10) + TICK,
        timedelta(minutes=-2),
        timedelta(hours=6),
        timedelta(days=-4),
        timedelta(days=9),
    ]

    def time(self, first_day: int = 16, step_hours: int = 3) -> datetime:
        hours = self.randrange(0, (32 - first_day) * 24, step_hours) + self.choice(
            [0, 0, 0, 1]
        )
        return at(days=first_day, hours=hours) + self.choice([0, 0, 0, 1, -1]) * TICK

    def listing(self) -> dict:
        return {
            "category": self.choice(self.names),
            "brand": self.choice(self.names),
            "price_cents": self.choice(
                [None, -999, 0, 900, 901, 1000, 1000, 1100, 10**15 + 7]
            ),
            "in_stock": self.choice([True, True, True, False, False, None]),
        }

    def event(self, event_id: int) -> dict:
        ts = self.time()
        event_type = self.choice(
            ["view"] * 4 + ["click"] * 3 + ["purchase"] * 2 + ["VIEW", "search"]
        )
        user_id = self.choice(self.users)
        product_id = self.choice([*self.products, None])
        if event_type == "purchase" and user_id in (1, 2, 3):
            event_type = "click"
        value = self.choice([None, -5, 100])
        arrived_at = ts + self.choice(self.delays)
        return event(
            event_id,
            ts,
            user_id,
            product_id,
            event_type,
            value_cents=value,
            arrived_at=arrived_at,
        )

    def op(self) -> str:
        return self.choice(["upsert"] * 9 + ["delete", "UPSERT"])

    def change(self, product_id: int, version: int) -> dict:
        ts = self.time(first_day=9, step_hours=48)
        arrived_at = ts + self.choice(self.delays)
        return change(
            product_id, version, ts, self.op(), **self.listing(), arrived_at=arrived_at
        )

    def rule(self, rule_id: int, version: int) -> dict:
        ts, start = (self.time(first_day=9, step_hours=48) for _ in range(2))
        terms = {
            "category": self.choice([None, None, "toys", ""]),
            "brand": self.choice([None, None, "toys", "caf\u00e9"]),
            "min_price_cents": self.choice([None, -1000, 0, 0, 0, 901, 1000]),
            "discount_bps": self.choice(
                [None, -1, 0, 333, 333, 333, 5000, 5000, 10000, 10001]
            ),
            "priority": self.choice([None, -1, 1, 1, 1, 1, 2]),
            "starts_at": self.choice([None, *[start] * 9]),
            "ends_at": self.choice(
                [None, *(start + timedelta(days=n) for n in (-2, 2, 4, 8, 30))]
            ),
        }
        arrived_at = ts + self.choice(self.delays)
        return rule(rule_id, version, ts, self.op(), **terms, arrived_at=arrived_at)

    def published_list(self, batch_id: int) -> list[dict]:
        user_id = self.choice(self.users)
        as_of = self.time()
        return [
            make_impression(
                user_id,
                batch_id,
                rank,
                self.choice(self.products),
                as_of,
                score=self.choice([-4, 9, 2**63 - 1]),
                reason=self.choice(["cooccurrence", "trending", 'Odd "reason"\n']),
                price_cents=self.choice([None, 1000]),
                rule_id=self.choice([None, 2**40]),
            )
            for rank in range(1, self.randint(2, 8))
        ]

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(with_duplicates, len(with_duplicates))

    def topic(self, rows: list[dict]) -> list[dict]:
        """Build topic records with offsets out of arrival order and some corrupted payloads."""
        offsets = self.sample([*range(-70, len(rows)), 2**40], len(rows))
        records = []
        for offset, row in zip(offsets, rows, strict=True):
            valid_payload = make_record(offset, row)["payload"]
            corrupted_payloads = [
                None,
                "",
                "{}",
                "[]",
                valid_payload[:-3],
                f"{valid_payload} x",
                valid_payload.replace("-01-", "-13-"),
            ]
            records.append(
                make_record(
                    offset,
                    row,
                    partition_no=self.choice([0, 0, 0, 0, 1, 2]),
                    record_key=self.choice([None, "10", "9", "\uff5e", "\U0001f9fa"]),
                    payload=(
                        self.choice(corrupted_payloads)
                        if self.random() < 0.1
                        else valid_payload
                    ),
                )
            )
        return records


def make_edge_case_dataset(seed: int) -> dict[str, list[dict]]:
    """Generate tables meeting only the feed contracts: required columns, identical duplicates."""
    rng = _RandomValueGenerator(seed)
    events = [rng.event(event_id) for event_id in range(1200)]
    events += [
        event(
            5000 + n, at(days=26, seconds=2 * (n // 2)), user_id=5, product_id=200 + n
        )
        for n in range(70)
    ]
    products = [*sorted(set(rng.products))[1:], *range(200, 220)]
    changes = [
        rng.change(p, version) for p in products for version in rng.sample(range(12), 6)
    ]
    rules = [
        rng.rule(r, version)
        for r in range(-3, 25)
        for version in range(rng.randint(1, 3))
    ]
    dumps = [
        {
            "product_id": p,
            "dump_date": date(2024, 1, day),
            **_RandomValueGenerator(p + day // 25).listing(),
        }
        for day in (20, 21, 26)
        for p in rng.sample([*products, 999], 25)
    ]
    impressions = [
        row for n in rng.sample(range(-100, 400), 150) for row in rng.published_list(n)
    ]
    amended = [{**row, "brand": "amended"} for row in rng.sample(changes + rules, 60)]
    return {
        "clickstream": rng.with_repeats(events),
        "product_change": rng.with_repeats(changes),
        "promo_rule": rng.with_repeats(rules),
        "catalog_dump": rng.with_repeats(dumps),
        "recommendation_log": rng.with_repeats(impressions),
        "clickstream_wire": rng.topic(
            [rng.event(rng.randrange(1150, 1350)) for _ in range(300)]
        ),
        "product_change_wire": rng.topic(
            [
                rng.change(rng.choice(rng.products), rng.randrange(11, 13))
                for _ in range(150)
            ]
            + [row for row in amended if "product_id" in row]
        ),
        "promo_rule_wire": rng.topic(
            [rng.rule(rng.randrange(22, 28), rng.randrange(2, 4)) for _ in range(80)]
            + [row for row in amended if "rule_id" in row]
        ),
        "promo_trial": rng.with_repeats(
            [
                {
                    **rng.event(n),
                    "purchase_id": n,
                    "arm": ["promoted", "control", None][n % 3],
                }
                for n in range(600)
            ]
        ),
    }


def make_high_cardinality_dataset() -> dict[str, list[dict]]:
    """Generate tables with too many distinct users for sketches to count exactly."""
    timestamps = [
        (at(seconds=10 * n), at(seconds=10 * n + n % 977)) for n in range(150_000)
    ]
    return {
        "clickstream": [
            event(n, ts, n * 7919 % 70_001, n % 3, arrived_at=arrived_at)
            for n, (ts, arrived_at) in enumerate(timestamps)
        ],
        "product_change": [change(p, 1, at(), brand=f"brand {p}") for p in range(3)],
    }
