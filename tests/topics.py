"""Record-by-record reference implementation of the topic jobs in plain Python."""

import json
import re
from datetime import UTC, datetime

from shelfrank.sources.feeds import Feed
from tests.shops import read_table

_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
)


def _parse_value(value, type_name: str):
    if value is None:
        return None
    if (
        type_name == "timestamp"
        and isinstance(value, str)
        and _TIMESTAMP_PATTERN.fullmatch(value)
    ):
        timestamp = datetime.fromisoformat(value)
        return (
            timestamp.astimezone(UTC)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=UTC)
        )
    limit = {"long": 2**63, "integer": 2**31}.get(type_name)
    if limit and type(value) is int and -limit <= value < limit:
        return value
    if type(value) is {"string": str, "boolean": bool}.get(type_name):
        return value
    raise ValueError(f"{value!r} is not a {type_name}")


def decode(payload: str | None, feed: Feed) -> tuple[str, dict]:
    """Parse a JSON payload and return its validation status and, if valid, its typed fields."""
    try:
        raw_fields = json.loads(payload)
        row = {
            f.name: _parse_value(raw_fields.get(f.name), f.dataType.typeName())
            for f in feed.payload_type
        }
    except (AttributeError, TypeError, ValueError):
        return "malformed", {}
    if any(row[name] is None for name in feed.required):
        return "missing_field", {}
    if row.get("op", "upsert") not in ("upsert", "delete"):
        return "unknown_op", {}
    return "valid", row


def read_valid_rows(data_dir: str, feed: Feed) -> list[dict]:
    """Return a topic's valid rows in deduplication order: arrival time, partition, then offset."""
    records = read_table(data_dir, f"{feed.table}_wire")
    records.sort(key=lambda r: (r["arrived_at"], r["partition_no"], r["log_offset"]))
    decoded = [(decode(r["payload"], feed)[1], r["arrived_at"]) for r in records]
    return [{**row, "arrived_at": arrived_at} for row, arrived_at in decoded if row]


def deduplicate_rows(rows: list[dict], feed: Feed) -> list[dict]:
    """Keep the first row for each deduplication key (`feed.identity`)."""
    first_by_key = {}
    for row in rows:
        first_by_key.setdefault(tuple(row[name] for name in feed.identity), row)
    return list(first_by_key.values())


def merge_archive_and_topic(data_dir: str, feed: Feed) -> list[dict]:
    """Merge and deduplicate a feed's archive and topic rows, preferring archived rows."""
    return deduplicate_rows(
        read_table(data_dir, feed.table) + read_valid_rows(data_dir, feed), feed
    )


def as_tuples(rows: list[dict], columns: list[str]) -> list[tuple]:
    """Convert rows to tuples of `columns`, using None for missing values."""
    return [tuple(row.get(name) for name in columns) for row in rows]
