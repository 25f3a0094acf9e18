"""Feed definitions and their explicit schemas. Schemas are never inferred from the data."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

# Number of partitions in every topic.
TOPIC_PARTITIONS = 3

# Schema of a raw topic record, before decoding.
RECORD_SCHEMA = "partition_no int, log_offset bigint, record_key string, payload string, arrived_at timestamp"

# Sort order for deduplication: among duplicate records, the first is kept.
RECORD_ORDER = ("arrived_at", "partition_no", "log_offset")

UPSERT = "upsert"
DELETE = "delete"

PRODUCT_ATTRIBUTES = ("category", "brand", "price_cents", "in_stock")
RULE_ATTRIBUTES = (
    "category",
    "brand",
    "min_price_cents",
    "discount_bps",
    "priority",
    "starts_at",
    "ends_at",
)


@dataclass(frozen=True)
class Feed:
    """A topic of JSON records and the typed archive table that holds its history.

    Attributes:
        topic: Name of the topic.
        table: Name of the archive table. The topic's retained records are in `<table>_wire`.
        payload_schema: Payload schema, as a DDL string.
        required: Required fields. A record missing any of them is rejected.
        key: Field used as the record key.
        identity: Deduplication key. Rows that match on these fields are duplicates.
        clock: Timestamp column that records when a row entered the system.
    """

    topic: str
    table: str
    payload_schema: str
    required: tuple[str, ...]
    key: str
    identity: tuple[str, ...]
    clock: str = "arrived_at"

    @property
    def schema(self) -> str:
        """The archive table schema, as a DDL string."""
        timestamp_ddl = (
            "" if self.clock in self.required else f", {self.clock} timestamp"
        )
        return self.payload_schema + timestamp_ddl

    @property
    def columns(self) -> list[str]:
        """The column names of the archive table."""
        return StructType.fromDDL(self.schema).names

    @cached_property
    def payload_type(self) -> StructType:
        """The payload schema, as a `StructType`."""
        return StructType.fromDDL(self.payload_schema)

    @property
    def is_changelog(self) -> bool:
        """Whether the feed is a changelog of keyed upserts and deletes."""
        return "op" in self.required


CLICKSTREAM = Feed(
    topic="clickstream",
    table="clickstream",
    payload_schema=(
        "event_id bigint, ts timestamp, user_id bigint, product_id bigint, event_type string,"
        " value_cents bigint"
    ),
    required=("event_id", "ts", "user_id", "event_type"),
    key="user_id",
    identity=("event_id",),
)

PRODUCT_CHANGES = Feed(
    topic="product-change",
    table="product_change",
    payload_schema=(
        "product_id bigint, version int, ts timestamp, op string, category string, brand string,"
        " price_cents bigint, in_stock boolean"
    ),
    required=("product_id", "version", "ts", "op"),
    key="product_id",
    identity=("product_id", "ts", "version"),
)

PROMO_RULES = Feed(
    topic="promo-rule",
    table="promo_rule",
    payload_schema=(
        "rule_id bigint, version int, ts timestamp, op string, category string, brand string,"
        " min_price_cents bigint, discount_bps int, priority int, starts_at timestamp,"
        " ends_at timestamp"
    ),
    required=("rule_id", "version", "ts", "op"),
    key="rule_id",
    identity=("rule_id", "ts", "version"),
)

# Schema of one row in a user's recommendation list.
LIST_SCHEMA = (
    "user_id bigint, as_of timestamp, rank int, product_id bigint, score bigint, reason string,"
    " price_cents bigint, rule_id bigint, final_price_cents bigint"
)

RECOMMENDATIONS = Feed(
    topic="recommendation",
    table="recommendation_log",
    payload_schema=f"{LIST_SCHEMA}, batch_id bigint",
    required=("user_id", "as_of", "rank", "product_id", "score", "reason", "batch_id"),
    key="user_id",
    identity=("user_id", "batch_id", "rank"),
    clock="as_of",
)

INPUT_FEEDS = (CLICKSTREAM, PRODUCT_CHANGES, PROMO_RULES)

PROMO_TRIAL_TABLE = "promo_trial"
PROMO_TRIAL_SCHEMA = "purchase_id bigint, ts timestamp, product_id bigint, arm string"

CATALOG_DUMP_TABLE = "catalog_dump"
CATALOG_DUMP_SCHEMA = (
    "product_id bigint, dump_date date, category string, brand string, price_cents bigint,"
    " in_stock boolean"
)
