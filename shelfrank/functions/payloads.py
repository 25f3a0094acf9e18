"""Strict conversion between JSON payloads and typed columns.

`from_json` alone is too permissive to detect records that should be quarantined: it coerces numbers
to strings or timestamps and ignores trailing content. Fields are therefore parsed as variants,
which preserve their JSON type, and cast only if that type matches the declared one.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Payload timestamp format: date, `T` or a space, time, optional fraction, optional time zone.
_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"

# The variant type a JSON field must have to be cast to each column type.
_JSON_TYPES = {
    LongType(): "BIGINT",
    IntegerType(): "BIGINT",
    BooleanType(): "BOOLEAN",
    StringType(): "STRING",
    TimestampType(): "STRING",
}

_SENTINEL_FIELD = "_end_mark"


def parse_payload(payload: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields of a JSON payload. Pass the result to `unwrap_single_object`.

    The payload is wrapped in an array whose second element is a sentinel holding the payload's
    hash. The parser only reaches it there if the payload is complete and has no trailing content.
    """
    fields = [StructField(name, VariantType()) for name in field_names]
    schema = ArrayType(StructType([*fields, StructField(_SENTINEL_FIELD, LongType())]))
    sentinel = concat(
        lit(f',{{"{_SENTINEL_FIELD}":'), xxhash64(payload).cast("string"), lit("}]")
    )
    return from_json(concat(lit("["), payload, sentinel), schema, _STRICT_JSON_OPTIONS)


def unwrap_single_object(parsed: Column, payload: Column) -> Column:
    """Return the payload as a struct of variants, or null unless it is exactly one JSON object."""
    return when(get(parsed, 1)[_SENTINEL_FIELD] == xxhash64(payload), get(parsed, 0))


def has_value(field: Column) -> Column:
    """Return whether a field is present and not JSON `null`."""
    return field.isNotNull() & ~is_variant_null(field)


def cast_variant(field: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`, returning null if it is missing, null or of the wrong type."""
    validated = when(schema_of_variant(field) == _JSON_TYPES[data_type], field)
    if isinstance(data_type, TimestampType):
        return parse_time(validated.try_cast("string"))
    return validated.try_cast(data_type)


def parse_time(text: Column) -> Column:
    """Parse a payload timestamp, assuming UTC if it has no time zone. Return null if invalid."""
    with_timezone = when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
    ).when(text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), concat(text, lit("Z")))
    return with_timezone.try_cast(TimestampType())


def to_payload(columns: Sequence[str]) -> Column:
    """Serialize `columns` to a JSON object, preserving nulls and microsecond precision."""
    return to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS)
