"""Column expressions for JSON sale messages: kinds, decoding, event time.

Payloads are parsed once into Spark's VARIANT type, which keeps each value's
JSON kind. That lets a message be checked field by field (a quantity sent as
text is a wrong type, not a quantity) without a per-row Python parser.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


# Strict event-time layouts: yyyy-MM-dd, optionally followed by HH:mm:ss.
_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def parse_payload(payload: Column | str) -> Column:
    """The payload as a VARIANT, or null when it is not exactly one JSON value.

    The parser stops after the first value. So the payload is parsed as the
    first item of an array whose second item is its hash, which is only found
    there when nothing else follows the value.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    mark = F.xxhash64(p)
    pair = F.try_parse_json(F.concat(F.lit("["), p, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = F.try_variant_get(pair, "$[1]", "bigint") == mark
    return F.array(F.try_variant_get(pair, "$[0]", "variant"))[F.when(alone, 0)]


def is_json_object(v: Column) -> Column:
    """True when a parsed payload is a JSON object, false otherwise (never null)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


# JSON kind of each variant type name; names with parameters are looked up by
# their leading word (DECIMAL(4,2) as DECIMAL, ARRAY<...> as ARRAY).
_KIND_OF_TYPE = {
    "VOID": "null",
    "BIGINT": "integer",
    "INT": "integer",
    "SMALLINT": "integer",
    "TINYINT": "integer",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "FLOAT": "number",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


# The one variant type that parsing JSON gives to a value of these kinds.
_PARSED_TYPES = {"integer": "BIGINT", "boolean": "BOOLEAN", "string": "STRING"}


def kind_of(type_name: Column) -> Column:
    """Map a variant type name to a JSON kind.

    Kinds: null, integer, number (any non-integer number), boolean, string,
    array, object. A missing value gives null.
    """
    lookup = F.create_map(*[F.lit(x) for pair in _KIND_OF_TYPE.items() for x in pair])
    head = F.substring_index(F.substring_index(type_name, "(", 1), "<", 1)
    return F.when(type_name.isNotNull(), F.coalesce(lookup[head], F.lit("other")))


def object_entries(v: Column) -> Column:
    """A parsed JSON object as a map from field name to VARIANT value; null otherwise."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def object_kinds(v: Column) -> Column:
    """A map from each top-level field name of a JSON object to its value's JSON kind."""
    return F.transform_values(object_entries(v), lambda _, x: kind_of(F.schema_of_variant(x)))


def object_fields(v: Column, types: Mapping[str, str]) -> Column:
    """Top-level fields of a parsed JSON object as a struct, each cast to its type; null otherwise.

    One walk over the object serves all of them. A field that is absent or
    cannot be cast is null.
    """
    return F.try_variant_get(v, "$", f"struct<{','.join(f'`{name}`:{t}' for name, t in types.items())}>")


def field_value(v: Column, field: str) -> Column:
    """The raw VARIANT value of a top-level field, null when absent."""
    return F.try_variant_get(v, f"$.{field}", "variant")


def field_kind(v: Column, field: str) -> Column:
    """The JSON kind of a top-level field of a parsed object, null when absent."""
    return kind_of(F.schema_of_variant(field_value(v, field)))


def kind_fits(kind: Column, expected: str) -> Column:
    """True when a present, non-null value has the kind a field requires."""
    if expected == "number":
        return kind.isin("integer", "number")
    return kind == F.lit(expected)


def wrong_kind(kind: Column, expected: str) -> Column:
    """True when a field holds a non-null value of the wrong JSON kind."""
    return kind.isNotNull() & (kind != "null") & ~kind_fits(kind, expected)


def value_fits(value: Column, expected: str) -> Column:
    """False when a value parsed from JSON, not JSON null, has another JSON kind than ``expected``.

    JSON null fits every kind; an absent value gives null. Reads the type
    name itself, which costs less than naming the kind first.
    """
    name = F.schema_of_variant(value)
    if expected == "number":
        return F.substring_index(name, "(", 1).isin("VOID", "BIGINT", "DECIMAL", "DOUBLE")
    return name.isin("VOID", _PARSED_TYPES[expected])


def parse_event_time(raw: Column) -> Column:
    """Event time text as a UTC timestamp, by the first strict layout that fits.

    ``yyyy-MM-dd HH:mm:ss`` first, then ``yyyy-MM-dd`` at midnight. Both need a
    four-digit year, two-digit fields, a real calendar date and nothing before
    or after; anything else gives null.
    """
    fits = F.coalesce(raw.rlike(_TIME_PATTERN), F.lit(False))
    clock = F.when(F.length(raw) > 10, "Z").otherwise(" 00:00:00Z")
    return F.when(fits, F.concat(raw, clock).try_cast("timestamp"))
