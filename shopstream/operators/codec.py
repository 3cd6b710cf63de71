"""JSON sale messages: encode, split off malformed ones, decode, judge.

A payload is parsed once into a VARIANT. Every known field is taken out of it
and held against its JSON kind once, and decoding, type checking and the quality
rules all read those columns, so one pass over the messages serves every check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.messages import (
    field_kind,
    field_value,
    is_json_object,
    object_fields,
    object_kinds,
    parse_event_time,
    parse_payload,
    value_fits,
    wrong_kind,
)
from shopstream.functions.quality import sale_rule_tests
from shopstream.schema import SALE_COLUMNS, SALE_FIELDS, wire_kind

def encode_json(
    df: DataFrame, timestamp_format: str = "yyyy-MM-dd HH:mm:ss", keep: Sequence[str] = ()
) -> DataFrame:
    """A ``value`` column: each row as a flat JSON object in column order.

    Numbers and booleans are unquoted, null fields are written as JSON null,
    dates as ``yyyy-MM-dd`` and timestamps in UTC; text is escaped so quotes,
    backslashes, line feeds and Unicode survive. ``keep`` columns (such as a
    message key) are kept beside the value.
    """
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": timestamp_format,
        "dateFormat": "yyyy-MM-dd",
        "timeZone": "UTC",
    }
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), options).alias("value")
    return df.select(*keep, value)


def parse_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the parsed payload ``v``, unless it is there, ``is_object``, the typed sale ``fields`` and which fit.

    ``fits_NAME`` is false where a field has the wrong JSON kind, and null
    where it is absent. The fields of all messages are taken out and typed
    in two walks over the object, not one per field.
    """
    parsed = messages if "v" in messages.columns else messages.withColumn("v", parse_payload(payload))
    parsed = parsed.withColumn("_raw", object_fields(F.col("v"), {name: "variant" for name in SALE_COLUMNS}))
    fits = {f"fits_{name}": value_fits(F.col("_raw")[name], wire_kind(name)) for name in SALE_COLUMNS}
    typed = {name: "string" if name == "time" else t.simpleString() for name, t in SALE_FIELDS}
    added = {"is_object": F.col("_raw").isNotNull(), "fields": object_fields(F.col("v"), typed), **fits}
    return parsed.withColumns(added).drop("_raw")


def decoded_fields() -> list[Column]:
    """The sixteen sale fields of a parsed message under their declared types, ``time`` as text.

    A field that is missing, JSON null or of the wrong JSON kind is null.
    """
    return [F.when(F.col(f"fits_{name}"), F.col("fields")[name]).alias(name) for name in SALE_COLUMNS]


def split_malformed(
    messages: DataFrame, payload: str = "payload", parsed: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Messages whose payload is a JSON object, and all others with their raw text.

    With ``parsed`` the former keep their parsed payload under that name, so
    that decoding them needs no second parse.
    """
    v = parsed or "_v"
    flagged = messages.withColumn(v, parse_payload(payload))
    opens = F.ltrim(F.col(payload), F.lit(" \t\r\n")).startswith("{")
    flagged = flagged.withColumn("_is_object", F.coalesce(F.col(v).isNotNull() & opens, F.lit(False)))
    good = rows_where(flagged, F.col("_is_object")) if parsed else flagged.where(F.col("_is_object")).drop(v)
    bad = flagged.where(~F.col("_is_object")).drop(v, "_is_object")
    return good.drop("_is_object"), bad


def decode_messages(
    messages: DataFrame, keep: Sequence[str] = (), payload: str = "payload", time_as_text: bool = True
) -> DataFrame:
    """The ``keep`` columns plus the sixteen sale fields of every JSON-object payload.

    ``time`` stays text unless ``time_as_text`` is false, when it is parsed.
    """
    decoded = parse_messages(messages, payload).select(*keep, "is_object", *decoded_fields())
    if not time_as_text:
        decoded = decoded.withColumn("time", parse_event_time(F.col("time")))
    return rows_where(decoded, F.col("is_object")).drop("is_object")


def judge_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep``, the decoded sale fields (time parsed) and ``reason``, the first failed test.

    Tests in order: null_payload, malformed (not a JSON object), wrong_type
    (a known field of the wrong JSON kind), missing_order_id, then the
    quality rules bad_payment_type, bad_qty, junk_product_name, bad_time and
    reason_mismatch. ``reason`` is null for a message the ingest accepts.
    """
    parsed = parse_messages(messages)
    fits = F.array(*[F.col(f"fits_{n}") for n in SALE_COLUMNS])
    fields = parsed.select(
        *keep,
        F.col("payload").isNull().alias("_null_payload"),
        F.col("is_object").alias("_is_object"),
        F.array_contains(fits, False).alias("_wrong_type"),
        *decoded_fields(),
    ).withColumn("time", parse_event_time(F.col("time")))
    tests = sale_rule_tests(
        F.col("payment_type"),
        F.col("qty"),
        F.col("product_name"),
        F.col("time"),
        F.col("payment_txn_success"),
        F.col("failure_reason"),
        time_rule="bad_time",
    )
    reason = (
        F.when(F.col("_null_payload"), "null_payload")
        .when(~F.col("_is_object"), "malformed")
        .when(F.col("_wrong_type"), "wrong_type")
        .when(F.col("order_id").isNull(), "missing_order_id")
    )
    for name, broken in tests:
        reason = reason.when(broken, name)
    return fields.withColumn("reason", reason).drop("_null_payload", "_is_object", "_wrong_type")


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, evaluated after the columns it reads.

    A plain ``where`` on a computed column is pushed below the projection
    that computes it, re-inlining the whole expression (here: a JSON parse
    per field) into the predicate. Emitting each kept row from a generator
    keeps the predicate above the projection, so every column is computed
    once per row.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row))))


def earliest_copy(
    rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """For each ``key``, the ``columns`` of its row that is least by ``order``.

    One aggregation on the key: the least (order, columns) struct per key,
    combined map-side, so repeated copies shrink before the shuffle.
    """
    packed = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in columns]).alias("r"))
    return rows.groupBy(key).agg(F.min(packed).alias("_m")).select("_m.r.*")


def field_kinds_long(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per (message, top-level field) of JSON-object payloads, with the value's kind."""
    kinds = object_kinds(parse_payload(payload))
    return messages.select(F.explode(kinds).alias("field", "kind"))


def time_fields(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``raw_time``, parsed ``time`` and ``has_datetime`` of every JSON-object payload."""
    parsed = messages.withColumn("v", parse_payload("payload"))
    raw = F.when(
        field_kind(F.col("v"), "time") == "string",
        F.try_variant_get(F.col("v"), "$.time", "string"),
    )
    fields = parsed.select(
        *keep,
        is_json_object(F.col("v")).alias("_is_object"),
        raw.alias("raw_time"),
        field_value(F.col("v"), "datetime").isNotNull().alias("has_datetime"),
    ).withColumn("time", parse_event_time(F.col("raw_time")))
    out = rows_where(fields, F.col("_is_object"))
    return out.select(*keep, "raw_time", "time", "has_datetime")


def decode_json(
    messages: DataFrame, schema: T.StructType | str | None = None, column: str = "value"
) -> DataFrame:
    """JSON object messages as typed columns, under ``schema`` or an inferred one.

    With a schema, each field is read by name under its type and anything
    unreadable is null. Without one (batch only) the schema is inferred
    from all messages, with the columns in name order, and fields that are
    not declared anywhere survive.
    """
    if schema is None:
        spark = messages.sparkSession
        texts = messages.select(F.col(column).cast("string")).rdd.map(lambda r: r[0])
        return spark.read.json(texts.filter(lambda t: t is not None))
    return messages.select(F.from_json(F.col(column), schema).alias("_m")).select("_m.*")


def normalize_event_time(df: DataFrame, column: str = "time") -> DataFrame:
    """Parse an event-time text column to a UTC timestamp and drop a stray ``datetime`` column.

    Layouts, strictly and in order: ``yyyy-MM-dd HH:mm:ss``, then
    ``yyyy-MM-dd`` at midnight; anything else becomes null.
    """
    parsed = df.withColumn(column, parse_event_time(F.col(column).cast("string")))
    return parsed.drop("datetime") if "datetime" in parsed.columns else parsed


def verify_schema(
    messages: DataFrame, expected: dict[str, str], column: str = "payload"
) -> DataFrame:
    """Per expected field: payloads lacking it, holding JSON null, holding the wrong kind.

    ``expected`` maps field names to kinds (integer, number, boolean,
    string). Other top-level names seen get a row counting the payloads that
    carry them; a row with a null field counts payloads that are null or
    not JSON objects. One aggregation covers the expected fields, one the
    other names.
    """
    kinds = object_kinds(parse_payload(column))
    parsed = messages.select(kinds.alias("_k"))
    obj = F.col("_k").isNotNull()
    counts = [F.count_if(~obj).alias("_not_object")]
    for name, kind_name in expected.items():
        kind = F.col("_k")[name]
        counts += [
            F.count_if(obj & kind.isNull()).alias(f"{name}__missing"),
            F.count_if(obj & (kind == "null")).alias(f"{name}__nulls"),
            F.count_if(obj & wrong_kind(kind, kind_name)).alias(f"{name}__wrong"),
        ]
    zero = F.lit(0).cast("bigint")
    rows = [
        F.struct(
            F.lit(None).cast("string").alias("field"),
            F.lit(None).cast("boolean").alias("expected"),
            F.col("_not_object").alias("missing"),
            zero.alias("nulls"),
            zero.alias("wrong_type"),
            zero.alias("unexpected"),
        )
    ]
    for name in expected:
        rows.append(
            F.struct(
                F.lit(name).alias("field"),
                F.lit(True).alias("expected"),
                F.col(f"{name}__missing").alias("missing"),
                F.col(f"{name}__nulls").alias("nulls"),
                F.col(f"{name}__wrong").alias("wrong_type"),
                zero.alias("unexpected"),
            )
        )
    known = parsed.agg(*counts).select(F.inline(F.array(*rows)))
    others = (
        messages.select(F.explode(kinds).alias("field", "kind"))
        .where(~F.col("field").isin(*expected))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("unexpected"))
        .select(
            "field",
            F.lit(False).alias("expected"),
            zero.alias("missing"),
            zero.alias("nulls"),
            zero.alias("wrong_type"),
            "unexpected",
        )
    )
    return known.unionByName(others)
