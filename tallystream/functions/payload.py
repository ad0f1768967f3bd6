"""Decoding of JSON signal payloads with an explicit, caller-supplied layout.

A payload is UTF-8 JSON: an object whose member ``data`` holds the fields,
either as an array read by position or as a record read by field name.  The
standard layout is ``{"data": [event_type, hotel, guid, time_ms]}`` with every
element a JSON string.

Decoding stays inside the JVM: ``try_parse_json`` builds a variant, and typed
``try_variant_get`` calls read the container and its elements, so there is no
Python in the plan.  Each row gets the first reason it fails, in this order:

    null_value     the payload is null (a tombstone)
    invalid_utf8   the bytes are not valid UTF-8
    not_json       the text does not parse as JSON, '' included
    no_data_array  not an object with a ``data`` container of the layout's kind
    too_short      the container lacks the required position
    not_a_string   the required element is not a JSON string
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tallystream.functions.evaluation import computed_once
from tallystream.functions.strict_json import allow_repeated_members, strict_json

# Signal payload layout: member "data" is an array of strings; positions 0..3 are
# the event type, the hotel name (the counted key), the guest guid and the event
# time in epoch milliseconds as text.
SIGNAL_SCHEMA = StructType([StructField("data", ArrayType(StringType(), containsNull=True))])
SIGNAL_FIELDS = ("event_type", "hotel", "guid", "time_ms")
HOTEL_POSITION = 1

# The same fields sent as a record instead of a list.
STRUCT_SIGNAL_SCHEMA = StructType(
    [
        StructField(
            "data",
            StructType(
                [
                    StructField("event_type", StringType()),
                    StructField("item", StringType()),
                    StructField("guid", StringType()),
                    StructField("time_ms", StringType()),
                ]
            ),
        )
    ]
)

REASONS = ("null_value", "invalid_utf8", "not_json", "no_data_array", "too_short", "not_a_string")

_VARIANT = "_payload_variant"
_CONTAINER = "_payload_container"


@dataclass(frozen=True)
class PayloadLayout:
    """Where the fields of a payload live and what type each one has."""

    container: str
    is_array: bool
    members: tuple[str, ...]  # record member names; empty for an array
    element_types: tuple[DataType, ...]

    @staticmethod
    def from_schema(schema: StructType, n_positions: int, container: str | None = None) -> "PayloadLayout":
        field = schema[container] if container else schema.fields[0]
        dtype = field.dataType
        if isinstance(dtype, ArrayType):
            return PayloadLayout(field.name, True, (), (dtype.elementType,) * n_positions)
        if isinstance(dtype, StructType):
            return PayloadLayout(
                field.name,
                False,
                tuple(f.name for f in dtype.fields),
                tuple(f.dataType for f in dtype.fields),
            )
        raise TypeError(f"payload member {field.name!r} must be an array or a record, not {dtype}")

    @property
    def n_positions(self) -> int:
        return len(self.element_types) if self.is_array else len(self.members)


def _typed_element(element: Column, dtype: DataType) -> tuple[Column, Column]:
    """(value, has_type): the element cast to ``dtype`` when it has that JSON type."""
    if isinstance(dtype, StringType):
        ok = F.schema_of_variant(element) == "STRING"
        return F.when(ok, F.variant_get(element, "$", "string")), F.coalesce(ok, F.lit(False))
    value = F.try_variant_get(element, "$", dtype.simpleString())
    return value, value.isNotNull()


def classify_payloads(
    df: DataFrame,
    *,
    value: str = "msg_value",
    schema: StructType = SIGNAL_SCHEMA,
    field_names: tuple[str, ...] = SIGNAL_FIELDS,
    key_position: int = HOTEL_POSITION,
    reason_col: str = "reason",
) -> DataFrame:
    """Add ``reason`` (null for a good row) and one column per decoded field.

    ``field_names[i]`` receives element ``i`` of the container: array position
    ``i``, or the ``i``-th member of the record layout.  An element that is
    missing, null or of another JSON type gives null.  The element at
    ``key_position`` is required: without it the row gets a reason.
    """
    allow_repeated_members(df.sparkSession)
    layout = PayloadLayout.from_schema(schema, len(field_names))
    if layout.n_positions < len(field_names):
        raise ValueError("more field names than the payload layout has fields")
    if not 0 <= key_position < len(field_names):
        raise ValueError("key_position is outside the decoded fields")
    raw = F.col(value)
    kept = [c for c in df.columns]
    # Stage 1: parse once.  Later projections refer to the variant column, and
    # Catalyst does not inline a non-trivial expression into several uses.
    text = raw.cast("string")
    parsed = F.when(F.is_valid_utf8(raw), strict_json(text))
    df1 = df.select(*kept, computed_once(parsed).alias(_VARIANT))
    v = F.col(_VARIANT)
    if layout.is_array:
        container = F.try_variant_get(v, f"$.{layout.container}", "array<variant>")
    else:
        container = F.try_variant_get(v, f"$.{layout.container}", "map<string,variant>")
    df2 = df1.select(*kept, v, container.alias(_CONTAINER))
    d = F.col(_CONTAINER)

    values: list[Column] = []
    typed_ok: list[Column] = []
    for i, dtype in enumerate(layout.element_types[: len(field_names)]):
        element = F.get(d, i) if layout.is_array else F.try_element_at(d, F.lit(layout.members[i]))
        val, ok = _typed_element(element, dtype)
        values.append(val)
        typed_ok.append(ok)
    if layout.is_array:
        present = F.size(d) > key_position
    else:
        present = F.array_contains(F.map_keys(d), layout.members[key_position])
    reason = (
        F.when(raw.isNull(), "null_value")
        .when(~F.is_valid_utf8(raw), "invalid_utf8")
        .when(v.isNull(), "not_json")
        .when(d.isNull(), "no_data_array")
        .when(~present, "too_short")
        .when(~typed_ok[key_position], "not_a_string")
    )
    df3 = df2.select(*kept, reason.alias(reason_col), *[val.alias(name) for name, val in zip(field_names, values)])
    bad = F.col(reason_col).isNotNull()
    return df3.select(
        *kept,
        F.col(reason_col),
        *[F.when(~bad, F.col(name)).alias(name) for name in field_names],
    )


def fail_on_bad(df: DataFrame, reason_col: str = "reason", where: list[str] | None = None) -> DataFrame:
    """Keep good rows and raise on the first bad one (the default error policy)."""
    where = where or []
    detail = F.concat_ws(
        " ", F.lit("bad payload:"), F.col(reason_col), *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in where]
    )
    return df.filter(F.when(F.col(reason_col).isNull(), F.lit(True)).otherwise(F.raise_error(detail)))
