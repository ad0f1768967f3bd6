"""Thrift JSON protocol payloads decoded into typed columns, in the JVM.

A record is ``{"<field id>": {"<type tag>": <value>}, ...}``.  Scalars are JSON
numbers or strings (``tf`` is 0 or 1, ``dbl`` may be the string "NaN", binary
is unpadded base64 under ``str``); lists and sets are ``[elem tag, size,
item, ...]``; maps are ``[key tag, value tag, size, {key: value}]``; records
nest the same object form.

A field list (``ThriftField``) plays the role of the IDL.  From it this module
builds three expressions per field over the parsed variant: whether the field
is well formed, its typed Spark value, and its plain-JSON value for
transcoding.  Unknown field ids are ignored and absent fields give null.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

from tallystream.functions.evaluation import computed_once
from tallystream.functions.strict_json import allow_repeated_members, strict_json



@dataclass(frozen=True)
class TType:
    tag: str  # wire tag: str, i8, i16, i32, i64, tf, dbl, lst, set, map, rec
    binary: bool = False  # a 'str' carrying base64 bytes
    elem: "TType | None" = None
    key: "TType | None" = None
    fields: tuple["ThriftField", ...] = field(default=())


@dataclass(frozen=True)
class ThriftField:
    id: int
    name: str
    type: TType


STRING = TType("str")
BINARY = TType("str", binary=True)
BOOL = TType("tf")
BYTE = TType("i8")
I16 = TType("i16")
I32 = TType("i32")
I64 = TType("i64")
DOUBLE = TType("dbl")


def list_of(elem: TType) -> TType:
    return TType("lst", elem=elem)


def set_of(elem: TType) -> TType:
    return TType("set", elem=elem)


def map_of(key: TType, value: TType) -> TType:
    return TType("map", key=key, elem=value)


def record(*fields: ThriftField) -> TType:
    return TType("rec", fields=tuple(fields))


_INT_SQL = {"i8": "tinyint", "i16": "smallint", "i32": "int", "i64": "bigint"}
_NUMERIC_SCHEMAS = ("BIGINT", "DOUBLE", "FLOAT")
_DOUBLE_WORDS = ("NaN", "Infinity", "-Infinity")


def spark_type(t: TType) -> str:
    """The Spark SQL type of a decoded Thrift type."""
    if t.tag == "str":
        return "binary" if t.binary else "string"
    if t.tag in _INT_SQL:
        return _INT_SQL[t.tag]
    if t.tag == "tf":
        return "boolean"
    if t.tag == "dbl":
        return "double"
    if t.tag in ("lst", "set"):
        return f"array<{spark_type(t.elem)}>"
    if t.tag == "map":
        return f"map<{spark_type(t.key)},{spark_type(t.elem)}>"
    if t.tag == "rec":
        return "struct<" + ",".join(f"{f.name}:{spark_type(f.type)}" for f in t.fields) + ">"
    raise ValueError(f"unknown Thrift type tag {t.tag!r}")


def _schema(x: Column) -> Column:
    return F.schema_of_variant(x)


def _is_int(x: Column, tag: str) -> Column:
    return (_schema(x) == "BIGINT") & F.try_variant_get(x, "$", _INT_SQL[tag]).isNotNull()


def _as_map(x: Column) -> Column:
    return F.try_variant_get(x, "$", "map<string,variant>")


def _as_array(x: Column) -> Column:
    return F.try_variant_get(x, "$", "array<variant>")


def _base64(x: Column) -> Column:
    return F.try_to_binary(F.variant_get(x, "$", "string"), F.lit("base64"))


def _key_text_ok(k: Column, t: TType) -> Column:
    if t.tag == "str":
        return F.lit(True)
    if t.tag in _INT_SQL:
        return k.try_cast(_INT_SQL[t.tag]).isNotNull()
    raise ValueError("map keys must be strings or integers")


def value_ok(x: Column, t: TType) -> Column:
    """True when the JSON value ``x`` (a variant) has the form of ``t``."""
    if t.tag == "str":
        ok = _schema(x) == "STRING"
        return ok & _base64(x).isNotNull() if t.binary else ok
    if t.tag in _INT_SQL:
        return _is_int(x, t.tag)
    if t.tag == "tf":
        return (_schema(x) == "BIGINT") & F.try_variant_get(x, "$", "bigint").isin(0, 1)
    if t.tag == "dbl":
        s = _schema(x)
        words = (s == "STRING") & F.try_variant_get(x, "$", "string").isin(*_DOUBLE_WORDS)
        return s.isin(*_NUMERIC_SCHEMAS) | s.startswith("DECIMAL") | words
    if t.tag in ("lst", "set"):
        a = _as_array(x)
        items = F.slice(a, 3, F.greatest(F.size(a) - 2, F.lit(1)))
        return (
            a.isNotNull()
            & (F.size(a) >= 2)
            & (F.try_variant_get(F.get(a, 0), "$", "string") == t.elem.tag)
            & (F.try_variant_get(F.get(a, 1), "$", "bigint") == F.size(a) - 2)
            & F.forall(items, lambda e: value_ok(e, t.elem))
        )
    if t.tag == "map":
        a = _as_array(x)
        m = _as_map(F.get(a, 3))
        return (
            a.isNotNull()
            & (F.size(a) == 4)
            & (F.try_variant_get(F.get(a, 0), "$", "string") == t.key.tag)
            & (F.try_variant_get(F.get(a, 1), "$", "string") == t.elem.tag)
            & m.isNotNull()
            & (F.try_variant_get(F.get(a, 2), "$", "bigint") == F.size(m))
            & F.forall(F.map_entries(m), lambda e: _key_text_ok(e["key"], t.key) & value_ok(e["value"], t.elem))
        )
    if t.tag == "rec":
        m = _as_map(x)
        checks = [field_ok(m, f) for f in t.fields]
        out = m.isNotNull()
        for c in checks:
            out = out & c
        return out
    raise ValueError(f"unknown Thrift type tag {t.tag!r}")


def typed_value(x: Column, t: TType) -> Column:
    """The Spark value of a well-formed JSON value ``x`` of type ``t``."""
    if t.tag == "str":
        return _base64(x) if t.binary else F.variant_get(x, "$", "string")
    if t.tag in _INT_SQL:
        return F.try_variant_get(x, "$", _INT_SQL[t.tag])
    if t.tag == "tf":
        return F.try_variant_get(x, "$", "bigint") == 1
    if t.tag == "dbl":
        return F.try_variant_get(x, "$", "double")
    if t.tag in ("lst", "set"):
        a = _as_array(x)
        return F.transform(F.slice(a, 3, F.greatest(F.size(a) - 2, F.lit(1))), lambda e: typed_value(e, t.elem))
    if t.tag == "map":
        m = _as_map(F.get(_as_array(x), 3))
        keyed = F.transform_keys(m, lambda k, v: k.cast(spark_type(t.key)))
        return F.transform_values(keyed, lambda k, v: typed_value(v, t.elem))
    if t.tag == "rec":
        m = _as_map(x)
        return F.when(m.isNotNull(), F.struct(*[field_value(m, f).alias(f.name) for f in t.fields]))
    raise ValueError(f"unknown Thrift type tag {t.tag!r}")


def json_value(x: Column, t: TType) -> Column:
    """The plain-JSON value: like :func:`typed_value`, except that binary stays
    base64 text and a double keeps its wire form (a number, or "NaN")."""
    if t.tag == "str":
        return F.variant_get(x, "$", "string")
    if t.tag == "dbl":
        return x
    if t.tag in ("lst", "set"):
        a = _as_array(x)
        return F.transform(F.slice(a, 3, F.greatest(F.size(a) - 2, F.lit(1))), lambda e: json_value(e, t.elem))
    if t.tag == "map":
        m = _as_map(F.get(_as_array(x), 3))
        return F.transform_values(m, lambda k, v: json_value(v, t.elem))
    if t.tag == "rec":
        m = _as_map(x)
        return F.when(m.isNotNull(), F.struct(*[field_json(m, f).alias(f.name) for f in t.fields]))
    return typed_value(x, t)


def _tagged(fields_map: Column, f: ThriftField) -> tuple[Column, Column]:
    """(present, value) of field ``f`` in a record's field map."""
    wrapper = F.try_element_at(fields_map, F.lit(str(f.id)))
    tags = _as_map(wrapper)
    value = F.try_element_at(tags, F.lit(f.type.tag))
    return wrapper.isNotNull(), F.when(F.size(tags) == 1, value)


def field_ok(fields_map: Column, f: ThriftField) -> Column:
    """True when field ``f`` is absent, or present with its tag and form."""
    present, value = _tagged(fields_map, f)
    return ~present | F.coalesce(value.isNotNull() & value_ok(value, f.type), F.lit(False))


def field_value(fields_map: Column, f: ThriftField) -> Column:
    _, value = _tagged(fields_map, f)
    return typed_value(value, f.type)


def field_json(fields_map: Column, f: ThriftField) -> Column:
    _, value = _tagged(fields_map, f)
    return json_value(value, f.type)


THRIFT_REASONS = ("null_payload", "not_json", "not_object", "wrong_tag")


def _field_col(f: ThriftField) -> str:
    return f"_tf{f.id}"


def classify_thrift(df: DataFrame, fields: tuple[ThriftField, ...], payload: str = "payload") -> DataFrame:
    """Add ``reason``, ``field_id`` and one tagged-value column per field.

    ``reason`` is null for a good payload; ``field_id`` names the smallest
    known field whose tag or value is wrong.  Each field's tagged value is
    extracted once, in its own projection, and the checks and typed values
    read that column.
    """
    allow_repeated_members(df.sparkSession)
    raw = F.col(payload)
    text = raw.cast("string")
    parsed = F.when(F.is_valid_utf8(raw), strict_json(text))
    kept = list(df.columns)
    d1 = df.select(*kept, computed_once(parsed).alias("_v"))
    d2 = d1.select(*kept, "_v", computed_once(_as_map(F.col("_v"))).alias("_fields"))
    m = F.col("_fields")
    present = [F.try_element_at(m, F.lit(str(f.id))).isNotNull().alias(f"_tp{f.id}") for f in fields]
    values = [computed_once(_tagged(m, f)[1]).alias(_field_col(f)) for f in fields]
    d3 = d2.select(*kept, "_v", "_fields", *present, *values)
    bad_ids = []
    for f in sorted(fields, key=lambda f: f.id):
        v = F.col(_field_col(f))
        ok = ~F.col(f"_tp{f.id}") | F.coalesce(v.isNotNull() & value_ok(v, f.type), F.lit(False))
        bad_ids.append(F.when(~ok, F.lit(f.id)))
    first_bad = F.coalesce(*bad_ids) if bad_ids else F.lit(None).cast("int")
    d4 = d3.select(*d3.columns, F.when(m.isNotNull(), first_bad).cast("int").alias("_bad"))
    reason = (
        F.when(raw.isNull(), "null_payload")
        .when(F.col("_v").isNull(), "not_json")
        .when(m.isNull(), "not_object")
        .when(F.col("_bad").isNotNull(), "wrong_tag")
    )
    return d4.select(
        *kept, *[_field_col(f) for f in fields], reason.alias("reason"),
        F.when(reason == "wrong_tag", F.col("_bad")).alias("field_id"),
    )


def decoded_columns(fields: tuple[ThriftField, ...]) -> list[Column]:
    return [typed_value(F.col(_field_col(f)), f.type).alias(f.name) for f in fields]


def json_body(fields: tuple[ThriftField, ...]) -> Column:
    """A JSON object of the present fields under their names; absent ones omitted."""
    return F.to_json(F.struct(*[json_value(F.col(_field_col(f)), f.type).alias(f.name) for f in fields]))
