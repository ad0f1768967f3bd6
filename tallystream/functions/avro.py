"""Avro binary payloads decoded with a caller-supplied schema.

``from_avro`` from the Spark Avro connector is used when the runtime has it.
Without the connector, a vectorised (pandas) reader of the Avro binary
encoding decodes the same schemas: null, boolean, int, long, float, double,
bytes, string, enum, fixed, array, map, record and union.  A payload that is
not a valid datum of the schema decodes to null.
"""

from __future__ import annotations

import json
import struct as _struct
from typing import Any

import pandas as pd
from pyspark.sql import Column, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)


class CodecUnavailable(RuntimeError):
    """The runtime has no Avro codec for Spark."""


def avro_connector_available(spark: SparkSession) -> bool:
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroDataToCatalyst")
        return True
    except Exception:
        return False


def _non_null(branches: list) -> list:
    return [b for b in branches if b != "null" and not (isinstance(b, dict) and b.get("type") == "null")]


def spark_type(schema: Any) -> DataType:
    """The Spark type that an Avro schema decodes to."""
    if isinstance(schema, str):
        return {
            "boolean": BooleanType(), "int": IntegerType(), "long": LongType(), "float": FloatType(),
            "double": DoubleType(), "bytes": BinaryType(), "string": StringType(),
        }[schema]
    if isinstance(schema, list):
        rest = _non_null(schema)
        if len(rest) != 1:
            raise ValueError("only unions of null and one type are supported")
        return spark_type(rest[0])
    t = schema["type"]
    if t == "record":
        return StructType([StructField(f["name"], spark_type(f["type"]), True) for f in schema["fields"]])
    if t == "array":
        return ArrayType(spark_type(schema["items"]), True)
    if t == "map":
        return MapType(StringType(), spark_type(schema["values"]), True)
    if t == "enum":
        return StringType()
    if t == "fixed":
        return BinaryType()
    return spark_type(t)


class _Invalid(Exception):
    pass


class _Reader:
    def __init__(self, data: bytes):
        self.data, self.pos = data, 0

    def byte(self) -> int:
        if self.pos >= len(self.data):
            raise _Invalid
        b = self.data[self.pos]
        self.pos += 1
        return b

    def long(self) -> int:
        shift, acc = 0, 0
        while True:
            b = self.byte()
            acc |= (b & 0x7F) << shift
            if not b & 0x80:
                break
            shift += 7
            if shift > 63:
                raise _Invalid
        return (acc >> 1) ^ -(acc & 1)

    def take(self, n: int) -> bytes:
        if n < 0 or self.pos + n > len(self.data):
            raise _Invalid
        out = self.data[self.pos : self.pos + n]
        self.pos += n
        return out

    def read(self, schema: Any) -> Any:
        if isinstance(schema, list):
            idx = self.long()
            if not 0 <= idx < len(schema):
                raise _Invalid
            return self.read(schema[idx])
        if isinstance(schema, dict) and schema["type"] not in ("record", "array", "map", "enum", "fixed"):
            return self.read(schema["type"])
        t = schema if isinstance(schema, str) else schema["type"]
        if t == "null":
            return None
        if t == "boolean":
            return self.byte() == 1
        if t in ("int", "long"):
            return self.long()
        if t == "float":
            return _struct.unpack("<f", self.take(4))[0]
        if t == "double":
            return _struct.unpack("<d", self.take(8))[0]
        if t == "bytes":
            return self.take(self.long())
        if t == "string":
            try:
                return self.take(self.long()).decode("utf-8")
            except UnicodeDecodeError:
                raise _Invalid
        if t == "fixed":
            return self.take(schema["size"])
        if t == "enum":
            i = self.long()
            if not 0 <= i < len(schema["symbols"]):
                raise _Invalid
            return schema["symbols"][i]
        if t == "record":
            return {f["name"]: self.read(f["type"]) for f in schema["fields"]}
        if t in ("array", "map"):
            out: list | dict = [] if t == "array" else {}
            while True:
                n = self.long()
                if n == 0:
                    return out
                if n < 0:
                    n = -n
                    self.long()
                for _ in range(n):
                    if t == "array":
                        out.append(self.read(schema["items"]))
                    else:
                        k = self.read("string")
                        out[k] = self.read(schema["values"])
        raise ValueError(f"unsupported Avro type {t!r}")


def read_datum(data: bytes, schema: Any) -> Any:
    """Decode one Avro binary datum (no container, no framing); None if invalid."""
    r = _Reader(bytes(data))
    try:
        value = r.read(schema)
    except _Invalid:
        return None
    return value if r.pos == len(r.data) else None


def decode_avro(payload: Column, schema_json: str, *, spark: SparkSession | None = None) -> Column:
    """Decode an Avro binary column with the caller's schema (JSON text)."""
    session = spark or SparkSession.getActiveSession()
    if session is not None and avro_connector_available(session):
        from pyspark.sql.avro.functions import from_avro

        return from_avro(payload, schema_json, {"mode": "PERMISSIVE"})
    schema = json.loads(schema_json)
    rtype = spark_type(schema)
    if isinstance(rtype, StructType):
        names = [f.name for f in rtype.fields]

        @pandas_udf(rtype)
        def decode_record(values: pd.Series) -> pd.DataFrame:
            rows = [None if v is None else read_datum(v, schema) for v in values]
            return pd.DataFrame([r if r is not None else {n: None for n in names} for r in rows], columns=names)

        # A pandas UDF cannot return a null struct; invalid rows are marked apart.
        return F.when(_valid_udf(schema)(payload), decode_record(payload))

    @pandas_udf(rtype)
    def decode_value(values: pd.Series) -> pd.Series:
        return pd.Series([None if v is None else read_datum(v, schema) for v in values])

    return decode_value(payload)


def _valid_udf(schema: Any):
    @pandas_udf(BooleanType())
    def valid(values: pd.Series) -> pd.Series:
        return values.map(lambda v: v is not None and read_datum(v, schema) is not None)

    return valid


def require_codec(spark: SparkSession) -> str:
    """Which codec decodes Avro here: 'connector' or 'built-in reader'."""
    return "connector" if avro_connector_available(spark) else "built-in reader"
