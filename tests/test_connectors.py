"""Connector options and fallbacks: Kafka options, missing connectors, Avro reader."""

import json

import pytest
from pyspark.sql import functions as F

from tallystream.functions.avro import read_datum, spark_type
from tallystream.sources.kafka import  kafka_source_options

SIGNAL = {"type": "record", "name": "Signal", "fields": [{"name": "data", "type": {"type": "array", "items": ["null", "string"]}}]}


def _zigzag(n):
    z, out = (n << 1) ^ (n >> 63), bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        out.append(b | 0x80 if z else b)
        if not z:
            return bytes(out)


def _datum(items):
    out = bytearray(_zigzag(len(items))) if items else bytearray()
    for v in items:
        if v is None:
            out += _zigzag(0)
        else:
            b = v.encode()
            out += _zigzag(1) + _zigzag(len(b)) + b
    return bytes(out + _zigzag(0))


def test_kafka_options_subscribe_once():
    opts = kafka_source_options(" a, b ,,a", "broker:9092", group_prefix="job", min_partitions=8, max_offsets_per_trigger=1000,
                                starting_offsets={"a": {"0": 5}})
    assert opts["subscribe"] == "a,b" and opts["groupIdPrefix"] == "job"
    assert opts["minPartitions"] == "8" and opts["maxOffsetsPerTrigger"] == "1000"
    assert json.loads(opts["startingOffsets"]) == {"a": {"0": 5}}
    with pytest.raises(ValueError):
        kafka_source_options(" , ", "broker:9092")


def test_avro_reader_round_trip_and_bad_bytes():
    assert read_datum(_datum(["view", "Hotel é", None, "1"]), SIGNAL) == {"data": ["view", "Hotel é", None, "1"]}
    assert read_datum(_datum([]), SIGNAL) == {"data": []}
    assert read_datum(_datum(["a"])[:-2], SIGNAL) is None  # truncated
    assert read_datum(_datum(["a"]) + b"\x00", SIGNAL) is None  # trailing bytes
    assert read_datum(b"\x02\x04", SIGNAL) is None  # union branch out of range
    assert spark_type(SIGNAL).simpleString() == "struct<data:array<string>>"
