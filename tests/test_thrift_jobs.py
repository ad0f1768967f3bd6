"""Thrift-JSON jobs against a plain-Python reading of the same payloads."""

import collections
import json
import math

import pandas as pd
import pytest

from tallystream.plans import thrift as T
from tests import thrift_plain as R
from tests.support import data_dir


def _expected(folder):
    df = pd.read_parquet(f"{data_dir(folder)}/thrift_messages.parquet")
    return [(r.topic, r.kafka_partition, r.kafka_offset, r.kafka_ts, R.classify(r.payload)) for r in df.itertuples()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bad_payloads_match_plain_decoder(spark, folder):
    exp = collections.Counter((t, p, o, c[0], c[1]) for t, p, o, _, c in _expected(folder) if c[0] != "good")
    got = collections.Counter(tuple(r) for r in T.thrift_bad_payloads(spark, data_dir(folder)).collect())
    assert got == exp


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoded_columns_match_plain_decoder(spark, folder):
    names = [f[1] for f in R.FIELDS]
    exp = collections.Counter()
    for t, p, o, _, c in _expected(folder):
        if c[0] == "good":
            typed = dict(c[1])
            if typed["stay"] is not None:
                typed["stay"] = {k: typed["stay"].get(k) for k in ("check_in", "nights", "guests")}
            exp[(p, o) + tuple(_norm(typed[n]) for n in names)] += 1
    got = collections.Counter()
    for r in T.decode_thrift_signals(spark, data_dir(folder)).collect():
        got[(r["kafka_partition"], r["kafka_offset"]) + tuple(_norm(r[n]) for n in names)] += 1
    assert got == exp


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transcoded_bodies_match_plain_decoder(spark, folder):
    exp = collections.Counter()
    for t, p, o, _, c in _expected(folder):
        if c[0] == "good":
            exp[(t, p, o, _norm(c[2]))] += 1
    got = collections.Counter()
    for r in T.thrift_transcode_job(spark, data_dir(folder)).collect():
        # Parsed values compare numbers by value, so 282 and 282.0 are equal.
        got[(r["topic"], r["kafka_partition"], r["kafka_offset"], _norm(json.loads(r["body"])))] += 1
    assert got == exp


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hotel_and_amenity_counts(spark, folder):
    goods = [(ts, c[1]) for _, _, _, ts, c in _expected(folder) if c[0] == "good"]
    hc = collections.Counter()
    am_rows, am_mentions = collections.Counter(), collections.Counter()
    for ts, typed in goods:
        if typed["hotel_id"] is not None:
            ms = int(ts.timestamp() * 1000) // 60000 * 60000
            hc[(ms, typed["hotel_id"])] += 1
        for a in set(typed["amenities"] or []):
            am_rows[a] += 1
        for a in typed["amenities"] or []:
            am_mentions[a] += 1
    got = {(r["batch_start_ms"], r["hotel_id"]): (r["cnt"], r["data"]) for r in T.thrift_hotel_counts(spark, data_dir(folder)).collect()}
    assert got == {k: (v, f"{k[1]},{v}") for k, v in hc.items()}
    got_am = {r["amenity"]: (r["n_rows"], r["n_mentions"]) for r in T.thrift_amenity_counts(spark, data_dir(folder)).collect()}
    assert got_am == {a: (am_rows[a], am_mentions[a]) for a in am_rows}


def test_protocol_sample_decodes_every_tag(spark):
    from tallystream.functions.thrift_json import (
        BINARY, BOOL, BYTE, DOUBLE, I16, I32, I64, STRING, ThriftField,
        classify_thrift, decoded_columns, list_of, map_of, record, set_of,
    )

    # A record written by the Thrift JSON protocol (one field of each kind).
    sample = (
        '{"1":{"str":"view"},"2":{"i64":9007199254740993},"3":{"tf":1},"4":{"dbl":1.5},'
        '"5":{"lst":["str",2,"a","b"]},"6":{"map":["i32","str",1,{"7":"x"}]},"7":{"rec":{"1":{"i32":69}}},'
        '"8":{"str":"aGk"},"9":{"dbl":"NaN"},"10":{"i8":3},"11":{"i16":4},"12":{"set":["i32",1,5]}}'
    )
    fields = (
        ThriftField(1, "s", STRING), ThriftField(2, "big", I64), ThriftField(3, "flag", BOOL),
        ThriftField(4, "d", DOUBLE), ThriftField(5, "l", list_of(STRING)), ThriftField(6, "m", map_of(I32, STRING)),
        ThriftField(7, "r", record(ThriftField(1, "k", I32))), ThriftField(8, "bin", BINARY),
        ThriftField(9, "nan", DOUBLE), ThriftField(10, "b", BYTE), ThriftField(11, "h", I16),
        ThriftField(12, "st", set_of(I32)), ThriftField(99, "absent", STRING),
    )
    df = spark.createDataFrame([(bytearray(sample.encode()),)], "payload binary")
    out = classify_thrift(df, fields).select("reason", *decoded_columns(fields)).collect()[0]
    assert out["reason"] is None
    assert out["s"] == "view" and out["big"] == 9007199254740993 and out["flag"] is True
    assert out["d"] == 1.5 and out["l"] == ["a", "b"] and out["m"] == {7: "x"} and out["r"]["k"] == 69
    assert bytes(out["bin"]) == b"hi" and math.isnan(out["nan"]) and out["b"] == 3 and out["h"] == 4
    assert out["st"] == [5] and out["absent"] is None
