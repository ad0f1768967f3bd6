"""Erasure of guests from a stored log, compared with a plain reading of the bytes."""

import collections
import datetime
import re

from tallystream.sinks import erasure

NAME = re.compile(rb"(?=([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}))", re.I)


def _guids(row):
    return {g.decode().lower() for value in (row[4], row[5]) for g in NAME.findall(value or b"")}


def test_erased_guests_leave_nothing_behind(spark):
    """Made-up guests: named in keys, in values, in broken bytes, in upper case, two in one row, and one within another."""
    a, b, c = (f"{d * 8}-0000-4000-8000-{d * 12}" for d in "abc")
    within = f"{a}-1111-4111-8111-{'d' * 12}"  # its first eight digits are the last of the guest before
    good = lambda guid: f'{{"data":["hotel_view","Inn","{guid}","1"]}}'.encode()
    payloads = [(a, good(a)), (None, good(b)), (None, b"\xff\xfe" + a.upper().encode() + b"\x80{"), (b, good(a)), (c, good(c)), (None, None), (c, b"{}"), ("x", within.encode()), (None, b"a" + b.encode() + b"0"), (a[:-1], good(""))]
    day = datetime.datetime(2026, 3, 2)
    rows = [("t", 0, i, day + datetime.timedelta(hours=9 * i), k and bytearray(k.encode()), v and bytearray(v)) for i, (k, v) in enumerate(payloads)]
    rows += [rows[0], rows[4]]  # delivered twice
    log = erasure.SignalLog(spark)
    log.replace(spark.createDataFrame([(*r, "more") for r in rows], erasure.LOG_SCHEMA + ", guids string"))
    requests = [a.upper(), b, b, None, within[28:], "e" * 8 + a[8:]]
    report = log.erase(spark.createDataFrame([(r,) for r in requests], "guid string"))
    wanted = {r.lower() for r in requests if r}
    expected = collections.Counter(g for r in rows for g in _guids(r) & wanted or {None})
    got = {r.guid: r for r in report.collect()}
    assert set(got) == wanted | {None}
    assert {g: r.n_rows for g, r in got.items()} == {g: expected[g] for g in got}
    assert {g: r.n_left for g, r in got.items()} == {g: 0 if g else expected[None] for g in got}
    assert got[a].n_bad == 2 and got[None].n_bad == 2 and got[b].n_bad == 1
    left = sorted((r.kafka_offset, r.msg_key, r.msg_value) for r in log.read().collect())
    assert left == sorted((r[2], r[4], r[5]) for r in rows if not _guids(r) & wanted)
    stored = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(log.path)
    assert stored.count() == len(left)  # no copy of the deleted rows in any folder


def test_erasing_from_an_empty_log(spark):
    log = erasure.SignalLog(spark)
    log.replace(spark.createDataFrame([], erasure.LOG_SCHEMA))
    assert [tuple(r) for r in log.erase(spark.createDataFrame([], "guid string")).collect()] == [(None, 0, 0, 0)]


def test_each_payload_is_decoded_once(spark, monkeypatch):
    """Made-up guests. Offset 1 stands for two different texts, offset 2 for copies, and offset 3 for a record without text."""
    a, b = (f"{d * 8}-0000-4000-8000-{d * 12}" for d in "ab")
    texts = [(1, a), (1, b), (1, "none"), (2, f"{a} {b}"), (2, f"{a} {b}"), (3, None), (4, '{"data":["view","Inn"]}')]
    day, classify, decoded = datetime.datetime(2026, 3, 2), erasure.classify_signals, []
    monkeypatch.setattr(erasure, "classify_signals", lambda rows: decoded.append(rows) or classify(rows))
    log = erasure.SignalLog(spark)
    log.replace(spark.createDataFrame([("t", 0, i, day, None, text and bytearray(text.encode())) for i, text in texts], erasure.LOG_SCHEMA))
    report = log.erase(spark.createDataFrame([(a,), (b,)], "guid string"))
    assert len(decoded) == 1
    # What shares its id with a record that names a guest goes with it.
    assert sorted(map(tuple, report.where("guid is not null").collect())) == [(a, 3, 3, 0), (b, 3, 3, 0)]
    assert [r.n_left for r in report.where("guid is null").collect()] == [2]
    assert sorted(r.kafka_offset for r in log.read().collect()) == [3, 4]
