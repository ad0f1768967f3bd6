"""A plain-Python reading of Thrift JSON records, to test the Spark decoder."""

from __future__ import annotations

import base64
import binascii
import json
import math

INT_RANGES = {"i8": 8, "i16": 16, "i32": 32, "i64": 64}

# (id, name, spec); spec is a tag, or a tuple for containers and records.
FIELDS = [
    (1, "event_type", "str"),
    (2, "hotel_id", "i64"),
    (3, "hotel_name", "str"),
    (4, "guid", "str"),
    (5, "event_ms", "i64"),
    (6, "mobile", "tf"),
    (7, "nightly_rate", "dbl"),
    (8, "amenities", ("lst", "str")),
    (9, "attrs", ("map", "str", "str")),
    (10, "stay", ("rec", [(1, "check_in", "str"), (2, "nights", "i16"), (3, "guests", "i8")])),
    (11, "rank", "i32"),
    (12, "room_ids", ("set", "i64")),
    (13, "token", "bin"),
]


def _tag(spec):
    if isinstance(spec, tuple):
        return spec[0]
    return "str" if spec == "bin" else spec


class Bad(Exception):
    pass


def value(v, spec):
    """(typed, json) values of wire value v, or raise Bad."""
    if isinstance(spec, tuple):
        kind = spec[0]
        if kind in ("lst", "set"):
            if not isinstance(v, list) or len(v) < 2 or v[0] != _tag(spec[1]) or type(v[1]) is not int or v[1] != len(v) - 2:
                raise Bad
            items = [value(x, spec[1]) for x in v[2:]]
            return [i[0] for i in items], [i[1] for i in items]
        if kind == "map":
            if not isinstance(v, list) or len(v) != 4 or v[0] != _tag(spec[1]) or v[1] != _tag(spec[2]):
                raise Bad
            if not isinstance(v[3], dict) or type(v[2]) is not int or v[2] != len(v[3]):
                raise Bad
            vals = {k: value(x, spec[2]) for k, x in v[3].items()}
            return {k: x[0] for k, x in vals.items()}, {k: x[1] for k, x in vals.items()}
        if kind == "rec":
            if not isinstance(v, dict):
                raise Bad
            typed, js = record(v, spec[1])
            return typed, js
    if spec == "str":
        if not isinstance(v, str):
            raise Bad
        return v, v
    if spec == "bin":
        if not isinstance(v, str):
            raise Bad
        try:
            raw = base64.b64decode(v + "=" * (-len(v) % 4), validate=True)
        except (binascii.Error, ValueError):
            raise Bad
        return raw, v
    if spec in INT_RANGES:
        if type(v) is not int:
            raise Bad
        bits = INT_RANGES[spec]
        if not -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
            raise Bad
        return v, v
    if spec == "tf":
        if type(v) is not int or v not in (0, 1):
            raise Bad
        return v == 1, v == 1
    if spec == "dbl":
        if isinstance(v, str) and v in ("NaN", "Infinity", "-Infinity"):
            return float(v), v
        if type(v) in (int, float):
            return float(v), v
        raise Bad
    raise ValueError(spec)


def record(obj, fields):
    """(typed dict, json dict) of a record object; raise Bad(field_id) on a wrong field."""
    typed, js = {}, {}
    for fid, name, spec in fields:
        w = obj.get(str(fid))
        if w is None and str(fid) not in obj:
            typed[name] = None
            continue
        try:
            if not isinstance(w, dict) or len(w) != 1 or _tag(spec) not in w:
                raise Bad
            t, j = value(w[_tag(spec)], spec)
        except Bad:
            raise Bad(fid)
        typed[name], js[name] = t, j
    return typed, js


def classify(payload: bytes | None):
    """('good', typed, json) or (reason, field_id)."""
    if payload is None:
        return ("null_payload", None)
    try:
        text = payload.decode("utf-8")
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (UnicodeDecodeError, ValueError):
        return ("not_json", None)
    if not isinstance(obj, dict):
        return ("not_object", None)
    try:
        typed, js = record(obj, FIELDS)
    except Bad as err:
        return ("wrong_tag", err.args[0])
    return ("good", typed, js)


def same_json(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b
