"""Plain-Python statements of the staging rules, used as brute-force answers."""

from __future__ import annotations

import json

LOG_KEYS = [
    ("ts", "ts", "integral"), ("sessionId", "sessionid", "integral"), ("userId", "userid", "text"),
    ("auth", "auth", "text"), ("page", "page", "text"), ("level", "level", "text"),
    ("artist", "artist", "text"), ("song", "song", "text"), ("length", "length", "number"),
    ("firstName", "firstname", "text"), ("lastName", "lastname", "text"), ("gender", "gender", "text"),
    ("location", "location", "text"), ("userAgent", "useragent", "text"),
    ("itemInSession", "iteminsession", "integer"), ("method", "method", "text"),
    ("status", "status", "integer"), ("registration", "registration", "integral"),
]


def _reject_constant(name):
    raise ValueError(name)


def one_object(text: str):
    """The JSON object the text holds, or None when it is not exactly one object."""
    s = text.strip(" ")
    if not s.startswith("{"):
        return None
    try:
        dec = json.JSONDecoder(parse_constant=_reject_constant, object_pairs_hook=_no_duplicates)
        obj, end = dec.raw_decode(s)
    except ValueError:
        return None
    if s[end:].strip(" \t\r\n"):
        return None
    return obj if isinstance(obj, dict) else None


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def fits(value, kind: str) -> bool:
    if value is None:
        return True
    if isinstance(value, bool):
        return False
    if kind == "text":
        return isinstance(value, str)
    if kind == "number":
        return isinstance(value, (int, float))
    if isinstance(value, float):
        if kind == "integer" or not value.is_integer():
            return False
        value = int(value)
    if not isinstance(value, int):
        return False
    bound = 2**31 if kind == "integer" else 2**63
    return -bound <= value < bound


def typed(value, kind):
    if value is None:
        return None
    if kind in ("integral", "integer"):
        return int(value)
    if kind == "number":
        return float(value)
    return value


def parse_line(line: str):
    """(blank, good, typed values) of one log line."""
    if line.strip(" ") == "":
        return True, False, None
    obj = one_object(line)
    if obj is None:
        return False, False, None
    if not all(fits(obj.get(k), kind) for k, _, kind in LOG_KEYS):
        return False, False, None
    return False, True, tuple(typed(obj.get(k), kind) for k, _, kind in LOG_KEYS)
