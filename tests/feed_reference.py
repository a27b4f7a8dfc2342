"""A plain-Python statement of the feed-line rules, used to check the Spark parser."""

from __future__ import annotations

import json
import re

DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def _reject(_):
    raise ValueError("not standard JSON")


def one_object(line):
    if line is None:
        return None
    try:
        v = json.loads(line.strip(), parse_constant=_reject)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def stars_value(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL.fullmatch(v):
        return float(v)
    return None


def whole(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return int(v) if float(v).is_integer() else None


def text_or_none(v):
    return v if isinstance(v, str) else None


def parse(line):
    obj = one_object(line)
    if obj is None:
        return dict(corrupt=True, review_id=None, user_id=None, business_id=None, stars=None,
                    useful=None, funny=None, cool=None, text=None, date=None)
    return dict(corrupt=False, review_id=text_or_none(obj.get("review_id")),
                user_id=text_or_none(obj.get("user_id")), business_id=text_or_none(obj.get("business_id")),
                stars=stars_value(obj.get("stars")), useful=whole(obj.get("useful")),
                funny=whole(obj.get("funny")), cool=whole(obj.get("cool")),
                text=text_or_none(obj.get("text")), date=text_or_none(obj.get("date")))


def reason(p):
    if p["corrupt"]:
        return "not_json"
    if p["review_id"] is None or p["user_id"] is None or p["business_id"] is None:
        return "missing_key"
    if p["stars"] is None or not 1 <= p["stars"] <= 5:
        return "bad_stars"
    return None
