"""Decoding of adviser replies: find the JSON object, parse it strictly, and
coerce proposed parameter changes.

Column functions find the text that should hold the object, and only that text
goes to the strict parser, over Arrow batches in a pandas UDF. Spark's own JSON readers are too lenient here (``from_json``
accepts single quotes and ``try_parse_json`` accepts trailing text).
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

DELTA_KEYS = ("delta_epsilon", "delta_alpha", "delta_beta")
_NUMBER_TEXT = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


class _Invalid(ValueError):
    pass


def object_text(reply: Column) -> Column:
    """The text that should hold the object: what a json fence, or else the first
    fence, encloses, and of that everything from the first to the last brace."""
    fence = F.when(reply.contains("```json"), F.regexp_extract(reply, r"(?s)```json(.*?)(```|\z)", 1)).when(
        reply.contains("```"), F.regexp_extract(reply, r"(?s)```(.*?)(```|\z)", 1)).otherwise(reply)
    braces = F.regexp_extract(fence, r"(?s)\{.*\}", 0)
    return F.when(braces != "", braces).otherwise(fence)


def _reject_constant(name: str) -> float:
    raise _Invalid(name)


def strict_object(text: str) -> dict | None:
    """The JSON object in ``text``, or None unless it is exactly one strict object.

    Double quotes only, nothing after the object, no NaN or Infinity; later
    duplicate keys win.
    """
    try:
        value = json.loads(text, parse_constant=_reject_constant, parse_int=float)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _number(value: object) -> float:
    if isinstance(value, bool):
        raise _Invalid("boolean")
    if isinstance(value, (int, float)):
        number = float(value)
    elif isinstance(value, str) and _NUMBER_TEXT.match(value.strip()):
        number = float(value.strip())
    else:
        raise _Invalid("not a number")
    if not math.isfinite(number):
        raise _Invalid("not finite")
    return number


def coerce_delta(value: object) -> float:
    """NULL or absent -> 0; a number; a numeric string (blanks allowed); the first
    element of a non-empty list. Anything else raises ValueError."""
    if value is None:
        return 0.0
    if isinstance(value, list):
        if not value:
            raise _Invalid("empty list")
        return _number(value[0])
    return _number(value)


def decode_object(text: str | None, kind: str | None) -> dict:
    """Decode the object text of one reply into the fields of ``DECODED``."""
    out = {"ok": False, "has_regime": False, "regime": None, "rationale": None,
           "deltas_ok": False, "delta_epsilon": None, "delta_alpha": None, "delta_beta": None}
    obj = None if text is None else strict_object(text)
    if obj is None:
        return out
    out["ok"] = True
    out["has_regime"] = "regime" in obj
    for key in ("regime", "rationale"):
        if isinstance(obj.get(key), str):
            # halves of a surrogate pair can't be stored as UTF-8
            out[key] = obj[key].encode("utf-8", "replace").decode()
    if kind == "tuning":
        try:
            deltas = {k: coerce_delta(obj.get(k)) for k in DELTA_KEYS}
        except _Invalid:
            return out
        out.update(deltas)
        out["deltas_ok"] = True
    return out


DECODED = StructType([
    StructField("ok", BooleanType()),
    StructField("has_regime", BooleanType()),
    StructField("regime", StringType()),
    StructField("rationale", StringType()),
    StructField("deltas_ok", BooleanType()),
    StructField("delta_epsilon", DoubleType()),
    StructField("delta_alpha", DoubleType()),
    StructField("delta_beta", DoubleType()),
])


@F.pandas_udf(DECODED)
def _decode_batch(text: pd.Series, kind: pd.Series) -> pd.DataFrame:
    rows = [decode_object(None if pd.isna(t) else t, None if pd.isna(k) else k)
            for t, k in zip(text, kind)]
    return pd.DataFrame(rows, columns=DECODED.fieldNames())


def decode_replies(reply: Column, kind: Column) -> Column:
    """Struct column of decoded reply fields (see ``DECODED``)."""
    return _decode_batch(object_text(reply), kind)
