"""Rejected stream records of which enough is left to say what was sent.

Two kinds can be repaired. A text that breaks off is closed where it ends, if it
still names a whole id and holds a string as content. An id with something
around its digits is cut down to them. What comes out is an envelope again and
passes the same checks as any other record.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .envelopes import decode_messages

_STRING = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"', re.S)
# A string without its closing quote, up to its last whole escape.
_OPEN_STRING = re.compile(r'"[^"\\]*(?:\\(?:u[0-9A-Fa-f]{4}|[^u])[^"\\]*)*', re.S)
_CUT_ESCAPE = re.compile(r"\\?|\\u[0-9A-Fa-f]{0,3}")
# What may follow a text that ends outside a string: nothing, or the rest of a number, field, value or word.
_ENDINGS = ("", "0", ":0", '"_":0', *(word[i:] for word in ("true", "false", "null") for i in range(1, len(word))))
# A message id's digits.
_ID_DIGITS = range(17, 20)


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def closed_envelope(text: str) -> str | None:
    """The envelope that a text breaking off inside a JSON object had so far; None if its id or content is missing or unusable."""
    bare = _STRING.sub(lambda m: " " * len(m[0]), text)
    start = bare.find('"')
    open_brackets = []
    for c in re.findall(r"[\[\]{}]", bare if start < 0 else bare[:start]):
        if c in "[{":
            open_brackets.append("]" if c == "[" else "}")
        elif not open_brackets or open_brackets.pop() != c:
            return None
    if not open_brackets or not text.lstrip(" \t\r\n").startswith("{"):
        return None
    head, endings = text, _ENDINGS
    if start >= 0:
        end = _OPEN_STRING.match(text, start).end()
        if not _CUT_ESCAPE.fullmatch(text, end):
            return None
        head, endings = text[:end], ('"', '_":0')
    for ending in endings:
        try:
            fields = json.loads(head + ending + "".join(reversed(open_brackets)), object_pairs_hook=list, parse_constant=_no_constant)
            break
        except (ValueError, RecursionError):
            continue
    else:
        return None
    names = [name for name, _ in fields]
    if names.count("id") != 1 or names.count("content") != 1:
        return None
    unfinished = names[-1] if ending or text[-1].isdigit() else None
    found = dict(fields)
    if unfinished == "id" or not isinstance(found["content"], str):
        return None
    if unfinished == "content" and "\ud800" <= found["content"][-1:] <= "\udbff":
        found["content"] = found["content"][:-1]  # the first half of a character written as two escapes
    return json.dumps({"id": found["id"], "content": found["content"]})


def trimmed_envelope(text: str) -> str | None:
    """The envelope with its id cut down to the one run of digits in it; None if there isn't exactly one of an id's length."""
    found = json.loads(text)
    runs = re.findall("[0-9]+", found["id"]) if isinstance(found["id"], str) else []
    return json.dumps(found | {"id": runs[0]}) if len(runs) == 1 and len(runs[0]) in _ID_DIGITS else None


@F.pandas_udf(StringType())
def _mended(value: pd.Series, reason: pd.Series) -> pd.Series:
    repairs = {"bad_json": closed_envelope, "bad_id": trimmed_envelope}
    return pd.Series([repairs[r](v) if v is not None and r in repairs else None for v, r in zip(value, reason)], dtype=object)


def repaired_messages(quarantined: DataFrame) -> DataFrame:
    """The messages of those rejected records that can be repaired, as ``decode_messages`` returns them.

    Python sees rejected records only.
    """
    mended = quarantined.select("topic_partition", "record_offset", F.lit(None).cast("timestamp").alias("published_at"),
                                _mended("value", "reason").alias("value"))
    return decode_messages(mended)
