"""The message stream's JSON envelope ``{"id": "<snowflake>", "content": "<text>"}``.

Decoding is strict: a record goes through only when its value is a JSON
object whose id is acceptable and whose content is a string (or absent).
Every other record is set aside with the first failing check as its reason,
so one bad record never stops the rest.

Acceptable ids: missing, null or ``""`` (message id 0); a string of 1 to 19
ASCII digits that fits a signed 64-bit integer; or a JSON integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The two envelope fields; any other key in the object is ignored.
ENVELOPE_FIELDS = ("id", "content")

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_DIGITS = r"^[0-9]{1,19}\z"
_OBJECT_START = r"^[ \t\n\r]*\{"
# What follows an object that isn't all of the text, if the text inside brackets still parses.
_MORE = r"\}[ \t\n\r]*[\],]"


def parsed_once(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name`` = the JSON object that is all of ``text``, evaluated exactly once per row.

    Other text gives null or another kind of value. ``try_parse_json`` ignores what
    follows the first value, so the text is parsed inside brackets, where most
    trailing text is an error. Only where a bracket or comma follows a brace may
    it hide; such text must parse as an object's field too.

    The parse sits behind a one-element ``explode``: filters on columns derived
    from it cannot be pushed below a generator, so the optimizer never copies
    the parse into a predicate.
    """
    inside = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]")))
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), F.col(text), F.lit("}")))
    whole = F.when(~F.col(text).rlike(_MORE) | as_field.isNotNull(), F.try_variant_get(inside, "$[0]", "variant"))
    return df.select("*", F.explode(F.array(whole)).alias(name))


def _checks(value: Column, v: Column) -> dict[str, Column]:
    id_v = F.variant_get(v, "$.id", "variant")
    content_v = F.variant_get(v, "$.content", "variant")
    id_type = F.schema_of_variant(id_v)
    content_type = F.schema_of_variant(content_v)
    id_text = F.try_variant_get(v, "$.id", "string")
    is_object = v.isNotNull() & value.rlike(_OBJECT_START)
    id_absent = id_v.isNull() | (id_type == "VOID")
    digits_value = F.when(
        (id_type == "STRING") & id_text.rlike(_DIGITS), id_text.try_cast("bigint")
    )
    integer_value = F.when(id_type.isin(*_INTEGER_TYPES), F.try_variant_get(v, "$.id", "bigint"))
    msg_id = (
        F.when(id_absent | ((id_type == "STRING") & (id_text == "")), F.lit(0).cast("long"))
        .otherwise(F.coalesce(digits_value, integer_value))
    )
    content_absent = content_v.isNull() | (content_type == "VOID")
    content_ok = content_absent | (content_type == "STRING")
    content = F.when(content_absent, F.lit("")).otherwise(F.try_variant_get(v, "$.content", "string"))
    reason = (
        F.when(~is_object | is_object.isNull(), F.lit("bad_json"))
        .when(msg_id.isNull(), F.lit("bad_id"))
        .when(~content_ok, F.lit("bad_content"))
    )
    return {"msg_id": msg_id, "content": content, "reason": reason}


def classify_records(records: DataFrame) -> DataFrame:
    """Records with ``msg_id``, ``content`` and ``reason`` (null when accepted).

    The JSON is parsed once per record; both the accepted and the rejected
    view are filters over this one projection.
    """
    c = _checks(F.col("value"), F.col("_v"))
    return parsed_once(records, "value", "_v").select(
        "topic_partition",
        "record_offset",
        "published_at",
        "value",
        c["reason"].alias("reason"),
        c["msg_id"].alias("msg_id"),
        c["content"].alias("content"),
    )


def accepted_content(records: DataFrame) -> DataFrame:
    """All records with ``content`` null when rejected, for line splitting without a filter."""
    return classify_records(records).select(
        "topic_partition", "record_offset", "published_at", "msg_id",
        F.when(F.col("reason").isNull(), F.col("content")).alias("content"),
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """Accepted records as ``(topic_partition, record_offset, msg_id, content)``."""
    return (
        classify_records(records)
        .where(F.col("reason").isNull())
        .select("topic_partition", "record_offset", "published_at", "msg_id", "content")
    )


def quarantine_messages(records: DataFrame) -> DataFrame:
    """Rejected records, value unchanged, with the first failing check as reason."""
    return (
        classify_records(records)
        .where(F.col("reason").isNotNull())
        .select("topic_partition", "record_offset", "value", "reason")
    )


def encode_envelope(id_col: Column, content_col: Column) -> Column:
    """The JSON envelope text: id as a string, non-ASCII characters unescaped."""
    return F.to_json(F.struct(id_col.alias("id"), content_col.alias("content")))
