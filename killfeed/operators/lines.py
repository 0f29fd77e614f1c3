"""Cutting message content into numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lines end at every maximal run of CR and LF; no other character cuts.
LINE_BREAKS = "[\r\n]+"


def split_lines(messages: DataFrame, keep: tuple[str, ...] = ("topic_partition", "record_offset", "msg_id")) -> DataFrame:
    """One row per line of ``content`` with its 0-based ``line_no``.

    Empty content gives one empty line; a leading or trailing break gives an
    empty piece at that end; null content gives no line. No shuffle: this is a
    generator in the scan stage.
    """
    return messages.select(
        *keep, F.posexplode(F.split(F.col("content"), LINE_BREAKS, -1)).alias("line_no", "line")
    )
