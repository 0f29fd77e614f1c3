"""Text helpers for reports and log views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .snowflake import exact_div

# Log severity keywords, in the order the classes are tested (first match wins).
SEVERITY_KEYWORDS = (
    ("err", ("error", "exception", "traceback", "errno", "failed", "critical")),
    ("warn", ("warn", "aviso", "retry")),
    ("ok", ("kill", "enviado", "upsert", "batch", "commit", "published", "processado")),
)
PLAIN = "plain"


def severity(line: Column) -> Column:
    """err / warn / ok / plain by case-insensitive substring match."""
    low = F.lower(line)
    expr = None
    for label, words in SEVERITY_KEYWORDS:
        cond = None
        for w in words:
            c = F.instr(low, w) > 0
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(PLAIN))


def duration_text(ms: Column) -> Column:
    """``{h}h {mm}m {ss}s`` when at least an hour, else ``{m}m {ss}s``; seconds floored."""
    s = exact_div(ms, 1000)
    h = exact_div(s, 3600)
    m = F.pmod(exact_div(s, 60), F.lit(60))
    sec = F.pmod(s, F.lit(60))
    return F.when(ms.isNull(), F.lit(None).cast("string")).when(
        h > 0, F.format_string("%dh %02dm %02ds", h, m, sec)
    ).otherwise(F.format_string("%dm %02ds", exact_div(s, 60), sec))


def streak_tier(kill_streak: Column) -> Column:
    """Dashboard colour band of a best kill streak."""
    return (
        F.when(kill_streak >= 10, "red")
        .when(kill_streak >= 5, "orange")
        .when(kill_streak >= 3, "yellow")
        .otherwise("none")
    )
