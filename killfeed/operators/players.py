"""Per-player statistics from kill events.

Each event is a kill for the killer and a death for the victim. Per nick
(exact binary strings) participations are ordered by ``msg_id``, ``line_no``
(null first), ``killer``, ``victim``, ``minute`` and then the kill before the
death, so a self-kill is a kill followed by a death.

Streaks use a summary that combines associatively. For a contiguous stretch
of one player's participations it holds the counts, the longest runs inside
it, the kills before its first death (``lead_k``), the kills after its last
death (``tail_k``), the death-side equivalents and the last clan. Two
adjacent stretches combine as::

    kills   = a.kills + b.kills
    best_k  = max(a.best_k, b.best_k, a.tail_k + b.lead_k)   (only if b.lead_k > 0)
    tail_k  = a.tail_k + b.kills   if b.deaths == 0   else b.tail_k
    clan    = b.clan if b has rows else a.clan

and symmetrically for deaths. The same rule advances a stored stats row by a
batch of later events, so full rebuilds and incremental updates share code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ratios import player_kd
from ..functions.snowflake import snowflake_ms, utc_date
from ..sources.tables import STATS_COLUMNS
from .ordered import CHUNK, chunk_window, ordered_chunks, running

KILL, DEATH = "kill", "death"

# Order of one player's participations.
ORDER = ("msg_id", "line_no", "killer", "victim", "minute", "side_rank")

SUMMARY_FIELDS = ("kills", "deaths", "lead_k", "lead_d", "best_k", "best_d", "tail_k", "tail_d")


def participations(events: DataFrame) -> DataFrame:
    """Two rows per event: the killer's kill and the victim's death.

    A generator over an array of two structs, so both rows come from one scan.
    ``side_rank`` is 0 for the kill and 1 for the death.
    """
    return events.select(
        "msg_id", "line_no", "minute", "killer", "victim",
        F.inline(F.array(
            F.struct(F.lit(KILL).alias("side"), F.lit(0).alias("side_rank"),
                     F.col("killer").alias("nick"), F.col("killer_clan").alias("clan")),
            F.struct(F.lit(DEATH).alias("side"), F.lit(1).alias("side_rank"),
                     F.col("victim").alias("nick"), F.col("victim_clan").alias("clan")),
        )),
    )


def player_totals(events: DataFrame) -> DataFrame:
    """Kills and deaths per nick; a plain aggregate with map-side combining."""
    parts = participations(events)
    return parts.groupBy("nick").agg(
        F.count_if(F.col("side_rank") == 0).alias("kills"),
        F.count_if(F.col("side_rank") == 1).alias("deaths"),
    )


def _order_cols() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ORDER]


def chunk_summaries(events: DataFrame) -> DataFrame:
    """One streak summary per (nick, chunk) of ordered participations."""
    return chunk_summaries_of(participations(events))


def chunk_summaries_of(parts: DataFrame, by: tuple[str, ...] = ("nick",)) -> DataFrame:
    """As :func:`chunk_summaries`, from participation rows; ``by`` may cut a nick's rows further, in their order.

    Then each summary also has the first and last position it covers.
    """
    places = (F.struct(*ORDER).alias("place"),) if len(by) > 1 else ()
    order = _order_cols()
    chunked = ordered_chunks(parts.select(*by, "clan", *ORDER), "nick", order)
    w = chunk_window(*by, order=order)
    numbered = chunked.select(*by, CHUNK, "clan", *ORDER, F.row_number().over(w).alias("n"))
    marks = numbered.select(
        *by, CHUNK, "clan", "side_rank", "n", *places,
        F.max(F.when(F.col("side_rank") == 1, F.col("n"))).over(running(w)).alias("last_d"),
        F.max(F.when(F.col("side_rank") == 0, F.col("n"))).over(running(w)).alias("last_k"),
    )
    ends = (F.min("place").alias("first_place"), F.max("place").alias("last_place")) if places else ()
    return marks.groupBy(*by, CHUNK).agg(*[F.expr(e) for e in _CHUNK_AGGS], *ends)


# Per (nick, chunk): counts, leading and trailing runs, longest runs, last clan.
_CHUNK_AGGS = (
    "count_if(side_rank = 0) AS kills",
    "count_if(side_rank = 1) AS deaths",
    "coalesce(min(IF(side_rank = 1, n, NULL)) - 1, count(1)) AS lead_k",
    "coalesce(min(IF(side_rank = 0, n, NULL)) - 1, count(1)) AS lead_d",
    "coalesce(max(IF(side_rank = 0, n - coalesce(last_d, 0), NULL)), 0) AS best_k",
    "coalesce(max(IF(side_rank = 1, n - coalesce(last_k, 0), NULL)), 0) AS best_d",
    "count(1) - coalesce(max(IF(side_rank = 1, n, NULL)), 0) AS tail_k",
    "count(1) - coalesce(max(IF(side_rank = 0, n, NULL)), 0) AS tail_d",
    "max_by(clan, n) AS clan",
)

_LONGS = ", ".join(f"'{f}', CAST({{{f}}} AS BIGINT)" for f in SUMMARY_FIELDS)
_SUMMARY_SQL = (
    "named_struct('chunk', CAST({chunk} AS BIGINT), 'seed', {seed}, " + _LONGS
    + ", 'clan', CAST({clan} AS STRING), 'kd', CAST({kd} AS DECIMAL(18,2)))"
)


def _summary_sql(seed: str, chunk: str, fields: dict[str, str], clan: str, kd: str = "NULL") -> str:
    return _SUMMARY_SQL.format(seed=seed, chunk=chunk, clan=clan, kd=kd, **fields)


_ZERO = _summary_sql("false", "-1", {f: "0" for f in SUMMARY_FIELDS}, "NULL")

# Stretch a followed by stretch b (see the module docstring); a seed b replaces the start.
_COMBINE = {
    "kills": "a.kills + b.kills",
    "deaths": "a.deaths + b.deaths",
    "lead_k": "IF(a.deaths = 0, a.kills + b.lead_k, a.lead_k)",
    "lead_d": "IF(a.kills = 0, a.deaths + b.lead_d, a.lead_d)",
    "best_k": "greatest(a.best_k, b.best_k, IF(b.lead_k > 0, a.tail_k + b.lead_k, 0))",
    "best_d": "greatest(a.best_d, b.best_d, IF(b.lead_d > 0, a.tail_d + b.lead_d, 0))",
    "tail_k": "IF(b.deaths = 0, a.tail_k + b.kills, b.tail_k)",
    "tail_d": "IF(b.kills = 0, a.tail_d + b.deaths, b.tail_d)",
}
_FOLD = "aggregate(parts, {zero}, (a, b) -> {step})".format(
    zero=_ZERO,
    step=_summary_sql(
        "false", "b.chunk", {f: f"IF(b.seed, b.{f}, {e})" for f, e in _COMBINE.items()},
        "IF(b.seed, b.clan, coalesce(b.clan, a.clan))", "IF(b.seed, b.kd, a.kd)",
    ),
)


_STEPS = "slice(aggregate(parts, array({zero}), (done, b) -> concat(done, array({step}))), 2, size(parts))".format(
    zero=_ZERO,
    step=_summary_sql("false", "b.chunk", {f: re.sub(r"\ba\.", "element_at(done, -1).", e) for f, e in _COMBINE.items()},
                      "coalesce(b.clan, element_at(done, -1).clan)"),
)


def stats_by_day(events: DataFrame) -> DataFrame:
    """Each player's stats after every day with events of theirs, with the span of days for which they hold.

    The per-nick array holds one small struct per active day.
    """
    days = day_summaries(participations(events)).select(
        "nick", F.expr(_summary_sql("false", "unix_date(day)", {f: f for f in SUMMARY_FIELDS}, "clan")).alias("s"))
    per_nick = days.groupBy("nick").agg(F.array_sort(F.collect_list("s")).alias("parts")).select("nick", F.expr(_STEPS).alias("steps"))
    each = per_nick.select("nick", "steps", F.posexplode("steps").alias("i", "t"))
    date = lambda chunk: F.date_from_unix_date(chunk.cast("int"))
    t = F.col("t")
    return each.select(
        "nick", date(t["chunk"]).alias("valid_from"), F.date_sub(date(F.get("steps", F.col("i") + 1)["chunk"]), 1).alias("valid_to"), t["clan"].alias("clan"),
        t["kills"].alias("kills"), t["deaths"].alias("deaths"), player_kd(t["kills"], t["deaths"]).alias("kd"),
        t["best_k"].alias("kill_streak"), t["best_d"].alias("death_streak"), t["tail_k"].alias("cur_kill_streak"), t["tail_d"].alias("cur_death_streak"))


def fold_summaries(summaries: DataFrame) -> DataFrame:
    """Combine each nick's summaries in chunk order into one stats row.

    The per-nick array holds one small struct per chunk the nick spans (plus
    an optional seed), so its length is bounded by the number of chunks.
    """
    per_nick = summaries.groupBy("nick").agg(F.array_sort(F.collect_list("s")).alias("parts"))
    folded = per_nick.select(
        "nick",
        F.expr(_FOLD).alias("t"),
        F.expr("exists(parts, x -> NOT x.seed)").alias("has_new"),
        F.expr("get(filter(parts, x -> x.seed), 0).kd").alias("seed_kd"),
    )
    t = F.col("t")
    return folded.select(
        "nick",
        t["clan"].alias("clan"),
        t["kills"].alias("kills"),
        t["deaths"].alias("deaths"),
        player_kd(t["kills"], t["deaths"]).alias("kd"),
        t["best_k"].alias("kill_streak"),
        t["best_d"].alias("death_streak"),
        t["tail_k"].alias("cur_kill_streak"),
        t["tail_d"].alias("cur_death_streak"),
        "has_new",
        "seed_kd",
    )


def _as_summary_rows(chunks: DataFrame) -> DataFrame:
    fields = {f: f for f in SUMMARY_FIELDS}
    return chunks.select("nick", F.expr(_summary_sql("false", CHUNK, fields, "clan")).alias("s"))


def day_summaries(parts: DataFrame) -> DataFrame:
    """One summary per nick and UTC day of participation rows, with the first and last position it covers."""
    chunks = chunk_summaries_of(parts.withColumn("day", utc_date(snowflake_ms(F.col("msg_id")))), ("nick", "day"))
    return _joined_days(_day_rows(chunks, CHUNK))


def extend_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summaries of ``before`` followed by those of ``after``, which come later on each day that both have."""
    return _joined_days(_day_rows(before, "0").unionByName(_day_rows(after, "1")))


def _day_rows(summaries: DataFrame, chunk: str) -> DataFrame:
    own = F.expr(_summary_sql("false", chunk, {f: f for f in SUMMARY_FIELDS}, "clan"))
    return summaries.select("nick", "day", own.alias("s"), "first_place", "last_place")


def _joined_days(rows: DataFrame) -> DataFrame:
    per_day = rows.groupBy("nick", "day").agg(
        F.array_sort(F.collect_list("s")).alias("parts"), F.min("first_place").alias("first_place"), F.max("last_place").alias("last_place"))
    folded = per_day.select("nick", "day", F.expr(_FOLD).alias("t"), "first_place", "last_place")
    return folded.select("nick", "day", *(F.col(f"t.{f}").alias(f) for f in SUMMARY_FIELDS), F.col("t.clan").alias("clan"), "first_place", "last_place")


def stats_from_days(prior: DataFrame, days: DataFrame) -> DataFrame:
    """Stored stats rows advanced by the summaries of later days."""
    # Counted from far below any id's day, so the prior row stays first.
    rows = days.select("nick", F.expr(_summary_sql("false", "unix_date(day) + 1000000", {f: f for f in SUMMARY_FIELDS}, "clan")).alias("s"))
    return _advanced(_seeds(prior).unionByName(rows))


def player_stats(events: DataFrame) -> DataFrame:
    """The nine-column player table from a whole event history."""
    folded = fold_summaries(_as_summary_rows(chunk_summaries(events)))
    return folded.select(*STATS_COLUMNS)


def merge_player_stats(prior: DataFrame, new_events: DataFrame) -> DataFrame:
    """Advance stored stats rows by later events without rereading history.

    New events are applied after each nick's stored row in participation
    order; a nick missing from ``prior`` starts at zero. Rows without new
    events come back unchanged, including their stored K/D.
    """
    return merge_participations(prior, participations(new_events))


def merge_participations(prior: DataFrame, parts: DataFrame) -> DataFrame:
    """As :func:`merge_player_stats`, from participation rows."""
    return _advanced(_seeds(prior).unionByName(_as_summary_rows(chunk_summaries_of(parts))))


def _seeds(prior: DataFrame) -> DataFrame:
    seed_fields = {
        "kills": "kills", "deaths": "deaths", "lead_k": "0", "lead_d": "0", "best_k": "kill_streak",
        "best_d": "death_streak", "tail_k": "cur_kill_streak", "tail_d": "cur_death_streak",
    }
    return prior.select("nick", F.expr(_summary_sql("true", "-1", seed_fields, "clan", "kd")).alias("s"))


def _advanced(summaries: DataFrame) -> DataFrame:
    folded = fold_summaries(summaries)
    return folded.select(
        "nick", "clan", "kills", "deaths",
        F.when(F.col("has_new"), F.col("kd")).otherwise(F.col("seed_kd")).alias("kd"),
        "kill_streak", "death_streak", "cur_kill_streak", "cur_death_streak",
    )
