"""An erased player is gone from every table, and nobody else changes."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from helpers import spark_rows
from killfeed.plans import feed, players
from killfeed.plans.privacy import NICK_COLUMNS, forget_player
from killfeed.session import new_run_dir
from killfeed.sources import tables

NICK, ALIAS = "Vortex_BR", "apagado-1"


def renamed(value):
    """Any value of a row with the nick replaced, by plain Python."""
    if isinstance(value, str):
        return ALIAS if value == NICK else value.replace(f"**{NICK}**", f"**{ALIAS}**")
    if isinstance(value, tuple):
        return tuple(map(renamed, value))
    return value


def plain(value):
    return tuple(map(plain, value)) if isinstance(value, (list, Row)) else value


@pytest.mark.parametrize("source", ["sf0001", "odd"])
def test_only_the_nick_changes(spark, request, source, tmp_path):
    folder, out = request.getfixturevalue(source), str(tmp_path / "out")
    archive = str(tmp_path / "archive")
    feed.archive_stream(spark, folder, archive)
    found = {r.table_name: (r.total_rows, r.changed_rows) for r in forget_player(spark, folder, out=out, archive=archive).collect()}
    assert set(found) == set(NICK_COLUMNS)
    for name in NICK_COLUMNS:
        before, after = ([plain(r) for r in tables.read_table(spark, f, name).collect()] for f in (folder, out))
        want = [renamed(r) for r in before]
        assert sorted(after, key=repr) == sorted(want, key=repr)
        assert found[name] == (len(before), sum(a != b for a, b in zip(before, want)))
    assert found["kill_events"][1] > 0 and found["feed_records"][1] > 0
    kept = spark.read.schema(tables.FEED_RECORDS).parquet(f"{out}/archive").drop("day")
    assert spark_rows(kept) == spark_rows(tables.feed_records(spark, out).distinct())

    name = lambda c: F.when(F.col(c) == NICK, ALIAS).otherwise(F.col(c)).alias(c)
    assert spark_rows(players.player_totals(spark, out)) == spark_rows(players.player_totals(spark, folder).withColumn("nick", name("nick")))
    assert spark_rows(feed.parse_kills(spark, out)) == spark_rows(
        feed.parse_kills(spark, folder).withColumns({c: name(c) for c in ("killer", "victim")}))
    assert forget_player(spark, out).where("changed_rows > 0").count() == 0
    with pytest.raises(FileExistsError):
        forget_player(spark, folder, out=out)


def test_an_alias_in_use_or_unfit_is_refused(spark, sf0001):
    other = tables.stats_snapshot(spark, sf0001).where(F.col("nick") != NICK).first().nick
    for alias in (other, "a*b", 'a"b'):
        with pytest.raises(ValueError):
            forget_player(spark, sf0001, alias=alias)


def test_neighbours_and_escaped_nicks_are_replaced(spark, sf0001):
    # A made-up nick that JSON writes with an escape, twice with shared asterisks.
    folder = new_run_dir(spark, "t-nick")
    for name in (*NICK_COLUMNS, "session_state"):
        rows = tables.read_table(spark, sf0001, name).limit(1)
        if name == "feed_records":
            rows = rows.withColumn("value", F.lit(r'**a\"b**a\"b**a\"b** **A\"b**'))
        rows.write.parquet(tables.table_path(folder, name))
    out = new_run_dir(spark, "t-erased")
    forget_player(spark, folder, 'a"b', "x", out)
    assert tables.feed_records(spark, out).first().value == r'**x**x**x** **A\"b**'
