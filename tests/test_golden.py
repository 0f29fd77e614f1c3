"""Hand-worked cases: kill-line forms, a small session and single-operator examples.

All chat text, ids and nicks below are made up for the tests.
"""

import json
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from killfeed.functions.ratios import player_kd
from killfeed.functions.snowflake import instant, snowflake_ms, utc_minute_label
from killfeed.functions.text import duration_text, severity, streak_tier
from killfeed.operators.dedup import dedup_kills
from killfeed.operators.lines import split_lines
from killfeed.operators.parse import parse_kills, parse_kills_strict
from killfeed.operators.players import player_stats
from killfeed.sources.envelopes import decode_messages, quarantine_messages
from killfeed.sources.tables import CHAT_MESSAGES, FEED_RECORDS

L = {
    "L1": ":crossed_swords: `16:00` <:a:1> `[Red]`**Ana** matou <:b:2> `[Blue]`**Bo**",
    "L2": ":crossed_swords: <:a:1> <:c:3> `[Red]`**Ana** matou <:b:2> <:c:3> `[Blue]`**Bo**",
    "L3": ":crossed_swords: `16:00` `[Red]`**Ana** matou `[Blue]`**Bo**",
    "L4": "news :crossed_swords: `99:99` <:a:1> `[Clã X]`**Zé 2** matou <:b:2> `[Blue]`**Bo** gg",
    "L5": ":crossed_swords: `16:00` <:a:1> `[]`**Ana** matou <:b:2> `[Blue]`**Bo**",
    "L6": ":crossed_swords: `6:00` <:a:1> `[Red]`**Ana** matou <:b:2> `[Blue]`**Bo**",
    "L7": ":crossed_swords: `16:00` <:a:1><:c:3> `[Red]`**Ana** matou <:b:2> `[Blue]`**Bo**",
    "L8": "good game everyone",
}
STRICT = {"L1": True, "L2": False, "L3": False, "L4": True, "L5": False, "L6": False, "L7": False, "L8": False}
LENIENT = {"L1": True, "L2": True, "L3": True, "L4": True, "L5": False, "L6": False, "L7": False, "L8": False}
M1, M2, M3, M4 = 1456361334374400000, 1456361586032640000, 1456361837690880000, 1456362089349120000


def _lines(spark, texts, msg_id=M1):
    rows = [(0, i, msg_id, i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "topic_partition int, record_offset bigint, msg_id bigint, line_no int, line string")


@pytest.mark.parametrize("form", sorted(L))
def test_line_forms(spark, form):
    lines = _lines(spark, [L[form]])
    assert (parse_kills(lines).count() == 1) == LENIENT[form]
    assert (parse_kills_strict(lines).count() == 1) == STRICT[form]


def test_line_values_kept_exactly(spark):
    r = parse_kills(_lines(spark, [L["L4"]])).first()
    assert (r.minute, r.killer_clan, r.killer, r.victim_clan, r.victim) == ("99:99", "Clã X", "Zé 2", "Blue", "Bo")


def test_untimed_line_takes_message_utc_minute(spark):
    assert parse_kills(_lines(spark, [L["L2"]], msg_id=M2)).first().minute == "19:01"
    assert parse_kills(_lines(spark, [L["L2"]], msg_id=0)).first().minute == "00:00"


def test_two_kills_on_a_line_give_the_first(spark):
    r = parse_kills(_lines(spark, [L["L1"] + " " + L["L1"].replace("Bo", "Cy")])).collect()
    assert len(r) == 1 and r[0].victim == "Bo"


def test_unicode_white_space_separators(spark):
    for sep in (" ", " ", "\x1c", "　"):
        assert parse_kills(_lines(spark, [L["L1"].replace(" ", sep)])).count() == 1


def test_split_lines_rules(spark):
    df = spark.createDataFrame([(0, 0, 1, ""), (0, 1, 1, "\r\na\n\nb\r"), (0, 2, 1, "a b\u0085c")],
                               "topic_partition int, record_offset bigint, msg_id bigint, content string")
    got = {(r.record_offset, r.line_no, r.line) for r in split_lines(df).collect()}
    assert got == {(0, 0, ""), (1, 0, ""), (1, 1, "a"), (1, 2, "b"), (1, 3, ""), (2, 0, "a b\u0085c")}


def _records(spark, values):
    rows = [(0, i, datetime(2026, 3, 20, tzinfo=timezone.utc), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_RECORDS)


def test_envelope_decoding(spark):
    values = [
        json.dumps({"id": "123", "content": "a"}), json.dumps({"content": "b"}), json.dumps({"id": None}),
        json.dumps({"id": "", "content": None}), json.dumps({"id": 77, "content": "c"}), "{oops",
        json.dumps({"id": "abc"}), json.dumps({"id": "12e3"}), json.dumps({"id": "99999999999999999999"}),
        json.dumps({"id": 1.5}), json.dumps({"id": "1", "content": 5}), json.dumps([1]), json.dumps({"id": " 1"}),
        json.dumps({"id": "1\n"}),
    ]
    recs = _records(spark, values)
    ok = {r.record_offset: (r.msg_id, r.content) for r in decode_messages(recs).collect()}
    bad = {r.record_offset: r.reason for r in quarantine_messages(recs).collect()}
    assert ok == {0: (123, "a"), 1: (0, "b"), 2: (0, ""), 3: (0, ""), 4: (77, "c")}
    assert bad == {5: "bad_json", 6: "bad_id", 7: "bad_id", 8: "bad_id", 9: "bad_id", 10: "bad_content",
                   11: "bad_json", 12: "bad_id", 13: "bad_id"}


def test_scalar_rules(spark):
    df = spark.createDataFrame(
        [(1, 8, 59_999, "kill failed", 2), (201, 200, 3_600_000, "RETRY batch", 3), (5, 0, 90_061_000, "batch_sent", 5),
         (0, 3, 0, "idle", 10)], "k long, d long, ms long, line string, ks long")
    got = df.select(player_kd(F.col("k"), F.col("d")).alias("kd"), duration_text(F.col("ms")).alias("t"),
                    severity(F.col("line")).alias("s"), streak_tier(F.col("ks")).alias("tier")).collect()
    assert [r.kd for r in got] == [Decimal("0.13"), Decimal("1.01"), Decimal("5.00"), Decimal("0.00")]
    assert [r.t for r in got] == ["0m 59s", "1h 00m 00s", "25h 01m 01s", "0m 00s"]
    assert [r.s for r in got] == ["err", "warn", "ok", "plain"]
    assert [r.tier for r in got] == ["none", "yellow", "orange", "red"]


def test_snowflake_time(spark):
    r = spark.range(1).select(F.lit(M1).alias("m")).select(
        instant(snowflake_ms(F.col("m"))).alias("t"), utc_minute_label(snowflake_ms(F.col("m"))).alias("hm")).first()
    assert r.hm == "19:00"
    assert r.t.replace(tzinfo=timezone.utc) == datetime(2026, 1, 1, 19, 0, tzinfo=timezone.utc)


def _golden_records(spark):
    def line(t, k, v, timed=True):
        kc, kn = k.split("/")
        vc, vn = v.split("/")
        if timed:
            return f":crossed_swords: `{t}` <:a:1> `[{kc}]`**{kn}** matou <:b:2> `[{vc}]`**{vn}**"
        return f":crossed_swords: <:a:1> <:c:3> `[{kc}]`**{kn}** matou <:b:2> <:c:3> `[{vc}]`**{vn}**"

    m1 = "\n".join([line("16:00", "Red/Ana", "Blue/Bo"), line("16:00", "Red/Ana", "Blue/Cy"),
                    line("16:00", "Red/Ana", "Blue/Bo")])
    m2 = "\n".join(["good game everyone", line("", "Red/Ana", "Blue/Bo", False), line("", "Blue/Bo", "Red/Ana", False)])
    m3 = "\n".join([line("16:02", "Red/Cy", "Blue/Bo"), line("16:02", "Red/Cy", "Red/Cy")])
    m4 = line("16:03", "Gold/Di", "Blue/Bo")
    msgs = [(M1, m1), (M2, m2), (M1, m1), (M3, m3), (M4, m4)]
    return _records(spark, [json.dumps({"id": str(i), "content": c}, ensure_ascii=False) for i, c in msgs])


def test_golden_session_player_stats(spark):
    events = dedup_kills(parse_kills(split_lines(decode_messages(_golden_records(spark)))))
    assert events.count() == 7
    got = {r.nick: tuple(r)[1:] for r in player_stats(events).collect()}
    assert got == {
        "Ana": ("Red", 3, 1, Decimal("3.00"), 3, 1, 0, 1),
        "Bo": ("Blue", 1, 4, Decimal("0.25"), 1, 2, 0, 2),
        "Cy": ("Red", 2, 2, Decimal("1.00"), 2, 1, 0, 1),
        "Di": ("Gold", 1, 0, Decimal("1.00"), 1, 0, 1, 0),
    }
    strict = dedup_kills(parse_kills_strict(split_lines(decode_messages(_golden_records(spark)))))
    assert strict.count() == 5
