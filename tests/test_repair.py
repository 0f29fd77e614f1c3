"""Rejected records come back where enough of them is left, and add their events once."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from killfeed.operators.players import merge_player_stats
from killfeed.plans import feed, ingest
from killfeed.session import new_run_dir
from killfeed.sources import tables
from killfeed.sources.repair import closed_envelope, trimmed_envelope

ID = "1485427861094400000"


# Made-up envelopes that break off at different places.
@pytest.mark.parametrize("text, content", [
    ('{"id": "%s", "content": "one\\ntw' % ID, "one\ntw"),
    ('{"id": "%s", "content": "one\\' % ID, "one"),
    ('{"id": "%s", "content": "a\\\\' % ID, "a\\"),
    ('{"id": "%s", "content": "one\\u00e' % ID, "one"),
    ('{"id": "%s", "content": "x\\ud83d\\ude00\\ud83d\\ud' % ID, "x\U0001f600"),
    ('{"id": "%s", "content": "' % ID, ""),
    ('{"id": "%s", "content": "x"' % ID, "x"),
    ('{"content": "x", "id": "%s", ' % ID, "x"),
    ('{"content": "x", "id": "%s", "more": {"a": [1, {"b": tr' % ID, "x"),
    ('{"content": "x", "id": "%s", "content' % ID, "x"),
    ('{"content": "x", "id": "%s", "n": -' % ID, "x"),
])
def test_a_text_that_breaks_off_is_closed(text, content):
    assert json.loads(closed_envelope(text)) == {"id": ID, "content": content}


@pytest.mark.parametrize("text", [
    "", "[", '["id"', "{", '{"id": "148', '{"content": "x", "id": "148', '{"content": "x", "id": 148', '{"content": "x", "id": nul',
    '{"id": "%s"' % ID, '{"id": "%s", "content": 5' % ID, '{"id": "%s", "content": nul' % ID, '{"content": "no id',
    '{"id": "%s", "content": "x"}' % ID, '{"id": "%s", "content": "x"} {' % ID, '{"id": "%s" "content": "x' % ID,
    '{"id": "%s", "content": "bad \\q escape' % ID, '{"id": "%s", "content": "x", "n": NaN' % ID, '{"id": "%s", "content": "a\nb' % ID,
])
def test_other_texts_are_left(text):
    assert closed_envelope(text) is None


def test_ids_are_cut_to_their_digits():
    envelope = lambda i: json.dumps({"id": i, "content": "x"})
    assert json.loads(trimmed_envelope(envelope(f"id-{ID}"))) == {"id": ID, "content": "x"}
    assert [trimmed_envelope(envelope(i)) for i in ("12e3", "abc", f"{ID}-1", ID + "0", 1.5, [ID])] == [None] * 6


def test_repairs_add_their_events_once(spark, sf001):
    root = new_run_dir(spark, "t-repair")
    added = ingest.repair_quarantine(spark, sf001, root)
    rows = spark_rows(added)
    key = ["msg_id", "killer", "victim", "minute"]
    assert rows and added.select(*key).distinct().count() == len(rows)
    for known in (tables.kill_events(spark, sf001), feed.dedup_kills(spark, sf001)):
        assert added.join(known, key, "left_semi").count() == 0
    store = ingest.store_from_tables(spark, sf001, root)
    new = feed.new_kills(spark, sf001).unionByName(added)
    stats = spark_rows(ingest.published_stats(store))
    assert stats == spark_rows(merge_player_stats(tables.stats_snapshot(spark, sf001), new))

    marks = store.quarantine()
    assert marks.count() == feed.quarantine_messages(spark, sf001).count()
    assert 0 < marks.where("repaired").count() < marks.count()
    assert ingest.apply_repairs(store).count() == 0
    assert ingest.repair_quarantine(spark, sf001, root).count() == 0
    assert spark_rows(ingest.published_stats(store)) == stats


def test_order_and_copies_of_records_do_not_matter(spark, sf0001):
    line = lambda clan: f":crossed_swords: `10:00` <:a:1> `[{clan}]`**Ana** matou <:b:2> `[Red]`**Rui**"
    # Made-up records: two broken copies of a message, of which the second has the line further up, and null or empty texts.
    values = [json.dumps({"id": ID, "content": "chatter\n" + line("B")})[:-1], json.dumps({"id": f"#{ID}", "content": line("C")}),
              json.dumps({"id": f"x{ID}", "content": line("A")}), None, "", "null", json.dumps({"id": f"#{ID}", "content": 5})]
    schema = "topic_partition int, record_offset long, published_at timestamp, value string"
    for order in (1, -1):
        store = ingest.store_from_tables(spark, sf0001)
        ingest.apply_batch(store, spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values[::order])], schema), 0)
        assert spark_rows(ingest.apply_repairs(store)) == [(int(ID), 0, "10:00", "A", "Ana", "Red", "Rui")]
        assert store.quarantine().where("repaired").count() == 3
