"""Iterative ratings against dense brute-force solutions of the same equations."""

import duckdb
import numpy as np
import pytest

from killfeed.catalog import JOBS
from killfeed.operators import graph
from killfeed.plans.reference_sql import STORED_EVENTS


def _non_self_events(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW kill_events AS SELECT * FROM '{folder}/kill_events.parquet'")
    ev = con.execute("WITH " + STORED_EVENTS + " SELECT killer, victim FROM stored WHERE killer <> victim").fetchall()
    nicks = sorted({x for e in ev for x in e})
    ix = {n: i for i, n in enumerate(nicks)}
    return nicks, np.array([ix[k] for k, _ in ev]), np.array([ix[v] for _, v in ev])


def test_pagerank_fixed_point(spark, sf0001):
    nicks, k, v = _non_self_events(sf0001)
    n = len(nicks)
    w = np.zeros((n, n))
    np.add.at(w, (v, k), 1.0)
    out = w.sum(1)
    p = np.where(out[:, None] > 0, w / np.maximum(out[:, None], 1), 0)
    x = np.full(n, 1.0 / n)
    for _ in range(3000):
        x = 0.15 / n + 0.85 * (x @ p + x[out == 0].sum() / n)
    got = {r.nick: r.score for r in JOBS["kill_graph_rank"](spark, sf0001).collect()}
    assert set(got) == set(nicks)
    assert max(abs(got[nk] - x[i]) / x[i] for i, nk in enumerate(nicks)) < 1e-6
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_bradley_terry_maximiser(spark, sf0001):
    nicks, k, v = _non_self_events(sf0001)
    n = len(nicks)
    t = np.zeros(n)
    for _ in range(100):
        s = 1 / (1 + np.exp(t[v] - t[k]))
        g = -t.copy()
        np.add.at(g, k, 1 - s)
        np.add.at(g, v, -(1 - s))
        h = -np.eye(n)
        c = s * (1 - s)
        np.add.at(h, (k, k), -c)
        np.add.at(h, (v, v), -c)
        np.add.at(h, (k, v), c)
        np.add.at(h, (v, k), c)
        t = t - np.linalg.solve(h, g)
    rows = JOBS["bradley_terry_strength"](spark, sf0001).collect()
    got = {r.nick: r.strength for r in rows}
    assert set(got) == set(nicks)
    assert max(abs(got[nk] - np.exp(t[i])) / np.exp(t[i]) for i, nk in enumerate(nicks)) < 1e-3
    counts = np.bincount(np.concatenate([k, v]), minlength=n)
    assert all(r.events == counts[nicks.index(r.nick)] for r in rows)


@pytest.mark.parametrize("rate", [graph.pagerank, graph.bradley_terry])
def test_players_are_never_broadcast_and_segments_do_not_matter(spark, monkeypatch, rate):
    """A broadcast table passes through Spark's driver in every step, and grows with the players."""
    plans, save = [], graph.Scratch.save

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    monkeypatch.setattr(graph.Scratch, "save", lambda self, df, name: plans.append(plan(df)) or save(self, df, name))
    # Everyone meets everyone, but "ghost" never dies, so its score has nowhere to go.
    kills = [(f"p{i}", f"p{j}") for i in range(6) for j in range(6) for _ in range(1 + i % 2)] + [("ghost", "p1")]
    events = spark.createDataFrame(kills, "killer string, victim string")
    once = rate(events)
    plans.append(plan(once))
    assert not [p for p in plans if "Broadcast" in p]
    monkeypatch.setattr(graph, "PAIRS_PER_CELL", 4)
    value = once.columns[1]
    expected = {r.nick: r[value] for r in once.collect()}
    assert len(expected) == 7
    assert {r.nick: r[value] for r in rate(events).collect()} == pytest.approx(expected, rel=1e-5)
