"""Iterative ratings over the kill graph, a few Spark jobs per step.

Players are dealt to segments by a hash of their nick and numbered within them.
The pairs who met lie in cells, one for each two segments, so that a step sends
a cell only the values of its two segments and adds up its pairs with array
arithmetic. A player who met everyone is spread over many cells. The number of
segments grows with the square root of the pairs.

No table of players or pairs reaches Spark's driver, not even to be broadcast:
all joins are merge joins. Only a few figures per segment do. Each step's values are
written to the shared work folder and read back, which cuts lineage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import Scratch

#: Pairs of players in one cell, on average.
PAIRS_PER_CELL = 1 << 18

#: The players of a segment: ``own`` holds rows of ``size`` doubles, one for each player.
_SEGMENT = pa.schema([("segment", pa.int32()), ("size", pa.int32()), ("own", pa.binary()), ("figures", pa.list_(pa.float64()))])
_SEGMENT_DDL = "segment int, size int, own binary, figures array<double>"
_CELL = pa.schema([("cell", pa.int32()), ("killer_segment", pa.int32()), ("victim_segment", pa.int32()),
                   ("killers", pa.binary()), ("victims", pa.binary()), ("kills", pa.binary())])
_CELL_DDL = "cell int, killer_segment int, victim_segment int, killers binary, victims binary, kills binary"


def _rows(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data).reshape(-1, size)


def _segment(segment: int, own: np.ndarray, figures=()) -> dict:
    return {"segment": segment, "size": own.shape[1], "own": np.ascontiguousarray(own, float).tobytes(), "figures": [float(f) for f in figures]}


def _pack_cell(pairs: pa.Table) -> pa.Table:
    first = pairs.slice(0, 1).to_pylist()[0]
    arrays = {to: pairs[of].to_numpy().astype(kind).tobytes()
              for to, of, kind in (("killers", "killer_at", np.int32), ("victims", "victim_at", np.int32), ("kills", "kills", float))}
    return pa.Table.from_pylist([{n: first[n] for n in _CELL.names[:3]} | arrays], _CELL)


class KillGraph:
    """The pairs and players of non-self kills, laid out for passes over all pairs."""

    def __init__(self, events: DataFrame, name: str):
        self.scratch = Scratch(events.sparkSession, name)
        pairs = self.scratch.save(events.where(F.col("killer") != F.col("victim")).groupBy("killer", "victim").agg(
            F.count(F.lit(1)).alias("kills")), "pairs")
        self.segments = max(1, math.ceil(math.sqrt(pairs.count() / PAIRS_PER_CELL)))
        sides = pairs.select(F.col("killer").alias("nick"), "kills", F.lit(0).cast("long").alias("deaths")).union(
            pairs.select("victim", F.lit(0).cast("long"), "kills"))
        segment = F.pmod(F.xxhash64("nick"), F.lit(self.segments)).cast("int")
        self.players = self.scratch.save(
            sides.groupBy("nick").agg(F.sum("kills").alias("kills"), F.sum("deaths").alias("deaths")).withColumn("segment", segment)
            .withColumn("at", F.row_number().over(Window.partitionBy("segment").orderBy("nick")) - 1), "players")
        for side in ("killer", "victim"):
            numbers = self.players.select(F.col("nick").alias(side), F.col("segment").alias(f"{side}_segment"), F.col("at").alias(f"{side}_at"))
            pairs = pairs.join(numbers.hint("merge"), side)
        cell = (F.col("killer_segment") * self.segments + F.col("victim_segment")).alias("cell")
        cells = pairs.select(cell, "killer_segment", "victim_segment", "killer_at", "victim_at", "kills").groupBy("cell").applyInArrow(
            _pack_cell, _CELL_DDL)
        # Many cells stay where they are, and a step moves only the players' values.
        self.cells = self.scratch.save_dealt(cells, "cells", "cell") if self.segments > 1 else self.scratch.save(cells, "cells")
        self.scratch.drop("pairs")

    def begin(self, start: Callable) -> tuple[DataFrame, np.ndarray]:
        """First values: ``start(deaths)`` gives a segment's rows and figures."""
        def first(players: pa.Table) -> pa.Table:
            players = players.sort_by("at")
            return pa.Table.from_pylist([_segment(players["segment"][0].as_py(), *start(players["deaths"].to_numpy()))], _SEGMENT)

        return self._save(self.players.select("segment", "at", "deaths").groupBy("segment").applyInArrow(first, _SEGMENT_DDL))

    def step(self, state: DataFrame, send: Callable, meet: Callable, settle: Callable) -> tuple[DataFrame, np.ndarray]:
        """One pass over all pairs; returns the new values and the sums of their figures.

        ``send(own)`` gives the rows that a player's pairs need. ``meet(killers,
        victims, kills, of_killers, of_victims)`` sums a cell's pairs for both of its
        segments (None: nothing). ``settle(own, sums)`` gives new rows and figures.
        """
        def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for s in batch.to_pylist():
                    yield pa.RecordBatch.from_pylist([_segment(s["segment"], send(_rows(s["own"], s["size"])))], _SEGMENT)

        def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for c in batch.to_pylist():
                    sums = meet(np.frombuffer(c["killers"], np.int32), np.frombuffer(c["victims"], np.int32), np.frombuffer(c["kills"]),
                                _rows(c["of_killers"], c["n_killers"]), _rows(c["of_victims"], c["n_victims"]))
                    for segment, found in zip((c["killer_segment"], c["victim_segment"]), sums, strict=True):
                        if found is not None:
                            yield pa.RecordBatch.from_pylist([_segment(segment, found)], _SEGMENT)

        def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, sums = None, 0.0
            for batch in batches:
                for s in batch.to_pylist():
                    rows = _rows(s["own"], s["size"])
                    if s["figures"]:
                        own, segment = rows, s["segment"]
                    else:
                        sums = sums + rows
            yield pa.RecordBatch.from_pylist([_segment(segment, *settle(own, sums if np.ndim(sums) else np.zeros_like(own)))], _SEGMENT)

        values, every = state.mapInArrow(sent, _SEGMENT_DDL), F.explode(F.sequence(F.lit(0), F.lit(self.segments - 1)))
        values = values.select("*", every.alias("other"))
        of_killers = values.select((F.col("segment") * self.segments + F.col("other")).alias("cell"), F.col("size").alias("n_killers"), F.col("own").alias("of_killers"))
        of_victims = values.select((F.col("other") * self.segments + F.col("segment")).alias("cell"), F.col("size").alias("n_victims"), F.col("own").alias("of_victims"))
        sums = self.cells.join(of_killers.hint("merge"), "cell").join(of_victims.hint("merge"), "cell").mapInArrow(met, _SEGMENT_DDL)
        return self._save(state.union(sums).groupBy("segment").applyInArrow(settled, _SEGMENT_DDL))

    def _save(self, state: DataFrame) -> tuple[DataFrame, np.ndarray]:
        state = self.scratch.save(state, "state")
        self.scratch.keep_latest("state")
        return state, np.array([s.figures for s in state.select("figures").collect()])

    def by_nick(self, state: DataFrame, row: int) -> DataFrame:
        """The players with one row of their values as ``value``."""
        def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for s in batch.to_pylist():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(s["size"], s["segment"], np.int32)), pa.array(np.arange(s["size"], dtype=np.int32)),
                         pa.array(_rows(s["own"], s["size"])[row])], ["segment", "at", "value"])

        return self.players.join(state.mapInArrow(values, "segment int, at int, value double").hint("merge"), ["segment", "at"])


def pagerank(events: DataFrame, damping: float = 0.85, rel_tol: float = 1e-6, max_iter: int = 1000) -> DataFrame:
    """PageRank where each non-self kill is an edge from victim to killer.

    Dangling players (no deaths against others) spread their score evenly.
    Stops when no player's score changes by more than the share that bounds
    the remaining error (``change * d / (1 - d)``) by ``rel_tol``; raises an
    error if ``max_iter`` steps don't get there.
    """
    graph = KillGraph(events, "pagerank")
    n = graph.players.count()
    if n == 0:
        return events.sparkSession.createDataFrame([], "nick string, score double")
    bound = rel_tol * (1.0 - damping) / damping

    def start(deaths):
        return np.stack([deaths, np.full(len(deaths), 1.0 / n)]), [np.sum(deaths == 0) / n, 0.0]

    def share(own):
        deaths, score = own
        return np.divide(score, deaths, out=np.zeros_like(score), where=deaths > 0)[None]

    def meet(killers, victims, kills, of_killers, of_victims):
        return np.bincount(killers, kills * of_victims[0][victims], of_killers.shape[1])[None], None

    state, figures = graph.begin(start)
    for _ in range(max_iter):
        spread = figures[:, 0].sum() / n

        def settle(own, sums, spread=spread):
            deaths, old = own
            score = (1.0 - damping) / n + damping * (sums[0] + spread)
            return np.stack([deaths, score]), [score[deaths == 0].sum(), np.max(np.abs(score - old) / score)]

        state, figures = graph.step(state, share, meet, settle)
        change = figures[:, 1].max()
        if change < bound:
            break
    else:
        raise RuntimeError(f"scores still change by {change:.2g} after {max_iter} steps")
    return graph.by_nick(state, 1).select("nick", F.col("value").alias("score"))


def bradley_terry(events: DataFrame, prior: float = 1.0, grad_tol: float = 1e-5, max_newton: int = 50,
                  cg_rel_tol: float = 1e-4, max_cg: int = 200) -> DataFrame:
    """Penalised Bradley-Terry strengths ``exp(t)`` from non-self kills.

    Maximises ``sum log sigmoid(t_killer - t_victim) - prior/2 * sum t^2``.
    Newton's method; each Newton system ``(L + prior I) x = r``, with L
    the curvature-weighted Laplacian of the pair graph and r the gradient, is
    solved by conjugate gradients preconditioned with its diagonal ``d``. Every
    matrix-vector product is one pass over the pairs; only dot products reach
    the driver. The objective is strictly concave, so a gradient norm below
    ``grad_tol`` puts every ``t`` within ``grad_tol / prior`` of the maximiser.
    Raises an error if a limit on steps is hit first.
    """
    graph = KillGraph(events, "bradley-terry")

    def to_both(killers, victims, of_killers, of_victims, gains, losses):
        return (np.stack([np.bincount(killers, g, of_killers.shape[1]) for g in gains]),
                np.stack([np.bincount(victims, g, of_victims.shape[1]) for g in losses]))

    def expected(killers, victims, of_killers, of_victims):
        return 1.0 / (1.0 + np.exp(of_victims[0][victims] - of_killers[0][killers]))

    def meet_gradient(killers, victims, kills, of_killers, of_victims):
        s = expected(killers, victims, of_killers, of_victims)
        g, c = kills * (1 - s), kills * s * (1 - s)
        return to_both(killers, victims, of_killers, of_victims, (g, c), (-g, c))

    def meet_product(killers, victims, kills, of_killers, of_victims):
        s = expected(killers, victims, of_killers, of_victims)
        flow = kills * s * (1 - s) * (of_killers[1][killers] - of_victims[1][victims])
        return to_both(killers, victims, of_killers, of_victims, (flow,), (-flow,))

    def moved(own, alpha, beta):
        """The solver's rows after its last step: A p isn't needed any more."""
        t, d, x, r, p, ap = own
        r = r - alpha * ap
        return t, d, x + alpha * p, r, r / d + beta * p

    state, _ = graph.begin(lambda deaths: (np.stack([np.zeros(len(deaths)), np.ones(len(deaths)), *np.zeros((4, len(deaths)))]), [0.0]))
    alpha = beta = 0.0
    for _ in range(max_newton):
        def theta(own, alpha=alpha, beta=beta):
            t, _, x, *_ = moved(own, alpha, beta)
            return (t + x)[None]

        def settle_gradient(own, sums, theta=theta):
            t = theta(own)[0]
            r, d = sums[0] - prior * t, sums[1] + prior
            return np.stack([t, d, np.zeros_like(t), r, r / d, np.zeros_like(t)]), [r @ r, r @ (r / d)]

        state, figures = graph.step(state, theta, meet_gradient, settle_gradient)
        g2, rz = figures.sum(axis=0) if len(figures) else (0.0, 0.0)
        if g2 ** 0.5 < grad_tol:
            break
        alpha = beta = 0.0
        for first in (True, *[False] * (max_cg - 1)):
            def solver(own, alpha=alpha, beta=beta, first=first):
                return own[:5] if first else moved(own, alpha, beta)

            def send(own, solver=solver):
                t, _, _, _, p = solver(own)
                return np.stack([t, p])

            def settle_product(own, sums, solver=solver):
                t, d, x, r, p = solver(own)
                ap = prior * p + sums[0]
                return np.stack([t, d, x, r, p, ap]), [p @ ap, r @ (ap / d), ap @ (ap / d), r @ r, r @ ap, ap @ ap]

            state, figures = graph.step(state, send, meet_product, settle_product)
            pap, rzap, apzap, rr, rap, apap = figures.sum(axis=0)
            alpha = rz / pap
            # The dot products of the next residual, r - alpha A p.
            r2, rz_new = rr - 2 * alpha * rap + alpha ** 2 * apap, rz - 2 * alpha * rzap + alpha ** 2 * apzap
            beta, rz = rz_new / rz, rz_new
            if max(r2, 0.0) ** 0.5 <= cg_rel_tol * g2 ** 0.5:
                break
        else:
            raise RuntimeError(f"a Newton step is not solved after {max_cg} iterations")
    else:
        raise RuntimeError(f"strengths have not converged after {max_newton} Newton steps")
    return graph.by_nick(state, 0).select("nick", F.exp("value").alias("strength"), (F.col("kills") + F.col("deaths")).alias("events"))
