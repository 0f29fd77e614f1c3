"""Mix sources to target weights by weighted fair queueing.

The documents of each source queue in random order. A document's virtual finish
time is the number of words that its source has sent by its end, divided by the
source's weight. Sorted by that time over all sources, any beginning of the
queue holds the sources in proportion to their weights; a source that has sent
all its documents as often as allowed drops out, and the others share the rest.
The mix is the beginning that fits the budget.

Running totals never pass through one task: they are summed within ranges of
the sort key, and the totals of the ranges before are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from killfeed.session import Scratch

#: Size of the mix as a share of all words, and how often it may take a document.
BUDGET, REPEATS = 1.5, 2
#: Documents in a range of a sort key, on average.
RANGE_ROWS = 20_000

#: Words of a text: runs of other than ASCII white space.
WORDS = r"regexp_count(coalesce(text, ''), '[^\\x20\\x09-\\x0D]+')"


def targets(sources: DataFrame, budget: float = BUDGET, repeats: int = REPEATS) -> DataFrame:
    """Add ``target`` and ``level`` to sources (source, weight, source_size).

    The budget is shared by weight; no source gets more than ``repeats`` times
    its size, and what that leaves is shared among the others likewise. level
    is the finish time at which the budget is reached. The table has one row
    per source, so its windows are small.
    """
    limit = F.col("source_size") * repeats
    whole = Window.partitionBy()
    by_limit = whole.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * budget - F.coalesce(F.sum(limit).over(before), F.lit(0))
    found = sources.withColumn("full_at", limit / F.col("weight")).withColumn("fits_at", left / F.sum("weight").over(onward))
    level = F.min(F.when(F.col("fits_at") <= F.col("full_at"), F.struct("full_at", "fits_at"))).over(whole)["fits_at"]
    found = found.withColumn("level", F.coalesce(level, F.max("full_at").over(whole)))
    return found.withColumn("target", F.least(F.col("weight") * F.col("level"), limit).cast("double")).drop("full_at", "fits_at")


def mix(documents: DataFrame, weights: DataFrame, budget: float = BUDGET, repeats: int = REPEATS) -> DataFrame:
    """Every document with source_size, its source's target, and taken: the words that the mix takes of it.

    ``documents`` has doc_id, source and size; ``weights`` has source and a
    positive weight for each of them (null is a source like any other). taken
    is size times the number of times the mix holds the document. The order is
    that of a hash of doc_id, so reruns agree. A null size counts as 0.
    Repeated rows are documents of their own; an empty table gives no rows.
    """
    scratch = Scratch(documents.sparkSession, "mixing")
    docs = scratch.save(documents.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")), "sizes")
    ranges = docs.count() // RANGE_ROWS + 1
    turn = _turn()
    docs = docs.withColumn("turn", turn).withColumn("range", F.floor((turn / 2.0**64 + 0.5) * ranges).cast("long"))

    sums = docs.groupBy("source", "range").agg(F.sum("size").alias("own"))
    in_source = Window.partitionBy("source")
    sums = sums.withColumn("source_size", F.sum("own").over(in_source)).withColumn(
        "sent", F.sum("own").over(in_source.orderBy("range")) - F.col("own"))
    sizes = sums.groupBy("source").agg(F.max("source_size").alias("source_size"))
    plan = targets(_join(sizes, weights, "source"), budget, repeats)
    sums = _join(sums.drop("own", "source_size"), plan, "source")
    queue = Window.partitionBy("source", "range").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = _join(docs.withColumn("sent_here", F.sum("size").over(queue)), sums, "source", "range").select(
        "doc_id", "source", "size", "source_size", "target", "weight", "level", (F.col("sent") + F.col("sent_here")).alias("sent"))
    queued = scratch.save(queued, "queued")

    def finish(time: int):
        return (F.col("sent") + time * F.col("source_size")) / F.col("weight")

    sent = queued.where("size > 0").select("doc_id", "size", "level", F.explode(F.array(*map(finish, range(repeats)))).alias("finish"))
    sent = sent.withColumn("range", F.least(F.floor(F.col("finish") / F.col("level") * ranges), F.lit(2 * ranges)))
    room = (queued.agg(F.sum("size")).first()[0] or 0) * budget
    # The range in which the budget ends is sorted; those before it fit, those after it don't.
    upto = sent.groupBy("range").agg(F.sum("size").alias("own")).withColumn("total", F.sum("own").over(Window.orderBy("range")))
    edge = upto.where(F.col("total") > room).orderBy("range").select("range", F.col("total") - F.col("own")).first()
    end = float("inf")
    if edge:
        running = F.sum("size").over(Window.partitionBy("range").orderBy("finish", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
        end = sent.where(F.col("range") == edge[0]).withColumn("running", running + edge[1]).where(F.col("running") > room).agg(F.min("finish")).first()[0]
    times = sum((F.when(finish(i) < end, 1).otherwise(0) for i in range(repeats)), F.lit(0))
    return queued.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * times).alias("taken"))


def take(documents: DataFrame, mixed: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """The rows of ``documents`` that the mix takes, with copies: how often it takes each.

    ``mixed`` is what :func:`mix` returned for them. In each source the mix
    takes the beginning of the queue, so the last turn that it takes once, twice
    and so on tells for every document, and texts need not be joined by
    doc_id. Documents without a word or an id are left out. A column of
    ``documents`` named copies gives way.
    """
    last = [F.max(F.when(F.col("taken") >= F.col("size") * times, _turn())) for times in range(1, repeats + 1)]
    ends = mixed.where("taken > 0").groupBy("source").agg(F.array(*last).alias("last"))
    # Written first, so that Spark knows how small it is.
    ends = Scratch(documents.sparkSession, "mixing").save(ends, "ends")
    worded = documents.where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    found = _join(worded.select("source", _turn().alias("turn"), F.struct(*documents.columns).alias("doc")), ends, "source")
    copies = sum((F.when(F.col("turn") <= F.col("last")[i], 1).otherwise(0) for i in range(repeats)), F.lit(0))
    others = [F.col("doc")[c].alias(c) for c in documents.columns if c != "copies"]
    return found.select(*others, copies.alias("copies")).where("copies > 0")


def _turn() -> Column:
    """A document's place in the queue of its source."""
    return F.xxhash64("doc_id", F.lit("queue"))


def _join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join in which null keys match each other."""
    other = right.select(*(F.col(c).alias(f"_{c}" if c in keys else c) for c in right.columns))
    on = [left[k].eqNullSafe(other[f"_{k}"]) for k in keys]
    return left.join(other, on).drop(*(f"_{k}" for k in keys))


def repeating_weights(documents: DataFrame, cycle: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Weights for all sources in order of their names, null last, going through ``cycle`` again and again."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return documents.select("source").distinct().select("source", F.array(*map(F.lit, cycle))[F.pmod(place, F.lit(len(cycle)))].alias("weight"))
