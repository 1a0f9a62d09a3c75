"""Joins over time: the last state before each event, and intervals that overlap.

Both deal time into ranges of equal width and join on the range, so no task compares
more than what falls into one range of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import join_dimension
from footfall.scratch import stored


def _range_of(ts: Column, start: int, width: int) -> Column:
    return F.floor((ts - F.lit(start)) / F.lit(width)).cast("long")


def states_by_range(states: DataFrame, key: str, start: int, stop: int, width: int) -> DataFrame:
    """``(key, range, since, until, state)``: when each state held, cut at the ranges.

    ``states`` are ``(key, at, rank, state)``; each holds until its key's next, by ``at``
    and then ``rank``.  A range hands its last state on to those after it, up to the next
    that has one of its own, so a key's history is never gathered in one task.
    """
    known = states.filter(F.col(key).isNotNull() & (F.col("at") <= stop)).select(
        key, F.greatest(_range_of(F.col("at"), start, width), F.lit(-1)).alias("range"), "at", "rank", "state")
    last = known.groupBy(key, "range").agg(F.max_by("state", F.struct("at", "rank")).alias("state"))
    # At most one row per range of the period.
    following = F.lead("range").over(Window.partitionBy(key).orderBy("range"))
    end = _range_of(F.lit(stop), start, width)
    handed_on = last.withColumn("end", F.coalesce(following, end)).filter("range < end").select(
        key, F.explode(F.sequence(F.col("range") + 1, "end")).alias("range"), "state")
    begins = F.lit(start) + F.col("range") * width
    rows = known.filter("range >= 0").withColumn("handed_on", F.lit(False)).unionByName(
        handed_on.withColumn("at", begins).withColumn("handed_on", F.lit(True)), allowMissingColumns=True)
    in_range = Window.partitionBy(key, "range").orderBy("at", F.desc("handed_on"), "rank")
    until = F.coalesce(F.lead("at").over(in_range), begins + width)
    return rows.withColumn("until", until).filter("at < until").select(
        key, "range", F.col("at").alias("since"), "until", "state")


def with_last_state(events: DataFrame, states: DataFrame, key: str, start: int, stop: int, width: int = 3600,
                    ts: str = "ts") -> DataFrame:
    """``events`` with ``state``, the last one of their key up to their time, or null.

    Events are those of the period from ``start`` to ``stop``.  Few states are sent to
    all events, which then stay where they are; many are joined by key and range.
    """
    held = stored(states_by_range(states, key, start, stop, width).withColumnRenamed(key, "__key")
                  .withColumnRenamed("range", "__range"), "states")
    at = F.col(ts)
    same = (F.col(key) == F.col("__key")) & (_range_of(at, start, width) == F.col("__range"))
    joined = join_dimension(events, held, same & (at >= F.col("since")) & (at < F.col("until")), "left")
    return joined.drop("__key", "__range", "since", "until")


def overlaps(intervals: DataFrame, key: str, start: str, end: str, width: int = 21600) -> DataFrame:
    """``(key_a, key_b, overlap_start, overlap_end)`` for every two intervals of
    different keys, the smaller first, that share time; touching ends share none.

    Intervals meet in every range that they touch, and are reported in the one where
    their overlap begins."""
    first, last = (F.floor(x / width).cast("long") for x in (F.col(start), F.col(end) - 1))
    dealt = stored(intervals.filter(F.col(start) < F.col(end)).select(
        F.col(key).alias("key"), F.col(start).alias("start"), F.col(end).alias("end"),
        F.explode(F.sequence(first, last)).alias("range")), "intervals")
    a, b = dealt.alias("a"), dealt.alias("b")
    begins, ends = F.greatest("a.start", "b.start"), F.least("a.end", "b.end")
    met = a.join(b, (F.col("a.range") == F.col("b.range")) & (F.col("a.key") < F.col("b.key")) & (begins < ends)
                 & (F.floor(begins / width) == F.col("a.range")))
    return met.select(F.col("a.key").alias("key_a"), F.col("b.key").alias("key_b"), begins.alias("overlap_start"),
                      ends.alias("overlap_end"))
