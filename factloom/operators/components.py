"""Groups of linked ids, however long the chains between them.

Links are rewritten in two alternating steps until they are stars: every id points at
the least id of its group.  In the *large* step each id hands its larger neighbours to
its least neighbour, in the *small* step its smaller ones.  Both only move links, so
their number never grows, and the rounds needed grow with the logarithm of the longest
chain's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.sources.tables import Staging


def _towards_least(links: DataFrame, larger: bool) -> DataFrame:
    """One step: of each id ``u`` with neighbours ``v``, link the larger or the smaller ones to the least."""
    both = links.select(F.inline(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))))
    seen = both if larger else both.where("v < u")
    least = seen.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    moved = seen.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = seen.join(least, "u").select(F.col("v").alias("a"), F.col("least").alias("b")).union(least.select(F.col("u").alias("a"), F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def linked_groups(links: DataFrame, area: Staging) -> DataFrame:
    """``id`` and ``least_id`` of its group, for every id in ``links`` (``a``, ``b``) that isn't itself the least.

    Each round is staged in ``area``, which the caller keeps open until the result is written.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = area.read(area.write(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"))
    before = state(current)
    while True:
        current = area.read(area.write(_towards_least(current, larger=True), "links"))
        current = area.read(area.write(_towards_least(current, larger=False), "links"))
        after = state(current)
        if after == before:
            return current.select(F.col("a").alias("id"), F.col("b").alias("least_id"))
        before = after
