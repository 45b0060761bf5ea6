"""Spread records over shards through a fixed number of virtual slots.

A record's slot comes from a hash of its id and never changes. A stored map says which
shard holds which slot; rebalancing writes a new version of the map that moves as few
slots as even sizes need, so all other records stay where they are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Virtual slots. Maps and sums per slot have this many rows at any data size.
SLOTS = 4096


def record_size(text: Column) -> Column:
    """What a record takes up: the UTF-8 bytes of its text, and one more."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def with_virtual_slot(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, 0 to ``slots`` - 1, from ``doc_id``; records without one share a slot."""
    return records.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int"))


def slot_totals(sizes: DataFrame) -> DataFrame:
    """``n_rows`` and ``n_bytes`` of each virtual slot in use, from ``virtual_slot`` and ``size``."""
    return sizes.groupBy("virtual_slot").agg(F.count("*").alias("n_rows"), F.sum("size").alias("n_bytes"))


def rebalanced(shard_of: np.ndarray, slot_bytes: np.ndarray, shards: int) -> np.ndarray:
    """A new map with nearly even bytes, changed slot by slot.

    The fullest shard gives the emptiest one the slot that evens them out best, or the two
    swap slots, as long as that brings their sizes closer.
    """
    shard_of, held = shard_of.copy(), np.bincount(shard_of, slot_bytes, shards)[:shards]
    while True:
        full, low = int(held.argmax()), int(held.argmin())
        gap = held[full] - held[low]
        ours = np.flatnonzero((shard_of == full) & (slot_bytes > 0))
        theirs = np.flatnonzero((shard_of == low) & (slot_bytes > 0))
        back = np.append(theirs[np.argsort(slot_bytes[theirs])], -1)
        given = np.append(np.sort(slot_bytes[theirs]), 0)
        # For each slot that could go, the slot in return that comes closest to half the gap.
        wish = slot_bytes[ours] - gap / 2
        at = np.clip(np.searchsorted(given[:-1], wish), 0, max(len(theirs) - 1, 0))
        choices = [np.full(len(ours), len(theirs)), at, np.maximum(at - 1, 0)]
        after = np.stack([np.abs(gap - 2 * (slot_bytes[ours] - given[c])) for c in choices]) if len(ours) else np.array([[gap]])
        kind, best = np.unravel_index(after.argmin(), after.shape)
        if after[kind, best] >= gap:
            return shard_of
        moved, returned = ours[best], back[choices[kind][best]]
        shard_of[moved] = low
        held[[full, low]] += np.array([-1, 1]) * (slot_bytes[moved] - given[choices[kind][best]])
        if returned >= 0:
            shard_of[returned] = full


class SlotMap:
    """Versions of a slot-to-shard map, one folder of Parquet each under ``path``."""

    def __init__(self, spark: SparkSession, path: str, slots: int = SLOTS) -> None:
        self.spark, self.path, self.slots = spark, path, slots

    def write(self, version: int, shard_of: np.ndarray) -> None:
        """Store a version; one that exists is never replaced."""
        rows = [(slot, int(shard)) for slot, shard in enumerate(shard_of)]
        self.spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1).write.parquet(f"{self.path}/version={version}")

    def read(self, version: int) -> np.ndarray:
        """The shard of each virtual slot in a version."""
        rows = self.spark.read.parquet(f"{self.path}/version={version}").toPandas().sort_values("virtual_slot")
        return rows["shard"].to_numpy(np.int64)

    def create(self, shards: int) -> int:
        """Version 1: slots dealt out in turn."""
        self.write(1, np.arange(self.slots) % shards)
        return 1

    def rebalance(self, version: int, totals: DataFrame, shards: int) -> int:
        """Edit a version so that the bytes in ``totals`` spread evenly over ``shards``; returns the new version."""
        sizes = np.zeros(self.slots, np.int64)
        for row in totals.select("virtual_slot", "n_bytes").collect():  # at most one row for each slot
            sizes[row["virtual_slot"]] = row["n_bytes"]
        self.write(version + 1, rebalanced(self.read(version), sizes, shards))
        return version + 1


def place(records: DataFrame, slot_map: SlotMap, version: int, totals: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, counted from 0 without gaps.

    ``records`` has ``doc_id`` and ``virtual_slot``. Places follow the virtual slot, then the
    id; ties, such as repeated rows, get neighbouring places in any order. Other columns are kept, but
    that ``shard`` and ``slot`` are replaced.
    """
    shards = slot_map.spark.read.parquet(f"{slot_map.path}/version={version}")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.join(shards, "virtual_slot").select("virtual_slot", "shard", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id"))
    rows = records.select(F.struct("*").alias("record"), "virtual_slot", inside.alias("inside"))
    kept = [F.col("record")[name].alias(name) for name in records.columns if name not in ("shard", "slot")]
    return rows.join(F.broadcast(starts), "virtual_slot").select(  # at most one row for each slot
        *kept, "shard", (F.col("start") + F.col("inside") - 1).cast("long").alias("slot"))
