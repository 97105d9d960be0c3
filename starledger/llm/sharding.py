"""Assign documents to shards of near equal bytes by sampled splitters.

Documents are ordered by the hash of their text, so equal texts are neighbours. Splitters are
quantiles of a sample that draws each document in proportion to its size, to which the mean size
is added; they cut the order into many ranges, none with far more bytes or rows than its share. A text that several quantiles fall on is overfull:
it gets a range of its own, subdivided by document. Ranges then go to the emptiest shard, the
largest first. Equal texts stay in one shard unless they alone exceed a shard's share.

Only DataFrame functions touch the documents; the Spark driver sees one row per range, whose
number follows from parameters, not from the texts. A null text has size 1, like an empty one,
and both are the same text. Repeated rows are documents of their own.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.frames import small_table, stored

RANGES = 64             # ranges per shard, at least
RANGE_ROWS = 1_000_000  # rows that a range should have at most
SAMPLE = 32             # sampled documents per range
PARTS = 64              # parts of an overfull range
_STEP = 32              # splitters that one comparison of the first level skips


def text_keys() -> list[Column]:
    """Columns that place a document: size, text_key (order of texts), row_key (within a text).

    A text key has 53 bits, as many as quantiles are exact to.
    """
    text = F.coalesce("text", F.lit(""))
    return [(F.octet_length(text) + 1).cast("long").alias("size"), F.shiftrightunsigned(F.xxhash64(text), 11).alias("text_key"),
            F.xxhash64(F.col("doc_id").cast("string"), text).alias("row_key")]


@dataclass
class ShardPlan:
    """Splitters, overfull ranges, and the (piece, shard, start) of every piece of a range."""

    splitters: list[int]
    overfull: list[int]
    pieces: DataFrame | None = None

    def piece(self) -> Column:
        """Column of the piece that a row with text_key and row_key belongs to."""
        def up_to(splitters: Column) -> Column:
            return F.size(F.filter(splitters, lambda s: s <= F.col("text_key")))
        all_ = F.array(*map(F.lit, self.splitters))
        skipped = (up_to(F.array(*map(F.lit, self.splitters[::_STEP]))) - 1) * _STEP
        number = skipped + up_to(F.slice(all_, skipped + 1, _STEP)) - 1
        part = F.when(F.array_contains(F.array(*map(F.lit, self.overfull or [-1])), number),
                      F.pmod("row_key", F.lit(PARTS))).otherwise(0)
        return (number * PARTS + part).cast("long")


def plan_shards(keys: DataFrame, shards: int) -> ShardPlan:
    """Plan ``shards`` shards over the rows of ``text_keys``."""
    total, rows = keys.agg(F.sum("size"), F.count("*")).first()
    if not rows:
        return ShardPlan([-(1 << 63)], [], small_table(keys.sparkSession, [], "piece long, shard int, start long"))
    ranges = max(RANGES * shards, -(-rows // RANGE_ROWS))
    chance = F.shiftrightunsigned("row_key", 11) / F.lit(float(1 << 53))
    sample = keys.where(chance < (F.col("size") + total / rows) * (SAMPLE * ranges / (2 * total)))
    quantiles = sample.agg(F.percentile_approx(
        "text_key", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0] or []
    repeated = {a for a, b in zip(quantiles, quantiles[1:]) if a == b}
    splitters = sorted({-(1 << 63), *quantiles, *(q + 1 for q in repeated if q + 1 < 1 << 63)})
    plan = ShardPlan(splitters, [i for i, s in enumerate(splitters) if s in repeated])

    found = keys.groupBy(plan.piece().alias("piece")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    whole = defaultdict(list)
    for piece in found.collect():  # at most PARTS rows for each range
        whole[piece["piece"] // PARTS].append(piece)
    units = []
    for pieces in whole.values():
        fits = sum(p["bytes"] for p in pieces) * shards <= total
        units += [pieces] if fits else [[p] for p in pieces]
    units.sort(key=lambda unit: (-sum(p["bytes"] for p in unit), unit[0]["piece"]))
    filled, starts, placed = [(0, s) for s in range(shards)], [0] * shards, []
    for unit in units:
        size, shard = heapq.heappop(filled)
        heapq.heappush(filled, (size + sum(p["bytes"] for p in unit), shard))
        for p in unit:
            placed.append({"piece": p["piece"], "shard": shard, "start": starts[shard]})
            starts[shard] += p["rows"]
    plan.pieces = small_table(keys.sparkSession, placed, "piece long, shard int, start long")
    return plan


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every document (doc_id, text): slots count a shard's rows from 0.

    Returns doc_id, size, text_crc32, shard and slot.
    """
    crc = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    keys = stored(documents.select("doc_id", crc, *text_keys()), "shard-keys")
    plan = plan_shards(keys, shards)
    within = Window.partitionBy("piece").orderBy("text_key", "row_key", "doc_id")
    return (keys.withColumn("piece", plan.piece()).withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(plan.pieces), "piece")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot")))


def with_shard(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Documents with the column ``shard`` (replaced if there), without moving their texts."""
    plan = plan_shards(stored(documents.select(*text_keys()), "shard-keys"), shards)
    row = documents.drop("shard").select(F.struct("*").alias("row"), *text_keys())
    return (row.withColumn("piece", plan.piece()).join(F.broadcast(plan.pieces), "piece")
            .select("row.*", "shard"))
