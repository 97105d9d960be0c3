"""Mix sources to target weights by cube-method balanced sampling.

Every source gets a target number of words, and every document of it the same expected number
of copies: a whole part that is certain and a fraction that is drawn. The draw moves the
fractions along directions in which neither the words nor the documents of the source change,
until each is 0 or 1. Blocks of a source fly apart from each other; what they leave undecided,
two documents each, flies again together, so no task holds more than one block however large a
source is. The last one or two documents of a source are rounded, and a few others turned over
to make up for the words that this adds or takes.

A document's size is its number of words between ASCII white space; null and empty texts have
none, are drawn like others and add nothing. A null source is a source of its own. Repeated rows
are documents of their own. Draws depend on ids and sizes alone, so reruns agree.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.frames import WORD, stored

BLOCK = 2000  # documents that fly together
_WHOLE = 1e-9


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Target words of every source: (source, source_size, documents, target).

    Sources in code-point order, null last, take the weights in turn. They divide ``share``
    times all words; none gets more than ``limit`` times its own, and what that leaves over
    goes to the others by weight. One row per source, so the windows stay small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    table = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
             .withColumn("weight", turn.cast("double")))
    everything = Window.partitionBy()
    # Sources fill up in this order; the level is the highest that a source finds when all before it are full.
    earlier = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    before = lambda value: F.coalesce(F.sum(value).over(earlier), F.lit(0.0))
    level = ((share * F.sum("source_size").over(everything) - before(limit * F.col("source_size")))
             / (F.sum("weight").over(everything) - before(F.col("weight"))))
    return (table.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "documents",
                    F.least(limit * F.col("source_size"), F.col("level") * F.col("weight")).alias("target")))


def fly(size: Sequence[float], part: Sequence[float], draws: Sequence[float], land: bool) -> list[float]:
    """Move inclusion probabilities to 0 or 1, keeping their sum and the sum of size x part.

    At most two stay between; with ``land`` they are rounded too.
    """
    part, live, draw = list(part), [], iter(draws)
    waiting = iter(range(len(part)))
    while True:
        live += itertools.islice(waiting, 3 - len(live))
        if len(live) == 3:
            a, b, c = (size[i] for i in live)
            way = (c - b, a - c, b - a) if a != b or b != c else (1.0, -1.0, 0.0)
        elif len(live) == 2 and size[live[0]] == size[live[1]]:
            way = (1.0, -1.0)
        else:
            break
        moves = [(i, w) for i, w in zip(live, way, strict=True) if w]
        up = min((1 - part[i]) / w if w > 0 else part[i] / -w for i, w in moves)
        down = min(part[i] / w if w > 0 else (1 - part[i]) / -w for i, w in moves)
        step = up if next(draw) * (up + down) < down else -down
        for i, w in moves:
            moved = part[i] + step * w
            part[i] = 0.0 if moved < _WHOLE else 1.0 if moved > 1 - _WHOLE else moved
        live = [i for i in live if 0 < part[i] < 1]
    return _land(size, part, live) if land else part


def _land(size: Sequence[float], part: list[float], live: list[int]) -> list[float]:
    """Round the last documents, then turn over the few that bring the words nearest to their sum."""
    sizes, taken = np.asarray(size, dtype=float), np.asarray(part)
    excess = 0.0
    for i in live:
        side = 1.0 if part[i] >= 0.5 else 0.0
        excess += (side - part[i]) * size[i]
        taken[i] = side
    while live:
        change = np.where(taken > 0, -sizes, sizes)
        best = int(np.abs(excess + change).argmin())
        if abs(excess + change[best]) >= abs(excess) - _WHOLE:
            break
        excess += change[best]
        taken[best] = 1 - taken[best]
    return taken.tolist()


def _fly_block(key: tuple, block: pa.Table) -> pa.Table:
    """One flight over the rows of (source, block, blocks, round), largest documents first."""
    source, number, blocks, turn = (k.as_py() for k in key)
    block = block.sort_by([("size", "descending"), ("doc_id", "ascending")])
    seed = [zlib.crc32(str(source).encode()), number, turn]
    draws = np.random.default_rng(seed).random(2 * block.num_rows + 2).tolist()
    part = fly(block["size"].to_pylist(), block["part"].to_pylist(), draws, land=blocks == 1)
    return block.set_column(block.schema.get_field_index("part"), "part", pa.array(part, pa.float64()))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                limit: float = 2.0) -> DataFrame:
    """How often the mix takes each of the documents (doc_id, text, source).

    Returns doc_id, size, source_size, target (of the source) and copies.
    """
    sizes = stored(documents.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, share, limit), "mix-targets")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (sizes.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))
             .select("doc_id", "d.source", "size", "source_size", "target",
                     F.floor(copies + _WHOLE).alias("sure"), F.greatest(copies % 1, F.lit(0.0)).alias("part"),
                     F.ceil(F.col("documents") / BLOCK).alias("blocks"))
             .withColumn("part", F.when(F.col("part").between(_WHOLE, 1 - _WHOLE), F.col("part")).otherwise(0.0)))
    drawn = (F.col("part") > 0) & (F.col("part") < 1)
    done, open_, turn = [units.where(~drawn)], units.where(drawn), 0
    most = targets.agg(F.ceil(F.max("documents") / BLOCK)).first()[0] or 0
    while most:
        number = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit(turn)), "blocks")
        blocks = open_.withColumn("block", number).withColumn("turn", F.lit(turn))
        flown = stored(blocks.groupBy("source", "block", "blocks", "turn").applyInArrow(_fly_block, blocks.schema)
                       .drop("block", "turn"), "mix-flight")
        done.append(flown.where(~drawn))
        open_ = flown.where(drawn).withColumn("blocks", F.ceil(2 * F.col("blocks") / BLOCK))
        most, turn = -(-2 * most // BLOCK) if most > 1 else 0, turn + 1
    mixed = done[0]
    for part in done[1:]:
        mixed = mixed.unionByName(part)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("sure") + F.col("part")).cast("int").alias("copies"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns it came with.

    Rows that share an id are taken alike, as often as the one taken most.
    """
    taken = mix_sources(documents).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = documents.select(F.struct("*").alias("row")).alias("d").join(
        taken.alias("t"), F.expr("d.row.doc_id <=> t.doc_id"))
    return rows.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")
