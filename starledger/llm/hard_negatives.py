"""Hard negatives of embeddings: rows of another label that score close below an anchor's positives.

All rows are packed into an R-tree by sorting and tiling: tiles first, by the medians of the leading
coordinates, then boxes of neighbouring rows within each tile. A box bounds every coordinate, and so the
inner product of any vector with the rows inside. A search takes the most promising boxes first and
leaves out those outside its score window or strictly below the worst of the rows it has to return, so
it finds exactly what a comparison with all rows would.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.frames import stored

#: Rows of a box, of a tile (one task reads it whole), and anchors searched for at once.
BOX_ROWS, TILE_ROWS, BLOCK_ANCHORS = 128, 32_768, 512
#: Boxes that a search takes from its queue at a time, and anchors that share a queue.
STEP, TOGETHER = 8, 64
#: Scores that double precision holds exactly; larger ones are summed as Python integers.
EXACT = 2.0**53


def tiled_order(x: np.ndarray, box: int = BOX_ROWS) -> np.ndarray:
    """Order of the rows that puts neighbours together: sort by a coordinate, cut, go on with the next."""
    done, left = [], [(np.arange(len(x)), 0)]
    while left:
        rows, at = left.pop()
        if len(rows) <= box or at == x.shape[1]:
            done.append(rows)
            continue
        slabs = max(2, int(np.ceil((len(rows) / box) ** (1 / (x.shape[1] - at)))))
        rows = rows[np.argsort(x[rows, at], kind="stable")]
        left += [(part, at + 1) for part in np.array_split(rows, slabs)[::-1]]
    return np.concatenate(done) if done else np.arange(0)


def packed_tiles(rows: DataFrame, width: int) -> DataFrame:
    """One row for each tile of the tree: ids, labels and vectors of its rows, in the order of the boxes.

    Tiles that hold more than their share, such as copies of one vector, are dealt out to several.
    """
    tiles = max(1, rows.count() // TILE_ROWS)
    cuts = min(width, int(np.ceil(np.log2(tiles))))
    middles = rows.agg(*(F.percentile_approx(F.col("x")[i], 0.5).alias(str(i)) for i in range(cuts))).first() if cuts else []
    tile = sum((F.when(F.col("x")[i] > F.lit(m), F.lit(2**i)).otherwise(0) for i, m in enumerate(middles)), F.lit(0))
    tiled = rows.withColumn("tile", tile.cast("long"))
    pieces = tiled.groupBy("tile").agg(F.ceil(F.count("*") / TILE_ROWS).alias("pieces"))
    dealt = tiled.join(pieces, "tile").withColumn("piece", F.pmod(F.xxhash64("id"), "pieces"))

    def pack(table: pa.Table) -> pa.Table:
        x = table["x"].combine_chunks().flatten().to_numpy().reshape(len(table), width)
        order = tiled_order(x)
        return pa.Table.from_pydict({
            "ids": pa.array([table["id"].to_numpy()[order]]), "labels": pa.array([table["label"].to_numpy()[order]]),
            "vectors": pa.array([x[order].ravel()])})

    schema = "ids array<long>, labels array<long>, vectors array<long>"
    return stored(dealt.groupBy("tile", "piece").applyInArrow(pack, schema), "vector-tree")


def _best(of: np.ndarray, score: np.ndarray, row: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the first k finds of every search: higher scores first, then smaller ids."""
    order = np.lexsort((ids[row], -score, of))
    start = np.searchsorted(of[order], of[order])
    return order[np.arange(len(order)) - start < k]


def search_boxes(x: np.ndarray, ids: np.ndarray, labels: np.ndarray, asked: pd.DataFrame, queries: np.ndarray, k: int,
                 same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of ``asked`` its first k finds in one tile: number of the request, row, score.

    ``asked`` has anchor_id, label, low and high; a find scores from low to high and has the anchor's label
    (or another). The anchor's own id is no find.
    """
    starts = np.arange(0, len(x), BOX_ROWS)
    least, most = np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    upper, lower = up @ most.T + down @ least.T, up @ least.T + down @ most.T
    low, high, label, anchor = (asked[c].to_numpy()[:, None] for c in ("low", "high", "label", "anchor_id"))
    open_boxes = (upper >= low) & (lower <= high)
    queue = [(-top, box) for box, top in enumerate(np.where(open_boxes, upper, -np.inf).max(0)) if top > -np.inf]
    heapq.heapify(queue)
    vectors, which = np.unique(anchor[:, 0], return_index=True)[1], np.unique(anchor[:, 0], return_inverse=True)[1]
    kth = np.full(len(asked), -np.inf)
    found = np.empty(0, int), np.empty(0), np.empty(0, int)
    while queue:
        taken = [heapq.heappop(queue)[1] for _ in range(min(STEP, len(queue)))]
        taken = [box for box in taken if (open_boxes[:, box] & (upper[:, box] >= kth)).any()]
        if not taken:
            continue
        rows = np.concatenate([np.arange(starts[box], min(starts[box] + BOX_ROWS, len(x))) for box in taken])
        score = (queries[vectors] @ x[rows].T)[which]
        fits = ((score >= np.maximum(low, kth[:, None])) & (score <= high) & (ids[rows] != anchor)
                & ((labels[rows] == label) == same_label))
        of, at = np.nonzero(fits)
        of, score, row = (np.concatenate(p) for p in zip(found, (of, score[of, at], rows[at])))
        keep = _best(of, score, row, ids, k)
        found = of[keep], score[keep], row[keep]
        full = np.bincount(found[0], minlength=len(asked)) == k
        worst = np.full(len(asked), np.inf)
        np.minimum.at(worst, found[0], found[1].astype(float))
        kth = np.where(full, worst, -np.inf)
    return found[0], found[2], found[1]


def search(tree: DataFrame, requests: DataFrame, width: int, k: int, same_label: bool) -> DataFrame:
    """First k rows of the tree for every request (request, anchor_id, label, x, low, high).

    Requests meet every tile in blocks of bounded size.
    """
    blocks = max(1, -(-requests.count() // BLOCK_ANCHORS))
    asked = requests.groupBy(F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("request", "anchor_id", "label", "low", "high", "x")).alias("asked"))
    met = tree.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(asked, "block").drop("block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, labels, flat = (batch.column(c)[i].values.to_numpy() for c in ("ids", "labels", "vectors"))
                wanted = batch.column("asked")[i].values
                queries = wanted.field("x").flatten().to_numpy().reshape(-1, width)
                wanted = pd.DataFrame({c: wanted.field(c).to_numpy(zero_copy_only=False) for c in ("request", "anchor_id", "label", "low", "high")})
                largest = float(np.abs(flat).max()) * float(np.abs(queries).max()) * width
                kind = np.float32 if largest < 2**24 else np.float64 if largest < EXACT else object
                x, queries = flat.reshape(-1, width).astype(kind), queries.astype(kind)
                order = np.argsort(wanted["anchor_id"].to_numpy(), kind="stable")
                for at in range(0, len(order), TOGETHER):
                    part = order[at : at + TOGETHER]
                    own = wanted.iloc[part]
                    of, row, score = search_boxes(x, ids, labels, own, queries[part], k, same_label)
                    yield pa.RecordBatch.from_pydict({
                        "request": own["request"].to_numpy()[of], "anchor_id": own["anchor_id"].to_numpy()[of], "found_id": ids[row],
                        "score": pa.array(score.astype(np.int64), pa.int64())})

    finds = met.mapInArrow(run, "request long, anchor_id long, found_id long, score long")
    first = Window.partitionBy("anchor_id", "request").orderBy(F.desc("score"), "found_id")
    return finds.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Per anchor and each of its best positives, the best negatives within a share of the positive's score.

    ``vectors`` has vec_id (long), label (an integer) and x, an array of long; the score of two rows is
    their inner product. ``is_anchor`` is a condition on these columns. Rows with a null id, label or
    vector, an empty one, or one with a null entry take no part, nor do those whose length differs from
    the longest. Ties go to the smaller id. Rows that repeat an id count each, but never for an anchor of
    that id. An empty table gives no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "x",
                          F.coalesce(is_anchor, F.lit(False)).alias("anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("x") > 0) & ~F.exists("x", lambda v: v.isNull()))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.where(F.size("x") == F.lit(width))
    tree = packed_tiles(rows, width)
    anchors = rows.where("anchor").dropDuplicates(["id"]).select(F.col("id").alias("anchor_id"), "label", "x")
    anywhere = anchors.select("*", F.lit(0).cast("long").alias("request"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    best = stored(search(tree, anywhere, width, positives, True).select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.col("rank").cast("long").alias("request")), "positives")
    score = F.col("positive_score")
    windows = best.where(score >= 0).join(anchors, "anchor_id").select(
        "request", "anchor_id", "label", "x", F.ceil(score * low_percent / 100).cast("double").alias("low"),
        F.floor(score * high_percent / 100).cast("double").alias("high"))
    return search(tree, windows, width, negatives, False).join(best, ["anchor_id", "request"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
