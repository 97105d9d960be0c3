"""Near-duplicate groups by circulant MinHash, confirmed on whole shingle sets.

Two permutations give every coordinate of a signature: the first scatters a document's
shingles once, the second is applied after a circular shift, one step further for each
coordinate. Documents that share a band of coordinates are candidates; there are enough bands
that a pair at the threshold escapes them all less than once in a million.

Equal shingle sets are one candidate, so a mass of copies costs no comparisons. Candidates that
bands connect form a cluster, which is compared exactly, all against all, in pairs of blocks of
bounded size; each task reports who belongs together, not the pairs. The links found are then
followed across the corpus, so a group holds all documents that a chain of links reaches.

Shingles are distinct runs of consecutive words between ASCII white space, A-Z lower-cased; a
shorter text is one shingle. Null, empty and blank texts have none and link with nothing. Rows
without an id are kept and link with nothing; rows that share an id share a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from starledger.llm.frames import stored

ROWS = 5                # coordinates of a band
MISSED = 1e-6           # chance that a pair at the threshold shares no band
BATCH_WORDS = 500_000   # words hashed at a time, or one document
BLOCK_DOCUMENTS = 512   # documents of a cluster that meet in one task, per block
BLOCK_SHINGLES = 1_000_000

SIGNATURE = StructType([StructField("n_shingles", LongType()), StructField("set_a", LongType()),
                        StructField("set_b", LongType()), StructField("bands", ArrayType(LongType()))])

_LOWER = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))
_M = np.uint64(0x9E3779B97F4A7C15)


def _scatter(x: np.ndarray, a: int, b: int) -> np.ndarray:
    """A fixed permutation of the 32-bit integers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(a)
    x ^= x >> np.uint32(15)
    x *= np.uint32(b)
    x ^= x >> np.uint32(16)
    return x


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles."""
    start = 0
    while start < len(texts):
        split, size = [], 0
        while start + len(split) < len(texts) and size < BATCH_WORDS:
            raw = (texts[start + len(split)] or "").encode().translate(_LOWER)
            split.append([w for w in raw.split(b" ") if w])
            size += len(split[-1])
        flat = np.empty(size, dtype=object)
        flat[:] = list(chain.from_iterable(split))
        hashes, at = pd.util.hash_array(flat, categorize=False), 0
        for own in split:
            h = hashes[at:at + len(own)]
            at += len(own)
            n = min(words, len(h))
            shingles = np.full(len(h) - n + 1 if n else 0, n, dtype=np.uint64)
            for i in range(n):
                shingles = (shingles ^ (shingles >> np.uint64(29))) * _M + h[i:len(h) - n + 1 + i]
            yield np.unique(shingles)
        start += len(split)


def signature(shingles: np.ndarray, bands: int) -> list[int]:
    """Hash of every band of the circulant MinHash signature of a shingle set."""
    placed = _scatter((shingles >> np.uint64(32)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    shifts = np.arange(bands * ROWS, dtype=np.uint32)
    lowest = np.full(len(shifts), 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(placed), 512):
        shifted = _scatter(placed[start:start + 512, None] + shifts, 0x21F0AAAD, 0x735A2D97)
        np.minimum(lowest, shifted.min(axis=0), out=lowest)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in lowest.reshape(bands, ROWS).T.astype(np.uint64):
        key = (key ^ (key >> np.uint64(31))) * _M + column
    return key.view(np.int64).tolist()


def _signatures(text: Column, words: int, percent: int) -> Column:
    bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS))

    @F.pandas_udf(SIGNATURE)
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for s in shingle_sets(texts.tolist(), words):
            both = (((s ^ (s >> np.uint64(k))) * _M).sum(dtype=np.uint64).view(np.int64) for k in (33, 27))
            rows.append((len(s), *map(int, both), signature(s, bands) if len(s) else []))
        return pd.DataFrame(rows, columns=SIGNATURE.names)

    return sign(text)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that a chain of links reaches: links have 100 times the
    intersection at ``percent`` times the union or more."""
    size = np.array([len(s) for s in sets])
    shared, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(len(sets)), size), count[column] > 1
    owner, column = owner[common], (np.cumsum(count > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(1, 4_000_000 // len(sets))
    for start in range(0, int((count > 1).sum()), width):
        a, b = np.searchsorted(column, (start, start + width))
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        both += part @ part.T
    link = 100 * both >= percent * (size[:, None] + size - both)
    first = np.arange(len(sets))
    while True:
        lower = np.where(link, first, len(sets)).min(axis=1)
        lower = np.minimum(lower, first)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def _compare(words: int, percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id", ignore_index=True)
        first = linked(list(shingle_sets(block["text"].tolist(), words)), percent)
        found = pd.DataFrame({"a": block["id"].to_numpy(), "b": block["id"].to_numpy()[first]})
        return found[found["a"] != found["b"]]
    return compare


def components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of the edges (a, b) can reach: (node, component).

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    smallest one it knows, then its smaller ones. Edges never grow in number.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = found
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.where("a != b").distinct(), "components")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group of every document (doc_id, text): doc_id, n_shingles, component_id and kept.

    ``component_id`` is the group's smallest doc_id; the document that has it is kept.
    """
    signed = stored(documents.select("doc_id", _signatures(F.col("text"), words, percent).alias("s"))
                    .select("doc_id", "s.*"), "signatures")
    set_id = ["n_shingles", "set_a", "set_b"]
    sets = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*set_id)
                  .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "shingle-sets")

    banded = sets.select("id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub != last")
    candidates = banded.join(hubs, "band").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    clusters = stored(components(candidates).join(sets.select(F.col("id").alias("node"), "n_shingles"), "node"),
                      "clusters")

    blocks = F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)
    number = F.pmod(F.xxhash64("node"), "blocks")
    members = (clusters.join(clusters.groupBy("component").agg(F.ceil(blocks).alias("blocks")), "component")
               .select(F.col("node").alias("id"), "component", number.alias("block"), "blocks"))
    # Members and duplicates grow with the corpus, so neither is ever broadcast to its texts.
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    meetings = (members.hint("merge").join(texts, "id")
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                .select("id", "text", "component", F.least("block", "other").alias("one"),
                        F.greatest("block", "other").alias("two")))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    links = meetings.groupBy("component", "one", "two").applyInPandas(
        _compare(words, percent), f"a {id_type}, b {id_type}")
    groups = components(links)

    grouped = sets.join(groups, sets["id"] == groups["node"], "left").select(
        *set_id, F.coalesce("component", "id").alias("component_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (signed.drop("bands").join(grouped, set_id, "left")
            .select("doc_id", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group, all columns kept."""
    gone = near_duplicates(documents).where("not kept").select(F.col("doc_id").alias("gone")).distinct().hint("merge")
    row = documents.select(F.struct("*").alias("row"))
    return row.join(gone, F.col("row.doc_id") == F.col("gone"), "left_anti").select("row.*")
