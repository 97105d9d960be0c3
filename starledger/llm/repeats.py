"""Removal of passages that an earlier document has already: exact to the byte, across all documents.

Every string of 50 bytes has an anchor: of the 24-byte strings in it, the one with the smallest hash.
Equal strings have equal anchors, so only stretches of text around anchors that several documents share
can repeat. Those stretches are dealt out by anchor. Each task builds the suffix arrays of its stretches
by induced sorting; common prefixes of 50 bytes in them show which strings are equal, and so the first
document that has each.

Texts are stored once, in blocks that later steps join without moving them again. What travels is the
31 bits for each anchor, each shared stretch once per block, and the findings.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.frames import stored
from starledger.llm.suffix_arrays import common_prefixes, suffix_arrays
from starledger.session import scratch_dir

#: Bytes of a repeat, and of an anchor.
LENGTH, ANCHOR = 50, 24
#: Bytes of text in a block, of a suffix array's text, and of the arrays that are built together.
BLOCK_BYTES, LANE_BYTES, TOGETHER_BYTES = 4 << 20, 4096, 4 << 20
#: Bytes of text behind the anchors, or shared stretches, that one task compares.
PART_BYTES = 16 << 20
#: Bytes hashed at a time, and the bytes of stretches from which an anchor's next one tells them apart.
CHUNK, CROWDED_BYTES = 1 << 15, 4096
#: Hash where none is left to choose; and the mark of strings whose anchors have all been passed over.
NO_ANCHOR, EXHAUSTED = np.uint64(2**63 - 1), np.uint64(2**63)
#: Odd numbers that mix eight bytes each into a hash.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
#: Stands in for a missing id: such documents come last.
LAST = 2**63 - 1

BLOCK = "block long, ids array<long>, ends array<long>, text binary"


def _binary(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of one weight side by side; empty for none."""
    if not len(values):
        return b""
    apart = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return len(values).to_bytes(8, "little") + pa.compress(apart.tobytes(), "zstd", asbytes=True)


def _widened(squeezed: pa.Scalar, kind: type) -> np.ndarray:
    """The numbers that ``_squeezed`` packed."""
    data, width = squeezed.as_py(), np.dtype(kind).itemsize
    if not data:
        return np.empty(0, kind)
    count = int.from_bytes(data[:8], "little")
    apart = np.frombuffer(pa.decompress(data[8:], count * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(apart.reshape(width, count).T).view(kind)[:, 0]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole documents, joined to blocks; a long one may fill a block alone."""
    ids, texts, size, count = [], [], 0, 0

    def block() -> pa.RecordBatch:
        number = (count << 24) + TaskContext.get().partitionId()
        return pa.RecordBatch.from_pylist(
            [{"block": number, "ids": ids, "ends": np.cumsum([len(t) for t in texts]).tolist(), "text": b"".join(texts)}],
            pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("text", pa.binary())]))

    for batch in batches:
        for own, text in zip(batch.column("id"), batch.column("text")):
            ids.append(own.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= BLOCK_BYTES:
                yield block()
                ids, texts, size, count = [], [], 0, count + 1
    if ids:
        yield block()


def text_blocks(documents: DataFrame, id_column: str) -> DataFrame:
    """Store the texts in blocks, bucketed by block number, so that joins by it leave them in place.

    Buckets need a table with a name: ``text_blocks_<id>`` stays in the session's catalog.
    """
    spark = documents.sparkSession
    rows = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)).alias("id"),
                            F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    buckets = max(rows.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    name = f"text_blocks_{uuid.uuid4().hex}"
    (rows.mapInArrow(_packed, BLOCK).write.format("parquet").option("compression", "zstd")
     .option("path", scratch_dir(spark, "text-blocks")).bucketBy(min(buckets, 100_000), "block").saveAsTable(name))
    return spark.table(name)


def _hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the ANCHOR bytes from every position on, below 2**63."""
    n = len(text) - ANCHOR + 1
    eight = np.lib.stride_tricks.as_strided(text, (len(text) - 7, 8), (1, 1)).copy().view(np.uint64)[:, 0]
    hashed = eight[:n] * FACTORS[0]
    for at in range(8, ANCHOR, 8):
        hashed ^= eight[at : at + n] * FACTORS[at // 8]
    hashed ^= hashed >> np.uint64(29)
    hashed *= FACTORS[0]
    hashed >>= np.uint64(1)
    return hashed


def _least_hashes(text: np.ndarray, above: np.ndarray | None) -> np.ndarray:
    """Least hash in every string of LENGTH bytes, only those ``above`` a bound counting."""
    hashed, width, whole = _hashes(text), 1, LENGTH - ANCHOR + 1
    if above is not None:
        hashed[hashed <= above[: len(hashed)]] = NO_ANCHOR
    while width < whole:
        step = min(width, whole - width)
        hashed = np.minimum(hashed[:-step], hashed[step:])
        width += step
    return hashed


def anchors(text: np.ndarray, ends: np.ndarray, above: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of neighbouring strings with one anchor: its hash, first string, number of strings.

    ``text`` holds documents that end at ``ends``; no string reaches over an end. ``above`` has a bound
    for every byte: anchors with hashes up to it are passed over for the next ones.
    """
    n = len(text) - LENGTH + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    least = np.concatenate([_least_hashes(text[i : i + CHUNK + LENGTH - 1], None if above is None else above[i:])
                            for i in range(0, n, CHUNK)])  # pieces that fit a processor's cache
    new = np.ones(n + 1, bool)
    np.not_equal(least[1:], least[:-1], out=new[1:-1])
    sizes = np.diff(ends, prepend=0)
    stops = np.maximum(ends - LENGTH + 1, ends - sizes)  # no string begins from here to the end
    new[stops[stops < n]] = new[ends[ends < n]] = True
    first = np.flatnonzero(new)
    strings = np.diff(first)
    first = first[:-1]
    inside = first < stops[np.searchsorted(ends, first, "right")]
    return least[first[inside]], first[inside], strings[inside]


def _block(row: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, ends = (row.column(c)[i].values.to_numpy() for c in ("ids", "ends"))
    return ids, ends, np.frombuffer(row.column("text")[i].as_buffer(), np.uint8)


def _pieces(part: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal part numbers together, and where each of them begins."""
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _by_part(anchor: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Different hashes of a block by the part that compares them, and where each part begins."""
    different = np.unique(anchor)
    order, bounds = _pieces(different % np.uint64(parts), parts)
    return different[order], bounds


def shared_anchors(blocks: DataFrame, parts: int) -> DataFrame:
    """Which anchors of each block at least two documents have: per part of ``_by_part`` a bit for each.

    Within a part 31 bits of a hash are compared; a chance match costs a needless comparison later.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                _, ends, text = _block(batch, i)
                anchor, first, _ = anchors(text, ends)
                different, bounds = _by_part(anchor, parts)
                order = np.argsort(anchor, kind="stable")
                document = np.searchsorted(ends, first[order], "right")
                anchor = anchor[order]
                several = document[np.searchsorted(anchor, different)] != document[np.searchsorted(anchor, different, "right") - 1]
                keys = ((different // np.uint64(parts)) << np.uint64(1) | several).astype(np.uint32)
                filled = np.flatnonzero(np.diff(bounds))
                yield pa.RecordBatch.from_pydict({
                    "part": filled, "block": np.full(len(filled), batch.column("block")[i].as_py()),
                    "hashes": pa.array([_binary(keys[bounds[p] : bounds[p + 1]]) for p in filled], pa.binary())})

    def shared(table: pa.Table) -> pa.Table:
        own = [np.frombuffer(h.as_buffer(), np.uint32) for h in table["hashes"]]
        every = np.sort(np.concatenate(own))
        key = every >> np.uint32(1)
        twice = (every & np.uint32(1)).astype(bool)
        twice[1:] |= key[1:] == key[:-1]
        found = np.append(np.unique(key[twice]), np.uint32(2**32 - 1))
        masks = [np.packbits(found[np.searchsorted(found, h >> np.uint32(1))] == h >> np.uint32(1)).tobytes() for h in own]
        return pa.Table.from_pydict({"part": table["part"], "block": table["block"], "shared": pa.array(masks, pa.binary())})

    cut = blocks.select("block", "ids", "ends", "text").mapInArrow(hashes, "part long, block long, hashes binary")
    return cut.groupBy("part").applyInArrow(shared, "part long, block long, shared binary")


def shared_stretches(blocks: DataFrame, shared: DataFrame, parts: int) -> DataFrame:
    """Stretches around shared anchors: each different one of a block once, and where the block has it.

    Rows with part -1 say where: ``starts`` of the stretches and their ``numbers``. The others hold texts.
    """
    schema = "part long, block long, numbers binary, starts binary, firsts binary, sizes binary, text binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, ends, text = _block(batch, i)
                anchor, first, strings = anchors(text, ends)
                different, bounds = _by_part(anchor, parts)
                wanted = np.zeros(len(different), bool)
                for reply in batch.column("shared")[i].as_py():
                    low, high = bounds[reply["part"]], bounds[reply["part"] + 1]
                    wanted[low:high] = np.unpackbits(np.frombuffer(reply["shared"], np.uint8), count=high - low)
                wanted = np.sort(different[wanted])
                at = np.minimum(np.searchsorted(wanted, anchor), max(len(wanted) - 1, 0))
                kept = np.flatnonzero(wanted[at] == anchor) if len(wanted) else np.empty(0, int)
                key, first, size = anchor[kept], first[kept], strings[kept] + LENGTH - 1
                document = ids[np.searchsorted(ends, first, "right")]
                texts, numbers, one, earliest = _distinct(text.tobytes(), first, size, document)
                key, size = key[one], size[one]
                order, bounds = _pieces(key % np.uint64(parts), parts)
                filled = np.flatnonzero(np.diff(bounds))
                members = [order[bounds[p] : bounds[p + 1]] for p in filled]
                none = [b""]
                columns = {
                    "part": [-1, *filled.tolist()], "block": [batch.column("block")[i].as_py()] * (len(filled) + 1),
                    "numbers": [_squeezed(numbers)] + [_squeezed(m.astype(np.int32)) for m in members],
                    "starts": [_squeezed(np.diff(first, prepend=0))] + none * len(filled),
                    "firsts": none + [_squeezed(earliest[m]) for m in members],
                    "sizes": none + [_squeezed(size[m].astype(np.int32)) for m in members],
                    "text": none + [pa.compress(b"".join(texts[n] for n in m.tolist()), "zstd", asbytes=True) for m in members]}
                yield pa.RecordBatch.from_pydict(columns, pa.schema(
                    [(c, pa.int64() if c in ("part", "block") else pa.binary()) for c in columns]))

    asked = shared.groupBy("block").agg(F.collect_list(F.struct("part", "shared")).alias("shared"))
    return blocks.join(asked, "block").select("block", "ids", "ends", "text", "shared").mapInArrow(cut, schema)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def first_documents(text: np.ndarray, ends: np.ndarray, anchor: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every byte, the first document that has the string beginning there.

    ``text`` holds different stretches that end at ``ends``; ``first`` is the first document of each.
    Stretches with one anchor are sorted in one suffix array. One that is alone with its anchor shares
    no string with others. Where many crowd around an anchor, such as a common line between different
    neighbours, the next anchor of each string deals them out again.
    """
    levels = []
    while True:
        sizes = np.diff(ends, prepend=0)
        _, group = np.unique(anchor, return_inverse=True)
        shared = np.bincount(group)[group] > 1
        crowded = shared & (np.bincount(group, sizes)[group] > CROWDED_BYTES) & (anchor < EXHAUSTED)
        levels.append([text, sizes, anchor, first, shared & ~crowded])
        if not crowded.any():
            break
        place = _ranges((ends - sizes)[crowded], sizes[crowded])
        own, own_ends = text[place], np.cumsum(sizes[crowded])
        following, start, strings = anchors(own, own_ends, np.repeat(anchor[crowded], sizes[crowded]))
        stretch = np.searchsorted(own_ends, start, "right")
        following = np.where(following == NO_ANCHOR, anchor[crowded][stretch] | EXHAUSTED, following)
        document = first[crowded][stretch]
        pieces, number, begins, first = _distinct(own.tobytes(), start, strings + LENGTH - 1, document)
        text, anchor, ends = np.frombuffer(b"".join(pieces), np.uint8), following[begins], np.cumsum([len(p) for p in pieces])
        levels[-1] += [place[_ranges(start, strings)], _ranges(np.append(0, ends)[number], strings)]
    text, sizes, anchor, first, chosen = (np.concatenate([level[i] for level in levels]) for i in range(5))
    out = np.repeat(first, sizes)
    _compare_suffixes(text, np.cumsum(sizes), anchor, first, np.flatnonzero(chosen), out)
    parts = np.split(out, np.cumsum([len(level[0]) for level in levels])[:-1])
    for level in range(len(levels) - 2, -1, -1):
        to, source = levels[level][5:]
        parts[level][to] = parts[level + 1][source]
    return parts[0]


def _distinct(text: bytes, start: np.ndarray, size: np.ndarray, document: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Different pieces of a text, the number of each given one, where each occurs, and its first document."""
    seen, number = {}, np.empty(len(start), np.int32)
    for n, (a, s) in enumerate(zip(start.tolist(), size.tolist())):
        number[n] = seen.setdefault(text[a : a + s], len(seen))
    earliest = np.full(len(seen), LAST)
    np.minimum.at(earliest, number, document)
    one = np.empty(len(seen), np.int64)
    one[number] = np.arange(len(start))
    return list(seen), number, one, earliest


def _compare_suffixes(text: np.ndarray, ends: np.ndarray, anchor: np.ndarray, first: np.ndarray, chosen: np.ndarray,
                      out: np.ndarray) -> None:
    """Write to ``out`` the first documents of the strings in the ``chosen`` stretches."""
    if not len(chosen):
        return
    sizes = np.diff(ends, prepend=0)
    order = chosen[np.argsort(anchor[chosen], kind="stable")]
    group = np.cumsum(np.append(True, anchor[order][1:] != anchor[order][:-1])) - 1
    before = (np.cumsum(sizes[order]) - sizes[order])[np.searchsorted(group, np.arange(group[-1] + 1))]
    lane = (before // LANE_BYTES)[group]
    lanes = np.flatnonzero(np.append(True, lane[1:] != lane[:-1]))
    filled = np.add.reduceat(sizes[order], lanes)
    batch = np.cumsum(filled) // TOGETHER_BYTES
    bounds = np.append(lanes, len(order))
    for b in np.unique(batch):
        own = np.flatnonzero(batch == b)
        own = own[np.argsort(-(filled[own] + np.diff(bounds)[own]), kind="stable")]
        members = [order[bounds[n] : bounds[n + 1]] for n in own]
        stretches = np.concatenate(members)
        size = sizes[stretches]
        # A 1 follows each stretch, and a 0 each lane; bytes lie above.
        offset = np.cumsum(size + 1) - size - 1
        count = np.array([len(m) for m in members])
        offset += np.repeat(np.arange(len(own)), count)
        source, place = _ranges(ends[stretches] - size, size), _ranges(offset, size)
        length = filled[own] + count + 1
        joined = np.ones(length.sum(), np.int32)
        joined[np.cumsum(length) - 1] = 0
        joined[place] = text[source].astype(np.int32) + 2
        starts = np.cumsum(length) - length
        suffixes = suffix_arrays(joined, starts, length)
        alike = common_prefixes(joined, suffixes, starts)[suffixes] >= LENGTH
        alike[starts] = False
        document = np.full(len(joined), LAST)
        document[place] = np.repeat(first[stretches], size)
        classes = np.flatnonzero(~alike)
        earliest = np.repeat(np.minimum.reduceat(document[suffixes], classes), np.diff(np.append(classes, len(joined))))
        document[suffixes] = earliest
        out[source] = document[place]


def _compare(table: pa.Table) -> pa.Table:
    """Findings for the stretches of every block: runs of strings with one first document."""
    arrays = {c: [_widened(v, kind) for v in table[c]] for c, kind in (
        ("numbers", np.int32), ("firsts", np.int64), ("sizes", np.int32))}
    seen, number, first = {}, [], []
    for text, size, own in zip(table["text"], arrays["sizes"], arrays["firsts"]):
        text, end, mine = pa.decompress(text.as_py(), int(size.sum()), "zstd", asbytes=True), 0, []
        for s, f in zip(size.tolist(), own.tolist()):
            n = seen.setdefault(text[end : end + s], len(seen))
            if n == len(first):
                first.append(f)
            elif f < first[n]:
                first[n] = f
            mine.append(n)
            end += s
        number.append(np.array(mine))
    sizes = np.array([len(t) for t in seen])
    ends = np.cumsum(sizes)
    joined = np.frombuffer(b"".join(seen), np.uint8)
    document = first_documents(joined, ends, anchors(joined, ends)[0], np.array(first))  # one anchor for each stretch
    begins = ends - sizes
    new = np.zeros(len(document) + 1, bool)
    new[1:-1] = document[1:] != document[:-1]
    new[begins] = True
    new[ends - LENGTH + 1] = True  # no string begins in the last bytes
    start = np.flatnonzero(new)
    owner = np.searchsorted(ends, start, "right")
    real = (owner < len(ends)) & (start + LENGTH <= ends[np.minimum(owner, len(ends) - 1)])
    run = np.append(np.diff(start), 0)[real]
    start, owner = start[real], owner[real]
    low, high = np.searchsorted(owner, np.arange(len(ends))), np.searchsorted(owner, np.arange(len(ends)), "right")
    rows = []
    for mine, asked in zip(number, arrays["numbers"]):
        many = high[mine] - low[mine]
        at = _ranges(low[mine], many)
        rows.append([_squeezed(np.repeat(asked, many)), _squeezed((start - begins[owner])[at].astype(np.int32)),
                     _squeezed(run[at].astype(np.int32)), _squeezed(document[start[at]])])
    return pa.Table.from_arrays([table["block"], *(pa.array(c, pa.binary()) for c in zip(*rows))],
                                ["block", "numbers", "offsets", "runs", "firsts"])


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            ids, ends, text = _block(batch, i)
            covered = np.zeros(len(text) + 1, np.int64)
            if batch.column("found")[i].is_valid:
                starts = np.cumsum(_widened(batch.column("starts")[i], np.int64))
                held = _widened(batch.column("held")[i], np.int32)
                found = batch.column("found")[i].values
                number, offset, run, first = (np.concatenate([_widened(v, kind) for v in found.field(c)]) for c, kind in (
                    ("numbers", np.int32), ("offsets", np.int32), ("runs", np.int32), ("firsts", np.int64)))
                order = np.argsort(number, kind="stable")
                low, high = np.searchsorted(number[order], held), np.searchsorted(number[order], held, "right")
                many = high - low
                at = order[_ranges(low, many)]
                start = np.repeat(starts, many) + offset[at]
                later = first[at] < ids[np.searchsorted(ends, start, "right")]
                np.add.at(covered, start[later], 1)
                np.add.at(covered, (start + run[at] + LENGTH - 1)[later], -1)
            removed = np.cumsum(covered[:-1]) > 0
            rows = []
            for own, a, b in zip(ids.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
                gone = removed[a:b]
                edge = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
                rows.append({"id": own, "n_bytes": b - a, "spans": [{"start": s, "stop": e} for s, e in edge.reshape(-1, 2).tolist()],
                             "kept": text[a:b][~gone].tobytes()})
            span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(span)), ("kept", pa.binary())]))


def remove_repeats(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document: its length in bytes, the ``spans`` removed from it, and the bytes ``kept``.

    A byte goes if any 50 bytes around it also stand in a document with a smaller id; texts are compared
    as given, not as left by other removals. Ids are whole numbers. A null text is empty; documents with a
    null id come after all others, and rows that share an id don't take from each other. Other columns are
    ignored, and an empty table gives no rows.
    """
    blocks = text_blocks(documents, id_column)
    size = blocks.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(size / PART_BYTES) + 1
    stretches = stored(shared_stretches(blocks, shared_anchors(blocks, parts), parts), "stretches")
    compared = stretches.where("part >= 0").groupBy("part").applyInArrow(
        _compare, "block long, numbers binary, offsets binary, runs binary, firsts binary")
    found = compared.groupBy("block").agg(F.collect_list(F.struct("numbers", "offsets", "runs", "firsts")).alias("found"))
    held = stretches.where("part = -1").select("block", "starts", F.col("numbers").alias("held"))
    joined = blocks.join(held.join(found, "block"), "block", "left").select("ids", "ends", "text", "starts", "held", "found")
    rows = joined.mapInArrow(_without_repeats, "id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
    return rows.select(F.when(F.col("id") != LAST, F.col("id")).alias(id_column), "n_bytes", "spans", "kept")
