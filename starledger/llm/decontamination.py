"""Benchmark decontamination by suffix arrays of the training texts.

Every task sorts the suffixes of its shard of documents into a suffix array and looks up every
suffix of the benchmark by binary search. Suffixes are sorted by their first ``WINDOW`` words,
the length from which a match counts; matches that continue each other join into the longest
verbatim match, reported with its location. An item shorter than the window is matched whole.
Suffixes that hold a word which no such window has cannot match and are left out of the sort.

Words are runs of ASCII letters and digits and of all other characters, A-Z lower-cased. Null
or empty texts have no words and match nothing. Null item ids read as empty; items that share an
id are one item with several texts. The benchmark is read in blocks of ``BLOCK_BYTES``, one pass
over the documents each, so it may be larger than a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from starledger.llm.frames import stored

WINDOW = 13               # words of a match
SHARD_WORDS = 1_000_000   # words of a suffix array, or one document
BLOCK_BYTES = 16_000_000  # benchmark text that a task holds at a time
SHARE = 20                # contaminated: at least one word in so many is hit

MATCH = StructType([StructField("item_id", StringType()), StructField("item_word", LongType()),
                    StructField("word", LongType()), StructField("words", LongType())])
FOUND = StructType([StructField("n_words", LongType()), StructField("n_hit", LongType()),
                    StructField("items", ArrayType(StringType())), StructField("matches", ArrayType(MATCH))])

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32
              for c in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def _keys(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` words from each start on, as byte strings that sort like the words' codes."""
    windows = np.ascontiguousarray(codes[starts[:, None] + np.arange(length)], dtype=">u4")
    return windows.view(f"S{4 * length}").ravel()


class BenchmarkSuffixes:
    """Windows of benchmark items, by length, over the vocabulary of the items."""

    def __init__(self, items: list[tuple[str, str | None]]) -> None:
        self.ids = [item for item, _ in items]
        split = [words(text) for _, text in items]
        self.codes = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(split)), start=1)}
        self.windows: list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        coded = [np.array([self.codes[w] for w in ws], dtype=np.uint32) for ws in split]
        for length in sorted({min(len(c), WINDOW) for c in coded} - {0}):
            own = [i for i, c in enumerate(coded) if min(len(c), WINDOW) == length]
            member = np.zeros(len(self.codes) + 1, dtype=bool)
            member[np.concatenate([coded[i] for i in own])] = True
            places = [np.arange(len(coded[i]) - length + 1) for i in own]
            keys = np.concatenate([_keys(coded[i], p, length) for i, p in zip(own, places, strict=True)])
            item = np.repeat(own, [len(p) for p in places])
            self.windows.append((length, member, keys, item, np.concatenate(places)))

    def matches(self, codes: np.ndarray) -> np.ndarray:
        """Longest matches in a shard's coded words: rows (item, word in item, start, words)."""
        found = []
        for length, member, keys, item, place in self.windows:
            known = np.concatenate(([0], np.cumsum(member[codes])))
            starts = np.flatnonzero(known[length:] - known[:-length] == length)
            if not len(starts):
                continue
            suffixes = _keys(codes, starts, length)
            order = np.argsort(suffixes, kind="stable")
            suffixes = suffixes[order]
            first, last = (np.searchsorted(suffixes, keys, side) for side in ("left", "right"))
            many = last - first
            at = np.repeat(first - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(many.sum())
            start, own, word = starts[order[at]], np.repeat(item, many), np.repeat(place, many)
            by = np.lexsort((start, start - word, own))
            start, own, word = start[by], own[by], word[by]
            new = np.ones(len(start), dtype=bool)
            new[1:] = (own[1:] != own[:-1]) | (start[1:] != start[:-1] + 1) | (word[1:] != word[:-1] + 1)
            heads = np.flatnonzero(new)
            run = np.diff(np.append(heads, len(start)))
            found.append(np.stack([own[heads], word[heads], start[heads], run + length - 1], axis=1))
        return np.concatenate(found) if found else np.empty((0, 4), dtype=np.int64)


def _covered(matches: list[dict]) -> int:
    """Words inside any match."""
    total, reached = 0, 0
    for match in sorted(matches, key=lambda m: m["word"]):
        end = match["word"] + match["words"]
        total += max(0, end - max(reached, match["word"]))
        reached = max(reached, end)
    return total


def search(texts: list[str | None], index: BenchmarkSuffixes) -> Iterator[tuple[int, list[dict]]]:
    """Number of words and longest matches of each text."""
    start = 0
    while start < len(texts):
        split, size = [], 0
        while start + len(split) < len(texts) and size < SHARD_WORDS:
            split.append(words(texts[start + len(split)]))
            size += len(split[-1]) + 1
        # A word without a code follows every document, so no match runs into the next one.
        codes = np.fromiter(map(index.codes.get, chain.from_iterable((*ws, b"") for ws in split), repeat(0)),
                            np.uint32, size)
        begins = np.concatenate(([0], np.cumsum([len(ws) + 1 for ws in split])))
        own: dict[int, list[dict]] = {}
        for item, item_word, word, length in index.matches(codes).tolist():
            doc = int(np.searchsorted(begins, word, "right")) - 1
            own.setdefault(doc, []).append({"item_id": index.ids[item], "item_word": item_word,
                                            "word": word - int(begins[doc]), "words": length})
        for doc, ws in enumerate(split):
            yield len(ws), own.get(doc, [])
        start += len(split)


def _found(text: Column, earlier: Column, benchmark: DataFrame) -> Column:
    """Column FOUND of a text column: ``earlier`` matches and those with this benchmark block."""
    items = [(row["id"] or "", row["text"]) for row in
             benchmark.select(F.col("item_id").cast("string").alias("id"), "text").collect()]
    shared = benchmark.sparkSession.sparkContext.broadcast(BenchmarkSuffixes(items))

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, known in batches:
            rows = []
            for (n_words, matches), before in zip(search(texts.tolist(), shared.value), known, strict=True):
                matches = [*(dict(m) for m in (before if before is not None else ())), *matches]
                rows.append((n_words, _covered(matches), sorted({m["item_id"] for m in matches}), matches))
            yield pd.DataFrame(rows, columns=FOUND.names)

    return find(text, earlier)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document as ``row`` with what of the benchmark (item_id, text) it holds as ``found``."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    rows = documents.select(F.struct("*").alias("row"), F.lit(None).cast(ArrayType(MATCH)).alias("matches"))
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64(F.col("item_id").cast("string"), "text"), F.lit(blocks)) == block)
        rows = rows.select("row", _found(F.col("row.text"), F.col("matches"), part).alias("found"))
        if block < blocks - 1:
            rows = stored(rows, "benchmark-matches").select("row", "found.matches")
    return rows


def contaminated(found: str = "found") -> Column:
    """Column: whether the benchmark makes up enough of a document to spoil it."""
    hit = F.col(f"{found}.n_hit")
    return (hit > 0) & (SHARE * hit >= F.col(f"{found}.n_words"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents, all columns kept, that are not contaminated."""
    return benchmark_matches(documents, benchmark).where(~contaminated()).select("row.*")
