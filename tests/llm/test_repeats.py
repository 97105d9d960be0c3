"""Suffix arrays against sorting, and removal of repeats against a comparison of all 50-byte strings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starledger.llm import repeats
from starledger.llm.suffix_arrays import common_prefixes, suffix_arrays


@pytest.mark.parametrize("seed", range(30))
def test_suffix_arrays_equal_sorted_suffixes(seed):
    rng = np.random.default_rng(seed)
    lanes = sorted((rng.integers(1, 2 + seed % 4, rng.integers(0, 60)) for _ in range(5)), key=len, reverse=True)
    text = np.concatenate([np.append(lane, 0) for lane in lanes])
    lengths = np.array([len(lane) + 1 for lane in lanes])
    starts = np.cumsum(lengths) - lengths
    order = suffix_arrays(text, starts, lengths)
    prefixes = common_prefixes(text, order, starts)
    for a, n in zip(starts, lengths):
        suffixes = {i: tuple(text[i : a + n]) for i in range(a, a + n)}
        own = order[a : a + n].tolist()
        assert own == sorted(suffixes, key=suffixes.get)
        for before, i in zip(own, own[1:]):
            assert prefixes[i] == next(k for k, (x, y) in enumerate(zip(suffixes[before], suffixes[i])) if x != y)


def kept_without_repeats(documents: list[tuple[int | None, str | None]]) -> list[bytes]:
    """What is left of each document, by looking up every string of 50 bytes."""
    texts = [(2**63 if i is None else i, (text or "").encode()) for i, text in documents]
    first = {}
    for i, text in texts:
        for at in range(len(text) - 49):
            first[text[at : at + 50]] = min(i, first.get(text[at : at + 50], i))
    out = []
    for i, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < i:
                gone[at : at + 50] = [True] * 50
        out.append(bytes(c for c, g in zip(text, gone) if not g))
    return out


def documents() -> list[tuple[int | None, str | None]]:
    """Made-up texts that share passages, lines between different neighbours, copies and runs of one character."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    passage = [" ".join(rng.choice(words) for _ in range(n)) for n in (5, 9, 12, 60, 400)]
    line = ("-- " + " ".join(words[:14]))[:60]
    texts = []
    for n in range(150):
        parts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 40))) for _ in range(3)]
        texts.append(f"{parts[0]}\n{line}\n{parts[1]}{rng.choice(passage)}{parts[2]}")
    texts += [None, "", "short", "short", " " * 500, " " * 300 + "x", "ab" * 200, "ba" * 90, passage[4] * 20, texts[0], texts[0], texts[3] + "!"]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return [*zip(ids, texts), (None, passage[3]), (ids[0], passage[3]), (-5, passage[2])]


@pytest.mark.parametrize("small", [False, True])
def test_repeats_are_removed_to_the_byte(spark, monkeypatch, small):
    """With small blocks and groups, so that every way of dealing out is taken, and with the usual ones."""
    if small:
        for name, value in {"BLOCK_BYTES": 3000, "PART_BYTES": 20_000, "LANE_BYTES": 300, "CROWDED_BYTES": 200, "TOGETHER_BYTES": 2000}.items():
            monkeypatch.setattr(repeats, name, value)
    rows = documents()
    df = spark.createDataFrame([(i, text, "b", "s") for i, text in rows], "doc_id long, text string, block string, starts string").repartition(4)
    found = repeats.remove_repeats(df).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, bytes(r.kept)) for r in found) == sorted(
        (i is None, i or 0, kept) for (i, _), kept in zip(rows, kept_without_repeats(rows)))
    for r in found:
        assert r.n_bytes - len(r.kept) == sum(s.stop - s.start for s in r.spans)
        assert all(a.stop < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_no_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(nothing).count() == 0
    assert [bytes(r.kept) for r in repeats.remove_repeats(spark.createDataFrame([(1, None)], nothing.schema)).collect()] == [b""]
