"""Toxicity by two class-conditional Kneser-Ney models over characters.

One model is fitted to texts labelled toxic, one to ordinary texts. Both discount their own
counts and back off, order by order, to counts that they share, so an expression that is
rare in either class hardly moves the comparison. The two log-likelihoods are compared per
byte in every passage of a text; the most toxic passage decides, wherever it stands in
however long a text.

Texts are read whole, as lower-cased (A-Z) UTF-8 bytes with every run of other ASCII
characters as one space. A null or empty text has no passage and gets the score of a
neutral one. Null labels are ignored; an id labelled more than once is toxic if any label
says so. Without labels of both classes every text gets a score near 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 6             # bytes of the longest n-gram
SHARED = 2            # up to this order both classes use the pooled counts
DISCOUNT = 0.95
TABLE_BITS = 21       # hashed table of fitted n-grams per order
PASSAGE = 16          # bytes over which the likelihoods are compared
FIT_TOXIC = 1500      # the most labelled texts that a fit reads,
FIT_ORDINARY = 4500   # of each class
FIT_BYTES = 20_000    # longer texts are not used for fitting
CHUNK = 100_000       # bytes scored at a time, or one text

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32
              for c in range(256))


def _fold(text: str | None) -> bytes:
    """A text's words between single spaces."""
    return b" ".join([b"", *(text or "").encode().translate(_FOLD).split(), b""])


def _grams(codes: np.ndarray) -> list[np.ndarray]:
    """For each order, the n-gram that ends at each byte, packed into one integer."""
    packed = codes = codes.astype(np.uint64)
    found = [codes]
    for order in range(2, ORDER + 1):
        longer = codes.copy()
        longer[1:] |= (packed[:-1] << np.uint64(8)) & np.uint64((1 << 8 * order) - 1)
        packed = longer
        found.append(packed)
    return found


def _slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _table(slots: np.ndarray, values: np.ndarray | complex) -> np.ndarray:
    table = np.full(1 << TABLE_BITS, complex(np.nan, 0), dtype=np.complex64)
    table[slots] = values
    return table


@dataclass
class ToxicityModel:
    """Log ratios toxic : ordinary, in one hashed table per order.

    The real part is the ratio of an n-gram's probabilities (NaN: not fitted), the imaginary
    part that of the weights which the n-gram, as a context, leaves to shorter ones.
    """

    tables: list[np.ndarray] = field(default_factory=list)
    slope: float = 0.0
    offset: float = -30.0

    def __getstate__(self) -> dict:
        """Ship only the filled slots of the tables."""
        filled = [np.flatnonzero(~np.isnan(t.real) | (t.imag != 0)) for t in self.tables]
        return self.__dict__ | {"tables": [(f, t[f]) for f, t in zip(filled, self.tables, strict=True)]}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, tables=[_table(*filled) for filled in state["tables"]])

    def _bytes(self, codes: np.ndarray) -> np.ndarray:
        ratio, left = np.zeros(len(codes), dtype=np.float32), None
        for order, grams in enumerate(_grams(codes), start=1):
            if order >= SHARED:  # below, both classes agree
                found = self.tables[order - 1][_slot(grams)]
                if left is not None:
                    ratio[1:] += left[:-1]
                    ratio = np.where(np.isnan(found.real), ratio, found.real)
                left = found.imag
        return ratio

    def ratios(self, texts: list[str | None]) -> np.ndarray:
        """Highest log-likelihood ratio per byte over the passages of each text."""
        found, start = np.zeros(len(texts)), 0
        folded = [_fold(t) for t in texts] if self.tables else []
        while start < len(folded):
            stop, size = start + 1, len(folded[start])
            while stop < len(folded) and size + len(folded[stop]) <= CHUNK:
                size += len(folded[stop])
                stop += 1
            part, gap = folded[start:stop], bytes(ORDER)
            total = np.cumsum(self._bytes(np.frombuffer(gap + gap.join(part) + gap, np.uint8)), dtype=np.float64)
            length = np.array([len(p) for p in part])
            first = np.cumsum(length + ORDER) - length - 1  # the byte before each text
            width = np.minimum(PASSAGE, length)
            rise = np.full(len(total), -np.inf)
            rise[:-PASSAGE] = total[PASSAGE:] - total[:-PASSAGE]
            edges = np.stack([first, first + length - width + 1], axis=1).ravel()
            best = np.maximum.reduceat(rise, edges)[::2]
            whole = total[first + length] - total[first]
            found[start:stop] = np.where(length <= PASSAGE, whole, best) / PASSAGE
            start = stop
        return found

    def score(self, ratio: np.ndarray) -> np.ndarray:
        """Probability of being toxic, 0 to 1, for each ratio."""
        return 1 / (1 + np.exp(-np.clip(self.slope * ratio + self.offset, -30, 30)))


def _fit_counts(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per order, the distinct n-grams and their counts: occurrences at the longest order,
    below it the number of different bytes that precede them."""
    longest, counts = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    for start in range(0, len(texts), 500):
        part = np.concatenate([_grams(np.frombuffer(_fold(t), np.uint8))[-1] for t in texts[start:start + 500]])
        new, times = np.unique(part, return_counts=True)
        longest, at = np.unique(np.concatenate([longest, new]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, times])).astype(np.int64)
    found = [(longest, counts)]
    for order in range(ORDER - 1, 0, -1):
        found.insert(0, np.unique(found[0][0] & np.uint64((1 << 8 * order) - 1), return_counts=True))
    return found


def _aligned(grams: np.ndarray, own: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    counts = np.zeros(len(grams))
    counts[np.searchsorted(grams, own[0])] = own[1]
    return counts


def _compare(toxic: list[str | None], ordinary: list[str | None]) -> ToxicityModel:
    """Interpolated Kneser-Ney models of both classes, kept as their log ratios."""
    own = [_fit_counts(toxic), _fit_counts(ordinary)]
    model, shorter, below = ToxicityModel(), np.zeros(0, dtype=np.uint64), []
    for order in range(1, ORDER + 1):
        grams = np.union1d(own[0][order - 1][0], own[1][order - 1][0])
        counts = [_aligned(grams, c[order - 1]) for c in own]
        if order <= SHARED:
            counts = [counts[0] + counts[1]] * 2
        contexts, at = np.unique(grams >> np.uint64(8), return_inverse=True)
        suffix = np.searchsorted(shorter, grams & np.uint64((1 << 8 * (order - 1)) - 1)) if order > 1 else None
        chance, weight = [], []
        for c in range(2):
            total = np.bincount(at, counts[c])
            spare = np.where(total > 0, DISCOUNT * np.bincount(at, counts[c] > 0) / np.maximum(total, 1), 1.0)
            lower = below[c][suffix] if order > 1 else 1 / 256
            chance.append(np.maximum(counts[c] - DISCOUNT, 0) / np.maximum(total, 1)[at] + spare[at] * lower)
            weight.append(spare)
        ratios = _table(_slot(grams), np.log(chance[0] / chance[1]))
        if order > 1:
            model.tables[-1].imag[_slot(contexts)] = np.log(weight[0] / weight[1])
        model.tables.append(ratios)
        shorter, below = grams, chance
    return model


def fit(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """Fit both models and the scale of the score.

    Every fourth text is held back from the counts first, to learn from ratios of unseen
    texts how they translate into a probability; the final counts use all texts.
    """
    toxic = np.asarray(toxic, dtype=bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel()
    pick = lambda keep: [t for t, k in zip(texts, keep, strict=True) if k]
    back = np.zeros(len(texts), dtype=bool)
    for group in (toxic, ~toxic):
        back[np.flatnonzero(group)[3::4]] = True
    slope, offset = 8.0, -8.0
    if (back & toxic).any() and (back & ~toxic).any():
        part = _compare(pick(toxic & ~back), pick(~toxic & ~back))
        slope, offset = _logistic(part.ratios(pick(back)), toxic[back].astype(float))
        del part
    model = _compare(pick(toxic), pick(~toxic))
    model.slope, model.offset = slope, offset
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic curve, by Newton steps."""
    scale = max(float(x.std()), 1e-6)
    design, w = np.stack([x / scale, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        ridge = np.array([0.05, 1e-3])
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, design.T @ (p - y) + ridge * w)
        w -= step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
    return float(w[0] / scale), float(w[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the models to the documents (doc_id, text) that ``labels`` (doc_id, toxic) covers.

    At most FIT_TOXIC and FIT_ORDINARY labels are used, those of the lowest hash of their id,
    and no text longer than FIT_BYTES: the fit happens in one process, whatever the size of the
    tables. The chosen labels are few enough to send to every document, so no text is moved.
    """
    marks = (labels.where(F.col("toxic").isNotNull()).groupBy("doc_id")
             .agg((F.max("toxic") > 0).alias("toxic")))
    order = [F.xxhash64(F.col("doc_id").cast("string")), F.col("doc_id")]
    chosen = [marks.where(F.col("toxic") == mark).orderBy(*order).limit(most)
              for mark, most in ((True, FIT_TOXIC), (False, FIT_ORDINARY))]
    known = (documents.where(F.octet_length("text").between(1, FIT_BYTES)).select("doc_id", "text")
             .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("doc_id", "text", "toxic")
             .toPandas().sort_values("doc_id"))
    return fit(known["text"].tolist(), known["toxic"].to_numpy(dtype=bool))


def toxicity(documents: DataFrame, text: str, model: ToxicityModel) -> Column:
    """Column of the score of a text column: 0 to 1, higher where toxic is likelier."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(shared.value.ratios(texts.tolist())))

    return score(F.col(text))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, all columns kept, whose score stays below one half."""
    model = fit_toxicity(documents, labels)
    return documents.where(toxicity(documents, "text", model) < 0.5)
