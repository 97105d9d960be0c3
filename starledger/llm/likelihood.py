"""Score documents by the masked pseudo-likelihood of a small bidirectional network.

Each word is hidden in turn and predicted from the two words before and after it; the sum of
the conditional log-probabilities scores the document. Every word that the whole corpus uses
``LEAST`` times is a token of its own, so the vocabulary grows with the corpus. A rarer word is
predicted as a class by length and kind of characters, and then spelled: each letter has its
chance after the two before it, as the corpus spells its rare words.

The output is a binary tree over all tokens in which frequent ones lie near the root (a Huffman
tree): a token's probability is the product of the turns on its way, which sums to one over the
vocabulary and costs some dozen steps instead of one for every token.

The network is trained in numpy where the documents lie: each task starts from the same
weights and learns from its documents, and Spark averages the weights over the tasks, by how
often each was trained, before the next round. Over the rounds every word of every document is
predicted once. Reruns may differ in how rows fall to tasks, and with them in the last digits.

Words stand between white space, in lower case. Null, empty and blank texts have no tokens, a
log-likelihood of 0 and no mean.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starledger.llm.frames import stored

LEAST = 50          # uses in the corpus that make a word a token of its own
CLASSES = 32        # tokens 1 to 32 are the classes of rarer words, 0 is an edge
HIDDEN = 16
OFFSETS = (-2, -1, 1, 2)
EDGE = 2            # tokens 0 around every document
BATCH = 2048
PIECE = 32          # places that follow each other in a step of the training
ROUNDS = 2
RATE = 0.2
START = "\u2028"    # stands before a spelled word; white space, so that no word holds it
SMOOTH = 50         # uses that the chance of a letter after fewer letters counts for
TOP = 32            # nodes nearest the root, which are computed for every token at once
WIDTH = 32          # nodes nearest the root in each branch below those, computed for all its tokens at once
BLOCK = 256         # rows of weights that are averaged together
SPLIT = 5000        # documents whose different words are looked up together
SLICE = 500         # documents that are joined at a time, to bound a task's memory


def word_class(word: str) -> int:
    kind = 0 if word.isalpha() else 2 if word[:-1].isalpha() else 3
    return 8 * (kind or not word.isascii()) + min(len(word), 8)


def letters(word: str) -> Iterator[tuple[str, str, str]]:
    """Each letter of a rare word and its end, after the two before; the class stands before the first."""
    spelled = f"{START}{chr(word_class(word))}{word} "
    return zip(spelled, spelled[1:], spelled[2:])


def letter_codes(words: list[str], classes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """``letters`` of all words one after the other, each three as one number; where every word starts."""
    spelled = "".join([f"{START}{chr(kind)}{word} " for word, kind in zip(words, classes, strict=True)])
    letter = np.frombuffer(spelled.encode("utf-32-le"), dtype=np.int32).astype(np.int64)
    threes = letter[:-2] << 42 | letter[1:-1] << 21 | letter[2:]
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    ends = np.cumsum(sizes + 2)[:-1]
    kept = np.ones(len(threes), dtype=bool)
    kept[ends - 1] = kept[ends - 2] = False   # those that reach into the next word
    return threes[kept], np.cumsum(sizes) - sizes


def split_words(texts: Iterable[str | None]) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Lower-case words of all texts, each different one stored once, and where each text starts and the last ends."""
    words = pc.utf8_split_whitespace(pa.array([(text or "").lower().strip() or None for text in texts], pa.string()))
    return words.offsets.to_numpy(), words.flatten().dictionary_encode()


class Vocabulary:
    """Tokens of words, their uses in the corpus, and the spelling of rare words."""

    def __init__(self, words: dict[str, int], spelled: dict[tuple[str, str, str], int]) -> None:
        ranked = sorted(words, key=lambda word: (-words[word], word))
        self.token = {word: i for i, word in enumerate(ranked, CLASSES + 1)}
        self.uses = np.ones(CLASSES + 1 + len(ranked), dtype=np.int64)
        self.uses[CLASSES + 1:] = [words[word] for word in ranked]
        one, two, before_one, before_two = (defaultdict(int) for _ in range(4))
        for (a, b, c), n in spelled.items():
            if a == START:
                self.uses[ord(b)] += n
            one[c] += n
            two[b, c] += n
            before_one[b] += n
            before_two[a, b] += n
        total = sum(one.values())
        chance = {}
        for (a, b, c), n in spelled.items():
            after_one = (two[b, c] + SMOOTH * one[c] / total) / (before_one[b] + SMOOTH)
            chance[ord(a) << 42 | ord(b) << 21 | ord(c)] = math.log((n + SMOOTH * after_one) / (before_two[a, b] + SMOOTH))
        unseen = -math.log(total + SMOOTH)
        self.threes = np.array([*sorted(chance), np.iinfo(np.int64).max])   # three letters each, as one number
        self.chances = np.array([*(chance[three] for three in self.threes[:-1].tolist()), unseen])

    def _spelling(self, words: list[str], classes: list[int]) -> np.ndarray:
        """Log-probability of the letters of each rare word."""
        threes, starts = letter_codes(words, classes)
        found = np.searchsorted(self.threes, threes)
        found[self.threes[found] != threes] = -1
        return np.add.reduceat(self.chances[found], starts)

    def encode_all(self, texts: Iterable[str | None]) -> tuple[list[bytes], np.ndarray]:
        """Tokens of each text, and the log-probability of how its rare words are spelled."""
        starts, words = split_words(texts)
        different, at = words.dictionary.to_pylist(), words.indices.to_numpy()
        tokens = np.array([self.token.get(word, 0) for word in different], dtype=np.int32)
        spelling, rare = np.zeros(len(tokens)), np.flatnonzero(tokens == 0)
        if len(rare):
            spelled = [different[i] for i in rare.tolist()]
            classes = list(map(word_class, spelled))
            tokens[rare], spelling[rare] = classes, self._spelling(spelled, classes)
        total = np.concatenate(([0.0], np.cumsum(spelling.take(at))))
        joined, ends = tokens.take(at).tobytes(), (starts * tokens.itemsize).tolist()
        return [joined[start:end] for start, end in zip(ends[:-1], ends[1:], strict=True)], np.diff(total[starts])

    def encode(self, text: str | None) -> tuple[bytes, float]:
        """The same for one text."""
        tokens, spelling = self.encode_all([text])
        return tokens[0], float(spelling[0])


class Tree:
    """The way from the root to each token: the nodes it passes and the turn it takes at each.

    The nodes used most, which are made last, form the top. Each branch that leaves it is a group of
    tokens, whose own most used nodes stand in consecutive rows. Turns at both stand in a table with
    one row a token, so that they take one product of matrices a group; the others are listed.
    """

    def __init__(self, uses: np.ndarray) -> None:
        count = len(uses)
        order = np.argsort(uses, kind="stable")
        leaves, inner = uses[order].tolist(), []
        parent, turn = np.zeros(2 * count - 1, dtype=np.int32), np.zeros(2 * count - 1, dtype=np.float32)
        ids, leaf, node = order.tolist(), 0, 0
        for made in range(count - 1):
            both = 0
            for side in (-1, 1):
                if node == len(inner) or leaf < count and leaves[leaf] <= inner[node]:
                    child, both, leaf = ids[leaf], both + leaves[leaf], leaf + 1
                else:
                    child, both, node = count + node, both + inner[node], node + 1
                parent[child], turn[child] = made, side
            inner.append(both)
        self.wide = min(TOP, count - 1)
        column, row = self._places(parent, count)
        at, nodes, turns = np.arange(count), [], []
        while (at < 2 * count - 2).any():
            below = at < 2 * count - 2
            nodes.append(np.where(below, parent[at], -1))
            turns.append(turn[at])
            at = np.where(below, parent[at] + count, at)
        nodes, turns = np.array(nodes, dtype=np.int32).T, np.array(turns, dtype=np.float32).T
        near = (nodes >= 0) & (column[nodes] >= 0)
        self.table = np.zeros((count, self.wide + WIDTH), dtype=np.int8)
        self.table[np.nonzero(near)[0], column[nodes[near]]] = turns[near]
        far = (nodes >= 0) & ~near
        self.size = far.sum(axis=1).astype(np.int16)
        self.start = np.cumsum(self.size, dtype=np.int64) - self.size
        self.nodes, self.turns = row[nodes[far]], turns[far]

    def _places(self, parent: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Column of each node in the table, or -1, and its row: listed nodes first, then the groups', then the top."""
        low = count - 1 - self.wide
        every, above = np.arange(low), parent[count:count + low]
        head = np.where(above < low, above, every)
        while (head[head] != head).any():
            head = head[head]
        heads, group = np.unique(head, return_inverse=True)
        self.groups = len(heads)
        self.group = np.append(group, [self.groups] * self.wide)[parent[:count]].astype(np.int16)   # the last: tokens at the top
        order = np.lexsort((-every, group))
        rank = np.empty(low, dtype=np.int64)
        rank[order] = every - np.searchsorted(group[order], np.arange(self.groups))[group[order]]
        near = rank < WIDTH
        self.listed = low - int(near.sum())
        self.rows = self.listed + self.groups * WIDTH + self.wide
        row = np.where(near, self.listed + group * WIDTH + rank, np.cumsum(~near) - 1)
        return (np.append(np.where(near, self.wide + rank, -1), np.arange(self.wide)),
                np.append(row, np.arange(self.rows - self.wide, self.rows)).astype(np.int32))

    def by_group(self, tokens: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """Order of tokens by group, and where those of each group then stand; tokens at the top come last."""
        groups = self.group[tokens]
        ends = np.cumsum(np.bincount(groups, minlength=self.groups + 1)).tolist()
        found = [(group, slice(start, end)) for group, (start, end) in enumerate(zip([0, *ends], ends[:-1])) if end > start]
        return np.argsort(groups, kind="stable"), found

    def ways(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[int]]:
        """Listed nodes and turns on the ways to tokens, and at which place of ``tokens`` each way leads.

        The first step of every way comes first, then the second of those that have one, and so on.
        Also returns the places from long ways to short, and how many have a first, a second step and so on.
        """
        order = np.argsort(-self.size[tokens], kind="stable")
        size, start = self.size[tokens[order]], self.start[tokens[order]]
        steps = np.searchsorted(-size, -np.arange(max(size[0], 1))).tolist()
        at = np.concatenate([start[:n] + step for step, n in enumerate(steps)])
        whose = np.concatenate([order[:n] for n in steps])
        return self.nodes.take(at).astype(np.int64), self.turns.take(at), whose, order, steps


def _surprise(sums: np.ndarray) -> np.ndarray:
    """Minus the log-probability of turns, in place of the sums that lead to them."""
    np.exp(np.negative(sums, out=sums), out=sums)
    sums += 1
    return np.log(sums, out=sums)


def _missed(turns: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Gradients of ``_surprise(turns * sums)`` by the sums, in place of them."""
    sums *= turns
    np.exp(sums, out=sums)
    sums += 1
    np.divide(turns, sums, out=sums)
    return np.negative(sums, out=sums)


class Network:
    """Weights in one matrix: units of each token as context, of each node, of each place, their bias."""

    def __init__(self, tree: Tree, weights: np.ndarray | None = None) -> None:
        self.tree, count = tree, len(tree.size)
        if weights is None:
            drawn = np.random.default_rng(7).normal(0, 0.1, (2 * count + len(OFFSETS), HIDDEN))
            drawn[2 * count - 1:-1] += 1
            weights = np.concatenate([drawn[:count], np.zeros((tree.rows, HIDDEN)), drawn[2 * count - 1:]])
        self.weights = np.array(weights, dtype=np.float32)
        self.words, self.nodes = self.weights[:count], self.weights[count:count + tree.rows]
        self.groups = self.nodes[tree.listed:tree.rows - tree.wide].reshape(-1, WIDTH, HIDDEN)
        self.top = self.nodes[tree.rows - tree.wide:]
        self.places, self.bias = self.weights[count + tree.rows:-1], self.weights[-1]
        self.trained = np.zeros(len(self.weights), dtype=np.float32)   # times that each row was trained
        self.slopes = np.full(len(self.weights), 1e-6, dtype=np.float32)   # sum of its squared gradients

    def _hidden(self, near: np.ndarray) -> np.ndarray:
        """Hidden units at each place of a stretch of text but its edges, from the units of its tokens."""
        hidden = np.tile(self.bias, (len(near) - 2 * EDGE, 1))
        for place, offset in zip(self.places, OFFSETS, strict=True):
            hidden += near[EDGE + offset:len(near) - EDGE + offset] * place
        return np.tanh(hidden, out=hidden)

    def _sums(self, hidden: np.ndarray, groups: list[tuple[int, slice]]) -> np.ndarray:
        """What leads to the turns in the table, for tokens in the order of their groups."""
        sums = np.zeros((len(hidden), self.tree.wide + WIDTH), dtype=np.float32)
        np.matmul(hidden, self.top.T, out=sums[:, :self.tree.wide])
        for group, part in groups:
            np.matmul(hidden[part], self.groups[group].T, out=sums[part, self.tree.wide:])
        return sums

    def _descend(self, rows: np.ndarray | slice, back: np.ndarray, times: np.ndarray | int) -> None:
        """Move different rows of the weights against their gradients."""
        self.trained[rows] += times
        slopes = self.slopes[rows] + np.einsum("ij,ij->i", back, back) / HIDDEN
        self.slopes[rows] = slopes
        back *= (RATE / np.sqrt(slopes))[:, None]
        if isinstance(rows, slice):
            self.weights[rows] -= back
        else:
            np.subtract(self.weights.take(rows, axis=0), back, out=back)
            self.weights.view(f"V{back.itemsize * HIDDEN}")[rows, 0] = back.view(f"V{back.itemsize * HIDDEN}")[:, 0]   # whole rows

    def _descend_all(self, rows: np.ndarray, back: np.ndarray) -> None:
        """The same for rows that may come more than once."""
        if not len(rows):
            return
        order = np.sort(rows.astype(np.int64) << 32 | np.arange(len(rows)))
        rows, back = order >> 32, back.take(order & 0xFFFFFFFF, axis=0)
        first = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
        added = np.add.reduceat(back.view(np.complex64), first, axis=0).view(np.float32)   # two units at a time
        self._descend(rows.take(first), added, np.diff(first, append=len(rows)))

    def learn(self, codes: np.ndarray, at: np.ndarray) -> None:
        """One step of gradient descent on the tokens at some places, which follow each other but for edges."""
        text, at = codes[at[0] - EDGE:at[-1] + EDGE + 1], at - at[0]
        order, groups = self.tree.by_group(text[at + EDGE])
        at = at[order]
        tokens, near = text[at + EDGE], self.words.take(text, axis=0)
        hidden = self._hidden(near).take(at, axis=0)
        nodes, turns, whose, order, steps = self.tree.ways(tokens)
        units, given = self.nodes.take(nodes, axis=0), hidden.take(whose, axis=0)
        error = _missed(turns, np.einsum("ij,ij->i", units, given))[:, None]
        units *= error
        given *= error
        high = self.tree.table.take(tokens, axis=0).astype(np.float32)
        missed, wide = _missed(high, self._sums(hidden, groups)), self.tree.wide
        back, listed, done = np.zeros_like(hidden), np.zeros_like(hidden), 0
        shared, times = np.zeros_like(self.groups), np.zeros(self.groups.shape[:2], dtype=np.float32)
        passed, one = np.abs(high, out=high), np.ones(len(high), dtype=np.float32)
        for group, part in groups:
            np.matmul(missed[part, wide:], self.groups[group], out=back[part])
            np.matmul(missed[part, wide:].T, hidden[part], out=shared[group])
            np.matmul(one[part], passed[part, wide:], out=times[group])
        back += missed[:, :wide] @ self.top
        for n in steps:
            listed[:n] += units[done:done + n]
            done += n
        back[order] += listed
        back *= 1 - hidden * hidden
        placed, context, fixed = np.zeros((len(text) - 2 * EDGE, HIDDEN), dtype=np.float32), np.zeros_like(near), []
        placed[at] = back
        for place, offset in zip(self.places, OFFSETS, strict=True):
            seen = slice(EDGE + offset, len(text) - EDGE + offset)
            context[seen] += placed * place
            fixed.append(np.einsum("ij,ij->j", placed, near[seen]))
        last = len(self.words) + len(self.nodes)
        self._descend_all(nodes + len(self.words), given)
        self._descend(slice(len(self.words) + self.tree.listed, last),
                      np.concatenate([shared.reshape(-1, HIDDEN), missed[:, :wide].T @ hidden]),
                      np.concatenate([times.ravel(), one @ passed[:, :wide]]))
        self._descend_all(text, context)
        self._descend(slice(last, None), np.array([*fixed, placed.sum(axis=0)]), len(at))

    def log_chances(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probability of the tokens at some places, in ascending order."""
        found = np.empty(len(at))
        for start in range(0, len(at), BATCH):
            part = at[start:start + BATCH]
            order, groups = self.tree.by_group(codes[part])
            tokens = codes[part[order]]
            text = codes[part[0] - EDGE:part[-1] + EDGE + 1]
            hidden = self._hidden(self.words.take(text, axis=0)).take(part[order] - part[0], axis=0)
            high = self.tree.table.take(tokens, axis=0).astype(np.float32)
            passed = np.einsum("ij,ij->i", _surprise(high * self._sums(hidden, groups)), np.abs(high, out=high))
            nodes, turns, whose, _, _ = self.tree.ways(tokens)
            turns *= np.einsum("ij,ij->i", self.nodes.take(nodes, axis=0), hidden.take(whose, axis=0))
            passed += np.bincount(whose, _surprise(turns), minlength=len(part))
            found[start + order] = -passed
        return found


def _joined(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of documents with edges between them, and the places of the tokens proper."""
    edge = bytes(4 * EDGE)
    codes = np.frombuffer(edge + edge.join(documents) + edge, dtype=np.int32)
    return codes, np.flatnonzero(codes)


def scores(network: Network, documents: list[bytes]) -> np.ndarray:
    """Pseudo-log-likelihood of the tokens of each document."""
    codes, at = _joined(documents)
    total = np.concatenate(([0.0], np.cumsum(network.log_chances(codes, at))))
    sizes = np.array([len(d) // 4 for d in documents])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def train(network: Network, batches: Iterator[list[bytes]], turn: int) -> int:
    """Learn every ``ROUNDS``-th piece of the texts, from piece ``turn`` on; the number of steps taken.

    Pieces are mixed, so that one step learns from many documents, and keep the tokens around them.
    """
    steps, draw = 0, np.random.default_rng(turn)
    for documents in batches:
        codes, at = _joined(documents)
        if not len(at):
            continue
        codes = np.pad(codes, (0, -(len(codes) - 2 * EDGE) % PIECE))
        pieces = np.lib.stride_tricks.sliding_window_view(codes, PIECE + 2 * EDGE)[::PIECE][turn::ROUNDS]
        pieces = draw.permutation(pieces)
        at = np.flatnonzero(np.pad(pieces[:, EDGE:-EDGE], ((0, 0), (EDGE, EDGE))))
        for start in range(0, len(at), BATCH):
            network.learn(pieces.ravel(), at[start:start + BATCH])
            steps += 1
    return steps


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), SPLIT):
            _, words = split_words(batch["text"].slice(start, SPLIT).to_pylist())
            uses = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(uses, pa.int64())], ["word", "n"])


def _letter_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            words = batch["word"].tolist()
            threes, starts = letter_codes(words, list(map(word_class, words)))
            different, at = np.unique(threes, return_inverse=True)
            uses = np.repeat(batch["n"].to_numpy(), np.diff(starts, append=len(threes)))
            yield pd.DataFrame({"letters": different, "n": np.bincount(at, uses).astype(np.int64)})


def vocabulary(documents: DataFrame) -> Vocabulary:
    """The vocabulary of all documents together."""
    counts = documents.select("text").mapInArrow(_word_counts, "word string, n long")
    counts = stored(counts.groupBy("word").agg(F.sum("n").alias("n")), "words")
    spelled = (counts.where(F.col("n") < LEAST).mapInPandas(_letter_counts, "letters long, n long")
               .groupBy("letters").agg(F.sum("n").alias("n")))
    return Vocabulary({row["word"]: row["n"] for row in counts.where(F.col("n") >= LEAST).collect()},
                      {tuple(chr(row["letters"] >> shift & 0x1FFFFF) for shift in (42, 21, 0)): row["n"] for row in spelled.collect()})


def _mean(blocks: pd.DataFrame) -> pd.DataFrame:
    """Mean of one block of weights over the tasks, row by row, by how often each task trained the row."""
    trained = np.stack([np.frombuffer(t, dtype=np.float32) for t in blocks["trained"]]).astype(float) + 1e-9
    weights = np.stack([np.frombuffer(w, dtype=np.float32).reshape(-1, HIDDEN) for w in blocks["weights"]])
    mean = np.einsum("tr,trh->rh", trained / trained.sum(axis=0), weights).astype(np.float32)
    return pd.DataFrame({"block": blocks["block"].iloc[:1], "weights": [mean.tobytes()]})


def train_network(tokens: DataFrame, tree: Tree) -> Network:
    """Average, over all tasks and round by round, of networks trained on a column ``tokens``.

    There is one task for each core, as every task hands on a whole network.
    """
    network = Network(tree)
    tokens = tokens.select("tokens").coalesce(tokens.sparkSession.sparkContext.defaultParallelism)
    for turn in range(ROUNDS):
        start = network.weights

        def learn(batches: Iterator[pd.DataFrame], start: np.ndarray = start, turn: int = turn) -> Iterator[pd.DataFrame]:
            own = Network(tree, start)
            slices = (batch["tokens"].iloc[i:i + SLICE].tolist() for batch in batches for i in range(0, len(batch), SLICE))
            if train(own, slices, turn):
                for block, row in enumerate(range(0, len(own.weights), BLOCK)):
                    yield pd.DataFrame({"block": [block], "trained": [own.trained[row:row + BLOCK].tobytes()],
                                        "weights": [own.weights[row:row + BLOCK].tobytes()]})

        learnt = tokens.mapInPandas(learn, "block int, trained binary, weights binary")
        found = learnt.groupBy("block").applyInPandas(_mean, "block int, weights binary").collect()
        if found:
            weights = b"".join(row["weights"] for row in sorted(found, key=lambda row: row["block"]))
            network = Network(tree, np.frombuffer(weights, dtype=np.float32).reshape(-1, HIDDEN))
    return network


def score_documents(documents: DataFrame) -> DataFrame:
    """Score of every document (doc_id, text) under a network trained on all of them.

    Returns doc_id, n_tokens, log_likelihood and mean_log_likelihood.
    """
    words = vocabulary(documents)

    @F.pandas_udf("tokens binary, spelling double")
    def encode(texts: pd.Series) -> pd.DataFrame:
        parts = [words.encode_all(texts.iloc[i:i + SPLIT]) for i in range(0, len(texts), SPLIT)]
        return pd.DataFrame({"tokens": [text for tokens, _ in parts for text in tokens],
                             "spelling": [spelling for _, spellings in parts for spelling in spellings]})

    encoded = documents.select("doc_id", encode("text").alias("encoded"))
    tokens = stored(encoded.select("doc_id", "encoded.tokens", "encoded.spelling"), "tokens")
    network = train_network(tokens, Tree(words.uses))

    @F.pandas_udf(DoubleType())
    def score(batch: pd.Series) -> pd.Series:
        found = []
        for start in range(0, len(batch), SLICE):
            found.extend(scores(network, batch.iloc[start:start + SLICE].tolist()))
        return pd.Series(found, dtype=float)

    size = (F.length("tokens") / 4).cast("long")
    return (tokens.select("doc_id", size.alias("n_tokens"), (score("tokens") + F.col("spelling")).alias("log_likelihood"))
            .withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))))
