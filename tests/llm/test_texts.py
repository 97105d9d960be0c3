"""Text operators without Spark: exact round trips and brute-force comparisons on made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starledger.llm import chat, decontamination, likelihood, main_text, mixing, near_duplicates, toxicity

PIECES = st.lists(st.sampled_from(["\\", "### ", "</turn>", "\n", "user:", "assistant:\n", "a", "#", " ", "é"]), max_size=8)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a:\\\n", ""]), PIECES.map("".join)), max_size=4))
def test_chat_reads_back_exactly(turns):
    formatted, loss = chat.render(turns)
    assert chat.parse(formatted) == turns
    trained = [chat.unescape(formatted[a:b]) for a, b in loss]
    assert trained == [text for role, text in turns if role == "assistant"]


def test_main_text_keeps_the_article_alone():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
        <div class="ad">Buy</div><article><h1>Head &amp; line</h1><p><b>One
        two<br>three<p>Of.<script>if (1 < 2) track("</p>")</script><aside>Side</aside></article>
        <section id="comments"><article class="comment">Me too</article></section><footer>&copy; F</footer>"""
    assert main_text.main_text(page) == "Head & line\nOne two three\nOf."
    assert [main_text.main_text(p) for p in (None, "", "<p></p>", "<article></article>")] == [""] * 4


def test_main_text_finds_surges_without_an_article_element():
    text = "A paragraph that is long enough to open the text of a page that has no article element at all."
    page = f"<ul><li><a href=x>menu</a><li><a href=y>entry</a></ul><h1>Head</h1><p>{text}<p>End.<footer>F</footer>"
    assert main_text.main_text(page).split("\n")[-3:] == ["Head", text, "End."]


def test_main_text_keeps_a_story_beside_teaser_articles():
    story = [f"Paragraph {i} of a story that stands in a plain element and is told at some length." for i in range(9)]
    teaser = "<article><h3><a href=x>Another story</a></h3><p>What it is about.</p></article>"
    page = f"<body>{teaser}<div><h1>Head</h1>{''.join(f'<p>{p}</p>' for p in story)}</div>{teaser * 12}</body>"
    assert main_text.main_text(page).split("\n") == ["Head", *story]


TEASER = "<article><h3><a href=x>Another story</a></h3><p>What it is about.</p></article>"
STORY = [f"Paragraph {i} of a story, made up to be told at some length in these tests." for i in range(9)]


def test_main_text_leaves_out_teasers_beside_and_inside_a_story():
    told = [f"<p>{p}</p>" for p in STORY]
    beside = f"<main><h1>Head</h1><article>{''.join(told)}</article>{TEASER * 3}</main>"
    inside = f"<article><h1>Head</h1>{''.join(told[:5])}{TEASER}{''.join(told[5:])}<p>End.</p></article>{TEASER}"
    assert main_text.main_text(beside).split("\n") == ["Head", *STORY]
    assert main_text.main_text(inside).split("\n") == ["Head", *STORY, "End."]


def test_main_text_loses_no_short_text():
    assert main_text.main_text("<nav><a href=x>Menu</a></nav><div><h1>Head</h1><p>Few words.</p></div>") == "Head\nFew words."
    gap = f"<body><p>Note</p><div>{''.join(f'<p>{p}</p>' for p in STORY)}<aside>Advert</aside><p>The end.</p></div></body>"
    assert main_text.main_text(gap).split("\n")[-2:] == [STORY[-1], "The end."]


def test_main_text_depends_on_surge_and_dive_points(monkeypatch):
    page = f"<div><p>ab</p><ul>{'<li><a href=x>link</a>' * 5}</ul><p>{STORY[0]}</p><ul>{'<li><a href=x>more</a>' * 5}</ul></div>"
    text = main_text.main_text(page)
    monkeypatch.setattr(main_text, "_between", lambda sizes, surge=0: list(range(len(sizes))))
    assert STORY[0] in text and "more" not in text and "more" in main_text.main_text(page)


def test_suffix_search_equals_every_window_compared():
    rng = np.random.default_rng(3)
    say = lambda n: " ".join(rng.choice(list("abcd"), n))
    items = [("x", say(20)), ("y", say(15)), ("short", "a b c a d"), ("none", None)]
    texts = [say(60), f"{say(5)} {items[0][1]} {say(4)} {items[0][1]}", items[1][1].upper(), None, "", "a b c a d"]
    index = decontamination.BenchmarkSuffixes(items)
    for text, (size, matches) in zip(texts, decontamination.search(texts, index), strict=True):
        words, hit, found = re.findall(r"\w+", (text or "").lower()), set(), set()
        for item, said in items:
            own = (said or "").split()
            n = min(13, len(own))
            for i in range(len(own) - n + 1 if n else 0):
                for j in range(len(words) - n + 1):
                    if words[j:j + n] == own[i:i + n]:
                        hit |= set(range(j, j + n))
                        found.add(item)
        assert size == len(words)
        assert {w for m in matches for w in range(m["word"], m["word"] + m["words"])} == hit
        assert {m["item_id"] for m in matches} == found


def test_flight_keeps_words_and_documents():
    rng = np.random.default_rng(5)
    size = sorted(rng.integers(0, 500, 400).tolist(), reverse=True)
    part = mixing.fly(size, [0.3] * 400, rng.random(900).tolist(), land=False)
    assert sum(0 < p < 1 for p in part) <= 2
    assert abs(sum(part) - 120) < 1e-6 and abs(np.dot(part, size) - 0.3 * sum(size)) < 1e-4
    landed = mixing.fly(size, [0.3] * 400, rng.random(900).tolist(), land=True)
    assert set(landed) <= {0.0, 1.0} and abs(np.dot(landed, size) - 0.3 * sum(size)) <= 2


def test_toxic_expressions_are_found_in_long_texts_of_held_out_authors():
    rng = np.random.default_rng(1)
    plain, insults = "the sun and moon rise over quiet fields while people walk home".split(), ["zorkface", "grubwit"]  # made up
    def say(n: int, toxic: bool) -> str:
        words = rng.choice(plain, n).tolist()
        if toxic:
            words.insert(int(rng.integers(n)), str(rng.choice(insults)))
        return " ".join(words)
    marks = np.arange(300) % 3 == 0
    model = toxicity.fit([say(40, t) for t in marks], marks)
    score = model.score(model.ratios([say(n, t) for t in (True, False) for n in (3, 40, 2000)] + [None, ""]))
    assert (score[:3] > 0.5).all() and (score[3:] < 0.5).all()
    assert (toxicity.fit(["a"], np.array([False])).ratios(["a", None]) == 0).all()


def test_linked_sets_follow_chains():
    base = np.arange(100, dtype=np.uint64)
    sets = [base, base + np.uint64(5), base + np.uint64(10), base + np.uint64(50), base[:0]]
    # Neighbours share 95 of 105 shingles, the outer two 90 of 110.
    assert near_duplicates.linked(sets[:4], 85).tolist() == [0, 0, 0, 3]


def learnt_words(texts: list[str]) -> tuple[likelihood.Vocabulary, likelihood.Network]:
    counts, spelled = Counter(" ".join(texts).split()), Counter()
    for word, n in counts.items():
        if n < likelihood.LEAST:
            spelled.update(dict.fromkeys(likelihood.letters(word), n))
    words = likelihood.Vocabulary({w: n for w, n in counts.items() if n >= likelihood.LEAST}, spelled)
    network = likelihood.Network(likelihood.Tree(words.uses))
    for turn in range(likelihood.ROUNDS):
        assert likelihood.train(network, iter([[words.encode(text)[0] for text in texts]]), turn)
    return words, network


def test_pseudo_likelihood_prefers_the_language_it_learnt():
    rng = np.random.default_rng(2)
    texts = ["a b c d " * 50] * 200
    words, network = learnt_words(texts)
    encoded = [words.encode(text)[0] for text in (texts[0], " ".join(rng.choice(list("abcd"), 200)), None)]
    known, random_, none = likelihood.scores(network, encoded)
    assert known > random_ and none == 0
    everything = np.array([0, 0, 33, 0, 0], dtype=np.int32)
    chances = []
    for token in range(len(words.uses)):
        everything[2] = token
        chances.append(np.exp(network.log_chances(everything, np.array([2]))[0]))
    assert abs(sum(chances) - 1) < 1e-4


def test_pseudo_likelihood_tells_words_from_nonsense_of_the_same_shape():
    rng = np.random.default_rng(4)
    plain = ["".join(rng.choice(list("aeinrst"), 5)) for _ in range(300)]
    texts = [" ".join(rng.choice(plain, 100)) for _ in range(300)] + ["stone entries"]
    words, network = learnt_words(texts)

    def score(text: str) -> float:
        tokens, spelling = words.encode(text)
        return likelihood.scores(network, [tokens])[0] + spelling

    shown = texts[0].split()
    nonsense = [*shown[:50], "qzxwv", *shown[51:]]  # made up
    assert score(texts[0]) > score(" ".join(nonsense)) + 2
    assert score("stone entries") > score("qzxwv vwkqzjx") + 5


def test_pseudo_likelihood_learns_every_token_once():
    class Seen:
        places: list[int] = []

        def learn(self, codes: np.ndarray, at: np.ndarray) -> None:
            self.places.extend(codes[at].tolist())

    documents = [np.arange(first, last, dtype=np.int32).tobytes() for first, last in ((1, 40), (40, 40), (40, 41), (41, 3000))]
    seen = Seen()
    for turn in range(likelihood.ROUNDS):
        likelihood.train(seen, iter([documents[:2], documents[2:]]), turn)
    assert sorted(seen.places) == list(range(1, 3000))


def test_gradients_of_a_repeated_row_are_added():
    rng = np.random.default_rng(6)
    rows, back = rng.choice([1, 4, 4, 4, 7, 9], 300), rng.normal(size=(300, likelihood.HIDDEN)).astype(np.float32)
    added = np.zeros((10, likelihood.HIDDEN), dtype=np.float32)
    np.add.at(added, rows, back)
    one, other = (likelihood.Network(likelihood.Tree(np.arange(1, 50))) for _ in range(2))
    one._descend_all(rows, back)
    different, times = np.unique(rows, return_counts=True)
    other._descend(different, added[different], times)
    assert np.allclose(one.weights, other.weights, atol=1e-5) and (one.trained == other.trained).all()


def test_most_turns_to_a_token_are_shared_by_its_group():
    uses = 1_000_000 // np.arange(1, 20_001)
    tree = likelihood.Tree(uses)
    listed, all_ = np.average(tree.size, weights=uses), -np.average(np.log2(uses / uses.sum()), weights=uses)
    assert 0 < listed < 0.3 * all_


def test_a_step_follows_the_slope_of_the_likelihood_at_every_kind_of_node():
    rng = np.random.default_rng(8)
    tree = likelihood.Tree(100_000 // np.arange(1, 3001))
    network = likelihood.Network(tree)
    network.nodes[:] = rng.normal(0, 0.3, network.nodes.shape)
    every = np.zeros((3000, 5), dtype=np.int32)
    every[:, [0, 1, 3, 4]], every[:, 2] = [5, 900, 7, 2000], np.arange(3000)
    assert abs(np.exp(network.log_chances(every.ravel(), np.arange(2, 15000, 5))).sum() - 1) < 1e-3
    codes = np.concatenate(([0, 0], rng.integers(1, 3000, 400), [0, 0])).astype(np.int32)
    at, before = np.arange(2, 402), network.weights.copy()
    listed = tree.nodes[tree.start[codes[at[np.argmax(tree.size[codes[at]])]]]]
    slopes = {}
    for row in (codes[9], 3000 + listed, 3000 + tree.listed, 3000 + tree.rows - 1, len(before) - 1):
        slopes[row] = np.zeros(likelihood.HIDDEN)
        for unit in range(likelihood.HIDDEN):
            for side in (-0.02, 0.02):
                network.weights[row, unit] = before[row, unit] + side
                slopes[row][unit] += network.log_chances(codes, at).sum() / side
            network.weights[row, unit] = before[row, unit]
    network.learn(codes, at)
    for row, slope in slopes.items():
        moved = network.weights[row] - before[row]
        assert moved @ slope > 0.99 * np.linalg.norm(moved) * np.linalg.norm(slope) > 0


def test_spelling_of_rare_words_adds_up_letter_by_letter():
    texts = ["common words " * 60 + "stone größe a\0b entries"]
    words, _ = learnt_words(texts * 2)
    alone = [words.encode(word)[1] for word in ("stone", "größe", "a\0b", "zzz")]
    assert all(chance < 0 for chance in alone)
    assert abs(words.encode("stone common größe a\0b zzz")[1] - sum(alone)) < 1e-9


def test_a_rare_word_is_spelled_once_however_often_texts_use_it(monkeypatch):
    words, _ = learnt_words(["common words " * 60 + "stone größe entries"])
    texts = ["stone common größe", None, " \n", "\tStone stone  GRÖSSE größe words ", "", "stone größe"]
    alone = [words.encode(text) for text in texts]
    classified = []
    monkeypatch.setattr(likelihood, "word_class", lambda word, known=likelihood.word_class: classified.append(word) or known(word))
    tokens, spelling = words.encode_all(texts * 20)
    assert sorted(classified) == ["grösse", "größe", "stone"]
    assert tokens == [text for text, _ in alone] * 20 and [len(text) // 4 for text in tokens[:6]] == [3, 0, 0, 5, 0, 2]
    assert np.allclose(spelling, [chance for _, chance in alone] * 20)
    assert spelling[1] == spelling[2] == spelling[4] == 0


def test_words_and_letters_are_counted_as_they_are_split():
    texts = ["Stone stone größe", None, "  ", " a\0b stone\n"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    counts = pd.concat(found.to_pandas() for found in likelihood._word_counts(iter([batch])))
    assert dict(zip(counts["word"], counts["n"], strict=True)) == Counter(" ".join(text or "" for text in texts).lower().split())
    expected = Counter()
    for word, n in zip(counts["word"], counts["n"], strict=True):
        for a, b, c in likelihood.letters(word):
            expected[ord(a) << 42 | ord(b) << 21 | ord(c)] += n
    letters = pd.concat(likelihood._letter_counts(iter([counts, counts[:0]])))
    assert dict(zip(letters["letters"], letters["n"], strict=True)) == expected
