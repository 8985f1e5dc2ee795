"""Spelling variants against brute force. All words here are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from tripwright.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words, min_letters, min_count, dominance):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= min_letters and n >= min_count}
    forms, found = {}, {}
    for word, n in counts.items():
        others = sorted((o for o in counts if near(word, o)), key=lambda o: (-counts[o], o))
        forms[word] = others[0] if others and counts[others[0]] >= dominance * n else None
        found[word] = len(others)
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, found[word], counts.get(forms[word])))
    return rows


def made_up_words(seed, alphabet, size):
    random.seed(seed)
    stems = ["".join(random.choices(alphabet, k=random.randint(4, 9))) for _ in range(size)]
    words = []
    for stem in stems:
        words += [stem] * random.choice((1, 2, 10, 60))
        for _ in range(3):
            at = random.randrange(len(stem))
            words += [stem[:at] + random.choice(["", random.choice(alphabet)]) + stem[at + random.randint(0, 1) :]] * random.randint(1, 9)
    return words


def test_variants_equal_brute_force(spark, monkeypatch):
    # Boxes of few letters, so that planes, chunks of a box and searches across boxes all take part.
    monkeypatch.setattr(spelling, "BOX_LETTERS", 300)
    words = made_up_words(3, "abcdeé", 150) + ["abcdab", "badcba", "dcabab"] * 3 + [None, "", "a", "ÿ" * 300, "ÿ" * 299] * 4
    table = spark.createDataFrame([(w, "other") for w in words], "word string, n string").repartition(3)
    rows = {tuple(r) for r in spelling.spelling_variants(table, 3, 2, 2).collect()}
    assert rows == expected(words, 3, 2, 2)
    assert any(form and root != form for _, form, root, *_ in rows)


def test_without_words_the_result_is_empty(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Straßen ÄRGERLICH, don't over-estimate; abcdef7ghijkl", None, "", "short", "word " * 3 + "letters" * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    rows = sorted(tuple(r) for r in spelling.words_of(docs).collect())
    assert rows == sorted(
        [(0, "straßen"), (0, "ÄrgerlicH".replace("H", "h")), (0, "estimate"), (0, "abcdef"), (0, "ghijkl"), (4, "letters" * 3000)]
    )


def test_boxes_within_reach_hold_every_near_word():
    words = sorted({w for w in made_up_words(5, "abcxyz", 400) if len(w) == 7})
    tree = spelling.KdTree(spelling.letter_counts(spelling.letter_codes(words)), 8)
    assert sorted(np.concatenate(tree.boxes)) == list(range(len(words)))
    asking = words[::3]
    reached = {(i, w) for box, at in tree.reach(spelling.letter_counts(spelling.letter_codes(asking)), 1, 1) for i in at for w in tree.boxes[box]}
    assert {(i, j) for i, a in enumerate(asking) for j, b in enumerate(words) if near(a, b)} <= reached
    assert len(reached) < len(asking) * len(words) / 2
