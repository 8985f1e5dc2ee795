"""Secret scans against plain rules and held-out findings. All secrets here are made up for the tests."""

from __future__ import annotations

import random
import re
import string

import numpy as np

from tripwright.llm import char_network, pseudonyms, secrets

KEYWORD = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
RULES = {
    "assign": (rf"""({KEYWORD})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
ODD_TEXTS = [
    None,
    "",
    "no secrets here, only a token of thanks",
    'API_KEY = "abcdefgh" apikey:abcdefg Token=abcdefghi.',
    "ſecret = abcdefgh1, toKen: abcdefgh2, passwd   :   'abcd/efgh+1='",
    "xAKIAABCDEFGH1234567 AKIA12 AKIAABCDEFGHIJKL",
    "🙂 secret: " + "0123456789abcdef" * 2 + " " + "deadbeef" * 500,
    "g" + "ab12" * 8 + "G token = token = password=password=passwords",
    "repeated secret: row12345",
    "repeated secret: row12345",
]


def expected_spans(text):
    found = []
    for number, (kind, (rule, valid)) in enumerate(RULES.items()):
        found += [(m.start(), number, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(rule, text or "") if valid(m)]
    return ",".join(span for *_, span in sorted(found))


def prose(rng, n):
    words = ["the", "river", "bends", "slowly", "under", "bridges", "internationalisation", "counterrevolutionary", "and", "a", "half"]
    return " ".join(rng.choices(words, k=n))


def test_rules_hold_on_odd_texts(spark):
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, spans string").repartition(3)
    rows = {r.doc_id: r for r in secrets.find_secrets(table).collect()}
    assert {i: r.rule_spans for i, r in rows.items()} == {i: expected_spans(t) for i, t in enumerate(ODD_TEXTS)}
    for row in rows.values():
        kinds = [s.split(":")[0] for s in row.rule_spans.split(",")]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(map(kinds.count, RULES))
        assert set(row.rule_spans.split(",")) <= set(row.spans.split(","))
    assert secrets.find_secrets(table.where("doc_id < 0")).count() == 0


def test_network_finds_unnamed_secrets_and_leaves_prose_alone(spark):
    rng = random.Random(4)
    letters = string.ascii_letters + string.digits
    texts, hidden = [], {}
    for i in range(600):
        before, after = prose(rng, rng.randint(5, 60)), prose(rng, 9)
        value = "".join(rng.choices("0123456789abcdef" if i % 2 else letters, k=rng.randint(24, 31 if i % 2 else 44)))
        if i % 3 == 0:
            texts.append(f'{before} token = "{value}" {after}')
        elif i % 3 == 1:
            texts.append(f"{before} the rest is {value} {after}")
            hidden[i] = f"learned:{len(before) + 13}:{len(before) + 13 + len(value)}"
        else:
            texts.append(f"{before} https://www.example.com/river-bends/{rng.choice(['under', 'slowly'])}-bridges {after}")
    # What no rule names is taken for ordinary, so the hidden secrets stay out of what the network learns from.
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = secrets.with_candidates(table.where("doc_id % 3 != 1 AND doc_id < 300"))
    scorer = secrets.train_scorer(secrets.labelled_windows(known))
    spans = {r.doc_id: r.spans for r in secrets.find_secrets(table, scorer).collect()}
    assert np.mean([spans[i] == span for i, span in hidden.items()]) > 0.9
    clean = [i for i in spans if i % 3 == 2]
    assert np.mean([spans[i] == "" for i in clean]) > 0.98


def test_slopes_equal_differences():
    rng = np.random.default_rng(1)
    network = char_network.CharNetwork.random(rng)
    codes = rng.integers(0, 128, (6, char_network.WIDTH))
    labels = np.array([True, False] * 3)

    def loss():
        scores = network.scores(codes)
        return np.mean(np.log1p(np.exp(scores)) - labels * scores)

    slopes = network.gradients(codes, labels)
    for weights, slope in zip((network.vectors, network.filters, network.bias, network.last, network.offset), slopes):
        place = tuple(rng.integers(0, n) for n in weights.shape)
        if weights is network.vectors:
            place = (codes[0, 30], 2)
        kept = weights[place]
        weights[place] = kept + 1e-6
        high = loss()
        weights[place] = kept - 1e-6
        assert np.isclose((high - loss()) / 2e-6, slope[place], atol=1e-6)
        weights[place] = kept


def labelled(spark, windows, labels):
    return spark.createDataFrame(list(zip(windows, labels)), "window string, secret boolean")


def test_without_labels_nothing_is_learned(spark):
    assert secrets.train_scorer(labelled(spark, [], [])) is None
    assert secrets.train_scorer(labelled(spark, ["a" * char_network.WIDTH] * 3, [False] * 3)) is None


def test_every_labelled_window_is_learned_from(spark):
    # Made-up windows, more than one block of them, with few secrets.
    rng = random.Random(6)
    values = ["".join(rng.choices(string.ascii_letters, k=20)) for _ in range(secrets.BLOCK + 700)]
    windows = [char_network.window(f"see {v} there", 4, 24) for v in values]
    known = labelled(spark, windows, [i < 30 for i in range(len(windows))])
    rows = secrets._examples(known, 30, 2, 0).collect()
    assert {r.window for r in rows} >= set(windows)
    assert {(r.block, r.held_out) for r in rows if r.secret} == {(b, h) for b in (0, 1) for h in (True, False)}
    learned, held_out = ({r.window for r in rows if r.held_out == h} & set(windows) for h in (False, True))
    assert not learned & held_out and len(held_out) == 8 + (len(windows) - 30 + 3) // 4


def test_pseudonyms_leave_no_readable_part_of_a_long_secret():
    names = pseudonyms.Pseudonyms(b"key")
    rng = random.Random(2)
    for length in (20, 600, 1200, 5000):
        value = "".join(rng.choices(string.ascii_letters + string.digits, k=length))
        text, found = names.replace(f'token = "{value}" and more')
        new = text[9 : 9 + length]
        assert found == {"secret": 1} and text == f'token = "{new}" and more'
        same = "".join("=" if a == b else " " for a, b in zip(value, new))
        assert max(map(len, same.split()), default=0) < 8


def test_words_after_a_colon_are_no_secrets():
    names = pseudonyms.Pseudonyms(b"key")
    for text in ("The secret: practice makes perfect", "token: well-known", "password: none"):
        assert names.replace(text) == (text, {})
    for text in ("password: hunter2", "secret = practice", "api_key: 'abcdef'"):
        assert names.replace(text)[1] == {"secret": 1}
