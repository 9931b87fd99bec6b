import re
from itertools import product

import numpy as np

from cadenza.llm import crf, queries, secrets

# All keys and passwords here are made up for the test.
TEXTS = [
    'password = "abcdef" and SECRET: x1; token=secret=abcdefgh, Api_Key\'  : \'zz/yy+xx', "AKIA" + "Q7" * 8 + " AKIASHORT AKIAKIA" + "B" * 20,
    "0123456789abcdef01234567 0123456789ABCDEF01234567 " + "f" * 23 + "g" + "e" * 30, "toKen=abcdef paſſword=abcdef", "é token='0a1b2c3d4e5f0a1b2c3d4e5f'",
]


def slow_spans(text):
    letters = lambda word: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
    names = "|".join([letters("password"), letters("passwd"), letters("secret"), letters("token"), letters("api") + "_?" + letters("key")])
    assign = rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(start, end, secrets.PATTERN_KINDS[kind]) for start, kind, end in sorted(found)]


def test_patterns_match_plain_regular_expressions():
    for text in TEXTS:
        assert secrets.pattern_spans(text) == slow_spans(text)


def test_best_labels_are_those_of_the_best_path():
    rng = np.random.default_rng(3)
    steps = rng.normal(size=(3, 3))
    text = np.repeat(np.arange(40), rng.integers(1, 7, 40))
    scores = rng.normal(size=(len(text), 3)) + [2.5, 0, 0]
    got = crf.best_labels(scores, steps, text)
    for t in range(40):
        x = scores[text == t]
        value = lambda path: x[np.arange(len(x)), path].sum() + sum(steps[a, b] for a, b in zip(path, path[1:]))
        assert tuple(got[text == t]) == max(product(range(3), repeat=len(x)), key=lambda p: value(list(p)))
