"""A linear-chain CRF that labels the words of texts by their shape, their neighbours and the text as a whole.

Everything works on many texts at once: counts of character classes give the shape of every word,
and Viterbi steps through all sequences side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

BLANKS = b" \t\n\x0b\f\r"
NAMES = re.compile(rb"passw|passphrase|pwd|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|credential|bearer|kennwort|contrase|mot de passe")
MARKED = re.compile(r"\{(\w+):([^}]*)\}")
AROUND = (0, -1, -2, 1)  # the neighbours whose shape counts for a word
CLASSES = ("a-f", "g-z", "A-Z", "0-9", "@", ".", "-", "_", "=", "+", "(", "!", "other", "beyond")


def _classes() -> np.ndarray:
    """The number of each byte's class in ``CLASSES``."""
    table = np.full(256, CLASSES.index("other"), np.uint8)
    table[128:] = CLASSES.index("beyond")
    for name in CLASSES[:-2]:
        first, last = ord(name[0]), ord(name[-1])
        table[first:last + 1] = CLASSES.index(name)
    table[[ord(")"), ord(":")]] = CLASSES.index("("), CLASSES.index("=")
    return table


CLASS_OF = _classes()


@dataclass
class Words:
    """Byte ranges of the words in joined texts, the text of each, their shapes and the features of the texts."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    shapes: np.ndarray
    texts: np.ndarray


def read_words(texts: list[bytes], blanks: bytes = BLANKS) -> Words:
    """All words of ``texts`` between ``blanks``. Shapes cover whole words, however long."""
    joined = b"\n".join([*texts, b""])
    data = np.frombuffer(joined, np.uint8)
    inside = np.r_[False, ~np.isin(np.arange(256), list(blanks))[data], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    text = np.searchsorted(begins, starts, "right") - 1
    if not len(starts):
        return Words(starts, ends, text, np.zeros((0, 1), np.float32), np.zeros((len(texts), 1), np.float32))
    kinds = np.where(inside[1:-1], CLASS_OF[data], 255)[:len(data)]
    count = lambda mask: np.add.reduceat(mask, starts, dtype=np.int32)
    n = {name: count(kinds == i) for i, name in enumerate(CLASSES)}
    digit = kinds == CLASSES.index("0-9")
    changes = count(np.r_[False, (digit[1:] != digit[:-1]) & inside[2:-1] & inside[1:-2]])
    length, letters = ends - starts, n["a-f"] + n["g-z"] + n["A-Z"]
    names = np.zeros(len(starts), bool)
    found = [m.start() for m in NAMES.finditer(joined.lower())]
    names[np.searchsorted(starts, found, "right") - 1] = True
    set_by = np.add.reduceat((data == ord("=")) | (data == ord(":")), np.r_[0, ends[:-1]], dtype=np.int32) - np.r_[0, n["="][:-1]] > 0 \
        if b"=" in blanks else n["="] > 0
    digits, first = n["0-9"], data[starts]
    shapes = np.column_stack([
        np.ones(len(starts), bool), length < 5, length < 12, length < 20, length >= 32, digits > 0, digits == length, digits == 4,
        (digits >= 12) & (letters == 0), (digits >= 2) & (letters == 0), changes >= 2, changes >= 5, letters == length, n["A-Z"] > 0,
        (n["A-Z"] > 0) & (n["a-f"] + n["g-z"] > 0) & (digits > 0), (n["A-Z"] + digits >= 16) & (n["a-f"] + n["g-z"] == 0) & (digits > 0),
        (n["a-f"] + digits >= 16) & (n["g-z"] + n["A-Z"] == 0) & (digits > 0), n["@"] > 0, n["."] > 0, (n["."] == 3) & (digits > 3) & (letters == 0),
        (n["-"] > 0) & (digits > 0), n["_"] > 0, n["="] > 0, set_by, first == ord("+"), (n["("] > 0) & (digits > 0), n["!"] > 0,
        n["other"] > 0, n["beyond"] > 0, names]).astype(np.float32)
    sums = np.zeros((len(texts), 3), np.float32)
    for i, part in enumerate((set_by, digits > 0, n["other"] > 0)):
        sums[:, i] = np.bincount(text, part, len(texts)) / np.maximum(np.bincount(text, minlength=len(texts)), 1)
    return Words(starts, ends, text, shapes, np.sqrt(sums))


def neighbour(values: np.ndarray, text: np.ndarray, distance: int) -> np.ndarray:
    """The rows ``distance`` words away in the same text, 0 beyond its ends."""
    if not distance:
        return values
    out = np.zeros_like(values)
    here, there = (slice(-distance, None), slice(None, distance)) if distance < 0 else (slice(None, -distance), slice(distance, None))
    out[here] = values[there] * (text[here] == text[there])[:, None]
    return out


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def best_labels(scores: np.ndarray, steps: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The best label sequence of each text (Viterbi).

    Label 0 wins at a word whose score is far enough ahead, whatever the labels around it are. Such words
    split a text into short sequences without a change to the result, and all of these are decoded side by side.
    """
    n, kinds = scores.shape
    labels = np.zeros(n, np.int64)
    before = np.vstack([steps - steps[:, :1], np.zeros(kinds)]).max(0)
    after = np.hstack([steps - steps[:1], np.zeros((kinds, 1))]).max(1)
    unsure = (scores + before + after > scores[:, :1])[:, 1:].any(1)
    follows = np.r_[False, text[1:] == text[:-1]]
    starts = np.flatnonzero(unsure & ~(follows & np.r_[False, unsure[:-1]]))
    if not len(starts):
        return labels
    ends = np.flatnonzero(unsure & ~(np.r_[follows[1:], False] & np.r_[unsure[1:], False])) + 1
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[order], (ends - starts)[order]
    active = len(starts) - np.searchsorted(np.sort(lengths), np.arange(lengths[0]), "right")
    best = scores[starts] + follows[starts, None] * steps[0]
    back = np.zeros((n, kinds), np.int8)
    for t in range(1, len(active)):
        at = starts[:active[t]] + t
        ways = best[:active[t], :, None] + steps
        back[at] = ways.argmax(1)
        best[:active[t]] = ways.max(1) + scores[at]
    goes_on = np.r_[follows[1:], False][starts + lengths - 1]
    now = (best + goes_on[:, None] * steps[:, 0]).argmax(1)
    for t in range(len(active) - 1, -1, -1):
        at = starts[:active[t]] + t
        labels[at] = now[:active[t]]
        now[:active[t]] = back[at, now[:active[t]]]
    return labels


@dataclass
class Tagger:
    """Label scores of each word's features, and of each label after another."""

    weights: np.ndarray  # by neighbour in AROUND, shape and label
    of_text: np.ndarray
    steps: np.ndarray
    blanks: bytes

    def label(self, texts: list[bytes]) -> tuple[Words, np.ndarray]:
        """The words of ``texts`` and the best label of each."""
        words = read_words(texts, self.blanks)
        if not len(words.starts):
            return words, np.zeros(0, np.int64)
        scores = (words.texts @ self.of_text)[words.text]
        for distance, weights in zip(AROUND, self.weights):
            scores += neighbour(words.shapes @ weights, words.text, distance)
        return words, best_labels(scores, self.steps, words.text)


def parse_example(marked: str) -> tuple[bytes, list[tuple[str, int, int]]]:
    """A text in which {kind:text} marks a value, without the marks, and the byte ranges of the values."""
    text, spans, last = b"", [], 0
    for m in MARKED.finditer(marked):
        text += marked[last:m.start()].encode()
        value = m[2].encode()
        spans.append((m[1], len(text), len(text) + len(value)))
        text, last = text + value, m.end()
    return text + marked[last:].encode(), spans


def train(examples: Iterable[str], labels: dict[str, tuple[int, int]], blanks: bytes = BLANKS, rounds: int = 500,
          rate: float = 0.5, decay: float = 1e-4) -> Tagger:
    """Fit the CRF to a small table of marked texts by gradient steps on the log likelihood.

    ``labels`` has for each kind the label of a value's first word and that of the others; 0 is for all other words.
    """
    texts, marks = zip(*map(parse_example, examples))
    words = read_words(list(texts), blanks)
    kinds = 1 + max(max(pair) for pair in labels.values())
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    truth = np.zeros(len(words.starts), np.int64)
    for begin, spans in zip(begins, marks):
        for kind, start, end in spans:
            inside = np.flatnonzero((words.starts < begin + end) & (words.ends > begin + start))
            truth[inside], truth[inside[:1]] = labels[kind][1], labels[kind][0]
    flat = np.hstack([neighbour(words.shapes, words.text, d) for d in AROUND] + [words.texts[words.text]]).astype(np.float64)
    sizes = np.bincount(words.text, minlength=len(texts))
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes), words.text
    x, y = np.zeros((sizes.max(), len(texts), flat.shape[1])), np.zeros((sizes.max(), len(texts), kinds))
    x[place], y[place] = flat, np.eye(kinds)[truth]
    filled = np.arange(len(x))[:, None] < sizes
    inner = (filled[1:] & filled[:-1])[:, :, None, None]
    seen = flat.T @ np.eye(kinds)[truth]
    seen_steps = np.einsum("tbi,tbj->ij", y[:-1], y[1:])
    parameters = [np.zeros_like(seen), np.zeros_like(seen_steps)]
    speed = [np.full_like(p, 1e-8) for p in parameters]
    for _ in range(rounds):
        weights, steps = parameters
        scores = x @ weights
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0]
        for t in range(1, len(x)):
            new = log_sum(forward[t - 1][:, :, None] + steps, 1) + scores[t]
            forward[t] = np.where(filled[t][:, None], new, forward[t - 1])
        for t in range(len(x) - 2, -1, -1):
            new = log_sum(steps + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
            backward[t] = np.where(filled[t + 1][:, None], new, 0)
        total = log_sum(forward[-1], 1)[:, None]
        expected = np.exp(forward + backward - total[None]) * filled[:, :, None]
        pairs = np.exp(forward[:-1, :, :, None] + steps + (scores + backward)[1:, :, None, :] - total[None, :, :, None])
        both = (np.einsum("tbf,tbk->fk", x, expected), (pairs * inner).sum((0, 1)))
        for p, s, seen_part, expected_part in zip(parameters, speed, (seen, seen_steps), both):
            gradient = seen_part - expected_part - decay * len(texts) * p
            s += gradient ** 2
            p += rate * gradient / np.sqrt(s)
    width = words.shapes.shape[1]
    weights = parameters[0].astype(np.float32)
    return Tagger(weights[:width * len(AROUND)].reshape(len(AROUND), width, kinds), weights[width * len(AROUND):],
                  parameters[1].astype(np.float32), blanks)
