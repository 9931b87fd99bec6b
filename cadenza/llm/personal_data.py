"""Finds personal data: patterns for well-formed values and a linear-chain CRF for the rest."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.batches import pieces, prepare
from cadenza.llm.crf import Tagger, train

PATTERN_KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *PATTERN_KINDS, "secret")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("by", T.StringType())]))
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[+0-9][\x20().0-9+-]*")  # whatever an address, card or phone number lies in
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LUHN_DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]

Span = tuple[str, int, int]


def is_ip(value: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in value.split("."))


def is_card(value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"] if len(value) < 40 else []
    return 13 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(LUHN_DOUBLED[d] for d in digits[-2::-2])) % 10 == 0


def is_phone(value: str) -> bool:
    return 9 <= sum(c in "0123456789" for c in value) <= 15


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of the well-formed values, per kind from left to right without overlap."""
    found: dict[str, list[Span]] = {kind: [] for kind in PATTERN_KINDS}
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL_PART:
            start -= 1
        match = EMAIL.match(text, start) if start < at else None
        if match:
            found["email"].append(("email", start, match.end()))
            floor = match.end()
        at = text.find("@", max(at + 1, floor))
    for part in NUMBERS.finditer(text):
        if part.end() - part.start() >= 7:
            for kind, pattern, valid in (("ip", IP, is_ip), ("card", CARD, is_card), ("phone", PHONE, is_phone)):
                found[kind].extend((kind, m.start(), m.end()) for m in pattern.finditer(text, *part.span())
                                   if valid(m.group()))
    return [span for kind in PATTERN_KINDS for span in found[kind]]


PART_BYTES = 1 << 20
QUOTES, MARKS = b"\"'", b"\"'.,;:!?"


def train_tagger(examples: Iterable[str]) -> Tagger:
    """A tagger of words with the numbers of ``LABELS``, for sentences in which {kind:text} marks personal data."""
    return train(examples, {kind: (i, i) for i, kind in enumerate(LABELS) if i})


def tagged_spans(texts: list[bytes], tagger: Tagger) -> list[list[Span]]:
    """Spans that the CRF finds in each text, as code points, without quotes and sentence marks at their ends.

    Neighbouring words of a card or phone number are one span. A card number must have a valid check digit.
    """
    found: list[list[Span]] = [[] for _ in texts]
    words, labels = tagger.label(texts)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    last = (-1, 0)
    for i in np.flatnonzero(labels).tolist():
        t, kind = int(words.text[i]), LABELS[labels[i]]
        start, end = int(words.starts[i] - begins[t]), int(words.ends[i] - begins[t])
        if last == (i - 1, labels[i]) and found[t] and kind in ("card", "phone"):
            found[t][-1] = (kind, found[t][-1][1], end)
        else:
            found[t].append((kind, start, end))
        last = (i, labels[i])
    for t, spans in enumerate(found):
        at = chars = 0
        for k, (kind, start, end) in enumerate(spans):  # bytes to code points, from one span to the next
            value = texts[t][start:end].lstrip(QUOTES)
            if start < end - len(value):  # a quoted value ends at its closing quote
                value, start = value.split(texts[t][start:start + 1])[0], end - len(value)
            value = value.rstrip(MARKS)
            first = chars + len(texts[t][at:start].decode("utf-8", "replace"))
            at, chars = start + len(value), first + len(value.decode("utf-8", "replace"))
            valid = value and (kind != "card" or is_card(value.decode("utf-8", "replace")))
            spans[k] = (kind, first, chars if valid else first)
    return [[s for s in spans if s[1] < s[2]] for spans in found]


def merged(spans: Iterable[Span]) -> list[list[int]]:
    """The [start, end] ranges that spans of any kind cover, from left to right."""
    ranges: list[list[int]] = []
    for start, end in sorted((start, end) for _, start, end in spans):
        if ranges and start < ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], end)
        else:
            ranges.append([start, end])
    return ranges


def outside(spans: list[Span], ranges: list[list[int]]) -> Iterator[Span]:
    """The spans that overlap none of the sorted ranges."""
    ends = [end for _, end in ranges]
    for kind, start, end in spans:
        i = bisect_right(ends, start)
        if i == len(ranges) or end <= ranges[i][0]:
            yield kind, start, end


def redacted(text: str, spans: list[Span]) -> str:
    """The text with the kind in brackets in place of each span; one that begins within another goes with it."""
    parts, last = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= last:
            parts += [text[last:start], f"[{kind}]"]
        last = max(last, end)
    return "".join(parts) + text[last:]


def personal_data(docs: DataFrame, tagger: Tagger, text_col: str = "text", redact: bool = False) -> DataFrame:
    """The columns of ``docs`` and ``found``, an array of kind, start, end (code points, end exclusive) and by.

    Spans found by a pattern come first, per kind from left to right. Those of the CRF, which labels every
    word of every text, follow where they don't overlap these. A null or empty text has an empty array. With ``redact``
    the kind in brackets takes the place of each span in the text; ``found`` still has the
    places in the original. A column of ``docs`` that is named found is replaced.
    """
    spark = docs.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(tagger)
    docs = docs.drop("found")
    at = docs.columns.index(text_col)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in pieces(whole, at, PART_BYTES)):
            bodies = batch.column(at).to_pylist()
            texts = [t or "" for t in bodies]
            found = []
            tags = tagged_spans([t.encode("utf-8", "replace") for t in texts], shared.value)
            for i, (text, tagged) in enumerate(zip(texts, tags)):
                sure = pattern_spans(text)
                more = list(outside(tagged, merged(sure)))
                found.append([{"kind": k, "start": s, "end": e, "by": by}
                              for by, spans in (("pattern", sure), ("tagger", more)) for k, s, e in spans])
                if redact and found[-1]:
                    bodies[i] = redacted(text, sure + more)
            columns = batch.columns
            if redact:
                columns[at] = pa.array(bodies, columns[at].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, kind)], [*batch.schema.names, "found"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("found", SPANS)]))
