"""Finds secrets in texts: well-known forms by pattern, all others with a linear-chain CRF."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.batches import pieces, prepare, utf8
from cadenza.llm.crf import BLANKS, Tagger, train

PATTERN_KINDS = ("assign", "access", "hex")
BEGIN, INSIDE = 1, 2
SEPARATORS = BLANKS + b"\"'`=:,;()[]{}<>"
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
PART_BYTES = 1 << 20
Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of the values in well-known forms, by start and then kind; kinds may overlap."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(*m.span(), kind) for kind, pattern in (("access", ACCESS), ("hex", HEX)) for m in pattern.finditer(text)]
    return sorted(found, key=lambda s: (s[0], PATTERN_KINDS.index(s[2])))


def train_tagger(examples: list[str]) -> Tagger:
    """A tagger with the labels outside, begin and inside, for texts in which {secret:...} marks the secrets."""
    return train(examples, {"secret": (BEGIN, INSIDE)}, SEPARATORS)


def tagged_spans(texts: list[bytes], tagger: Tagger) -> list[list[tuple[int, int]]]:
    """Code-point ranges of the secrets that the CRF finds in each text, without sentence marks at their ends."""
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    words, labels = tagger.label(texts)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    last = -2
    for i in np.flatnonzero(labels).tolist():
        t = int(words.text[i])
        start, end = int(words.starts[i] - begins[t]), int(words.ends[i] - begins[t])
        if labels[i] == INSIDE and i == last + 1 and found[t]:
            found[t][-1] = (found[t][-1][0], end)
        else:
            found[t].append((start, end))
        last = i
    for t, spans in enumerate(found):
        at = chars = 0
        for k, (start, end) in enumerate(spans):  # bytes to code points, from one span to the next
            value = texts[t][start:end].rstrip(b".!?")
            first = chars + len(texts[t][at:start].decode("utf-8", "replace"))
            at, chars = start + len(value), first + len(value.decode("utf-8", "replace"))
            spans[k] = (first, chars)
    return [[s for s in spans if s[0] < s[1]] for spans in found]


def find_secrets(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``found``, an array of kind, start, end (code points, end exclusive) and by, for each row.

    Spans found by a pattern come first, by start and kind; ``assign`` covers the name too. Those of the CRF, of the kind
    secret, follow where they don't overlap these. Every word of every text is labelled. A null or empty text has an empty array;
    rows with equal or null ids stay apart.
    """
    spark = docs.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in pieces(whole, 1, PART_BYTES)):
            texts = batch.column(1).to_pylist()
            rows = []
            for text, tagged in zip(texts, tagged_spans(texts, shared.value)):
                sure = pattern_spans(text.decode("utf-8", "replace"))
                spans = [(k, s, e, "pattern") for s, e, k in sure]
                spans += [("secret", s, e, "tagger") for s, e in tagged if not any(s < b and a < e for a, b, _ in sure)]
                rows.append([dict(zip(("kind", "start", "end", "by"), s)) for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], [id_col, "found"])

    rows = docs.select(F.col(id_col), utf8(text_col).alias("body"))
    return rows.mapInArrow(run, T.StructType([docs.schema[id_col], *T._parse_datatype_string(
        "found array<struct<kind:string,start:int,end:int,by:string>>")]))
