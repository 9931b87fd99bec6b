"""A quality classifier: regularised quadratic discriminant analysis over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import prepare, utf8

FEATURES = ("upper", "digits", "marks", "pipes", "sentence_marks", "other_punctuation", "loud_words",
            "distinct_words", "word_length", "length")


def _bytes(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _bytes("0123456789")
MARKS = _bytes("#*$%&<>@=_~^\\{}[]/+")
SENTENCE = _bytes(".,;:?'\"-()")
OTHER = _bytes("!`")
GROUPS = np.array([UPPER, DIGITS, MARKS, _bytes("|"), SENTENCE, OTHER], np.float64)


def statistics(text: bytes) -> np.ndarray:
    """The features of one text, transformed so that each is roughly normal within a class.

    Shares of characters are taken of all bytes that are not white space and pass through a
    square root; counts pass through a logarithm. An empty text gives zeros.
    """
    words = text.split()
    if not words:
        return np.zeros(len(FEATURES))
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = sum(map(len, words))
    shares = GROUPS @ histogram / size
    ends = sum(w[-1] in b"!#$%&*|" for w in words) / len(words)
    return np.r_[np.sqrt(shares), np.sqrt(ends), np.log(len(set(words)) / len(words)) / max(1.0, np.log(len(words))),
                 np.log(size / len(words)), np.log(len(words)) / 4]


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the array ``x`` of ``FEATURES`` for every document; null counts as empty."""
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [statistics(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x, pa.list_(pa.float64()))], ["id", "x"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("body"))
    return rows.mapInArrow(run, "id long, x array<double>")


@dataclass
class Discriminant:
    """Per class: prior, mean, and the inverse Cholesky factor and log determinant of its covariance."""

    priors: list[float]
    means: list[np.ndarray]
    whitenings: list[np.ndarray]
    log_dets: list[float]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 from the difference of the log densities."""
        logs = []
        for prior, mean, whitening, log_det in zip(self.priors, self.means, self.whitenings, self.log_dets):
            distance = np.square((x - mean) @ whitening.T).sum(1)  # Mahalanobis, squared
            logs.append(np.log(prior) - 0.5 * (distance + log_det))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(labelled: DataFrame, features: str = "x", label: str = "label", shrinkage: float = 0.1,
        ridge: float = 1e-4) -> Discriminant:
    """Fit class means and covariances to the rows with label 0 or 1.

    Each covariance is shrunk towards that of both classes together by ``shrinkage``, and
    ``ridge`` is added to the variances, so a class of few or equal rows still has a density.
    Spark sums the moments of all rows; only the sums, whose number depends on the number of
    features alone, reach the driver. Rows with a null label or features are left out; with no
    rows of a class its density is that of both together, and with no rows at all every score
    is 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            labels = batch.column(0).to_numpy()
            x = np.array(batch.column(1).to_pylist(), np.float64).reshape(len(labels), -1)
            x = np.c_[np.ones(len(x)), x]
            for k in np.unique(labels):
                part = x[labels == k]
                sums[int(k)] = sums.get(int(k), 0) + part.T @ part
        for k, total in sums.items():
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(flat), k), pa.int32()),
                                              pa.array(np.arange(len(flat)), pa.int32()), pa.array(flat)],
                                             ["label", "slot", "total"])

    rows = labelled.select(F.col(label).cast("int").alias("label"), F.col(features).alias("x")).where(
        "label in (0, 1) and x is not null")
    slots = (rows.mapInArrow(run, "label int, slot int, total double").groupBy("label", "slot")
             .agg(F.sum("total").alias("total")).collect())
    width = int(np.sqrt(max((r["slot"] for r in slots), default=len(FEATURES) ** 2 + 2 * len(FEATURES)) + 1))
    sums = np.zeros((2, width * width))
    for r in slots:
        sums[r["label"], r["slot"]] = r["total"]
    sums = sums.reshape(2, width, width)

    def moments(total: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        n = total[0, 0]
        mean = total[0, 1:] / max(n, 1)
        return n, mean, total[1:, 1:] / max(n, 1) - np.outer(mean, mean)

    n_all, mean_all, covariance_all = moments(sums.sum(0))
    model = Discriminant([], [], [], [])
    for total in sums:
        n, mean, covariance = moments(total) if total[0, 0] else (0, mean_all, covariance_all)
        covariance = (1 - shrinkage) * covariance + shrinkage * covariance_all + ridge * np.eye(width - 1)
        factor = np.linalg.cholesky(covariance)
        model.priors.append((n + 1) / (n_all + 2))
        model.means.append(mean)
        model.whitenings.append(np.linalg.inv(factor))
        model.log_dets.append(2 * float(np.log(np.diag(factor)).sum()))
    return model


def quality_score(model: Discriminant, text_col: str = "text") -> Column:
    """The score of each text by itself, for filters that shouldn't move the texts."""
    @F.pandas_udf("double")
    def score(bodies: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(b) for b in bodies]).reshape(len(bodies), -1)))

    return score(utf8(text_col))


def classify(statistics: DataFrame, model: Discriminant, threshold: float = 0.7) -> DataFrame:
    """``id``, ``score`` (0 to 1, higher for label 1) and ``predicted`` of rows from ``text_statistics``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.array(batch.column(1).to_pylist(), np.float64)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["id", "score"])

    scored = statistics.select("id", "x").mapInArrow(run, "id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
