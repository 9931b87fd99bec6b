"""Whitens embeddings with principal components taken from their exact integer covariance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.batches import prepare
from cadenza.llm.exact_spectrum import combine, polynomial_residues, polynomial_size, primes_for, principal_components

SMALL = 1 << 20  # below it, sums of CHUNK products are exact in double precision
CHUNK = 8_192  # vectors that are worked on at once
LIMB_BITS = 40  # exact sums travel as digits of this size, so that they can grow beyond 64 bits
PRIMES_PER_TASK = 64


def whole_steps(column: pa.Array, width: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are complete, and floor(``steps`` * entry) of these, one row per vector.

    Complete vectors have ``width`` entries, none of them null, infinite, NaN or too large for a long.
    """
    good = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == width)
    entries = column.take(pa.array(good)).flatten().cast(pa.float64())
    x = np.floor(entries.fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, width) * steps)
    finite = (np.abs(x) < 2.0 ** 63).all(1)
    return good[finite], x[finite].astype(np.int64)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(start, CHUNK) for b in batches for start in range(0, b.num_rows, CHUNK))


def exact_products(x: np.ndarray) -> np.ndarray:
    """The sum of the products of each pair of columns, as Python integers."""
    small = (np.abs(x) < SMALL).all(1)
    plain, large = x[small].astype(np.float64), x[~small].astype(object)
    return (plain.T @ plain).astype(np.int64).astype(object) + (large.T @ large if len(large) else 0)


def moments(vectors: DataFrame, width: int, steps: int) -> np.ndarray:
    """Exact sums over all vectors: their number, the sum of each entry, and those of all products.

    Each task adds up its vectors; only sums, whose number depends on ``width`` alone, are shuffled and collected.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in chunks(batches):
            _, x = whole_steps(batch.column(1), width, steps)
            total += exact_products(np.c_[np.ones(len(x), np.int64), x])
        flat = total.ravel()
        limbs = 1 + max(int(v).bit_length() for v in flat) // LIMB_BITS
        for k in range(limbs):  # the last digit carries the sign
            digit = flat >> LIMB_BITS * k
            digit = (digit if k == limbs - 1 else digit & (1 << LIMB_BITS) - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(np.full(len(flat), k)), pa.array(digit)],
                                             ["slot", "limb", "total"])

    total = np.zeros((width + 1) ** 2, object)
    for slot, limb, part in vectors.mapInArrow(run, "slot long, limb long, total long").groupBy("slot", "limb").sum("total").collect():
        total[slot] += part << LIMB_BITS * limb
    return total.reshape(width + 1, width + 1)


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Found modulo many primes, which are dealt to tasks, and put together on the driver."""
    primes = primes_for(polynomial_size(matrix))
    parts = -(-len(primes) // PRIMES_PER_TASK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in batch.column(0).to_pylist()):
            own = primes[part::parts]
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(list(polynomial_residues(matrix, own)))], ["prime", "residues"])

    rows = spark.range(0, parts, 1, parts).mapInArrow(run, "prime long, residues array<long>").collect()
    return combine(np.array([r["residues"] for r in rows]), [r["prime"] for r in rows])


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32, steps: int = 64) -> DataFrame:
    """Each vector's coordinates on the largest principal components, scaled to a variance of 1.

    Entries are first rounded down to whole 1/``steps``. Sums over these integers x are exact in
    one pass, however far the entries lie from 0, and so is the characteristic polynomial of their
    scatter matrix; its largest roots and their null spaces give the components, to double precision.

    One row per vector and ``component`` (from 1, by falling variance) with ``n`` vectors in all, ``deviation`` (the
    squared distance of n * x from the sum of all x: exact, null if it has over 38 digits), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error`` (how far the covariance of ``whitened`` is from the identity at most).
    Vectors that are null, have a null, infinite or NaN entry, or another length than most are left out.
    Repeated rows count as often as they occur. Components without variance don't exist, so equal vectors give no rows.
    """
    spark = vectors.sparkSession
    prepare(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("x")).where("x is not null")
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 0
    total = moments(rows, width, steps)
    n, sums = int(total[0, 0]), total[0, 1:]
    scatter = n * total[1:, 1:] - np.outer(sums, sums)
    variances, axes = np.zeros(0), np.zeros((width, 0))
    if scatter.any():
        variances, axes = principal_components(scatter, characteristic_polynomial(spark, scatter), components)
    explained = variances / max(float(np.trace(scatter)), 1.0)
    mean = sums.astype(np.float64) / max(n, 1)
    axes = axes / np.sqrt(variances) * n  # the scatter is n * n times the covariance
    kept = len(variances)

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept + 1, kept + 1))
        for batch in chunks(batches):
            _, x = whole_steps(batch.column(1), width, steps)
            w = np.c_[np.ones(len(x)), (x - mean) @ axes]
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["slot", "total"])

    found = np.zeros((kept + 1) ** 2)
    if kept:
        for slot, part in rows.mapInArrow(covariance, "slot long, total double").groupBy("slot").sum("total").collect():
            found[slot] = part / n
    found = found.reshape(kept + 1, kept + 1)
    error = float(np.abs(found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:]) - np.eye(kept)).max(initial=0.0))
    schema = T.StructType([rows.schema["id"], *T._parse_datatype_string(
        "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            good, x = whole_steps(batch.column(1), width, steps)
            wide = x if np.abs(x).max(initial=0) < SMALL and n < 1 << 31 else x.astype(object)
            squares, along = (wide * wide).sum(1).astype(object), (wide @ sums.astype(wide.dtype)).astype(object)
            deviation = [int(d) if d < 10 ** 38 else None for d in n * n * squares - 2 * n * along + int(sums @ sums)]
            each = pa.array(np.repeat(np.arange(len(x)), kept))
            count = len(each)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(good)).take(each), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(count, n)), pa.array(deviation, pa.decimal128(38, 0)).take(each), pa.array(((x - mean) @ axes).ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(count, error))], schema.names)

    return rows.mapInArrow(project, schema)
