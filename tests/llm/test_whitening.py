import numpy as np
import pytest

from cadenza.llm.exact_spectrum import combine, largest_roots, polynomial_residues, polynomial_size, primes_for
from cadenza.llm.queries import whiten_embeddings
from cadenza.llm.whitening import whiten


def covariance(x):
    centred = x - x.mean(0)
    return centred.T @ centred / len(x)


def integers(rows):
    return np.floor(np.array(rows, np.float64) * 64) + 1_000_000


def test_polynomial_matches_one_from_exact_determinants():
    m = np.array([[4, 2, 0], [2, 5, 3], [0, 3, 6]], object) * 10 ** 12
    primes = primes_for(polynomial_size(m))
    got = combine(polynomial_residues(m, primes), primes)
    minors = 4 * 5 - 4 + 4 * 6 + 5 * 6 - 9
    assert got == [-(4 * (30 - 9) - 2 * 12) * 10 ** 36, minors * 10 ** 24, -15 * 10 ** 12, 1]


def test_roots_keep_their_multiplicity():
    polynomial = [0, 0, 1]
    for root in (7, 7, 2, 300):
        polynomial = [a - root * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    found = largest_roots(polynomial, 9, 4)
    assert [m for _, m in found] == [1, 2, 1]
    assert all(abs(root - 16 * true) <= 1 for (root, _), true in zip(found, (300, 7, 2)))


def test_whitened_vectors_match_a_plain_decomposition(spark, sf0001):
    rows = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()}
    x = integers(list(rows.values()))
    values, vectors = np.linalg.eigh(covariance(x))
    expected = (x - x.mean(0)) @ vectors[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    result = whiten_embeddings(spark, sf0001).toPandas()
    got = result.pivot(index="vec_id", columns="component", values="whitened").loc[list(rows)].to_numpy()
    signs = np.sign((got * expected).sum(0))
    assert np.abs(got * signs - expected).max() < 1e-7
    assert np.abs(covariance(got) - np.eye(32)).max() < 1e-9 and result["identity_error"].max() < 1e-9
    deviations = result.drop_duplicates("vec_id").set_index("vec_id")["deviation"].loc[list(rows)]
    whole = x.astype(np.int64).astype(object)
    assert list(deviations) == list(((len(x) * whole - whole.sum(0)) ** 2).sum(1))
    shares = result.drop_duplicates("component").set_index("component")["explained"]
    assert np.allclose([shares[i + 1] for i in range(32)], values[::-1][:32] / values.sum())


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (2, None, 0), (3, [1.0, None], 0), (4, [float("nan"), 1.0], 0), (5, [], 0),
            (6, [float("inf"), 1.0], 0), (7, [1.0], 0), (None, [3.0, 6.0], 0), (8, [1e30, 0.0], 0)]
    schema = "vec_id long, embedding array<double>, n int"
    found = whiten(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["id"] or 0, r["component"], r["n"]) for r in found) == [(0, 1, 3), (1, 1, 3), (1, 1, 3)]  # all on one line
    assert {r["explained"] for r in found} == {1.0} and found[0]["identity_error"] < 1e-12
    assert whiten(spark.createDataFrame(rows[:2], schema)).count() == 0
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    large = [(i, [float(v), 2.0 ** 40 * (i % 3)], 0) for i, v in enumerate((5, 1, 9, 9))]
    assert whiten(spark.createDataFrame(large, schema)).where("component = 2").first()["identity_error"] == pytest.approx(0, abs=1e-6)
