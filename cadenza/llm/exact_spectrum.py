"""Eigenvalues and eigenvectors of an integer covariance matrix, exact up to a final rounding."""

from __future__ import annotations

from functools import reduce
from math import isqrt, log2, prod

import numpy as np

PRIME_LIMIT = 1 << 31  # products of two residues fit in 64 bits
DIGITS = 160  # binary digits that eigenvalues and eigenvectors are worked out to


def primes_for(bits: float) -> list[int]:
    """The largest primes below ``PRIME_LIMIT`` whose product has more than ``bits`` binary digits."""
    small = np.ones(isqrt(PRIME_LIMIT) + 1, bool)
    small[:2] = False
    for p in range(2, isqrt(len(small)) + 1):
        small[p * p::p] &= not small[p]
    found, top = [], PRIME_LIMIT
    while len(found) * 30.99 <= bits:
        start = top - (1 << 16)
        block = np.ones(1 << 16, bool)
        for p in map(int, np.flatnonzero(small)):
            block[-start % p::p] = False
        found += [start + int(i) for i in np.flatnonzero(block)[::-1]]
        top = start
    return found[:int(bits / 30.99) + 1]


def polynomial_size(matrix: np.ndarray) -> float:
    """Binary digits that hold every coefficient, with its sign, of a positive semidefinite matrix's polynomial."""
    size = len(matrix)
    return size * log2(1 + -(-int(np.trace(matrix)) // size)) + 2


def polynomial_residues(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """The characteristic polynomial modulo each prime, constant term first, one row per prime.

    Row and column steps bring all residues of the matrix to Hessenberg form side by side; the
    polynomials of its leading parts then follow from each other.
    """
    size, which = len(matrix), np.arange(len(primes))
    q = np.array(primes)[:, None]
    h = np.array([(matrix % p).astype(np.int64) for p in primes])

    def inverse(values: np.ndarray) -> np.ndarray:
        return np.array([[pow(int(v), -1, p) if v else 0] for v, p in zip(values, primes)])

    for k in range(size - 2):
        pivot = (h[:, k + 1:, k] != 0).argmax(1) + k + 1
        h[which, pivot], h[:, k + 1] = h[:, k + 1].copy(), h[which, pivot]
        h[which, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), h[which, :, pivot]
        factor = h[:, k + 2:, k] * inverse(h[:, k + 1, k]) % q
        h[:, k + 2:, k:] = (h[:, k + 2:, k:] - factor[:, :, None] * h[:, k + 1, None, k:] % q[:, None]) % q[:, None]
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None] % q[:, None]).sum(2)) % q
    parts = np.zeros((len(primes), size + 1, size + 1), np.int64)
    parts[:, 0, 0] = 1
    below = np.ones((len(primes), 0), np.int64)  # products of the entries below the diagonal
    for k in range(size):
        if k:
            below = np.hstack([below, np.ones_like(q)]) * h[:, k, k - 1, None] % q
        weights = np.hstack([h[:, :k, k] * below % q, h[:, k, k, None]])
        parts[:, k + 1, 1:] = parts[:, k, :-1]
        parts[:, k + 1] = (parts[:, k + 1] - (weights[:, :, None] * parts[:, :k + 1] % q[:, None]).sum(1)) % q
    return parts[:, size]


def combine(residues: np.ndarray, primes: list[int]) -> list[int]:
    """The signed integers that have these residues (Chinese remainders)."""
    product = prod(primes)
    others = [product // p for p in primes]
    shares = [pow(o, -1, p) for o, p in zip(others, primes)]
    totals = [sum(int(r) * s % p * o for r, s, p, o in zip(column, shares, primes, others)) % product for column in residues.T]
    return [t - product if 2 * t > product else t for t in totals]


def largest_roots(polynomial: list[int], wanted: int, scale_bits: int) -> list[tuple[int, int]]:
    """The largest positive roots times 2**``scale_bits``, to within 1, each with its multiplicity.

    All roots must be real. Then the signs of the polynomial moved by a point change exactly as often as
    there are roots beyond the point, which isolates the roots; signs of single values refine them.
    Roots that agree in every digit count as one.
    """
    zeros = next(i for i, c in enumerate(polynomial) if c)
    own = polynomial[zeros:]
    own = [c << scale_bits * (len(own) - 1 - i) for i, c in enumerate(own)]

    def beyond(point: int) -> int:
        moved = own.copy()
        for i in range(len(moved) - 1):
            for j in range(len(moved) - 2, i - 1, -1):
                moved[j] += point * moved[j + 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def positive(point: int) -> bool:
        return reduce(lambda value, c: value * point + c, reversed(own)) > 0

    found: list[tuple[int, int]] = []
    top = 1 << (-own[-2] if len(own) > 1 else 0).bit_length()  # the sum of all roots is a bound
    waiting = [(0, top, len(own) - 1, 0)]
    while waiting and sum(m for _, m in found) < wanted:
        low, high, above_low, above_high = waiting.pop()
        if above_low == above_high:
            continue
        single = above_low - above_high == 1
        sign = positive(high) if single else None
        while single and high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if positive(middle) == sign else (middle, high)
        if high - low == 1:
            found.append((low, above_low - above_high))
            continue
        middle = (low + high) // 2
        above = beyond(middle)
        waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_vectors(matrix: np.ndarray, count: int) -> list[np.ndarray]:
    """``count`` orthonormal vectors (times 2**``DIGITS``) that the nearly singular integer ``matrix`` takes to almost 0.

    One step of inverse iteration each, in fixed-point numbers: the start is chosen after the
    elimination, so that only its upper triangle has to be solved.
    """
    upper, size = matrix.copy(), len(matrix)
    for k in range(size - 1):
        pivot = k + int(np.argmax(np.abs(upper[k:, k])))
        upper[[k, pivot]] = upper[[pivot, k]]
        if upper[k, k]:
            factor = (upper[k + 1:, k] << DIGITS) // upper[k, k]
            upper[k + 1:, k:] -= factor[:, None] * upper[k, k:] >> DIGITS
    starts = np.random.default_rng(5)
    found: list[np.ndarray] = []
    while len(found) < count:
        x = np.zeros(size, object)
        right = [int(v) << 2 * DIGITS for v in starts.integers(1 << 20, 1 << 21, size)]
        for k in range(size - 1, -1, -1):
            x[k] = (right[k] - int(upper[k, k + 1:] @ x[k + 1:])) // (int(upper[k, k]) or 1)
        x = unit(x)
        for _ in range(2):
            for other in found:
                x = x - (other * (int(x @ other) >> DIGITS) >> DIGITS)
            x = unit(x)
        found.append(x)
    return found


def unit(x: np.ndarray) -> np.ndarray:
    x = x << DIGITS
    return (x << DIGITS) // isqrt(int(x @ x))


def principal_components(matrix: np.ndarray, polynomial: list[int], wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``wanted`` largest positive eigenvalues of ``matrix``, and unit eigenvectors as columns.

    ``matrix`` holds Python integers and is positive semidefinite; ``polynomial`` is its characteristic one.
    """
    bits = max(0, DIGITS - int(np.trace(matrix)).bit_length())
    values, vectors = [], []
    for root, copies in largest_roots(polynomial, wanted, bits):
        values += [root / (1 << bits)] * copies
        vectors += null_vectors((matrix << bits) - np.diag(np.full(len(matrix), root, object)), copies)
    columns = np.array([[float(c / (1 << DIGITS)) for c in v] for v in vectors[:wanted]]).reshape(-1, len(matrix)).T
    return np.array(values[:wanted], float), columns
