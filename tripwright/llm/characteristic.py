"""Eigenvalues and eigenvectors of an integer matrix by its exact characteristic polynomial.

The polynomial is computed modulo many primes, each by reducing the matrix to
Hessenberg form, and put together by Chinese remaindering.  For a symmetric
matrix all roots are real, so the sign changes of the shifted polynomial count
the roots beyond any point exactly, and bisection finds them to any precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Bits to which roots are found behind the binary point.
ROOT_BITS = 64
DIGITS = 60


def primes_below(limit: int, product: int) -> list[int]:
    """The largest primes under ``limit`` (2**31 at most) whose product exceeds ``product``."""
    def is_prime(n: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # These bases decide every number below 3.2e9.
        return all(pow(b, odd, n) == 1 or any(pow(b, odd << i, n) == n - 1 for i in range(twos)) for b in (2, 3, 5, 7))

    found, have, n = [], 1, limit - 1 - limit % 2
    while have <= product:
        if is_prime(n):
            found.append(n)
            have *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo the prime ``p``, the constant first."""
    h, d = matrix.astype(np.int64) % p, len(matrix)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        if pivot != k + 1:
            h[[k + 1, pivot]] = h[[pivot, k + 1]]
            h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % p).sum(axis=1)) % p
    # Row k holds the polynomial of the leading k by k block.
    leading = np.zeros((d + 1, d + 1), np.int64)
    leading[0, 0] = 1
    for k in range(d):
        row = -h[k, k] * leading[k] % p
        row[1:] += leading[k, :-1]
        along = np.empty(k, np.int64)
        product = 1
        for i in range(k - 1, -1, -1):
            product = product * int(h[i + 1, i]) % p
            along[i] = product * int(h[i, k]) % p
        leading[k + 1] = (row - (along[:, None] * leading[:k] % p).sum(axis=0)) % p
    return leading[d]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of ``det(x - matrix)``, the constant first, for a positive semidefinite matrix.

    The primes are spread over the tasks; each gives one row of remainders.
    """
    d = len(matrix)
    # No coefficient exceeds the product of (1 + eigenvalue), which is largest when all are equal.
    bound = (2 + sum(matrix[i][i] for i in range(d)) // d) ** d
    primes = primes_below(2**31, 2 * bound)

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column("p").to_pylist():
                reduced = np.array([[x % p for x in row] for row in matrix], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([polynomial_modulo(reduced, p).tolist()])], ["p", "c"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks) \
        .mapInArrow(remainders, "p long, c array<long>").collect()
    modulus = math.prod(primes)
    totals = [0] * (d + 1)
    for p, coefficients in rows:
        others = modulus // p
        unit = others * pow(others, -1, p)
        totals = [t + c * unit for t, c in zip(totals, coefficients)]
    return [t - modulus if t > modulus // 2 else t for t in (t % modulus for t in totals)]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots exceed ``x``, repeated ones counted as often as they occur; all must be real."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += x * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest positive roots in falling order, fewer if there are fewer."""
    d = len(polynomial) - 1
    # The roots of this polynomial are the wanted ones times 2**ROOT_BITS.
    scaled = [c << (ROOT_BITS * (d - i)) for i, c in enumerate(polynomial)]
    top = 1 + max(0, -scaled[d - 1])
    roots = []
    for number in range(1, min(count, roots_above(scaled, 0)) + 1):
        # More than ``low`` has at least ``number`` roots, more than ``high`` has fewer.
        low, high = 0, top
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) >= number else (low, middle)
        top = high
        with localcontext(prec=DIGITS):
            roots.append((Decimal(low) + Decimal("0.5")) / (1 << ROOT_BITS))
    return roots


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination with row pivots over decimals."""
    a, b, d = matrix.copy(), right.copy(), len(right)
    for k in range(d):
        pivot = max(range(k, d), key=lambda i: abs(a[i, k]))
        if pivot != k:
            a[[k, pivot]], b[[k, pivot]] = a[[pivot, k]], b[[pivot, k]]
        factors = a[k + 1:, k] / a[k, k]
        a[k + 1:, k:] -= factors[:, None] * a[k, k:]
        b[k + 1:] -= factors * b[k]
    for k in range(d - 1, -1, -1):
        b[k] = (b[k] - (a[k, k + 1:] * b[k + 1:]).sum()) / a[k, k]
    return b


def eigenvectors(matrix: list[list[int]], roots: list[Decimal]) -> np.ndarray:
    """A unit vector for each root, as rows; vectors of a repeated root are at right angles.

    Next to a root the matrix is all but singular, so solving with it stretches
    the null space and leaves everything else behind.
    """
    with localcontext(prec=DIGITS):
        exact = np.array([[Decimal(x) for x in row] for row in matrix], object)
        unit, found = np.array([[Decimal(int(i == j)) for j in range(len(matrix))] for i in range(len(matrix))], object), []
        for root in roots:
            vector = np.array([Decimal(1 + i * i % 7) for i in range(len(matrix))], object)
            for _ in range(3):
                for known in found:
                    vector = vector - known * (vector * known).sum()
                vector = _solve(exact - unit * root, vector)
                vector = vector / (vector * vector).sum().sqrt()
            for known in found:
                vector = vector - known * (vector * known).sum()
            found.append(vector / (vector * vector).sum().sqrt())
        return np.array(found, object).astype(float).reshape(len(found), len(matrix))
