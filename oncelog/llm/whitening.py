"""Whitening of embeddings by the exact spectrum of their scatter matrix.

Vectors are used as whole numbers, ``floor(64 * x)`` of each component, so
their scatter matrix is a matrix of integers, summed without rounding.  Its
characteristic polynomial is worked out modulo many primes, by reducing the
matrix to Hessenberg form, and put together by the Chinese remainder theorem.
All roots of it are real, so the changes of sign in its coefficients, shifted to
a point, count the eigenvalues beyond that point.  That isolates them exactly,
however close they are.  Inverse iteration with some hundred digits then finds
the vector that the matrix, less an eigenvalue, takes to zero.

The driver holds matrices of dimensions by dimensions, never vectors.  This suits
some hundred dimensions.

Vectors that are null or hold a null or non-finite entry are left out; shorter
ones count as ending in zeros.  Vectors that occur several times count once in
the fit, and each row gets its result.  Components without variance are left out,
so fewer than asked for may come back, and none for a single distinct vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncelog.llm.tables import store
from oncelog.sources.tables import read_table

SCALE = 64
COMPONENTS = 16

#: Bits behind the point in eigenvalues and in the vectors' arithmetic.
ROOT_BITS = 128
VECTOR_BITS = 384
#: Sums of products are exact in 53 bits, so larger numbers are added up as Python's integers.
EXACT = 1 << 53
CHUNK_VECTORS = 1000


class Spectrum(NamedTuple):
    """What whitening needs of the ``n`` distinct vectors that it is fitted on."""

    n: int
    sums: list[int]
    #: Eigenvalues of the covariance, falling, and the unit vector of each in a row.
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def whole_vectors(vectors: DataFrame, row_id: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``vec_id, vector``: the usable rows' vectors as whole numbers, all equally long."""
    numbers = F.transform(F.col(column), lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(column).isNotNull() & finite)
    longest = usable.agg(F.max(F.size(column))).first()[0] or 0
    whole = F.transform(numbers, lambda x: F.floor(x * SCALE))
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size(column))
    return usable.select(F.col(row_id).alias("vec_id"), F.concat(whole, padding).alias("vector"))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _products(rows: np.ndarray) -> np.ndarray:
    """The exact sum of the products of each two columns."""
    if float(np.abs(rows.astype(np.float64)).max(initial=0)) ** 2 * len(rows) < EXACT:
        return (rows.T.astype(np.float64) @ rows.astype(np.float64)).astype(np.int64).astype(object)
    return rows.T.astype(object) @ rows.astype(object)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of each column and of the products of each two, for the vectors of one task."""
    total = None
    for batch in batches:
        for at in range(0, batch.num_rows, CHUNK_VECTORS):
            rows = _matrix(batch.column(0).slice(at, CHUNK_VECTORS))
            # A column of ones in front gives the number of vectors and the sums.
            found = _products(np.column_stack([np.ones(len(rows), np.int64), rows]))
            total = found if total is None else total + found
    if total is not None:
        i, j = np.triu_indices(len(total))
        sums = pa.array([str(x) for x in total[i, j]])
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), sums], ["i", "j", "sum"])


def scatter(distinct: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """The number n of vectors, the sums S of their entries, and n² times their covariance, all exact."""
    moments = distinct.select("vector").mapInArrow(_moments, "i long, j long, sum string")
    # As many rows as the matrix has entries.
    rows = moments.groupBy("i", "j").agg(F.sum(F.col("sum").cast("decimal(38)")).alias("sum")).collect()
    found = {(r["i"], r["j"]): int(r["sum"]) for r in rows}
    if not found:
        return 0, [], []
    n, size = found[0, 0], max(j for _, j in found)
    sums = [found[0, j] for j in range(1, size + 1)]
    product = lambda i, j: found[min(i, j) + 1, max(i, j) + 1]
    return n, sums, [[n * product(i, j) - sums[i] * sums[j] for j in range(size)] for i in range(size)]


def _primes(bits: int) -> list[int]:
    """Primes just below 2^31 whose product has more than so many bits."""
    found, number = [], (1 << 31) - 1
    small = [p for p in range(3, 46341, 2) if all(p % q for q in range(3, int(p**0.5) + 1, 2))]
    divisors = np.array(small)
    while 30 * len(found) <= bits:
        if (number % divisors).all():
            found.append(number)
        number -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo a prime below 2^31, highest power last."""
    h, size = matrix.copy() % p, len(matrix)
    for k in range(1, size - 1):
        rows = np.flatnonzero(h[k:, k - 1])
        if not rows.size:
            continue
        pivot = k + rows[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        for row, factor in enumerate(factors.tolist(), k + 1):
            h[:, k] = (h[:, k] + factor * h[:, row] % p) % p
    leading = np.zeros((size + 1, size + 1), np.int64)  # the polynomials of the leading blocks
    leading[0, 0] = 1
    for k in range(size):
        own = np.roll(leading[k], 1) - h[k, k] * leading[k] % p
        below = 1
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % p
            own -= int(h[i, k]) * below % p * leading[i] % p
        leading[k + 1] = own % p
    return leading[size].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The exact coefficients for a matrix of integers, highest power last; tasks share the primes."""
    size = len(matrix)
    # No eigenvalue is larger than the largest sum of a row, nor a coefficient than 2^size products of them.
    largest = max(sum(map(abs, row)) for row in matrix)
    primes = _primes(size * (largest.bit_length() + 1) + 2)
    wide = np.array(matrix, object)

    def modulo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column(0).to_pylist():
                found = polynomial_modulo((wide % p).astype(np.int64), p)
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([found])], ["p", "found"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    shared = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    remainders = {r["p"]: r["found"] for r in shared.mapInArrow(modulo, "p long, found array<long>").collect()}
    modulus, coefficients = 1, [0] * (size + 1)
    for p in primes:
        inverse = pow(modulus, -1, p)
        coefficients = [c + modulus * ((r - c) * inverse % p) for c, r in zip(coefficients, remainders[p])]
        modulus *= p
    return [c - modulus if 2 * c > modulus else c for c in coefficients]


def _roots_above(coefficients: list[int], point: int) -> int:
    """How many roots lie above a point, where all are real: the sign changes after a shift to it."""
    shifted = list(coefficients)
    for k in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, k - 1, -1):
            shifted[i] += point * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int) -> list[int]:
    """The ``count`` largest roots above zero, falling, in units of 2^-ROOT_BITS, repeated as often as they occur.

    The polynomial has integer coefficients, highest power last, and only real roots, none below zero.
    """
    degree = len(coefficients) - 1
    # In these units the roots are so large that whole numbers tell them apart.
    scaled = [c << ROOT_BITS * (degree - k) for k, c in enumerate(coefficients)]
    top = (abs(coefficients[-2]) << ROOT_BITS) + 1  # above their sum

    def value_above(point: int) -> bool:
        total = 0
        for c in reversed(scaled):
            total = total * point + c
        return total > 0

    found: list[int] = []
    # Each range has `above` roots beyond it and `inside` within it.
    ranges = [(0, top, 0, _roots_above(scaled, 0))]
    while ranges and len(found) < count:
        low, high, above, inside = ranges.pop()
        if not inside:
            continue
        if inside == 1:
            # The sign tells on which side of a single root a point is.
            beyond = above % 2 == 0
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if value_above(middle) == beyond else (middle, high)
        if high - low <= 1:
            found += [high] * inside
            continue
        middle = (low + high) // 2
        upper = _roots_above(scaled, middle) - above
        ranges += [(low, middle, above + upper, inside - upper), (middle, high, above, upper)]
    return found[:count]


def _null_vector(matrix: list[list[int]], root: int, found: list[np.ndarray]) -> np.ndarray:
    """The unit vector that the matrix less an eigenvalue takes to zero, at right angles to those ``found``.

    Numbers are integers in units of 2^-VECTOR_BITS, relative to the matrix's largest entry.
    """
    size, bits = len(matrix), VECTOR_BITS
    one = 1 << bits
    largest = max(max(map(abs, row)) for row in matrix)
    a = np.array([[(x << bits) // largest for x in row] for row in matrix], object)
    a[np.diag_indices(size)] -= (root << bits - ROOT_BITS) // largest
    order = np.arange(size)
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        a[k, k] = a[k, k] or 1  # the eigenvalue as exact as these numbers can hold it
        a[k + 1 :, k] = (a[k + 1 :, k] << bits) // a[k, k]
        a[k + 1 :, k + 1 :] -= a[k + 1 :, k, None] * a[k, k + 1 :] >> bits

    def at_right_angles(vector: np.ndarray) -> np.ndarray:
        for other in found:
            vector = vector - ((vector * other).sum() >> bits) * other // one
        length = max(map(abs, vector)) or 1
        vector = np.array([(x << bits) // length for x in vector], object)
        return np.array([(x << bits) // isqrt((vector * vector).sum()) for x in vector], object)

    # Any start that isn't at right angles to the answer will do.
    vector = at_right_angles(np.array([one // (3 + (7 * len(found) + i * i) % 11) for i in range(size)], object))
    for _ in range(3):
        vector = vector[order]
        for k in range(1, size):
            vector[k] -= (a[k, :k] * vector[:k]).sum() >> bits
        for k in range(size - 1, -1, -1):
            vector[k] = ((vector[k] << bits) - (a[k, k + 1 :] * vector[k + 1 :]).sum()) // a[k, k]
        vector = at_right_angles(vector)
    return vector


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Spectrum:
    """The largest components of the distinct whole ``vector``s."""
    n, sums, matrix = scatter(distinct)
    trace = sum(matrix[i][i] for i in range(len(matrix)))
    if not trace:
        return Spectrum(n, sums, np.zeros(0), np.zeros((0, len(sums))), 0.0)
    roots = largest_roots(characteristic_polynomial(distinct.sparkSession, matrix), components)
    found: list[np.ndarray] = []
    for root in roots:
        found.append(_null_vector(matrix, root, found))
    values = np.array([root / (n * n << ROOT_BITS) for root in roots])
    vectors = np.array([[x / (1 << VECTOR_BITS) for x in vector] for vector in found])
    return Spectrum(n, sums, values, vectors, trace / (n * n))


def _centred(rows: np.ndarray, spectrum: Spectrum) -> np.ndarray:
    """n times each vector less the sums: n times its distance from the mean, exact."""
    highest = float(np.abs(rows.astype(np.float64)).max(initial=0)) * spectrum.n + max(map(abs, spectrum.sums))
    kind = np.int64 if highest < 1 << 62 else object
    return rows.astype(kind) * spectrum.n - np.array(spectrum.sums, kind)


def _whitened(centred: np.ndarray, spectrum: Spectrum) -> np.ndarray:
    return (centred / spectrum.n).astype(np.float64) @ spectrum.vectors.T / np.sqrt(spectrum.values)


def identity_error(distinct: DataFrame, spectrum: Spectrum) -> float:
    """The largest difference between the whitened vectors' covariance and the identity."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(spectrum.values), len(spectrum.values)))
        for batch in batches:
            rows = _whitened(_centred(_matrix(batch.column(0)), spectrum), spectrum)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "sum"])

    if not len(spectrum.values):
        return 0.0
    rows = distinct.select("vector").mapInArrow(products, "at long, sum double").groupBy("at").agg(F.sum("sum").alias("sum"))
    size = len(spectrum.values)
    return max(abs(r["sum"] / spectrum.n - (r["at"] % (size + 1) == 0)) for r in rows.collect())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each row and component.

    ``vectors`` has ``vec_id, vector`` as ``whole_vectors`` makes them.
    ``deviation`` is the squared distance of a vector from the mean of the n
    distinct ones, times n², exact.
    """
    distinct = store(vectors.groupBy("vector").agg(F.lit(1).alias("one")).select("vector"), "distinct-vectors")
    spectrum = fit(distinct, components)
    error = identity_error(distinct, spectrum)
    size = len(spectrum.values)
    explained = spectrum.values / (spectrum.trace or 1.0)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows if size else 0, CHUNK_VECTORS):
                part = batch.slice(at, CHUNK_VECTORS)
                centred = _centred(_matrix(part.column(1)), spectrum)
                large = float(np.abs(centred.astype(np.float64)).max(initial=0)) ** 2 * centred.shape[1] >= 1 << 62
                squares = ((centred.astype(object) if large else centred) ** 2).sum(axis=1)
                found = {
                    "vec_id": part.column(0).take(pa.array(np.repeat(np.arange(part.num_rows), size))),
                    "component": pa.array(np.tile(np.arange(1, size + 1), part.num_rows), pa.int32()),
                    "deviation": pa.array([str(x) for x in squares]).take(pa.array(np.repeat(np.arange(part.num_rows), size))),
                    "whitened": pa.array(_whitened(centred, spectrum).ravel()),
                    "explained": pa.array(np.tile(explained, part.num_rows)),
                }
                yield pa.RecordBatch.from_pydict(found)

    kind = vectors.schema["vec_id"].dataType.simpleString()
    columns = f"vec_id {kind}, component int, deviation string, whitened double, explained double"
    return vectors.select("vec_id", "vector").mapInArrow(rows, columns).select(
        "vec_id",
        "component",
        F.lit(spectrum.n).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38)").alias("deviation"),
        "whitened",
        "explained",
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's first components, whitened."""
    found = whiten(store(whole_vectors(read_table(spark, tables_dir, "embeddings")), "vectors"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
