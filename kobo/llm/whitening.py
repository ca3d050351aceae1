"""Whiten embeddings: uncorrelated components of equal variance, the strongest first.

The strongest eigenvectors of the covariance are found without ever forming the vectors' matrix
in one place. What goes round is a thin block Q of twice as many columns as components wanted:

1. One pass over the vectors gives the centred product XᵀXQ; each task adds up its own rows.
2. A Chebyshev polynomial of such products damps the part of the spectrum that isn't wanted.
   Its recurrence needs one pass a degree. A few Lanczos steps with a narrow block show where
   the spectrum begins, which makes the damped interval short and the damping strong.
3. QR makes the block orthonormal again, and Rayleigh-Ritz turns it into estimates.

The rounds end when every wanted estimate is certified: its residual is as small as rounding.
The driver holds only blocks of (dimensions x columns).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.llm.text import stored
from kobo.llm.vectors import in_steps, sound
from kobo.session import ship_package

#: Degree of the filter polynomial: passes in each round.
DEGREE = 5
#: Columns and steps of the search for the spectrum's lower end.
PROBES, PROBE_STEPS = 4, 4
#: Residuals, as a share of the largest eigenvalue, that certify an eigenvector.
CERTIFIED, ROUNDS = 1e-12, 200
#: Eigenvalues below this share of the largest are rounding errors of zero.
NO_VARIANCE = 1e-11
#: Partial sums that the driver takes from tasks; more are added up by tasks first.
PARTS = 64


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


class Fit:
    """Distinct vectors of whole numbers whose covariance is wanted."""

    def __init__(self, vectors: DataFrame, width: int):
        self.rows = stored(vectors.select("vector").distinct(), "whitening-fit")
        self.width = width
        sums = self._summed(lambda x: np.vstack([x.sum(axis=0), np.full(width, len(x))]), (2, width), np.int64)
        self.sums, self.n = sums[0], int(sums[1, 0])

    def _summed(self, each: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind=np.float64) -> np.ndarray:
        """``each(vectors)`` added up over all vectors."""
        width = self.width

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape, kind)
            for batch in batches:
                total += each(_matrix(batch.column("vector"), width))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

        def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape, kind)
            for batch in batches:
                for part in batch.column("part").to_pylist():
                    total += np.frombuffer(part, kind).reshape(shape)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

        parts = self.rows.mapInArrow(partial, "part binary")
        if self.rows.rdd.getNumPartitions() > PARTS:
            parts = parts.repartition(PARTS).mapInArrow(together, "part binary")
        return sum((np.frombuffer(r.part, kind).reshape(shape) for r in parts.collect()), np.zeros(shape, kind))

    def centred(self) -> Callable[[np.ndarray], np.ndarray]:
        """Takes the mean off vectors: its whole part exactly, then the small rest."""
        whole, rest = self.sums // self.n, (self.sums % self.n) / self.n
        return lambda x: (x - whole) - rest

    def times(self, block: np.ndarray) -> np.ndarray:
        """The covariance times ``block``, in one pass."""
        centred = self.centred()

        def each(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ block)

        return self._summed(each, block.shape) / self.n

    def variance(self) -> float:
        """The covariance's trace."""
        centred = self.centred()
        return float(self._summed(lambda x: np.square(centred(x)).sum(axis=0), (self.width,)).sum()) / self.n

    def identity_error(self, whiten: np.ndarray) -> float:
        """How far the covariance of the vectors times ``whiten`` is from the identity, at most."""
        centred, k = self.centred(), whiten.shape[1]

        def each(x: np.ndarray) -> np.ndarray:
            w = centred(x) @ whiten
            return w.T @ w

        return float(np.abs(self._summed(each, (k, k)) / self.n - np.eye(k)).max(initial=0))


def _lower_end(times: Callable[[np.ndarray], np.ndarray], width: int, rng: np.random.Generator) -> float:
    """A value that the smallest eigenvalue hardly falls below, from block Lanczos steps."""
    basis = np.linalg.qr(rng.standard_normal((width, min(PROBES, width))))[0]
    image = times(basis)
    for _ in range(PROBE_STEPS - 1):
        if basis.shape[1] + PROBES > width:
            break
        new = image[:, -PROBES:]
        for _ in range(2):
            new = new - basis @ (basis.T @ new)
        new = np.linalg.qr(new)[0]
        basis, image = np.hstack([basis, new]), np.hstack([image, times(new)])
    values, vectors = np.linalg.eigh(basis.T @ image)
    u = vectors[:, 0]
    return max(0.0, values[0] - float(np.linalg.norm(image @ u - values[0] * (basis @ u))))


def strongest(times: Callable[[np.ndarray], np.ndarray], width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors as columns.

    ``times`` multiplies a block with the matrix, which has no negative eigenvalues.
    """
    rng = np.random.default_rng(0)
    count = min(count, width)
    columns = min(2 * count, width)
    lower = _lower_end(times, width, rng) if columns < width else 0.0
    q = np.linalg.qr(rng.standard_normal((width, columns)))[0]
    for _ in range(ROUNDS):
        image = times(q)
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        top = max(values[0], np.finfo(float).tiny)
        residuals = np.linalg.norm(image - q * values, axis=0)[:count]
        if residuals.max() <= CERTIFIED * top:
            return values[:count], q[:, :count]
        # Damped is what lies between the spectrum's lower end and the weakest estimate.
        high = max(values[-1], 1e-6 * top)
        low = min(lower, high / 2) if lower >= high else lower
        middle, half = (high + low) / 2, (high - low) / 2
        first = scale = half / (top - middle)
        before, now = q, (image - middle * q) * (scale / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            before, now = now, (times(now) - middle * now) * (2 * following / half) - scale * following * before
            scale = following
        q = np.linalg.qr(now)[0]
    raise ArithmeticError(f"no certified eigenvectors after {ROUNDS} rounds")


_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Every vector's strongest whitened components, one row for each.

    ``vectors`` has vec_id and vector, an array of whole numbers (array<long>) without nulls. Repeated
    vectors count once for the mean and the covariance, and each gets its own result. ``n`` is
    how many vectors were counted, ``deviation`` the squared distance from their mean times n²,
    exact, or null if a long can't hold it, ``explained`` the component's share of the variance
    and ``identity_error`` how far the whitened covariance is from the identity. Null and empty
    vectors, and those of another length than most, are left out. Without variance there is
    nothing to scale, so such components are missing; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.select("vec_id", "vector").where(F.size("vector") > 0)
    widths = vectors.groupBy(F.size("vector").alias("width")).count()
    common = widths.orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], _RESULT)
    width = common["width"]
    vectors = vectors.where(F.size("vector") == width)
    fit = Fit(vectors, width)
    values, directions = strongest(fit.times, width, components)
    real = values > NO_VARIANCE * max(values[0], np.finfo(float).tiny)
    values, directions = values[real], directions[:, real]
    scaled = directions / np.sqrt(values)
    count, n, sums, centred = len(values), fit.n, fit.sums, fit.centred()
    explained = values / fit.variance() if count else values
    error = fit.identity_error(scaled)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            apart = n * x - sums
            too_large = np.square(n * centred(x)).sum(axis=1) >= 2.0**62
            deviation = np.where(too_large, 0, np.square(apart).sum(axis=1))

            def each(values: np.ndarray) -> np.ndarray:
                return np.repeat(values, count)

            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").cast(pa.int64()).take(pa.array(each(np.arange(len(x))))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array(np.full(len(x) * count, n)),
                pa.array(each(deviation), mask=each(too_large)), pa.array((centred(x) @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * count, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, _RESULT)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 16 strongest whitened components of every sound embedding, taken in steps of 1/64."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    return whiten(rows.where(sound("embedding")).select("vec_id", in_steps("embedding", 64, 1_000_000).alias("vector")))
