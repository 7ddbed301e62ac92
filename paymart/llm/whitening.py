"""Whiten embeddings: turn them into uncorrelated components of variance one.

The centred vectors X are orthogonalised by shifted Cholesky QR. One pass over the rows
sums their products into a small Gram matrix; its Cholesky factor R makes the rows of
X R^-1 nearly orthonormal. Passes over those rows, with the factor applied by solving
triangular systems, repeat this until rounding is all that is left. A small shift keeps
the first factor defined however unevenly the vectors spread. The product of the factors
is the R of X = QR, and its singular value decomposition gives the components. Working on
R avoids the loss of digits that squaring the data would cost.

Only matrices of the vectors' dimension leave the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from paymart.session import unique_location

ROWS = 4096


@dataclass
class Whitening:
    """``count`` vectors with entry sums ``sums``, exact for integers. Component k is the
    column k of ``axes``, with ``variances[k]`` falling; ``error`` is the largest entry by
    which the covariance of the whitened vectors differs from the identity."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    error: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        if rows.dtype == np.int64:
            return (rows * self.count - self.sums) / self.count
        return rows - self.sums / self.count


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, size)


def _row_sums(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up equal ``row`` numbers, which come next to each other."""
    held, total = None, None
    for batch in parts:
        values = _rows(batch.column("entries"), len(batch.column("entries")[0])) \
            if batch.num_rows else ()
        for row, entries in zip(batch.column("row").to_pylist(), values):
            if row == held:
                total = total + entries
            else:
                if held is not None:
                    yield _matrix_rows([held], total[None])
                held, total = row, entries
    if held is not None:
        yield _matrix_rows([held], total[None])


def _matrix_rows(rows: list[int], matrix: np.ndarray) -> pa.RecordBatch:
    cuts = np.arange(len(rows) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.RecordBatch.from_arrays(
        [pa.array(rows, pa.int32()), pa.ListArray.from_arrays(cuts, pa.array(matrix.ravel()))],
        ["row", "entries"])


def _summed(vectors: DataFrame, size: int, part: Callable, kind: str) -> np.ndarray:
    """The sum over all rows of ``part``, a matrix for each block of rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = _rows(batch.column("vector"), size)
            for at in range(0, len(rows), ROWS):
                found = part(rows[at:at + ROWS])
                total = found if total is None else total + found
        if total is not None:
            yield _matrix_rows(list(range(len(total))), total)

    schema = f"row int, entries array<{kind}>"
    summed = (vectors.mapInArrow(add, schema).repartition("row").sortWithinPartitions("row")
              .mapInArrow(_row_sums, schema).toArrow().sort_by("row"))
    return _rows(summed["entries"].combine_chunks(), size)


def complete(vector: Column | str) -> Column:
    """Whether a vector and all its entries are there and finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x)
                                          | F.abs(x.cast("double")).eqNullSafe(float("inf")))


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit on the column ``vector`` (array of long or double) of ``vectors``.

    Repeated vectors count once, so copies do not pull the components towards them. The
    distinct ones are stored in the shared folder, as they are read once for each pass.
    Incomplete vectors are left out, and so are those of another length than the most
    frequent one. Directions without variance get no component. None without any vector.
    """
    folder = unique_location(vectors.sparkSession, "vectors")
    vectors.select("vector").where(complete("vector")).distinct().write.parquet(folder)
    vectors = vectors.sparkSession.read.parquet(folder)
    size = (vectors.groupBy(F.size("vector").alias("size")).count().where("size > 0")
            .orderBy(F.desc("count"), "size").first())
    if size is None:
        return None
    size, count = size
    vectors = vectors.where(F.size("vector") == size)
    kind = vectors.schema["vector"].dataType.elementType.simpleString()
    sums = _summed(vectors, size, lambda rows: rows.sum(axis=0)[None], kind)[0]
    model = Whitening(count, sums, np.eye(size), np.ones(size), 0.0, 0.0)

    factor, spread = np.eye(size), 0.0
    for step in range(3):
        gram = _summed(vectors, size, _gram(lambda rows, r=factor: np.linalg.solve(
            r.T, model.centred(rows).T).T), "double")
        if step == 0:
            spread = float(np.trace(gram))
        shift = 11 * (count * size + size * (size + 1)) * 2.0 ** -53 * np.trace(gram)
        factor = _cholesky(gram, min(shift, 0.01 * np.trace(gram) / size), step == 0) @ factor
        if not spread:
            break
    _, values, axes = np.linalg.svd(factor)
    some = values ** 2 > spread * size * 2.0 ** -44
    some &= spread > 0
    model.axes, model.variances = axes[some].T, values[some] ** 2 / count
    model.total_variance = spread / count
    if some.any():
        width = int(some.sum())
        white = _summed(vectors, size, _padded(_gram(lambda rows: whitened(model, rows)), size),
                        "double")[:width, :width] / count
        model.error = float(np.abs(white - np.eye(width)).max())
    return model


def _gram(turn: Callable) -> Callable:
    def products(rows: np.ndarray) -> np.ndarray:
        turned = turn(rows)
        return turned.T @ turned
    return products


def _padded(part: Callable, size: int) -> Callable:
    def pad(rows: np.ndarray) -> np.ndarray:
        found = part(rows)
        return np.pad(found, (0, size - len(found)))
    return pad


def _cholesky(gram: np.ndarray, shift: float, shifted: bool) -> np.ndarray:
    """The upper factor R with R'R = gram. The shift is added at first, and later only if the
    matrix is singular to rounding, as with entries that never vary."""
    plain = np.eye(len(gram))
    if not np.trace(gram):
        return plain
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + shift * plain).T


def whitened(model: Whitening, rows: np.ndarray) -> np.ndarray:
    return model.centred(rows) @ model.axes / np.sqrt(model.variances)


def whiten(model: Whitening, vector: Column | str, components: int | None = None) -> Column:
    """The first components of a vector, as an array of doubles; null for an incomplete vector
    or one of another length than the model's."""
    size = len(model.sums)
    part = Whitening(model.count, model.sums, model.axes[:, :components],
                     model.variances[:components], model.total_variance, model.error)

    def turn(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            blocks = [whitened(part, _rows(column.slice(at, ROWS), size))
                      for at in range(0, len(column), ROWS)]
            values = np.concatenate(blocks) if blocks else np.zeros((0, part.axes.shape[1]))
            cuts = np.arange(len(column) + 1, dtype=np.int32) * values.shape[1]
            yield pa.ListArray.from_arrays(cuts, pa.array(values.ravel()))

    vector = F.col(vector) if isinstance(vector, str) else vector
    fits = (F.size(vector) == size) & complete(vector)
    zero = F.array_repeat(F.lit(0), size).cast(f"array<{_kind(model)}>")
    usable = F.coalesce(fits, F.lit(False))
    return F.when(usable, F.arrow_udf(turn, "array<double>")(F.when(usable, vector)
                                                            .otherwise(zero)))


def _kind(model: Whitening) -> str:
    return "bigint" if model.sums.dtype == np.int64 else "double"
