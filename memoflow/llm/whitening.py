"""Whitening of embeddings: rotate and scale vectors so that components are uncorrelated.

Entries are first put on a grid (``GRID`` steps per unit), so that sums are exact and
do not depend on the order of rows.  Then

1. one pass gives the number of vectors and the sum of each dimension, a second one
   the scatter of the centred vectors; tasks add up their own rows first,
2. the scatter, as large as one vector squared, is factored by Cholesky's method with
   pivoting,
3. one-sided Jacobi rotations make the columns of the factor orthogonal.  Their squared
   lengths are the eigenvalues of the covariance, their directions the components.

Vectors that are null or empty, or hold null or non-finite entries, are left out, as are
those of another length than most vectors.  Repeated rows count and are returned each
time.  Components without variance are not returned: one vector, or equal ones, give no
rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memoflow.llm.checkpoints import checkpointed

GRID = 1024
COMPONENTS = 8
# Rows turned into matrices at a time.
STEP_ROWS = 4096


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of batches with their last column, lists of equal length, as a matrix."""
    for part in (batch.slice(start, STEP_ROWS) for batch in batches for start in range(0, batch.num_rows, STEP_ROWS)):
        values = part.column(part.num_columns - 1).flatten().to_numpy(zero_copy_only=False)
        yield part, values.reshape(part.num_rows, -1)


def _summed(vectors: DataFrame, centre: np.ndarray | None) -> np.ndarray:
    """Sums over all rows of ``vector``: row 0 is the vectors' sum, or the scatter around ``centre``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, matrix in _matrices(batches):
            total = total + (matrix.sum(axis=0)[None] if centre is None else (matrix - centre).T @ (matrix - centre))
        if not np.isscalar(total):
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["row", "sums"])

    def merge(table: pa.Table) -> pa.Table:
        sums = np.sum([np.asarray(values.values) for values in table.column("sums")], axis=0)
        return pa.table({"row": table.column("row")[:1], "sums": pa.array([sums])})

    schema = f"row int, sums array<{'long' if centre is None else 'double'}>"
    rows = vectors.select("vector").mapInArrow(add_up, schema).groupBy("row").applyInArrow(merge, schema)
    return np.array([row["sums"] for row in rows.orderBy("row").collect()])  # at most one vector squared


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``f`` with ``f @ f.T`` equal to a positive semidefinite matrix; a column per rank."""
    rest = np.diag(matrix).copy()
    limit = len(matrix) * np.finfo(float).eps * rest.max(initial=0)
    factor = np.zeros((len(matrix), 0))
    while factor.shape[1] < len(matrix) and rest.max() > limit:
        pivot = int(rest.argmax())
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(rest[pivot])
        factor = np.column_stack([factor, column])
        rest -= column**2
        rest[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal, longest first."""
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    order = np.arange(len(columns))
    half = len(order) // 2
    for _ in range(60):
        largest = 0.0
        for _ in range(max(len(order) - 1, 0)):  # all pairs meet once, half of all columns at a time
            a, b = order[:half], order[half:][::-1]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(axis=1), (y * y).sum(axis=1), (x * y).sum(axis=1)
            scale = np.sqrt(xx * yy)
            turn = np.abs(xy) > 1e-15 * scale
            largest = max(largest, float((np.abs(xy[turn]) / scale[turn]).max(initial=0)))
            ratio = (yy - xx) / np.where(turn, 2 * xy, 1)
            tangent = np.where(turn, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.sqrt(1 + ratio**2)), 0)
            cosine = 1 / np.sqrt(1 + tangent**2)
            columns[a] = cosine[:, None] * (x - tangent[:, None] * y)
            columns[b] = cosine[:, None] * (y + tangent[:, None] * x)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if largest < 1e-14:
            break
    lengths = (columns**2).sum(axis=1)
    return columns[np.argsort(-lengths, kind="stable")].T


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, largest first, and the unit eigenvectors as columns."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    values = (columns**2).sum(axis=0)
    used = values > len(covariance) * np.finfo(float).eps * values.max(initial=0)
    return values[used], columns[:, used] / np.sqrt(values[used])


def whitened(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", n_components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every vector: (id, component, n, deviation, whitened, explained, identity_error).

    ``n`` is the number of vectors fitted, ``explained`` the component's share of the
    variance, and ``identity_error`` the largest difference between the measured
    covariance of the result and the identity.  ``deviation`` sums the squares of
    ``n * x - S`` over the dimensions, for grid entries x with sum S: a vector's exact
    distance from the mean, null where 64 bits don't hold it.
    """
    vector = F.col(vector_col).cast("array<double>")
    unusable = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(~unusable & (F.size(vector) > 0))
    empty = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = usable.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    if lengths is None:
        return rows.sparkSession.createDataFrame([], empty)
    length, n = lengths
    on_grid = usable.where(F.size("vector") == length).select("id", F.transform("vector", lambda c: F.floor(c * GRID).cast("long")).alias("vector"))

    sums = _summed(on_grid, None)[0]
    covariance = _summed(on_grid, sums / n) / n
    values, directions = components(covariance)
    values, directions = values[:n_components], directions[:, :n_components]
    if not len(values):
        return rows.sparkSession.createDataFrame([], empty)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in _matrices(batches):
            projected = (matrix - sums / n) @ directions / np.sqrt(values)
            # Compare in floating point first: products beyond 64 bits would wrap around.
            rough = ((matrix.astype(float) * n - sums) ** 2).sum(axis=1)
            fits = (rough < 2.0**62) & (np.abs(matrix).max(axis=1) < 2.0**62 / n)
            exact = ((np.where(fits[:, None], matrix, 0) * n - np.where(fits[:, None], sums, 0)) ** 2).sum(axis=1)
            yield pa.record_batch([part.column(0), pa.array(exact, mask=~fits), pa.array(list(projected))], ["id", "deviation", "vector"])

    result = checkpointed(on_grid.mapInArrow(project, "id long, deviation long, vector array<double>"))
    # The mean of the result is zero, since the vectors were centred.
    error = float(np.abs(_summed(result, np.zeros(len(values))) / n - np.eye(len(values))).max())
    shares = F.array(*[F.lit(float(value)) for value in values / np.trace(covariance)])
    long_form = result.select("id", "deviation", F.posexplode("vector").alias("position", "whitened"))
    return long_form.select(
        "id",
        (F.col("position") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("position")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
