"""Linear classifiers on sparse rows, fitted with full-batch L-BFGS.

The objective is ``0.5 * |w|^2 (+ 0.5 * b^2 if the intercept is penalised)
+ C * sum_i loss(y_i * (w . x_i + b))`` with labels ``y`` in {-1, +1}:

* ``logistic``: ``ln(1 + exp(-z))`` (L2 logistic regression);
* ``squared_hinge``: ``max(0, 1 - z)^2`` (L2 linear SVM).

The sparse rows are packed once into blocks of flat arrays, which are persisted for
the whole fit.  Each optimiser step is one distributed pass over the blocks: NumPy
computes their share of the loss and gradient from the broadcast weights, and the
shares are summed in a tree of tasks.  Only the weights (one value per vocabulary
term) and the gradient sums reach the driver.  The L-BFGS update itself is a few
vector operations on model-sized arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOSSES = ("logistic", "squared_hinge")


#: Rows of a block.  A task holds one block at a time.
BLOCK_ROWS = 4096


def _blocks(rows: DataFrame) -> RDD:
    """The rows ``(y, idx, val)`` as tuples of flat arrays: labels, entries per row, indices, values."""
    size = BLOCK_ROWS

    def pack(batches):
        import numpy as np
        import pyarrow as pa
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                idx, val = part.column("idx"), part.column("val")
                lengths = np.diff(idx.offsets.to_numpy()) * idx.is_valid().to_numpy(zero_copy_only=False)
                arrays = [part.column("y").to_numpy(), lengths.astype(np.int32), idx.flatten().to_numpy(), val.flatten().to_numpy()]
                yield pa.RecordBatch.from_pydict({k: pa.array([a.tobytes()], pa.binary()) for k, a in zip("yniv", arrays)})

    def arrays(row):
        import numpy as np
        return tuple(np.frombuffer(data, kind) for data, kind in zip(row, ("f8", "i4", "i4", "f8")))

    typed = rows.select(F.col("y").cast("double").alias("y"), F.col("idx").cast("array<int>").alias("idx"),
                        F.col("val").cast("array<double>").alias("val"))
    return typed.mapInArrow(pack, "y BINARY, n BINARY, i BINARY, v BINARY").rdd.map(arrays)


def _add_curvature(dim: int):
    """Adds a block's squared values by index, and its number of rows, to the sums."""
    def add(sums, block):
        import numpy as np
        y, _, idx, val = block
        sums[:dim] += np.bincount(idx, weights=val * val, minlength=dim)
        sums[dim] += len(y)
        return sums
    return add


def _add_gradient(weights, loss: str, dim: int):
    """Adds a block's gradient, with those of the intercept and its loss at the end, to the sums."""
    def add(sums, block):
        import numpy as np
        y, lengths, idx, val = block
        theta = weights.value
        margin = np.full(len(y), theta[dim])
        filled = lengths > 0
        if len(idx):
            starts = (np.cumsum(lengths) - lengths)[filled]
            margin[filled] += np.add.reduceat(theta[idx] * val, starts)
        z = y * margin
        if loss == "logistic":
            value = np.logaddexp(0.0, -z)
            slope = -y * np.exp(-np.logaddexp(0.0, z))
        else:
            short = np.maximum(0.0, 1.0 - z)
            value = short * short
            slope = -2.0 * y * short
        sums[:dim] += np.bincount(idx, weights=np.repeat(slope, lengths) * val, minlength=dim)
        sums[dim] += slope.sum()
        sums[dim + 1] += value.sum()
        return sums
    return add


@dataclass
class LinearModel:
    weights: np.ndarray
    intercept: float
    loss: str
    iterations: int


def fit_linear(train: DataFrame, dim: int, loss: str = "logistic", C: float = 1.0,
               penalize_intercept: bool = False, max_iter: int = 500, tol: float = 1e-5,
               history: int = 30) -> LinearModel:
    """Fit ``w`` (length ``dim``) and ``b`` on rows ``(y, idx, val)`` with y in {-1, +1}.

    ``train`` is read once.  A fit that does not converge within ``max_iter`` steps raises."""
    if loss not in LOSSES:
        raise ValueError(f"loss must be one of {LOSSES}")
    sc = train.sparkSession.sparkContext
    blocks = _blocks(train).persist(StorageLevel.MEMORY_AND_DISK)

    def evaluate(theta: np.ndarray):
        weights = sc.broadcast(theta)
        try:
            g = blocks.treeAggregate(np.zeros(dim + 2), _add_gradient(weights, loss, dim), np.add)
        finally:
            weights.unpersist()
        w, b = theta[:dim], theta[dim]
        f = C * g[dim + 1] + 0.5 * float(w @ w) + (0.5 * b * b if penalize_intercept else 0.0)
        grad = np.empty(dim + 1)
        grad[:dim] = C * g[:dim] + w
        grad[dim] = C * g[dim] + (b if penalize_intercept else 0.0)
        return f, grad

    # Diagonal of the Hessian at w = 0 (a bound for the squared hinge), used to
    # precondition L-BFGS: TF-IDF columns differ in scale by orders of magnitude.
    sums = blocks.treeAggregate(np.zeros(dim + 1), _add_curvature(dim), np.add)
    curvature = 0.25 if loss == "logistic" else 2.0
    diag = 1.0 + C * curvature * sums
    diag[dim] = C * curvature * max(sums[dim], 1) + (1.0 if penalize_intercept else 0.0)
    theta, iters, ok = _lbfgs(evaluate, np.zeros(dim + 1), max_iter, tol, history, 1.0 / diag)
    blocks.unpersist()
    if not ok:
        raise RuntimeError(f"The {loss} fit has not converged after {iters} steps; allow more with max_iter")
    return LinearModel(theta[:dim].copy(), float(theta[dim]), loss, iters)


def _lbfgs(evaluate, x0: np.ndarray, max_iter: int, tol: float, m: int, inv_diag: np.ndarray | None = None):
    """Limited-memory BFGS with a diagonal initial inverse Hessian ``inv_diag`` and a
    backtracking (Armijo) line search."""
    if inv_diag is None:
        inv_diag = np.ones_like(x0)
    x = x0.copy()
    f, g = evaluate(x)
    g0 = max(np.linalg.norm(g, np.inf), 1e-300)
    s_hist: list[np.ndarray] = []
    y_hist: list[np.ndarray] = []
    for it in range(1, max_iter + 1):
        if np.linalg.norm(g, np.inf) <= tol * max(1.0, g0):
            return x, it - 1, True
        q = g.copy()
        alphas = []
        for s, y in reversed(list(zip(s_hist, y_hist))):
            rho = 1.0 / float(y @ s)
            a = rho * float(s @ q)
            alphas.append((rho, a))
            q -= a * y
        if s_hist:
            yl = y_hist[-1]
            gamma = float(s_hist[-1] @ yl) / float(yl @ (inv_diag * yl))
        else:
            gamma = 1.0
        r = gamma * inv_diag * q
        for (s, y), (rho, a) in zip(zip(s_hist, y_hist), reversed(alphas)):
            bcoef = rho * float(y @ r)
            r += s * (a - bcoef)
        d = -r
        slope = float(g @ d)
        if slope >= 0:
            d = -g
            slope = float(g @ d)
            s_hist.clear()
            y_hist.clear()
        step = 1.0
        while True:
            x_new = x + step * d
            f_new, g_new = evaluate(x_new)
            if f_new <= f + 1e-4 * step * slope or step < 1e-12:
                break
            step *= 0.5
        s = x_new - x
        yv = g_new - g
        if float(s @ yv) > 1e-12 * float(yv @ yv):
            s_hist.append(s)
            y_hist.append(yv)
            if len(s_hist) > m:
                s_hist.pop(0)
                y_hist.pop(0)
        converged = abs(f - f_new) <= 1e-15 * max(abs(f), 1.0)
        x, f, g = x_new, f_new, g_new
        if converged:
            return x, it, True
    return x, max_iter, False
