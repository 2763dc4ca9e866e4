"""Whitened embeddings: principal components found by a Jacobi-Davidson solver.

The covariance matrix is never built.  The solver only asks for its product
with a few vectors, which is one pass over the embeddings: every task centres
its rows, multiplies them and sends back a sum the size of those vectors.

1. Rayleigh-Ritz: the best eigenpairs within a small subspace.
2. Pairs whose residual has reached double precision are locked.
3. For the others, a correction equation, projected away from what is already
   known, is solved roughly by MINRES.  All equations advance together, so one
   pass over the data serves one step of them all.
4. The corrections widen the subspace.
"""

import posixpath
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brigade.session import work_folder

COMPONENTS = 32
LARGEST = 2.0**60  # entries beyond it, once scaled, fit no long
PRECISION = 1e-13  # residual of a finished eigenpair, as a part of the largest eigenvalue
INNER_STEPS = 4  # of MINRES for each correction
MAX_TURNS = 200
ROWS = 4096  # vectors multiplied at once


def fixed_point(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """``floor(scale * c) + offset`` of every entry c, as longs.

    Null if the vector is null or empty, or if an entry is null, not finite or
    too large for a long.
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * scale) < LARGEST, F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def minres(product: Callable, right: np.ndarray, shifts: np.ndarray, project: Callable, steps: int) -> np.ndarray:
    """Rough solutions t of ``P (A - shift) P t = right``, one column each, by ``steps`` steps of MINRES."""
    beta = np.linalg.norm(right, axis=0)
    now, before = right / np.where(beta > 0, beta, 1), np.zeros_like(right)
    solution, way, way_before = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left = beta.copy()
    cos, cos_before, sin, sin_before = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    tiny = np.finfo(float).tiny
    beta = np.zeros_like(beta)
    for _ in range(steps):
        ahead = project(product(now) - shifts * now)
        alpha = np.sum(now * ahead, axis=0)
        ahead -= alpha * now + beta * before
        beta_ahead = np.linalg.norm(ahead, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations.
        raw = cos * alpha - cos_before * sin * beta
        size = np.maximum(np.hypot(raw, beta_ahead), tiny)
        second, third = sin * alpha + cos_before * cos * beta, sin_before * beta
        cos_before, sin_before, cos, sin = cos, sin, raw / size, beta_ahead / size
        way_before, way = way, (now - third * way_before - second * way) / size
        solution += cos * left * way
        left = -sin * left
        before, now, beta = now, ahead / np.where(beta_ahead > 0, beta_ahead, 1), beta_ahead
    return solution


def _new_directions(found: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``found`` adds to the orthonormal ``known``."""
    size = np.linalg.norm(found, axis=0)
    found = found[:, size > 0] / size[size > 0]
    for _ in range(2):  # the second time removes what rounding left
        found = found - known @ (known.T @ found)
        left, sizes, _ = np.linalg.svd(found, full_matrices=False)
        found = left[:, sizes > 1e-10]
    return found


def largest_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies a symmetric matrix without negative eigenvalues by
    the columns it is given.
    """
    wanted = min(wanted, dims)
    random = np.random.default_rng(1)
    block = min(dims, wanted + 4)  # some to spare, so that close eigenvalues aren't locked in the wrong order
    locked, values = np.zeros((dims, 0)), np.zeros(0)
    basis = _new_directions(random.standard_normal((dims, block)), locked)
    image = product(basis)
    for _ in range(MAX_TURNS):
        within = basis.T @ image
        ritz, turn = np.linalg.eigh((within + within.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        missing = wanted - len(values)
        residual = image[:, :missing] - basis[:, :missing] * ritz[:missing]
        residual -= locked @ (locked.T @ residual)
        whole = basis.shape[1] + len(values) == dims
        limit = PRECISION * max([ritz[0], *values[:1]])
        open_ = np.flatnonzero(np.linalg.norm(residual, axis=0) > limit)
        done = missing if whole or not len(open_) else int(open_[0])
        locked, values = np.hstack([locked, basis[:, :done]]), np.concatenate([values, ritz[:done]])
        basis, image, residual, ritz = basis[:, done:], image[:, done:], residual[:, done:], ritz[done:]
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        active = residual.shape[1]
        near = np.hstack([locked, basis[:, :active]])
        project = lambda t, near=near: t - near @ (near.T @ t)
        steps = min(INNER_STEPS, dims - near.shape[1])
        step = minres(product, -project(residual), ritz[:active], project, steps) if steps else residual
        if basis.shape[1] > 4 * block:  # start again from the best part of the subspace
            basis, image = basis[:, : 2 * block], image[:, : 2 * block]
        known = np.hstack([locked, basis])
        fresh = _new_directions(step, known)
        if not fresh.shape[1]:
            fresh = _new_directions(random.standard_normal((dims, min(block, dims - known.shape[1]))), known)
        basis, image = np.hstack([basis, fresh]), np.hstack([image, product(fresh)])
    raise RuntimeError(f"{wanted - len(values)} of {wanted} components did not reach double precision in {MAX_TURNS} turns")


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _summed(vectors: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part(rows)`` over all rows, a flat array; each task sends one row for each cell."""

    def run(batches):
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                own = part(_matrix(batch.column(0).slice(at, ROWS), dims)).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["cell", "value"])

    cells = vectors.select("x").mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(cells, key=lambda r: r["cell"])])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's whitened coordinates on the leading principal components.

    ``vectors`` has the columns vec_id and x (integers, see ``fixed_point``);
    others are ignored.  Returns one row for each vector and component:
    ``vec_id, component`` (from 1, by falling variance), ``n`` (vectors used),
    ``deviation`` (sum over dimensions of ``(n * x - sum of x) ** 2``, exact;
    null where no long holds it), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (how far the covariance of
    the whitened coordinates is from the identity, at most).

    Null vectors, and vectors whose length isn't the most usual one, are left
    out.  Repeated rows and rows without vec_id count like any other.
    Components without variance have no whitened coordinate and no rows, so
    an empty table, a single vector or equal vectors give none.
    """
    spark = vectors.sparkSession
    path = posixpath.join(work_folder(spark, "whitening"), "vectors")
    vectors.select("vec_id", "x", F.size("x").alias("dims")).where("x is not null").write.parquet(path)
    stored = spark.read.parquet(path)
    usual = stored.groupBy("dims").count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims, n = (usual["dims"], usual["count"]) if usual else (1, 0)
    stored = stored.where(F.col("dims") == dims).drop("dims")

    sums = _summed(stored, dims, lambda x: x.sum(0), "long") if n else np.zeros(dims, np.int64)
    base = sums // max(n, 1)
    rest = (sums - n * base) / max(n, 1)
    centred = lambda x: (x - base) - rest  # near zero before anything is rounded
    spread = _summed(stored, dims, lambda x: np.square(centred(x)).sum(0)).sum() / n if n else 0.0

    def product(u: np.ndarray) -> np.ndarray:
        def part(x):
            c = centred(x)
            return c.T @ (c @ u)

        return _summed(stored, dims, part).reshape(u.shape) / n

    values, axes = largest_eigenpairs(product, dims, components) if spread > 0 else (np.zeros(0), np.zeros((dims, 0)))
    kept = int(np.sum(values > dims * PRECISION * spread))
    values, axes = values[:kept], axes[:, :kept]
    axes = axes * np.where(axes[np.abs(axes).argmax(0), np.arange(kept)] < 0, -1, 1)
    scaled = axes / np.sqrt(values)

    def products_of_coordinates(x):
        w = centred(x) @ scaled
        return w.T @ w

    error = float(np.abs(_summed(stored, dims, products_of_coordinates).reshape(kept, kept) / n - np.eye(kept)).max()) if kept else 0.0

    def coordinates(batches):
        numbers = np.arange(1, kept + 1, dtype=np.int32)
        for batch in batches:
            for at in range(0, batch.num_rows if kept else 0, ROWS):
                part = batch.slice(at, ROWS)
                x, rows = _matrix(part.column(1), dims), part.num_rows
                off = n * (x - base) - (sums - n * base)
                exact, size = np.square(off).sum(1), np.square(off.astype(float)).sum(1)
                deviation = pa.array(exact, mask=size > 9.2e18).take(pa.array(np.repeat(np.arange(rows), kept)))
                ids = part.column(0).take(pa.array(np.repeat(np.arange(rows), kept)))
                columns = [ids, np.tile(numbers, rows), deviation, (centred(x) @ scaled).ravel(), np.tile(values / spread, rows)]
                yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["vec_id", "component", "deviation", "whitened", "explained"])

    kind = stored.schema["vec_id"].dataType.simpleString()
    found = stored.select("vec_id", "x").mapInArrow(coordinates, f"vec_id {kind}, component int, deviation long, whitened double, explained double")
    return found.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
