"""Euclidean k-means at scale: many starts in one pass per iteration.

A single MLlib fit costs a few Spark jobs per iteration, so a thousand random
starts one after the other would take far too long.  Instead every start (and,
for stability scores, every feature subset and every k) is a *run*, and one
Spark job advances all active runs by one Lloyd iteration:

* the centres of the active runs (runs x k x d doubles - bounded by the
  parameters, never by the data) are broadcast;
* ``mapInPandas`` assigns each row of a partition to its nearest centre in
  every run with vectorised NumPy and emits only partial sums, counts and
  squared distances per (run, segment) - one small block per partition;
* ``groupBy(run, segment)`` adds the partial sums, and the driver receives
  runs x k rows to form the next centres.

Runs retire as they converge.  A segment that empties keeps its last centre.
The chosen run is then refined to an exact fixed point with built-in column
expressions only (no Python), and customers are labelled in one projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_BUDGET = 200_000  # rows x runs per distance block, so that it stays in the processor's cache
ROWS_AT_ONCE = 4096
EXPRESSION_CENTRES = 16
#: Rows are set aside for as many steps of the latest length, once that way is short.
STEPS_AHEAD = 20
LITTLE = 0.1
#: Starting points drawn at least, however few starts are asked for.
LEAST_POOL = 4096


@dataclass
class Run:
    """One k-means run: k centres over the features selected by ``mask``."""

    run: int
    k: int
    mask: np.ndarray
    centres: np.ndarray
    wss: float = float("inf")
    sizes: np.ndarray | None = None
    iterations: int = 0
    converged: bool = False
    history: list = field(default_factory=list)


def partial_sums(x: np.ndarray, times: np.ndarray, centres: np.ndarray, ks: np.ndarray, masks: np.ndarray):
    """Counts (R x K), sums (R x K x d) and squared distances (R x K) of the rows nearest to each centre of R runs.

    A row counts ``times``.  Masked features and missing centres are 0 in
    ``centres`` (R x K x d); run i has ``ks[i]`` of them.  Ties go to the lower segment.
    """
    r_total, k_max, d = centres.shape
    counts, wss = np.zeros((r_total, k_max)), np.zeros((r_total, k_max))
    sums = np.zeros((r_total, k_max, d))
    squares = np.einsum("rkd,rkd->rk", centres, centres)
    squares[np.arange(k_max)[None, :] >= ks[:, None]] = np.inf
    weighted = np.column_stack((x * times[:, None], times))
    if k_max > EXPRESSION_CENTRES:  # many centres: one run at a time
        for i, k in enumerate(ks):
            distance = squares[i, :k] - 2.0 * (x @ centres[i, :k].T)
            label = distance.argmin(axis=1)
            best = np.maximum(distance[np.arange(len(x)), label] + (x * x) @ masks[i], 0.0)
            sums[i] = np.stack([np.bincount(label, column, k_max) for column in weighted.T[:d]], axis=1)
            counts[i], wss[i] = np.bincount(label, times, k_max), np.bincount(label, best * times, k_max)
        return counts, sums, wss
    step = max(1, CELL_BUDGET // max(1, len(x)))
    for lo in range(0, r_total, step):
        c, own = centres[lo : lo + step], masks[lo : lo + step]
        best = np.full((len(c), len(x)), np.inf)
        label = np.zeros(best.shape, np.int32)
        for j in range(k_max):
            distance = (-2.0 * c[:, j]) @ x.T
            distance += squares[lo : lo + step, j, None]
            closer = distance < best
            np.copyto(best, distance, where=closer)
            np.copyto(label, j, where=closer)
        best += own @ (x * x).T
        np.maximum(best, 0.0, out=best)
        best *= times
        for j in range(k_max):
            member = (label == j).astype(np.float64)
            total = member @ weighted
            sums[lo : lo + step, j], counts[lo : lo + step, j] = total[:, :d], total[:, d]
            wss[lo : lo + step, j] = np.einsum("rb,rb->r", member, best)
    return counts, sums, wss


def packed(runs: list[Run]):
    """The centres (R x K x d, filled up with 0), numbers of centres and masks of the runs as arrays."""
    centres = np.zeros((len(runs), max(r.k for r in runs), len(runs[0].mask)))
    for own, r in zip(centres, runs):
        own[: r.k] = r.centres * r.mask[None, :]
    return centres, np.array([r.k for r in runs]), np.stack([r.mask for r in runs]).astype(np.float64)


def _step_fn(z_cols, runs_b):
    """Partition function: partial sums per (run, segment) for the broadcast runs."""

    def step(batches):
        run_ids, centres, ks, masks = runs_b.value
        totals = None
        for pdf in batches:
            for lo in range(0, len(pdf), ROWS_AT_ONCE):
                x = pdf[z_cols].iloc[lo : lo + ROWS_AT_ONCE].to_numpy(dtype=np.float64)
                found = partial_sums(x, np.ones(len(x)), centres, ks, masks)
                totals = found if totals is None else [total + part for total, part in zip(totals, found)]
        if totals is None:
            return
        counts, sums, wss = totals
        nz = np.nonzero(counts > 0)
        out = {
            "run": np.asarray(run_ids)[nz[0]].astype(np.int64),
            "segment": nz[1].astype(np.int32),
            "n": counts[nz].astype(np.int64),
            "wss": wss[nz],
        }
        for f in range(sums.shape[2]):
            out[f"s{f}"] = sums[:, :, f][nz]
        yield pd.DataFrame(out)

    return step


def _step_schema(d: int) -> T.StructType:
    fields = [
        T.StructField("run", T.LongType()),
        T.StructField("segment", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("wss", T.DoubleType()),
    ]
    fields += [T.StructField(f"s{f}", T.DoubleType()) for f in range(d)]
    return T.StructType(fields)


def lloyd_iteration(points: DataFrame, z_cols, runs: list[Run]):
    """One Lloyd step for ``runs``; returns {run: (counts k, sums k x d, wss k)}."""
    d = len(z_cols)
    shared = points.sparkSession.sparkContext.broadcast(([r.run for r in runs], *packed(runs)))
    try:
        partial = points.mapInPandas(_step_fn(list(z_cols), shared), _step_schema(d))
        totals = partial.groupBy("run", "segment").agg(
            F.sum("n").alias("n"), F.sum("wss").alias("wss"), *[F.sum(f"s{f}").alias(f"s{f}") for f in range(d)]
        )
        rows = totals.collect()
    finally:
        shared.unpersist()
    out = {r.run: (np.zeros(r.k), np.zeros((r.k, d)), np.zeros(r.k)) for r in runs}
    for row in rows:
        n, s, w = out[row["run"]]
        j = row["segment"]
        n[j] = row["n"]
        w[j] = row["wss"]
        s[j] = [row[f"s{f}"] for f in range(d)]
    return out


def _places(r: Run) -> tuple[bytes, bytes]:
    """The same for runs that have the same centres in any order."""
    places = np.round(r.centres, 9) + 0.0
    return r.mask.tobytes(), places[np.lexsort(places.T)].tobytes()


def _different(runs: list[Run], met: list[tuple[Run, Run]]) -> list[Run]:
    """``runs`` without those whose centres are another one's; ``met`` takes these, each with that other one."""
    first: dict[tuple, Run] = {}
    for r in runs:
        other = first.setdefault(_places(r), r)
        if other is not r:
            met.append((r, other))
    return list(first.values())


def advance(step, runs: list[Run], max_iter: int, tol: float) -> list[Run]:
    """Advance every run by ``step(runs)`` until its centres stop moving or ``max_iter`` steps.

    ``step`` returns {run: (counts k, sums k x d, wss k)}.  Runs that meet at the
    same centres go on as one, since all their further steps are the same.
    """
    met: list[tuple[Run, Run]] = []
    active = _different([r for r in runs if not r.converged], met)
    while active:
        stats = step(active)
        still = []
        for r in active:
            n, s, w = stats[r.run]
            new = r.centres.copy()
            filled = n > 0
            new[filled] = s[filled] / n[filled][:, None]
            new = new * r.mask[None, :]
            shift = float(np.max(np.abs(new - r.centres * r.mask[None, :]))) if r.k else 0.0
            r.wss = float(w.sum())
            r.sizes = n.astype(np.int64)
            r.iterations += 1
            r.centres = new
            if shift <= tol or r.iterations >= max_iter:
                r.converged = shift <= tol
            else:
                still.append(r)
        active = _different(still, met)
    for r, other in reversed(met):
        r.centres, r.sizes = other.centres.copy(), other.sizes.copy()
        r.wss, r.iterations, r.converged = other.wss, other.iterations, other.converged
    return runs


def undecided(points: DataFrame, z_cols, runs: list[Run], reach: np.ndarray) -> DataFrame:
    """Rows that may change segment in some run while its centres move by its ``reach`` at most.

    Any other row is nearer to its own centre than to all others by more than twice that.
    """
    cols = list(z_cols)
    shared = points.sparkSession.sparkContext.broadcast((*packed(runs), reach))

    def near_borders(batches):
        centres, ks, masks, reach = shared.value
        for pdf in batches:
            for lo in range(0, len(pdf), ROWS_AT_ONCE):
                rows = pdf.iloc[lo : lo + ROWS_AT_ONCE]
                x, near = rows.to_numpy(dtype=np.float64), np.zeros(len(rows), bool)
                for c, mask, k, r in zip(centres, masks, ks, reach):
                    if k > 1:
                        distance = (c[:k] * c[:k]).sum(axis=1)[:, None] - 2.0 * (c[:k] @ x.T) + (x * x) @ mask
                        first, second = np.sqrt(np.maximum(np.partition(distance, 1, axis=0)[:2], 0.0))
                        near |= second - first <= 2.0 * r + 1e-6
                yield rows[near]

    return points.select(*cols).mapInPandas(near_borders, points.select(*cols).schema)


def run_lloyd(points: DataFrame, z_cols, runs: list[Run], max_iter: int = 100, tol: float = 1e-10):
    """Advance every run on ``points`` until its centres stop moving or ``max_iter`` steps.

    Once centres move little, most rows cannot change segment any more.  Their
    sums are kept, and only the others are looked at until a centre has moved too far.
    """
    before: dict[int, np.ndarray] = {}
    places: dict[int, np.ndarray] = {}  # centres when the rows were chosen
    reach: dict[int, float] = {}
    rest: dict[int, list] = {}
    rows = None

    def moved(r: Run, since: dict[int, np.ndarray]) -> float:
        return float(np.sqrt(((r.centres - since[r.run]) ** 2).sum(axis=1)).max()) if r.run in since else np.inf

    def step(active):
        nonlocal rows
        if rows is not None and all(moved(r, places) <= reach.get(r.run, 0.0) for r in active):
            few = lloyd_iteration(rows, z_cols, active)
            return {r.run: [part + other for part, other in zip(few[r.run], rest[r.run])] for r in active}
        if rows is not None:
            rows.unpersist()
            rows = None
        found = lloyd_iteration(points, z_cols, active)
        ahead = np.array([STEPS_AHEAD * moved(r, before) for r in active])
        before.update({r.run: r.centres for r in active})
        if ahead.max() <= LITTLE:
            rows = undecided(points, z_cols, active, ahead).cache()
            few = lloyd_iteration(rows, z_cols, active)
            for r, far in zip(active, ahead):
                places[r.run], reach[r.run] = r.centres, far
                rest[r.run] = [total - part for total, part in zip(found[r.run], few[r.run])]
        return found

    advance(step, runs, max_iter, tol)
    if rows is not None:
        rows.unpersist()
        last = _different(runs, [])
        # The sums of squares that were kept belong to earlier centres.
        found = lloyd_iteration(points, z_cols, last)
        wss = {_places(r): float(found[r.run][2].sum()) for r in last}
        for r in runs:
            r.wss = wss[_places(r)]
    return runs


def candidate_pool(features: DataFrame, z_cols, seed: int, size: int = LEAST_POOL) -> np.ndarray:
    """``size`` of the distinct feature vectors of all customers, those with the lowest hashes.

    All of them where there are fewer.  Vectors are drawn after removing
    repeats, so many customers with one and the same vector hide no others.
    """
    h = F.xxhash64(F.lit(int(seed)), *z_cols)
    rows = features.select(*z_cols).distinct().orderBy(h, *z_cols).limit(size).collect()
    pool = np.array([[row[c] for c in z_cols] for row in rows], dtype=np.float64)
    return np.unique(pool, axis=0) if len(pool) else pool.reshape(0, len(z_cols))


def count_distinct_points(features: DataFrame, z_cols, at_least: int) -> int:
    """Number of distinct feature vectors, counted up to ``at_least``."""
    return features.select(*z_cols).distinct().limit(at_least).count()


def random_starts(
    pool: np.ndarray, k: int, n_runs: int, seed: int, mask: np.ndarray | None = None, first_run: int = 0
) -> list[Run]:
    """``n_runs`` runs, each started from k distinct pool points chosen at random."""
    d = pool.shape[1]
    mask = np.ones(d) if mask is None else mask
    sub = np.unique(pool * mask[None, :], axis=0)
    if len(sub) < k:
        raise ValueError(f"k = {k} is above the number of distinct points ({len(sub)})")
    rng = np.random.default_rng(seed)
    runs = []
    for i in range(n_runs):
        idx = rng.choice(len(sub), size=k, replace=False)
        runs.append(Run(run=first_run + i, k=k, mask=mask.copy(), centres=sub[idx].copy()))
    return runs


def converge(points: DataFrame, z_cols, runs: list[Run], max_iter: int = 1000) -> list[Run]:
    """Continue the given runs together until each reaches a fixed point.

    Raises an error if one has not after ``max_iter`` steps.
    """
    for r in runs:
        r.converged = False
        r.iterations = 0
    run_lloyd(points, z_cols, runs, max_iter=max_iter)
    if not all(r.converged for r in runs):
        raise RuntimeError(f"k-means has not converged after {max_iter} steps")
    return runs


def farthest_point(points: DataFrame, z_cols, centres: np.ndarray) -> np.ndarray:
    """The point farthest from its nearest centre."""
    rows = points.select(nearest(z_cols, centres)["d2"].alias("_d2"), *z_cols)
    row = rows.orderBy(F.desc("_d2"), *z_cols).first()
    return np.array([row[c] for c in z_cols], dtype=np.float64)


def without_empty_segments(points: DataFrame, z_cols, run: Run) -> Run:
    """Move the centre of each empty segment to the farthest point, and converge again.

    Each move lowers the WSS, so this ends when there are at least k distinct points.
    """
    while not np.all(run.sizes > 0):
        run.centres[np.flatnonzero(run.sizes == 0)[0]] = farthest_point(points, z_cols, run.centres[run.sizes > 0])
        converge(points, z_cols, [run])
    return run


def best_run(runs: list[Run]) -> Run:
    """Lowest WSS among runs without empty segments (any run if none qualifies)."""
    full = [r for r in runs if r.sizes is not None and np.all(r.sizes > 0)]
    pick = full or runs
    return min(pick, key=lambda r: (r.wss, r.run))


# ---------------------------------------------------------------- JVM-side assignment


def squared_distance(z_cols, centre) -> Column:
    expr = None
    for c, v in zip(z_cols, centre):
        term = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        expr = term if expr is None else expr + term
    return expr


def nearest(z_cols, centres, ids=None) -> Column:
    """Struct (d2, segment) of the nearest centre; ties go to the lower segment id."""
    ids = list(range(len(centres))) if ids is None else list(ids)
    return F.array_min(
        F.array(
            *[
                F.struct(squared_distance(z_cols, c).alias("d2"), F.lit(int(s)).alias("segment"))
                for s, c in zip(ids, centres)
            ]
        )
    )


def refine(points: DataFrame, z_cols, centres: np.ndarray, ids, max_rounds: int = 100):
    """Lloyd rounds from ``centres`` until no customer changes segment (at most ``max_rounds``).

    Returns (centres, rounds); the centres are the means of the final members,
    a segment that empties keeps its last centre and ties go to the lower
    segment id.  Rounds run through the batched step with the centres
    broadcast, so no code is regenerated per round.
    """
    order = np.argsort(np.asarray(list(ids)))
    centres = np.asarray(centres, dtype=np.float64)[order]
    run = Run(run=0, k=len(centres), mask=np.ones(len(z_cols)), centres=centres.copy())
    run_lloyd(points, z_cols, [run], max_iter=max_rounds, tol=1e-12)
    back = np.empty_like(run.centres)
    back[order] = run.centres
    return back, run.iterations


def label(points: DataFrame, z_cols, centres, ids, keep=("customer_id",)) -> DataFrame:
    """Nearest centre and the Euclidean distance to it, per row."""
    near = nearest(z_cols, centres, ids)
    return points.select(
        *keep, near["segment"].alias("segment"), F.sqrt(near["d2"]).alias("distance")
    )


def label_many(points: DataFrame, z_cols, centres, ids=None, key: str = "customer_id") -> DataFrame:
    """Nearest centre per row for many centres (vectorised in Arrow batches).

    Column expressions grow with k x d and stop compiling well beyond a few
    dozen centres; here the centres (bounded by the caller's k) are broadcast
    and each batch is labelled with one matrix product.  Ties go to the
    centre listed first.
    """
    centres = np.asarray(centres, dtype=np.float64)
    ids = np.asarray(list(range(len(centres))) if ids is None else list(ids), dtype=np.int64)
    if len(centres) <= EXPRESSION_CENTRES:
        return label(points, z_cols, centres, ids.tolist(), keep=(key,))
    sc = points.sparkSession.sparkContext
    cb = sc.broadcast((centres, ids))
    cols = list(z_cols)

    def assign(batches):
        c, seg = cb.value
        csq = (c * c).sum(axis=1)
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=np.float64)
            d2 = (x * x).sum(axis=1)[:, None] - 2.0 * (x @ c.T) + csq[None, :]
            j = np.argmin(d2, axis=1)
            best = np.maximum(d2[np.arange(len(x)), j], 0.0)
            yield pd.DataFrame({key: pdf[key], "segment": seg[j].astype(np.int32), "distance": np.sqrt(best)})

    schema = T.StructType(
        [
            T.StructField(key, T.StringType()),
            T.StructField("segment", T.IntegerType()),
            T.StructField("distance", T.DoubleType()),
        ]
    )
    return points.select(key, *cols).mapInPandas(assign, schema)


def label_sets(points: DataFrame, z_cols, fits, names, keep=("customer_id",)) -> DataFrame:
    """Labels under several fits in one pass; ``fits`` holds (mask, centres[, group_of]).

    With ``group_of`` a row takes the group of its nearest centre (used for
    micro-clusters merged into segments).

    Masked features are ignored by their fit.  Ties go to the lower segment.
    Output: ``keep`` columns, the z columns and one int label column per name.
    """
    cols = list(z_cols)
    sc = points.sparkSession.sparkContext
    packed = [
        (
            np.asarray(f[0], dtype=np.float64),
            np.asarray(f[1], dtype=np.float64),
            None if len(f) < 3 or f[2] is None else np.asarray(f[2], dtype=np.int64),
        )
        for f in fits
    ]
    fb = sc.broadcast(packed)
    keep = list(keep)

    def assign(batches):
        sets = fb.value
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=np.float64)
            labels = {}
            for name, (mask, c, group_of) in zip(names, sets):
                xm = x * mask[None, :]
                cm = c * mask[None, :]
                d2 = (xm * xm).sum(axis=1)[:, None] - 2.0 * (xm @ cm.T) + (cm * cm).sum(axis=1)[None, :]
                j = np.argmin(d2, axis=1)
                labels[name] = (j if group_of is None else group_of[j]).astype(np.int32)
            yield pd.concat(
                [pdf[keep + cols].reset_index(drop=True), pd.DataFrame(labels)], axis=1
            )

    fields = [f for f in points.schema.fields if f.name in keep + cols]
    fields = [points.schema[c] for c in keep + cols]
    schema = T.StructType(fields + [T.StructField(n, T.IntegerType()) for n in names])
    return points.select(*keep, *cols).mapInPandas(assign, schema)
