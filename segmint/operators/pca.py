"""Principal components of the standardized features.

The d x d covariance matrix is one aggregation (``covar_samp`` per pair of
columns); its eigen-decomposition is a d x d problem solved on the driver;
the scores are a narrow projection with literal loadings.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def covariance(features: DataFrame, cols) -> tuple[np.ndarray, np.ndarray]:
    d = len(cols)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    row = features.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs],
    ).first()
    mean = np.array([row[f"m{i}"] for i in range(d)], dtype=np.float64)
    cov = np.zeros((d, d))
    for i, j in pairs:
        v = row[f"c{i}_{j}"]
        cov[i, j] = cov[j, i] = 0.0 if v is None else v
    return mean, cov


def principal_axes(cov: np.ndarray, n_components: int = 2):
    """Top eigenvectors (each signed so its largest-magnitude loading is positive)."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    check = min(len(vals), n_components + 1)
    scale = max(abs(vals[0]), 1e-300)
    for a in range(check - 1):
        if abs(vals[a] - vals[a + 1]) <= 1e-9 * scale:
            raise ValueError("principal components are not unique: leading eigenvalues coincide")
    axes = vecs[:, :n_components].copy()
    for a in range(n_components):
        if axes[np.argmax(np.abs(axes[:, a])), a] < 0:
            axes[:, a] = -axes[:, a]
    total = float(np.sum(np.clip(vals, 0.0, None)))
    explained = [100.0 * float(vals[a]) / total for a in range(n_components)]
    return axes, explained


def project(features: DataFrame, cols, mean, axes, key="customer_id", names=("pc1", "pc2")):
    out = [F.col(key)]
    for a, name in enumerate(names):
        expr = None
        for i, c in enumerate(cols):
            term = (F.col(c) - F.lit(float(mean[i]))) * F.lit(float(axes[i, a]))
            expr = term if expr is None else expr + term
        out.append(expr.alias(name))
    return features.select(*out)
