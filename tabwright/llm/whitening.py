"""Whitening of vectors by spectral divide and conquer.

Tasks add up the vectors' sums and then the products of what is left after
the mean is taken off. The covariance, as wide as a vector, is split on the
driver: the polar factor of the covariance less a shift, found by the
dynamically weighted Halley iteration, tells the directions above the shift
from those below. Both subspaces are split again, until each is one
component. The components are sent to all tasks, which project the vectors.

Numbers are first laid on a grid, so sums and distances are exact.

Defined cases: vectors that are null, of another length than most, hold
null or non-finite numbers, or numbers that the grid can't hold take no part;
repeated rows count each time; components without variance have no
whitened values and are left out; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.storage import store

SCALE, SHIFT = 1024, 100_000


def polar_factor(a: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: +1 for directions stretched upwards, -1 for the others."""
    x, low = a / np.linalg.norm(a), np.finfo(float).eps
    eye = np.eye(len(a))
    for _ in range(rounds):
        # Weights that lift the smallest singular value, ``low`` at least, as far as a step can.
        d = np.cbrt(4 * (1 - low**2) / low**4)
        wa = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, eye]))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[: len(a)] @ q[len(a) :].T
        new = (new + new.T) / 2
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
        done = np.linalg.norm(new - x) < 1e-14 * len(a) and low > 1 - 1e-12
        x = new
        if done:
            break
    return x


def _halves(a: np.ndarray, error: float, random: np.random.Generator) -> tuple[np.ndarray, int] | None:
    """A turned basis whose first vectors span the larger eigenvalues' space, and how many these are.

    A shift that hits an eigenvalue tells nothing about its side, so others are tried.
    """
    spread, middle = np.ptp(np.diag(a)), np.median(np.diag(a))
    width, eye = max(spread, np.linalg.norm(a - middle * np.eye(len(a)))), np.eye(len(a))
    for turn in range(40):
        shift = middle + (0 if turn == 0 else random.uniform(-width, width) / 2 ** (turn % 8))
        above = (polar_factor(a - shift * eye) + eye) / 2
        rank = round(np.trace(above))
        if not 0 < rank < len(a):
            continue
        basis = np.hstack([above @ random.normal(size=(len(a), rank)), (eye - above) @ random.normal(size=(len(a), len(a) - rank))])
        for _ in range(3):
            # Each pass projects anew, so the spaces are as exact as the projectors.
            first, second = np.linalg.qr(above @ basis[:, :rank])[0], np.linalg.qr((eye - above) @ basis[:, rank:])[0]
            basis = np.hstack([first, second])
        basis = np.linalg.qr(basis)[0]
        if np.linalg.norm(basis[:, :rank].T @ a @ basis[:, rank:]) <= error:
            return basis, rank
    return None


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and their unit eigenvectors as columns."""
    random = np.random.default_rng(0)
    scale = np.linalg.norm(covariance)

    def split(a: np.ndarray) -> np.ndarray:
        a = (a + a.T) / 2
        away = a - np.trace(a) / len(a) * np.eye(len(a))
        # Equal eigenvalues: any basis of the space will do.
        if len(a) == 1 or np.linalg.norm(away) <= 1e-15 * len(a) * scale:
            return np.eye(len(a))
        found = _halves(a, 1e-14 * len(covariance) * scale, random)
        if found is None:
            return np.eye(len(a))
        basis, rank = found
        upper, lower = basis[:, :rank], basis[:, rank:]
        return np.hstack([upper @ split(upper.T @ a @ upper), lower @ split(lower.T @ a @ lower)])

    vectors = split(covariance)
    values = np.einsum("ij,ik,kj->j", vectors, covariance, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _sum_of_products(rows: DataFrame, column: str, centre: np.ndarray) -> np.ndarray:
    """The sum over all rows of the products of each two numbers of a vector, less their centre."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(centre), len(centre)))
        for b in batches:
            away = np.stack(b[column].to_list()) - centre
            total += away.T @ away
        yield pd.DataFrame({"i": np.arange(len(centre)), "row": list(total)})

    found = rows.select(column).mapInPandas(work, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "v"))
    out = np.zeros((len(centre), len(centre)))
    for i, j, v in found.groupBy("i", "j").agg(F.sum("v")).collect():
        out[i, j] = v
    return out


def on_grid(vector: str) -> Column:
    """The vector's numbers as whole ones."""
    return F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * SCALE) + SHIFT)


def whitened(vectors: DataFrame, most: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) for each vector and component up to ``most``."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= float(1 << 40))
    rows = vectors.filter(F.col(vector).isNotNull() & ~F.exists(vector, odd) & (F.size(vector) > 0)).select(F.col(key).alias("key"), on_grid(vector).alias("x"))
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = store(rows.filter(F.size("x") == (usual["size"] if usual else 0)), "grid_vectors")
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"key {kind}, component int, n long, deviation long, whitened double, explained double"
    nothing = rows.sparkSession.createDataFrame([], f"{schema}, identity_error double").withColumnRenamed("key", key)
    if usual is None:
        return nothing
    n, width = usual["count"], usual["size"]
    sums = rows.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("s"))
    sums = [int(r["s"]) for r in sums.orderBy("i").collect()]
    mean = np.array([s / n for s in sums])
    covariance = _sum_of_products(rows, "x", mean) / n
    values, axes = components(covariance)
    count = int((values[:most] > 1e-12 * np.trace(covariance)).sum())
    if not count:
        return nothing
    values, axes, explained = values[:count], axes[:, :count], values[:count] / np.trace(covariance)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"key": b["key"], "deviation": b["deviation"], "w": list((np.stack(b["x"].to_list()) - mean) @ axes / np.sqrt(values))})

    away = F.zip_with("x", F.array(*[F.lit(str(s)).cast("decimal(38,0)") for s in sums]), lambda x, s: (x * F.lit(n).cast("decimal(20,0)") - s).cast("decimal(18,0)"))
    deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    done = rows.select("key", deviation.cast("long").alias("deviation"), "x").mapInPandas(project, f"key {kind}, deviation long, w array<double>")
    done = store(done, "whitened")
    centre = np.array([done.agg(*[F.avg(F.col("w")[i]) for i in range(count)]).first()]).ravel()
    error = float(np.abs(_sum_of_products(done, "w", centre) / n - np.eye(count)).max(initial=0))
    each = done.select("key", "deviation", F.posexplode("w").alias("i", "whitened"))
    return each.select(
        F.col("key").alias(key),
        (F.col("i") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*[F.lit(float(e)) for e in explained]), F.col("i") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
