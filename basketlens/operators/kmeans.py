"""K-means for one or many fits at once, each carried to an exact fixed point.

A fit is a set of centres over the same table, perhaps on its own subset of the rows and in its own scale.  Every pass reads the
table once and moves the centres of all fits: tasks return sums for each fit and cluster, and only those reach the driver.  A
fit is done when a pass changes no row's cluster.  Every row is then no farther from its own cluster's mean than from any other.

Starting centres come from a sample of distinct rows, by k-means++ with several restarts.  They affect which of the possible
fixed points is found, never whether it is one.  Fewer distinct rows than k give fewer clusters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct rows from which starting centres are chosen, and attempts at it.
SAMPLE, RESTARTS = 4096, 6


@dataclass(frozen=True)
class Fit:
    """Centres in the scale ``(x - mean) / std`` (0 where std is 0), over the rows that have bit ``bit`` set if one is given."""

    centers: np.ndarray
    mean: np.ndarray
    std: np.ndarray
    bit: int | None = None
    wcss: float = 0.0
    sizes: tuple[int, ...] = ()

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.where(self.std > 0, (rows - self.mean) / np.where(self.std > 0, self.std, 1), 0.0)


def distances(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centre, added up column by column over long runs of rows."""
    total = np.zeros((len(centers), len(rows)))
    for values, places in zip(np.ascontiguousarray(rows.T), centers.T):
        total += np.square(values - places[:, None])
    return total.T


def _rows(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(width)], axis=1).astype(float)


def starting_centers(rows: np.ndarray, k: int, seed: int) -> np.ndarray:
    """The best of several k-means++ starts on ``rows``, each improved on them."""
    draw, best = np.random.default_rng(seed), (np.inf, rows[:0])
    for _ in range(RESTARTS):
        centers = rows[[draw.integers(len(rows))]]
        while len(centers) < k and (near := distances(rows, centers).min(axis=1)).sum() > 0:
            centers = np.vstack([centers, rows[draw.choice(len(rows), p=near / near.sum())]])
        label = None
        while label is None or (label != (moved := distances(rows, centers).argmin(axis=1))).any():
            label = distances(rows, centers).argmin(axis=1) if label is None else moved
            centers = np.stack([rows[label == i].mean(axis=0) if (label == i).any() else centers[i] for i in range(len(centers))])
        best = min(best, (distances(rows, centers).min(axis=1).sum(), centers), key=lambda found: found[0])
    return best[1]


def sample_rows(data: DataFrame, cols: Sequence[str], n: int = SAMPLE) -> np.ndarray:
    """Up to ``n`` distinct rows, chosen by a hash of their values."""
    chosen = data.select(*cols).distinct().orderBy(F.xxhash64(*cols), *cols).limit(n).collect()
    return np.array(chosen, float).reshape(-1, len(cols))


def _pass(data: DataFrame, cols: Sequence[str], fits: dict[int, tuple[Fit, np.ndarray | None]], members: str | None) -> dict[int, np.ndarray]:
    """For each fit and cluster: sums of the scaled columns, rows, squared distances, and rows that changed their cluster."""
    width = len(cols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {i: np.zeros((len(fit.centers), width + 3)) for i, (fit, _) in fits.items()}
        for batch in batches:
            every = _rows(batch, width)
            for i, (fit, before) in fits.items():
                held = every if fit.bit is None else every[batch.column(width).to_numpy() >> fit.bit & 1 == 1]
                rows = fit.scaled(held)
                far = distances(rows, fit.centers)
                label = far.argmin(axis=1)
                changed = np.ones(len(rows)) if before is None else label != distances(rows, before).argmin(axis=1)
                columns = [*rows.T, np.ones(len(rows)), far.min(axis=1), changed]
                sums[i] += np.stack([np.bincount(label, column, len(fit.centers)) for column in columns], axis=1)
        for i, found in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([i] * len(found)), pa.array(range(len(found))), *map(pa.array, found.T)], ["fit", "cluster", *names]
            )

    names = [f"s{i}" for i in range(width + 3)]
    schema = "fit long, cluster long, " + ", ".join(f"{n} double" for n in names)
    read = data.select(*cols, *([members] if members else []))
    rows = read.mapInArrow(run, schema).groupBy("fit", "cluster").agg(*[F.sum(n).alias(n) for n in names]).collect()
    out = {i: np.zeros((len(fit.centers), width + 3)) for i, (fit, _) in fits.items()}
    for r in rows:
        out[r.fit][r.cluster] = r[2:]
    return out


def settle(data: DataFrame, cols: Sequence[str], fits: Sequence[Fit], members: str | None = None) -> list[Fit]:
    """Move the centres of all ``fits`` until no row changes its cluster.  Clusters without rows disappear.

    ``data`` is read once a pass, so store it first.  ``members`` names the column of bits that tells the fits' rows apart.
    """
    done, open_fits = list(fits), {i: (fit, None) for i, fit in enumerate(fits)}
    while open_fits:
        found = _pass(data, cols, open_fits, members)
        following = {}
        for i, (fit, _) in open_fits.items():
            rows, far, changed = found[i][:, -3], found[i][:, -2], found[i][:, -1]
            held = rows > 0
            done[i] = replace(fit, centers=fit.centers[held], wcss=float(far.sum()), sizes=tuple(rows[held].astype(int).tolist()))
            if changed.sum() > 0:
                moved = found[i][held, : len(cols)] / rows[held, None]
                following[i] = (replace(fit, centers=moved), fit.centers if held.all() else None)
        open_fits = following
    return done


def with_labels(data: DataFrame, cols: Sequence[str], fit: Fit, out: str) -> DataFrame:
    """Add the number of the nearest centre as ``out``, ties to the lower number; null if a column is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = fit.scaled(_rows(batch.select(list(cols)), len(cols)))
            label = distances(rows, fit.centers).argmin(axis=1) if len(fit.centers) else np.zeros(len(rows))
            labels = pa.array(label, pa.int32(), mask=np.isnan(rows).any(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, labels], [*batch.schema.names, out])

    return data.mapInArrow(run, data.select("*").schema.add(out, "integer"))
