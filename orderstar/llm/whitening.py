"""Whitening of embeddings by an incremental eigendecomposition.

Entries become integers first (``SCALE`` steps to one, shifted by ``SHIFT``), so that sums are
exact however the rows are spread.  Each task then grows a spectrum of its rows by centred
rank-one updates, and the tasks' spectra are added to each other in the same way, a few at a time.
The resulting eigenvectors are refined by a Rayleigh-Ritz step: the covariance of all rows is
measured along them, and the small matrix found is diagonalised.  A last pass measures the
covariance of the whitened rows and gives its distance from the identity.

Defined cases: vectors that are null, empty or hold null, non-finite or huge entries (2^30 or more)
are left out, and so are those whose length is not the most frequent one (of equally frequent
lengths, the longest); repeated rows count as often as they occur; along a component without any
variance ``whitened`` is null; without vectors the result has no rows.  Work for each
update grows with the cube of the length, which suits lengths up to some hundreds.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.spectra import Spectrum
from orderstar.llm.tables import written

SCALE, SHIFT = 1024, 100_000
HUGE = 2.0**30
MERGED_AT_ONCE = 32
NO_VARIANCE = 1e-12  # of the largest eigenvalue


def integers(vectors: pd.Series) -> np.ndarray:
    """One row of integers for each vector."""
    return np.floor(SCALE * np.stack(vectors.to_numpy()).astype(np.float64)).astype(np.int64) + SHIFT


def usable(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """(vec_id, vector) of the vectors that can be whitened together."""
    sound = F.forall(vec_col, lambda c: F.coalesce(F.abs(c) < HUGE, F.lit(False)))
    rows = df.where(sound).select(F.col(id_col).alias("vec_id"), F.col(vec_col).alias("vector")).where("size(vector) > 0")
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (length["length"] if length else 0))


def gathered(rows: DataFrame, summary: Callable, merge: Callable, label: str):
    """``merge`` over the ``summary`` of each task's batches; None without rows.

    Summaries have a fixed size.  They are stored and merged in groups of neighbours until few
    enough for the driver are left.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = summary(integers(b["vector"]) for b in batches if len(b))
        if found is not None:
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "state": [pickle.dumps(found)]})

    def together(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        states = map(pickle.loads, group.sort_values("part")["state"])
        return pd.DataFrame({"part": [key[0]], "state": [pickle.dumps(reduce(merge, states))]})

    states = written(rows.mapInPandas(each, "part long, state binary"), label)
    while states.count() > MERGED_AT_ONCE:
        groups = states.groupBy(F.floor(F.col("part") / MERGED_AT_ONCE).alias("group"))
        states = written(groups.applyInPandas(together, "part long, state binary"), label)
    found = [pickle.loads(r["state"]) for r in states.orderBy("part").collect()]
    return reduce(merge, found) if found else None


def sums_and_spectrum(blocks: Iterator[np.ndarray]) -> tuple[np.ndarray, Spectrum] | None:
    """Exact sums of all entries, and the spectrum of the rows."""
    sums = spectrum = None
    for block in blocks:
        if spectrum is None:
            sums, spectrum = np.zeros(block.shape[1], np.int64), Spectrum.empty(block.shape[1])
        sums += block.sum(axis=0)
        spectrum.add_rows(block.astype(np.float64))
    return None if spectrum is None else (sums, spectrum)


def joined(a: tuple[np.ndarray, Spectrum], b: tuple[np.ndarray, Spectrum]) -> tuple[np.ndarray, Spectrum]:
    a[1].add_spectrum(b[1])
    return a[0] + b[0], a[1]


def total(parts: Iterator[np.ndarray]) -> np.ndarray | None:
    first = next(parts, None)
    return None if first is None else reduce(np.add, parts, first)


@dataclass
class Whitening:
    rows: int
    sums: np.ndarray
    values: np.ndarray  # variance along each component, falling
    vectors: np.ndarray  # one component in each column

    def scaled_deviations(self, block: np.ndarray) -> np.ndarray:
        """``rows`` times each entry's distance from its mean: integers, without rounding."""
        return block * self.rows - self.sums

    def along(self, block: np.ndarray) -> np.ndarray:
        """Each centred row's length along each component."""
        return self.scaled_deviations(block) / self.rows @ self.vectors

    def covariance(self, rows: DataFrame) -> np.ndarray:
        """The covariance of all rows, measured along the components."""
        scatter = gathered(rows, lambda blocks: total(a.T @ a for a in map(self.along, blocks)), np.add, "covariances")
        return scatter / self.rows

    def refined(self, rows: DataFrame) -> Whitening:
        """A Rayleigh-Ritz step: components that diagonalise the measured covariance."""
        values, turned = np.linalg.eigh(self.covariance(rows))
        return Whitening(self.rows, self.sums, np.maximum(values[::-1], 0), self.vectors @ turned[:, ::-1])

    def first(self, components: int) -> Whitening:
        return Whitening(self.rows, self.sums, self.values[:components], self.vectors[:, :components])

    def spread(self) -> np.ndarray:
        """The standard deviation along each component, not a number where there is none."""
        return np.sqrt(np.where(self.values > NO_VARIANCE * self.values[0], self.values, np.nan))

    def identity_error(self, rows: DataFrame) -> float:
        """The largest distance of the whitened rows' covariance from the identity, over components with variance."""
        spread = self.spread()
        apart = self.covariance(rows) / np.outer(spread, spread) - np.eye(len(spread))
        return float(np.nanmax(np.abs(apart), initial=0))


def fit(rows: DataFrame) -> Whitening | None:
    """The whitening of the column ``vector``; None without rows."""
    found = gathered(rows, sums_and_spectrum, joined, "spectra")
    if found is None:
        return None
    sums, spectrum = found
    basis = np.linalg.qr(spectrum.vectors[:, ::-1])[0]
    return Whitening(spectrum.rows, sums, spectrum.values[::-1] / spectrum.rows, basis).refined(rows)


def squared_lengths(block: np.ndarray) -> np.ndarray:
    """Exact sums of the squares in each row, as text: they can outgrow 64 bits."""
    most = float(np.abs(block).max(initial=0))
    exact = block if most * most * block.shape[1] < 2.0**63 else block.astype(object)
    return (exact * exact).sum(axis=1).astype(str)


def whitened(df: DataFrame, components: int = 8, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """One row for each usable vector and component: (vec_id, component, n, deviation, whitened, explained, identity_error).

    ``deviation`` is the exact sum over all entries of (n times the entry less the sum of its
    column) squared; ``explained`` is the component's share of the whole variance.
    """
    rows = usable(df, id_col, vec_col)
    full = fit(rows)
    if full is None:
        full = Whitening(0, np.zeros(0, np.int64), np.zeros(1), np.zeros((0, 1)))
    shares = (full.values / (full.values.sum() or 1)).tolist()
    kept = full.first(components)
    error = kept.identity_error(rows) if full.rows else 0.0
    spread = kept.spread()

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                block = integers(b["vector"])
                yield pd.DataFrame(
                    {"vec_id": b["vec_id"].array, "deviation": squared_lengths(kept.scaled_deviations(block)), "lengths": list(kept.along(block) / spread)}
                )

    schema = f"vec_id {dict(rows.dtypes)['vec_id']}, deviation string, lengths array<double>"
    each_row = rows.mapInPandas(each, schema).select("vec_id", "deviation", F.posexplode("lengths").alias("place", "whitened"))
    explained = F.array(*(F.lit(s) for s in shares[:components]))
    return each_row.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(full.rows).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        F.nanvl("whitened", F.lit(None)).alias("whitened"),
        explained[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
