import math

import numpy as np
import pytest

from orderstar.llm import whitening
from orderstar.llm.spectra import Spectrum


def agrees(spectrum, rows):
    """Whether a spectrum equals the decomposition of the rows' scatter."""
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    most = max(np.abs(scatter).max(), 1e-300)
    rebuilt = spectrum.vectors * spectrum.values @ spectrum.vectors.T
    return (
        spectrum.rows == len(rows)
        and np.abs(rebuilt - scatter).max() < 1e-11 * most
        and np.abs(spectrum.vectors.T @ spectrum.vectors - np.eye(rows.shape[1])).max() < 1e-11
    )


rng = np.random.default_rng(4)
CASES = {
    "spread": rng.normal(size=(300, 12)) * np.geomspace(1e-3, 1e3, 12) + 1e5,
    "one row": rng.normal(size=(1, 5)),
    "copies": np.repeat(rng.normal(size=(3, 9)), 80, axis=0),
    "equal variances": np.vstack([np.eye(7), -np.eye(7)]) * 3,
    "constant": np.ones((40, 4)),
    "bits": rng.integers(0, 2, (200, 6)).astype(float),
    "one dimension": rng.normal(size=(50, 1)),
}


@pytest.mark.parametrize("name", CASES)
def test_updates_row_by_row_and_by_parts_give_the_decomposition(name):
    rows = CASES[name]
    single, joined = Spectrum.empty(rows.shape[1]), Spectrum.empty(rows.shape[1])
    for row in rows:
        single.add_row(row)
    for i in range(0, len(rows), 37):
        part = Spectrum.empty(rows.shape[1])
        part.add_rows(rows[i : i + 37])
        joined.add_spectrum(part)
    assert agrees(single, rows) and agrees(joined, rows)


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int, component string")


def test_whitened_rows_equal_a_direct_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED_AT_ONCE", 2)
    kept = [(i, [float(v) for v in rng.normal(size=6) * [5, 4, 3, 2, 1, 0.5]]) for i in range(150)]
    kept += [(7, kept[7][1]), (None, kept[8][1])] + [(1000, kept[0][1])] * 80
    dropped = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [1e30] * 6, [1.0, 2.0]]
    rows = [(i, v, 1, "x") for i, v in kept] + [(2000 + i, v, 1, "x") for i, v in enumerate(dropped)]
    got = whitening.whitened(table(spark, rows).repartition(9), components=4).collect()
    x = np.floor(1024 * np.float32([v for _, v in kept]).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert sorted((r.vec_id is None, r.vec_id or 0, r.component) for r in got) == sorted((i is None, i or 0, c) for i, _ in kept for c in (1, 2, 3, 4))
    places = {i: at for at, (i, _) in enumerate(kept)}
    signs = {}
    for r in got:
        c = 6 - r.component
        want = centred[places[r.vec_id]] @ vectors[:, c] / np.sqrt(values[c])
        sign = signs.setdefault(r.component, np.sign(want * r.whitened))
        assert r.whitened == pytest.approx(sign * want, abs=1e-9)
        assert int(r.deviation) == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[places[r.vec_id]], sums, strict=True))
        assert (r.n, r.explained) == (n, pytest.approx(values[c] / values.sum(), rel=1e-9))
        assert r.identity_error < 1e-9


def test_directions_without_variance_and_empty_tables(spark):
    flat = whitening.whitened(table(spark, [(i, [float(i), 1.0], 1, "x") for i in range(5)])).collect()
    assert all((r.whitened is None) == (r.component == 2) for r in flat) and len(flat) == 10
    alike = whitening.whitened(table(spark, [(1, [1.0, 2.0], 1, "x")] * 3)).collect()
    assert {(r.whitened, r.explained, r.deviation) for r in alike} == {(None, 0.0, 0)}
    assert whitening.whitened(table(spark, [])).count() == 0


def test_squares_beyond_64_bits_are_exact():
    block = np.array([[3 * 10**9, 4 * 10**9 + 1], [1, 2]])
    assert whitening.squared_lengths(block).tolist() == [str(9 * 10**18 + (4 * 10**9 + 1) ** 2), "5"]
