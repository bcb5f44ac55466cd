import numpy as np
from pyspark.sql import functions as F

from mailsieve.llm import whitening

SCHEMA = "vec_id long, vector array<long>, n string"


def test_whitening_matches_the_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 7)) * 50).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(400 + i, vectors[0].tolist(), "x") for i in range(300)]
    table = spark.createDataFrame([*rows, (None, vectors[1].tolist(), None), (9, None, None)], SCHEMA)
    found = whitening.whiten(table.repartition(5), components=5).toPandas()
    assert len(found) == 701 and set(found["n"]) == {400}
    centred = vectors - vectors.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 400)
    wanted = (centred @ directions / np.sqrt(np.maximum(values, 1e-9)))[:, ::-1][:, :5]
    own = found[found["vec_id"] < 400].drop_duplicates("vec_id").sort_values("vec_id")
    white = np.stack(own["whitened"])
    assert np.allclose(white * np.sign(white[0]), wanted * np.sign(wanted[0]), atol=1e-6)
    assert np.allclose(own["explained"].iloc[0], values[::-1][:5] / values.sum(), rtol=1e-6)
    whole = vectors.astype(object)
    assert own["deviation"].tolist() == ((400 * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert found["identity_error"].max() < 1e-9


def test_directions_without_variance_are_no_components(spark):
    rows = [(1, [5, 5, 1], ""), (2, [7, 5, 1], ""), (3, [5, 5], ""), (3, [5, 5], ""), (4, [], "")]
    found = {r.vec_id: r for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert np.allclose(np.abs(found[1].whitened), [1]) and found[1].deviation == 4 and found[3].whitened == [] and len(found) == 3
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_deviation_beyond_a_long_is_null(spark):
    rows = [(1, [1 << 40], ""), (2, [-(1 << 40)], ""), (3, [0], "")]
    found = {r.vec_id: r.deviation for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: None, 2: None, 3: 0}


def test_rotations_give_the_spectrum(spark):
    rng = np.random.default_rng(4)
    for size in (1, 2, 7, 64):
        root = rng.normal(size=(size, size)) * np.logspace(0, -5, size)
        columns = whitening.rotated(whitening.pivoted_cholesky(root @ root.T))
        lengths = (columns * columns).sum(axis=0)
        assert np.allclose(lengths, np.linalg.svd(root)[1][: len(lengths)] ** 2, rtol=1e-5)
        assert np.allclose(columns @ columns.T, root @ root.T)
