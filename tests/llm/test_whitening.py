import math

import numpy as np
import pytest

from churnlake.llm.whitening import fit_whitening, on_grid, whitened, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, x string, component string, n string"


def written(spark, folder, rows):
    spark.createDataFrame([(key, vector, 0, "x", "y", "z") for key, vector in rows], SCHEMA).repartition(3).write.parquet(
        f"{folder}/embeddings.parquet")
    return whitened_embeddings(spark, str(folder))


def by_covariance(rows, wanted=4):
    """Components and variances of the distinct vectors from their covariance matrix."""
    fit = np.unique(rows, axis=0)
    centred = fit - fit.mean(axis=0)
    sizes, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    return fit, sizes[::-1][:wanted], vectors[:, ::-1][:, :wanted], sizes.sum()


def test_equals_the_eigenvectors_of_the_covariance(spark, tmp_path):
    draw = np.random.default_rng(1)
    vectors = (draw.standard_normal((600, 12)) * np.linspace(3, 0.1, 12)).astype(np.float32)
    vectors[100:400] = vectors[0]  # copies count once in the fit
    odd = [(-1, None), (-2, [1.0, None] + [0.0] * 10), (-3, [math.nan] * 12), (-4, [math.inf] + [0.0] * 11)]
    got = written(spark, tmp_path, [*enumerate(vectors.tolist()), *odd]).toPandas()
    grid = np.floor(vectors.astype(float) * 256).astype(np.int64)
    fit, sizes, components, total = by_covariance(grid)
    assert len(got) == 4 * len(vectors) and (got["n"] == len(fit)).all()
    off = len(fit) * grid - fit.sum(axis=0)
    for component, part in got.sort_values("vec_id").groupby("component"):
        place = component - 1
        expected = (grid - fit.mean(axis=0)) @ components[:, place] / np.sqrt(sizes[place])
        sign = np.sign(expected @ part["whitened"])
        assert np.allclose(part["whitened"], sign * expected, atol=1e-9)
        assert np.allclose(part["explained"], sizes[place] / total, rtol=1e-9)
        assert part["deviation"].tolist() == (off * off).sum(axis=1).tolist()
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9


def test_equal_variances_give_as_many_components(spark):
    corners = [(at, [int(at == 2 * axis + side) * (1 - 2 * side) * 1000 for axis in range(6) for side in (0, 1)])
               for at in range(12)]
    fitted = fit_whitening(spark.createDataFrame(corners, "vec_id long, x array<long>"))
    _, sizes, _, total = by_covariance(np.array([vector for _, vector in corners]))
    assert np.allclose(fitted.variances, sizes) and np.isclose(fitted.total_variance, total)
    assert fitted.identity_error < 1e-9


def test_fewer_directions_than_components(spark, tmp_path):
    got = written(spark, tmp_path, [(at, [float(at), 2.0 * at, 0.0, 1.0, 5.0]) for at in range(9)]).toPandas()
    assert sorted(got["component"].unique()) == [1] and np.isclose(got["explained"], 1).all() and len(got) == 9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_without_variance_there_are_no_rows(spark, tmp_path, rows):
    got = written(spark, tmp_path, rows)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert got.collect() == []


def test_short_vectors_end_in_zeros_and_huge_deviations_are_null(spark):
    rows = [(1, [1.0]), (2, [0.0, 3.0]), (3, [2.0, 1.0]), (4, [1e300, -1e300])]
    vectors = on_grid(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).select("vec_id", "x")
    short = vectors.filter("vec_id < 4")
    got = whitened(short, fit_whitening(short)).filter("component = 1").orderBy("vec_id").collect()
    grid = np.array([[256, 0], [0, 768], [512, 256]])
    assert [row["deviation"] for row in got] == np.square(3 * grid - grid.sum(axis=0)).sum(axis=1).tolist()
    assert None in [row["deviation"] for row in whitened(vectors, fit_whitening(vectors)).collect()]
