"""Neighbours from int8 tiles against a brute-force search."""

import numpy as np

from starmart.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, query_id string"


def test_equals_brute_force_over_many_tiles(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 12))
    x[50:80] = x[7]  # thirty copies: ties go to the smaller id
    odd = [(900, None, "x"), (901, [0.0] * 12, "x"), (902, [float("nan")] * 12, "x"), (903, [1.0], "x"), (None, [1.0] * 12, "x")]
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)] + odd, SCHEMA)
    got = nearest_neighbours(df, df.where("vec_id % 10 = 0"), candidate_rows=60, query_rows=10).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    cos = np.round(unit @ unit.T, 12)
    want = {
        (i, r, int(j))
        for i in range(0, 300, 10)
        for r, j in enumerate([j for j in np.lexsort((np.arange(300), -cos[i])) if j != i][:5], 1)
    }
    assert {(r.query_id, r["rank"], r.vec_id) for r in got} == want
    assert all(abs(r.score - cos[r.query_id, r.vec_id]) < 1e-9 for r in got)


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(df, df).collect() == []
