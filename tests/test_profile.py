"""The table profile and running sums over ranges of values."""

import numpy as np
import pytest
from compare import assert_same, data_dir

from churnlake.plans import offers, profile

CASES = [
    (profile.bronze_profile, profile.BRONZE_PROFILE_SQL),
    (offers.retention_offer_scores, offers.RETENTION_OFFER_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    directory = data_dir(scale)
    assert_same(job(spark, directory), sql, directory)


@pytest.mark.parametrize("values", [[], [None, float("nan")], [3.0], [1.0, 4.0], [2.0] * 9 + [7.0, None], list(range(501))])
def test_profile_of_one_column(spark, values):
    df = spark.createDataFrame([(None if v is None else float(v), "b" if i % 2 else "a") for i, v in enumerate(values)],
                               "v double, t string")
    rows = {r["column_name"]: r for r in profile.profiled(df, ["v"]).collect()}
    known = [v for v in values if v is not None and v == v]
    assert len(rows) == 2
    assert rows["v"]["distinct_count"] == len(set(known))
    assert rows["v"]["median_value"] == (float(np.median(known)) if known else None)
    assert rows["t"]["top_value"] == ("a" if values else None) and rows["t"]["top_count"] == ((len(values) + 1) // 2 or None)
