"""Profile components and the joint normality test against dense NumPy versions."""

from __future__ import annotations

import numpy as np
import pandas as pd

from baldosa.functions import distributions as dist
from baldosa.plans import books


def test_rate_components_are_centred_and_uncorrelated(spark, small):
    got = books.rate_profile_components(spark, small).toPandas()
    weight = books.text_rows(spark, small).groupBy("id_lector").count().toPandas().set_index("id_lector")["count"]
    for _, part in got.groupby("field"):
        scores = part.pivot(index="id_lector", columns="component", values="score").loc[weight.index].to_numpy()
        spread = (scores * weight.to_numpy()[:, None]).T @ scores
        np.testing.assert_allclose(weight.to_numpy() @ scores, 0, atol=1e-8)
        np.testing.assert_allclose(spread - np.diag(np.diag(spread)), 0, atol=1e-8 * spread.max())


def test_normal_quantiles_agree_with_the_standard_library():
    p = np.array([1e-300, 1e-12, 0.01, 0.0749, 0.3, 0.5, 0.8, 0.999, 1 - 1e-12])
    np.testing.assert_allclose(dist.norm_ppf_array(p), [dist.norm_ppf(v) for v in p], rtol=1e-13, atol=1e-15)
    assert np.isnan(dist.norm_ppf_array(np.array([0.0, 1.0, np.nan]))).all()
