"""Results of listing, reader and regression jobs against the same figures from pandas and NumPy."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pandas as pd
import pytest

from baldosa.functions import distributions as dist
from baldosa.plans import books as B
from baldosa.plans import models as R
from baldosa.sources.tables import read_table


def test_year_deciles(spark, small):
    got = B.edition_year_deciles(spark, small).toPandas()
    assert got["id_libro"].is_unique and got["anio_edicion_rango"].nunique() > 5
    want = pd.qcut(got["anio"], 10, labels=False, duplicates="drop").astype(int).astype(str)
    assert (got["anio_edicion_rango"] == want).all()


def _affinities(rows: pd.DataFrame, column: str) -> pd.Series:
    pairs = rows.groupby(["id_lector", column])["label"].agg(n="size", liked=lambda x: (x == 1).sum(), not_liked=lambda x: (x == 0).sum())
    total = rows.groupby("id_lector").size().reindex(pairs.index.get_level_values(0)).to_numpy()
    return (pairs["liked"] - pairs["not_liked"]) * pairs["n"] / total


def _most_rated(rows: pd.DataFrame, column: str, n: int) -> list[str]:
    counts = rows[column].value_counts().reset_index()
    return counts.sort_values(["count", column], ascending=[False, True])[column].head(n).tolist()


def _same_profile(got: pd.DataFrame, values: pd.Series, readers, levels, column: str, value: str) -> None:
    """One row per reader and level, zero where the reader has no rows of it."""
    index = pd.MultiIndex.from_product([sorted(readers), sorted(levels)])
    have = got.set_index(["id_lector", column])[value]
    assert len(have) == len(index) and have.index.is_unique
    np.testing.assert_allclose(have.reindex(index), values.reindex(index).fillna(0.0))


def test_reader_profiles(spark, small):
    genres, texts = B.genre_rows(spark, small).toPandas(), B.text_rows(spark, small).toPandas()
    readers = genres["id_lector"].unique()
    affinity = _affinities(genres, "generolit")
    profile = B.reader_genre_affinity_profile(spark, small).toPandas()
    _same_profile(profile, affinity, readers, genres["generolit"].dropna().unique(), "generolit", "affinity")

    authors = _most_rated(texts, "autor_low", 20)
    profile = B.reader_top_affinity_profile(spark, small, 20).toPandas()
    _same_profile(profile, _affinities(texts, "autor_low"), readers, authors, "autor_low", "affinity")

    titles = _most_rated(texts, "titulo_low", 30)
    rates = (texts["label"] == 1).groupby([texts["id_lector"], texts["titulo_low"]]).mean()
    profile = B.reader_top_rate_profile(spark, small, 30).toPandas()
    _same_profile(profile, rates, readers, titles, "titulo_low", "rate")

    own = B.own_genre_affinity(spark, small).toPandas()
    assert own["frame"].value_counts().to_dict() == {"train": len(genres), "test": read_table(spark, small, "ratings_pending").count()}
    want = affinity.reindex(pd.MultiIndex.from_frame(own[["id_lector", "generolit"]])).fillna(0.0)
    np.testing.assert_allclose(own["own_affinity"], want)


def test_regression_outputs(spark, medium):
    rows = R.regression_rows(spark, medium).toPandas()
    predicted = R.ols_predict(spark, medium).toPandas()
    partial = R.partial_residuals(spark, medium).toPandas()
    ranked = R.ols_importance(spark, medium).toPandas().sort_values("rank")
    for model, (y, xs, logged) in R.MODELS.items():
        known = rows.dropna(subset=[y, *xs])
        train, test = known[known["split"] == "train"], known[known["split"] == "test"]
        design = lambda part: np.column_stack([np.ones(len(part)), part[list(xs)].to_numpy(float)])
        x, target = design(train), train[y].to_numpy(float)
        beta = np.linalg.lstsq(x, target, rcond=None)[0]
        rest, inverse = target - x @ beta, np.linalg.inv(x.T @ x)
        sigma = math.sqrt((rest**2).sum() / (len(x) - len(beta)))
        new = design(test)
        half = dist.t_ppf(0.975, len(x) - len(beta)) * sigma * np.sqrt(np.einsum("ij,jk,ik->i", new, inverse, new))
        want = np.column_stack([new @ beta, new @ beta - half, new @ beta + half])
        got = predicted[predicted["model"] == model].set_index("id").loc[test["id"], ["fit", "lower", "upper"]]
        np.testing.assert_allclose(got, np.exp(want) if logged else want, rtol=1e-6)
        if model == "multiple":
            t = np.abs(beta / (sigma * np.sqrt(np.diag(inverse))))[1:]
            order = np.argsort(-t)
            assert ranked["term"].tolist() == [xs[i] for i in order]
            np.testing.assert_allclose(ranked["importance"], t[order], rtol=1e-6)
            for j, name in enumerate(xs, start=1):
                own = partial[partial["term"] == name].set_index("id").loc[train["id"]]
                np.testing.assert_allclose(own["x"], x[:, j])
                np.testing.assert_allclose(own["partial"], rest + beta[j] * x[:, j], rtol=1e-6, atol=1e-3)


def test_decision_grid_agrees_with_normal_densities(spark, medium):
    xs = ["z_price", "z_surface_total"]
    rows = R.zone_rows(spark, medium).toPandas()
    train = rows[rows["split"] == "train"]
    zones = sorted(train["zona"].unique())
    parts = [train.loc[train["zona"] == z, xs].to_numpy() for z in zones]
    pooled = sum((len(p) - 1) * np.cov(p.T) for p in parts) / (len(train) - len(parts))

    def classify(x: np.ndarray) -> np.ndarray:
        score = [np.log(len(p)) - np.einsum("ij,ij->i", x - p.mean(0), np.linalg.solve(pooled, (x - p.mean(0)).T).T) / 2 for p in parts]
        return np.array(zones)[np.argmax(score, axis=0)]

    got = R.decision_grid(spark, medium, 12).toPandas()
    assert len(got) == 144
    for name in xs:
        assert (got[name].min(), got[name].max()) == (pytest.approx(train[name].min()), pytest.approx(train[name].max()))
    assert (got["predicted"] == classify(got[xs].to_numpy())).all()
    assert got["apparent_error"].unique() == pytest.approx([(classify(train[xs].to_numpy()) != train["zona"]).mean()])
