"""Price regressions, discriminant analysis of zones and a logistic model of
expensive listings, all over the cleaned city sale listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baldosa.functions import distributions as dist
from baldosa.functions.columns import safe_log
from baldosa.operators import linear as M
from baldosa.operators.order_stats import exact_median
from baldosa.plans import listings as L
from baldosa.session import materialize
from baldosa.sources.tables import read_table

# Regression specifications: (response, predictors, log scale).
MODELS = {
    "simple": ("price", ["superficie_estandar"], False),
    "multiple": ("price", ["superficie_estandar", "precio_m2_ref"], False),
    "log_simple": ("log_price", ["log_superficie_estandar"], True),
    "log_multiple": ("log_price", ["log_superficie_estandar", "log_precio_m2_ref"], True),
}


def regression_rows(spark: SparkSession, root: str, prop: float = 0.8, seed: int = 42) -> DataFrame:
    """District input with the published price per m2 (exact match; misses dropped),
    logs of the three variables and a seeded holdout split (stored once)."""
    ref = read_table(spark, root, "reference_prices").select(F.col("barrio").alias("l3"), F.col("precio_m2").alias("precio_m2_ref"))
    rows = L.district_input(spark, root).join(ref, "l3", "inner")
    rows = rows.where(F.col("price").isNotNull() & F.col("superficie_estandar").isNotNull() & F.col("precio_m2_ref").isNotNull())
    rows = rows.select(
        "id", "price", "superficie_estandar", "precio_m2_ref", "rooms", "bathrooms",
        safe_log("price").alias("log_price"),
        safe_log("superficie_estandar").alias("log_superficie_estandar"),
        safe_log("precio_m2_ref").alias("log_precio_m2_ref"),
    )
    return materialize(L.split_holdout(rows, prop, seed, ["id"]))


def _model_rows(rows: DataFrame, model: str, split: str) -> DataFrame:
    y, xs, _ = MODELS[model]
    return rows.where(F.col("split") == split).dropna(subset=[y, *xs])


def fitted_models(rows: DataFrame) -> dict[str, M.LinearFit]:
    """The four price regressions fitted on the training split."""
    return {m: M.fit_ols(_model_rows(rows, m, "train"), MODELS[m][0], MODELS[m][1]) for m in MODELS}


def ols_fit(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients, standard errors, t, p and 95% intervals of the price regressions."""
    rows = regression_rows(spark, root)
    out = []
    for model, fit in fitted_models(rows).items():
        out += M.coefficient_rows(fit, model)
    schema = "model string, term string, estimate double, std_error double, t double, p_value double, ci_low double, ci_high double"
    return spark.createDataFrame(out, schema)


def ols_glance(spark: SparkSession, root: str) -> DataFrame:
    """R squared, adjusted R squared, sigma, F, log-likelihood, AIC, BIC and deviance per regression."""
    rows = regression_rows(spark, root)
    out = [M.glance_row(fit, model) for model, fit in fitted_models(rows).items()]
    schema = ("model string, n bigint, r2 double, adj_r2 double, sigma double, f double, f_p_value double, "
              "loglik double, aic double, bic double, deviance double")
    return spark.createDataFrame(out, schema)


def ols_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Fitted values, residuals, leverages and standardised residuals of the training rows."""
    rows = regression_rows(spark, root)
    parts = []
    for model, fit in fitted_models(rows).items():
        y = MODELS[model][0]
        h = fit.leverage()
        sigma = fit.sigma2 ** 0.5
        resid = F.col(y) - fit.fitted()
        parts.append(
            _model_rows(rows, model, "train").select(
                F.lit(model).alias("model"),
                "id",
                fit.fitted().alias("fitted"),
                resid.alias("residual"),
                h.alias("leverage"),
                F.when(h < 1, resid / (F.lit(sigma) * F.sqrt(1 - h))).alias("standardised"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ols_predict(spark: SparkSession, root: str) -> DataFrame:
    """Holdout predictions with a 95% mean-response band on the price scale."""
    rows = regression_rows(spark, root)
    parts = []
    for model, fit in fitted_models(rows).items():
        _, _, logged = MODELS[model]
        q = dist.t_ppf(0.975, fit.n - fit.p)
        half = F.lit(q * fit.sigma2 ** 0.5) * F.sqrt(fit.leverage())
        fit_col = fit.fitted()
        lo, hi = fit_col - half, fit_col + half
        if logged:
            fit_col, lo, hi = F.exp(fit_col), F.exp(lo), F.exp(hi)
        parts.append(
            _model_rows(rows, model, "test").select(
                F.lit(model).alias("model"), "id", "price", fit_col.alias("fit"), lo.alias("lower"), hi.alias("upper")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partial_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Partial residuals of each predictor of the multiple regression."""
    rows = regression_rows(spark, root)
    fit = fitted_models(rows)["multiple"]
    train = _model_rows(rows, "multiple", "train").withColumn("_e", F.col("price") - fit.fitted())
    parts = [
        train.select("id", F.lit(x).alias("term"), F.col(x).cast("double").alias("x"), (F.col("_e") + F.lit(float(b)) * F.col(x)).alias("partial"))
        for x, b in zip(fit.xs, fit.beta[1:])
    ]
    return parts[0].unionByName(parts[1])


def vif(spark: SparkSession, root: str) -> DataFrame:
    """Variance inflation factors of area, reference price, rooms and bathrooms."""
    rows = regression_rows(spark, root)
    xs = ["superficie_estandar", "precio_m2_ref", "rooms", "bathrooms"]
    train = _model_rows(rows, "multiple", "train")
    return spark.createDataFrame(M.vif_values(train, xs), "term string, vif double")


def ols_importance(spark: SparkSession, root: str) -> DataFrame:
    """Predictors of the multiple regression ranked by absolute t."""
    fit = ols_fit(spark, root).where((F.col("model") == "multiple") & (F.col("term") != M.INTERCEPT))
    ranked = fit.select("term", F.abs("t").alias("importance"))
    # One row per predictor.
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "term")).cast("int"))


# ---------------------------------------------------------------- zones

ZONE_VARS = ["price", "surface_total", "surface_covered", "rooms"]


def zone_rows(spark: SparkSession, root: str, prop: float = 0.85, seed: int = 42) -> DataFrame:
    """Cleaned listings with a zone and the four measures, standardised, split 85/15 within zone."""
    cleaned = L.clean(L.listings(spark, root))
    rows = L.enrich(cleaned, read_table(spark, root, "neighbourhoods")).where(F.col("zona").isNotNull())
    rows = rows.dropna(subset=ZONE_VARS).select("id", "zona", *ZONE_VARS)
    rows = L.standardize(rows, ZONE_VARS)
    return materialize(L.split_holdout(rows, prop, seed, ["id"], by=["zona"]))


def _classified(rows: DataFrame, xs: list[str], quadratic: bool) -> DataFrame:
    model = M.class_moments(rows.where(F.col("split") == "train"), "zona", xs)
    predicted, posterior = (M.qda_scores if quadratic else M.lda_scores)(model, xs)
    return rows.select("id", "split", "zona", predicted.alias("predicted"), posterior.alias("posterior"))


def linear_discriminant(spark: SparkSession, root: str) -> DataFrame:
    """Linear discriminant classification of zone from standardised measures."""
    return _classified(zone_rows(spark, root), [f"z_{c}" for c in ZONE_VARS], False)


def quadratic_discriminant(spark: SparkSession, root: str) -> DataFrame:
    """Quadratic discriminant classification of zone with one covariance per class."""
    return _classified(zone_rows(spark, root), [f"z_{c}" for c in ZONE_VARS], True)


def decision_grid(spark: SparkSession, root: str, size: int = 50) -> DataFrame:
    """Predicted zone on a size x size grid over the training range of two measures."""
    xs = ["z_price", "z_surface_total"]
    rows = zone_rows(spark, root)
    train = rows.where(F.col("split") == "train")
    model = M.class_moments(train, "zona", xs)
    predicted, _ = M.lda_scores(model, xs)
    err = train.select((predicted != F.col("zona")).cast("double").alias("e")).agg(F.avg("e")).first()[0]
    b = train.agg(*[F.min(x).alias(f"lo_{x}") for x in xs], *[F.max(x).alias(f"hi_{x}") for x in xs]).first()
    step = [(b[f"hi_{x}"] - b[f"lo_{x}"]) / (size - 1) for x in xs]
    grid = spark.range(size * size).select(
        (F.col("id") / size).cast("int").alias("gx"), (F.col("id") % size).cast("int").alias("gy")
    )
    grid = grid.select(
        "gx", "gy",
        (F.lit(b["lo_z_price"]) + F.col("gx") * F.lit(step[0])).alias("z_price"),
        (F.lit(b["lo_z_surface_total"]) + F.col("gy") * F.lit(step[1])).alias("z_surface_total"),
    )
    return grid.select("gx", "gy", "z_price", "z_surface_total", predicted.alias("predicted"), F.lit(err).alias("apparent_error"))


# ---------------------------------------------------------------- logistic

LOGISTIC_VARS = ["surface_total", "rooms", "bathrooms"]


def logistic_fit(spark: SparkSession, root: str, prop: float = 0.75, seed: int = 42) -> DataFrame:
    """Logistic regression of 'price per m2 above its median' on area, rooms and bathrooms.

    Estimates are null where a measure separates the classes, so that none is best.
    """
    rows = L.district_input(spark, root).dropna(subset=["precio_m2", *LOGISTIC_VARS]).select("id", "precio_m2", *LOGISTIC_VARS)
    med = exact_median(rows, "precio_m2").first()["median"]
    rows = rows.withColumn("high", (F.col("precio_m2") > F.lit(med)).cast("int"))
    train = L.split_holdout(rows, prop, seed, ["id"]).where(F.col("split") == "train")
    fit = M.fit_logistic(materialize(train), "high", LOGISTIC_VARS)
    out = []
    for j, term in enumerate(fit["terms"]):
        if not fit["settled"]:
            out.append((term, None, None, None, None, fit["null_deviance"], fit["deviance"], fit["aic"]))
            continue
        est = float(fit["beta"][j])
        se = float(fit["cov"][j, j]) ** 0.5
        z = est / se if se > 0 else None
        out.append((term, est, se, z, 2 * dist.norm_sf(abs(z)) if z is not None else None,
                    fit["null_deviance"], fit["deviance"], fit["aic"]))
    schema = "term string, estimate double, std_error double, z double, p_value double, null_deviance double, deviance double, aic double"
    return spark.createDataFrame(out, schema)
