"""Model evaluation: thresholds, confusion tables, summary statistics, ROC and AUC.

Rows are reduced by Spark (conditional counts, per-score counts ordered by
:func:`value_positions`); only a handful of counts or a fixed threshold grid
reach the driver, where the closed-form statistics are finished.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from baldosa.functions import distributions as dist
from baldosa.operators.order_stats import value_positions


def apply_threshold(df: DataFrame, prob: str, t: float, out: str = "predicted", inclusive: bool = True) -> DataFrame:
    """Class 1 when ``prob >= t`` (``>`` when not inclusive); null prob gives null."""
    hit = F.col(prob) >= F.lit(t) if inclusive else F.col(prob) > F.lit(t)
    return df.withColumn(out, hit.cast("int"))


def confusion_counts(df: DataFrame, truth: str, pred: str, positive=1) -> dict:
    """TP, FP, TN, FN and N in one aggregation."""
    t = F.col(truth) == F.lit(positive)
    p = F.col(pred) == F.lit(positive)
    row = df.agg(
        F.count_if(t & p).alias("tp"),
        F.count_if(~t & p).alias("fp"),
        F.count_if(~t & ~p).alias("tn"),
        F.count_if(t & ~p).alias("fn"),
    ).first()
    c = {k: int(row[k] or 0) for k in ("tp", "fp", "tn", "fn")}
    c["n"] = sum(c.values())
    return c


def confusion_matrix(df: DataFrame, truth: str, pred: str, classes=(0, 1)) -> DataFrame:
    """Counts per (truth, predicted) over the given classes, empty cells included."""
    spark = df.sparkSession
    counts = df.groupBy(F.col(truth).alias("_t"), F.col(pred).alias("_p")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], "_t int, _p int")
    cells = grid.join(counts, ["_t", "_p"], "left").fillna({"n": 0})
    # The grid has one row per class pair.
    total = F.sum("n").over(Window.partitionBy())
    by_truth = F.sum("n").over(Window.partitionBy("_t"))
    return cells.select(
        F.col("_t").alias(truth),
        F.col("_p").alias(pred),
        F.col("n").cast("long").alias("n"),
        F.when(total > 0, F.col("n") / total).alias("table_share"),
        F.when(by_truth > 0, F.col("n") / by_truth).alias("row_share"),
    )


def _ratio(a, b):
    return a / b if b else None


def confusion_stats_row(c: dict) -> dict:
    """Binary confusion statistics from counts (positive class first)."""
    tp, fp, tn, fn, n = c["tp"], c["fp"], c["tn"], c["fn"], c["n"]
    if n == 0:
        return {k: None for k in CONFUSION_STATS_FIELDS}
    acc = (tp + tn) / n
    low, high = dist.clopper_pearson(tp + tn, n)
    nir = max(tp + fn, fp + tn) / n
    pe = ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)) / (n * n)
    kappa = (acc - pe) / (1 - pe) if pe != 1 else None
    mcnemar = dist.chi2_sf((fp - fn) ** 2 / (fp + fn), 1) if fp + fn else None
    sens = _ratio(tp, tp + fn)
    spec = _ratio(tn, tn + fp)
    return {
        "accuracy": acc,
        "acc_low": low,
        "acc_high": high,
        "nir": nir,
        "acc_p": dist.binom_sf_ge(tp + tn, n, nir),
        "kappa": kappa,
        "mcnemar_p": mcnemar,
        "sensitivity": sens,
        "specificity": spec,
        "ppv": _ratio(tp, tp + fp),
        "npv": _ratio(tn, tn + fn),
        "prevalence": (tp + fn) / n,
        "detection_rate": tp / n,
        "detection_prevalence": (tp + fp) / n,
        "balanced_accuracy": (sens + spec) / 2 if sens is not None and spec is not None else None,
    }


CONFUSION_STATS_FIELDS = [
    "accuracy", "acc_low", "acc_high", "nir", "acc_p", "kappa", "mcnemar_p", "sensitivity", "specificity",
    "ppv", "npv", "prevalence", "detection_rate", "detection_prevalence", "balanced_accuracy",
]


def _one_row(spark: SparkSession, values: dict, fields: list[str], types: dict | None = None) -> DataFrame:
    types = types or {}
    schema = T.StructType([T.StructField(f, types.get(f, T.DoubleType())) for f in fields])
    return spark.createDataFrame([tuple(values.get(f) for f in fields)], schema)


def confusion_stats(df: DataFrame, truth: str, pred: str, positive=1) -> DataFrame:
    """One row of binary confusion statistics for the positive class."""
    stats = confusion_stats_row(confusion_counts(df, truth, pred, positive))
    return _one_row(df.sparkSession, stats, CONFUSION_STATS_FIELDS)


def metrics_from_counts(c: dict) -> dict:
    """Accuracy, precision, recall and positive-class F1 from TP, FP, TN and FN."""
    tp, fp, fn, n = c["tp"], c["fp"], c["fn"], c["n"]
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    if precision is None or recall is None:
        f1 = None
    elif tp == 0:
        f1 = 0.0
    else:
        f1 = 2 * precision * recall / (precision + recall)
    return {"accuracy": _ratio(c["tp"] + c["tn"], n), "precision": precision, "recall": recall, "f1": f1}


def classification_metrics(df: DataFrame, truth: str, pred: str, positive=1) -> DataFrame:
    """Accuracy, precision, recall and F1 of the positive class only."""
    m = metrics_from_counts(confusion_counts(df, truth, pred, positive))
    return _one_row(df.sparkSession, m, ["accuracy", "precision", "recall", "f1"])


def f1_column(truth, pred, positive=1):
    """Aggregate expression of the positive-class F1 (0 when nothing is a true positive)."""
    t = truth == F.lit(positive)
    p = pred == F.lit(positive)
    tp = F.count_if(t & p)
    return F.when(tp == 0, F.lit(0.0)).otherwise(2.0 * tp / (2.0 * tp + F.count_if(~t & p) + F.count_if(t & ~p)))


def threshold_sweep(df: DataFrame, truth: str, prob: str, lo: int = 10, hi: int = 95, positive=1) -> DataFrame:
    """Accuracy, recall and precision at thresholds lo/100 .. hi/100 (``prob >= t``).

    Each row is counted once in the hundredth bucket of its score (the largest
    j with j / 100 <= prob, compared exactly); cumulative bucket counts give
    every threshold. Only the 100-bucket table reaches the driver.
    """
    p = F.col(prob).cast("double")
    k = F.floor(p * 100).cast("int")
    k = F.when(p >= (k + 1) / F.lit(100.0), k + 1).when(p < k / F.lit(100.0), k - 1).otherwise(k)
    k = F.least(F.greatest(k, F.lit(-1)), F.lit(101))
    rows = (
        df.where(F.col(prob).isNotNull())
        .groupBy(k.alias("k"))
        .agg(F.count_if(F.col(truth) == positive).alias("pos"), F.count_if(F.col(truth) != positive).alias("neg"))
        .collect()
    )
    pos = {r["k"]: r["pos"] for r in rows}
    neg = {r["k"]: r["neg"] for r in rows}
    total_pos, total_neg = sum(pos.values()), sum(neg.values())
    n = total_pos + total_neg
    out = []
    for j in range(lo, hi + 1):
        tp = sum(v for kk, v in pos.items() if kk >= j)
        fp = sum(v for kk, v in neg.items() if kk >= j)
        fn, tn = total_pos - tp, total_neg - fp
        out.append(
            (j / 100.0, _ratio(tp + tn, n), _ratio(tp, tp + fn), _ratio(tp, tp + fp))
        )
    return df.sparkSession.createDataFrame(out, "threshold double, accuracy double, recall double, precision double")


def break_even(sweep_rows: list) -> tuple:
    """Interpolated crossing of precision and recall over (threshold, precision, recall) rows."""
    pts = [(t, p, r) for t, p, r in sweep_rows if p is not None and r is not None]
    pts.sort()
    for (t1, p1, r1), (t2, p2, r2) in zip(pts, pts[1:]):
        d1, d2 = p1 - r1, p2 - r2
        if d1 == 0:
            return t1, p1, r1
        if d1 * d2 <= 0:
            f = d1 / (d1 - d2)
            t = t1 + (t2 - t1) * f
            return t, p1 + (p2 - p1) * f, r1 + (r2 - r1) * f
    return None, None, None


def break_even_threshold(sweep: DataFrame) -> DataFrame:
    """One row with the interpolated precision-recall crossing of a threshold sweep."""
    rows = [(r["threshold"], r["precision"], r["recall"]) for r in sweep.collect()]
    t, p, r = break_even(rows)
    return sweep.sparkSession.createDataFrame([(t, p, r)], "threshold double, precision double, recall double")


def score_positions(df: DataFrame, truth: str, prob: str, positive=1) -> DataFrame:
    """Per distinct score: positives and negatives at, below and in total."""
    return value_positions(
        df.where(F.col(truth).isNotNull()),
        prob,
        sums={"pos": (F.col(truth) == positive).cast("long"), "neg": (F.col(truth) != positive).cast("long")},
    )


def roc_curve(df: DataFrame, truth: str, prob: str, positive=1) -> DataFrame:
    """One point per distinct score s (predict positive when prob >= s), plus the all-negative point."""
    pos = score_positions(df, truth, prob, positive)
    P, Q = F.col("total_pos"), F.col("total_neg")
    tp = P - F.col("below_pos")
    fp = Q - F.col("below_neg")
    fn = F.col("below_pos")
    points = pos.select(
        F.col(prob).cast("double").alias("threshold"),
        F.when(Q > 0, fp / Q).alias("fpr"),
        F.when(P > 0, tp / P).alias("tpr"),
        ((fp + fn) / (P + Q)).alias("error"),
    )
    totals = pos.agg(F.max("total_pos").alias("P"), F.max("total_neg").alias("Q"))
    none = totals.select(
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("Q") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
        (F.col("P") / (F.col("P") + F.col("Q"))).alias("error"),
    )
    return points.unionByName(none)


def roc_auc(df: DataFrame, truth: str, prob: str, positive=1) -> DataFrame:
    """Exact AUC from mid-ranks: (sum of positive ranks - P(P+1)/2) / (P Q); ties count half."""
    pos = score_positions(df, truth, prob, positive)
    mid = F.col("below") + (F.col("n_value") + 1) / 2.0
    agg = pos.agg(
        F.coalesce(F.max("total_pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.max("total_neg"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(F.col("pos") * mid).alias("_r"),
    )
    P, Q = F.col("positives").cast("double"), F.col("negatives").cast("double")
    return agg.select(
        "positives",
        "negatives",
        F.when((P > 0) & (Q > 0), (F.col("_r") - P * (P + 1) / 2.0) / (P * Q)).alias("auc"),
    )


def regression_metrics(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """RMSE, MAE and squared Pearson correlation over rows with both values."""
    rows = df.where(F.col(truth).isNotNull() & F.col(pred).isNotNull())
    err = F.col(truth) - F.col(pred)
    return rows.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.pow(F.corr(F.col(truth), F.col(pred)), 2).alias("rsq"),
    )


def rmse_value(df: DataFrame, truth: str, pred: str) -> float:
    """Root mean squared error of two columns, as a number."""
    err = F.col(truth) - F.col(pred)
    v = df.agg(F.sqrt(F.avg(err * err))).first()[0]
    return float(v) if v is not None and not math.isnan(v) else None
