"""Evaluation jobs over logged classifier predictions (``predictions``)."""

from __future__ import annotations

from pyspark.sql import functions as F

from kelime.operators import metrics as M
from kelime.sources.tables import table


def _counted(spark, tables_dir):
    return M.counted_predictions(table(spark, tables_dir, "predictions"))


def confusion_matrix(spark, tables_dir):
    """Counts of logged predictions by run, true label and predicted label."""
    return M.confusion_matrix(_counted(spark, tables_dir), ["run_id"]).select(
        "run_id", "label", "prediction", F.col("n").cast("long").alias("n"))


def label_metrics(spark, tables_dir):
    """Precision, recall, false-positive rate and F1 of every true label per run."""
    cm = M.confusion_matrix(_counted(spark, tables_dir), ["run_id"])
    return M.label_metrics(cm, ["run_id"]).select(
        "run_id", "label", "support", "precision", "recall", "fpr", "f1")


def run_metrics_report(spark, tables_dir):
    """Accuracy and label-weighted precision, recall, F1 and FPR of every run."""
    cm = M.confusion_matrix(_counted(spark, tables_dir), ["run_id"])
    return M.summary_metrics(cm, ["run_id"])


def summary_metrics(spark, tables_dir):
    """The same figures over all runs pooled together."""
    rows = _counted(spark, tables_dir).withColumn("_all", F.lit(0))
    cm = M.confusion_matrix(rows, ["_all"])
    return M.summary_metrics(cm, ["_all"]).drop("_all")


_COUNTED = """(SELECT DISTINCT * FROM predictions WHERE prediction IS NOT NULL)"""

CONFUSION_MATRIX_SQL = f"""
SELECT run_id, label, prediction, count(*)::BIGINT AS n FROM {_COUNTED} GROUP BY run_id, label, prediction
"""

LABEL_METRICS_SQL = f"""
WITH p AS {_COUNTED},
tot AS (SELECT run_id, count(*) AS total FROM p GROUP BY run_id),
lab AS (SELECT run_id, label, count(*) AS support, count(*) FILTER (WHERE prediction = label) AS tp
        FROM p GROUP BY run_id, label),
pr AS (SELECT run_id, prediction AS label, count(*) AS predicted FROM p GROUP BY run_id, prediction),
m AS (SELECT lab.run_id, lab.label, lab.support::BIGINT AS support,
             CASE WHEN coalesce(predicted, 0) > 0 THEN tp / predicted ELSE 0.0 END AS precision,
             tp / support AS recall,
             CASE WHEN total - support > 0 THEN (coalesce(predicted, 0) - tp) / (total - support) ELSE 0.0 END AS fpr,
             total, tp
      FROM lab JOIN tot USING (run_id) LEFT JOIN pr USING (run_id, label))
SELECT run_id, label, support, precision, recall, fpr,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM m
"""

RUN_METRICS_REPORT_SQL = f"""
WITH lm AS ({LABEL_METRICS_SQL}),
tot AS (SELECT run_id, count(*) AS total, count(*) FILTER (WHERE label = prediction) AS correct
        FROM {_COUNTED} GROUP BY run_id)
SELECT run_id, any_value(total)::BIGINT AS n, any_value(correct) / any_value(total) AS accuracy,
       sum(support / total * precision) AS w_precision, sum(support / total * recall) AS w_recall,
       sum(support / total * f1) AS w_f1, sum(support / total * fpr) AS w_fpr
FROM lm JOIN tot USING (run_id) GROUP BY run_id
"""

SUMMARY_METRICS_SQL = """
WITH p AS (SELECT DISTINCT * FROM predictions WHERE prediction IS NOT NULL),
tot AS (SELECT count(*) AS total, count(*) FILTER (WHERE label = prediction) AS correct FROM p),
lab AS (SELECT label, count(*) AS support, count(*) FILTER (WHERE prediction = label) AS tp FROM p GROUP BY label),
pr AS (SELECT prediction AS label, count(*) AS predicted FROM p GROUP BY prediction),
m AS (SELECT support, total,
             CASE WHEN coalesce(predicted, 0) > 0 THEN tp / predicted ELSE 0.0 END AS precision,
             tp / support AS recall,
             CASE WHEN total - support > 0 THEN (coalesce(predicted, 0) - tp) / (total - support) ELSE 0.0 END AS fpr
      FROM lab CROSS JOIN tot LEFT JOIN pr USING (label))
SELECT (SELECT total FROM tot)::BIGINT AS n, (SELECT correct / total FROM tot) AS accuracy,
       sum(support / total * precision) AS w_precision, sum(support / total * recall) AS w_recall,
       sum(support / total * CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                                  ELSE 0.0 END) AS w_f1,
       sum(support / total * fpr) AS w_fpr
FROM m
"""
