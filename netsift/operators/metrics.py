"""Classification metrics over labelled predictions: rows with a true class code ``y`` and a ``prediction``.

``by`` lists the grouping columns, usually ``model``. If it is empty there is one global result, even for empty
input. Each metrics table needs a single aggregation whose partial state is a few counters per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.functions.classes import class_name, argmax_class
from netsift.functions.numbers import is_finite_vector, ratio_or_zero
from netsift.schema import CLASSES, NORMAL_CODE

BY_MODEL = ("model",)
METRICS = ("accuracy", "precision", "recall", "f1")


def _is_well_formed() -> Column:
    return is_finite_vector("probability", len(CLASSES))


def decode_predictions(scores: DataFrame) -> DataFrame:
    """Return the class code, class name and confidence per model and connection; null for malformed arrays."""
    well_formed = _is_well_formed()
    decoded = scores.select(
        "model",
        "conn_id",
        F.when(well_formed, argmax_class()).alias("prediction"),
        F.when(well_formed, F.array_max("probability")).alias("confidence"),
    ).dropDuplicates(["model", "conn_id"])
    predicted_class = class_name("prediction").alias("predicted_class")
    return decoded.select(
        "model", "conn_id", "prediction", predicted_class, "confidence"
    )


def parse_logged_predictions(scores: DataFrame) -> DataFrame:
    """Return ``model``, ``conn_id`` and ``prediction`` for each well-formed score log row, keeping duplicates."""
    return scores.where(_is_well_formed()).select(
        "model", "conn_id", argmax_class().alias("prediction")
    )


def _deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Drop duplicate rows, grouping by ``conn_id`` alone so that a join on that key needs no second shuffle."""
    entry = F.struct(*predictions.drop("conn_id").columns)
    per_connection = predictions.groupBy("conn_id").agg(
        F.collect_set(entry).alias("entries")
    )
    return per_connection.select("conn_id", F.inline("entries"))


def join_predictions_with_truth(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Deduplicate the logged predictions and join them to ``truth``, the mapped test connections."""
    return _deduplicate_predictions(parse_logged_predictions(scores)).join(
        truth, "conn_id"
    )


def join_scores_with_truth(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Like :func:`join_predictions_with_truth`, but keep the ``probability`` array and only ``y`` from ``truth``."""
    prob_cols = [
        F.col("probability")[code].alias(f"p{code}") for code in range(len(CLASSES))
    ]
    deduplicated = _deduplicate_predictions(
        scores.where(_is_well_formed()).select("model", "conn_id", *prob_cols)
    )
    joined = deduplicated.join(truth.select("conn_id", "y"), "conn_id")
    probability = F.array(*deduplicated.columns[2:]).alias("probability")
    return joined.select("model", "conn_id", "y", probability).withColumn(
        "prediction", argmax_class()
    )


def confusion_matrix(
    predictions: DataFrame,
    by: Sequence[str] = BY_MODEL,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Count predictions per ``true_class`` and ``predicted_class``, including cells with a zero count."""
    k = len(classes)
    cells_sql = ", ".join(
        f"count_if(y = {y} AND prediction = {prediction})"
        for y in range(k)
        for prediction in range(k)
    )
    counts = predictions.groupBy(*by).agg(F.expr(f"array({cells_sql}) AS cells"))
    return counts.select(*by, F.posexplode("cells").alias("cell", "n")).select(
        *by,
        class_name(F.expr(f"int(cell DIV {k})"), classes).alias("true_class"),
        class_name(F.col("cell") % k, classes).alias("predicted_class"),
        "n",
    )


def confusion_marginals(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL, n_classes: int = len(CLASSES)
) -> DataFrame:
    """Aggregate each group into ``margins``, the per-class true, predicted and correct counts. Supports streaming."""
    margins_sql = ", ".join(
        f"struct(count_if(y = {code}) AS support, count_if(prediction = {code}) AS n_predicted, "
        f"count_if(y = {code} AND prediction = {code}) AS n_correct)"
        for code in range(n_classes)
    )
    return predictions.groupBy(*by).agg(F.expr(f"array({margins_sql}) AS margins"))


def _class_scores(margins: DataFrame) -> DataFrame:
    by = margins.drop("margins").columns
    per_class = margins.select(
        *by, F.posexplode("margins").alias("code", "margin")
    ).select(*by, "code", "margin.*")
    return per_class.withColumns(
        {
            "precision": ratio_or_zero("n_correct", "n_predicted"),
            "recall": ratio_or_zero("n_correct", "support"),
            "f1": ratio_or_zero(
                2 * F.col("n_correct"), F.col("support") + F.col("n_predicted")
            ),
        }
    )


def class_report(
    predictions: DataFrame,
    by: Sequence[str] = BY_MODEL,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Compute support, precision, recall and F1 for every class, including absent ones; 0/0 is treated as 0."""
    scores = _class_scores(confusion_marginals(predictions, by, len(classes)))
    return scores.withColumn("code", class_name("code", classes)).withColumnRenamed(
        "code", "attack_class"
    )


def metrics_of_margins(margins: DataFrame) -> DataFrame:
    """Compute :func:`weighted_metrics` from the output of :func:`confusion_marginals`."""
    n = F.sum("support")
    accuracy = F.try_divide(F.sum("n_correct"), n)
    return (
        _class_scores(margins)
        .groupBy(*margins.drop("margins").columns)
        .agg(
            n.alias("n"),
            F.sum("n_correct").alias("n_correct"),
            accuracy.alias("accuracy"),
            F.try_divide(F.sum(F.col("precision") * F.col("support")), n).alias(
                "precision"
            ),
            accuracy.alias("recall"),
            F.try_divide(F.sum(F.col("f1") * F.col("support")), n).alias("f1"),
        )
    )


def weighted_metrics(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL, n_classes: int = len(CLASSES)
) -> DataFrame:
    """Compute ``n``, ``n_correct``, accuracy, and support-weighted precision, recall and F1.

    Support-weighted recall equals accuracy.
    """
    return metrics_of_margins(confusion_marginals(predictions, by, n_classes))


def model_comparison(predictions: DataFrame, selected_model: str) -> DataFrame:
    """Compute :func:`weighted_metrics` for each model and flag the selected one."""
    is_selected = (F.col("model") == selected_model).alias("is_selected")
    return weighted_metrics(predictions).select("model", "n", *METRICS, is_selected)


def attack_type_detection(predictions: DataFrame, mapped_train: DataFrame) -> DataFrame:
    """Count total, correct and flagged predictions per model and raw label, and mark labels seen in training."""
    counts = predictions.groupBy("model", "label", "attack_class").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("prediction") == F.col("y")).alias("n_correct"),
        F.count_if(F.col("prediction") != NORMAL_CODE).alias("n_flagged"),
    )
    train_labels = mapped_train.select("label", F.lit(True).alias("seen")).distinct()
    return counts.join(train_labels, "label", "left").select(
        *counts.columns,
        (F.col("n_correct") / F.col("n")).alias("recall"),
        F.col("seen").isNotNull().alias("seen_in_training"),
    )


def error_rates(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute false alarm and miss rates. Predicting the wrong attack class for an attack counts as neither."""
    is_normal = F.col("y") == NORMAL_CODE
    is_flagged = F.col("prediction") != NORMAL_CODE
    counts = predictions.groupBy(*by).agg(
        F.count_if(is_normal).alias("n_normal"),
        F.count_if(is_normal & is_flagged).alias("n_false_alarms"),
        F.count_if(~is_normal).alias("n_attacks"),
        F.count_if(~is_normal & ~is_flagged).alias("n_missed"),
    )
    return counts.withColumns(
        {
            "false_alarm_rate": F.try_divide("n_false_alarms", "n_normal"),
            "miss_rate": F.try_divide("n_missed", "n_attacks"),
        }
    )


def accuracy_by_difficulty(predictions: DataFrame) -> DataFrame:
    """Compute accuracy, ``share`` of predictions and cumulative accuracy per model and ``difficulty``.

    Null difficulty forms its own group and is excluded from the cumulative accuracy.
    """
    counts = predictions.groupBy("model", "difficulty").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("prediction") == F.col("y")).alias("n_correct"),
    )
    model_window = Window.partitionBy("model")
    has_difficulty = F.isnotnull("difficulty")
    running_window = model_window.orderBy(F.asc_nulls_last("difficulty"))
    return counts.withColumns(
        {
            "accuracy": F.col("n_correct") / F.col("n"),
            "share": F.col("n") / F.sum("n").over(model_window),
            "accuracy_up_to": F.when(
                has_difficulty,
                F.sum("n_correct").over(running_window)
                / F.sum("n").over(running_window),
            ),
        }
    )


def mcnemar_comparison(predictions: DataFrame, selected_model: str) -> DataFrame:
    """Compare each other model with the selected one using McNemar's test on the connections both scored.

    Returns the contingency counts and ``z``. An absolute ``z`` above about 2 indicates that ``accuracy_gain`` is
    statistically significant.
    """
    is_selected = F.col("model") == selected_model
    is_correct = F.col("prediction") == F.col("y")
    selected_outcome = F.max(F.when(is_selected, is_correct)).over(
        Window.partitionBy("conn_id")
    )
    pairs = predictions.withColumn("selected_is_right", selected_outcome).where(
        ~is_selected & F.isnotnull("selected_is_right")
    )
    selected_correct = F.col("selected_is_right")
    only_selected = F.count_if(selected_correct & ~is_correct)
    only_other = F.count_if(~selected_correct & is_correct)
    return pairs.groupBy("model").agg(
        F.count("*").alias("n"),
        F.count_if(selected_correct & is_correct).alias("n_both_right"),
        only_selected.alias("n_only_selected"),
        only_other.alias("n_only_other"),
        F.count_if(~selected_correct & ~is_correct).alias("n_both_wrong"),
        ((only_selected - only_other) / F.count("*")).alias("accuracy_gain"),
        F.try_divide(
            only_selected - only_other, F.sqrt(only_selected + only_other)
        ).alias("z"),
    )
