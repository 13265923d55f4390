"""Model selection on held-out data: cross-validation, grid search and learning curves.

Fits are submitted concurrently, and each fit is itself distributed. Metrics are aggregated from the scored rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import chain, product
from typing import Protocol

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from netsift.functions.classes import argmax_class
from netsift.functions.numbers import constant_array
from netsift.models.detector import Detector
from netsift.models.logistic import LogisticSettings
from netsift.models.preprocessor import Preprocessor
from netsift.models.subsets import Subsets
from netsift.models.training_set import TrainingSet, in_fitting_order
from netsift.models.trees import (
    FittedForests,
    ForestSettings,
    TreeSettings,
    fit_forests,
)
from netsift.operators.folds import N_FOLDS, learning_curve_subsets, stratified_folds
from netsift.operators.metrics import METRICS, weighted_metrics
from netsift.runtime import create_local_df, map_concurrently, materialize, union_all
from netsift.schema import FEATURES


class Classifier(Protocol):
    """A fitted model that classifies connection records."""

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``probability``, an array in class order."""


class ClassifierSettings(Protocol):
    """A classifier type and its hyperparameters."""

    def fit(self, training_set: TrainingSet) -> Classifier:
        """Fit a classifier on all rows of ``training_set``."""


LOGISTIC = "Logistic Regression (Baseline)"
DECISION_TREE = "Decision Tree (Baseline)"
DEFAULT_FOREST = "Random Forest (Default)"
TUNED_FOREST = "Random Forest (Tuned)"
BASELINES: Mapping[str, ClassifierSettings] = {
    LOGISTIC: LogisticSettings(),
    DECISION_TREE: TreeSettings(),
    DEFAULT_FOREST: ForestSettings(),
}

# Hyperparameter grid. The last parameter varies fastest, and ties are broken in favor of the earlier candidate.
TUNED_PARAMETERS = {
    "max_depth": (None, 30),
    "max_features": ("sqrt", "log2"),
    "min_split": (2, 5),
    "n_trees": (100, 200),
}
FOREST_GRID = tuple(
    ForestSettings(**dict(zip(TUNED_PARAMETERS, values)))
    for values in product(*TUNED_PARAMETERS.values())
)
LEARNING_CURVE_FOREST = ForestSettings(n_trees=50)


def tuned_parameters(settings: ForestSettings) -> dict:
    """Return the values of the tuned hyperparameters, keyed by name."""
    return {name: getattr(settings, name) for name in TUNED_PARAMETERS}


def predict(
    classifier: Classifier, labeled_df: DataFrame, keep: Sequence[str] = ("conn_id",)
) -> DataFrame:
    """Score labeled rows, returning the ``keep`` columns, the true class ``y``, ``probability`` and ``prediction``."""
    return classifier.score(labeled_df, [*keep, "y"]).withColumn(
        "prediction", argmax_class()
    )


def evaluate(classifier: Classifier, labeled_df: DataFrame) -> Row:
    """Compute a classifier's :func:`weighted_metrics` on labeled rows."""
    return weighted_metrics(predict(classifier, labeled_df, keep=()), by=()).first()


def _compare_models(
    training_set: TrainingSet,
    holdout_df: DataFrame,
    models: Mapping[str, ClassifierSettings],
) -> dict[str, Row]:
    return map_concurrently(
        training_set.spark,
        lambda name: evaluate(models[name].fit(training_set), holdout_df),
        models,
    )


def _split_by_fold(folds_df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    return folds_df.where(F.col("fold") != fold), folds_df.where(F.col("fold") == fold)


def _fold_aggregates(
    value_col: str, prefix: str, mean_name: str, std_name: str
) -> list[Column]:
    """Build aggregate expressions for the per-fold values, their mean and their population standard deviation.

    Values are summed in fold order so that equal scores remain exactly tied.
    """
    fold_values = [
        F.max(F.when(F.col("fold") == fold, F.col(value_col)))
        for fold in range(N_FOLDS)
    ]
    mean = sum(fold_values) / N_FOLDS
    std = F.sqrt(sum((value - mean) ** 2 for value in fold_values) / N_FOLDS)
    fold_cols = [
        value.alias(f"{prefix}_fold{fold}") for fold, value in enumerate(fold_values)
    ]
    return [*fold_cols, mean.alias(mean_name), std.alias(std_name)]


def cross_validate(
    labeled_df: DataFrame, models: Mapping[str, ClassifierSettings] = BASELINES
) -> DataFrame:
    """Compute each model's metrics on each stratified fold. The preprocessor is also fitted without the held-out fold."""
    folds_df = stratified_folds(labeled_df)

    def evaluate_fold(fold: int) -> list[tuple]:
        train_df, holdout_df = _split_by_fold(folds_df, fold)
        with TrainingSet.of(train_df) as training_set:
            return [
                (
                    model,
                    fold,
                    training_set.n_rows,
                    scores.n,
                    *(scores[name] for name in METRICS),
                )
                for model, scores in _compare_models(
                    training_set, holdout_df, models
                ).items()
            ]

    results_by_fold = map_concurrently(
        labeled_df.sparkSession, evaluate_fold, range(N_FOLDS)
    )
    schema = "model string, fold int, n_fit bigint, n_held bigint, " + ", ".join(
        f"{name} double" for name in METRICS
    )
    return create_local_df(
        labeled_df.sparkSession, chain(*results_by_fold.values()), schema
    )


def feature_ablation(
    train_df: DataFrame, test_df: DataFrame, models: Mapping[str, ClassifierSettings]
) -> DataFrame:
    """Compute each model's test scores with the engineered features (``full``) and without them (``base``)."""

    def evaluate_feature_set(feature_set: str) -> list[tuple]:
        training_set = feature_sets[feature_set]
        return [
            (
                model,
                feature_set,
                len(training_set.preprocessor.features),
                scores.n,
                scores.accuracy,
                scores.f1,
            )
            for model, scores in _compare_models(training_set, test_df, models).items()
        ]

    with TrainingSet.of(train_df) as full_set:
        feature_sets = {"full": full_set, "base": full_set.only(FEATURES)}
        results_by_set = map_concurrently(
            train_df.sparkSession, evaluate_feature_set, feature_sets
        )
    schema = "model string, feature_set string, n_features int, n_test bigint, accuracy double, f1 double"
    base_f1 = F.max(F.when(F.col("feature_set") == "base", F.col("f1"))).over(
        Window.partitionBy("model")
    )
    return create_local_df(
        train_df.sparkSession, chain(*results_by_set.values()), schema
    ).withColumn("f1_gain", F.col("f1") - base_f1)


def _evaluate_forests(
    forests: FittedForests, labeled_df: DataFrame
) -> dict[ForestSettings, tuple[int, float]]:
    """Return each candidate's row count and weighted F1, using one pass over the rows per forest family."""

    def evaluate_family(family: ForestSettings) -> list[tuple]:
        predictions_df = forests.score(family, labeled_df, ["y"]).withColumn(
            "prediction", argmax_class()
        )
        metrics_by_cut = {
            row.cut: (row.n, row.f1)
            for row in weighted_metrics(predictions_df, ["cut"]).collect()
        }
        return [
            (candidate, metrics_by_cut.get(cut, (0, 0.0)))
            for cut, candidate in enumerate(forests.families[family])
        ]

    return dict(
        chain(
            *map_concurrently(
                labeled_df.sparkSession, evaluate_family, forests.families
            ).values()
        )
    )


def grid_search(
    folds_df: DataFrame,
    preprocessor: Preprocessor,
    candidates: Sequence[ForestSettings] = FOREST_GRID,
) -> DataFrame:
    """Score candidate forest settings by weighted F1 on each ``fold`` and rank them by mean F1."""
    spark = folds_df.sparkSession
    effective_settings = [
        replace(candidate, max_depth=candidate.depth) for candidate in candidates
    ]

    def evaluate_fold(fold: int) -> dict[ForestSettings, tuple[int, float]]:
        forests = fit_forests(train_subsets.training(fold), effective_settings)
        return _evaluate_forests(forests, folds_df.where(F.col("fold") == fold))

    with TrainingSet.of(folds_df, preprocessor, keep=["fold"]) as training_set:
        train_subsets = Subsets.of(
            training_set, {fold: F.col("fold") != fold for fold in range(N_FOLDS)}
        )
        results_by_fold = map_concurrently(spark, evaluate_fold, range(N_FOLDS))
    rows = [
        (candidate_idx, *tuned_parameters(candidate).values(), fold, *scores[settings])
        for fold, scores in results_by_fold.items()
        for candidate_idx, (candidate, settings) in enumerate(
            zip(candidates, effective_settings)
        )
    ]
    params_schema = "max_depth int, max_features string, min_split int, n_trees int"
    candidate_scores_df = (
        create_local_df(
            spark,
            rows,
            f"candidate int, {params_schema}, fold int, n bigint, f1 double",
        )
        .groupBy("candidate", *TUNED_PARAMETERS)
        .agg(
            F.sum("n").alias("n_rows"),
            *_fold_aggregates("f1", "f1", "mean_f1", "std_f1"),
        )
    )
    return candidate_scores_df.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("mean_f1"), "candidate"))
    )


def learning_curve(
    labeled_df: DataFrame,
    preprocessor: Preprocessor,
    settings: ClassifierSettings = LEARNING_CURVE_FOREST,
) -> DataFrame:
    """Compute accuracy on the training rows (``train``) and the held-out fold (``validation``) by training set size."""
    folds_df = stratified_folds(labeled_df)
    with TrainingSet.of(folds_df, preprocessor, keep=["fold"]) as training_set:
        return learning_curve_from_folds(training_set, folds_df, settings)


def learning_curve_from_folds(
    training_set: TrainingSet,
    folds_df: DataFrame,
    settings: ClassifierSettings = LEARNING_CURVE_FOREST,
) -> DataFrame:
    """Compute the :func:`learning_curve` for rows already assigned to folds.

    ``training_set`` must be built from ``folds_df`` and retain its ``fold`` column.
    """

    def evaluate_subset(subset: Row) -> list[tuple]:
        classifier = settings.fit(subsets.training(subset, subset.train_size))
        if isinstance(classifier, Detector):
            scored_df = subsets.score(
                classifier.forest, {"train": subset, "validation": subset.fold}
            )
            predictions_df = scored_df.withColumn("prediction", argmax_class())
        else:
            series = F.when(train_filters[subset], "train").when(
                holdout_filters[subset.fold], "validation"
            )
            predictions_df = predict(
                classifier,
                folds_df.withColumn("series", series).where(F.isnotnull("series")),
                ["series"],
            )
        accuracies = dict(
            weighted_metrics(predictions_df, ["series"])
            .select("series", "accuracy")
            .collect()
        )
        return [
            (subset.step, name, subset.train_size, subset.fold, accuracies.get(name))
            for name in ("train", "validation")
        ]

    subset_specs = learning_curve_subsets(
        training_set.rows.withColumn("y", F.col("label").cast("int"))
    ).collect()
    specs_largest_first = sorted(subset_specs, key=lambda subset: -subset.step)
    train_filters = {
        spec: (F.col("fold") != spec.fold) & (F.col("conn_id") <= spec.last_conn_id)
        for spec in specs_largest_first
    }
    holdout_filters = {fold: F.col("fold") == fold for fold in range(N_FOLDS)}
    subsets = Subsets.of(training_set, train_filters | holdout_filters)
    results_by_subset = map_concurrently(
        training_set.spark, evaluate_subset, specs_largest_first
    )
    schema = "step int, series string, train_size bigint, fold int, accuracy double"
    return summarize_curve(
        create_local_df(training_set.spark, chain(*results_by_subset.values()), schema)
    )


def summarize_curve(accuracies_df: DataFrame) -> DataFrame:
    """Aggregate by step and series: per-fold accuracy, ``mean``, ``std``, and the one-std band ``lo`` to ``hi``."""
    summary_df = accuracies_df.groupBy("step", "series", "train_size").agg(
        *_fold_aggregates("accuracy", "acc", "mean", "std")
    )
    return summary_df.withColumns(
        {"lo": F.col("mean") - F.col("std"), "hi": F.col("mean") + F.col("std")}
    )


def cross_validate_vectors(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    n_features: int,
    settings: LogisticSettings = LogisticSettings(tolerance=1e-9),
) -> DataFrame:
    """Compute out-of-fold logistic regression predictions for finite vectors with an integer ``label``.

    Supports any number of classes. Each output row has its stratified ``fold``, its ``predicted_label``, and ``p_true``,
    the predicted probability of its true label.
    """
    folds_df = stratified_folds(
        df.select(key_col, "label", vector_col), "label", [key_col]
    )
    features = array_to_vector(F.col(vector_col)).alias(
        "features", metadata={"ml_attr": {"num_attrs": n_features}}
    )
    ordered_df = in_fitting_order(folds_df, key_col, folds_df.count())
    vectors_df = materialize(ordered_df.select(key_col, "label", "fold", features))

    def predict_fold(fold: int) -> DataFrame:
        train_df, holdout_df = _split_by_fold(vectors_df, fold)
        model = settings.fit_vectors(train_df)
        predicted_label = F.get(
            constant_array(model.labels, "int"), argmax_class()
        ).alias("predicted_label")
        p_true = model.probability_of(F.col("label")).alias("p_true")
        return model.transform(holdout_df).select(
            key_col, "label", "fold", predicted_label, p_true
        )

    return union_all(
        map_concurrently(df.sparkSession, predict_fold, range(N_FOLDS)).values()
    )
