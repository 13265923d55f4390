"""Detect and redact personal data (PII) with fixed rules, plus gradient-boosted trees for what the rules miss.

High-recall generators produce overlapping candidate spans (:mod:`netsift.llm.personal_spans`). The trees score them on
format and context features, isotonic regression on held-out texts calibrates the scores, and the most probable spans
above a threshold are redacted. Scoring runs in the task that reads the text, so it requires no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netsift.llm.arrays import slice_texts_by_size
from netsift.llm.ensembles import Tree, extract_nested_trees, prepare_training_data
from netsift.llm.personal_spans import (
    PII_TYPES,
    Span,
    find_base_spans,
    find_candidate_spans,
    sort_spans,
    extract_span_features,
)
from netsift.llm.text import null_to_empty
from netsift.operators.batches import Batches, map_batches
from netsift.runtime import repartition_small_input, materialize_to_parquet

FINDINGS_SCHEMA = "spans array<struct<start:int, end:int, kind:string, is_base:boolean, probability:double>>, redacted string"

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "is_base": pa.bool_(),
            "probability": pa.float64(),
        }
    )
)
_CALIBRATION_FRACTION = 0.3
_CANDIDATES_PER_BATCH = 8192
_TEXT_BYTES_PER_BATCH = 4 * 2**20


@dataclass(frozen=True, eq=False)
class SpanClassifier:
    """A weighted tree ensemble that scores spans, with a calibration curve that maps scores to probabilities."""

    trees: Sequence[Tree]
    weights: Sequence[float]
    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls, labelled: DataFrame, n_trees: int = 20, max_depth: int = 6, seed: int = 42
    ) -> "SpanClassifier":
        """Train on ``text`` and its ground-truth ``spans`` (``start``, ``end``, ``kind``); other candidates are negatives.

        About 30% of the texts are held out from training and used for calibration.
        """
        split_value = (
            F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1000)) / 1000
        ).alias("draw")
        texts = labelled.select(
            F.make_valid_utf8(null_to_empty("text")).alias("text"), "spans", split_value
        )
        examples = materialize_to_parquet(
            map_batches(
                texts,
                _build_training_examples,
                "x array<double>, is_personal boolean, draw double",
            )
        )
        train_set, calibration_set = (
            prepare_training_data(
                examples.where(split_filter), F.col("x"), F.col("is_personal")
            )
            for split_filter in (
                F.col("draw") >= _CALIBRATION_FRACTION,
                F.col("draw") < _CALIBRATION_FRACTION,
            )
        )
        if train_set.isEmpty() or calibration_set.isEmpty():
            raise ValueError(
                "too few labelled texts have candidate spans to fit and calibrate on"
            )
        model = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=seed
        ).fit(train_set)
        calibrator = IsotonicRegression(
            featuresCol="rawPrediction", featureIndex=1, predictionCol="calibrated"
        )
        calibrator = calibrator.fit(model.transform(calibration_set))
        trees = extract_nested_trees(
            labelled.sparkSession, model, lambda leaf: leaf.prediction
        )
        return cls(
            trees,
            model.treeWeights,
            calibrator.boundaries.toArray(),
            calibrator.predictions.toArray(),
        )

    def redact(
        self,
        docs: DataFrame,
        thresholds: float | Mapping[str, float] = 0.8,
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return each row's ``keep`` columns, detected ``spans`` and ``redacted`` text with spans replaced by ``[KIND]``.

        Rule-based spans are marked ``is_base`` and always included. A candidate is added if its probability meets the
        threshold and it does not overlap a rule-based or more probable span; ties go to the longer span.
        ``thresholds`` is a single value for all PII types, or a mapping with one value per type to detect. Null text
        is treated as empty. Rows are processed independently, so ids may be null or duplicated.
        """
        thresholds_by_kind = (
            dict(thresholds)
            if isinstance(thresholds, Mapping)
            else dict.fromkeys(PII_TYPES, thresholds)
        )

        def redact_batches(batches: Batches) -> Batches:
            for batch in batches:
                for chunk in slice_texts_by_size(
                    batch.columns[-1], _TEXT_BYTES_PER_BATCH
                ):
                    *passthrough_columns, texts = batch[chunk].columns
                    texts = texts.to_pylist()
                    spans = [
                        _select_non_overlapping_spans(text, candidates)
                        for text, candidates in zip(
                            texts, self._likely(texts, thresholds_by_kind)
                        )
                    ]
                    columns = [
                        *passthrough_columns,
                        pa.array(spans, _SPANS_ARROW_TYPE),
                        pa.array(map(_redact_spans, texts, spans), pa.string()),
                    ]
                    yield pa.record_batch(columns, [*keep, "spans", "redacted"])

        texts = repartition_small_input(docs).select(
            *keep, F.make_valid_utf8(null_to_empty("text")).alias("valid_text")
        )
        return map_batches(
            texts,
            redact_batches,
            StructType(
                [*texts.schema.fields[:-1], *StructType.fromDDL(FINDINGS_SCHEMA)]
            ),
        )

    def _likely(
        self, texts: list[str], thresholds: Mapping[str, float]
    ) -> list[list[tuple[Span, float]]]:
        """For each text, return the candidate spans that meet their threshold, with their probabilities."""
        accepted = [[] for _ in texts]
        candidates = (
            (text_idx, span)
            for text_idx, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            features = np.array(
                [
                    extract_span_features(texts[text_idx], span)
                    for text_idx, span in batch
                ],
                dtype=float,
            ).T.copy()
            scores = sum(
                weight * _evaluate_tree(tree, features)
                for tree, weight in zip(self.trees, self.weights)
            )
            for (text_idx, span), probability in zip(
                batch, np.interp(scores, self.scores, self.probabilities).tolist()
            ):
                if probability >= thresholds.get(span[2], np.inf):
                    accepted[text_idx].append((span, probability))
        return accepted


def _build_training_examples(batches: Batches) -> Batches:
    for batch in batches:
        rows = []
        for text, spans, split_value in zip(*batch.to_pydict().values()):
            true_spans = {
                (span["start"], span["end"], span["kind"])
                for span in spans or ()
                if span
            }
            rows += [
                (
                    [*map(float, extract_span_features(text, span))],
                    span in true_spans,
                    split_value,
                )
                for span in find_candidate_spans(text)
            ]
        if rows:
            yield pa.record_batch(list(zip(*rows)), ["x", "is_personal", "draw"])


def _evaluate_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(features.shape[1], tree)
    feature_idx, threshold, left, right = tree
    return np.where(
        features[feature_idx] <= threshold,
        _evaluate_tree(left, features),
        _evaluate_tree(right, features),
    )


def _select_non_overlapping_spans(
    text: str, candidates: list[tuple[Span, float]]
) -> list[tuple]:
    """Return the rule-based spans plus non-overlapping candidates, selected greedily by descending probability."""
    spans = [(*span, True, 1.0) for span in find_base_spans(text)]
    if candidates:
        covered = np.zeros(len(text), dtype=bool)
        for start, end, *_ in spans:
            covered[start:end] = True
        for (start, end, kind), probability in sorted(
            candidates, key=lambda item: (-item[1], item[0][0] - item[0][1])
        ):
            if not covered[start:end].any():
                covered[start:end] = True
                spans.append((start, end, kind, False, probability))
    return sort_spans(spans)


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, position = [], 0
    for start, end, kind, *_ in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join(parts) + text[position:]
