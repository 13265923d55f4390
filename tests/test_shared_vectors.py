"""Tests that detectors scoring the same records build each distinct feature vector only once."""

from netsift.models.detector import Detector, score_with_detectors
from netsift.models.preprocessor import Preprocessor
from netsift.sources.tables import Tables


def test_equal_preprocessors_share_feature_vector_without_changing_scores(
    spark, odd_dir, monkeypatch
):
    full_detector = Detector.load(spark, odd_dir)
    reloaded_detector = Detector.load(spark, odd_dir)
    detectors = {
        "whole": full_detector,
        "unscaled": Detector(
            full_detector.preprocessor.unscaled(), full_detector.forest
        ),
        "first": Detector(
            reloaded_detector.preprocessor, reloaded_detector.forest.first(1)
        ),
    }
    test_df = Tables(spark, odd_dir).usable_test
    vector_calls = []
    original_vector = Preprocessor.vector
    monkeypatch.setattr(
        Preprocessor,
        "vector",
        lambda preprocessor: vector_calls.append(preprocessor)
        or original_vector(preprocessor),
    )
    combined_scores = sorted(
        score_with_detectors(detectors, test_df, ["conn_id"]).collect()
    )
    assert vector_calls == [
        full_detector.preprocessor,
        full_detector.preprocessor.unscaled(),
    ]
    assert any(row.whole != row.first for row in combined_scores)
    for name, detector in detectors.items():
        assert [(row.conn_id, row[name]) for row in combined_scores] == sorted(
            detector.score(test_df, ["conn_id"]).collect()
        )
