"""Test language mixture identification on synthetic languages with overlapping alphabets and held-out documents."""

import pytest

from netsift.llm.language import LanguageModel
from netsift.llm.queries import language_mixtures
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_table

ALPHABETS = {"aa": "aeinorst", "bb": "aeiklmpu", "cc": "aodgñóvz"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, random_text(doc_id, 300, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for doc_id in range(20)
    ]
    return LanguageModel.fit(
        documents(
            spark,
            [*rows, (1, "unlabelled", None), (2, None, "aa"), (3, "123", "digits")],
        )
    )


def identify(spark, model, texts):
    results = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.identify("text"))
        .collect()
    )
    return [prediction for _, prediction in sorted(results)]


def test_recovers_language_proportions_of_mixed_texts(spark, model):
    word_counts = [
        {"aa": 400},
        {"bb": 280, "aa": 120},
        {"cc": 200, "aa": 120, "bb": 80},
        {"aa": 399, "cc": 1},
    ]
    texts = [
        " ".join(random_text(100 + n, n, ALPHABETS[lang]) for lang, n in counts.items())
        for counts in word_counts
    ]
    monolingual, bilingual, trilingual, one_foreign_word = identify(spark, model, texts)
    assert dict(monolingual.mixture) == dict(one_foreign_word.mixture) == {"aa": 1.0}
    assert dict(bilingual.mixture) == pytest.approx({"bb": 0.7, "aa": 0.3}, abs=0.03)
    assert dict(trilingual.mixture) == pytest.approx(
        {"cc": 0.5, "aa": 0.3, "bb": 0.2}, abs=0.03
    )
    assert (bilingual.lang, trilingual.lang, bilingual.score) == (
        "bb",
        "cc",
        pytest.approx(0.7, abs=0.03),
    )


def test_long_text_is_not_truncated(spark, model):
    [prediction] = identify(
        spark,
        model,
        [f"{random_text(1, 30_000)} {random_text(2, 70_000, ALPHABETS['cc']).upper()}"],
    )
    assert dict(prediction.mixture) == pytest.approx({"cc": 0.7, "aa": 0.3}, abs=0.01)


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    for text, prediction in zip(
        EDGE_CASE_TEXTS, identify(spark, model, EDGE_CASE_TEXTS), strict=True
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert prediction.lang in (model.languages if has_letter else ["und"])
        assert 0 < prediction.score <= 1 if has_letter else prediction.score == 0


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    tied_model = LanguageModel.fit(
        documents(spark, [(1, "same words", "y"), (1, "same words", "x")])
    )
    assert identify(spark, tied_model, ["same"])[0][:2] == ("x", pytest.approx(0.5))
    empty_model = LanguageModel.fit(documents(spark, []))
    assert identify(spark, empty_model, ["text"])[0][:2] == ("und", 0)
    assert identify(spark, empty_model, []) == []


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = {row["doc_id"]: row["lang"] for row in read_table(data_dir, "documents")}
    results = language_mixtures(spark, data_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in results if row.held_out
    ]
    assert len(results) == len(labels) and 0.2 < len(is_correct) / len(results) < 0.3
    assert sum(is_correct) / len(is_correct) >= 0.98
