"""Test secret candidate extraction and the random forest classifier. All credentials here are synthetic."""

import random
import string

import pytest

from netsift.llm.secret_scan import DICTIONARY, SecretClassifier, find_secret_candidates
from netsift.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

PRIVATE_KEY_BLOCK = (
    "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----"
)


def test_candidates_have_exact_offsets_and_context(spark):
    text = f"😀 password = 'hunter2!' at url=db://ann:s3cr3tpw@host key: {PRIVATE_KEY_BLOCK} 0123456789abcdef0123 end"
    candidates = sorted(
        find_secret_candidates(
            documents(spark, [(1, text), (1, text), *enumerate(EDGE_CASE_TEXTS, 2)])
        ).collect()
    )
    assert [row.value for row in candidates] == [
        "hunter2!",
        "s3cr3tpw",
        PRIVATE_KEY_BLOCK,
        "0123456789abcdef0123",
    ]
    for row in candidates:
        assert text[row.start : row.end] == row.value
        assert text[: row.start].endswith(row.before) and text[row.end :].startswith(
            row.after
        )
    assert (candidates[0].before, candidates[-1].after) == ("😀 password = '", " end")


def test_long_texts_and_values_are_scanned_without_truncation(spark):
    rows = [(1, "id=abcdef12 " * 20_000), (None, "a1" * 500_000), (3, "a" * 1_000_000)]
    assert dict(
        find_secret_candidates(documents(spark, rows))
        .groupBy("doc_id")
        .count()
        .collect()
    ) == {1: 20_000, None: 1}


def make_labelled_file(seed: int) -> tuple[str, str, bool]:
    """Generate ``(text, path, is_secret)`` for a secret or a false positive.

    A false positive differs from a secret only in its variable name, its value or its file path.
    """
    rng = random.Random(seed)
    key = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    name, value, path = [
        ("token", key, "deploy/prod.yaml"),
        ("api_key", key, None),
        ("checksum", key, "deploy/prod.yaml"),
        (
            "token",
            "".join(word.title() for word in rng.sample(DICTIONARY, 5)),
            "deploy/prod.yaml",
        ),
        ("token", key, "tests/fixtures.py"),
    ][seed % 5]
    return (
        f'{random_text(seed, 5)}\n{name} = "{value}"\n{random_text(-seed, 5)}',
        path,
        seed % 5 < 2,
    )


def make_labelled_files(spark, doc_ids: range):
    files = {doc_id: make_labelled_file(doc_id) for doc_id in doc_ids}
    docs_df = documents(
        spark, [(doc_id, text, None, path) for doc_id, (text, path, _) in files.items()]
    )
    return docs_df, {doc_id: is_secret for doc_id, (_, _, is_secret) in files.items()}


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df, labels = make_labelled_files(spark, range(800))
    labels_df = create_local_df(
        spark, (labels | {0: None}).items(), "doc_id bigint, is_secret boolean"
    )
    return SecretClassifier.fit(
        find_secret_candidates(docs_df).join(labels_df, "doc_id")
    )


def test_scan_rejects_false_positives_in_held_out_files_without_python_udfs(
    spark, classifier
):
    docs_df, labels = make_labelled_files(spark, range(1000, 1400))
    predictions_df = classifier.scan(docs_df)
    is_correct = [
        row.is_secret == labels[row.doc_id] for row in predictions_df.collect()
    ]
    assert len(is_correct) == 400 and sum(is_correct) >= 392
    plan = predictions_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "UDF"))


def test_handles_empty_input_and_null_findings(spark, classifier):
    assert classifier.scan(documents(spark, [])).count() == 0
    all_null_df = create_local_df(
        spark,
        [(None,) * 5],
        "value string, before string, after string, path string, is_secret boolean",
    )
    assert 0 <= classifier.judge(all_null_df).first().probability <= 1
    with pytest.raises(ValueError, match="no labelled findings"):
        SecretClassifier.fit(all_null_df)
