"""Test PII detection with rules and gradient-boosted trees. All addresses and numbers here are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from netsift.llm.personal_data import SpanClassifier
from netsift.llm.personal_spans import (
    find_base_spans,
    find_candidate_spans,
    passes_mod97,
)
from netsift.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

LABELLED_TEXT_SCHEMA = (
    "text string, spans array<struct<start:int, end:int, kind:string>>"
)
FRAGMENTS = [
    *"0149 .-+@()_aé\n",
    "255",
    "256",
    "0.",
    "1.1",
    "x@y.z",
    "4111111111111111",
    "000000",
    "+1 (555) 010",
]


def luhn_checksum(digits: str) -> int:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2]))


def reference_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19
            and luhn_checksum(digits) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[0])


@settings(max_examples=3000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_rules_match_reference_regexes(text):
    assert find_base_spans(text) == reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "a.", "+1", "a@"])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    assert {kind for _, _, kind in find_base_spans(unit * 300_000 + " @")} <= {"ip"}


def test_candidate_spans_can_overlap_and_include_obfuscated_values():
    text = "ann [at] example [dot] org, 2001:db8::7, DE89 3704 0044 0532 0130 00, born 3.4.1970, 12 555-010-9999"
    candidates = {
        (text[start:end], kind) for start, end, kind in find_candidate_spans(text)
    }
    assert candidates >= {
        ("ann [at] example [dot] org", "email"),
        ("2001:db8::7", "ip"),
        ("DE89 3704 0044 0532 0130 00", "iban"),
        ("3.4.1970", "birthdate"),
        ("555-010-9999", "phone"),
        ("12 555-010-9999", "phone"),
    }
    assert passes_mod97("DE89 3704 0044 0532 0130 00") and not passes_mod97(
        "DE88 3704 0044 0532 0130 00"
    )


def sentence(no: int) -> tuple[str, list[dict]]:
    """Generate a sentence containing one number, and its labelled spans, using ``no`` as the seed.

    Phone numbers are identified by the preceding word, and social security numbers by their format.
    The remaining sentences are negative examples.
    """
    rng = random.Random(no)
    kind, context_word, template = rng.choice(
        [
            ("phone", "call", "###-###-####"),
            (None, "order", "###-###-####"),
            ("ssn", "x", "###-##-####"),
            (None, "x", "#" * 9),
        ]
    )
    prefix, value = f"{random_text(no, 3)} {context_word} ", re.sub(
        "#", lambda _: rng.choice("0123456789"), template
    )
    return f"{prefix}{value} {random_text(-no, 3)}", [
        {"start": len(prefix), "end": len(prefix + value), "kind": kind}
    ] * bool(kind)


@pytest.fixture(scope="module")
def classifier(spark):
    return SpanClassifier.fit(
        create_local_df(
            spark, [*map(sentence, range(600)), (None, None)], LABELLED_TEXT_SCHEMA
        ),
        n_trees=6,
    )


def test_classifies_held_out_sentences_by_format_and_context(spark, classifier):
    held_out = {doc_id: sentence(doc_id) for doc_id in range(1000, 1300)}
    results = classifier.redact(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in held_out.items()])
    ).collect()
    is_correct = [
        [span[:3] for span in row.spans]
        == [tuple(span.values()) for span in held_out[row.doc_id][1]]
        for row in results
    ]
    assert len(is_correct) == 300 and sum(is_correct) >= 295


def test_base_spans_are_always_redacted_and_thresholds_filter_other_spans(
    spark, classifier
):
    docs_df = documents(
        spark, [(1, "😀 to 10.0.0.1@example.org or call 555-010-9999 now")]
    )
    [row] = classifier.redact(docs_df).collect()
    assert [(span.kind, span.start, span.is_base) for span in row.spans] == [
        ("email", 5, True),
        ("ip", 5, True),
        ("phone", 34, False),
    ]
    assert row.redacted == "😀 to [EMAIL] or call [PHONE] now"
    assert (
        classifier.redact(docs_df, {"ssn": 0.5}).first().redacted
        == "😀 to [EMAIL] or call 555-010-9999 now"
    )


def test_edge_case_and_duplicate_rows_without_pii_are_unchanged(spark, classifier):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "no id")]
    results = classifier.redact(documents(spark, rows)).collect()
    assert sorted(row.redacted for row in results) == sorted(
        text or "" for _, text in rows
    )
    assert classifier.redact(documents(spark, [])).count() == 0


def test_fit_rejects_empty_training_data(spark):
    with pytest.raises(ValueError, match="too few labelled texts"):
        SpanClassifier.fit(create_local_df(spark, [], LABELLED_TEXT_SCHEMA))
