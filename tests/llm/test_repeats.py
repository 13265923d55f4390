"""Test the column-wise Burrows-Wheeler transform and repeated substring removal against brute-force references."""

import hashlib
import random
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from netsift.llm.arrays import lengths_to_offsets
from netsift.llm.bwt import END_MARKER, build_collection_index
from netsift.llm.queries import repeated_substrings
from netsift.llm.repeats import remove_repeated_substrings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_table

BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=25).map(
    bytes
) | st.binary(min_size=1, max_size=9)


@settings(max_examples=200, deadline=None, database=None)
@given(strings=st.lists(BYTE_STRINGS, min_size=1, max_size=8))
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, strings):
    temp_dir = tmp_path_factory.mktemp("columns")
    data = b"".join(strings)
    lengths = np.array(list(map(len, strings)))
    starts = lengths_to_offsets(lengths)[:-1]
    index = build_collection_index(
        np.frombuffer(data, np.uint8), starts, lengths, str(temp_dir)
    )
    suffixes = sorted(
        string[start:] for string in strings for start in range(len(string))
    )
    assert [
        data[start : start + n] for start, n in zip(index.positions, index.lengths)
    ] == suffixes
    assert index.lcp.tolist() == [
        len(commonprefix(pair)) for pair in pairwise([b"", *suffixes])
    ]
    assert index.bwt.tolist() == [
        END_MARKER if start in starts else data[start - 1] for start in index.positions
    ]
    assert not any(temp_dir.iterdir())


def brute_force_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    first_doc_ids, results = {}, []
    for doc_id, text in texts:
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if first_doc_ids.setdefault(text[start : start + window], doc_id) < doc_id:
                repeat_mask[start : start + window] = b"x" * window
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", repeat_mask)],
                retained_bytes,
            )
        )
    return sorted(results)


def make_overlapping_rows() -> list[tuple]:
    rng = random.Random(0)
    passage = random_text(1, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1][7:],
        "ab" * 90_000,
        "ba" * 70_000,
        "é" * 25,
        "é" * 26,
        "q" * 49,
        "q" * 49,
    ]
    for i in range(150):
        start = rng.randrange(len(passage))
        texts.append(
            random_text(i + 10, rng.randrange(20))
            + passage[start : start + rng.randrange(40, 400)]
            + random_text(i, 3)
        )
    texts += [passage] * 60
    rng.shuffle(texts)
    return [
        *enumerate(texts, -5),
        (900, random_text(7, 40)),
        (900, random_text(7, 40)),
        (900, passage),
        (None, passage),
    ]


@pytest.mark.parametrize(("window", "hot_count"), [(50, 1024), (50, 4), (7, 16)])
def test_removal_is_exact_with_and_without_salting(spark, window, hot_count):
    rows = make_overlapping_rows()
    results = remove_repeated_substrings(
        documents(spark, rows), window, chunk_bytes=30_000, hot_count=hot_count
    ).collect()
    assert sorted(
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in results
    ) == brute_force_repeats(rows, window)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, random_text(1, 50))]])
def test_input_without_repeats_is_unchanged(spark, rows):
    assert [
        row.spans
        for row in remove_repeated_substrings(documents(spark, rows)).collect()
    ] == [[]] * len(rows)


def test_report_matches_brute_force_and_shuffles_texts_once(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(small_dir, "documents")]
    report_df = repeated_substrings(spark, small_dir)
    assert sorted(map(tuple, report_df.collect())) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_repeats(rows, 50)
    ]
    assert (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )
