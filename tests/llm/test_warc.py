"""Tests for writing pages as WARC transactions and assembling captures from generated and hand-written archives."""

import gzip
import zlib

import pytest

from netsift.llm import transactions, warc
from netsift.llm.queries import archived_captures
from netsift.llm.queries_sql import ARCHIVED_CAPTURES_SQL
from netsift.runtime import create_local_df
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, including one whose body mimics a WARC record and one whose URL attempts header injection.
EDGE_CASE_PAGES = [
    *[
        (page_id, f"https://example.org/{page_id}?q=é#top", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS)
    ],
    (20, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"),
    (21, "http://example.org/\r\nWARC-Type: warcinfo", "x"),
    *[
        (page_id, "http://example.org/just-large-enough", "é" * 500)
        for page_id in range(30, 70)
    ],
    *[
        (page_id, "http://example.org/just-too-small", "x" * 999)
        for page_id in (80, 81, 81, None)
    ],
]


@pytest.mark.parametrize(
    ("rows", "max_broadcast"),
    [(EDGE_CASE_PAGES, 1000), (EDGE_CASE_PAGES, 0), ([], 1000)],
)
def test_archived_captures_matches_sql_on_edge_case_and_empty_tables(
    spark, tmp_path, monkeypatch, rows, max_broadcast
):
    monkeypatch.setattr(transactions, "MAX_BROADCAST_REVISITS", max_broadcast)
    add_conflicting_columns(create_local_df(spark, rows, PAGE_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_same_rows(
        archived_captures(spark, str(tmp_path)),
        run_sql(ARCHIVED_CAPTURES_SQL, str(tmp_path)),
    )


def test_archived_captures_matches_sql(spark, small_dir):
    assert_same_rows(
        archived_captures(spark, small_dir), run_sql(ARCHIVED_CAPTURES_SQL, small_dir)
    )


def test_payloads_round_trip_across_small_files_and_orphaned_files_are_ignored(
    spark, tmp_path
):
    archive_dir = tmp_path / "my crawl"
    records = transactions.build_page_records(
        create_local_df(spark, EDGE_CASE_PAGES[:10], PAGE_SCHEMA)
    )
    assert (
        warc.write_archives(records, f"file:{archive_dir}", file_bytes=1).count() == 30
    )
    assert zlib.decompress(
        next(archive_dir.glob("*.warc.gz")).read_bytes(), 31
    ).startswith(b"WARC/1.1\r\nWARC-Type: ")
    (archive_dir / "left-by-a-lost-executor.warc.gz").write_bytes(b"cut off")
    captures = transactions.assemble_captures(
        warc.read_records(warc.list_archives(spark, str(archive_dir)))
    )
    actual = captures.select(
        transactions.metadata_field("page-id"), "response.payload"
    ).collect()
    assert {int(page_id): payload.decode() for page_id, payload in actual} == {
        page_id: html or "" for page_id, _, html in EDGE_CASE_PAGES[:10]
    }


def test_duplicate_revisits_are_written_once_per_row(spark):
    rows = [
        *[(1, "http://example.org/", "x" * 1000)] * 40,
        (2, "http://example.org/", "x" * 1000),
    ]
    assert transactions.build_page_records(
        create_local_df(spark, rows, PAGE_SCHEMA)
    ).count() == 3 * len(rows)


def make_warc_record(record_id: str, record_type: str, *concurrent_to: str) -> bytes:
    link_headers = "".join(
        f"warc-concurrent-to:\r\n <{linked_id}>\r\n" for linked_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{link_headers}Content-Length: 2\r\n"
    return f"{header}\r\nok\r\n\r\n".encode()


def test_concurrent_to_links_resolve_in_both_directions_and_across_files(
    spark, tmp_path
):
    plain_records = [
        make_warc_record("i", "warcinfo"),
        make_warc_record("a", "response"),
        make_warc_record("b", "response", "bq"),
        make_warc_record("c", "revisit"),
    ]
    gzip_records = [
        *[make_warc_record("aq", "request", "a")] * 2,
        make_warc_record("am", "metadata", "aq"),
        make_warc_record("an", "metadata", "a", "aq"),
        make_warc_record("bq", "request"),
        make_warc_record("bm", "metadata", "bq"),
        make_warc_record("orphan", "request", "missing"),
        make_warc_record("torn", "metadata", "c", "b"),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    captures = transactions.assemble_captures(
        warc.read_records(warc.list_archives(spark, str(tmp_path)))
    )
    actual = captures.select(
        "capture_id", "response.record_type", "requests.record_id", "metadata.record_id"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        ("<a>", "response", ["<aq>"], ["<am>", "<an>"]),
        ("<b>", "response", ["<bq>"], ["<bm>", "<torn>"]),
        ("<c>", "revisit", [], []),
        ("<orphan>", None, ["<orphan>"], []),
    ]


def test_duplicate_transactions_do_not_cause_join_fan_out(spark, tmp_path, monkeypatch):
    duplicates = [
        make_warc_record("a", "response"),
        make_warc_record("aq", "request", "a"),
        make_warc_record("am", "metadata", "aq"),
    ] * 40
    (tmp_path / "copies.warc").write_bytes(b"".join(duplicates))
    records = warc.read_records(warc.list_archives(spark, str(tmp_path)))
    joined_dfs, original_join = [], type(records).join

    def spy_join(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(type(records), "join", spy_join)
    captures = transactions.assemble_captures(records).select(
        "capture_id", "requests.record_id", "metadata.record_id"
    )
    assert captures.collect() == [("<a>", ["<aq>"], ["<am>"])]
    assert max(df.count() for df in joined_dfs) <= len(duplicates)


def test_truncated_archive_fails_the_job(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(make_warc_record("a", "response")[:-5])
    with pytest.raises(Exception, match="ends inside a record"):
        warc.read_records(warc.list_archives(spark, str(tmp_path))).collect()
