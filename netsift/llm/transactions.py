"""Model web captures as WARC transactions: request, response or revisit, and metadata, linked by ``WARC-Concurrent-To``."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.llm.skew import salted_join
from netsift.llm.text import null_to_empty
from netsift.llm.warc import CRLF, build_warc_record
from netsift.runtime import broadcast_if_small, materialize_to_parquet

RESPONSE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
MAX_BROADCAST_REVISITS = 200_000

# The profile that the WARC standard defines for a revisit with the same payload.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 1000, captured_at: datetime | None = None
) -> DataFrame:
    """Build three serialized WARC records, in the ``record`` column, per row of ``page_id``, ``url`` and ``html``.

    The metadata record holds the page id. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the largest id becomes a response and the others become revisits of it. Null html is treated as empty, a null URL
    becomes ``about:blank``, and a page without an id is always a response. Record ids are deterministic, so duplicate
    rows produce identical records, which assemble into a single capture.
    """
    html = null_to_empty("html")
    hashed_pages = pages.select(
        "page_id", "url", html.alias("html"), F.sha1(html).alias("digest")
    )
    revisits = _find_revisits(
        hashed_pages.where(F.octet_length("html") >= min_revisit_bytes)
    )
    with_original_id = hashed_pages.join(
        broadcast_if_small(revisits, MAX_BROADCAST_REVISITS),
        ["page_id", "digest"],
        "left",
    )
    with_record_ids = with_original_id.withColumns(
        {
            "url": F.regexp_replace(
                F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]", "%20"
            ),
            **{
                role: _record_id(role, F.col("page_id"))
                for role in ("request", "response", "metadata")
            },
        }
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    return with_record_ids.select(
        F.explode(F.array(*_build_transaction_records(date))).alias("record")
    )


def _find_revisits(large_pages: DataFrame) -> DataFrame:
    """Return the ``page_id`` and ``digest`` of each page that duplicates a page with a larger id, ``original_id``."""
    digests = materialize_to_parquet(large_pages.select("page_id", "digest").distinct())
    originals = digests.groupBy("digest").agg(F.max("page_id").alias("original_id"))
    return materialize_to_parquet(
        salted_join(digests, originals, "digest", "page_id").where(
            "page_id < original_id"
        )
    )


def _record_id(role: str, page_id: Column) -> Column:
    """Build a name-based UUID, so that a revisit can reference its original without a lookup."""
    md5_hex = F.md5(F.concat_ws(":", F.lit(role), page_id, "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_transaction_records(date: str) -> list[Column]:
    is_revisit = F.isnotnull("original_id")

    def build_record(
        role: str,
        record_type: Column,
        content_type: str,
        block: Column,
        headers: dict[str, Column],
    ) -> Column:
        common_headers = {
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": F.col("url"),
            "Content-Type": F.lit(content_type),
        }
        return build_warc_record(
            {
                "WARC-Type": record_type,
                "WARC-Record-ID": F.col(role),
                **headers,
                **common_headers,
            },
            block,
        )

    host, path = (
        F.regexp_extract("url", r"^[^/]*//(?:[^/?#@]*@)?([^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    request = F.concat(
        F.lit("GET /"), path, F.lit(f" HTTP/1.1{CRLF}Host: "), host, F.lit(2 * CRLF)
    )
    response = F.concat(
        F.lit(
            f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "
        ),
        F.octet_length("html"),
        F.lit(2 * CRLF),
        F.when(is_revisit, "").otherwise(F.col("html")),
    )
    metadata = null_to_empty(F.concat(F.lit("page-id: "), "page_id", F.lit(CRLF)))
    payload_headers = {
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id("response", F.col("original_id"))
        ),
    }
    link_headers = {"WARC-Concurrent-To": F.col("response")}
    response_type = F.when(is_revisit, "revisit").otherwise("response")
    return [
        build_record(
            "response",
            response_type,
            "application/http; msgtype=response",
            response,
            payload_headers,
        ),
        build_record(
            "request",
            F.lit("request"),
            "application/http; msgtype=request",
            request,
            link_headers,
        ),
        build_record(
            "metadata",
            F.lit("metadata"),
            "application/warc-fields",
            metadata,
            link_headers,
        ),
    ]


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one row per capture: ``capture_id``, ``response`` and arrays of ``requests`` and ``metadata``.

    Crawlers set ``WARC-Concurrent-To`` in either direction, so a request or metadata record is matched to a response
    that it references or is referenced by, or to the response of a companion record it references, even across files.
    If several responses match, the smallest id is used. An unmatched record forms its own capture with a null
    ``response``. Records are deduplicated by id, and other record types, such as ``warcinfo``, are dropped.
    """
    is_response = F.col("record_type").isin(*RESPONSE_TYPES)
    records = materialize_to_parquet(
        records.where(is_response | F.col("record_type").isin(*COMPANION_TYPES))
    )
    deduplicated = records.dropDuplicates(["record_id"]).select(
        "record_id", F.struct("*").alias("record")
    )
    with_capture_id = deduplicated.join(
        _map_records_to_captures(records, is_response), "record_id", "left"
    )
    companion_capture_id = F.when(
        F.col("record.record_type").isin(*COMPANION_TYPES), F.col("capture_id")
    )
    grouped = with_capture_id.groupBy(
        F.coalesce(companion_capture_id, "record_id").alias("capture_id")
    ).agg(F.sort_array(F.collect_list("record")).alias("members"))

    def filter_by_type(*types: str) -> Column:
        return F.filter("members", lambda record: record.record_type.isin(*types))

    return grouped.select(
        "capture_id",
        F.get(filter_by_type(*RESPONSE_TYPES), 0).alias("response"),
        filter_by_type("request").alias("requests"),
        filter_by_type("metadata").alias("metadata"),
    )


def _map_records_to_captures(records: DataFrame, is_response: Column) -> DataFrame:
    """Return the ``capture_id`` of every ``record_id`` linked to a response. Only identifiers are shuffled.

    Both sides of each join are deduplicated first, so duplicate records cause neither join fan-out nor skew.
    """
    linked_id = F.explode(F.array_append("concurrent_to", F.col("record_id")))
    response_links = records.where(is_response).select(
        linked_id.alias("named"), F.col("record_id").alias("capture_id")
    )
    companion_links = (
        records.where(~is_response)
        .select("record_id", F.explode("concurrent_to").alias("named"))
        .distinct()
    )

    def keep_min_capture_id(links: DataFrame) -> DataFrame:
        return links.groupBy("named").agg(F.min("capture_id").alias("capture_id"))

    def propagate_capture_id(links: DataFrame) -> DataFrame:
        return companion_links.join(keep_min_capture_id(links), "named").select(
            F.col("record_id").alias("named"), "capture_id"
        )

    direct_links = propagate_capture_id(response_links)
    return keep_min_capture_id(
        response_links.union(direct_links).union(propagate_capture_id(direct_links))
    ).withColumnRenamed("named", "record_id")


def metadata_field(name: str) -> Column:
    """Extract the first value of a field from a capture's metadata records, or null if there is none."""
    text = F.array_join(
        F.transform("metadata", lambda record: record.payload.cast("string")), "\n"
    )
    return F.nullif(
        F.regexp_extract(text, rf"(?im)^\Q{name}\E:[ \t]*(.*)", 1), F.lit("")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` struct: the row whose ``capture_id`` matches ``refers_to``, or the row itself if that is null.

    The struct is null if the original is not in the table. Prune columns first, since all of them are materialized.
    """
    captures = materialize_to_parquet(captures)
    original = F.struct(*captures.columns).alias("original")
    originals = captures.select(F.col("capture_id").alias("refers_to"), original)
    revisits = salted_join(
        captures.where(F.isnotnull("refers_to")), originals, "refers_to", "capture_id"
    )
    return (
        captures.where(F.isnull("refers_to"))
        .select("*", original)
        .unionByName(revisits)
    )
