"""Write and read web archives in the WARC 1.1 format (ISO 28500). Tasks stream the files, one record at a time."""

import hashlib
import io
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from netsift.operators.batches import Batches, map_batches
from netsift.sources.outputs import TableFolder
from netsift.sources.task_files import resolve_path

CRLF = "\r\n"
RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string, "
    "date string, http_head string, payload_bytes bigint, payload_digest string, payload binary"
)

_MANIFEST = "manifest"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 4 * 2**20
_BATCH_RECORDS = 4096


def build_warc_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize header fields and a content block into a binary WARC record, omitting null fields."""
    header_lines = [
        F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
    ]
    length_line = F.concat(
        F.lit("Content-Length: "), F.octet_length(block), F.lit(2 * CRLF)
    )
    header = F.concat_ws(CRLF, F.lit("WARC/1.1"), *header_lines, length_line)
    return F.concat(
        header.cast("binary"), block.cast("binary"), F.lit(2 * CRLF).cast("binary")
    )


def write_archives(
    records: DataFrame, folder: str, file_bytes: int = 128 * 2**20, level: int = 1
) -> DataFrame:
    """Write the ``record`` column to a new shared folder, one gzip member per record, and return the saved manifest.

    The manifest lists ``path`` and ``n_records`` for the files written by successful tasks. Every task attempt uses
    unique file names, so orphaned files from a lost executor are never listed or read.
    """

    def write_partition(batches: Batches) -> Batches:
        pending = chain.from_iterable(batch["record"] for batch in batches)
        for first_record in pending:
            location = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            file_system, path = resolve_path(location)
            file_system.create_dir(path.rpartition("/")[0])
            n_records = n_bytes = 0
            with file_system.open_output_stream(
                path, compression=None, buffer_size=2**20
            ) as stream:
                for record in chain([first_record], pending):
                    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
                    n_bytes += stream.write(
                        compressor.compress(record.as_py()) + compressor.flush()
                    )
                    n_records += 1
                    if n_bytes >= file_bytes:
                        break
            yield pa.record_batch({"path": [location], "n_records": [n_records]})

    manifest = map_batches(
        records.select("record"), write_partition, "path string, n_records bigint"
    )
    return TableFolder(records.sparkSession, folder).write(_MANIFEST, manifest)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of each archive in a folder's manifest, falling back to all ``*.warc[.gz]`` files."""
    tables = TableFolder(spark, folder)
    if tables.has(_MANIFEST):
        return tables.read(_MANIFEST).select("path")
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc{,.gz}", recursiveFileLookup=True
    ).select("path")


def read_records(archives: DataFrame, http_payloads: bool = True) -> DataFrame:
    """Read the files in the ``path`` column into ``RECORD_SCHEMA`` rows, one task per file.

    The payload is the content block without any HTTP headers; its size and SHA-1 are computed from the stored bytes.
    If ``http_payloads`` is false, HTTP bodies are measured and hashed but not returned. A corrupt or truncated file
    fails the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        rows, n_bytes = [], 0
        for location in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            for index, (fields, block) in enumerate(_iter_raw_records(location)):
                rows.append(
                    _parse_record(fields, block, f"{location}#{index}", http_payloads)
                )
                n_bytes += len(block)
                if n_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return map_batches(
        archives.select("path").repartitionByRange(max(1, archives.count()), "path"),
        read_partition,
        RECORD_SCHEMA,
    )


def _iter_raw_records(location: str) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield each record's header values, keyed by lowercase field name, and its content block."""
    file_system, path = resolve_path(location)
    with io.BufferedReader(file_system.open_input_stream(path), 2**20) as stream:
        for version_line in filter(bytes.strip, stream):
            fields, values = defaultdict(list), [""]
            while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
                if line[0] in " \t":
                    values[-1] = f"{values[-1]} {line.strip()}".strip()
                else:
                    name, _, value = line.partition(":")
                    values = fields[name.lower()]
                    values.append(value.strip())
            content_length = _first_header_value(fields, "content-length") or ""
            if not (version_line.startswith(b"WARC/") and content_length.isdecimal()):
                raise ValueError(f"{location} has a damaged record header")
            block = stream.read(int(content_length))
            if len(block) < int(content_length):
                raise ValueError(f"{location} ends inside a record")
            yield fields, block


def _first_header_value(fields: Mapping[str, list[str]], name: str) -> str | None:
    return fields[name][0] if name in fields else None


def _parse_record(
    fields: Mapping[str, list[str]], block: bytes, fallback_id: str, http_payloads: bool
) -> tuple:
    is_http = (
        (_first_header_value(fields, "content-type") or "")
        .lower()
        .startswith("application/http")
    )
    http_head, _, payload = (
        block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    )
    return (
        _first_header_value(fields, "warc-record-id") or fallback_id,
        _first_header_value(fields, "warc-type"),
        fields.get("warc-concurrent-to", []),
        _first_header_value(fields, "warc-refers-to"),
        _first_header_value(fields, "warc-target-uri"),
        _first_header_value(fields, "warc-date"),
        http_head.decode(errors="replace") if is_http else None,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        payload if http_payloads or not is_http else None,
    )
