"""Read and write WARC 1.1 (ISO 28500) web archives, with one gzip member per record.

Files are distributed across the cluster. Each task reads a file sequentially and decompresses it
incrementally, so it holds one record in memory regardless of file size.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkin.llm import files
from reelkin.llm.findings import join_findings
from reelkin.llm.texts import text_slices
from reelkin.scaling.sizing import broadcast_if_small
from reelkin.sources.scratch import write_scratch_table

_RECORDS_SCHEMA = (
    "path string, offset bigint, length bigint, error string, record_type string, "
    "record_id string, refers_to_record string, url string, page_id bigint, "
    "payload_bytes bigint, payload_digest string"
)
_CONTENT_SCHEMA = "headers map<string, string>, payload binary"

# Constants defined by the gzip and WARC formats.
_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# Deflate's maximum compression ratio is about 1000:1, which bounds the output of each read.
_READ_BYTES = 2**14
_BATCH_BYTES = 2**22
_RECORD_OVERHEAD = 1024


class CorruptRecordError(ValueError):
    """Raised when a record is truncated, malformed, or fails checksum or digest validation."""


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    file_bytes: int = 2**30,
    compression_level: int = 4,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to WARC files under ``output_dir``.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the largest ``page_id`` become responses, and
    the rest become revisit records that reference them. Null ids sort lowest, and a null URL is
    written as ``about:blank``. Rows with the same id and payload share a record id.

    Returns:
        An index with each record's ``page_id``, ``file``, ``offset`` and compressed ``length``.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    originals = write_scratch_table(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("n_rows"))
        .where(col("n_rows") > 1)
        .drop("n_rows")
    )

    def write_partition(
        batches: files.Batches, writer: files.RollingFileWriter
    ) -> files.Batches:
        for chunk in (
            batch[span] for batch in batches for span in text_slices(batch["payload"])
        ):
            members = [
                zlib.compress(
                    _format_record(date, **page), compression_level, _GZIP_WBITS
                )
                for page in chunk.to_pylist()
            ]
            file_names, offsets = zip(*map(writer.append, members), strict=True)
            locations = {
                "file": file_names,
                "offset": offsets,
                "length": [*map(len, members)],
            }
            yield pa.record_batch({"page_id": chunk["page_id"], **locations})

    records = join_findings(hashed_pages, originals, ["content"], "left").drop(
        "content"
    )
    schema = "page_id bigint, file string, offset bigint, length bigint"
    return files.write_files(
        records, output_dir, write_partition, schema, ".warc.gz", file_bytes
    )


def _digest_field(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {payload_digest}').urn}>"


def _format_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
) -> bytes:
    is_revisit = original_id not in (None, page_id)
    digest = _digest_field(payload)
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = http_header % len(payload) + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _digest_field(block),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def read_warc(
    spark: SparkSession,
    path: str,
    with_content: bool = True,
    strict: bool = True,
    max_record_bytes: int = 2**30,
) -> DataFrame:
    """Read and validate all WARC records from a directory or glob pattern.

    In ``strict`` mode, a record that is corrupt or decompresses to more than ``max_record_bytes``
    fails the job. Otherwise it yields a row with ``error`` set, and reading resumes at the next
    valid record.

    Returns:
        One row per record with ``path``, ``offset``, compressed ``length``, ``error``,
        ``record_type``, ``record_id``, ``refers_to_record``, ``url``, ``page_id``,
        ``payload_bytes`` and ``payload_digest`` (hex SHA-1). ``with_content`` adds ``headers``
        (keyed by lowercase name) and ``payload``. Revisit records have no payload; see
        :func:`resolve_revisits`.
    """
    schema = StructType.fromDDL(
        f"{_RECORDS_SCHEMA}, {_CONTENT_SCHEMA}" if with_content else _RECORDS_SCHEMA
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: files.Batches) -> files.Batches:
        rows, n_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            for record in _read_file(uri, max_record_bytes):
                if strict and "error" in record:
                    raise CorruptRecordError(
                        f"{uri} at byte {record['offset']}: {record['error']}"
                    )
                rows.append(record)
                n_bytes += _RECORD_OVERHEAD + record.get("payload_bytes", 0)
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        files.list_files(spark, path).select("path").mapInArrow(read_partition, schema)
    )


def _read_file(uri: str, max_record_bytes: int) -> Iterator[dict]:
    """Yield a file's records in order, with one error row per contiguous corrupt region."""
    with files.open_file(uri) as source:
        stream, pending = pa.BufferedInputStream(source, 2**20), b""
        offset, size, is_resyncing = 0, source.size(), False
        while offset < size:
            location = {"path": uri, "offset": offset}
            try:
                record, length, pending = _inflate_member(
                    stream, pending, max_record_bytes
                )
                yield location | {"length": length} | _parse_record(record)
                offset, is_resyncing = offset + length, False
            except (CorruptRecordError, zlib.error) as error:
                if not is_resyncing:
                    yield location | {"error": str(error)}
                stream.detach()
                offset, is_resyncing = _find_next_member(source, offset + 1), True
                source.seek(offset)
                stream, pending = pa.BufferedInputStream(source, 2**20), b""


def _inflate_member(
    stream: pa.NativeFile, pending: bytes, limit: int
) -> tuple[bytes, int, bytes]:
    """Return the next gzip member's content, its compressed length and any unconsumed bytes."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    record = bytearray()
    length = 0
    while not decompressor.eof:
        if not (chunk := pending or stream.read(_READ_BYTES)):
            raise CorruptRecordError("the file ends inside a gzip member")
        record += decompressor.decompress(chunk)
        pending = decompressor.unused_data
        length += len(chunk) - len(pending)
        if len(record) > limit:
            raise CorruptRecordError(f"the record is larger than {limit} bytes")
    return bytes(record), length, pending


def _find_next_member(source: pa.NativeFile, offset: int) -> int:
    """Return the position of the first gzip magic number from ``offset`` on, or the file size."""
    for start in range(offset, source.size(), _READ_BYTES):
        index = source.read_at(_READ_BYTES + len(_GZIP_MAGIC), start).find(_GZIP_MAGIC)
        if index >= 0:
            return start + index
    return source.size()


def _parse_record(record: bytes) -> dict:
    """Parse and validate a WARC record.

    The block is delimited by Content-Length, so its content cannot be mistaken for a separator.
    """
    head, _, rest = record.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    length = _parse_int(headers.get("content-length", ""))
    if not version.startswith("WARC/") or length is None or length < 0:
        raise CorruptRecordError("the version line or Content-Length is missing")
    if rest[length:] != _BLANK_LINE:
        raise CorruptRecordError(
            f"the record does not end after its Content-Length of {length}"
        )
    payload = block = rest[:length]
    _verify_digest(block, headers, "warc-block-digest")
    row = {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri", "").strip("<>") or None,
        "page_id": _parse_int(headers.get("page-id", "")),
        "headers": headers,
    }
    if row["record_type"] == "revisit":
        return row
    if headers.get("content-type", "").lower().startswith("application/http"):
        separator = re.search(rb"\n\r?\n", block)
        payload = block[separator.end() :] if separator else b""
    _verify_digest(payload, headers, "warc-payload-digest")
    digest = hashlib.sha1(payload).hexdigest()
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _parse_int(text: str) -> int | None:
    is_int64 = re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


def _verify_digest(data: bytes, headers: dict[str, str], field: str) -> None:
    """Verify ``data`` against a hex or Base32 digest header, if present."""
    if field not in headers:
        return
    algorithm, _, expected = headers[field].lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        raise CorruptRecordError(f"{field} uses the unknown algorithm {algorithm!r}")
    digest = hashlib.new(algorithm, data).digest()
    base32 = base64.b32encode(digest).decode().lower().rstrip("=")
    if expected.rstrip("=") not in (digest.hex(), base32):
        raise CorruptRecordError(f"{field} does not match")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the response it references.

    Adds the response's page id as ``refers_to``. These columns stay null if the response is not in
    ``records``. Other records pass through unchanged.
    """
    records = write_scratch_table(records)
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*payload_cols)
    others = records.where(~is_revisit)
    referenced_ids = write_scratch_table(
        revisits.select(col("refers_to_record").alias("record_id")).distinct()
    )
    originals = write_scratch_table(
        others.join(broadcast_if_small(referenced_ids), "record_id", "left_semi")
        .select("record_id", "page_id", *payload_cols)
        .toDF("refers_to_record", "refers_to", *payload_cols)
        .dropDuplicates(["refers_to_record"])
    )
    resolved = revisits.join(broadcast_if_small(originals), "refers_to_record", "left")
    return others.unionByName(resolved, allowMissingColumns=True)
