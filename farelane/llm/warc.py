"""Derive metadata and plain-text records from the response records of a web archive (WARC, ISO 28500).

Each response produces a JSON ``metadata`` record with all its WARC and HTTP headers, digests, page title and links,
and a ``conversion`` record with the page text. Both reference the response, and the metadata record also references
the conversion record. These correspond to the WAT and WET files that crawls publish. Responses are processed
independently, so no shuffle is needed.
"""

import base64
import hashlib
import io
import json
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit
from pyspark.sql.pandas.types import from_arrow_schema

from farelane.llm.arrays import split_batches_by_bytes
from farelane.llm.frames import repartition_and_sort, ensure_parallelism
from farelane.llm.web_pages import (
    HeaderFields,
    headers_to_dict,
    read_page,
    split_message,
    decode_chunked_body,
)
from farelane.sources.files import list_files, resolve_arrow_file_system

_TEXT_COLUMNS = "warc_type record_id refers_to target_uri source_payload_digest block_digest problem header block"
_DERIVED_SCHEMA = pa.schema([(name, pa.string()) for name in _TEXT_COLUMNS.split()])
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_BATCH_BYTES = 4 << 20


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``.warc`` and ``.warc.gz`` files under a folder into a ``record`` column, never loading a whole file.

    Corrupt sections are also emitted as records, for `derive_records` to report. Decompression failures raise.
    """

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for file_system, path in (
            resolve_arrow_file_system(path)
            for batch in batches
            for path in batch["path"].to_pylist()
        ):
            with io.BufferedReader(
                file_system.open_input_stream(path), _BATCH_BYTES
            ) as archive:
                for record in _iter_archive_records(archive):
                    buffer.append(record)
                    if (n_bytes := n_bytes + len(record)) >= _BATCH_BYTES:
                        yield pa.record_batch({"record": buffer})
                        buffer, n_bytes = [], 0
        yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    files = list_files(spark, folder, "*.{warc,warc.gz}").select("path")
    return repartition_and_sort(files, ["path"]).mapInArrow(
        read_archives, "record binary"
    )


def derive_records(records: DataFrame) -> DataFrame:
    """Derive metadata and conversion records from each complete, uncompressed WARC response in the ``record`` column.

    Each output row has the derived record's ``warc_type``, ``record_id``, ``block_digest`` and serialized ``header``
    and ``block``, plus the response's id (``refers_to``), ``target_uri`` and ``source_payload_digest``. Ids and dates
    are derived from the response, so reruns are byte-identical and duplicate records produce duplicate rows.

    Other record types are skipped, and a response that is neither HTML nor text produces only metadata. An empty page
    produces an empty conversion record, and long pages are not truncated. A record that is null, is truncated, fails
    digest validation or is otherwise unreadable produces only a metadata record, with the reason also in ``problem``.
    Other columns are ignored, and empty input produces empty output.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "record", _BATCH_BYTES):
            rows = [
                row
                for record in batch["record"].to_pylist()
                for row in iter_derived_records(record)
            ]
            yield pa.RecordBatch.from_pylist(rows, _DERIVED_SCHEMA)

    record_bytes = coalesce(col("record").cast("binary"), lit(b"")).alias("record")
    return ensure_parallelism(records.select(record_bytes)).mapInArrow(
        derive_batches, from_arrow_schema(_DERIVED_SCHEMA)
    )


def write_derived_records(derived: DataFrame, path: str) -> None:
    """Write derived records to a new ``path`` as gzipped WARC files, partitioned by ``warc_type``."""
    records = derived.select("warc_type", concat("header", "block"))
    records.write.partitionBy("warc_type").text(
        path, compression="gzip", lineSep="\r\n\r\n"
    )


def iter_derived_records(record: bytes) -> Iterator[dict[str, str | None]]:
    """Yield the `derive_records` output rows for a single record."""
    version, fields, record_body = split_message(record)
    source_headers = headers_to_dict(fields)
    if (
        version.startswith("WARC/")
        and source_headers.get("warc-type", "").lower() != "response"
    ):
        return

    envelope = {"Format": version[:16], "WARC-Header-Metadata": _fields_to_dict(fields)}
    blocks, problem = {}, None
    try:
        if not version.startswith("WARC/"):
            raise ValueError("not a WARC record")
        if (text := _read_response(record_body, source_headers, envelope)) is not None:
            blocks["conversion"] = text
    except ValueError as error:
        envelope["Problem"] = problem = str(error)
    blocks = {
        "metadata": json.dumps(
            {"Envelope": envelope}, ensure_ascii=False, separators=(",", ":")
        ),
        **blocks,
    }

    source_id = source_headers.get("warc-record-id") or _compute_digest(record)
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}').urn}>"
        for warc_type in blocks
    }
    for warc_type, block in blocks.items():
        content = block.encode()
        header = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_ids[warc_type],
            "WARC-Date": source_headers.get("warc-date") or _UNKNOWN_DATE,
            "WARC-Target-URI": source_headers.get("warc-target-uri"),
            "WARC-Refers-To": source_headers.get("warc-record-id"),
            "WARC-Concurrent-To": (
                record_ids.get("conversion") if warc_type == "metadata" else None
            ),
            "WARC-Warcinfo-ID": source_headers.get("warc-warcinfo-id"),
            "WARC-Block-Digest": _compute_digest(content),
            "Content-Type": _CONTENT_TYPES[warc_type],
            "Content-Length": str(len(content)),
        }
        yield {
            "warc_type": warc_type,
            "record_id": record_ids[warc_type],
            "refers_to": header["WARC-Refers-To"],
            "target_uri": header["WARC-Target-URI"],
            "source_payload_digest": source_headers.get("warc-payload-digest")
            or envelope.get("Payload-Digest"),
            "block_digest": header["WARC-Block-Digest"],
            "problem": problem,
            "header": _format_header(header),
            "block": block,
        }


def _iter_archive_records(archive: BinaryIO) -> Iterator[bytes]:
    header_lines = []
    while line := archive.readline(_BATCH_BYTES):
        if line.strip():
            header_lines.append(line)
        elif header_lines:
            header = b"".join([*header_lines, line])
            header_lines = []
            length = headers_to_dict(split_message(header)[1]).get("content-length", "")
            yield header + archive.read(
                int(length) if header.startswith(b"WARC/") and length.isdecimal() else 0
            )
    if header_lines:
        yield b"".join(header_lines)


def _read_response(
    record_body: bytes, source_headers: dict[str, str], envelope: dict
) -> str | None:
    """Populate ``envelope`` with whatever response metadata can be parsed, and return the page text, if any."""
    length = source_headers.get("content-length", "")
    if not length.isdecimal() or int(length) > len(record_body):
        raise ValueError("record is cut short or has no length")
    block = record_body[: int(length)]
    envelope["Block-Digest"] = source_headers.get(
        "warc-block-digest"
    ) or _compute_digest(block)
    if not _digest_matches(source_headers.get("warc-block-digest"), block):
        raise ValueError("block differs from its digest")

    status_line, fields, body = split_message(block)
    if not status_line.startswith("HTTP/"):
        return None
    http_headers = headers_to_dict(fields)
    payload = decode_chunked_body(body, http_headers)
    envelope["Payload-Digest"] = (
        declared_digest := source_headers.get("warc-payload-digest")
    ) or _compute_digest(payload)
    response = envelope["HTTP-Response-Metadata"] = {
        "Response-Message": dict(
            zip(
                ("Version", "Status", "Reason"),
                status_line.split(maxsplit=2),
                strict=False,
            )
        ),
        "Headers": _fields_to_dict(fields),
        "Entity-Length": len(payload),
    }
    # Crawlers disagree on whether the payload digest is computed before or after chunked decoding.
    if not _digest_matches(declared_digest, payload) and not _digest_matches(
        declared_digest, body
    ):
        raise ValueError("payload differs from its digest")
    if (page := read_page(payload, http_headers)) is None:
        return None
    response["HTML-Metadata"] = {
        "Head": {"Title": page.title, "Metas": page.metas},
        "Links": page.links,
    }
    return page.text


def _format_header(fields: dict[str, str | None]) -> str:
    return "".join(
        [
            "WARC/1.1\r\n",
            *(f"{name}: {value}\r\n" for name, value in fields.items() if value),
            "\r\n",
        ]
    )


def _fields_to_dict(fields: HeaderFields) -> dict[str, str | list[str]]:
    """Convert header fields to a dict, collecting the values of a repeated field into a list."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in fields:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }


def _compute_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _digest_matches(declared_digest: str | None, content: bytes) -> bool:
    """Check content against a hex or Base32 digest. A missing digest or unknown algorithm counts as a match."""
    algorithm, _, value = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
