"""WARC processing tests. All records and pages are synthetic, and some are deliberately malformed."""

import base64
import gzip
import hashlib
import json
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farelane.llm.warc import (
    iter_derived_records,
    derive_records,
    read_records,
    write_derived_records,
)
from farelane.llm.web_pages import parse_html
from tests.llm.made_up import with_conflicting_columns

SAMPLE_HTML = """<!DOCTYPE html><html><head><meta name=author content='N. N.'><title> Caf&eacute;  one </title>
<style>p{}</style><script>var t="</p>";</script></head><body><!-- <p>no</p> --><p>First <b>bold</b>
line<br>1 < 2 &amp; so on<ul><li><A HREF="/a?b=1&amp;c>d">Über</A></ul><img src=x.png><table><td>a<td>b</table>"""
EXPECTED_TEXT = "Café one\nFirst bold line\n1 < 2 & so on\nÜber\na b"


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_response_record(
    body: bytes,
    http_header: str = "Content-Type: text/html",
    number: int = 1,
    **overrides: str,
) -> bytes:
    block = (
        f"HTTP/1.1 200 OK\r\n{http_header}\r\nSet-Cookie: a\r\nSet-Cookie: b,\r\n c\r\n\r\n".encode()
        + body
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2020-02-03T04:05:06Z",
        "WARC-Target-URI": "http://example.org/",
        "WARC-Block-Digest": digest(block),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
        "Content-Length": len(block),
    } | {name.replace("_", "-"): value for name, value in overrides.items()}
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.0\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def parse_warc_records(archive: bytes) -> list[tuple[dict, bytes]]:
    records = []
    while archive:
        header, archive = archive.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and archive[length : length + 4] == b"\r\n\r\n"
        records.append((fields, archive[:length]))
        archive = archive[length + 4 :]
    return records


def table(spark, records: list):
    df = with_conflicting_columns(
        spark.createDataFrame([(record,) for record in records], "raw binary")
    )
    return df.withColumn("record", df["raw"])


def test_parse_html_extracts_text_title_and_links():
    page = parse_html(SAMPLE_HTML)
    assert (page.text, page.title, page.metas) == (
        EXPECTED_TEXT,
        "Café one",
        [{"name": "author", "content": "N. N."}],
    )
    expected_links = [("A@/href", "/a?b=1&c>d", "Über"), ("IMG@/src", "x.png", "")]
    assert [tuple(link.values()) for link in page.links] == expected_links


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<script>", '<a b="', "<a b= ", "&#1", "<"]
)
def test_unclosed_markup_parses_in_linear_time(opening):
    start_time = time.process_time()
    parse_html(opening * 100_000)
    assert time.process_time() - start_time < 3


def test_output_is_valid_warc_and_references_source_record(spark, tmp_path):
    body = SAMPLE_HTML.encode()
    write_derived_records(
        derive_records(table(spark, [make_response_record(body)])), f"{tmp_path}/out"
    )
    [(wet, text)], [(wat, metadata_json)] = (
        parse_warc_records(
            b"".join(
                gzip.decompress(file.read_bytes())
                for file in tmp_path.glob(f"out/warc_type={warc_type}/*.gz")
            )
        )
        for warc_type in ("conversion", "metadata")
    )
    assert (
        text.decode() == EXPECTED_TEXT
        and wat["WARC-Concurrent-To"] == wet["WARC-Record-ID"] != wat["WARC-Record-ID"]
    )
    for fields, block in ((wet, text), (wat, metadata_json)):
        assert (fields["WARC-Refers-To"], fields["WARC-Date"]) == (
            "<urn:test:1>",
            "2020-02-03T04:05:06Z",
        )
        assert (fields["WARC-Target-URI"], fields["WARC-Block-Digest"]) == (
            "http://example.org/",
            digest(block),
        )

    envelope = json.loads(metadata_json)["Envelope"]
    [(source_fields, _)] = parse_warc_records(
        make_response_record(body).replace(b"WARC/1.0", b"WARC/1.1")
    )
    assert (
        envelope["WARC-Header-Metadata"] == source_fields
        and envelope["Payload-Digest"] == source_fields["WARC-Payload-Digest"]
    )
    assert envelope["HTTP-Response-Metadata"]["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a", "b, c"],
    }


@pytest.mark.parametrize(
    ("body", "http"),
    [
        (gzip.compress("<p>café".encode()), "Content-Encoding: gzip"),
        (b"3\r\n<p>\r\n5;x\r\ncaf\xc3\xa9\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
        (b"<p>caf\xc3\xa9", "Transfer-Encoding: chunked"),
        (b"caf\xe9", "content-type: text/plain; charset=ISO-8859-1"),
        (
            b"<meta charset='cp1252'>caf\xe9",
            "Content-Type: text/html; charset=nonsense",
        ),
        ("café".encode("utf-16"), "Content-Type: text/html; charset=utf-8"),
    ],
)
def test_decodes_http_encodings_and_charsets(body, http):
    assert (
        list(iter_derived_records(make_response_record(body, http)))[1]["block"]
        == "café"
    )


@given(st.binary(), st.integers(0, 900))
def test_corrupt_records_do_not_raise(corrupt_bytes, offset):
    record = make_response_record(
        SAMPLE_HTML.encode(), WARC_Block_Digest="", WARC_Payload_Digest=""
    )
    for row in iter_derived_records(
        record[:offset] + corrupt_bytes + record[offset + len(corrupt_bytes) :]
    ):
        assert (
            len(parse_warc_records(f"{row['header']}{row['block']}\r\n\r\n".encode()))
            == 1
        )


def test_derive_records_handles_edge_cases(spark):
    wat_and_wet = [("metadata", None), ("conversion", None)]
    cases = [
        (make_response_record(b"", number=0), wat_and_wet),
        (make_response_record(b"<p>long</p>" * 300_000, number=1), wat_and_wet),
        *[(make_response_record(b"twice", number=2), wat_and_wet)] * 2,
        (
            make_response_record(b"\x89PNG", "Content-Type: image/png", 3),
            [("metadata", None)],
        ),
        (make_response_record(b"x", number=4, WARC_Type="request"), []),
        (
            make_response_record(b"cut short", number=5)[:-9],
            [("metadata", "record is cut short or has no length")],
        ),
        (
            make_response_record(b"was", number=6).replace(b"was", b"now"),
            [("metadata", "block differs from its digest")],
        ),
        (
            make_response_record(b"x", number=7, WARC_Payload_Digest=digest(b"y")),
            [("metadata", "payload differs from its digest")],
        ),
        (
            make_response_record(b"x", "Content-Encoding: gzip", 8),
            [("metadata", "compressed body is broken or too large")],
        ),
        (None, [("metadata", "not a WARC record")]),
    ]
    rows = derive_records(
        table(spark, [record for record, _ in cases]).coalesce(1)
    ).collect()
    assert [(row.warc_type, row.problem) for row in rows] == [
        row for _, expected in cases for row in expected
    ]
    expected_texts = ["", "\n".join(["long"] * 300_000), "twice", "twice"]
    assert [
        row.block for row in rows if row.warc_type == "conversion"
    ] == expected_texts
    assert len(set(rows)) == len({row.record_id for row in rows}) == len(rows) - 2


def test_read_records_splits_archives_into_records(spark, tmp_path):
    records = [
        make_response_record(
            b"WARC/1.0\r\n\r\n" * 400_000 * (number == 1), number=number
        )
        for number in range(5)
    ]
    (tmp_path / "a [1].warc.gz").write_bytes(b"".join(map(gzip.compress, records[:3])))
    (tmp_path / "b.warc").write_bytes(records[3] + b"damage\r\n\r\n" + records[4][:-9])
    (tmp_path / "notes.txt").write_bytes(records[0])
    expected = [
        *(record[:-4] for record in records[:4]),
        b"damage\r\n\r\n",
        records[4][:-9],
    ]
    assert sorted(
        row.record for row in read_records(spark, str(tmp_path)).collect()
    ) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert derive_records(table(spark, [])).collect() == []
