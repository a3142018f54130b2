"""Parse archived HTTP responses into headers, page text, title and links."""

import codecs
import html
import re
import zlib
from dataclasses import dataclass, field

# Elements that start a new line, and elements whose content isn't text.
_BLOCK_TAGS = """
    address article aside blockquote body br caption dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5
    h6 head header hr li main nav ol option p pre section table title tr ul
""".split()
_NON_TEXT_TAGS = "script|style|template"
# Patterns consume unterminated constructs, to the end of the page if necessary, to avoid quadratic matching time.
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_NON_TEXT_TAGS})(?![\w-]).*?(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_REST_OF_TAG})>?|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_TAG_SEPARATORS = {
    slash + name: "\0" for name in _BLOCK_TAGS for slash in ("", "/")
} | {"td": " ", "th": " "}
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_FIELD_END = re.compile(r"\r?\n(?![ \t])")
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]{1,15})[^\n]*\n")
_HTML_TYPES = ("text/html", "application/xhtml+xml")
# Bodies that decompress beyond this size are rejected, so a decompression bomb can't exhaust a task's memory.
_MAX_BODY_BYTES = 256 << 20

HeaderFields = list[tuple[str, str]]


@dataclass
class Page:
    text: str
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def split_message(message: bytes) -> tuple[str, HeaderFields, bytes]:
    """Split a WARC record or HTTP message into its first line, ordered header fields and body."""
    header, *body_parts = _HEADER_END.split(message, maxsplit=1)
    try:
        first_line, *lines = _FIELD_END.split(header.decode())
    except UnicodeDecodeError:
        first_line, *lines = _FIELD_END.split(header.decode("latin-1"))
    unfolded = (" ".join(line.split()) if "\n" in line else line for line in lines)
    field_parts = (line.partition(":") for line in unfolded)
    fields = [
        (name.strip(), value.strip()) for name, colon, value in field_parts if colon
    ]
    return first_line, fields, b"".join(body_parts)


def headers_to_dict(fields: HeaderFields) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def decode_chunked_body(body: bytes, headers: dict[str, str]) -> bytes:
    """Decode a chunked body, or return it unchanged if parsing fails: crawlers often decode it but keep the header."""
    if "chunked" not in headers.get("transfer-encoding", "").lower():
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        if offset == size_match.end():
            return b"".join(chunks)
        chunks.append(body[size_match.end() : offset])
    return body


def read_page(payload: bytes, headers: dict[str, str]) -> Page | None:
    """Parse an HTML or plain-text payload, returning None for other types. Raises ValueError if decompression fails."""
    content_type = headers.get("content-type", "text/html")
    is_html = content_type.lower().startswith(_HTML_TYPES)
    if not is_html and not content_type.lower().startswith("text/plain"):
        return None
    text = _decode_payload(
        _decompress_payload(payload, headers.get("content-encoding", "").lower()),
        content_type,
    )
    return parse_html(text) if is_html else Page(text)


def parse_html(markup: str) -> Page:
    """Extract the visible text (one line per block), title, meta elements and links. Tolerates malformed input."""
    parts = _MARKUP.split(markup.replace("\0", ""))
    page, fragments = Page(""), [parts[0]]
    for tag, attributes, text in zip(
        parts[2::4], parts[3::4], parts[4::4], strict=True
    ):
        tag = tag and tag.lower()
        fragments += _TAG_SEPARATORS.get(tag, ""), text
        if tag == "title" and page.title is None:
            page.title = _normalize_text(text)
        elif tag == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif tag in ("a", "area", "link") and (
            url := _parse_attributes(attributes).get("href")
        ):
            page.links.append(
                {
                    "path": f"{tag.upper()}@/href",
                    "url": url,
                    "text": _normalize_text(text) if tag == "a" else "",
                }
            )
        elif tag in ("img", "iframe") and (
            url := _parse_attributes(attributes).get("src")
        ):
            page.links.append({"path": f"{tag.upper()}@/src", "url": url, "text": ""})
    page.text = "\n".join(
        filter(None, map(_normalize_text, "".join(fragments).split("\0")))
    )
    return page


def _normalize_text(text: str) -> str:
    return " ".join(_unescape_html(text).split())


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A numeric character reference exceeded Python's digit limit for integer conversion.
        return text


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(raw_attributes)
    return {
        name.lower(): _unescape_html(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in matches
    }


def _decompress_payload(payload: bytes, content_encoding: str) -> bytes:
    if content_encoding in ("", "identity"):
        return payload
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content coding {content_encoding}")
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(payload, _MAX_BODY_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return decompressed
    raise ValueError("compressed body is broken or too large")


def _decode_payload(payload: bytes, content_type: str) -> str:
    """Decode a payload, trying the byte-order mark, the header charset, the page's declared charset, then UTF-8."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if payload.startswith(bom)
    ]
    for charset in (
        *bom_charsets,
        *_CHARSET.findall(f"{content_type} {payload[:1024].decode('latin-1')}"),
    ):
        try:
            return payload.decode(charset, "replace").encode(errors="replace").decode()
        except (LookupError, ValueError):
            continue
    return payload.decode(errors="replace")
