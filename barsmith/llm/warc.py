"""WARC derivatives: metadata and plain-text conversion records for web responses.

Each response gives two records.  The metadata record holds what the page says
about itself and the source's HTTP headers and payload digest; the conversion
record holds the readable text.  Both name the response they come from in
``WARC-Refers-To``, and each other in ``WARC-Concurrent-To``.  Record ids follow
from the response's id, so a repeated run gives the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.tokenstore import open_store
from barsmith.session import materialize

RECORD = "page_id long, type string, record_id string, refers_to string, headers map<string,string>, content string"
#: Parts of a page that hold no readable text.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|head|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
#: Elements that begin a line.
BREAKS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
#: White space within a line that is more than a single space.
SPACE = re.compile(r"[^\S\n ][^\S\n]*| [^\S\n]+")
LINES = re.compile(r" ?\n[\s]*")
TITLE = re.compile(r"<title\b[^<>]*>(.*?)(?:</title|\Z)", re.S | re.I)
LANG = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def replace_tags(tag: re.Pattern, by: str, page: str) -> str:
    """Look for tags only up to the last ``>``, so that no search for the end of one is in vain."""
    end = page.rfind(">") + 1
    return tag.sub(by, page[:end]) + page[end:]


def readable(page: str) -> str:
    """The text of a page, a line for each block of it."""
    text = html.unescape(replace_tags(TAG, "", replace_tags(BREAKS, "\n", HIDDEN.sub(" ", page.replace("\n", " ")))))
    return LINES.sub("\n", SPACE.sub(" ", text)).strip()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and payload of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("iso-8859-1").split("\r\n")
    return status, [(k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in lines)], payload


def one_line(value: str) -> str:
    return " ".join(value.split())


def derivatives(record_id: str, uri: str, date: str, block: bytes) -> list[tuple[str, str, dict[str, str], str]]:
    """Type, id, headers and content of the records for one response."""
    status, headers, payload = split_response(block)
    kind = next((v for k, v in headers if k.lower() == "content-type"), "")
    found = CHARSET.search(kind) or CHARSET.search(payload[:1024].decode("ascii", "ignore"))
    try:
        page = payload.decode(found[1] if found else "utf-8", "replace")
    except LookupError:
        page = payload.decode("utf-8", "replace")
    title, lang = TITLE.search(page), LANG.search(page)
    fields = [("source-status", status), *((f"source-header-{k.lower()}", v) for k, v in headers), ("source-payload-digest", digest(payload))]
    fields += [("title", html.unescape(title[1]))] if title else []
    fields += [("language", lang[1])] if lang else []
    for link in LINK.finditer(page):
        target = html.unescape(link[1] or link[2] or link[3] or "")
        try:
            fields.append(("outlink", urljoin(uri, target.strip())))
        except ValueError:  # not an address
            fields.append(("outlink", target.strip()))
    about = "".join(f"{k}: {one_line(v)}\r\n" for k, v in fields)
    ids = [f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, record_id + kind)}>" for kind in ("metadata", "conversion")]
    out = []
    for i, (name, content, mime) in enumerate((("metadata", about, "application/warc-fields"), ("conversion", readable(page), "text/plain; charset=utf-8"))):
        raw = content.encode("utf-8", "replace")
        out.append((name, ids[i], {
            "WARC-Type": name, "WARC-Record-ID": ids[i], "WARC-Date": date, "WARC-Target-URI": one_line(uri), "WARC-Refers-To": record_id,
            "WARC-Concurrent-To": ids[1 - i], "WARC-Block-Digest": digest(raw), "Content-Type": mime, "Content-Length": str(len(raw)),
        }, raw.decode()))
    return out


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two records for each response, given as ``page_id, record_id, target_uri, date, block``.

    ``block`` is the HTTP response as received.  A null block is an empty
    response, a null address an empty one; repeated rows give repeated records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, shape = ["page_id", "type", "record_id", "refers_to", "headers", "content"], pa.map_(pa.string(), pa.string())
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for page_id, record_id, uri, date, block in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    for kind, own_id, headers, content in derivatives(record_id, uri or "", date, block or b""):
                        rows.append((page_id, kind, own_id, record_id, list(headers.items()), content))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), shape, pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return responses.selectExpr("page_id", "record_id", "target_uri", "date", "cast(block as binary) as block").mapInArrow(run, RECORD)


def to_responses(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Pages as ``page_id, url, html`` in the form of HTTP responses; their id follows from address and page."""
    digits = F.sha2(F.concat_ws("\n", F.coalesce("url", F.lit("")), F.col("page_id").cast("string")), 256)
    record_id = F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.substring(digits, 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))
    body = F.coalesce("html", F.lit(""))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return pages.select(F.col("page_id").cast("long").alias("page_id"), record_id.alias("record_id"), F.col("url").alias("target_uri"), F.lit(date).alias("date"), F.encode(F.concat(head, body), "utf-8").alias("block"))


def write_warc(records: DataFrame, path: str) -> DataFrame:
    """Write records to compressed WARC files below ``path``, one for each task; returns ``file, n_records``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = open_store(path)
        name, count, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for headers, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if out is None:
                    fs.create_dir(folder, recursive=True)
                    out = fs.open_output_stream(f"{folder}/{name}", compression=None)
                head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
                out.write(gzip.compress(head.encode() + content.encode() + b"\r\n\r\n", mtime=0))
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "n_records": count}])

    return materialize(records.select("headers", "content").mapInArrow(write, "file string, n_records long"))


def derive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Metadata and conversion records for every landed page."""
    return build_derivatives(to_responses(spark.read.parquet(f"{root}/pages.parquet")))
