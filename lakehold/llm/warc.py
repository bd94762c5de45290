"""Web archives: write pages as WARC records, and make whole-file gzip archives readable record by record.

Archives written as one gzip stream can only be read from their start.  The normalizer inflates such a stream
once, writes every record as a gzip member of its own, and lists the members' offsets in an index
beside the archives; any record can then be read alone.  Records are copied in small chunks, so
neither a large archive nor a large record has to fit in memory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehold.llm.common import saved
from lakehold.llm.files import create, open_file, open_stream
from lakehold.runtime import new_workspace, ship_package

CHUNK = 1 << 20
_INDEX = "archive string, offset long, length long"
_RECORDS = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text as WARC headers have it: 32 upper-case base32 digits."""
    part = lambda k: F.lpad(F.conv(F.substring(F.sha1(text), 10 * k + 1, 10), 16, 32), 8, "0")
    return F.translate(F.concat(*map(part, range(4))), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page, each file as a single gzip stream.

    Of pages with equal payloads of at least `min_revisit_bytes`, the one with the smallest id is a response;
    the others are revisits that name it and leave the payload out.  A null page is an empty payload.
    """
    html = F.coalesce(F.col(html_col), F.lit("")).cast("string")
    url = F.regexp_replace(F.coalesce(F.col(url_col), F.lit("about:blank")), r"[\s\p{Cntrl}]", "%20")
    page = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("place"), url.alias("url"),
                        html.alias("html"), base32_sha1(html).alias("digest"), F.octet_length(html).alias("bytes"))
    first = (page.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1"))
    again = (page.where(F.col("bytes") >= min_revisit_bytes).select("place", "digest").join(first, "digest")
             .where("place != first").select("place", F.col("first").cast("string").alias("first")).distinct())
    rows = page.join(again, "place", "left")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    revisit = F.col("first").isNotNull()
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce("id", F.lit("")), F.lit(">\r\nWARC-Target-URI: "), F.col("url"),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {_SAME}\r\nWARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit("\r\n\r\n"), block)
    rows.select(record).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def _header(stream: io.BufferedIOBase) -> tuple[bytes, dict[str, str]]:
    """A block of header lines with its blank line, and its fields; b"" at the end of the stream."""
    raw = b""
    while line := stream.readline():
        if not raw and line in (b"\r\n", b"\n"):
            continue  # what separates records
        raw += line
        if line in (b"\r\n", b"\n"):
            break
    fields = (line.split(":", 1) for line in raw.decode("utf-8", "replace").splitlines()[1:] if ":" in line)
    return raw, {name.strip().lower(): value.strip() for name, value in fields}


def _rewrite(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source in batch["path"].to_pylist():
            members, (path, out) = [], create(folder, ".warc.gz")
            with out, gzip.GzipFile(fileobj=open_stream(source)) as whole:
                stream = io.BufferedReader(whole, CHUNK)
                while True:
                    raw, fields = _header(stream)
                    if not raw:
                        break
                    start, member = out.tell(), zlib.compressobj(wbits=31)
                    out.write(member.compress(raw))
                    left = int(fields["content-length"])
                    while left:
                        part = stream.read(min(left, CHUNK))
                        if not part:
                            raise EOFError(f"{source} ends inside a record")
                        out.write(member.compress(part))
                        left -= len(part)
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    members.append((start, out.tell() - start))
            if members:
                offset, length = zip(*members)
                yield pa.record_batch({"archive": [path] * len(members), "offset": offset, "length": length})


def normalize_archives(source: DataFrame, folder: str) -> DataFrame:
    """Rewrite whole-file gzip archives (column `path`) with a gzip member per record.

    Returns the index, which is also written to `folder`/index: archive, offset and length of every member.
    """
    ship_package(source.sparkSession)
    files = source.select("path").repartition(max(1, source.count()))
    return saved(files.mapInArrow(partial(_rewrite, folder=f"{folder}/archives"), _INDEX), f"{folder}/index")


def _id(field: str | None) -> str | None:
    return field.removeprefix("<urn:page:").removesuffix(">") if field else None


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    archive, opened = None, None
    for batch in batches:
        rows = []
        for path, offset, length in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length"))):
            if path != archive:
                archive, opened = path, open_file(path)
            opened.seek(offset)
            with gzip.GzipFile(fileobj=io.BytesIO(opened.read(length))) as member:
                stream = io.BufferedReader(member, CHUNK)
                _, warc = _header(stream)
                raw, http = _header(stream)
                size, digest = int(http["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:")
                if warc["warc-type"] == "response":
                    sha1, size = hashlib.sha1(), int(warc["content-length"]) - len(raw)
                    left = size
                    while left:
                        part = stream.read(min(left, CHUNK))
                        sha1.update(part)
                        left -= len(part)
                    digest = base64.b32encode(sha1.digest()).decode()
                rows.append((_id(warc["warc-record-id"]), warc["warc-type"], _id(warc.get("warc-refers-to")), digest, size))
        names = [c.split()[0] for c in _RECORDS.split(", ")]
        kinds = [pa.string()] * 4 + [pa.int64()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)], names=names)


def read_records(index: DataFrame) -> DataFrame:
    """Read every indexed record by its offset: ids, type, and size and digest of the full payload.

    A response's payload is measured; a revisit states those of the payload it refers to.
    """
    return index.mapInArrow(_records, _RECORDS)


def archive_pages(pages: DataFrame, folder: str | None = None, **options) -> DataFrame:
    """Write pages as whole-file archives, normalize them, and return the index of their records."""
    spark = pages.sparkSession
    folder = folder or new_workspace(spark, "archives")
    write_archives(pages, f"{folder}/whole", **options)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(f"{folder}/whole").select("path")
    return normalize_archives(files, folder)
