"""WARC archives of web pages in which repeated payloads are stored once.

Headers are grouped by payload digest. One record of each group keeps its payload
as a response; the others become revisit records that refer to it.

Archives are written and read with Spark's text format. A record ends with an
empty line twice, which serves as the line separator when writing. Reading goes
line by line and counts bytes, so a task holds one record at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.sources.tables import read_table, run_path, stored

PAGE_URN = "urn:palaver:page:"

RECORD_FIELDS = (
    "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, payload string"
)

ARCHIVE_PAGES_SQL = r"""
with p as (select page_id, encode(coalesce(html, '')) as payload from pages),
d as (select page_id, octet_length(payload) as payload_bytes, sha1(payload) as digest from p),
g as (select digest, max(page_id) as original from d group by digest)
select page_id, payload_bytes, digest, case when page_id = original then 'response' else 'revisit' end as record_type,
       case when page_id <> original then original end as refers_to
from d join g using (digest)
"""


def payload_digest(payload: Column) -> Column:
    """SHA-1 of the UTF-8 bytes in upper-case base32."""
    hexes = F.sha1(payload.cast("binary"))
    # 10 hex digits are 8 digits to base 32, which conv writes as 0-9 and A-V
    parts = [F.lpad(F.conv(F.substring(hexes, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(url: Column) -> Column:
    """A URL that fits on a header line."""
    return F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]+", "%20")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Columns page_id, url, payload, digest, original (the page_id that keeps the payload).

    Of pages with equal payloads of at least ``min_bytes`` bytes, the largest
    page_id is the original; smaller payloads are all originals. Only page_id and
    digest are grouped, and each task first reduces its copies to one row. The
    result is stored, so that the join can split the pages of a frequent payload.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), payload_digest(payload).alias("digest"))
    originals = stored(rows.groupBy("digest").agg(F.max("page_id").alias("original")), "original-pages")
    large = F.octet_length("payload") >= min_bytes
    return rows.join(originals, "digest").withColumn("original", F.when(large, F.col("original")).otherwise(F.col("page_id")))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, written_at: datetime | None = None) -> None:
    """Write one record per page to gzipped WARC files in the folder ``path``.

    All headers are made anew. A null html gives an empty payload, and a null URL
    an empty target.
    """
    date = (written_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    line = F.lit("\r\n")
    revisit = F.col("page_id") != F.col("original")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), line, line)
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    refers = F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
        F.lit(f"WARC-Refers-To: <{PAGE_URN}"), F.col("original"), F.lit(">\r\n"),
    )
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"), line,
        F.lit(f"WARC-Record-ID: <{PAGE_URN}"), F.col("page_id"), F.lit(">\r\n"),
        F.lit(f"WARC-Date: {date}\r\nWARC-Target-URI: "), _header(F.col("url")), line,
        F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), line,
        F.when(revisit, refers).otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), line, line,
        block,
    )
    resolve_revisits(pages, min_bytes).select(record.alias("value")).write.text(path, compression="gzip", lineSep="\r\n\r\n")


class RecordReader:
    """Puts WARC records together from the lines of an archive, one record at a time."""

    def __init__(self) -> None:
        self.fields: dict[str, str] = {}
        self.missing = -1  # bytes of the block still to come; -1 in the header
        self.block: list[bytes] = []

    def feed(self, line: bytes) -> tuple | None:
        """Take a line without its line feed; returns the record that it completes."""
        if self.missing < 0:
            name, colon, value = line.rstrip(b"\r").decode().partition(":")
            if colon:
                self.fields[name.lower()] = value.strip()
            elif not name and self.fields:
                self.missing = int(self.fields["content-length"])
            return None
        self.block.append(line)
        self.missing -= len(line) + 1
        # the block is followed by two line ends, the first on its last line
        if self.missing > -2:
            return None
        length = int(self.fields["content-length"])
        content = b"\n".join(self.block)[:length]
        record = self._record(content)
        self.fields, self.missing, self.block = {}, -1, []
        return record

    def _record(self, content: bytes) -> tuple:
        get = self.fields.get
        payload = content.partition(b"\r\n\r\n")[2].decode() if get("warc-type") == "response" else None
        digest = get("warc-payload-digest", "").removeprefix("sha1:")
        refers_to = get("warc-refers-to")
        return (get("warc-record-id", "").strip("<>"), get("warc-type"), get("warc-target-uri"), digest, refers_to and refers_to.strip("<>"), payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzipped WARC files: RECORD_FIELDS, the payload null for revisits."""
    names = [f.split()[0] for f in RECORD_FIELDS.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, records, size = RecordReader(), [], 0
        for batch in batches:
            for line in batch.column(0).cast(pa.binary()):
                if (record := reader.feed(line.as_py())) is not None:
                    records.append(record)
                    size += len(record[-1] or "") + 500
                if size > 1 << 24:
                    yield _batch(records, names)
                    records, size = [], 0
        if records:
            yield _batch(records, names)

    return spark.read.text(path, lineSep="\n").mapInArrow(parse, RECORD_FIELDS)


def _batch(records: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, pa.string()) for c in zip(*records, strict=True)], names)


def record_report(records: DataFrame) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Revisit records take the payload's size from the response they refer to.
    """
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    heads = records.select(
        page("record_id").alias("page_id"), "record_type", "payload_digest", page("refers_to").alias("refers_to"), F.octet_length("payload").cast("long").alias("own_bytes")
    )
    responses = heads.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(F.max("own_bytes").alias("original_bytes"))
    return heads.join(responses, "refers_to", "left").select(
        "page_id", F.coalesce("own_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the folder's pages to archives in the shared folder and report what these hold."""
    path = run_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return record_report(read_archives(spark, path))
