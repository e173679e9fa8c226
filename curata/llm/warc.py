"""WARC archives of captured pages, and their index in capture order.

Pages are written as WARC 1.1 records by Spark's text writer: the blank lines that end a record
are the writer's line separator. Of captures with the same payload one is stored and the others
refer to it. Reading an archive back gives its captures as a run sorted by URL key and time.
The runs are then merged by range of keys: each task takes the piece of every run that falls
into its range and merges the pieces with a loser tree, so the index as a whole is in order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.common import join_groups, stored
from curata.session import read_table, run_dir

#: Shorter payloads are stored each time.
LEAST_BYTES = 1000
END = "\r\n\r\n"
CAPTURE = "url_key string, captured long, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES) -> None:
    """Write a record per row of ``pages`` (page_id, url, html, and captured in epoch seconds).

    Of equal payloads of ``least_bytes`` or more, the one with the largest page_id is stored as a
    response and the others become revisit records of it.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    sums = stored(pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("n")), "payload_digests")
    sums = sums.filter(F.col("n") >= least_bytes)
    newest = stored(sums.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).filter("copies > 1"), "repeated_payloads")
    revisits = join_groups(sums, newest, "digest", "copies").filter("page_id < original").select("page_id", "original").distinct()
    rows = pages.join(stored(revisits, "revisits"), "page_id", "left")

    def urn(page: str) -> F.Column:
        digits = F.lpad(F.lower(F.hex(page)), 32, "0")
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))

    new = F.col("original").isNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(payload), F.lit(END))
    block = F.when(new, F.concat(http, payload)).otherwise(http)
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")
    heads = [
        ("WARC-Type", F.when(new, "response").otherwise("revisit")),
        ("WARC-Record-ID", urn("page_id")),
        ("WARC-Date", F.date_format(F.timestamp_seconds("captured"), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(payload.cast("binary")))),
        ("WARC-Refers-To", F.when(~new, urn("original"))),
        ("WARC-Profile", F.when(~new, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in heads))
    rows.select(F.concat(head, F.lit(END), block).alias("value")).write.option("lineSep", END).option("compression", "gzip").text(folder)


def url_key(url: str) -> str:
    """``url`` in sort order: reversed host, then path and query, in lower case."""
    try:
        parts = urlsplit(url.strip().lower())
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    host = ",".join(reversed(host.removeprefix("www.").split(".")))
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content block of each record of an uncompressed archive."""
    while line := archive.readline():
        if line.startswith(b"WARC/"):
            head = {}
            while (line := archive.readline()).strip():
                name, _, value = line.decode().partition(":")
                head[name.lower()] = value.strip()
            yield head, archive.read(int(head["content-length"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of all archives in ``folder``, those of each archive (``run``) in order."""

    def number(urn: str | None) -> int | None:
        value = int(urn.strip("<>").removeprefix("urn:uuid:").replace("-", "")[-16:], 16) if urn else None
        return value if value is None or value < 1 << 63 else value - (1 << 64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from datetime import datetime

        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                captures = []
                with gzip.open(io.BytesIO(content.as_buffer()), "rb") as archive:
                    for head, block in records(io.BufferedReader(archive, 1 << 20)):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        kind, digest = head["warc-type"], head["warc-payload-digest"].removeprefix("sha1:")
                        size = int(http.rpartition(b":")[2])
                        if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                            raise ValueError(f"damaged record {head['warc-record-id']} in {path}")
                        time = int(datetime.fromisoformat(head["warc-date"]).timestamp())
                        captures.append((url_key(head["warc-target-uri"]), time, number(head["warc-record-id"]), size, digest, kind, number(head.get("warc-refers-to"))))
                captures.sort(key=lambda c: c[:3])
                yield _captures(captures, run=path)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(run, f"{CAPTURE}, run string")


def _captures(rows: list[tuple], run: str | None = None) -> pa.RecordBatch:
    kinds = {"url_key": pa.string(), "captured": pa.int64(), "page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
    columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds.values())]
    if run is not None:
        kinds["run"] = pa.string()
        columns.append(pa.array([run] * len(rows), pa.string()))
    return pa.record_batch(columns, list(kinds))


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """The rows of sorted ``runs`` in order of their first three fields, by a loser tree.

    Inner node k of the tree keeps the run that lost there; the winner of all is above. After
    a row is taken, only the matches between its run's leaf and the top are played again.
    """
    n = len(runs)
    at, losers = [0] * n, [-1] * max(n, 1)

    def key(run: int) -> tuple:
        return (0, runs[run][at[run]][:3], run) if at[run] < len(runs[run]) else (1, (), run)

    def play(run: int) -> int:
        node = (run + n) // 2
        while node:
            if losers[node] < 0:  # first match here: wait for the other side
                losers[node] = run
                return -1
            if key(losers[node]) < key(run):
                run, losers[node] = losers[node], run
            node //= 2
        return run

    winner = -1
    for run in range(n):
        winner = play(run)
    while n and at[winner] < len(runs[winner]):
        yield runs[winner][at[winner]]
        at[winner] += 1
        winner = play(winner)


def capture_index(captures: DataFrame) -> DataFrame:
    """``captures`` merged over all runs: ordered by URL key, time and page within and across partitions."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        merged, out = merge_runs([[r[:-1] for r in run] for _, run in groupby(rows, key=lambda r: r[-1])]), []
        for row in merged:
            out.append(row)
            if len(out) == 10_000:
                yield _captures(out)
                out = []
        yield _captures(out)

    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = captures.repartitionByRange(parts, "url_key", "captured", "page_id").sortWithinPartitions("run", "url_key", "captured", "page_id")
    return ranges.mapInArrow(merge, CAPTURE)


def archive(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in ``folder`` and return the index read back from it.

    The index has a row per page: url_key, captured (epoch seconds; the page_id where
    ``pages`` has no such column), page_id, payload_bytes and payload_digest (SHA-1) of the
    full payload, record_type and refers_to. A null html is an empty payload, a null url an empty
    one. Repeated rows are one capture; rows without a page_id are left out; an empty table
    gives an empty index.
    """
    time = F.col("captured") if "captured" in pages.columns else F.pmod("page_id", F.lit(1 << 32))
    pages = pages.select("page_id", "url", "html", F.coalesce(time, F.lit(0)).cast("long").alias("captured")).filter("page_id is not null")
    write_archives(pages, folder, least_bytes)
    captures = stored(read_archives(pages.sparkSession, folder).dropDuplicates(["page_id"]), "captures")
    return capture_index(captures)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All ``pages`` archived below the session's shared folder, and their index."""
    return archive(read_table(spark, root, "pages"), run_dir(spark, "warc"))


#: What the index says of each page, as one statement over ``pages``.
PAGE_ARCHIVES_SQL = """
with p as (select page_id, octet_length(encode(coalesce(html, ''))) n, sha1(coalesce(html, '')) h from pages),
     q as (select *, max(page_id) over (partition by h) as newest from p)
select page_id, n, h, case when n >= 1000 and page_id < newest then 'revisit' else 'response' end,
       case when n >= 1000 and page_id < newest then newest end
from q
"""
