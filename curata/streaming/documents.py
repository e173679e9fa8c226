"""Scanned documents assembled from page texts that arrive as a stream.

Pages are de-duplicated on ``(doc_id, page_no)`` with checkpointed streaming state, so a
copy arriving in a later micro-batch is dropped, and appended through Spark's exactly-once
file sink. Documents are then assembled from the stored pages in page order, whatever order
the pages arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curata.operators.kept_tables import keep, table_name
from curata.plans.documents import build_documents
from curata.session import run_dir
from curata.streaming.sources import start, stream_table


def start_pages(pages: DataFrame, job_dir: str, every: str | None = None) -> StreamingQuery:
    """Starts appending the distinct pages of the ``pages (doc_id, page_no, text)`` stream
    to the page table of ``job_dir``."""
    distinct = pages.select("doc_id", "page_no", "text").dropDuplicates(["doc_id", "page_no"])
    writer = distinct.writeStream.outputMode("append").format("parquet").option("path", f"{job_dir}/pages")
    return start(writer, f"{job_dir}/checkpoint", every)


def documents_table(spark: SparkSession, job_dir: str) -> DataFrame:
    """Assembles the documents of the pages stored so far in ``job_dir`` and makes them
    the job's stored documents; callable at any time while the stream runs."""
    docs = build_documents(spark.read.parquet(f"{job_dir}/pages"))
    return keep(docs, table_name("streamed_documents", job_dir))


def collect_pages(pages: DataFrame, job_dir: str) -> DataFrame:
    """Consumes the available page stream into ``job_dir``; returns the documents."""
    start_pages(pages, job_dir).awaitTermination()
    return documents_table(pages.sparkSession, job_dir)


def pages_to_html_stream(spark: SparkSession, root: str) -> DataFrame:
    """HTML documents of the page texts read as a stream."""
    return collect_pages(stream_table(spark, root, "page_texts"), run_dir(spark, "pages_to_html_stream"))
