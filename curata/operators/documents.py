"""Ordered assembly of paged documents: page numbering and text concatenation per document.

A document can hold a large share of all pages, so no operator here sends a whole document
through one task before it has to. Pages are grouped into buckets of ``bucket_size``
consecutive page numbers; a bucket is numbered or concatenated on its own, and only the
per-bucket results - one row per bucket - meet per document. Everything is built from
Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SIZE = 512


def _bucket(page: str, size: int) -> Column:
    return F.floor(F.col(page) / F.lit(size)).cast("long")


def distinct_pages(pages: DataFrame, doc: str = "doc_id", page: str = "page_no") -> DataFrame:
    """One row per ``(doc, page)``: rows equal in both are copies, so any one is kept."""
    return pages.dropDuplicates([doc, page])


def number_pages(
    pages: DataFrame, doc: str = "doc_id", page: str = "page_no", seq: str = "seq",
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Adds ``seq``: each document's pages numbered 1, 2, ... in ascending ``page`` order,
    without gaps, whatever the page numbers are. Input rows must be distinct per
    ``(doc, page)``.

    Numbering within a bucket is a window over at most ``bucket_size`` rows; a bucket's
    offset is the number of pages in the document's earlier buckets, from a window over the
    per-bucket counts.
    """
    b = pages.withColumn("_bucket", _bucket(page, bucket_size))
    sizes = b.groupBy(doc, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        doc,
        "_bucket",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(doc).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_off"),
    )
    local = F.row_number().over(Window.partitionBy(doc, "_bucket").orderBy(page))
    numbered = b.withColumn("_pos", local)
    return numbered.join(offsets, [doc, "_bucket"]).select(
        *pages.columns, (F.col("_off") + F.col("_pos")).cast("int").alias(seq)
    )


def assemble(
    fragments: DataFrame, doc: str = "doc_id", page: str = "page_no", text: str = "fragment",
    sep: str = "\n", bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """``(doc, n_pages, body)``: per document, the fragments joined by ``sep`` in ascending
    numeric ``page`` order (so 10 follows 9). Input rows must be distinct per ``(doc, page)``;
    a null fragment counts as empty.

    Fragments are first joined per bucket of consecutive page numbers, then the bucket
    strings per document, so sorting a large document is spread over many tasks.
    """
    frag = F.coalesce(F.col(text), F.lit(""))
    per_bucket = (
        fragments.select(doc, _bucket(page, bucket_size).alias("_bucket"), F.struct(F.col(page).alias("p"), frag.alias("t")).alias("_f"))
        .groupBy(doc, "_bucket")
        .agg(F.array_sort(F.collect_list("_f")).alias("_fs"))
        .select(
            doc,
            "_bucket",
            F.size("_fs").alias("_n"),
            F.array_join(F.transform("_fs", lambda f: f["t"]), sep).alias("_body"),
        )
    )
    per_doc = per_bucket.groupBy(doc).agg(
        F.sum("_n").cast("int").alias("n_pages"),
        F.array_sort(F.collect_list(F.struct(F.col("_bucket").alias("b"), F.col("_body").alias("t")))).alias("_bs"),
    )
    return per_doc.select(doc, "n_pages", F.array_join(F.transform("_bs", lambda f: f["t"]), sep).alias("body"))
