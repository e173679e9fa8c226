"""Scanned documents as HTML: OCR page texts escaped, rendered as page blocks and assembled
in page order into one HTML document per ``doc_id``.

Input: ``page_texts (doc_id, page_no, text)``, one row per page, in any order; rows equal in
``(doc_id, page_no)`` are copies of one page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.text import escape_html, render_page
from curata.operators.documents import assemble, distinct_pages, number_pages
from curata.session import read_table, run_dir
from curata.sources.files import read_documents, write_documents

# Opening and closing lines of an assembled HTML document.
HTML_PREFIX = "<html><body style='font-family: sans-serif; line-height: 1.6; padding: 20px;'>"
HTML_SUFFIX = "</body></html>"


def pages(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pages of the OCR table."""
    return distinct_pages(read_table(spark, root, "page_texts").select("doc_id", "page_no", "text"))


def build_documents(page_rows: DataFrame) -> DataFrame:
    """``doc_id, html`` from distinct ``(doc_id, page_no, text)`` rows: every page rendered,
    blank ones included, between the document's opening and closing lines."""
    rendered = page_rows.select("doc_id", "page_no", render_page(F.col("page_no"), escape_html(F.col("text"))).alias("fragment"))
    body = assemble(rendered, text="fragment")
    html = F.concat_ws("\n", F.lit(HTML_PREFIX), F.col("body"), F.lit(HTML_SUFFIX))
    return body.select("doc_id", html.alias("html"))


def number_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct page with its position in its document, from 1."""
    return number_pages(pages(spark, root).select("doc_id", "page_no"))


def assemble_document(spark: SparkSession, root: str) -> DataFrame:
    """Each document's page texts joined by newlines in page order, with the page count."""
    return assemble(pages(spark, root), text="text")


def escape_html_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct page's text escaped for HTML."""
    return pages(spark, root).select("doc_id", "page_no", escape_html(F.col("text")).alias("escaped"))


def render_page_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct page as an HTML block headed by its page number."""
    return pages(spark, root).select(
        "doc_id", "page_no", render_page(F.col("page_no"), escape_html(F.col("text"))).alias("fragment")
    )


def pages_to_html(spark: SparkSession, root: str) -> DataFrame:
    """One HTML document per scanned document, written as one UTF-8 file per ``doc_id``
    below the shared folder; the returned rows are the assembled documents."""
    docs = build_documents(pages(spark, root))
    out = run_dir(spark, "pages_to_html")
    docs.write.parquet(f"{out}/documents")
    stored = spark.read.parquet(f"{out}/documents")
    write_documents(stored, f"{out}/files", HTML_SUFFIX)
    return stored


def write_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Assembled documents written one file per ``doc_id`` and read back from the files."""
    docs = build_documents(pages(spark, root))
    out = run_dir(spark, "write_documents")
    write_documents(docs, out, HTML_SUFFIX)
    return read_documents(spark, out)


# ---------------------------------------------------------------- result statements (SQL)
# DuckDB statements over the input tables that state what the jobs above return.

_DISTINCT_PAGES_SQL = "select doc_id, page_no, any_value(text) as text from page_texts group by doc_id, page_no"
_ESCAPED_SQL = (
    "replace(replace(replace(replace(coalesce(text, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), chr(10), '<br>')"
)
_FRAGMENT_SQL = (
    "'<div style=''margin-bottom: 40px; border-bottom: 1px solid #ccc;''><h2 style=''color: #2c3e50;''>Page '"
    f" || cast(page_no as varchar) || '</h2><p>' || {_ESCAPED_SQL} || '</p></div>'"
)

NUMBER_PAGES_SQL = f"""
select doc_id, page_no, cast(row_number() over (partition by doc_id order by page_no) as integer) as seq
from ({_DISTINCT_PAGES_SQL})
"""

ASSEMBLE_DOCUMENT_SQL = f"""
select doc_id, cast(count(*) as integer) as n_pages, string_agg(coalesce(text, ''), chr(10) order by page_no) as body
from ({_DISTINCT_PAGES_SQL}) group by doc_id
"""

ESCAPE_HTML_SQL = f"select doc_id, page_no, {_ESCAPED_SQL} as escaped from ({_DISTINCT_PAGES_SQL})"

RENDER_PAGE_SQL = f"select doc_id, page_no, {_FRAGMENT_SQL} as fragment from ({_DISTINCT_PAGES_SQL})"

PAGES_TO_HTML_SQL = f"""
select doc_id,
       '<html><body style=''font-family: sans-serif; line-height: 1.6; padding: 20px;''>' || chr(10)
       || string_agg({_FRAGMENT_SQL}, chr(10) order by page_no) || chr(10) || '</body></html>' as html
from ({_DISTINCT_PAGES_SQL}) group by doc_id
"""
