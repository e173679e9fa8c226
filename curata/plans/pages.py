"""Deleted-code lists scraped from fetched yearly web pages, and their comparison with the
addenda.

Input: ``list_responses (url, year, status, content_type, body, error, fetched_at)``, one
row per request of a yearly list page.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.text import strip_code_prefix
from curata.operators.tables import response_status, successful
from curata.plans.releases import addenda_text, build_deleted_records, deleted_codes_frame, exported
from curata.session import read_table, run_dir, stored
from curata.sources.html import html_list_items
from curata.sources.web import Request, fetch_with_cache, http_get, refresh

FIRST_YEAR, LAST_YEAR = 2016, 2026

log = logging.getLogger(__name__)


def list_pages(spark: SparkSession, root: str, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Responses of the requested list years."""
    return read_table(spark, root, "list_responses").filter(F.col("year").between(first, last))


def build_page_deletions(pages: DataFrame) -> DataFrame:
    """``code, libelle, annee_suppression`` of every code span of successful pages."""
    items = html_list_items(successful(pages))
    return items.select(
        "code",
        strip_code_prefix(F.col("item"), F.col("code")).alias("libelle"),
        F.col("year").alias("annee_suppression"),
    )


def page_deletions_frame(spark: SparkSession, root: str) -> DataFrame:
    return build_page_deletions(list_pages(spark, root))


def deleted_codes_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Deleted code and label pairs of the yearly list pages, exported as CSV.

    Skipped responses (non-200 or failed) are written to a report beside the export.
    """
    pages = list_pages(spark, root)
    out = run_dir(spark, "deleted_codes_from_pages")
    response_status(pages, "list_responses").filter(~F.col("ok")).write.parquet(f"{out}/skipped")
    return exported(build_page_deletions(pages), "deleted_codes_from_pages")


def html_list_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Code spans and their list-item text of every successful list page."""
    return html_list_items(successful(read_table(spark, root, "list_responses")))


def strip_code_prefix_job(spark: SparkSession, root: str) -> DataFrame:
    """List-item text without its leading code and separators."""
    items = html_list_items(successful(read_table(spark, root, "list_responses")))
    return items.select("url", "span_idx", "code", strip_code_prefix(F.col("item"), F.col("code")).alias("libelle"))


def filter_responses(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Status of every response of both response tables, with the reason of failures. In
    strict mode any 4xx or 5xx response fails the job instead."""
    tables = {name: read_table(spark, root, name) for name in ("list_responses", "register_responses")}
    if strict:
        for responses in tables.values():
            successful(responses, strict=True)
    list_status, register_status = (response_status(df, name) for name, df in tables.items())
    return list_status.unionByName(register_status)


def union_releases(spark: SparkSession, root: str) -> DataFrame:
    """Deletions of the addenda and of the list pages stacked by column name."""
    addenda = deleted_codes_frame(spark, root).withColumn("source", F.lit("addenda"))
    pages = page_deletions_frame(spark, root).withColumn("source", F.lit("pages"))
    return addenda.unionByName(pages, allowMissingColumns=True).select(
        "source", "code", "libelle", "annee_suppression"
    )


def deletion_sources_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per (code, year), whether the addenda and the list pages report the deletion."""
    left = build_deleted_records(addenda_text(spark, root)).select("code", "annee_suppression").distinct().withColumn("in_addenda", F.lit(True))
    right = page_deletions_frame(spark, root).select("code", "annee_suppression").distinct().withColumn("in_pages", F.lit(True))
    both = left.join(right, ["code", "annee_suppression"], "full_outer")
    return both.select(
        "code",
        "annee_suppression",
        F.coalesce(F.col("in_addenda"), F.lit(False)).alias("in_addenda"),
        F.coalesce(F.col("in_pages"), F.lit(False)).alias("in_pages"),
    )


def fetch_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Re-fetch every list page of the response table, reusing its successful responses.

    The URL list is the table's own; pages it already holds with status 200 come from it,
    and the rest are requested again over HTTP(S) with a 15 s timeout, at most two a second
    and host. A failed request is a row with ``error`` set, never a failed job.
    """
    recorded = read_table(spark, root, "list_responses")
    urls = recorded.select("url", F.col("year").cast("int").alias("year")).distinct()
    return stored(fetch_with_cache(urls, recorded, lambda: http_get(timeout=15.0)), "fetched_pages")


def refresh_pages(cached: DataFrame, wanted: DataFrame, request: Request, now: datetime.datetime, max_age_days: int = 365) -> DataFrame:
    """Cached responses brought up to date by :func:`curata.sources.web.refresh`, stored before
    any further use, so that no request is repeated. Pages that are still unsuccessful are
    listed in a table of their own, and their number is logged."""
    fresh = stored(refresh(cached, wanted, request, now, max_age_days), "refreshed_pages")
    failed = stored(fresh.filter(~F.coalesce(F.col("status") == 200, F.lit(False))).select("source", "url", "status", "requests"), "unsuccessful_pages")
    log.warning("%d pages are still unsuccessful", failed.count())
    return fresh


# ---------------------------------------------------------------- result statements (SQL)
# DuckDB statement over the input tables that states what the job above returns.

FILTER_RESPONSES_SQL = """
select source, url, status, coalesce(status = 200, false) as ok,
       case when status = 200 then null when status is not null then 'http ' || cast(status as varchar) else error end as reason
from (select 'list_responses' as source, url, status, error from list_responses
      union all select 'register_responses', url, status, error from register_responses)
"""
