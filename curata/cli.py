"""Command line: run one job over an input folder and write its result as Parquet.

    spark-submit --py-files curata.zip curata/cli.py code_catalog /data/curation /out/code_catalog

The session comes from ``spark-submit`` (master, resources, ``spark.checkpoint.dir``); the job
reads the input tables below the input folder and its result is written once to the output
folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curata.plans import composition, documents, pages, register, releases, terminology
from curata.streaming import documents as document_streams
from curata.streaming import releases as release_streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "code_catalog": releases.code_catalog,
    "deleted_codes_with_labels": releases.deleted_codes_with_labels,
    "code_catalog_upsert": releases.code_catalog_upsert,
    "code_catalog_stream": release_streams.code_catalog_stream,
    "deleted_codes_stream": release_streams.deleted_codes_stream,
    "quarantine_release_lines": releases.quarantine_release_lines,
    "quarantine_bad_bytes": releases.quarantine_bad_bytes,
    "release_counts": releases.release_counts,
    "missing_periods": releases.missing_periods,
    "label_history": releases.label_history,
    "code_lifecycle": releases.code_lifecycle,
    "deleted_codes_from_pages": pages.deleted_codes_from_pages,
    "deletion_sources_diff": pages.deletion_sources_diff,
    "filter_responses": pages.filter_responses,
    "fetch_pages": pages.fetch_pages_job,
    "web_table_export": register.web_table_export,
    "product_codes": register.product_codes,
    "match_cascade": register.match_cascade,
    "product_substances": register.product_substances,
    "unmatched_detail": register.unmatched_detail,
    "unmatched_summary": register.unmatched_summary,
    "register_linkage_restart": register.register_linkage_restart,
    "approx_distinct_ingredients": register.approx_distinct_ingredients,
    "approx_top_unmatched": register.approx_top_unmatched,
    "canonical_dictionary": register.canonical_dictionary_job,
    "count_distinct_by_group": composition.count_distinct_by_group,
    "translate_table": terminology.translate_table,
    "translation_backlog": terminology.translation_backlog,
    "detect_language": terminology.detect_language_job,
    "pages_to_html": documents.pages_to_html,
    "pages_to_html_stream": document_streams.pages_to_html_stream,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="curata", description="Run one curation job and store its result.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="folder holding the input Parquet tables")
    parser.add_argument("output", help="folder to write the result to, as Parquet; must not exist")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"curata {args.job}").getOrCreate()
    JOBS[args.job](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
