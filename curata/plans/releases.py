"""Release consolidation: yearly code-order releases and index-addenda deletions.

Inputs are line tables ``code_release_lines (line_no, year, line)`` and
``addenda_lines (line_no, year, raw)``, as a scan of the yearly files produces them. Each
``(spark, root)`` function reads the tables below ``root`` and returns a DataFrame; the
DataFrame-level builders next to them take any line table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.operators.kept_tables import get_property, keep, kept, set_properties, table_name
from curata.operators.records import (
    ADDED_CODE,
    CODE_RECORD,
    DELETE_RECORD,
    bad_byte_report,
    decode_lines,
    extract_code_records,
    extract_delete_records,
    latest_per_key,
    rejected_code_lines,
)
from curata.session import prepare, read_table, run_dir, stored
from curata.sources.files import missing_release_files, read_release_lines, write_csv

log = logging.getLogger(__name__)

FIRST_YEAR, LAST_YEAR = 2014, 2026
#: Table property with the last release year in a stored catalog.
LAST_MERGED = "last_merged_year"


# ---------------------------------------------------------------- inputs


def release_lines(spark: SparkSession, root: str, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Code-order lines of the requested years; the year filter reaches the Parquet scan."""
    return all_release_lines(spark, root).filter(F.col("year").between(first, last))


def all_release_lines(spark: SparkSession, root: str) -> DataFrame:
    """Code-order lines of every year."""
    return read_table(spark, root, "code_release_lines")


def all_addenda_text(spark: SparkSession, root: str) -> DataFrame:
    """Addenda lines of every year, decoded with bad bytes dropped."""
    return decode_lines(read_table(spark, root, "addenda_lines"))


def addenda_text(spark: SparkSession, root: str, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Addenda lines of the requested years, decoded with bad bytes dropped."""
    raw = read_table(spark, root, "addenda_lines").filter(F.col("year").between(first, last))
    return decode_lines(raw)


# ---------------------------------------------------------------- builders


def build_code_catalog(lines: DataFrame) -> DataFrame:
    """``code, libelle``: per code, the label of its record of greatest (year, line_no)."""
    recs = extract_code_records(lines)
    return latest_per_key(recs, "code", "libelle", "year_order", "line_no")


def build_deleted_records(addenda: DataFrame) -> DataFrame:
    """Deletion records of decoded addenda lines."""
    return extract_delete_records(addenda)


def build_enriched_deletions(deletions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join of deletion records to the one-row-per-code catalog.

    The catalog is stored first, so both sides are shuffled directly and adaptive execution can
    split the deletions of a hot code, or broadcast the catalog when it turns out small.
    """
    return deletions.join(stored(catalog, "catalog"), "code", "left")


def exported(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored, and written beside it as comma-separated UTF-8 with a header."""
    table = stored(df, name)
    write_csv(table, run_dir(df.sparkSession, f"{name}_export"))
    return table


# ---------------------------------------------------------------- jobs


def code_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Latest label of every procedure code over all yearly releases, exported as CSV.

    The export is comma-separated UTF-8 with a header, below the shared folder.
    """
    return exported(build_code_catalog(release_lines(spark, root)), "code_catalog")


def deleted_codes_with_labels(spark: SparkSession, root: str) -> DataFrame:
    """Delete entries of the addenda with each code's latest release label, exported as CSV."""
    return exported(deleted_codes_frame(spark, root), "deleted_codes_with_labels")


def deleted_codes_frame(spark: SparkSession, root: str) -> DataFrame:
    """``code, libelle, annee_suppression`` of every deletion line, not exported."""
    return build_enriched_deletions(
        build_deleted_records(addenda_text(spark, root)), build_code_catalog(release_lines(spark, root))
    ).select("code", "libelle", "annee_suppression")


def import_release_files(
    spark: SparkSession, folder: str, first: int = FIRST_YEAR, last: int = LAST_YEAR,
    order_prefix: str = "icd10pcs_order", addenda_prefix: str = "index_addenda",
) -> DataFrame:
    """Code catalog and labelled deletions straight from a folder of yearly release files.

    Reads ``<order_prefix>_<year>.txt`` and ``<addenda_prefix>_<year>.txt`` of the inclusive
    range; years without a file are logged and add nothing. Rows with ``output`` ``catalog``
    are the catalog and those with ``deletions`` the deletions, each also exported as CSV.
    """
    prepare(spark)
    for prefix in (order_prefix, addenda_prefix):
        years = [r["year"] for r in missing_release_files(spark, folder, prefix, first, last).orderBy("year").collect()]
        if years:
            log.warning("no %s file for %s", prefix, ", ".join(map(str, years)))
    order, addenda = (decode_lines(read_release_lines(spark, folder, p, first, last)) for p in (order_prefix, addenda_prefix))
    catalog = exported(build_code_catalog(order), "imported_catalog")
    deletions = build_deleted_records(addenda).join(catalog, "code", "left").select("code", "libelle", "annee_suppression")
    deletions = exported(deletions, "imported_deletions")
    return catalog.select(F.lit("catalog").alias("output"), "code", "libelle", F.lit(None).cast("int").alias("annee_suppression")).unionByName(
        deletions.select(F.lit("deletions").alias("output"), "*")
    )


def retired_codes(spark: SparkSession, root: str) -> DataFrame:
    """Deleted codes with what became of them: whether the same year's addenda bring the code
    back, the last release that holds it, and whether it is really retired.

    A code is retired when it isn't brought back and no release of the deletion's year or
    later has it; for a code that no release has this is unknown (null).
    """
    line = F.col("line")
    entries = all_addenda_text(spark, root).select(
        "year",
        F.nullif(F.regexp_extract(line, DELETE_RECORD, 2), F.lit("")).alias("deleted"),
        F.nullif(F.regexp_extract(line, ADDED_CODE, 1), F.lit("")).alias("added"),
    )
    marks = F.inline(F.array(*[F.struct(F.col(c).alias("code"), F.lit(c == "added").alias("added")) for c in ("deleted", "added")]))
    codes = entries.select("year", marks).filter(F.col("code").isNotNull()).groupBy("code", "year").agg(
        F.bool_or(~F.col("added")).alias("deleted"), F.bool_or("added").alias("readded")
    )
    last = extract_code_records(all_release_lines(spark, root)).groupBy("code").agg(F.max("year_order").alias("last_release"))
    return codes.filter("deleted").join(last, "code", "left").select(
        "code",
        F.col("year").cast("int").alias("annee_suppression"),
        "readded",
        "last_release",
        F.when(F.col("last_release").isNotNull(), ~F.col("readded") & (F.col("last_release") < F.col("year"))).alias("retired"),
    )


def extract_code_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Every code-order record with its short, long and chosen label."""
    return extract_code_records(all_release_lines(spark, root))


def prefer_label_job(spark: SparkSession, root: str) -> DataFrame:
    """The chosen label of every code-order record."""
    return extract_code_records(all_release_lines(spark, root)).select("line_no", "libelle")


def latest_per_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Per code, the label and release year of its newest record."""
    recs = extract_code_records(all_release_lines(spark, root))
    return latest_per_key(recs, "code", "libelle", "year_order", "line_no", keep_version=True)


def extract_delete_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Every deletion record of the addenda."""
    return build_deleted_records(all_addenda_text(spark, root))


def enrich_left_job(spark: SparkSession, root: str) -> DataFrame:
    """Deletion records with the catalog label, null for unknown codes."""
    return build_enriched_deletions(
        build_deleted_records(all_addenda_text(spark, root)), build_code_catalog(release_lines(spark, root))
    ).select("line_no", "code", "desc_addenda", "annee_suppression", "libelle")


def lenient_utf8_job(spark: SparkSession, root: str) -> DataFrame:
    """Every addenda line decoded, undecodable bytes dropped."""
    return decode_lines(read_table(spark, root, "addenda_lines"))


def quarantine_bad_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Addenda lines that are not valid UTF-8, with the count of dropped bytes and the
    repaired text; the report is written as a Parquet quarantine table and returned from
    there, while processing continues on the repaired text."""
    report = bad_byte_report(read_table(spark, root, "addenda_lines"))
    out = run_dir(spark, "quarantine_bad_bytes")
    report.write.parquet(out)
    return spark.read.parquet(out)


def quarantine_release_lines(spark: SparkSession, root: str) -> DataFrame:
    """Release lines that are neither blank nor records, written to a quarantine table.

    The per-year counts of the quarantine are written beside it (``counts``), split into
    expected headings and defects.
    """
    rejected = rejected_code_lines(read_table(spark, root, "code_release_lines"))
    out = run_dir(spark, "quarantine_release_lines")
    rejected.write.parquet(f"{out}/lines")
    stored = spark.read.parquet(f"{out}/lines")
    counts = stored.groupBy("year").agg(
        F.count_if(F.col("heading")).alias("headings"),
        F.count_if(~F.col("heading")).alias("defects"),
    )
    counts.write.parquet(f"{out}/counts")
    return stored


def release_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records per year and in total, for both sources.

    Years present in a source's table (any line) appear even with zero records; the total
    row has a null year. ``rollup`` computes per-year and total counts in one aggregation,
    with partial counts before the shuffle.
    """
    order = release_lines(spark, root).select(
        F.lit("order").alias("source"),
        "year",
        F.col("line").rlike(CODE_RECORD).cast("int").alias("hit"),
    )
    line = F.col("line")
    addenda = addenda_text(spark, root).select(
        F.lit("addenda").alias("source"),
        "year",
        (line.contains("Delete") & line.rlike(DELETE_RECORD)).cast("int").alias("hit"),
    )
    return (
        order.unionByName(addenda)
        .rollup("source", "year")
        .agg(F.sum("hit").cast("long").alias("records"))
        .filter(F.col("source").isNotNull())
    )


def source_years(spark: SparkSession, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Every (source, year) of the requested range, from one small ``spark.range``."""
    n = last - first + 1
    return spark.range(0, 2 * n).select(
        F.when(F.col("id") < n, F.lit("order")).otherwise(F.lit("addenda")).alias("source"),
        (F.lit(first) + F.col("id") % n).cast("int").alias("year"),
    )


def missing_periods(spark: SparkSession, root: str) -> DataFrame:
    """Years of the requested range with no line at all (blank lines count), per source."""
    present = (
        read_table(spark, root, "code_release_lines")
        .select(F.lit("order").alias("source"), "year")
        .unionByName(
            read_table(spark, root, "addenda_lines").select(F.lit("addenda").alias("source"), "year")
        )
        .distinct()
    )
    return source_years(spark).join(present, ["source", "year"], "left_anti")


# ---------------------------------------------------------------- result statements (SQL)
# DuckDB statements over the input tables that state what the jobs above return; the tests
# compare each job with its statement. Patterns are RE2; whitespace is Python's str.isspace.

_WS_RE2 = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NOT_WS_RE2 = "[^" + _WS_RE2[1:]
_CODE_RECORD_RE2 = rf"(?s)^{_WS_RE2}*\d+{_WS_RE2}+([A-Z0-9]{{7}}){_WS_RE2}+\d{_WS_RE2}+({_NOT_WS_RE2}.*?)(?:{_WS_RE2}{{2,}}(.+))?{_WS_RE2}*$"
_DELETE_RECORD_RE2 = rf"(?s)\bDelete\b(.*?)([A-Z0-9]{{7}}){_WS_RE2}*$"
# Hex pairs of one complete UTF-8 sequence (RFC 3629), else any single byte.
_UTF8_SEQ_HEX = (
    "([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|[0-9A-F]{2}"
)


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g')"


_LENIENT_SQL = f"decode(unhex(array_to_string(regexp_extract_all(hex(raw), '{_UTF8_SEQ_HEX}', 1), '')))"

CODE_RECORDS_SQL = f"""
select line_no, year as year_order,
       regexp_extract(line, '{_CODE_RECORD_RE2}', 1) as code,
       {_strip_sql(f"regexp_extract(line, '{_CODE_RECORD_RE2}', 2)")} as libelle_court,
       {_strip_sql(f"regexp_extract(line, '{_CODE_RECORD_RE2}', 3)")} as libelle_long
from code_release_lines
where regexp_matches(line, '{_CODE_RECORD_RE2}')
"""

EXTRACT_CODE_RECORDS_SQL = f"""
select line_no, year_order, code,
       case when libelle_long <> '' then libelle_long else libelle_court end as libelle,
       libelle_court, libelle_long
from ({CODE_RECORDS_SQL})
"""

PREFER_LABEL_SQL = f"select line_no, libelle from ({EXTRACT_CODE_RECORDS_SQL})"

LATEST_PER_KEY_SQL = f"""
select code, arg_max(libelle, (year_order, line_no)) as libelle, max(year_order) as year_order
from ({EXTRACT_CODE_RECORDS_SQL}) group by code
"""

CODE_CATALOG_SQL = f"select code, libelle from ({LATEST_PER_KEY_SQL})"

LENIENT_UTF8_SQL = f"""
select line_no, year, regexp_replace({_LENIENT_SQL}, '\\r$', '') as line from addenda_lines
"""

EXTRACT_DELETE_RECORDS_SQL = f"""
select line_no, year as annee_suppression,
       regexp_extract(line, '{_DELETE_RECORD_RE2}', 2) as code,
       {_strip_sql(f"regexp_extract(line, '{_DELETE_RECORD_RE2}', 1)")} as desc_addenda
from ({LENIENT_UTF8_SQL})
where regexp_matches(line, '{_DELETE_RECORD_RE2}')
"""

ENRICH_LEFT_SQL = f"""
select d.line_no, d.code, d.desc_addenda, d.annee_suppression, c.libelle
from ({EXTRACT_DELETE_RECORDS_SQL}) d left join ({CODE_CATALOG_SQL}) c on d.code = c.code
"""

DELETED_CODES_WITH_LABELS_SQL = f"select code, libelle, annee_suppression from ({ENRICH_LEFT_SQL})"

QUARANTINE_BAD_BYTES_SQL = f"""
select line_no, year, cast(octet_length(raw) - octet_length(encode({_LENIENT_SQL})) as integer) as bad_bytes,
       regexp_replace({_LENIENT_SQL}, '\\r$', '') as repaired
from addenda_lines
where octet_length(raw) <> octet_length(encode({_LENIENT_SQL}))
"""

QUARANTINE_RELEASE_LINES_SQL = f"""
select line_no, year, line,
       regexp_matches(line, '(?s)^{_WS_RE2}*\\d+{_WS_RE2}+[A-Z0-9]{{3,6}}{_WS_RE2}+0') as heading
from code_release_lines
where not regexp_matches(line, '^{_WS_RE2}*$') and not regexp_matches(line, '{_CODE_RECORD_RE2}')
"""

RELEASE_COUNTS_SQL = f"""
with hits as (
  select 'order' as source, year, cast(regexp_matches(line, '{_CODE_RECORD_RE2}') as bigint) as hit
  from code_release_lines where year between 2014 and 2026
  union all
  select 'addenda', year, cast(regexp_matches(line, '{_DELETE_RECORD_RE2}') as bigint)
  from ({LENIENT_UTF8_SQL}) where year between 2014 and 2026
)
select source, year, sum(hit) as records from hits group by source, year
union all
select source, null, sum(hit) from hits group by source
"""

MISSING_PERIODS_SQL = """
select s.source, cast(y.year as integer) as year
from (values ('order'), ('addenda')) s(source), range(2014, 2027) y(year)
where not exists (
  select 1 from (select 'order' as source, year from code_release_lines
                 union all select 'addenda', year from addenda_lines) p
  where p.source = s.source and p.year = y.year)
"""

DELETED_CODES_STREAM_SQL = f"select code, libelle, annee_suppression, line_no from ({ENRICH_LEFT_SQL})"


# ---------------------------------------------------------------- code history


def yearly_labels(lines: DataFrame) -> DataFrame:
    """``code, year, libelle``: each code's label in each release that holds it, from the
    release's record of greatest ``line_no``."""
    recs = extract_code_records(lines)
    best = recs.groupBy("code", "year_order").agg(F.max_by("libelle", "line_no").alias("libelle"))
    return best.select("code", F.col("year_order").alias("year"), "libelle")


def label_history(spark: SparkSession, root: str) -> DataFrame:
    """Every release year in which a code's label differs from its label in the previous
    release holding the code; a code's first release gives a row with a null previous label.

    The window runs per code over at most one row per release year, so it stays small
    however many codes there are.
    """
    labels = yearly_labels(all_release_lines(spark, root))
    w = Window.partitionBy("code").orderBy("year")
    prev = labels.select("code", "year", "libelle", F.lag("libelle").over(w).alias("previous_libelle"),
                         F.lag("year").over(w).alias("previous_year"))
    return prev.filter(F.col("previous_year").isNull() | (F.col("libelle") != F.col("previous_libelle")))


def code_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per code, its first and last release year, the number of releases holding it, and
    whether it is retired: absent from the latest release present in the table."""
    lines = all_release_lines(spark, root)
    years = yearly_labels(lines).groupBy("code").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).alias("n_releases")
    )
    latest = lines.agg(F.max("year")).first()[0]
    return years.select(
        "code", "first_year", "last_year", "n_releases", (F.col("last_year") < F.lit(latest)).alias("retired")
    )


# ---------------------------------------------------------------- stored catalog


def merge_release_year(spark: SparkSession, lines: DataFrame, table: str, year: int) -> DataFrame:
    """Merges one release year into the stored catalog ``(code, libelle, year)`` called ``table``:
    every code of that year's records takes its record of greatest ``line_no``, unless a later
    year's is stored; other codes stay. So years can be merged again, in any order.

    A note with the table tells the last year merged."""
    recs = extract_code_records(lines.filter(F.col("year") == year))
    latest = max(year, int(get_property(spark, table, LAST_MERGED) or year))
    changes = latest_per_key(recs, "code", "libelle", "year_order", "line_no", keep_version=True).select(
        "code", "libelle", F.col("year_order").alias("year")
    )
    current = kept(spark, table)
    if current is None:
        return keep(changes, table, **{LAST_MERGED: latest})
    if recs.isEmpty():  # a year without records changes nothing
        set_properties(spark, table, **{LAST_MERGED: latest})
        return current
    changes = stored(changes.join(current.filter(F.col("year") > year), "code", "left_anti"), "changed_codes")
    merged = current.join(changes, "code", "left_anti").unionByName(changes)
    return keep(merged, table, **{LAST_MERGED: latest})


def upsert_catalog(
    spark: SparkSession, lines: DataFrame, table: str, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Merges the release years after the last merged one, in ascending order, into the
    stored catalog ``table`` and returns it.

    A stopped run resumes after its last merged year. Merging is idempotent, as a merge
    replaces rows by key.
    """
    done = get_property(spark, table, LAST_MERGED)
    for year in range(max(first, int(done) + 1) if done else first, last + 1):
        merge_release_year(spark, lines, table, year)
    return kept(spark, table)


def code_catalog_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The code catalog kept as a stored table and merged one release year at a time.

    ``table`` is its name in the catalog, by default one for the folder ``root``. Only years after
    the last merged one are read; merge an earlier release that comes late with
    :func:`merge_release_year`.
    """
    name = table or table_name("code_catalog", root.rstrip("/"))
    lines = read_table(spark, root, "code_release_lines")
    newest = lines.agg(F.max("year")).first()[0]
    return upsert_catalog(spark, lines, name, last=max(FIRST_YEAR, min(LAST_YEAR, newest or FIRST_YEAR)))


CODE_CATALOG_UPSERT_SQL = LATEST_PER_KEY_SQL.replace("max(year_order) as year_order", "max(year_order) as year")

_YEARLY_LABELS_SQL = f"""
select code, year_order as year, arg_max(libelle, line_no) as libelle
from ({EXTRACT_CODE_RECORDS_SQL}) group by code, year_order
"""

LABEL_HISTORY_SQL = f"""
select code, year, libelle, previous_libelle, previous_year from (
  select code, year, libelle,
         lag(libelle) over (partition by code order by year) as previous_libelle,
         lag(year) over (partition by code order by year) as previous_year
  from ({_YEARLY_LABELS_SQL}))
where previous_year is null or libelle <> previous_libelle
"""

CODE_LIFECYCLE_SQL = f"""
select code, min(year) as first_year, max(year) as last_year, count(*) as n_releases,
       max(year) < (select max(year) from code_release_lines) as retired
from ({_YEARLY_LABELS_SQL}) group by code
"""
