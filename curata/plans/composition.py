"""Jobs over the drug composition table ``substance_components``: one row per product
component with its substance code and label.

The table is the largest input and one substance holds about a tenth of its rows, so every
aggregation here combines partially before its shuffle, and the distinct count shuffles on
``(substance, product)`` first, which spreads a hot substance over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.text import cast_text
from curata.operators.keys import row_numbers
from curata.operators.tables import project_columns
from curata.session import read_table, run_dir
from curata.sources.files import COMPOSITION_SCHEMA, read_csv, write_csv_bom


def components(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "substance_components")


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``(code_substance, libelle_substance, nature_composant)``; nulls compare equal."""
    return components(spark, root).select("code_substance", "libelle_substance", "nature_composant").distinct()


def count_distinct_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct products per substance code (a null code is one group)."""
    return components(spark, root).groupBy("code_substance").agg(
        F.count_distinct("code_cis").alias("n_products")
    )


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (code, label) rows ranked by code ascending, then label descending, nulls
    last in both; the rank is computed without moving all rows to one task."""
    rows = components(spark, root).select("code_substance", "libelle_substance").distinct()
    order = [F.col("code_substance").asc_nulls_last(), F.col("libelle_substance").desc_nulls_last()]
    ranked = row_numbers(rows, order)
    return ranked.select("rank", "code_substance", "libelle_substance")


def project_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Substance code, label and product code, skipping a requested column that is absent."""
    return project_columns(
        components(spark, root), ["code_substance", "libelle_substance", "code_cis", "nom"], only_existing=True
    )


def cast_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct substance code with its plain decimal text."""
    codes = components(spark, root).select("code_substance").where(F.col("code_substance").isNotNull()).distinct()
    return codes.select("code_substance", cast_text(F.col("code_substance")).alias("code_text"))


def write_csv_bom_job(spark: SparkSession, root: str) -> DataFrame:
    """The composition table written as ``;``-separated UTF-8 with a byte-order mark, and
    read back with its declared types."""
    out = run_dir(spark, "write_csv_bom")
    table = components(spark, root).select(*COMPOSITION_SCHEMA.fieldNames())
    write_csv_bom(table, out)
    return read_csv(spark, out, COMPOSITION_SCHEMA, sep=";", bom=True)


# ---------------------------------------------------------------- result statements (SQL)
# DuckDB statements over the input tables that state what the jobs above return.

DISTINCT_ROWS_SQL = "select distinct code_substance, libelle_substance, nature_composant from substance_components"

COUNT_DISTINCT_BY_GROUP_SQL = """
select code_substance, count(distinct code_cis) as n_products from substance_components group by code_substance
"""

SORT_ROWS_SQL = """
select row_number() over (order by code_substance asc nulls last, libelle_substance desc nulls last) as rank,
       code_substance, libelle_substance
from (select distinct code_substance, libelle_substance from substance_components)
"""

PROJECT_COLUMNS_SQL = "select code_substance, libelle_substance, code_cis from substance_components"

CAST_TEXT_SQL = """
select distinct code_substance, cast(code_substance as varchar) as code_text
from substance_components where code_substance is not null
"""

WRITE_CSV_BOM_SQL = """
select code_cis, designation_element, code_substance, nullif(libelle_substance, '') as libelle_substance,
       nullif(dosage_substance, '') as dosage_substance, nullif(reference_dosage, '') as reference_dosage,
       nullif(nature_composant, '') as nature_composant, num_liaison
from substance_components
"""
