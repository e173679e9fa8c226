"""Operators on fetched responses and on tables kept as ``(header, cells)`` arrays.

Web tables differ in their headers from page to page, so they stay as data: each row holds
its table's ``header`` array and its ``cells`` array, and columns are resolved per row with
array expressions instead of widening to one schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.functions.text import WS, strip_text

NAME_PATTERNS = ("nom du medicament", "nom du médicament", "nom")
INGREDIENT_PATTERNS = ("dci",)


# ---------------------------------------------------------------- responses


def response_status(responses: DataFrame, source: str) -> DataFrame:
    """``source, url, status, ok, reason``: ``ok`` when the status is 200; ``reason`` is
    ``http <status>``, or the error text when the request failed without a status."""
    status = F.col("status")
    ok = F.coalesce(status == 200, F.lit(False))
    reason = F.when(ok, F.lit(None).cast("string")).when(
        status.isNotNull(), F.concat(F.lit("http "), status.cast("string"))
    ).otherwise(F.col("error"))
    return responses.select(F.lit(source).alias("source"), "url", status.alias("status"), ok.alias("ok"), reason.alias("reason"))


def successful(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Responses with status 200. In strict mode a 4xx or 5xx status fails the job.

    The strict check is its own small job that stops at the first offending response, so
    the optimizer cannot skip it by reordering the filter.
    """
    status = F.col("status")
    if strict:
        bad = responses.filter(status.between(400, 599)).select("url", "status").limit(1).collect()
        if bad:
            raise RuntimeError(f"HTTP error {bad[0]['status']} for {bad[0]['url']}")
    return responses.filter(status == 200)


def route(content_type: Column | str = "content_type") -> Column:
    """``html`` when the lower-cased content type contains ``html``, else ``delimited``
    (a missing content type included)."""
    ct = F.col(content_type) if isinstance(content_type, str) else content_type
    return F.when(F.lower(F.coalesce(ct, F.lit(""))).contains("html"), F.lit("html")).otherwise(
        F.lit("delimited")
    )


# ---------------------------------------------------------------- header arrays


def first_position(header: Column, patterns: Sequence[str]) -> Column:
    """0-based position of the first header entry whose lower-cased text contains the first
    pattern that any entry contains; pattern order outranks column order. Null when none."""
    pos = None
    for pat in patterns:
        p = F.array_position(F.transform(header, lambda h: F.lower(h).contains(pat)), True)
        pos = F.when(p > 0, p) if pos is None else pos.when(p > 0, p)
    return (pos - 1).cast("int")


def resolve_columns(rows: DataFrame, header: str = "header") -> DataFrame:
    """Adds ``name_pos, name_col, dci_pos, dci_col`` resolved from each row's header."""
    h = F.col(header)
    name_pos = first_position(h, NAME_PATTERNS)
    dci_pos = first_position(h, INGREDIENT_PATTERNS)
    return (
        rows.withColumn("name_pos", name_pos)
        .withColumn("dci_pos", dci_pos)
        .withColumn("name_col", F.get(h, F.col("name_pos")))
        .withColumn("dci_col", F.get(h, F.col("dci_pos")))
    )


def require_resolved(rows: DataFrame) -> DataFrame:
    """Strict variant of :func:`resolve_columns`: fails when a table lacks either column."""
    bad = F.col("name_pos").isNull() | F.col("dci_pos").isNull()
    return rows.filter(
        F.when(bad, F.raise_error(F.concat(F.lit("no name or DCI column in "), F.col("url")))).otherwise(F.lit(True))
    )


def register_fields(rows: DataFrame, packaging: str = "Conditionnement") -> DataFrame:
    """Register rows with ``name``, ``dci`` and ``packaging`` cells taken by resolved position;
    ``has_packaging`` tells whether the table has a column named exactly ``packaging``."""
    resolved = resolve_columns(rows)
    pack_pos = F.array_position(F.col("header"), packaging)
    return resolved.select(
        "*",
        F.get(F.col("cells"), F.col("name_pos")).alias("name"),
        F.get(F.col("cells"), F.col("dci_pos")).alias("dci"),
        (pack_pos > 0).alias("has_packaging"),
        F.when(pack_pos > 0, F.get(F.col("cells"), (pack_pos - 1).cast("int"))).alias("packaging"),
    )


def long_cells(rows: DataFrame) -> DataFrame:
    """``url, row_idx, col_pos, column_name, value``: one row per cell of every table row."""
    return rows.select(
        "url",
        "row_idx",
        F.posexplode(F.arrays_zip(F.col("header").alias("h"), F.col("cells").alias("v"))).alias("col_pos", "z"),
    ).select("url", "row_idx", F.col("col_pos").cast("int").alias("col_pos"), F.col("z.h").alias("column_name"), F.col("z.v").alias("value"))


def drop_empty_cell_columns(cells: DataFrame, table_keys: Sequence[str] = ("url",)) -> DataFrame:
    """Long cells of only those columns that hold at least one non-null value in their
    table; the per-column test is an aggregation, partial before the shuffle."""
    keys = [*table_keys, "col_pos"]
    filled = cells.groupBy(*keys).agg(F.count("value").alias("_n")).filter(F.col("_n") > 0).drop("_n")
    return cells.join(filled, keys, "left_semi")


# ---------------------------------------------------------------- wide tables


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Keeps, in order, the columns holding at least one non-null value; a zero-row input
    keeps all of them. One aggregation pass; only the per-column counts reach the driver."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    if counts["__rows"] == 0:
        return df
    return df.select(*[c for c in df.columns if counts[c] > 0])


def project_columns(df: DataFrame, columns: Sequence[str], only_existing: bool = False) -> DataFrame:
    """Selects ``columns`` in the given order; with ``only_existing`` absent names are skipped."""
    present = set(df.columns)
    wanted = [c for c in columns if c in present] if only_existing else list(columns)
    return df.select(*wanted)


def split_pieces(rows: DataFrame, cell: str, piece: str = "Substance_texte") -> DataFrame:
    """One row per ``/``-separated piece of ``cell``, stripped, blank pieces dropped; ``pos``
    is the piece index before dropping; a null cell gives no rows. Parent columns stay."""
    exploded = rows.select("*", F.posexplode(F.split(F.col(cell), "/", -1)).alias("pos", "_piece"))
    return (
        exploded.withColumn(piece, strip_text(F.col("_piece")))
        .filter(F.col(piece) != "")
        .drop("_piece")
        .withColumn("pos", F.col("pos").cast("int"))
    )


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string columns of ``df``, in order."""
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def blank(c: Column) -> Column:
    return c.rlike(rf"(?U)^{WS}*$")
