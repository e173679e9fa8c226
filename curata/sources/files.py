"""File sources and sinks: yearly text releases, delimited files, CSV exports, documents."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.functions.text import drop_trailing_cr

YEARLY_LINES = T.StructType(
    [T.StructField("year", T.IntegerType()), T.StructField("line", T.StringType())]
)

# Columns of the drug composition file, in file order.
COMPOSITION_SCHEMA = T.StructType(
    [
        T.StructField("code_cis", T.LongType()),
        T.StructField("designation_element", T.StringType()),
        T.StructField("code_substance", T.LongType()),
        T.StructField("libelle_substance", T.StringType()),
        T.StructField("dosage_substance", T.StringType()),
        T.StructField("reference_dosage", T.StringType()),
        T.StructField("nature_composant", T.StringType()),
        T.StructField("num_liaison", T.IntegerType()),
    ]
)


def _yearly_files(spark: SparkSession, folder: str, prefix: str, first: int, last: int, **options: str) -> DataFrame | None:
    """Lines of ``<prefix>_<year>.txt`` for the inclusive range as ``year, value`` and their
    file metadata; None without any file. Only the requested years are listed (a brace glob),
    so other releases are never read."""
    years = ",".join(str(y) for y in range(first, last + 1))
    try:
        raw = spark.read.options(**options).option("pathGlobFilter", f"{prefix}_{{{years}}}.txt").text(folder)
    except AnalysisException:
        return None
    name_year = F.regexp_extract(F.col("_metadata.file_name"), rf"^{re.escape(prefix)}_(\d+)\.txt$", 1)
    return raw.select(name_year.cast("int").alias("year"), "value", F.col("_metadata.file_block_start").alias("block"))


def scan_yearly_text(
    spark: SparkSession, folder: str, prefix: str, year_start: int, year_end: int
) -> DataFrame:
    """One row ``(year, line)`` per line of ``<prefix>_<year>.txt`` for the inclusive range.

    Lines split on LF; one trailing CR is removed too. Absent years add nothing, and no
    file at all gives an empty table with the same columns.
    """
    raw = _yearly_files(spark, folder, prefix, year_start, year_end, lineSep="\n")
    if raw is None:
        return spark.createDataFrame([], YEARLY_LINES)
    return raw.select("year", drop_trailing_cr(F.col("value")).alias("line"))


def read_release_lines(spark: SparkSession, folder: str, prefix: str, first: int, last: int) -> DataFrame:
    """``line_no, year, raw``: the bytes of each line of ``<prefix>_<year>.txt``, in any order.

    LF, CR LF and a lone CR each end a line. ``line_no`` orders the lines of a year as its file
    does: it is the start of the file's block that a task reads, then the position within it,
    so a large file is read by many tasks and none has to count the lines before its own.
    """
    raw = _yearly_files(spark, folder, prefix, first, last)
    if raw is None:
        return spark.createDataFrame([], "line_no struct<block: bigint, position: bigint>, year int, raw binary")
    line_no = F.struct("block", F.monotonically_increasing_id().alias("position"))
    return raw.select(line_no.alias("line_no"), "year", F.col("value").cast("binary").alias("raw"))


def present_years(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """Years that have a release file, empty files included.

    A file listing, not a scan: Spark's file sources skip zero-length files, so the folder
    is globbed through the Hadoop file system. There is one file per year, so the listing
    is small.
    """
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{prefix}_*.txt")
    fs = pattern.getFileSystem(sc._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    name = re.compile(rf"^{re.escape(prefix)}_(\d+)\.txt$")
    years = sorted({int(m.group(1)) for st in statuses if (m := name.match(st.getPath().getName()))})
    return spark.createDataFrame([(y,) for y in years], "year int")


def missing_release_files(spark: SparkSession, folder: str, prefix: str, first: int, last: int) -> DataFrame:
    """Years of the inclusive range without a ``<prefix>_<year>.txt`` file in ``folder``; an
    empty file counts as present, as the listing does not read the files."""
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    return years.join(present_years(spark, folder, prefix), "year", "left_anti")


def scan_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType = COMPOSITION_SCHEMA,
    sep: str = "\t",
    encoding: str = "ISO-8859-1",
    null_tokens: tuple[str, ...] = (),
) -> DataFrame:
    """Headerless delimited text with declared column types; never infers.

    Only empty fields are null; ``null_tokens`` lists further field values read as null.
    Quoting is off, so quotes are ordinary characters, as in the composition file.
    """
    df = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("encoding", encoding)
        .option("quote", "\u0000")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    if null_tokens:
        df = df.select(
            *[
                F.when(F.col(f.name).isin(list(null_tokens)), None).otherwise(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, T.StringType)
                else F.col(f.name)
                for f in schema.fields
            ]
        )
    return df


_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Comma-separated UTF-8 with a header in each part file; quotes doubled; a null is an
    empty field and an empty string a quoted empty field; whitespace is preserved."""
    df.write.mode(mode).options(**_CSV_WRITE).option("sep", sep).csv(path)


def write_csv_bom(df: DataFrame, path: str, sep: str = ";", mode: str = "errorifexists") -> None:
    """UTF-8 with a byte-order mark at the start of every part file, ``;``-separated.

    Spark has no ``utf-8-sig``; the mark is written as the first character of the first
    header name, which every part file starts with. Null and empty are both empty fields.
    """
    first, *rest = df.columns
    marked = df.select(F.col(first).alias("\ufeff" + first), *rest)
    (
        marked.write.mode(mode)
        .options(**_CSV_WRITE)
        .option("sep", sep)
        .option("emptyValue", "")
        .csv(path)
    )


def write_rows(df: DataFrame, path: str) -> None:
    """Comma-separated UTF-8 without a header of its own: the rows alone, in the order of the
    part files. For tables whose first row is a header that column names can't express."""
    df.write.options(**_CSV_WRITE | {"header": "false"}).option("emptyValue", "").csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", bom: bool = False
) -> DataFrame:
    """Read back files written by :func:`write_csv` or :func:`write_csv_bom`.

    An unquoted empty field is null and a quoted one an empty string; with ``bom`` both are
    null, as that dialect writes them alike.
    """
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    if bom:
        df = df.select(
            *[
                F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, T.StringType)
                else F.col(f.name)
                for f in schema.fields
            ]
        )
    return df


def write_documents(docs: DataFrame, folder: str, ending: str, key: str = "doc_id", body: str = "html") -> None:
    """Store each document's text as one UTF-8 file in a folder ``<folder>/<key>=<id>`` of its own.

    Spark's text files end each row with a separator, which can't be empty. So every document has
    to end with ``ending``, which serves as the separator; the file then holds the text byte for
    byte. Any file system that Spark writes to will do, and a task that runs twice stores its files once. A
    document that is null or ends otherwise fails the job before any file appears. Ids must be unique.
    """
    stem = F.col(body).substr(F.lit(1), F.length(body) - len(ending))
    complete = F.coalesce(F.endswith(F.col(body), F.lit(ending)), F.lit(False))
    wrong = F.raise_error(F.format_string("document %s does not end with %s", F.col(key).cast("string"), F.lit(ending)))
    rows = docs.select(key, F.when(complete, stem).otherwise(wrong.cast("string")).alias("value"))
    rows.write.partitionBy(key).options(lineSep=ending, compression="none").text(folder)


def read_documents(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Documents written by :func:`write_documents`, as ``(key, html)``, bytes decoded as UTF-8."""
    files = spark.read.format("binaryFile").options(pathGlobFilter="part-*", recursiveFileLookup="true").load(folder)
    k = F.regexp_extract(F.col("path"), rf"/{key}=([^/]+)/[^/]+$", 1)
    return files.select(k.try_cast("long").alias(key), F.col("content").cast("string").alias("html"))
