"""Release consolidation over streams of lines.

The code catalog is a streaming aggregation: per code, the record of greatest
``(year, line_no)`` seen so far, kept in checkpointed state, so a late line of an earlier
year never displaces a later year's label. Each micro-batch appends the codes it changed, with
their records, to a change log; the catalog table is the log compacted to one row per code.
Compaction keeps the greatest record per code, so rows that a replayed micro-batch writes
again change nothing.

Deletion entries are a stream-static join of decoded addenda lines with a stored catalog,
appended through Spark's exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curata.operators.kept_tables import keep, table_name
from curata.operators.records import decode_lines, extract_code_records, extract_delete_records
from curata.plans.releases import FIRST_YEAR, LAST_YEAR, build_code_catalog, release_lines
from curata.session import run_dir
from curata.streaming.sources import start, stream_table


CHANGE_SCHEMA = "code string, libelle string, year int, line_no bigint"


def latest_records(lines: DataFrame) -> DataFrame:
    """Streaming ``code, libelle, year, line_no``: per code, the record of greatest
    ``(year, line_no)`` so far."""
    recs = extract_code_records(lines.filter(F.col("year").between(FIRST_YEAR, LAST_YEAR)))
    best = recs.groupBy("code").agg(
        F.max_by(F.struct("libelle", "year_order", "line_no"), F.struct("year_order", "line_no")).alias("_b")
    )
    return best.select("code", F.col("_b.libelle").alias("libelle"), F.col("_b.year_order").alias("year"), F.col("_b.line_no").alias("line_no"))


def compact_changes(changes: DataFrame) -> DataFrame:
    """One row per code from the change log: the newest record, as the state held it."""
    best = changes.groupBy("code").agg(
        F.max_by(F.struct("libelle", "year"), F.struct("year", "line_no")).alias("_b")
    )
    return best.select("code", F.col("_b.libelle").alias("libelle"), F.col("_b.year").alias("year"))


def start_catalog(lines: DataFrame, job_dir: str, every: str | None = None) -> StreamingQuery:
    """Starts maintaining the catalog state of the ``lines (line_no, year, line)`` stream in
    ``job_dir``; each micro-batch appends the codes it changed to the change log."""
    log = f"{job_dir}/changes"
    lines.sparkSession.createDataFrame([], CHANGE_SCHEMA).write.mode("append").parquet(log)  # there before any change

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch appends its rows again; compaction takes the maximum per code,
        # so the repeat changes nothing.
        batch.write.mode("append").parquet(log)

    writer = latest_records(lines).writeStream.outputMode("update").foreachBatch(append_changes)
    return start(writer, f"{job_dir}/checkpoint", every)


def catalog_table(spark: SparkSession, job_dir: str) -> DataFrame:
    """Compacts the change log of ``job_dir`` into the catalog ``code, libelle, year`` and makes it
    the job's stored catalog; callable at any time while the stream runs."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{job_dir}/changes")
    return keep(compact_changes(changes), table_name("streamed_catalog", job_dir))


def maintain_catalog(lines: DataFrame, job_dir: str) -> DataFrame:
    """Consumes the available ``lines (line_no, year, line)`` stream into the catalog kept
    in ``job_dir``; returns the compacted catalog table ``code, libelle, year``."""
    start_catalog(lines, job_dir).awaitTermination()
    return catalog_table(lines.sparkSession, job_dir)


def code_catalog_stream(spark: SparkSession, root: str) -> DataFrame:
    """The code catalog maintained from the release lines read as a stream."""
    job_dir = run_dir(spark, "code_catalog_stream")
    return maintain_catalog(stream_table(spark, root, "code_release_lines"), job_dir).select("code", "libelle")


def start_deletions(addenda: DataFrame, catalog: DataFrame, job_dir: str, every: str | None = None) -> StreamingQuery:
    """Starts appending every deletion entry of the ``addenda (line_no, year, raw)`` stream,
    with its code's label from the stored ``catalog``, to the table in ``job_dir``."""
    decoded = decode_lines(addenda.filter(F.col("year").between(FIRST_YEAR, LAST_YEAR)))
    entries = extract_delete_records(decoded).join(catalog, "code", "left")
    out = entries.select("code", "libelle", "annee_suppression", "line_no")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", f"{job_dir}/deletions")
    return start(writer, f"{job_dir}/checkpoint", every)


def enrich_deletions(addenda: DataFrame, catalog: DataFrame, job_dir: str) -> DataFrame:
    """Consumes the available addenda stream; returns every deletion entry appended so far."""
    start_deletions(addenda, catalog, job_dir).awaitTermination()
    return addenda.sparkSession.read.parquet(f"{job_dir}/deletions")


def deleted_codes_stream(spark: SparkSession, root: str) -> DataFrame:
    """Deletion entries of the addenda stream, with labels of the static release table."""
    job_dir = run_dir(spark, "deleted_codes_stream")
    build_code_catalog(release_lines(spark, root)).write.parquet(f"{job_dir}/catalog")
    catalog = spark.read.parquet(f"{job_dir}/catalog")
    return enrich_deletions(stream_table(spark, root, "addenda_lines"), catalog, job_dir)
