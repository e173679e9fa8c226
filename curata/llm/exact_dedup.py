"""Exact de-duplication against a persistent digest index.

The index is a Parquet table of text digests, bucketed and sorted by digest, in a folder that
outlives the job. A new batch is reduced to one row per digest, anti-joined with the index by
sort-merge (the index side needs no shuffle), and what is new is appended; ``compact`` restores one sorted file per bucket. Everything is
DataFrame code that runs in the JVM.

Texts are equal when they are identical after lower-casing A-Z; a null text is an empty one.
Of equal texts within a batch the row with the largest id stays; a text that an earlier batch
brought stays with that batch's row. Running a batch again changes nothing.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.common import join_groups, keep_rows, lower_ascii, stored
from curata.session import read_table, run_dir


def open_index(spark: SparkSession, folder: str, buckets: int | None = None) -> str:
    """Name of the digest table kept in ``folder``, created when the folder has none.

    ``buckets`` counts only when the index is created (default: the session's shuffle
    partitions); the folder records it in the name of its only subfolder.
    """
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(base)] if files.exists(base) else []
    found = next((m for n in names if (m := re.fullmatch(r"digests-(\d+)", n))), None)
    buckets = int(found[1]) if found else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"digest_index_{hashlib.md5(folder.encode()).hexdigest()[:16]}"
    spark.sql(
        f"create table if not exists {name} (digest binary, keep_id bigint) using parquet "
        f"clustered by (digest) sorted by (digest) into {buckets} buckets "
        f"location '{folder.rstrip('/')}/digests-{buckets}'"
    )
    return name


def compact(spark: SparkSession, index: str, folder: str) -> str:
    """The digests of ``index`` in a new index in ``folder``, one sorted file per bucket; returns its name.

    Each batch adds a file to every bucket, and a bucket of several files has to be sorted again in
    each merge. The old index stays as it is.
    """
    buckets = int(described(spark, index, "Num Buckets"))
    target = open_index(spark, folder, buckets)
    # read as plain files: Spark would leave out the shuffle of a bucketed table, and with it the merge of its files
    files = spark.read.schema(spark.table(index).schema).parquet(described(spark, index, "Location"))
    files.repartition(buckets, "digest").write.insertInto(target, overwrite=True)
    spark.catalog.refreshTable(target)
    return target


def described(spark: SparkSession, table: str, what: str) -> str:
    """What the catalog says about ``table``."""
    return spark.sql(f"describe extended {table}").filter(F.col("col_name") == what).first()["data_type"]


def deduplicate(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide which documents of a batch stay, and append the batch's new texts to ``index``.

    Returns one row per row of ``docs``: the id, ``keep_id`` (id of the row that stays for this
    text), ``group_size`` (rows of the batch with this text), ``kept`` and ``text_sha256`` (of
    the normalised text, lower-case hexadecimal). Repeated rows have the same id and so the
    same decision. A row without an id stays only if no row with its text has one. An empty
    batch gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    digest = F.unhex(F.sha2(lower_ascii(F.col(text_col)), 256))
    rows = stored(docs.select(F.col(id_col).cast("long").alias("id"), digest.alias("digest")), "digests")
    batch = stored(rows.groupBy("digest").agg(F.max("id").alias("newest"), F.count("*").alias("group_size")), "batch_digests")

    new = batch.join(spark.table(index).hint("merge"), "digest", "left_anti")
    new.select("digest", F.col("newest").alias("keep_id")).repartition(int(described(spark, index, "Num Buckets")), "digest").write.insertInto(index)
    spark.catalog.refreshTable(index)

    owners = stored(batch.join(spark.table(index).hint("merge"), "digest").drop("newest"), "digest_owners")
    return join_groups(rows, owners, "digest", "group_size").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, index: str | None = None) -> DataFrame:
    """``docs`` without texts that ``index`` (by default a new, empty one) or another row has."""
    index = index or open_index(docs.sparkSession, run_dir(docs.sparkSession, "digest_index"))
    return keep_rows(docs, stored(deduplicate(docs, index), "exact_decisions"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one's text, and which row stays for each text."""
    return deduplicate(read_table(spark, root, "documents"), open_index(spark, run_dir(spark, "digest_index")))


#: The same decisions as one statement over ``documents``.
DOCUMENT_COPIES_SQL = """
with d as (
    select doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) h
    from documents
)
select doc_id, max(doc_id) over (partition by h) as keep_id, count(*) over (partition by h) as group_size,
       doc_id = max(doc_id) over (partition by h) as kept, h as text_sha256
from d
"""
