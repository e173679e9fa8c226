"""Tables that jobs keep between runs, named in Spark's catalog.

Every write goes to a new folder, and the catalog's table is then pointed at it. Readers see the
old rows or the new ones, a write that stops halfway changes nothing, and nothing is overwritten
or deleted. With a persistent catalog (``spark.sql.catalogImplementation=hive``) the tables outlive
the application; the default one keeps them for the session.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curata.session import run_dir, shuffles_freed


def table_name(job: str, *of: str) -> str:
    """Name of the table that ``job`` keeps for an input folder and the like."""
    return f"{job}_{hashlib.sha256(chr(0).join(of).encode()).hexdigest()[:16]}"


def kept(spark: SparkSession, name: str) -> DataFrame | None:
    """The rows of the table ``name``, or None before its first write."""
    return spark.table(name) if spark.catalog.tableExists(name) else None


def keep(df: DataFrame, name: str, **properties: object) -> DataFrame:
    """Makes the rows of ``df``, which may derive from the table itself, those of table ``name``."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    with shuffles_freed(spark):
        df.write.parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"alter table {name} set location '{path}'")
    else:
        spark.catalog.createTable(name, path, "parquet")
    set_properties(spark, name, **properties)
    return spark.read.parquet(path)


def set_properties(spark: SparkSession, name: str, **properties: object) -> None:
    """Notes about the table that its next run needs."""
    if properties:
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"alter table {name} set tblproperties ({pairs})")


def get_property(spark: SparkSession, name: str, key: str) -> str | None:
    """A note that an earlier run left with the table, or None."""
    if not spark.catalog.tableExists(name):
        return None
    found = {r["key"]: r["value"] for r in spark.sql(f"show tblproperties {name}").collect()}
    return found.get(key)


def finished(spark: SparkSession, folder: str) -> str | None:
    """The attempt below ``folder`` whose write ended, as Spark's own success mark tells, or None."""
    sc = spark.sparkContext
    marks = sc._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(marks) or []
    return min((str(f.getPath().getParent()) for f in found), default=None)


def once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Path of what ``write`` wrote below ``folder``. A restart finds a finished write and doesn't repeat
    it; one that stopped is left aside and made again in a new folder."""
    done = finished(spark, folder)
    if done is None:
        done = f"{folder}/{uuid.uuid4().hex}"
        write(done)
    return done
