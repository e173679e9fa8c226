"""Helpers that several operators of this subpackage share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curata.session import run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A group is heavy when it holds at least this share of all rows, so at most 1000 are.
HEAVY_SHARE = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation, and a
    table that several steps read is computed once.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def extended(schema: StructType, fields: str) -> StructType:
    """``schema`` with the further ``fields``, written as in DDL."""
    return StructType([*schema.fields, *StructType.fromDDL(fields).fields])


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def join_groups(members: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Each row of ``members`` with the row of its group, however large one group is.

    ``groups`` has one row per ``key``, with the group's number of members in ``size``. The
    groups that hold at least a thousandth of all members, at most 1000 rows, are
    broadcast, so that their members stay where they are; the others are joined by key. Both
    tables should be stored, as each is read twice.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_heavy = F.col(size) * HEAVY_SHARE >= total
    heavy = F.broadcast(groups.filter(is_heavy))
    light = members.join(heavy.select(key), key, "left_anti").join(groups.filter(~is_heavy), key)
    return members.join(heavy, key).unionByName(light)


def keep_rows(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose document stays, one row per document.

    ``decisions`` has one row per row of ``docs``: the id and a boolean ``kept``. Rows that
    repeat an id are repeats of one document, of which one stays. Rows without an id stay.
    """
    repeated = decisions.filter("kept").groupBy(id_col).count().filter(f"count > 1 and {id_col} is not null").select(id_col)
    dropped = decisions.filter("not kept").select(id_col).distinct()
    once = docs.join(dropped.union(repeated), id_col, "left_anti")
    again = docs.join(repeated, id_col, "left_semi").dropDuplicates([id_col])
    return once.unionByName(again).select(docs.columns)
