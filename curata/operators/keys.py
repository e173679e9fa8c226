"""Gapless surrogate numbering of distinct values in binary order.

``dense_rank().over(Window.orderBy(v))`` gives the same numbers but moves every row to one
task. Here the distinct values are range-partitioned and sorted, each partition numbers its
own rows, and a partition's offset is the number of values in the partitions before it.
The range boundaries come from sampling, so the numbered partitions are checkpointed once
to the shared folder: a recomputation after a lost executor cannot move a value to another
partition and change its number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.functions.text import format_code
from curata.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id = partition id << 33 | position in partition


def row_numbers(df: DataFrame, order: list[Column], rank: str = "rank", n_parts: int | None = None) -> DataFrame:
    """``df`` with ``rank``: the 1-based position of each row in ``order``, a list of sort
    columns (``F.col(c).desc_nulls_last()`` and the like) that orders the rows totally.

    Rows are range-partitioned on ``order`` and sorted within each partition; a row's rank
    is its position in its partition plus the number of rows in the partitions before it.
    """
    spark = df.sparkSession
    if n_parts is None:
        n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    numbered = cut_lineage(
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .select(*cols, F.monotonically_increasing_id().alias("_mid"))
    )
    with_part = numbered.select(
        *cols,
        F.shiftright(F.col("_mid"), _LOCAL_BITS).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), _LOCAL_BITS), _LOCAL_BITS)).alias("_pos"),
    )
    # One row per partition: bounded by n_parts, so the window and the broadcast are small.
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    return with_part.join(F.broadcast(offsets), "_part").select(
        *cols, (F.col("_off") + F.col("_pos") + 1).cast("long").alias(rank)
    )


def dense_numbers(df: DataFrame, value: str, rank: str = "rank", n_parts: int | None = None) -> DataFrame:
    """``(value, rank)``: distinct non-null ``value`` numbered 1, 2, ... in ascending order.

    Strings compare by UTF-8 bytes (code point order), so ``Z < a < É``.
    """
    distinct = df.select(value).where(F.col(value).isNotNull()).distinct()
    return row_numbers(distinct, [F.col(value).asc()], rank, n_parts)


def surrogate_codes(
    df: DataFrame, name: str, code: str = "Code_ARP", prefix: str = "ARP", width: int = 6
) -> DataFrame:
    """``(name, rank, code)``: each distinct non-null name with its gapless number and its
    code, ``prefix`` + the number padded to at least ``width`` digits."""
    ranks = dense_numbers(df, name)
    return ranks.select(name, "rank", format_code(F.col("rank"), prefix, width).alias(code))


def attach_surrogate(df: DataFrame, codes: DataFrame, name: str, code: str = "Code_ARP") -> DataFrame:
    """Left join of every row to its name's code; a null name gets a null code."""
    return df.join(codes.select(name, code), name, "left")
