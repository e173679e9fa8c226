"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic. The token weights of the cells are
raked: scaled to the target share of each source, then of each language, then of each topic,
again and again until all three hold. A document is kept with the probability that its cell's
fitted weight calls for, decided by a hash of its id, so a run repeats exactly.

Topics are found here too: words are hashed into groups, and a document's topic is the group
of which it uses more, compared with its language as a whole, than of any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.llm.common import join_groups, stored
from curata.llm.words import text_bytes, word_hashes
from curata.session import read_table

MARGINS = ("source", "lang", "topic")
#: Targets are natural shares to this power: below 1, small sources gain and large ones lose.
TEMPER = 0.7
TOPICS = 8
#: Share of the tokens whose cells are scarce enough for their weight to be taken whole.
WHOLE = 0.5


def with_topics(docs: DataFrame, topics: int = TOPICS) -> DataFrame:
    """Per row of ``docs``: doc_id, source, lang, ``tokens`` (words of the whole text) and ``topic``.

    Null source and lang are kept as a value of their own, the empty text. Documents without
    words have the topic -1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(data) for data in text_bytes(batch.column(3))]
            groups = [np.bincount((w % np.uint64(topics)).astype(np.int64), minlength=topics).tolist() for w in words]
            columns = [*batch.columns[:3], pa.array([len(w) for w in words], pa.int64()), pa.array(groups, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["doc_id", "source", "lang", "tokens", "words"])

    name = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("source", "lang")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *name, "text")
    rows = stored(rows.mapInArrow(run, "doc_id long, source string, lang string, tokens long, words array<long>"), "word_groups")
    usual = F.array(*(F.sum(F.col("words")[k]) / F.greatest(F.sum("tokens"), F.lit(1)) for k in range(topics)))
    usual = rows.groupBy("lang").agg(usual.alias("usual"), F.count("*").alias("size"))
    rows = join_groups(rows, stored(usual, "language_words"), "lang", "size")
    excess = F.zip_with("words", "usual", lambda n, u: (n - F.col("tokens") * u) / F.sqrt(u + F.lit(1e-9)))
    topic = F.when(F.col("tokens") > 0, F.array_position(excess, F.array_max(excess)).cast("int") - 1).otherwise(-1)
    return rows.select("doc_id", "source", "lang", "tokens", topic.alias("topic"))


def tempered(cells: DataFrame, margin: str, power: float = TEMPER) -> DataFrame:
    """Target shares of a margin: its natural token shares to ``power``, scaled to sum to 1."""
    shares = cells.groupBy(margin).agg(F.sum("tokens").alias("n")).withColumn("target", F.pow(F.col("n").cast("double"), F.lit(power)))
    total = shares.agg(F.sum("target").alias("total"))
    return shares.join(F.broadcast(total)).select(margin, (F.col("target") / F.col("total")).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4, sweeps: int = 4, settled: float = 1e-3) -> DataFrame:
    """``cells`` with ``weight``, token shares that meet the ``targets`` of every margin.

    ``cells`` has the columns of the margins and ``tokens``; each table of ``targets`` has the
    margin's column and ``target``. Weights are scaled to one margin after the other. After every
    ``sweeps`` sweeps the table is stored, and fitting ends when no share is off by more than
    ``tolerance`` or the weights have settled, which happens when targets contradict each other:
    none grows by more than the share ``settled`` of itself a sweep. Shares that come nearer slowly are
    no reason to stop, as the weights of small cells may have to grow a lot first.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    table = cells.withColumn("weight", F.col("tokens") / F.lit(float(total)))
    for m, target in targets.items():
        table = table.join(target.withColumnRenamed("target", f"target_{m}"), m, "left").fillna(0.0, [f"target_{m}"])
    table = stored(table, "cells")
    while True:
        table = table.withColumn("before", F.col("weight"))
        for _ in range(sweeps):
            for m in targets:
                now = F.sum("weight").over(Window.partitionBy(m))
                table = table.withColumn("weight", F.when(now > 0, F.col("weight") * F.col(f"target_{m}") / now).otherwise(0.0))
        table = stored(table, "cells")
        off = [table.groupBy(m).agg(F.abs(F.sum("weight") - F.first(f"target_{m}")).alias("off")).agg(F.max("off")).first()[0] or 0.0 for m in targets]
        growth = table.filter("before > 0").agg(F.max(F.col("weight") / F.col("before") - 1)).first()[0] or 0.0
        if max(off) <= tolerance or growth <= settled * sweeps:
            return table.drop("before", *(f"target_{m}" for m in targets))


def mix(docs: DataFrame, power: float = TEMPER, seed: int = 0, whole: float = WHOLE, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Which documents a mixture with target shares of source, language and topic takes.

    ``targets`` may name a table for a margin, with its column and ``target``, shares that sum to 1;
    values that it lacks are left out. Other margins get their natural shares to ``power``.

    Returns one row per row of ``docs`` (doc_id, text, source, lang): doc_id, source, lang,
    topic, tokens, ``probability``, ``sampled`` and ``weight``. Cells that are scarce for their
    target, with a share ``whole`` of the tokens, are taken whole and the others in proportion;
    ``weight`` (1 or more) is what a scarce cell still lacks, so tokens times weight of the sampled
    documents meet the targets.
    Documents without words carry no weight and have the probability 0; a null id counts as a
    value; repeated rows share one decision; an empty table gives an empty result.
    """
    rows = stored(with_topics(docs), "topics")
    cells = stored(rows.filter("tokens > 0").groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("size")), "cell_tokens")
    fitted = rake(cells, {m: (targets or {}).get(m) or tempered(cells, m, power) for m in MARGINS}).withColumn("rate", F.col("weight") / F.col("tokens"))
    full = fitted.agg(F.percentile("rate", F.lit(1 - whole), F.col("tokens"))).first()[0] or 1.0
    rate = F.col("rate") / full
    chance = F.least(F.lit(1.0), rate)
    fitted = fitted.select(F.struct(*MARGINS).alias("cell"), "size", chance.alias("probability"), F.greatest(F.lit(1.0), rate).alias("weight"))
    place = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    placed = join_groups(rows.filter("tokens > 0").withColumn("cell", F.struct(*MARGINS)), stored(fitted, "cell_rates"), "cell", "size")
    blank = rows.filter("tokens = 0").withColumns({"probability": F.lit(0.0), "weight": F.lit(1.0)})
    rows = placed.drop("cell", "size").unionByName(blank)
    return rows.select("doc_id", *MARGINS, "tokens", "probability", (place < F.col("probability")).alias("sampled"), "weight")


def mixed(docs: DataFrame, targets: dict[str, DataFrame] | None = None, power: float = TEMPER, weight: str = "weight") -> DataFrame:
    """The rows of ``docs`` that the mixture takes, with the number of times to use each in ``weight``.

    Tokens times weight meet the targets. The weight is 1 where a cell has enough text, so a scarce
    cell never makes the others shrink. Repeated rows and rows without an id are taken like others.
    """
    taken = mix(docs, power, targets=targets).filter("sampled").groupBy(F.col("doc_id").alias("_taken")).agg(F.max("weight").alias("_weight"))
    rows = docs.join(stored(taken, "mixture_decisions"), F.col("doc_id").cast("long").eqNullSafe(F.col("_taken")))
    return rows.select(*[F.col(c) for c in docs.columns if c != weight], F.col("_weight").alias(weight))


def mixed_copies(docs: DataFrame, targets: dict[str, DataFrame] | None = None, power: float = TEMPER) -> DataFrame:
    """The mixture as plain rows with the columns of ``docs``: each as often as its weight says.

    The part of a weight beyond a whole number adds a row for that share of the documents, chosen by
    a hash of the id. So the tokens of the rows meet the targets by themselves.
    """
    rows = mixed(docs, targets, power, "_times")
    place = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.lit("copies")), F.lit(1 << 40)) / float(1 << 40)
    copies = F.sequence(F.lit(1).cast("long"), F.floor(F.col("_times") + place).cast("long"))
    return rows.withColumn("_copy", F.explode(copies)).select(docs.columns)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The mixture of all ``documents``."""
    return mix(read_table(spark, root, "documents"))
