"""Removes passages that a document shares with an earlier one, by aligning their lines.

Every shortest run of consecutive lines with enough words points to the first document that has
the whole run, the one with the smallest id. A document is aligned with each such predecessor of
its runs, never with all that share one, so the number of alignments grows with the number of
lines, and every passage meets a document that holds it. The alignment is a
patience diff: lines that both documents have once are matched in their longest common order,
then the gaps between them are aligned in the same way. Blocks of matched lines that follow
each other in both documents and have enough words are deleted from the later document. Passages
that were moved or repeated can't be matched in order; they are found by their runs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.common import join_groups, stored
from curata.llm.words import line_hashes, text_bytes
from curata.session import read_table

#: A common block is deleted when it has at least this many words.
MIN_WORDS = 40


def patience(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Matched positions of two sequences of line hashes, rising in both."""
    found, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {line: k for k, line in enumerate(b[j:j_end], j) if in_b[line] == 1}
        once = [(k, place[line]) for k, line in enumerate(a[i:i_end], i) if in_a[line] == 1 and line in place]
        # longest rising run of positions in b: piles as in the card game, with links back
        tops, piles, back = [], [], {}
        for pair in once:
            at = bisect_left(tops, pair[1])
            tops[at : at + 1], piles[at : at + 1] = [pair[1]], [pair]
            back[pair] = piles[at - 1] if at else None
        chain, pair = [], piles[-1] if piles else None
        while pair:
            chain.append(pair)
            pair = back[pair]
        for x, y in reversed(chain):
            gaps.append((i, x, j, y))
            found.append((x, y))
            i, j = x + 1, y + 1
        if chain:
            gaps.append((i, i_end, j, j_end))
    return sorted(found)


def shortest_runs(lines: list[dict], min_words: int) -> Iterator[tuple[int, int, int]]:
    """First and last position and hash of the runs of consecutive lines with ``min_words`` words.

    For each line these are the shortest run that starts and the shortest that ends with it, so
    together they cover every longer run.
    """
    i = words = 0
    for j, line in enumerate(lines):
        if j and line["place"] != lines[j - 1]["place"] + 1:
            i, words = j, 0
        fresh, words = words < min_words, words + line["words"]
        while words >= min_words:
            last = words - lines[i]["words"] < min_words
            if fresh or last:
                yield i, j, hash(tuple(x["hash"] for x in lines[i : j + 1]))
            if last:
                break
            fresh, words, i = True, words - lines[i]["words"], i + 1


def common_blocks(later: list[dict], earlier: list[dict], min_words: int) -> list[tuple[int, int]]:
    """First and last line number of the blocks to delete from ``later``.

    Both are lists of shared lines: hash, line (number in the text), place (number among
    the lines with words) and words.
    """
    out, block, left = [], [], len(later)
    for i, j in [*patience([x["hash"] for x in later], [x["hash"] for x in earlier]), (None, None)]:
        follows = block and i is not None and later[i]["place"] == later[block[-1][0]]["place"] + 1 and earlier[j]["place"] == earlier[block[-1][1]]["place"] + 1
        if block and not follows:
            if sum(later[k]["words"] for k, _ in block) >= min_words:
                out.append((later[block[0][0]]["line"], later[block[-1][0]]["line"]))
                left -= len(block)
            block = []
        block.append((i, j))
    if left:
        held = {run for _, _, run in shortest_runs(earlier, min_words)}
        out += [(later[i]["line"], later[j]["line"]) for i, j, run in shortest_runs(later, min_words) if run in held]
    return out


def repeated_blocks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document with lines to delete: id and ``blocks``, an array of first and last line numbers."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_hashes(data) for data in text_bytes(batch.column(1))]
            sizes = [len(f[0]) for f in found]
            ids = np.repeat(batch.column(0).to_numpy(), sizes)
            number, hashes, words = (np.concatenate([np.zeros(0, t), *(f[k] for f in found)]) for k, t in enumerate((np.int64, np.uint64, np.int64)))
            place = np.concatenate([np.zeros(0, np.int64), *map(np.arange, sizes)])
            yield pa.record_batch([pa.array(x) for x in (ids, hashes.view(np.int64), number, place, words)], ["id", "hash", "line", "place", "words"])

    every = docs.mapInArrow(lines, "id long, hash long, line long, place long, words long")
    every = stored(every, "lines")
    first = every.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("size"))
    shared = join_groups(every, stored(first.filter("first < last"), "shared_lines"), "hash", "size").distinct()
    line = F.struct("place", "line", "hash", "words")
    texts = stored(shared.groupBy("id").agg(F.array_sort(F.collect_list(line)).alias("lines")), "shared_texts")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["lines"], strict=True):
                found = list({run for _, _, run in shortest_runs(text.as_py(), min_words)})
                yield pa.record_batch([pa.array([doc] * len(found), pa.int64()), pa.array(found, pa.int64())], ["id", "run"])

    passages = stored(texts.mapInArrow(runs, "id long, run long"), "runs")
    holders = passages.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("size"))
    held = join_groups(passages, stored(holders.filter("first < last"), "shared_runs"), "run", "size").filter("first < id")
    pairs = stored(held.select(F.col("id").alias("later"), F.col("first").alias("earlier")).distinct(), "line_pairs")
    sides = [texts.select(F.col("id").alias(x), F.col("lines").alias(f"lines_{x}")) for x in ("later", "earlier")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [
                (later, first, last)
                for later, a, b in zip(*(batch[c].to_pylist() for c in ("later", "lines_later", "lines_earlier")), strict=True)
                for first, last in common_blocks(a, b, min_words)
            ]
            yield pa.record_batch([pa.array([o[k] for o in out], pa.int64()) for k in range(3)], ["id", "first", "last"])

    joined = pairs.join(sides[0], "later").join(sides[1], "earlier").select("later", "lines_later", "lines_earlier")
    blocks = joined.mapInArrow(align, "id long, first long, last long")
    return blocks.groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("blocks"))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages deleted from the text, and ``removed_lines``, their number.

    A line is what stands between line feeds; lines are equal when they are after lower-casing
    A-Z. Lines without words neither match nor part a block. Of a repeated passage the copy in the
    document with the smallest id stays. Null texts stay null; rows without an id are returned as
    they are; repeated rows are one document; an empty table gives an empty result. Other
    columns are kept, but one named ``removed_lines`` is replaced.
    """
    docs = docs.drop("removed_lines")
    keyed = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    blocks = stored(repeated_blocks(keyed, min_words), "repeated_blocks").select(F.col("id").alias("_id"), F.col("blocks").alias("_blocks"))
    lines = F.split(text_col, "\n", -1)
    rest = F.filter(lines, lambda _, i: ~F.exists("_blocks", lambda b: i.between(b["first"], b["last"])))
    # a merge join at every size: the table of blocks grows with the corpus, so it isn't broadcast while small
    cut = docs.join(blocks.hint("merge"), F.col(id_col) == F.col("_id"), "left").withColumn("_rest", F.when(F.col("_blocks").isNotNull(), rest))
    removed = F.when(F.col("_rest").isNull(), 0).otherwise(F.size(lines) - F.size("_rest"))
    text = F.when(F.col("_rest").isNull(), F.col(text_col)).otherwise(F.array_join("_rest", "\n"))
    return cut.select(*(text.alias(c) if c == text_col else c for c in docs.columns), removed.alias("removed_lines"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` without the passages that an earlier one has."""
    return without_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
