"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

Each document becomes the set of its distinct word shingles. The set is sketched in 128
registers: every shingle hash falls into one register, which keeps of its smallest hash the
number of leading zeros and ten bits after the first one, 16 bits in all. Four registers make
a band. Documents that agree in a band are candidates; the share of equal registers, corrected
for chance collisions, discards candidates that are clearly too different, and the rest are
confirmed on the full sets. At a similarity of 0.8 a pair agrees in none of the 32 bands with
a probability of 5e-8.

Copies with the same set are one node of the graph. In a band that many documents share, each
is first compared with the most typical one only. That joins most of them, and what is left to
compare are documents of different components which could still be similar, given how many of
their shingles no other candidate has. In a crowded band these are compared by what sets them
apart from the typical one: for sets a, b and c, a and b differ in exactly those elements in which
one of them, but not both, differs from c. These short lists give the similarity itself, so a family
of thousands of near copies becomes its links, never all its pairs, and no link between components
is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.common import join_groups, keep_rows, stored
from curata.llm.components import components
from curata.llm.words import mix, shingle_hashes, text_bytes, word_hashes
from curata.session import read_table

REGISTERS, BANDS, MANTISSA = 128, 32, 10
#: Standard deviations by which an estimated similarity may lie below the threshold.
MARGIN = 4.5
#: From this number of open documents on, a band's documents are compared by their differences.
CROWD = 16
#: Open documents of a band that one task compares with all others of the band.
TASK_ROWS = 500


def registers(shingles: np.ndarray) -> np.ndarray:
    """The 16-bit registers of a sorted, non-empty array of distinct 64-bit hashes.

    The first seven bits of a hash name its register, so in sorted order the first hash of each
    register is its smallest. A register without a hash borrows from one that has some, chosen
    in the same pseudo-random order for every document, which keeps small sets comparable.
    """
    slot = (shingles >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]])
    rest = (shingles[first] << np.uint64(7)) | np.uint64(127)
    zeros = 63 - np.floor(np.log2(rest.astype(np.longdouble))).astype(np.int64)
    after = (rest << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA)
    out = np.zeros(REGISTERS, np.uint16)
    out[slot[first]] = (zeros.astype(np.uint16) << np.uint16(MANTISSA)) | after.astype(np.uint16)
    if len(first) < REGISTERS:
        full = np.zeros(REGISTERS, bool)
        full[slot[first]] = True
        empty = np.flatnonzero(~full)
        lenders = _LENDERS[empty]
        out[empty] = out[lenders[np.arange(len(empty)), full[lenders].argmax(1)]]
    return out


_LENDERS = np.stack([np.random.default_rng(k).permutation(REGISTERS) for k in range(REGISTERS)])


def similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sketched sets (one pair a row), given their sizes.

    Registers of unrelated sets are equal by chance when both smallest hashes have the same
    leading zeros and the same following bits. That chance, summed over the zeros, is taken
    out of the share of equal registers.
    """
    equal = (a == b).mean(1)
    per_a, per_b = np.maximum(n_a, REGISTERS) / REGISTERS, np.maximum(n_b, REGISTERS) / REGISTERS
    chance, both = np.zeros(len(equal)), per_a + per_b
    for zeros in range(40):
        low, high = 2.0 ** -(zeros + 1), 2.0**-zeros
        chance += low / 2**MANTISSA * per_a * per_b / both * (np.exp(-both * low) - np.exp(-both * high))
    return (equal - chance) / (1 - chance)


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: id, n_shingles, a 128-bit key of its shingle set, and its registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, keys, sketches = [], [], []
            for data in text_bytes(batch.column(1)):
                s = shingle_hashes(word_hashes(data), shingle_words)
                n.append(len(s))
                keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                sketches.append(registers(s).tobytes() if len(s) else None)
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())]
            yield pa.record_batch(columns, ["id", "n", "set_key", "registers"])

    return docs.mapInArrow(run, "id long, n long, set_key binary, registers binary")


def bands(sets: DataFrame) -> DataFrame:
    """A row for each set and band: ``node`` and a 64-bit key of the band's number and registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in batches:
            if not len(batch):
                continue
            keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(-1, BANDS)
            keys = mix(keys ^ numbers).view(np.int64)
            nodes = np.repeat(batch.column(0).to_numpy(), BANDS)
            yield pa.record_batch([pa.array(nodes), pa.array(keys.ravel())], ["node", "band"])

    return sets.select("node", "registers").mapInArrow(run, "node long, band long")


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The sorted distinct shingle hashes of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(word_hashes(data), shingle_words).view(np.int64) for data in text_bytes(batch.column(1))]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = pa.array(np.concatenate(sets) if sets else np.zeros(0, np.int64))
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(ends, values)], ["node", "shingles"])

    return docs.mapInArrow(run, "node long, shingles array<long>")


def likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches allow a similarity of ``percent`` or more."""
    sides = [sets.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}")) for x in "ab"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (np.frombuffer(b"".join(batch[x].to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in ("r_a", "r_b"))
            n_a, n_b = batch["n_a"].to_numpy(), batch["n_b"].to_numpy()
            t = percent / 100
            slack = MARGIN * np.sqrt(t * (1 - t) / np.minimum(REGISTERS, np.minimum(n_a, n_b)))
            yield batch.select(["a", "b"]).filter(pa.array(similarity(a, b, n_a, n_b) >= t - slack))

    joined = pairs.join(sides[0], "a").join(sides[1], "b")
    return joined.select("a", "b", "n_a", "n_b", "r_a", "r_b").mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs with 100 * intersection >= percent * union, counted on the full sets."""
    sides = [full.select(F.col("node").alias(x), F.col("shingles").alias(f"s_{x}")) for x in "ab"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch["s_a"], batch["s_b"], strict=True)):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = np.concatenate([x, y])
                both.sort()
                same = int((both[1:] == both[:-1]).sum())
                keep[i] = 100 * same >= percent * (len(both) - same)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "s_a", "s_b").mapInArrow(run, "a long, b long")


def differences(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """Each pair of ``pairs`` (node, centre) with the shingles that only one of the two sets has."""
    sides = [full.select(F.col("node").alias(x), F.col("shingles").alias(f"s_{x}")) for x in ("node", "centre")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = [np.setxor1d(x.values.to_numpy(), y.values.to_numpy(), True) for x, y in zip(batch["s_node"], batch["s_centre"], strict=True)]
            yield pa.record_batch([batch["node"], batch["centre"], pa.array(apart, pa.list_(pa.int64()))], ["node", "centre", "apart"])

    joined = pairs.join(sides[0], "node").join(sides[1], "centre")
    return joined.select("node", "centre", "s_node", "s_centre").mapInArrow(run, "node long, centre long, apart array<long>")


def crowded_links(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The similar pairs (a, b) of different components among the members of each band.

    ``members`` has band, centre, crowd, node, component and n. Sets of n_a and n_b shingles that differ in
    d have a similarity of (n_a + n_b - d) / (n_a + n_b + d).
    """
    apart = stored(differences(members.select("node", "centre").distinct(), full), "differences")
    members = members.join(apart, ["node", "centre"]).withColumn("tasks", F.ceil(F.col("crowd") / TASK_ROWS))
    sides = []
    for x, salt in (("a", F.pmod(F.xxhash64("node"), F.col("tasks"))), ("b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)))):
        sides.append(members.select("band", salt.alias("salt"), *(F.col(c).alias(f"{c}_{x}") for c in ("node", "component", "n", "apart"))))
    most = f"{100 - percent} * (n_a + n_b)"
    return sides[0].join(sides[1], ["band", "salt"]).filter(
        f"node_a > node_b and component_a <> component_b and {100 + percent} * abs(size(apart_a) - size(apart_b)) <= {most} "
        f"and {100 + percent} * (size(apart_a) + size(apart_b) - 2 * size(array_intersect(apart_a, apart_b))) <= {most}"
    ).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def _possible(percent: int) -> str:
    """Whether sets of n_a and n_b shingles, of which at most c_a and c_b are in both, can be similar."""
    return f"(100 + {percent}) * least(c_a, c_b) >= {percent} * (n_a + n_b)"


def similar_links(docs: DataFrame, sets: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Confirmed links that join exactly the sets which a chain of similar sets connects.

    ``docs`` has (id, text); ``sets`` one row per distinct set: node (the id of a document
    with it), n and registers.
    """
    keys = stored(bands(sets), "bands")
    crowds = stored(keys.groupBy("band").agg(F.count("*").alias("crowd")).filter("crowd > 1"), "crowds")
    shared = stored(join_groups(keys, crowds, "band", "crowd"), "shared_bands")

    # first links: with the member of the band that has most company over all bands
    company = shared.groupBy("node").agg(F.sum("crowd").alias("company"))
    ranked = stored(shared.join(company, "node"), "ranked_bands")
    centres = ranked.groupBy("band").agg(F.max_by("node", F.struct("company", "node")).alias("centre"), F.count("*").alias("crowd"))
    centres = stored(centres, "centres")
    stars = join_groups(ranked.select("band", "node"), centres, "band", "crowd")
    stars = stars.filter("node <> centre").select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b"))
    candidates = stored(likely(stored(stars.distinct(), "stars"), sets, percent), "likely_stars")

    nodes = shared.select("node").distinct()
    full = stored(shingle_sets(docs.join(nodes, docs["id"] == nodes["node"], "left_semi"), shingle_words), "shingle_sets")
    links = stored(confirmed(candidates, full, percent), "links")

    # what is left: members of one band in different components
    found = stored(components(links), "first_components")
    placed = stored(
        shared.select("band", "node").join(found, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component")), "placed"
    )
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("crowd"))
    mixed = stored(mixed.filter("low < high").select("band", "crowd"), "mixed_bands")
    open_bands = stored(join_groups(placed, mixed, "band", "crowd"), "open_bands")
    left = open_bands.select("node").distinct()
    single = full.join(left, "node", "left_semi").select("node", F.explode("shingles").alias("s"))
    single = single.groupBy("s").agg(F.count("*").alias("c"), F.min("node").alias("node")).filter("c = 1")
    single = single.groupBy("node").agg(F.count("*").alias("own"))
    able = sets.select("node", "n").join(left, "node", "left_semi").join(single, "node", "left")
    able = able.select("node", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("c")).filter(f"100 * c >= {percent} * n")
    able = stored(able, "open_nodes")
    crowded = open_bands.filter(F.col("crowd") >= CROWD).join(able.select("node", "n"), "node").join(centres.select("band", "centre"), "band")
    crowded = stored(crowded_links(crowded, full, percent).distinct(), "links")

    # each band of a node comes with the smaller ones, so that a pair is made in its first common band only
    ordered = open_bands.filter(F.col("crowd") < CROWD).join(able, "node").groupBy("node", "component", "n", "c").agg(F.array_sort(F.collect_list("band")).alias("all"))
    ordered = ordered.select("node", "component", "n", "c", "all", F.posexplode("all").alias("at", "band"))
    ordered = stored(ordered.select("node", "component", "n", "c", "band", F.slice("all", 1, F.col("at")).alias("before")), "ordered_bands")
    a, b = (ordered.select("band", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "component", "n", "c", "before"))) for x in "ab")
    rest = a.join(b, "band").filter(f"node_a > node_b and component_a <> component_b and {_possible(percent)} and not arrays_overlap(before_a, before_b)")
    rest = stored(rest.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")), "other_pairs")
    more = confirmed(stored(likely(rest, sets, percent), "likely_pairs"), full, percent)
    return links.union(crowded).union(stored(more, "links"))


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents that chains of similar documents connect.

    Two documents are linked when 100 * shared shingles >= ``percent`` * all shingles of the
    two. A text of fewer than ``shingle_words`` words is one shingle; a null, empty or blank
    text has none and is linked with nothing. Returns one row per row of ``docs``: the id,
    ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept`` (whether it is
    that one). Repeated rows get equal rows; rows without an id are left out, and an empty table
    gives an empty result. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    rows = stored(sketch(docs, shingle_words), "sketches")
    sets = rows.filter("n > 0").groupBy("set_key").agg(F.min("id").alias("node"), F.min("n").alias("n"), F.min("registers").alias("registers"), F.count("*").alias("copies"))
    sets = stored(sets, "distinct_sets")
    found = stored(components(similar_links(docs, sets, percent, shingle_words)), "components")
    groups = sets.join(found, "node", "left").select("set_key", "copies", F.coalesce("component", "node").alias("component_id"))
    placed = join_groups(rows.filter("n > 0").select("id", "n", "set_key"), stored(groups, "set_components"), "set_key", "copies")
    alone = rows.filter("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return (
        placed.select("id", "n", "component_id")
        .unionByName(alone)
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    )


def without_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; rows without an id stay."""
    return keep_rows(docs, stored(near_duplicates(docs, percent), "near_decisions"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` that share at least 85 % of their five-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), percent=85)
