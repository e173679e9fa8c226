"""Operators on documents: small rows made up for the tests, nulls and repeats included."""

import hashlib
import random
import re

import duckdb
import numpy as np
import pytest
import sentencepiece

from curata.llm import exact_dedup, line_dedup, mixing, near_dedup, pieces, quality
from curata.llm.components import components
from curata.session import run_dir
from tests.helpers import multiset

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank and long texts, ties, a repeated row, and a column with a clashing name."""
    long = " ".join(f"w{k % 977}" for k in range(30_000))
    texts = ["Same text here", "same TEXT here", "Élan", "élan", "", None, " \n\t", long, long + " end", "one two three four five six"]
    rows = [(k, t, None if k % 3 else "en", None if k % 4 else "a", None, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9]], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def groups_by_brute_force(texts, percent):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in texts}


def test_exact_copies(spark, odd, none):
    index = exact_dedup.open_index(spark, run_dir(spark, "index"), 4)
    got = {r["doc_id"]: r for r in exact_dedup.deduplicate(odd, index).collect()}
    assert (got[0]["keep_id"], got[0]["group_size"], got[0]["kept"]) == (1, 2, False)
    assert got[2]["keep_id"] == 2 and got[3]["keep_id"] == 3
    assert got[4]["keep_id"] == 5 and got[5]["text_sha256"] == hashlib.sha256(b"").hexdigest()
    assert exact_dedup.deduplicate(none, index).count() == 0
    again = {r["doc_id"]: r["keep_id"] for r in exact_dedup.deduplicate(odd, index).collect()}
    assert again == {i: r["keep_id"] for i, r in got.items()}
    later = spark.createDataFrame([(99, "SAME text here"), (98, "new")], "doc_id long, text string")
    assert {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exact_dedup.deduplicate(later, index).collect()} == {99: (1, False), 98: (98, True)}
    more = spark.range(100, 140).selectExpr("id as doc_id", "cast(id as string) as text")
    assert exact_dedup.deduplicate(more, index).filter("kept").count() == 40
    compacted = exact_dedup.compact(spark, index, run_dir(spark, "index"))
    assert multiset(spark.table(compacted).collect()) == multiset(spark.table(index).collect())
    assert len(spark.table(compacted).inputFiles()) == 4 < len(spark.table(index).inputFiles())
    assert {r["doc_id"]: r["keep_id"] for r in exact_dedup.deduplicate(later, compacted).collect()} == {99: 1, 98: 98}
    kept = exact_dedup.without_copies(odd)
    assert kept.columns == odd.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 5, 6, 7, 8, 9]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_copies_match_their_statement(spark, data_dir, folder):
    con = duckdb.connect()
    con.execute(f"create view documents as select * from '{data_dir}/{folder}/documents.parquet'")
    got = exact_dedup.document_copies(spark, f"{data_dir}/{folder}").collect()
    assert multiset(got) == multiset(con.execute(exact_dedup.DOCUMENT_COPIES_SQL).fetchall())


def test_near_copies(spark, odd, none):
    rng = random.Random(3)
    base = [f"b{k}" for k in range(120)]
    texts = {}
    for i in range(70):  # a family around one text, edited more and more
        edited = base[:]
        for _ in range(i % 9):
            edited[rng.randrange(120)] = f"e{rng.randrange(40)}"
        texts[i] = " ".join(edited)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for percent in (80, 85):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(rows, percent).collect()}
        assert got == groups_by_brute_force(texts, percent)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(odd).collect()}
    assert got == groups_by_brute_force({r["doc_id"]: r["text"] for r in odd.select("doc_id", "text").collect() if r["doc_id"] not in (7, 8)}, 80) | {
        7: (got[7][0], 7), 8: (got[7][0] + 1, 7)}
    assert near_dedup.near_duplicates(none).count() == 0
    assert sorted(r["doc_id"] for r in near_dedup.without_near_copies(odd).collect()) == [0, 2, 3, 4, 5, 6, 7, 9]


@pytest.mark.parametrize("crowd", [2, 16])
def test_a_large_family_of_near_copies(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    monkeypatch.setattr(near_dedup, "TASK_ROWS", 50)
    rng = random.Random(11)
    base, texts = [f"b{k}" for k in range(200)], []
    for i in range(1100):  # variants of one text, many of them less similar to it than to each other
        edited = (base if i < 20 else texts[rng.randrange(len(texts))].split())[:]
        for _ in range(rng.randint(1, 5)):
            edited[rng.randrange(200)] = f"e{rng.randrange(30)}"
        texts.append(" ".join(edited))
    sets = [{hash(tuple(w[k : k + 5])) for k in range(196)} for w in (t.split() for t in texts)]
    root = list(range(1100))
    for a in range(1100):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    assert len(set(root)) > 10
    got = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 85)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(root))


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(1)
    both, x, y = (np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)) for n in (8000, 1000, 1000))
    a, b = (near_dedup.registers(np.unique(np.concatenate([both, z]))) for z in (x, y))
    assert abs(near_dedup.similarity(a[None], b[None], np.array([9000]), np.array([9000]))[0] - 0.8) < 0.15


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(k, 1) for k in range(1, 41)} | {(100, 100), (101, 100)}


def test_pieces_equal_the_library(spark, odd, none):
    rng = random.Random(2)
    texts = ["".join(rng.choice("abcdeét hinoрст▁  \n☃") for _ in range(80)) for _ in range(200)] + ["x" * 500, "  a", " ", "日本 語"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(odd.select("doc_id", "text"))
    path = pieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in pieces.encode(rows, path).collect():
        assert r["token_ids"] == library.encode(r["text"] or "") and r["n_tokens"] == len(r["token_ids"]) and r["round_trip"]
    assert pieces.encode(none, path).count() == 0
    cut = spark.createDataFrame([([library.encode("☃é漢")[1]],), (None,), ([],)], "token_ids array<int>")
    assert [r["decoded"] for r in pieces.decode(cut, path).collect()][1:] == [None, ""]


def test_unigram_pieces_maximise_the_score():
    model = pieces.PieceModel(pieces.default_model())
    model.merges, model.lowest = False, -50.0
    model.pieces = {"▁": (0, -3.0), "a": (1, -2.0), "b": (2, -2.0), "ab": (3, -3.4), "▁a": (4, -4.5), "▁ab": (5, -7.0), "bab": (6, -5.0)}
    model.ids = {p: [i] for p, (i, _) in model.pieces.items()}
    assert list(model.encode_sorted(["▁ab", "▁abab"])) == [[0, 3], [4, 6]]


def test_quality(spark, odd, none):
    rng = random.Random(4)
    good, bad = ([f"{a}{b}" for a in x for b in "aeiou"] for x in ("bdgklmnprst", "XZQWJ$%&#"))
    rows = [(i, " ".join(rng.choices(bad if i % 3 == 0 else good, k=rng.randint(20, 200)))) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, good int")
    model = quality.fit(docs, labels)
    right = [(r["score"] >= 0.5) == (r["doc_id"] % 3 != 0) for r in quality.score(docs, model).filter("doc_id >= 600").collect()]
    assert sum(right) >= 0.97 * len(right)
    scores = {r["doc_id"]: r["score"] for r in quality.score(odd, model).collect()}
    assert scores[4] == scores[5] == 0 and all(0 <= s <= 1 for s in scores.values())
    assert quality.score(none, model).count() == 0
    assert quality.fit(none, labels.limit(0)).weights is None


def test_held_out_quality(spark, data_dir):
    got = quality.document_quality(spark, f"{data_dir}/sf0.1").filter("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    hits = {r["quality"]: r["p"] for r in got.join(labels, "doc_id").groupBy("quality").agg({"predicted": "avg"}).toDF("quality", "p").collect()}
    assert hits[1] >= 0.98 and hits[0] <= 0.2


def test_mixture_meets_its_targets(spark, odd, none):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices("abcdefghijklmnop", k=50)), "en" if i % 5 else "fr", "big" if i % 3 else f"s{i % 2}") for i in range(3000)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).toPandas()
    taken = got[got.sampled]
    for margin in mixing.MARGINS:
        want = got.groupby(margin).tokens.sum() ** mixing.TEMPER
        share = (taken.tokens * taken.weight).groupby(taken[margin]).sum()
        assert np.allclose(share / share.sum(), want / want.sum(), atol=0.03)
    rows = mixing.mix(odd).collect()
    assert len(rows) == 11 and {r["doc_id"] for r in rows if r["topic"] == -1} == {4, 5, 6}
    assert mixing.mix(none).count() == 0


def test_mixed_rows_meet_the_targets_without_weights(spark):
    rng = random.Random(7)
    sources = ["hot"] * 80 + ["middle"] * 19 + ["rare"]
    rows = [(i, " ".join(rng.choices("abcdefghijklmnop", k=50)), "en", sources[i % 100]) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    taken = mixing.mixed_copies(docs).toPandas().source.value_counts(normalize=True)  # all texts have 50 words
    want = {s: (sources.count(s) / 100) ** mixing.TEMPER for s in set(sources)}
    for source, target in want.items():
        assert taken[source] == pytest.approx(target / sum(want.values()), rel=0.15)


def test_a_tiny_source_does_not_shrink_the_mixture(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices("abcdefghijklmnop", k=50)), "en", "big") for i in range(4000)]
    tiny = [(9001, "a b c", "en", "new"), (None, "b c d", "en", "new")]
    schema = "doc_id long, text string, lang string, weight string"
    docs, more = (spark.createDataFrame(r, schema).withColumnRenamed("weight", "source") for r in (rows, rows + tiny))
    before, after = mixing.mixed(docs), mixing.mixed(more)
    assert abs(after.count() / before.count() - 1) < 0.01 and after.filter("source = 'new'").count() == 2
    assert after.columns == [*docs.columns, "weight"] and mixing.mixed_copies(more).columns == docs.columns
    got = mixing.mix(more, targets={"source": spark.createDataFrame([("big", 0.9), ("new", 0.1)], "source string, target double")}).toPandas()
    share = (got.tokens * got.weight)[got.sampled].groupby(got.source).sum()
    assert share["new"] / share.sum() == pytest.approx(0.1, rel=0.05)


def test_good_documents_keep_their_own_score(spark):
    docs = spark.createDataFrame([(1, "some text", 7)], "doc_id long, text string, score int")
    model = quality.QualityModel(b"", b"", None, None, None, 0.9)
    assert [tuple(r) for r in quality.good_documents(docs, model).collect()] == [(1, "some text", 7)]


def test_raking_goes_on_while_shares_come_nearer_slowly(spark):
    tokens = {("a", "en"): 99_980, ("a", "fr"): 20, ("b", "en"): 20, ("b", "fr"): 99_980, ("c", "en"): 99_980, ("c", "fr"): 20}
    cells = spark.createDataFrame([(*cell, n) for cell, n in tokens.items()], "source string, lang string, tokens long")
    sources = spark.createDataFrame([("a", 0.3), ("b", 0.4), ("c", 0.3)], "source string, target double")
    langs = spark.createDataFrame([("en", 0.5), ("fr", 0.5)], "lang string, target double")
    got = mixing.rake(cells, {"source": sources, "lang": langs}).toPandas()
    assert np.allclose(got.groupby("source").weight.sum(), [0.3, 0.4, 0.3], atol=2e-4)
    assert np.allclose(got.groupby("lang").weight.sum(), [0.5, 0.5], atol=2e-4)


def test_raking_ends_when_targets_contradict_each_other(spark):
    cells = spark.createDataFrame([("a", "en", 10), ("b", "fr", 10)], "source string, lang string, tokens long")
    sources = spark.createDataFrame([("a", 0.3), ("b", 0.7)], "source string, target double")
    langs = spark.createDataFrame([("en", 0.5), ("fr", 0.5)], "lang string, target double")
    got = mixing.rake(cells, {"source": sources, "lang": langs}).toPandas()
    assert np.allclose(got.groupby("lang").weight.sum(), [0.5, 0.5])


def test_repeated_lines(spark, none):
    passage = "\n".join(" ".join(f"p{k}x{j}" for j in range(12)) for k in range(5))
    rows = [(1, f"first own line\n{passage}\nend"), (2, f"{passage.upper()}\nsecond own line"), (3, f"third\n\n{passage}"), (4, "end"), (5, None), (6, ""), (3, f"third\n\n{passage}")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, removed_lines int")
    got = {(r["doc_id"], r["text"], r["removed_lines"]) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {(1, rows[0][1], 0), (2, "second own line", 5), (3, "third\n", 5), (4, "end", 0), (5, None, 0), (6, "", 0)}
    assert line_dedup.without_repeated_lines(none).count() == 0


def test_repeated_passage_whose_lines_have_other_first_holders(spark):
    lines = [" ".join(f"p{k}x{j}" for j in range(12)) for k in range(5)]
    rows = [(1, "\n".join(lines[:3])), (2, "\n".join(lines[3:])), (10, "\n".join(lines)), (11, "\n".join(["own", *lines]))]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got}[11] == "own"


def test_moved_and_repeated_passages_are_found():
    def text(*hashes):
        return [{"hash": h, "line": k, "place": k, "words": 12} for k, h in enumerate(hashes)]

    def deleted(later, earlier):
        return {k for first, last in line_dedup.common_blocks(text(*later), text(*earlier), 40) for k in range(first, last + 1)}

    p, q = [1, 2, 3, 4, 5], [11, 12, 13, 14, 15]
    assert deleted([91, *p, 92], [81, *p, 82, *p, 83]) == set(range(1, 6))
    assert deleted([*q, 91, *p], [*p, 81, *q]) == {*range(5), *range(6, 11)}
    assert deleted([*p, 91, *p], [81, *p]) == {*range(5), *range(6, 11)}
    rng = random.Random(8)
    for _ in range(500):
        a, b = ([rng.randrange(3) for _ in range(rng.randrange(16))] for _ in "ab")
        runs = {tuple(b[k : k + 4]) for k in range(len(b) - 3)}  # four lines are the fewest with 40 words
        assert deleted(a, b) == {k + n for k in range(len(a) - 3) if tuple(a[k : k + 4]) in runs for n in range(4)}


def test_patience_matches_are_equal_and_rising():
    rng = random.Random(6)
    for _ in range(300):
        a, b = ([rng.randrange(12) for _ in range(rng.randrange(15))] for _ in "ab")
        found = line_dedup.patience(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(found, found[1:], strict=False))
    assert line_dedup.patience([1, 2, 3, 4], [2, 3, 9, 4]) == [(1, 0), (2, 1), (3, 3)]
