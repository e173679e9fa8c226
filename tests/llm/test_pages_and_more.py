"""Pages, archives, conversations and vectors: small rows made up for the tests."""

import itertools
import random
import time

import duckdb
import numpy as np
import pytest

from curata.llm import chat, neighbours, page_text, warc
from curata.session import run_dir
from tests.helpers import multiset

PAGE = """<html><head><title>t</title></head><body><nav><a href=a>Home</a></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>Head &amp; line</h1><p>Some   <b>bo</b>ld text,<br>with a break.<p>Second, open paragraph.<script>var a="<p>";</script></article>
<section id="comments"><h2>Comments</h2><p>I like it, thanks.</p></section><footer>&copy; us</footer>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE, "old"), (2, None, None, "old"), (3, "u", "", "old"), (4, "u", "<article><p>" + "word, " * 50_000 + "</article>", "old"), (1, "u", PAGE, "old")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r for r in page_text.with_main_text(pages).collect()}
    assert got[1]["text"] == "Head & line Some bold text, with a break. Second, open paragraph."
    assert (got[2]["text"], got[3]["text"], got[4]["n_chars"]) == ("", "", 299_999)
    assert page_text.with_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("tag", sorted(page_text.SILENT))
def test_elements_without_end_tag_keep_the_text_after_them(tag):
    def text(source):
        return " ".join("".join(t for _, t in page_text.parse(source).pieces).split())

    assert text(f"<div><{tag}>label</div><p>One.</p><p>Two.</p>") == "One. Two."
    assert text(f"<body><{tag}>label<p>One.</p>Two.<p>Three.</p></body>") == "One. Two. Three."
    assert text(f"<p>One <{tag} class=x><p>label</p></{tag}>two.</p>") == "One two."


SENTENCE = "The council met on Tuesday to discuss the new plan, which many had asked for."
LAYOUTS = {  # made-up articles, each with a title and three paragraphs
    "quote in an unquoted value": "<article><h1>Title</h1><p data-x=Bob's>{0}</p><p>{0}</p><p>{0}</p></article>",
    "text right in the wrapper": "<div><h1>Title</h1>{0}<br><br>{0}<br><br>{0}</div>",
    "line breaks only": "<div class=content>Title<br><br>{0}<br><br>{0}<br><br>{0}</div>",
    "names that tell nothing": "<div class=css-3><h1>Title</h1><div class=css-4>{0}</div><div class=css-4>{0}</div><div class=css-4>{0}</div></div>",
    "header of the article": "<article><header><h1>Title</h1></header><p>{0}</p><p>{0}</p><p>{0}</p></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_whole_article_in_any_layout(layout):
    page = f"<body><nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>{LAYOUTS[layout].format(SENTENCE)}<footer>Copyright Example</footer></body>"
    assert page_text.main_text(page, page_text.default_model()) == " ".join(["Title", *[SENTENCE] * 3])


@pytest.mark.parametrize("junk", ["<a ", '<a x="', "<!", "<script ", "</p>", "<b='", "<!--", "<x></y>"])
def test_broken_tags_are_read_once(junk):
    def seconds(n):
        start = time.process_time()
        page_text.parse(junk * (n // len(junk)))
        return time.process_time() - start

    assert seconds(1_000_000) < 20 * max(seconds(100_000), 0.05)


def test_marginals_equal_enumeration():
    page = page_text.parse("<div class=post><h1>Title</h1><p>Some text, here.</p><ul><li><a href=/>Link</a></li></ul></div>")
    model, n = page_text.default_model(), len(page.nodes)
    odds = []
    for found in page_text.features(page.nodes):
        scores = np.array([sum(v * model.weights[f][j] for f, v in found.items() if f in model.weights) for j in range(3)])
        odds.append(np.exp(scores - scores.max()) / np.array(model.shares))
    total = main = 0.0
    for labels in itertools.product(range(3), repeat=n):
        p = np.prod([odds[k][labels[k]] for k in range(n)]) * np.prod([model.below[labels[page.nodes[k].parent]][labels[k]] for k in range(1, n)])
        total, main = total + p, main + p * (np.array(labels) == page_text.MAIN)
    assert np.allclose(page_text.marginals(page.nodes, model), main / total)


def test_held_out_pages():
    from curata.llm.page_samples import labelled_page

    right = []
    for seed in range(10_000, 10_200):
        page = page_text.parse(labelled_page(seed))
        marks, found = page_text.labels(page), page_text.marginals(page.nodes, page_text.default_model())
        right += [(m == page_text.MAIN) == (p >= 0.5) for m, p, n in zip(marks, found, page.nodes, strict=True) if n.size]
    assert np.mean(right) >= 0.97


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archives_match_their_statement(spark, data_dir, folder):
    con = duckdb.connect()
    con.execute(f"create view pages as select * from '{data_dir}/{folder}/pages.parquet'")
    index = warc.page_archives(spark, f"{data_dir}/{folder}").collect()
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert multiset([[r[c] for c in columns] for r in index]) == multiset(con.execute(warc.PAGE_ARCHIVES_SQL).fetchall())
    keys = [(r["url_key"], r["captured"], r["page_id"]) for r in index]
    assert keys == sorted(keys)


def test_archives_hold_any_payload(spark):
    html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + "x" * 1000
    rows = [(1, "http://a.b/\r\nc d", html), (2, None, html), (3, "http://[bad", None), (3, "http://[bad", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.archive(pages, run_dir(spark, "warc")).collect()}
    n = len(html.encode())
    assert got == {1: (n, "revisit", 2), 2: (n, "response", None), 3: (0, "response", None)}
    assert warc.archive(pages.limit(0), run_dir(spark, "warc")).count() == 0


def test_loser_tree_merges_runs():
    rng = random.Random(1)
    for n in range(9):
        runs = [sorted((str(rng.randrange(9)), rng.randrange(3), k * 50 + j, "") for j in range(rng.randrange(12))) for k in range(n)]
        assert list(warc.merge_runs(runs)) == sorted(r for run in runs for r in run)


def test_role_repair(spark):
    cases = {  # made-up conversations
        1: (["system", "user", "assistant"], 0.0, "system|user|assistant"),
        2: (["user", "user", "assistant"], 1.0, "user|assistant"),
        3: (["assistant", "user"], 2.0 + 1.0, None),
        4: (["human", None, "user"], 0.5, "user|assistant|user"),
        5: (["user", "assistant", "system", "assistant"], 2.0, "user|assistant|user|assistant"),
    }
    rows = [(c, k, role, f"t{k}") for c, (roles, *_) in cases.items() for k, role in enumerate(roles)]
    turns = spark.createDataFrame([*rows, rows[0], (6, None, "user", None), (None, 1, "user", "x")], "conv_id long, turn long, role string, text string")
    whole = {r["conv_id"]: r for r in chat.format_chats(turns).collect()}
    assert sorted(whole) == [1, 2, 3, 4, 5, 6]
    for c, (_, cost, roles) in cases.items():
        assert whole[c]["cost"] <= cost
        if roles:
            assert "|".join(x.split("\n")[0] for x in whole[c]["chat"].split(chat.OPEN)[1:]) == roles
    assert chat.format_chats(turns.limit(0)).count() == 0
    parts = sorted(chat.format_chats(turns, part_turns=2).collect(), key=lambda r: (r["conv_id"], r["part"]))
    for c, r in whole.items():
        assert r["parts"] == 1 and [(p["part"], p["parts"]) for p in parts if p["conv_id"] == c] == [(k, -(-r["n_turns"] // 2)) for k in range(-(-r["n_turns"] // 2))]
        assert "".join(p["chat"] for p in parts if p["conv_id"] == c) == r["chat"]
        assert sum(p["cost"] for p in parts if p["conv_id"] == c) == r["cost"]


def test_repair_cost_equals_brute_force():
    def legal(roles):
        rest = roles[1:] if roles[:1] == ("system",) else roles
        return all(role == ("user", "assistant")[k % 2] for k, role in enumerate(rest))

    def least(roles):
        """Cheapest legal result over every new role, merge and inserted turn, tried one by one."""
        best = float("inf")
        for new in itertools.product(chat.STATES[1:], repeat=len(roles)):
            relabels = sum(0 if a == b else chat.NAME if a is None else chat.RELABEL for a, b in zip(roles, new, strict=True))
            for merged in itertools.product((False, True), repeat=len(roles)):
                if any(m and (k == 0 or new[k] != new[k - 1]) for k, m in enumerate(merged)):
                    continue
                for added in itertools.product((None, *chat.STATES[1:]), repeat=len(roles)):
                    if any(a and m for a, m in zip(added, merged, strict=True)):
                        continue
                    out = tuple(x for a, n, m in zip(added, new, merged, strict=True) if not m for x in (a, n) if x)
                    if legal(out):
                        best = min(best, relabels + chat.MERGE * sum(merged) + chat.INSERT * sum(a is not None for a in added))
        return best

    for n in (1, 2, 3):
        for roles in itertools.product((*chat.STATES[1:], None), repeat=n):
            assert chat.cheapest_path([chat.COSTS[r] for r in roles])[0] == least(roles)


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.standard_normal(16).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[0][1]) for i in range(700)]  # one vector many times
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None, *[1.0] * 15]), (5004, [1.0]), rows[1]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(table, "vec_id % 100 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    hits = total = 0
    for i, v in rows:
        if i % 100 == 0:
            far = np.sqrt(((matrix - np.array(v)) ** 2).sum(1))
            want = [int(ids[k]) for k in np.lexsort((ids, far)) if ids[k] != i][:10]
            hits, total = hits + len({n for _, n in got[i]} & set(want)), total + 10
    assert len(got) == total // 10 and hits >= 0.97 * total
    assert [n for _, n in got[0]] == list(range(2000, 2010))
    assert neighbours.nearest(table.limit(0), "true").count() == 0
    assert neighbours.nearest(table.filter("vec_id < 3"), "true").count() == 6
