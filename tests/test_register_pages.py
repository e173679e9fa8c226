"""Register pages over time: audits, wide exports, stable codes, refreshed responses, changes."""

import datetime
import difflib
import glob

import pytest
from pyspark.sql import functions as F

from curata.plans import register
from curata.sources.html import tables

UTC = datetime.timezone.utc
RESPONSES = "url string, status int, content_type string, body string, error string, fetched_at timestamp"
DAY = [datetime.datetime(2024, 1, d, tzinfo=UTC) for d in range(1, 10)]


def page(header, *rows):
    def cells(tag, row):
        return "".join(f"<{tag}>{c}</{tag}>" for c in row)

    return f"<table><thead><tr>{cells('th', header)}</tr></thead>{''.join(f'<tr>{cells("td", r)}</tr>' for r in rows)}</table>"


@pytest.fixture
def folder(spark, tmp_path):
    """A folder with made-up register responses, good and bad."""
    rows = [
        ("a", 200, "text/html", page(["Nom", "DCI", "Nom"], ["Zeta", "X", "twice"], ["Alpha", "Y", ""]), None, DAY[1]),
        ("b", 200, "text/csv", 'Nom;DCI\nBeta;"X;1";more\nAlpha;Y\n', None, DAY[0]),
        ("c", 200, "text/html", "<p>nothing</p>", None, DAY[0]),
        ("d", 200, "text/html", page(["Titre", "DCI"], ["q", "r"]), None, DAY[0]),
        ("e", 200, "text/html", page(["Nom", "Labo"], ["q", "r"]), None, DAY[2]),
        ("f", 200, "text/html", page(["Nom", "DCI", "nom"]), None, DAY[0]),
        ("g", 200, None, None, None, DAY[0]),
        ("h", 503, "text/html", page(["Nom", "DCI"], ["no", "no"]), None, DAY[0]),
        ("i", None, None, None, "timeout", DAY[0]),
    ]
    spark.createDataFrame(rows, RESPONSES).write.parquet(f"{tmp_path}/register_responses.parquet")
    return str(tmp_path)


def test_audit(spark, folder):
    got = {r["url"]: (r["n_rows"], r["problem"]) for r in register.register_page_audit(spark, folder).collect()}
    assert got == {
        "a": (2, None), "b": (2, None), "c": (0, "no_table"), "d": (1, "no_name"), "e": (1, "no_dci"),
        "f": (0, "no_rows"), "g": (0, "no_table"), "h": (0, "http"), "i": (0, "http"),
    }
    with pytest.raises(RuntimeError, match="register page"):
        register.register_page_audit(spark, folder, strict=True)


def test_wide_export(spark, folder):
    got = register.register_wide_export(spark, folder).collect()
    header = ["", "DCI", "Labo", "Nom", "Nom", "Titre", "nom"]
    assert all(r["header"] == header for r in got)
    assert {(r["url"], r["row_idx"]): r["cells"] for r in got} == {
        ("a", 0): [None, "X", None, "Zeta", "twice", None, None],
        ("a", 1): [None, "Y", None, "Alpha", None, None, None],
        ("b", 0): ["more", "X;1", None, "Beta", None, None, None],
        ("b", 1): [None, "Y", None, "Alpha", None, None, None],
        ("d", 0): [None, "r", None, None, None, "q", None],
        ("e", 0): [None, None, "r", "q", None, None, None],
    }
    base = spark.conf.get("spark.checkpoint.dir")
    parts = max((sorted(glob.glob(f"{d}/part-*")) for d in glob.glob(f"{base}/curata/register_wide_export/*")), key=len)
    text = b"".join(open(p, "rb").read() for p in parts).decode("utf-8")
    assert text.startswith("﻿url,row_idx,,DCI,Labo,Nom,Nom,Titre,nom\n") and len(text.splitlines()) == 7


def test_codes_stay_when_pages_are_added(spark, folder):
    first = register.stable_product_codes(spark, folder).collect()
    codes = {r["name"]: r["Code_ARP"] for r in first}
    assert codes == {"Alpha": "ARP000001", "Beta": "ARP000002", "Zeta": "ARP000003", "q": "ARP000004"}
    again = register.stable_product_codes(spark, folder).collect()
    assert sorted(again) == sorted(first)
    later = spark.createDataFrame([("z", 200, "text/html", page(["Nom", "DCI"], ["Aaa", ""], ["Beta", ""]), None, DAY[8])], RESPONSES)
    later.write.mode("append").parquet(f"{folder}/register_responses.parquet")
    more = register.stable_product_codes(spark, folder).collect()
    assert {r["name"]: r["Code_ARP"] for r in more} == codes | {"Aaa": "ARP000005"}


def test_spanned_cells():
    html = (
        "<table><tr><th>a<th>b<th>c</tr><tr><td rowspan=2>1<td colspan=2>2</tr><tr><td>3<td>4</tr>"
        "<tr><td>5<td rowspan=0>6<td>7</tr><tr><td>8</tr><tr><td>9<td>10</tr></table>"
    )
    assert tables(html, spans=True) == [
        (0, ["a", "b", "c"], [["1", "2", "2"], ["1", "3", "4"], ["5", "6", "7"], ["8", "6", None], ["9", "6", "10"]])
    ]
    assert tables(html)[0][2][1] == ["3", "4", None]


def test_changes_between_layouts(spark):
    old = page(["Nom", "Conditionnement", "DCI"], ["A", "1", "X"], ["A", "2", "X"], ["B", "1", "Y"], ["", "1", "Z"])
    new = (
        "<table><thead><tr><th>Nom<th>Conditionnement<th>DCI</tr></thead>"
        "<tr><td rowspan=2> A <td>1<td rowspan=2>X</tr><tr><td>2</tr><tr><td>C<td colspan=2></tr></table>"
    )
    sides = [spark.createDataFrame([("p", 200, "text/html", body, None, DAY[0])], RESPONSES) for body in (old, new)]
    got = {tuple(r) for r in register.register_changes(*sides).collect()}
    assert got == {("B", "Y", "removed"), ("C", None, "added")}


def test_fuzzy_links_and_their_rivals(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    codes = {r["libelle_norm"]: r["code_substance"] for r in register.dictionary(spark, folder).collect()}
    products = {}
    for r in register.match_cascade(spark, folder).collect():
        products.setdefault(r["Substance_norm"], set()).add(r["Code_ARP"])
    got = {r["Substance_norm"]: r for r in register.fuzzy_link_review(spark, folder).collect()}
    assert set(got) == {r["Substance_norm"] for r in register.match_fuzzy(spark, folder).collect()}
    for norm, row in got.items():
        scores = [(difflib.SequenceMatcher(None, k, norm).ratio(), k) for k in codes]
        score, key = max(scores)
        rival = max((s for s in scores if s[0] >= 0.8 and codes[s[1]] != codes[key]), default=(None, None))
        want = (key, score, rival[1], rival[0], len(products[norm] - {None}))
        assert (row["matched_key"], row["score"], row["runner_up"], row["runner_up_score"], row["Nb_medicaments"]) == want


def test_register_straight_from_the_web(spark):
    # made-up pages, answers and substances
    first = page(["Nom", "DCI"], ["Alpha", "PARACETAMOL/Zzz"], ["Beta", "paracetamoll"])
    spanned = "<table><tr><th>Nom<th>Conditionnement<th>DCI</tr><tr><td rowspan=2>Gamma<td>1<td rowspan=2>Zzz</tr><tr><td>2</tr></table>"
    answers = {("a", 1): (500, "busy"), ("a", 2): (200, first), ("b", 1): (200, spanned), ("c", 1): (404, first), ("d", 3): (503, first)}
    replies = spark.createDataFrame([(u, n, s, "text/html", b) for (u, n), (s, b) in answers.items()], "url string, attempt int, status int, content_type string, body string")
    components = spark.createDataFrame([(7, "Paracétamol", "x")], "code_substance long, libelle_substance string, dose string")
    urls = spark.createDataFrame([(u,) for u in "abcdda"], "url string")

    def web(asked):
        return asked.join(replies, ["url", "attempt"], "left")

    got = register.register_from_web(spark, urls, web, components, "links_from_the_web")
    assert got.columns == register.FROM_WEB_COLUMNS
    found = {}
    for r in got.collect():
        found.setdefault(r["output"], set()).add(tuple(v for v in r[1:] if v is not None))
    assert found == {
        "products": {("ARP000001", "Alpha"), ("ARP000002", "Beta"), ("ARP000003", "Gamma - 1"), ("ARP000003", "Gamma - 2")},
        "substances": {("ARP000001", "7", "Paracétamol"), ("ARP000002", "7", "Paracétamol")},
        "unmatched_detail": {
            ("ARP000001", "Alpha", "PARACETAMOL/Zzz", "Zzz", "ZZZ"),
            ("ARP000003", "Gamma - 1", "Zzz", "Zzz", "ZZZ"), ("ARP000003", "Gamma - 2", "Zzz", "Zzz", "ZZZ"),
        },
        "unmatched_summary": {("Zzz", "ZZZ", 2)},
    }
    with pytest.raises(RuntimeError, match="no address"):
        register.register_from_web(spark, urls.filter("url > 'b'"), web, components, "links_from_the_web")


def test_register_from_web_keeps_only_the_columns_of_its_outputs(spark, monkeypatch):
    """Pages and substances are made up for this test."""
    kept = {}
    monkeypatch.setattr(register, "stored", lambda df, name: kept.setdefault(name, df.localCheckpoint()))
    body = "Nom du médicament;DCI;Titulaire\nAlgix;Codéine/Zzz;Labo\n"
    web = lambda asked: asked.select("*", F.lit(200).alias("status"), F.lit("text/plain").alias("content_type"), F.lit(body).alias("body"))
    components = spark.createDataFrame([(7, "CODEINE")], "code_substance long, libelle_substance string")
    found = register.register_from_web(spark, spark.createDataFrame([("a",)], "url string"), web, components, "links_of_few_columns")
    summary = found.filter("output = 'unmatched_summary'").select("Substance_norm", "Substance_texte", "Nb_medicaments").collect()
    assert [tuple(r) for r in summary] == [("ZZZ", "Zzz", 1)]
    assert kept["register_web_products"].columns == ["Code_ARP", "Libelle_medicament", "dci"]
    assert kept["register_web_links"].columns == [*register.CONTEXT, "Substance_texte", "Substance_norm", "Code_substance", "Libelle_substance"]
