"""The register linkage rebuilt in plain Python from the parsed register rows and the
composition table, and compared with the Spark jobs: surrogate codes, labels, the cascade
and the unmatched reports."""

import difflib
import glob
import os
import shutil
from collections import Counter

import pandas as pd
import pytest

from curata.plans import register
from tests.helpers import multiset
from tests.test_linkage import py_normalize

NAME_PATTERNS = ("nom du medicament", "nom du médicament", "nom")


def py_strip(s):
    return None if s is None else s.strip()


def position(header, patterns):
    for p in patterns:
        for i, h in enumerate(header):
            if p in h.lower():
                return i
    return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def linkage(spark, data_dir, request):
    folder = f"{data_dir}/{request.param}"
    rows = register.register_rows(spark, folder).collect()
    comp = pd.read_parquet(f"{folder}/substance_components.parquet", columns=["code_substance", "libelle_substance"])
    best = {}
    for code, label in comp.drop_duplicates().itertuples(index=False):
        code = None if pd.isna(code) else int(code)
        key = py_normalize(label)
        rank = (code is None, code if code is not None else 0, label)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, code, label)
    dictionary = {k: (v[1], v[2]) for k, v in best.items()}
    products = []
    for r in rows:
        header, cells = r["header"], r["cells"]
        n, d = position(header, NAME_PATTERNS), position(header, ("dci",))
        name = cells[n] if n is not None and n < len(cells) else None
        dci = cells[d] if d is not None and d < len(cells) else None
        pack = cells[header.index("Conditionnement")] if "Conditionnement" in header else None
        products.append((r["url"], r["row_idx"], name, dci, pack))
    names = sorted({p[2] for p in products if p[2] is not None}, key=lambda s: s.encode("utf-8"))
    codes = {n: f"ARP{i + 1:06d}" for i, n in enumerate(names)}
    return folder, products, codes, dictionary


def py_label(name, pack):
    if name is None:
        return None
    return name.strip() + (" - " + pack.strip() if pack is not None else "")


def test_product_codes(spark, linkage):
    folder, products, codes, _ = linkage
    want = {(codes.get(n), py_label(n, p)) for _, _, n, _, p in products}
    got = register.product_codes(spark, folder).collect()
    assert multiset(got) == Counter(want)


def test_match_cascade(spark, linkage):
    folder, products, codes, dictionary = linkage
    keys = list(dictionary)
    memo = {}

    def link(norm):
        if norm in dictionary:
            c, l = dictionary[norm]
            return ("exact", 1.0, norm, c, l)
        if norm not in memo:
            best = None
            for k in keys:
                s = difflib.SequenceMatcher(None, k, norm).ratio()
                if s >= 0.8 and (best is None or (s, k) > best):
                    best = (s, k)
            memo[norm] = ("none", None, None, None, None) if best is None else ("fuzzy", best[0], best[1], *dictionary[best[1]])
        return memo[norm]

    want = []
    for _, _, name, dci, _ in products:
        if dci is None:
            continue
        for piece in dci.split("/"):
            text = piece.strip()
            if text:
                norm = py_normalize(text)
                want.append((codes.get(name), text, norm, *link(norm)))
    got = register.match_cascade(spark, folder).collect()
    assert multiset(got) == multiset(want)
    kinds = Counter(w[3] for w in want)
    assert kinds["exact"] and kinds["fuzzy"] and kinds["none"]


def test_unmatched_reports(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    cascade = register.match_cascade(spark, folder).collect()
    detail = register.unmatched_detail(spark, folder).collect()
    assert all(r["Substance_norm"] is not None for r in detail)
    unmatched_norms = {r["Substance_norm"] for r in cascade if r["Code_substance"] is None}
    assert {r["Substance_norm"] for r in detail} == unmatched_norms
    summary = register.unmatched_summary(spark, folder).collect()
    per_text = {}
    for r in detail:
        per_text.setdefault((r["Substance_norm"], r["Substance_texte"]), set()).add(r["Code_ARP"])
    assert {(r[0], r[1]): r[2] for r in summary} == {k: len(v - {None}) for k, v in per_text.items()}
    top = register.top_k(spark, folder).collect()
    ordered = sorted(summary, key=lambda r: (-r[2], r[0].encode("utf-8"), r[1].encode("utf-8")))[:5]
    assert [tuple(r) for r in top] == [tuple(r) for r in ordered]
    subs = register.product_substances(spark, folder).collect()
    want = {(str(r["Code_substance"]), r["Libelle_substance"], r["Code_ARP"]) for r in cascade if r["Code_substance"] is not None}
    assert multiset(subs) == Counter(want)


def test_restartable_linkage_resumes_without_duplicates(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    job = str(tmp_path / "linkage")
    first = register.register_linkage(spark, folder, job)
    want = {k: multiset(v.collect()) for k, v in first.items()}
    # a stop after the links were persisted: the later steps never ended
    shutil.rmtree(f"{job}/unmatched_summary")
    for mark in glob.glob(f"{job}/product_substances/export/*/_SUCCESS"):
        os.remove(mark)
    again = register.register_linkage(spark, folder, job)
    assert {k: multiset(v.collect()) for k, v in again.items()} == want
    assert want["unmatched_summary"] == multiset(register.unmatched_summary(spark, folder).collect())
    # what is kept between the steps holds only the columns that outputs need
    kept = {step: spark.read.parquet(*glob.glob(f"{job}/{step}/table/*")).columns for step in ("products", "links")}
    assert kept["products"] == ["Code_ARP", "Libelle_medicament", "dci"]
    assert kept["links"] == [*register.CONTEXT, "Substance_texte", "Substance_norm", "Code_substance", "Libelle_substance"]


def test_approximate_reports(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    cascade = register.match_cascade(spark, folder).collect()
    exact_norm = len({r["Substance_norm"] for r in cascade})
    exact_unmatched = len({r["Substance_norm"] for r in cascade if r["Code_substance"] is None})
    est = register.approx_distinct_ingredients(spark, folder).collect()[0]
    for got, want in ((est["distinct_norm"], exact_norm), (est["distinct_unmatched"], exact_unmatched)):
        assert got == want if want < 1000 else abs(got - want) <= 0.05 * want
    occ = Counter(r["Substance_norm"] for r in cascade if r["Code_substance"] is None)
    total = sum(occ.values())
    top = {r["Substance_norm"]: r["occurrences"] for r in register.approx_top_unmatched(spark, folder).collect()}
    assert len(top) <= 20
    for v, n in occ.items():
        if n > 0.01 * total:
            assert v in top
    for v, n in top.items():
        assert occ[v] <= n <= occ[v] + 0.001 * total


def test_cascade_does_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(multiset(register.match_cascade(spark, folder).collect()))
            results.append(multiset(register.product_codes(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[2] and results[1] == results[3]


def test_web_table_export_equals_python(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = register.register_rows(spark, folder, choose="first").collect()
    filled = set()
    for r in rows:
        for i, v in enumerate(r["cells"]):
            if v is not None:
                filled.add((r["url"], i))
    want = [
        (r["url"], r["row_idx"], h, r["cells"][i] if i < len(r["cells"]) else None)
        for r in rows for i, h in enumerate(r["header"]) if (r["url"], i) in filled
    ]
    got = register.web_table_export(spark, folder).collect()
    assert multiset(got) == multiset(want)
    # the always-empty observation column is gone, the name column stays
    names = {row["column_name"] for row in got}
    assert "Observations" not in names and any("nom" in n.lower() for n in names)
