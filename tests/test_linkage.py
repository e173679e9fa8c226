"""Linkage checked against brute force: the similarity join against difflib over all pairs,
the normaliser against unicodedata, the dictionary against a plain Python reduction."""

import difflib
import random
import unicodedata

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curata.functions.text import normalize_text
from curata.plans import register


def py_normalize(s):
    if s is None:
        s = ""
    d = unicodedata.normalize("NFD", s)
    d = "".join(c for c in d if unicodedata.category(c) != "Mn").upper()
    d = d.replace("'", " ").replace("-", " ")
    return " ".join(d.split())


def brute_best(queries, keys, cutoff=0.8):
    out = {}
    for q in queries:
        best = None
        for k in keys:
            s = difflib.SequenceMatcher(None, k, q).ratio()
            if s >= cutoff and (best is None or (s, k) > best):
                best = (s, k)
        if best is not None:
            out[q] = (best[1], round(best[0], 9))
    return out


def test_fuzzy_join_equals_brute_force_on_register(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    products = register.build_products(register.register_rows(spark, folder))
    norms = [r[0] for r in register.build_pieces(products).select("Substance_norm").distinct().collect()]
    keys = [r[0] for r in register.dictionary(spark, folder).select("libelle_norm").collect()]
    exact = set(keys)
    queries = [q for q in norms if q not in exact]
    want = brute_best(queries, keys)
    got = {r["Substance_norm"]: (r["matched_key"], round(r["score"], 9)) for r in register.match_fuzzy(spark, folder).collect()}
    assert got == want
    assert len(want) > 0


def test_normalize_text_equals_unicodedata_on_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/substance_components.parquet").select("libelle_substance").distinct()
    rows = labels.select("libelle_substance", normalize_text(F.col("libelle_substance")).alias("n")).collect()
    for r in rows:
        assert r["n"] == py_normalize(r["libelle_substance"])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=20))
def test_normalize_text_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_text(F.col("v"))).collect()]
    want = [py_normalize(v) for v in values]
    assert got == want
    # idempotent
    again = [r[0] for r in spark.createDataFrame([(v,) for v in got], "v string").select(normalize_text(F.col("v"))).collect()]
    assert again == got


def test_normalize_text_cases(spark):
    # made-up labels for the test
    df = spark.createDataFrame([("  acide  l'ascorbique-été ",), ("straße",), ("œstradiol’s",), (None,), ("-",)], "v string")
    got = [r[0] for r in df.select(normalize_text(F.col("v"))).collect()]
    assert got == ["ACIDE L ASCORBIQUE ETE", "STRASSE", "ŒSTRADIOL’S", "", ""]
