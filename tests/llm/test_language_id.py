"""Language identification: small rows made up for the tests, and held-out documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from curata.llm import language_id
from curata.llm.language_id import ORDER, SPACE


def bytes_of(text):
    return np.frombuffer(text.encode(), np.uint8)


def test_letters_and_sequences():
    assert language_id.letters_of(bytes_of("  Ab!!C 12 É.")).tolist() == [ord(c) for c in "ab c é "]
    assert not len(language_id.letters_of(bytes_of("12 !"))) and len(language_id.letters_of(bytes_of("𐐀"))) == 2
    hashes, lengths = language_id.sequence_hashes([bytes_of(t) for t in ("ab", "", "c")])
    last = [int(h) & 0xFFFF for h in hashes]
    assert lengths.tolist() == [3, 0, 2] and last == [ord(c) for c in "ab c "]
    assert int(hashes[3]) >> 16 == SPACE << 32 | SPACE << 16 | SPACE


def plain_kneser_ney(text):
    """The probability of a character after a context, from the textbook formula."""
    padded = " " * (ORDER - 1) + text + " "
    counts = {ORDER: Counter(padded[k : k + ORDER] for k in range(len(text) + 1))}
    for k in range(ORDER - 1, 0, -1):
        counts[k] = Counter(s[1:] for s in counts[k + 1])
    alphabet = len(counts[1]) + 1

    def p(context, char, k):
        if k == 0:
            return 1 / alphabet
        once, twice = (sum(n == m for n in counts[k].values()) for m in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        after = [n for s, n in counts[k].items() if s[:-1] == context]
        lower = p(context[1:], char, k - 1)
        if not after:
            return lower
        return max(counts[k][context + char] - discount, 0) / sum(after) + discount * len(after) / sum(after) * lower

    return lambda context, char: p(context, char, ORDER)


def test_estimates_equal_the_formula(spark):
    rng = random.Random(3)
    text = " ".join("".join(rng.choices("abcde", [5, 3, 2, 1, 1], k=rng.randint(1, 6))) for _ in range(60))
    found = language_id.fit(spark.createDataFrame([(text, "x")], "text string, lang string"))
    want = plain_kneser_ney(text)
    other = "abe dab zc"
    far, length = found.cross_entropies([bytes_of(other)])
    padded = "   " + other + " "
    assert length[0] == len(other) + 1
    assert far[0, 0] == pytest.approx(-sum(math.log(want(padded[k : k + 3], padded[k + 3])) for k in range(len(other) + 1)) / length[0])


def test_odd_texts(spark):
    rows = [("the cat and the dog " * 9, "en"), ("le chat et le chien " * 9, "fr"), (None, "en"), ("x", None)]
    found = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    texts = ["The dog!", "LE CHIEN", "", None, "123 !?", "the cat " * 200_000, "the cat"]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate([*texts, texts[0]])], "doc_id long, text string, score string")
    got = [r["lang_pred"] for r in language_id.identify(docs, found).orderBy("doc_id").collect()]
    assert got == ["en", "fr", "und", "und", "und", "en", "en", "en"]
    assert language_id.identify(docs.limit(0), found).count() == 0
    nothing = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert {(r["lang_pred"], r["score"]) for r in language_id.identify(docs, nothing).collect()} == {("und", 0.0)}


def test_texts_in_no_known_language_are_not_accepted():
    found = language_id.LanguageModels(dict.fromkeys(["a", "b"]), 0.1)
    seen = [("a", [1.0 + k / 100, 3.0]) for k in range(10)] + [("b", [3.0, 1.0 + k / 100]) for k in range(10)]
    limits = language_id.calibrated(found, seen).limits
    assert 1.1 < limits["a"] < 1.5 and found.sharpness > 1


def test_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").filter("lang is not null and length(text) > 20")
    got = language_id.document_languages(spark, f"{data_dir}/sf0.01").filter("held_out").join(docs, "doc_id").select("lang", "lang_pred").collect()
    assert len(got) > 100 and np.mean([r["lang"] == r["lang_pred"] for r in got]) >= 0.98
