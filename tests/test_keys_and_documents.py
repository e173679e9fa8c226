"""Gapless numbering and ordered assembly must not depend on how rows are partitioned."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curata.operators.documents import assemble, number_pages
from curata.operators.keys import dense_numbers, row_numbers, surrogate_codes
from curata.plans.documents import build_documents


def test_dense_numbers_equal_sorted_under_any_partitioning(spark):
    # made-up product names, repeated and null ones included
    names = ["b", "a", "Z", "É", "a ", "a", None, "zz", "B", "é", "10", "9"] * 3
    df = spark.createDataFrame([(n,) for n in names], "name string")
    want = {n: i + 1 for i, n in enumerate(sorted({n for n in names if n is not None}, key=lambda s: s.encode("utf-8")))}
    for parts in (1, 3, 8, 20):
        got = {r["name"]: r["rank"] for r in dense_numbers(df.repartition(parts), "name", n_parts=parts).collect()}
        assert got == want


def test_surrogate_codes_format(spark):
    df = spark.createDataFrame([(f"n{i:04d}",) for i in range(12)], "name string")
    got = {r["name"]: r["Code_ARP"] for r in surrogate_codes(df, "name").collect()}
    assert got["n0000"] == "ARP000001" and got["n0011"] == "ARP000012"


def test_row_numbers_descending_nulls_last(spark):
    rows = [(1, "b"), (1, "a"), (None, "x"), (2, None), (2, "c"), (1, None)]
    df = spark.createDataFrame(rows, "c long, l string")
    ranked = row_numbers(df, [F.col("c").asc_nulls_last(), F.col("l").desc_nulls_last()], n_parts=3)
    got = [(r["c"], r["l"]) for r in ranked.orderBy("rank").collect()]
    assert got == [(1, "b"), (1, "a"), (1, None), (2, "c"), (2, None), (None, "x")]


def test_pages_assemble_in_numeric_order_across_buckets(spark):
    # made-up document with pages 1..25 shuffled, page numbers with gaps, a blank and a null page
    pages = [(7, p, f"p{p}") for p in range(1, 26)] + [(7, 40, None), (8, 3, " "), (8, 10, "x<y & z\n")]
    df = spark.createDataFrame(pages, "doc_id long, page_no int, text string").repartition(5)
    got = {r["doc_id"]: (r["n_pages"], r["body"]) for r in assemble(df, text="text", bucket_size=4).collect()}
    assert got[7] == (26, "\n".join(f"p{p}" for p in range(1, 26)) + "\n")
    assert got[8] == (2, " \nx<y & z\n")
    seq = {(r["doc_id"], r["page_no"]): r["seq"] for r in number_pages(df.select("doc_id", "page_no"), bucket_size=4).collect()}
    assert [seq[(7, p)] for p in range(1, 26)] == list(range(1, 26)) and seq[(7, 40)] == 26
    assert seq[(8, 3)] == 1 and seq[(8, 10)] == 2


def test_html_document(spark):
    df = spark.createDataFrame([(1, 2, 'a "q" <b>'), (1, 1, None)], "doc_id long, page_no int, text string")
    html = build_documents(df).collect()[0]["html"]
    assert html.splitlines()[0].startswith("<html><body")
    assert "<h2 style='color: #2c3e50;'>Page 1</h2><p></p>" in html
    assert "Page 2</h2><p>a \"q\" &lt;b&gt;</p></div>" in html
    assert html.index("Page 1") < html.index("Page 2") and html.endswith("</body></html>")


@settings(max_examples=15, deadline=None)
@given(
    st.dictionaries(
        st.tuples(st.integers(1, 4), st.integers(1, 60)),
        st.one_of(st.none(), st.text(alphabet="ab \n<&", max_size=5)),
        min_size=1, max_size=40,
    ),
    st.integers(1, 9),
    st.integers(1, 6),
)
def test_numbering_and_assembly_equal_python(spark, pages, bucket_size, parts):
    rows = [(d, p, t) for (d, p), t in pages.items()]
    df = spark.createDataFrame(rows, "doc_id long, page_no int, text string").repartition(parts)
    want_seq, want_body = {}, {}
    for d in {d for d, _, _ in rows}:
        mine = sorted((p, t) for dd, p, t in rows if dd == d)
        for i, (p, _) in enumerate(mine):
            want_seq[(d, p)] = i + 1
        want_body[d] = (len(mine), "\n".join("" if t is None else t for _, t in mine))
    got_seq = {(r["doc_id"], r["page_no"]): r["seq"] for r in number_pages(df.select("doc_id", "page_no"), bucket_size=bucket_size).collect()}
    got_body = {r["doc_id"]: (r["n_pages"], r["body"]) for r in assemble(df, text="text", bucket_size=bucket_size).collect()}
    assert got_seq == want_seq
    assert got_body == want_body
