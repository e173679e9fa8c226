"""Column functions on small invented rows."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curata.functions.text import (
    cast_text,
    compose_label,
    escape_html,
    format_code,
    normalize_language_tag,
    prefer_label,
    strip_code_prefix,
    strip_text,
)
from curata.operators.records import (
    bad_byte_report,
    decode_lines,
    extract_code_records,
    extract_delete_records,
    lenient_utf8,
)


def one(spark, expr, schema, *rows):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr).collect()]


def test_strip_text_unicode_whitespace(spark):
    got = one(spark, strip_text("s"), "s string", (" \t a b  \x1c\n",), ("   ",), (None,))
    assert got == ["a b", "", None]


def test_prefer_and_compose_label(spark):
    assert one(spark, prefer_label("l", "s"), "l string, s string", (" x ", "y"), ("  ", "y"), (None, "y")) == ["x", "y", "y"]
    got = one(spark, compose_label(F.col("n"), F.col("p")), "n string, p string", (" A ", " b "), ("A", None), (None, "b"))
    assert got == ["A - b", "A", None]


def test_codes_and_tags(spark):
    assert one(spark, format_code("n"), "n long", (1,), (1234567,)) == ["ARP000001", "ARP1234567"]
    assert one(spark, cast_text("n"), "n long", (42,), (-7,)) == ["42", "-7"]
    assert one(spark, normalize_language_tag("t"), "t string", ("zh-CN",), ("EN",), (None,)) == ["zh", "en", None]


def test_escape_and_prefix(spark):
    assert one(spark, escape_html("t"), "t string", ("a&<b>\n'\"",), (None,)) == ["a&amp;&lt;b&gt;<br>'\"", ""]
    got = one(spark, strip_code_prefix(F.col("i"), F.col("c")), "i string, c string",
              ("0AB1234 - : label ", "0AB1234"), ("see 0AB1234", "0AB1234"))
    assert got == ["label", "see 0AB1234"]


def test_lenient_utf8_and_bad_byte_report(spark):
    rows = [(1, 2014, bytes([0x62, 0xFF, 0x63])), (2, 2014, "é\r".encode()), (3, 2014, bytes([0xE9, 0x41])),
            (4, 2014, "�".encode())]
    df = spark.createDataFrame(rows, "line_no long, year int, raw binary")
    got = {r["line_no"]: r["line"] for r in decode_lines(df).collect()}
    assert got == {1: "bc", 2: "é", 3: "A", 4: "�"}
    report = {r["line_no"]: (r["bad_bytes"], r["repaired"]) for r in bad_byte_report(df).collect()}
    assert report == {1: (1, "bc"), 3: (1, "A")}


def test_code_records(spark):
    # made-up release lines
    lines = [
        "00001 0016070 1 Bypass Cereb Vent to Nasophar with Autol Sub, Open   Bypass Cerebral Ventricle  \r",
        "00002 0016071 1 Short one space Long",
        "00003 001     0 Heading",
        "  00004\t0016072\t1\tTabbed\t\tLong tab\t ",
        "00005 001607a 1 lower case code",
        "",
    ]
    df = spark.createDataFrame([(i, 2020, l) for i, l in enumerate(lines)], "line_no long, year int, line string")
    got = {r["line_no"]: (r["code"], r["libelle"], r["libelle_court"], r["libelle_long"]) for r in extract_code_records(df).collect()}
    assert got == {
        0: ("0016070", "Bypass Cerebral Ventricle", "Bypass Cereb Vent to Nasophar with Autol Sub, Open", "Bypass Cerebral Ventricle"),
        1: ("0016071", "Short one space Long", "Short one space Long", ""),
        3: ("0016072", "Long tab", "Tabbed", "Long tab"),
    }


def test_delete_records(spark):
    # made-up addenda lines
    lines = [
        "     Delete      Excision of thing 0DB12ZZ  ",
        "     Deleted     Something 0DB12ZZ",
        "     Delete      see Repair 0AB1",
        "Main Delete      Glued X0DB12ZZ",
        "     Add         New 0DB12ZZ",
        "     Delete      No code here",
    ]
    df = spark.createDataFrame([(i, 2015, l) for i, l in enumerate(lines)], "line_no long, year int, line string")
    got = {r["line_no"]: (r["code"], r["desc_addenda"]) for r in extract_delete_records(df).collect()}
    assert got == {0: ("0DB12ZZ", "Excision of thing"), 3: ("0DB12ZZ", "Glued X")}


@settings(max_examples=20, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=30))
def test_lenient_utf8_equals_python_ignore(spark, blobs):
    df = spark.createDataFrame([(i, 2014, b) for i, b in enumerate(blobs)], "line_no long, year int, raw binary")
    got = {r["line_no"]: r["line"] for r in df.select("line_no", lenient_utf8("raw").alias("line")).collect()}
    assert got == {i: b.decode("utf-8", errors="ignore") for i, b in enumerate(blobs)}


def test_lenient_utf8_sequences(spark):
    # made-up byte strings: overlong forms, surrogates, truncated and four-byte sequences
    blobs = [b"\xc0\xaf", b"\xed\xa0\x80x", b"\xe2\x82", b"\xf0\x9f\x98\x80", b"\xf4\x90\x80\x80", b"a\xef\xbf\xbd\xffb"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i long, raw binary")
    got = [r[0] for r in df.orderBy("i").select(lenient_utf8("raw")).collect()]
    assert got == [b.decode("utf-8", errors="ignore") for b in blobs]


def _parse_record(line):
    """The code-record rules written procedurally with Python's re, for comparison."""
    import re

    m = re.match(r"\s*\d+\s+([A-Z0-9]{7})\s+\d\s+(.*)", line, re.S)
    if not m:
        return None
    part = m.group(2).rstrip()
    if not part:
        return None
    pieces = re.split(r"\s{2,}", part, maxsplit=1)
    short, long_ = pieces[0].strip(), (pieces[1].strip() if len(pieces) > 1 else "")
    return m.group(1), (long_ or short), short, long_


_WS = st.sampled_from([" ", "  ", "\t", " \t ", "   "])
_WORD = st.text(alphabet="Abcé-,/()", min_size=1, max_size=6)


@st.composite
def release_lines(draw):
    code = draw(st.sampled_from(["0016070", "0DB12ZZ", "ABC123", "0db12zz", "XYZ9876"]))
    label = draw(st.lists(st.tuples(_WORD, _WS), min_size=0, max_size=4))
    text = "".join(w + s for w, s in label).rstrip(" \t") if label else ""
    tail = draw(st.sampled_from(["", " ", "\r", "  \r", "\t"]))
    lead = draw(st.sampled_from(["", " ", "  "]))
    level = draw(st.sampled_from(["0", "1", "7"]))
    return f"{lead}{draw(st.integers(0, 99999)):05d} {code}{draw(_WS)}{level}{draw(_WS)}{text}{tail}"


@settings(max_examples=15, deadline=None)
@given(st.lists(release_lines(), min_size=1, max_size=25))
def test_code_records_equal_procedural_parse(spark, lines):
    df = spark.createDataFrame([(i, 2020, l) for i, l in enumerate(lines)], "line_no long, year int, line string")
    got = {r["line_no"]: (r["code"], r["libelle"], r["libelle_court"], r["libelle_long"]) for r in extract_code_records(df).collect()}
    want = {i: p for i, l in enumerate(lines) if (p := _parse_record(l)) is not None}
    assert got == want


def _parse_delete(line):
    """The deletion rules written procedurally with Python's re, for comparison."""
    import re

    body = line.rstrip()
    if len(body) < 7 or not re.fullmatch(r"[A-Z0-9]{7}", body[-7:]):
        return None
    start = len(body) - 7
    for m in re.finditer(r"\bDelete\b", line):
        if m.end() <= start:
            return body[-7:], line[m.end():start].strip()
    return None


@st.composite
def addenda_lines(draw):
    head = draw(st.sampled_from(["", "Main ", "Lttr ", "    "]))
    action = draw(st.sampled_from(["Delete", "Deleted", "Add", "Revise to", "xDelete", "Delete:"]))
    words = draw(st.lists(st.text(alphabet="Excisonf é<i>", min_size=1, max_size=6), max_size=3))
    code = draw(st.sampled_from(["0DB12ZZ", "0AB1", "X0DB12ZZ", "", "0db12zz", "DELETE1"]))
    tail = draw(st.sampled_from(["", "  ", "\t", "\r"]))
    return f"{head}{action}{draw(st.sampled_from([' ', '      ']))}{' '.join(words)} {code}{tail}"


@settings(max_examples=15, deadline=None)
@given(st.lists(addenda_lines(), min_size=1, max_size=25))
def test_delete_records_equal_procedural_parse(spark, lines):
    df = spark.createDataFrame([(i, 2015, l) for i, l in enumerate(lines)], "line_no long, year int, line string")
    got = {r["line_no"]: (r["code"], r["desc_addenda"]) for r in extract_delete_records(df).collect()}
    want = {i: p for i, l in enumerate(lines) if (p := _parse_delete(l)) is not None}
    assert got == want


_SPACES = "".join(chr(c) for c in range(0x3001) if chr(c).isspace()) + "\u180e\u200b\ufeff"  # near-spaces that are not whitespace


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list(_SPACES) + list("aé/ ")), max_size=8)), min_size=1, max_size=30))
def test_strip_text_equals_python_strip(spark, values):
    got = one(spark, strip_text("s"), "s string", *[(v,) for v in values])
    assert got == [None if v is None else v.strip() for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab /\t ", max_size=10)), min_size=1, max_size=20))
def test_split_pieces_equal_python_split(spark, cells):
    from curata.operators.tables import split_pieces

    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "row long, dci string")
    got = sorted((r["row"], r["pos"], r["Substance_texte"]) for r in split_pieces(df, "dci").collect())
    want = sorted(
        (i, p, piece.strip()) for i, c in enumerate(cells) if c is not None
        for p, piece in enumerate(c.split("/")) if piece.strip()
    )
    assert got == want


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10_000_000), st.one_of(st.none(), st.text(alphabet="a<>&\n'\"é", max_size=8))), min_size=1, max_size=20)
)
def test_escape_render_and_format_equal_python(spark, rows):
    from curata.functions.text import render_page

    df = spark.createDataFrame(rows, "n long, t string")
    got = df.select(
        escape_html("t").alias("e"), render_page(F.col("n"), escape_html("t")).alias("r"), format_code("n").alias("c")
    ).collect()
    for (n, t), row in zip(rows, got):
        e = (t or "").replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace("\n", "<br>")
        assert row["e"] == e
        assert row["r"] == (
            "<div style='margin-bottom: 40px; border-bottom: 1px solid #ccc;'>"
            f"<h2 style='color: #2c3e50;'>Page {n}</h2><p>{e}</p></div>"
        )
        assert row["c"] == f"ARP{n:06d}"
