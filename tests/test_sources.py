"""Readers and writers: HTML tables and list items from invented pages, delimited payloads,
yearly text scans, CSV and document round trips."""

import glob

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curata.sources.files import (
    COMPOSITION_SCHEMA,
    read_csv,
    read_documents,
    scan_delimited,
    scan_yearly_text,
    write_csv,
    write_csv_bom,
    write_documents,
)
from curata.sources.html import delimited_records, list_items, tables

# A made-up register page: a decoy table, then a table with a header, an entity, a spanning
# cell, an unclosed <br>, omitted closing tags, a short row and an empty row.
PAGE = """<html><body><table><tr><td>decoy</td></tr></table>
<table class=r><thead><tr><th>Nom du médicament</th><th>DCI</th><th>Conditionnement</th></tr></thead>
<tbody><tr><td> Doliprane&nbsp;500 </td><td>PARACETAMOL / caféine<br></td><td>boîte &amp; 8</td>
<tr><td colspan=2>x</td><td>y
<tr><td>solo</td><tr></tr></tbody></table></body></html>"""


def test_tables_structure():
    found = tables(PAGE)
    assert [t[0] for t in found] == [0, 1]
    assert found[0][1] == ["0"] and found[0][2] == [["decoy"]]
    _, header, rows = found[1]
    assert header == ["Nom du médicament", "DCI", "Conditionnement"]
    assert rows == [
        ["Doliprane 500", "PARACETAMOL / caféine", "boîte & 8"],
        ["x", "y", None],
        ["solo", None, None],
        [None, None, None],
    ]


def test_list_items_rules():
    # made-up list page: spans outside the container, outside any li, nested li, markup in the code
    page = """<nav><li><span class="identifier">NAV0001</span> nav</li></nav>
    <div class="main body-content x"><ul>
      <li><span class="identifier">0AB<b>1234</b></span> - Excision: of&nbsp;thing</li>
      <li>Text first <span class="identifier">0CD1234</span><ul><li>nested</li></ul></li>
      <span class="identifier">ORPHAN1</span>
    </ul></div>"""
    got = list_items(page)
    # the item's text pieces are joined by a space, so markup inside the code splits it there
    assert got == [(0, "0AB1234", "0AB 1234 - Excision: of\xa0thing"), (1, "0CD1234", "Text first 0CD1234 nested")]


def test_list_items_without_container_uses_page():
    got = list_items('<ul><li><span class="identifier"> X1 </span>y</li></ul>')
    assert got == [(0, "X1", "X1 y")]


def test_delimited_records():
    # made-up payload with quotes, a separator and a line break inside a field, CRLF and an empty record
    text = 'Nom;DCI;Obs\r\n"A;B";"x ""y""\nz";\r\n\r\nC\n'
    header, rows = delimited_records(text)
    assert header == ["Nom", "DCI", "Obs"]
    assert rows == [["A;B", 'x "y"\nz', None], ["C", None, None]]
    assert delimited_records("\ufeff" + text) == (header, rows)


def test_scan_yearly_text(spark, tmp_path):
    folder = tmp_path / "releases"
    folder.mkdir()
    (folder / "order_2014.txt").write_bytes(b"a\r\nb\n")
    (folder / "order_2016.txt").write_bytes(b"c\n")
    (folder / "order_2030.txt").write_bytes(b"outside\n")
    (folder / "other_2014.txt").write_bytes(b"no\n")
    got = sorted(tuple(r) for r in scan_yearly_text(spark, str(folder), "order", 2014, 2026).collect())
    assert got == [(2014, "a"), (2014, "b"), (2016, "c")]
    empty = scan_yearly_text(spark, str(tmp_path / "none"), "order", 2014, 2026)
    assert empty.columns == ["year", "line"] and empty.count() == 0


def test_scan_delimited_latin1(spark, tmp_path):
    path = tmp_path / "compo.txt"
    path.write_bytes("00042\tcomprimé\t7\tACIDE ASCORBIQUE \t\t1 g\tSA\t1\n".encode("latin-1"))
    rows = scan_delimited(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [(42, "comprimé", 7, "ACIDE ASCORBIQUE ", None, "1 g", "SA", 1)]


def test_csv_round_trip_and_bytes(spark, tmp_path):
    rows = [(1, "a,b", None, ""), (2, 'q"uote', " sp ", "l\nf")]
    df = spark.createDataFrame(rows, "id long, x string, y string, z string")
    out = str(tmp_path / "csv")
    write_csv(df.coalesce(1), out)
    back = read_csv(spark, out, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    data = open(glob.glob(f"{out}/part-*.csv")[0], "rb").read()
    assert data.startswith(b"id,x,y,z\n") and b'1,"a,b",,""' in data


def test_csv_bom(spark, tmp_path):
    rows = [(1, "x;y", 2, None, "", "r", "SA", 1)]
    df = spark.createDataFrame(rows, COMPOSITION_SCHEMA)
    out = str(tmp_path / "bom")
    write_csv_bom(df.repartition(2), out)
    for f in glob.glob(f"{out}/part-*.csv"):
        assert open(f, "rb").read().startswith(b"\xef\xbb\xbfcode_cis;")
    back = read_csv(spark, out, COMPOSITION_SCHEMA, sep=";", bom=True).collect()
    assert [tuple(r) for r in back] == [(1, "x;y", 2, None, None, "r", "SA", 1)]


def test_documents_round_trip(spark, tmp_path):
    texts = {1: "<p>é\U0001f600</p>\r\n</html>", 22: "</html>", -3: "</html>\n</html></html>", 4: "\ufeff\n</html>"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, html string")
    out = str(tmp_path / "docs")
    write_documents(docs, out, "</html>")
    for key, text in texts.items():
        (name,) = glob.glob(f"{out}/doc_id={key}/part-*")
        assert open(name, "rb").read() == text.encode()
    assert {r["doc_id"]: r["html"] for r in read_documents(spark, out).collect()} == texts


@pytest.mark.parametrize("text", [None, "", "<p>cut off"])
def test_documents_without_their_ending_are_refused(spark, tmp_path, text):
    docs = spark.createDataFrame([(1, "</html>"), (2, text)], "doc_id long, html string")
    with pytest.raises(Exception, match="document 2 does not end with"):
        write_documents(docs, str(tmp_path / "docs"), "</html>")
    assert not glob.glob(f"{tmp_path}/docs/doc_id=*")


def test_response_filters(spark):
    import pytest

    from curata.operators.tables import response_status, route, successful

    # made-up responses
    rows = [("u1", 200, "Text/HTML", None), ("u2", 404, "text/html", None), ("u3", None, None, "timeout"),
            ("u4", 200, None, None)]
    df = spark.createDataFrame(rows, "url string, status int, content_type string, error string")
    got = {r["url"]: (r["ok"], r["reason"]) for r in response_status(df, "s").collect()}
    assert got == {"u1": (True, None), "u2": (False, "http 404"), "u3": (False, "timeout"), "u4": (True, None)}
    assert sorted(r["url"] for r in successful(df).collect()) == ["u1", "u4"]
    routes = {r["url"]: r["r"] for r in successful(df).select("url", route("content_type").alias("r")).collect()}
    assert routes == {"u1": "html", "u4": "delimited"}
    with pytest.raises(Exception, match="HTTP error 404"):
        successful(df, strict=True).collect()


def test_command_line_writes_the_job_result(spark, data_dir, tmp_path):
    from curata.cli import main
    from curata.plans import releases

    out = str(tmp_path / "catalog")
    main(["code_catalog", f"{data_dir}/sf0.001", out])
    written = spark.read.parquet(out).collect()
    assert sorted(map(tuple, written)) == sorted(map(tuple, releases.code_catalog(spark, f"{data_dir}/sf0.001").collect()))


_CELL = st.text(alphabet="ab é&<>\"';/\n\t", min_size=0, max_size=8)


def _collapse(v):
    text = " ".join(v.split())
    return text or None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ABC dci", min_size=1, max_size=6), min_size=1, max_size=4), st.data())
def test_html_table_round_trip(header, data):
    import html as htmllib

    width = len(header)
    rows = data.draw(st.lists(st.lists(_CELL, min_size=width, max_size=width), max_size=5))
    head = "".join(f"<th>{htmllib.escape(h)}</th>" for h in header)
    body = "".join("<tr>" + "".join(f"<td>{htmllib.escape(c)}</td>" for c in r) + "</tr>" for r in rows)
    page = f"<html><body><p>x</p><table><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table></body></html>"
    (idx, got_header, got_rows), = tables(page)
    assert idx == 0
    assert got_header == [_collapse(h) or str(i) for i, h in enumerate(header)]
    assert got_rows == [[_collapse(c) for c in r] for r in rows]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="ABC123", min_size=1, max_size=7), st.text(alphabet="ab é&<:-", max_size=10)), max_size=6))
def test_list_items_round_trip(items):
    import html as htmllib

    lis = "".join(f'<li><span class="identifier">{htmllib.escape(c)}</span> - {htmllib.escape(t)}</li>' for c, t in items)
    page = f'<div class="nav"><span class="identifier">NAV</span></div><div class="body-content"><ul>{lis}</ul></div>'
    got = list_items(page)
    want = []
    for i, (c, t) in enumerate(items):
        pieces = [p.strip() for p in (c, " - " + t)]
        want.append((i, c, " ".join(p for p in pieces if p)))
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(_CELL, min_size=3, max_size=3), min_size=1, max_size=6))
def test_delimited_round_trip(rows):
    import csv
    import io

    buf = io.StringIO()
    writer = csv.writer(buf, delimiter=";", lineterminator="\r\n")
    writer.writerow(["h1", "h2", "h3"])
    writer.writerows(rows)
    header, got = delimited_records(buf.getvalue())
    assert header == ["h1", "h2", "h3"]
    # a record of empty fields is written as ";;", a non-empty record of nulls
    want = [[v if v != "" else None for v in r] for r in rows]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-5, 5), st.one_of(st.none(), _CELL), st.one_of(st.none(), _CELL)), min_size=1, max_size=8))
def test_csv_round_trip_property(spark, tmp_path_factory, rows):
    df = spark.createDataFrame(rows, "id long, x string, y string")
    out = str(tmp_path_factory.mktemp("csv") / "out")
    write_csv(df.repartition(2), out)
    back = read_csv(spark, out, df.schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_missing_release_files(spark, tmp_path):
    from curata.sources.files import missing_release_files

    folder = tmp_path / "rel"
    folder.mkdir()
    (folder / "order_2014.txt").write_bytes(b"x\n")
    (folder / "order_2015.txt").write_bytes(b"")
    got = sorted(r["year"] for r in missing_release_files(spark, str(folder), "order", 2014, 2017).collect())
    assert got == [2016, 2017]


def test_strict_column_resolution(spark):
    import pytest

    from curata.operators.tables import require_resolved, resolve_columns

    # made-up headers: the second table has no ingredient column
    df = spark.createDataFrame([("u1", ["Nom", "DCI"]), ("u2", ["Nom", "Prix"])], "url string, header array<string>")
    resolved = resolve_columns(df)
    assert {r["url"]: (r["name_pos"], r["dci_pos"]) for r in resolved.collect()} == {"u1": (0, 1), "u2": (0, None)}
    with pytest.raises(Exception, match="no name or DCI column in u2"):
        require_resolved(resolved).collect()


def test_filter_responses_strict_fails_on_http_errors(spark, data_dir):
    import pytest

    from curata.plans.pages import filter_responses

    folder = f"{data_dir}/sf0.01"
    assert filter_responses(spark, folder).filter("not ok").count() > 0
    with pytest.raises(Exception, match="HTTP error"):
        filter_responses(spark, folder, strict=True)


def test_page_deletion_reports_equal_python(spark, data_dir):
    from collections import Counter

    from curata.plans import pages, releases
    from curata.sources.html import list_items

    folder = f"{data_dir}/sf0.01"
    responses = spark.read.parquet(f"{folder}/list_responses.parquet").collect()
    want = []
    for r in responses:
        if r["status"] != 200 or not (2016 <= r["year"] <= 2026):
            continue
        for _, code, item in list_items(r["body"]):
            libelle = item[len(code):].strip(" -:\xa0") if item.startswith(code) else item
            want.append((code, libelle, r["year"]))
    got = pages.deleted_codes_from_pages(spark, folder).collect()
    assert Counter(map(tuple, got)) == Counter(want)

    addenda = [tuple(r) for r in releases.deleted_codes_with_labels(spark, folder).collect()]
    union = Counter(map(tuple, pages.union_releases(spark, folder).collect()))
    assert union == Counter([("addenda", *a) for a in addenda] + [("pages", *p) for p in want])

    left = {(c, y) for c, _, y in addenda}
    right = {(c, y) for c, _, y in want}
    diff = {(r["code"], r["annee_suppression"]): (r["in_addenda"], r["in_pages"]) for r in pages.deletion_sources_diff(spark, folder).collect()}
    assert diff == {k: (k in left, k in right) for k in left | right}
