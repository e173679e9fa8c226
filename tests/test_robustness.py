"""Whole tables, odd markup, re-merged years and submission as an archive."""

import os
import subprocess
import sys
import zipfile

from curata.operators.kept_tables import get_property
from curata.plans import releases
from curata.session import package_files
from curata.sources.html import delimited_records, list_items, parse_html


def line(code, label):
    return f"00001 {code} 1 {label:<60} {label} long"


def test_every_release_year_is_read(spark, tmp_path):
    rows = [(k, year, line(f"00{k}AAAA"[:7], "x")) for k, year in enumerate((2013, 2020, 2027))]
    spark.createDataFrame(rows, "line_no long, year int, line string").write.parquet(str(tmp_path / "code_release_lines.parquet"))
    assert releases.extract_code_records_job(spark, str(tmp_path)).count() == 3


def test_years_can_be_merged_again_in_any_order(spark):
    rows = [(k, year, line("0010000", f"label {year}")) for k, year in enumerate((2014, 2015, 2016))]
    lines = spark.createDataFrame(rows, "line_no long, year int, line string")
    for year in (2014, 2015, 2016, 2014, 2015, 2016, 2015):
        table = releases.merge_release_year(spark, lines, "merged_in_any_order", year).collect()
    assert [r["year"] for r in table] == [2016] and get_property(spark, "merged_in_any_order", releases.LAST_MERGED) == "2016"


def test_stray_end_tags_stay_in_their_cell():
    root = parse_html("<div><table><tr><td>a</div></td><td>b</td></tr><tr><td>c</td></tr></table></div>")
    assert [n.tag for n in root.iter()].count("td") == 3
    assert len([n for n in root.iter() if n.tag == "table" for r in n.iter() if r.tag == "td"]) == 3


def test_an_open_list_item_ends_at_the_next():
    page = "<ul><li><span class=identifier>A1</span> one<li><span class=identifier>B2</span> two</ul>"
    assert [item for _, _, item in list_items(page)] == ["A1 one", "B2 two"]


def test_long_fields_and_bare_carriage_returns():
    header, rows = delimited_records(f"a;b\r\nx\ry;{'z' * 200_000}\n")
    assert header == ["a", "b"] and rows == [["x\ry", "z" * 200_000]]


def test_submitted_as_an_archive(tmp_path, data_dir):
    archive = tmp_path / "curata.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for name, content in package_files().items():
            z.writestr(name, content)
    (tmp_path / "cli.py").write_bytes(package_files()["curata/cli.py"])
    command = [os.path.join(os.path.dirname(__import__("pyspark").__file__), "bin", "spark-submit")]
    command += ["--master", "local[2]", "--conf", "spark.ui.enabled=false", "--conf", f"spark.checkpoint.dir={tmp_path}/shared", "--py-files", str(archive)]
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"PYSPARK_PYTHON": sys.executable}
    done = subprocess.run([*command, str(tmp_path / "cli.py"), "web_table_export", f"{data_dir}/sf0.001", f"{tmp_path}/out"], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=200)
    assert done.returncode == 0, done.stderr[-1500:]
    assert any(f.endswith(".parquet") for f in os.listdir(tmp_path / "out"))
