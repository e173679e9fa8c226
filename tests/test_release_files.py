"""Importing yearly release files, and what becomes of deleted codes."""

import re

from curata.plans import releases
from tests.helpers import multiset

# Made-up release and addenda lines, by year, with every kind of line end and some bad bytes.
ORDER = {
    2014: b"00001 0AB1CD2 1 Old label" + b" " * 51 + b" Old long label\r\n00002 0AB1CD3 1 Short" + b" " * 55 + b" \n\n",
    2016: b"00001 0AB1CD2 1 New" + b" " * 57 + b" First\xff label\r00001 0AB1CD2 1 New" + b" " * 57 + b" Last label\n",
}
ADDENDA = {2015: b"     Delete    a thing 0AB1CD2\r     Add       a thing 0AB1CD3\n     Delete    \xe9 other ZZZZZZ1\r\n     Delete    a thing 0AB1CD2"}


def test_import_from_a_folder(spark, tmp_path):
    for prefix, files in (("icd10pcs_order", ORDER), ("index_addenda", ADDENDA)):
        for year, data in files.items():
            (tmp_path / f"{prefix}_{year}.txt").write_bytes(data)
    (tmp_path / "icd10pcs_order_2030.txt").write_bytes(b"00001 0AB1CD9 1 Outside of the range\n")
    got = releases.import_release_files(spark, str(tmp_path), 2014, 2016).collect()
    assert multiset(got) == multiset([
        ("catalog", "0AB1CD2", "Last label", None), ("catalog", "0AB1CD3", "Short", None),
        ("deletions", "0AB1CD2", "Last label", 2015), ("deletions", "0AB1CD2", "Last label", 2015),
        ("deletions", "ZZZZZZ1", None, 2015),
    ])


def test_import_from_an_empty_folder(spark, tmp_path):
    assert releases.import_release_files(spark, str(tmp_path), 2014, 2016).collect() == []


def test_the_later_line_of_a_file_wins_when_many_tasks_read_it(spark, tmp_path):
    lines = [f"{i:05d} 0AB{i % 50:04d} 1 {'Label':<60} Label {i}\n" for i in range(5000)]
    (tmp_path / "icd10pcs_order_2020.txt").write_text("".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = releases.import_release_files(spark, str(tmp_path), 2020, 2020).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r["code"]: r["libelle"] for r in got} == {f"0AB{k:04d}": f"Label {4950 + k}" for k in range(50)}


def test_retired_codes_equal_a_plain_rebuild(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lines = [(r["year"], r["raw"].decode("utf-8", "ignore")) for r in spark.read.parquet(f"{folder}/addenda_lines.parquet").collect()]
    last = {}
    for r in releases.extract_code_records_job(spark, folder).collect():
        last[r["code"]] = max(last.get(r["code"], 0), r["year_order"])
    deleted, added = set(), set()
    for year, line in lines:
        for found, words in ((deleted, "Delete"), (added, "Add|Revise to")):
            entry = re.search(rf"\b(?:{words})\b.*?([A-Z0-9]{{7}})\s*$", line, re.S)
            if entry:
                found.add((entry[1], year))
    want = []
    for code, year in deleted:
        back, release = (code, year) in added, last.get(code)
        want.append((code, year, back, release, None if release is None else not back and release < year))
    assert multiset(releases.retired_codes(spark, folder).collect()) == multiset(want)
