"""Streams over tables split into shuffled files: the final result equals the batch job
whatever the arrival order and batching, and a restart from the checkpoint neither loses
nor repeats rows. The stored catalog resumes after its last merged year."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curata.operators.kept_tables import table_name
from curata.operators.records import extract_code_records, latest_per_key
from curata.plans import releases
from curata.plans.documents import build_documents, distinct_pages
from curata.streaming.documents import collect_pages
from curata.streaming.releases import enrich_deletions, maintain_catalog
from curata.streaming.sources import stream_table
from tests.helpers import multiset


def split_table(src, folder, name, parts, seed):
    """Copies table ``name`` into ``parts`` files of shuffled rows; returns the file paths."""
    table = pq.read_table(f"{src}/{name}.parquet").to_pandas().sample(frac=1.0, random_state=seed)
    out = folder / f"{name}.parquet"
    out.mkdir(parents=True)
    paths = []
    for i in range(parts):
        chunk = table.iloc[i::parts]
        path = out / f"part-{i:03d}.parquet"
        chunk.to_parquet(path, index=False)
        paths.append(path)
    return paths


def hide(paths):
    """Moves files out of the stream's sight; returns a function bringing them back."""
    moved = []
    for p in paths:
        target = p.with_name("_" + p.name)
        p.rename(target)
        moved.append((target, p))

    def restore():
        for a, b in moved:
            a.rename(b)

    return restore


@pytest.fixture()
def release_tables(data_dir, tmp_path):
    src = f"{data_dir}/sf0.01"
    lines = split_table(src, tmp_path, "code_release_lines", 6, 1)
    addenda = split_table(src, tmp_path, "addenda_lines", 5, 2)
    pages = split_table(src, tmp_path, "page_texts", 4, 3)
    return src, tmp_path, lines, addenda, pages


def test_catalog_stream_restart(spark, release_tables, tmp_path):
    src, root, lines, _, _ = release_tables
    job = str(tmp_path / "catalog_job")
    restore = hide(lines[3:])
    maintain_catalog(stream_table(spark, str(root), "code_release_lines", files_per_batch=1), job)
    restore()
    final = maintain_catalog(stream_table(spark, str(root), "code_release_lines", files_per_batch=1), job)
    batch = releases.build_code_catalog(releases.release_lines(spark, src))
    assert multiset(final.select("code", "libelle").collect()) == multiset(batch.collect())
    again = maintain_catalog(stream_table(spark, str(root), "code_release_lines", files_per_batch=2), job)
    assert multiset(again.collect()) == multiset(final.collect())


def test_deletion_stream_restart(spark, release_tables, tmp_path):
    src, root, _, addenda, _ = release_tables
    job = str(tmp_path / "deletion_job")
    catalog = releases.build_code_catalog(releases.release_lines(spark, src))
    restore = hide(addenda[2:])
    enrich_deletions(stream_table(spark, str(root), "addenda_lines", files_per_batch=1), catalog, job)
    restore()
    enrich_deletions(stream_table(spark, str(root), "addenda_lines", files_per_batch=1), catalog, job)
    final = enrich_deletions(stream_table(spark, str(root), "addenda_lines"), catalog, job)
    want = releases.enrich_left_job(spark, src).select("code", "libelle", "annee_suppression", "line_no")
    assert multiset(final.collect()) == multiset(want.collect())


def test_pages_stream_restart(spark, release_tables, tmp_path):
    src, root, _, _, pages = release_tables
    job = str(tmp_path / "pages_job")
    restore = hide(pages[1:])
    collect_pages(stream_table(spark, str(root), "page_texts", files_per_batch=1), job)
    restore()
    final = collect_pages(stream_table(spark, str(root), "page_texts", files_per_batch=1), job)
    want = build_documents(distinct_pages(spark.read.parquet(f"{src}/page_texts.parquet")))
    assert multiset(final.collect()) == multiset(want.collect())


def test_catalog_upsert_resumes_and_is_idempotent(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    lines = spark.read.parquet(f"{src}/code_release_lines.parquet")
    table = "resumed_catalog"
    partial = releases.upsert_catalog(spark, lines, table, last=2019)
    assert partial.agg(F.max("year")).first()[0] == 2019
    final = releases.upsert_catalog(spark, lines, table)
    want = latest_per_key(extract_code_records(releases.release_lines(spark, src)), "code", "libelle", "year_order",
                          "line_no", keep_version=True)
    assert multiset(final.collect()) == multiset(want.collect())
    twice = releases.merge_release_year(spark, lines, table, 2026)
    assert multiset(twice.collect()) == multiset(final.collect())
    assert multiset(releases.upsert_catalog(spark, lines, table).collect()) == multiset(final.collect())


def test_a_new_release_year_extends_the_stored_catalog(spark, tmp_path):
    def release(year, label):  # a made-up release line
        row = (year, year, f"00001 0010000 1 {label:<60} {label}")
        spark.createDataFrame([row], "line_no long, year int, line string").write.mode("append").parquet(str(tmp_path / "code_release_lines.parquet"))

    release(2014, "first")
    assert [r["libelle"] for r in releases.code_catalog_upsert(spark, str(tmp_path)).collect()] == ["first"]
    spark.sql(f"insert into {table_name('code_catalog', str(tmp_path))} values ('0020000', 'kept', 2014)")
    release(2016, "second")
    got = {r["code"]: (r["libelle"], r["year"]) for r in releases.code_catalog_upsert(spark, str(tmp_path)).collect()}
    assert got == {"0010000": ("second", 2016), "0020000": ("kept", 2014)}


def test_continuous_catalog_picks_up_new_files(spark, release_tables, tmp_path):
    from curata.streaming.releases import catalog_table, start_catalog

    src, root, lines, _, _ = release_tables
    job = str(tmp_path / "continuous")
    restore = hide(lines[2:])
    query = start_catalog(stream_table(spark, str(root), "code_release_lines", files_per_batch=2), job, every="1 second")
    try:
        query.processAllAvailable()
        restore()
        query.processAllAvailable()
    finally:
        query.stop()
    final = catalog_table(spark, job)
    batch = releases.build_code_catalog(releases.release_lines(spark, src))
    assert multiset(final.select("code", "libelle").collect()) == multiset(batch.collect())
