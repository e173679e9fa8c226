"""Physical plans: no Python in the release jobs, no Cartesian product in the similarity
join, filters and column pruning reaching the Parquet scans."""

import re
import time

from pyspark.sql import functions as F

from curata.operators.records import extract_code_records
from curata.operators.kept_tables import keep
from curata.plans import composition, register, releases
from curata.session import cut_lineage, stored

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_release_jobs_run_without_python(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for df in (releases.build_code_catalog(releases.release_lines(spark, folder)), releases.deleted_codes_frame(spark, folder),
               releases.release_counts(spark, folder)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_year_filter_and_columns_reach_the_scan(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    plan = plan_of(releases.build_code_catalog(releases.release_lines(spark, folder)))
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "GreaterThanOrEqual(year,2014)" in pushed and "LessThanOrEqual(year,2026)" in pushed
    assert "ReadSchema: struct<line_no:bigint,year:int,line:string>" in plan
    plan = plan_of(composition.count_distinct_by_group(spark, folder))
    assert "ReadSchema: struct<code_cis:bigint,code_substance:bigint>" in plan


def test_distinct_count_spreads_hot_groups(spark, data_dir):
    plan = plan_of(composition.count_distinct_by_group(spark, f"{data_dir}/sf0.001"))
    # the first shuffle is on (group, value), the second on the group only
    assert "hashpartitioning(code_substance#" in plan and "code_cis#" in plan.split("hashpartitioning(")[2]


def test_no_single_partition_over_data_rows(spark, data_dir):
    from curata.operators.documents import assemble, number_pages
    from curata.operators.keys import dense_numbers

    pages = spark.read.parquet(f"{data_dir}/sf0.001/page_texts.parquet").dropDuplicates(["doc_id", "page_no"])
    for df in (assemble(pages, text="text"), number_pages(pages.select("doc_id", "page_no"))):
        assert "SinglePartition" not in plan_of(df)
    names = spark.read.parquet(f"{data_dir}/sf0.001/substance_components.parquet").select("libelle_substance")
    plan = plan_of(dense_numbers(names, "libelle_substance"))
    # only the per-partition sizes (one row per partition) meet in one partition, for the offsets
    assert plan.count("SinglePartition") == 1
    single = plan.split("SinglePartition")[1]
    assert "_part" in single.split("Exchange")[0] or "_part" in single[:400]


def test_release_lines_are_matched_once(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/code_release_lines.parquet")
    plan = extract_code_records(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("A-Z0-9]{7}") == 1


def test_dictionary_reduces_labels_before_it_shuffles_or_normalises(spark, data_dir, monkeypatch):
    monkeypatch.setattr(register, "cut_lineage", lambda df: df)
    plan = plan_of(register.dictionary(spark, f"{data_dir}/sf0.001"))
    normalised = plan.split("ArrowEvalPython")[-1]
    first_shuffle = normalised.split("Exchange")[-1]
    assert "HashAggregate(keys=[libelle_substance" in first_shuffle, plan
    assert "RoundRobinPartitioning" not in plan


def test_ingredients_are_normalised_without_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(register, "stored", lambda df, name: df)
    # a product made up for this test
    products = spark.createDataFrame([("ARP000001", "Algix", " Codéine/ /Acide-x")], "Code_ARP string, Libelle_medicament string, dci string")
    pieces = register.build_pieces(products)
    assert "Exchange" not in plan_of(pieces)
    assert {tuple(r) for r in pieces.select("Code_ARP", "Substance_texte", "Substance_norm").collect()} == {("ARP000001", "Codéine", "CODEINE"), ("ARP000001", "Acide-x", "ACIDE X")}


def test_finished_steps_leave_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in re.split(r"[\n/]", files.mkString("\n")) if name.startswith("shuffle_")}

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    value = spark.conf.get(setting)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    for step in (cut_lineage, lambda df: stored(df, "counts"), lambda df: keep(df, "counts_without_shuffle_files")):
        before = shuffled()
        assert step(counts).count() == 7
        ends = time.time() + 20  # the files go in the background
        # the count itself shuffles a row of each task
        while (left := {name.split("_")[1] for name in shuffled() - before}) and len(left) > 1 and time.time() < ends:
            time.sleep(0.1)
        assert len(left) <= 1
    assert spark.conf.get(setting) == value
