"""Drug-register linkage: surrogate product codes, and ingredients linked to a substance
dictionary exactly, then fuzzily, with reports of what did not link.

Inputs: ``register_responses (url, status, content_type, body, error, fetched_at)``, the
fetched register pages (HTML tables or ``;``-separated text), and ``substance_components``,
the composition file that provides the dictionary.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.text import WS, compose_label, format_code, normalize_text, strip_text
from curata.operators.kept_tables import keep, kept, once, table_name
from curata.operators.keys import row_numbers, surrogate_codes
from curata.operators.linkage import best_pairs, canonical_dictionary, link_keys, refresh_links, similar_pairs, with_entries
from curata.operators.tables import (
    drop_empty_cell_columns,
    long_cells,
    register_fields,
    require_resolved,
    resolve_columns,
    response_status,
    route,
    split_pieces,
    successful,
)
from curata.session import code_fingerprint, cut_lineage, input_fingerprint, read_table, run_dir, shared_root, shuffles_freed, stored
from curata.sources.files import write_csv_bom, write_rows
from curata.sources.html import chosen_table_headers, delimited_payloads, html_tables, payload_tables
from curata.sources.web import Request, refresh

log = logging.getLogger(__name__)

CUTOFF = 0.8

#: What the report of unmatched ingredients tells about an ingredient's product.
CONTEXT = ("Code_ARP", "Libelle_medicament", "DCI_brute")


# ---------------------------------------------------------------- inputs


def routed(responses: DataFrame) -> DataFrame:
    """Successful responses with their reader: ``url, content_type, route, body``."""
    return successful(responses).select("url", "content_type", route("content_type").alias("route"), "body")


def register_pages(spark: SparkSession, root: str) -> DataFrame:
    """Successful register responses with their reader."""
    return routed(read_table(spark, root, "register_responses"))


def register_rows(spark: SparkSession, root: str, choose: str = "register") -> DataFrame:
    """``url, table_idx, header, row_idx, cells`` of the register table of every page.

    Pages are parsed once and the rows checkpointed to the shared folder: the linkage reads
    them in several branches, and none of them parses a page again.
    """
    return cut_lineage(payload_tables(register_pages(spark, root), choose=choose))


def dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The canonical substance dictionary of the composition table, checkpointed: the
    exact join, the fuzzy join and the label lookup all read it."""
    components = read_table(spark, root, "substance_components")
    return cut_lineage(canonical_dictionary(components))


# ---------------------------------------------------------------- builders


def build_products(rows: DataFrame) -> DataFrame:
    """Register rows with ``name``, ``dci``, ``Code_ARP`` and ``Libelle_medicament``.

    The few cells that make up a product are checkpointed, not whole rows with their headers: names
    are numbered first and then joined back, and neither parses a page again.
    """
    fields = cut_lineage(register_fields(rows).select("url", "row_idx", "name", "dci", "has_packaging", "packaging"))
    codes = surrogate_codes(fields, "name")
    label = compose_label(F.col("name"), F.when(F.col("has_packaging"), F.col("packaging")))
    return fields.join(codes.select("name", "Code_ARP"), "name", "left").select(
        "url", "row_idx", "name", "dci", "Code_ARP", label.alias("Libelle_medicament")
    )


def register_products(spark: SparkSession, root: str) -> DataFrame:
    """The products of all register pages, as :func:`build_products` gives them."""
    return build_products(payload_tables(register_pages(spark, root)))


def build_pieces(products: DataFrame, context: Sequence[str] = CONTEXT) -> DataFrame:
    """One row per ingredient occurrence: ``Substance_texte``, ``Substance_norm`` and the columns
    ``context`` of its product, ``DCI_brute`` being the whole cell.

    Occurrences are normalised where they are split. To normalise each text once and join it back
    would shuffle all of them, with their context.
    """
    pieces = split_pieces(products.withColumnRenamed("dci", "DCI_brute"), "DCI_brute")
    return stored(pieces.select(*context, "Substance_texte", normalize_text(F.col("Substance_texte")).alias("Substance_norm")), "ingredients")


def ingredient_norms(spark: SparkSession, root: str) -> DataFrame:
    """The distinct ``Substance_norm`` of the register."""
    cells = register_fields(payload_tables(register_pages(spark, root))).select("dci").distinct()
    return build_pieces(cells, []).select("Substance_norm").distinct()


def kept_links(spark: SparkSession, texts: DataFrame, dict_: DataFrame, name: str, cutoff: float = CUTOFF) -> DataFrame:
    """The link of each distinct ``Substance_norm`` of ``texts``, from the table ``name`` of earlier runs.

    The table holds the links and ``name_keys`` the dictionary keys that they rest on. A run compares
    only texts and keys that are new, or texts whose key is gone, and the tables then hold its result.
    """
    keys = dict_.select("libelle_norm")
    links, known = kept(spark, name), kept(spark, f"{name}_keys")
    if links is None or known is None:
        found = link_keys(texts, keys, "Substance_norm", "libelle_norm", cutoff)
    else:
        found = refresh_links(links, known, texts, keys, "Substance_norm", "libelle_norm", cutoff)
        if found is None:
            return links
    # A stop between the two writes does no harm: keys that count as new are compared once more.
    links = keep(found, name)
    keep(keys, f"{name}_keys")
    return links


def build_cascade(pieces: DataFrame, dict_: DataFrame, links: DataFrame) -> DataFrame:
    """Every ingredient occurrence with its link: kind, score, matched key, code, label.

    The links, one per distinct text, are stored before they are joined to the occurrences, so
    that the occurrences of a frequent ingredient can be split over tasks."""
    return pieces.join(stored(with_entries(links, dict_), "ingredient_links"), "Substance_norm", "left")


def links_table(root: str, cutoff: float = CUTOFF) -> str:
    """Name of the table with the links of the register in the folder ``root``."""
    return table_name("ingredient_links", root.rstrip("/"), str(cutoff))


def substances_of(cascade: DataFrame) -> DataFrame:
    """Linked rows as ``Code_substance`` text, ``Libelle_substance``, ``Code_ARP``; distinct."""
    return (
        cascade.filter(F.col("Code_substance").isNotNull())
        .select(
            F.col("Code_substance").cast("string").alias("Code_substance"),
            "Libelle_substance",
            "Code_ARP",
        )
        .distinct()
    )


def unmatched_of(cascade: DataFrame) -> DataFrame:
    """Occurrences with no linked code, with as much of their product's context as ``cascade`` has; distinct."""
    context = [c for c in CONTEXT if c in cascade.columns]
    return cascade.filter(F.col("Code_substance").isNull()).select(*context, "Substance_texte", "Substance_norm").distinct()


def summary_of(detail: DataFrame) -> DataFrame:
    """Per (normalised, original) text, the number of distinct products using it."""
    return detail.groupBy("Substance_norm", "Substance_texte").agg(
        F.count_distinct("Code_ARP").alias("Nb_medicaments")
    )


def top_of(summary: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` texts used by the most products, ties by text; a complete order."""
    return summary.orderBy(
        F.col("Nb_medicaments").desc(), F.col("Substance_norm").asc(), F.col("Substance_texte").asc()
    ).limit(k)


def cascade_frame(spark: SparkSession, root: str, cutoff: float = CUTOFF, context: Sequence[str] = ("Code_ARP",)) -> DataFrame:
    """Every ingredient occurrence of the register, with the columns ``context`` of its product,
    linked to the composition dictionary."""
    pieces = build_pieces(register_products(spark, root), context)
    dict_ = dictionary(spark, root)
    return build_cascade(pieces, dict_, kept_links(spark, pieces, dict_, links_table(root, cutoff), cutoff))


def _stored(
    spark: SparkSession, df: DataFrame, name: str, bom_export: bool = True, sort: list | None = None,
    skipped: DataFrame | None = None,
) -> DataFrame:
    """Writes ``df`` once as Parquet below the shared folder, exports it as ``;``-separated
    UTF-8 with byte-order mark next to it, and returns the stored rows. ``skipped``, the
    responses left out, is written beside them as a report."""
    base = run_dir(spark, name)
    with shuffles_freed(spark):
        if skipped is not None:
            skipped.write.parquet(f"{base}/skipped")
        df.write.parquet(f"{base}/table")
        table = spark.read.parquet(f"{base}/table")
        if bom_export:
            write_csv_bom(table.orderBy(*sort) if sort else table, f"{base}/export")
    return table


# ---------------------------------------------------------------- jobs


def html_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Every table of every successful HTML register page."""
    return html_tables(register_pages(spark, root).filter(F.col("route") == "html"))


def delimited_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    """Every successful non-HTML register body as header and cell rows."""
    return delimited_payloads(register_pages(spark, root).filter(F.col("route") == "delimited"))


def route_by_content_type(spark: SparkSession, root: str) -> DataFrame:
    """The reader chosen for each successful register response."""
    return register_pages(spark, root).select("url", "content_type", "route")


def select_table_by_header(spark: SparkSession, root: str) -> DataFrame:
    """Per HTML register page, the table holding a name and an ingredient column."""
    return chosen_table_headers(register_pages(spark, root).filter(F.col("route") == "html"))


def resolve_column(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Per chosen register table, the positions and names of its name and DCI columns; in
    strict mode a table without either column fails the job."""
    resolved = resolve_columns(select_table_by_header(spark, root))
    if strict:
        resolved = require_resolved(resolved)
    return resolved.select("url", "name_pos", "name_col", "dci_pos", "dci_col")


def surrogate_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Gapless ARP codes of the distinct raw product names, in binary order."""
    return surrogate_codes(register_fields(register_rows(spark, root)), "name")


def format_code_job(spark: SparkSession, root: str) -> DataFrame:
    """ARP code of each surrogate number."""
    return surrogate_codes_job(spark, root).select("rank", format_code(F.col("rank")).alias("Code_ARP"))


def attach_surrogate_job(spark: SparkSession, root: str) -> DataFrame:
    """Every register row with its product's ARP code."""
    return register_products(spark, root).select("url", "row_idx", "name", "Code_ARP")


def compose_label_job(spark: SparkSession, root: str) -> DataFrame:
    """Every register row's product label, name and packaging."""
    fields = register_fields(register_rows(spark, root))
    label = compose_label(F.col("name"), F.when(F.col("has_packaging"), F.col("packaging")))
    return fields.select("url", "row_idx", label.alias("label"))


def product_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``Code_ARP, Libelle_medicament`` of the register, exported with a BOM."""
    codes = register_products(spark, root).select("Code_ARP", "Libelle_medicament").distinct()
    return _stored(spark, codes, "product_codes")


def split_explode_job(spark: SparkSession, root: str) -> DataFrame:
    """Every ingredient piece of every register row."""
    return split_pieces(register_fields(register_rows(spark, root)).withColumnRenamed("dci", "DCI_brute"), "DCI_brute").select(
        "url", "row_idx", "DCI_brute", "pos", "Substance_texte"
    )


def normalize_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Matching key of every distinct substance label of the composition table."""
    labels = read_table(spark, root, "substance_components").select("libelle_substance").distinct()
    return labels.select("libelle_substance", normalize_text(F.col("libelle_substance")).alias("libelle_norm"))


def canonical_dictionary_job(spark: SparkSession, root: str) -> DataFrame:
    """One code and label per normalised substance label."""
    return dictionary(spark, root)


def match_exact(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct normalised ingredient with its exact dictionary entry, or nulls."""
    norms, d = ingredient_norms(spark, root), dictionary(spark, root)
    return norms.join(d, norms["Substance_norm"] == d["libelle_norm"], "left").select(
        "Substance_norm",
        F.col("code_substance").alias("Code_substance"),
        F.col("libelle_substance").alias("Libelle_substance"),
    )


def fuzzy_links(norms: DataFrame, d: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """The most similar dictionary keys of each ``Substance_norm`` that has no exact key, among them the
    best one and the best one of another substance."""
    rest = norms.join(d, norms["Substance_norm"] == d["libelle_norm"], "left_anti")
    return similar_pairs(rest, d, "Substance_norm", "libelle_norm", cutoff, group="code_substance")


def fuzzy_link_review(spark: SparkSession, root: str) -> DataFrame:
    """Fuzzy links to check by hand: each with the most similar key of another substance and
    the number of products that use the ingredient."""
    pieces = build_pieces(register_products(spark, root), ["Code_ARP"])
    d = dictionary(spark, root)
    codes = d.select(F.col("libelle_norm").alias("matched_key"), F.col("code_substance").alias("code"))
    pairs = stored(fuzzy_links(pieces.select("Substance_norm").distinct(), d).join(codes, "matched_key"), "similar_keys")
    best = best_pairs(pairs, "Substance_norm").join(codes, "matched_key")
    rivals = pairs.join(best.select("Substance_norm", F.col("code").alias("own")), "Substance_norm").filter(~F.col("code").eqNullSafe(F.col("own")))
    rivals = best_pairs(rivals, "Substance_norm").toDF("Substance_norm", "runner_up", "runner_up_score")
    products = pieces.groupBy("Substance_norm").agg(F.count_distinct("Code_ARP").alias("Nb_medicaments"))
    return best.drop("code").join(rivals, "Substance_norm", "left").join(products, "Substance_norm").select(
        "Substance_norm", "matched_key", "score", "runner_up", "runner_up_score", "Nb_medicaments"
    )


def match_fuzzy(spark: SparkSession, root: str) -> DataFrame:
    """Best similar dictionary key for each normalised ingredient without an exact key."""
    d = dictionary(spark, root)
    links = kept_links(spark, ingredient_norms(spark, root), d, links_table(root))
    return with_entries(links.filter("kind = 'fuzzy'").drop("kind"), d).select("Substance_norm", "matched_key", "score", "Code_substance", "Libelle_substance")


def match_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Every register ingredient occurrence linked exactly, then fuzzily, or not at all."""
    return cascade_frame(spark, root).select(
        "Code_ARP", "Substance_texte", "Substance_norm", "kind", "score", "matched_key",
        "Code_substance", "Libelle_substance",
    )


def partition_matched(spark: SparkSession, root: str) -> DataFrame:
    """Every linked occurrence flagged matched when it carries a dictionary code."""
    return cascade_frame(spark, root).select(
        "Code_ARP", "Substance_norm", "Code_substance", F.col("Code_substance").isNotNull().alias("matched")
    )


def product_substances(spark: SparkSession, root: str) -> DataFrame:
    """Substances linked to each product, exported sorted by ``Code_ARP`` with a BOM."""
    return _stored(spark, substances_of(cascade_frame(spark, root)), "product_substances", sort=[F.col("Code_ARP").asc_nulls_last()])


def unmatched_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every ingredient that found no substance, with its product, exported with a BOM."""
    return _stored(spark, unmatched_of(cascade_frame(spark, root, context=CONTEXT)), "unmatched_detail")


def unmatched_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unmatched texts with the number of products using them, exported largest first."""
    summary = summary_of(unmatched_of(cascade_frame(spark, root)))
    table = _stored(
        spark, summary, "unmatched_summary",
        sort=[F.col("Nb_medicaments").desc(), "Substance_norm", "Substance_texte"],
    )
    for row in top_of(table, 5).collect():
        log.warning("unmatched: %s (%s) in %d products", row["Substance_norm"], row["Substance_texte"], row["Nb_medicaments"])
    return table


def top_k(spark: SparkSession, root: str) -> DataFrame:
    """The five unmatched texts used by the most products."""
    return top_of(summary_of(unmatched_of(cascade_frame(spark, root))), 5)


def web_table_export(spark: SparkSession, root: str) -> DataFrame:
    """Each successful register payload - its first HTML table or its ``;`` text - as long
    ``url, row_idx, column_name, value`` cells, columns without any value removed."""
    rows = register_rows(spark, root, choose="first")
    cells = drop_empty_cell_columns(long_cells(rows))
    clean = cells.select("url", "row_idx", "column_name", "value")
    report = response_status(read_table(spark, root, "register_responses"), "register_responses").filter(~F.col("ok"))
    return _stored(spark, clean, "web_table_export", sort=["url", "row_idx"], skipped=report)


# ---------------------------------------------------------------- approximate reports


def approx_distinct_ingredients(spark: SparkSession, root: str, log_size: int = 14) -> DataFrame:
    """Estimated numbers of distinct normalised ingredients and of unmatched ones.

    A theta sketch of ``2 ** log_size`` entries estimates each in one aggregation; counts below
    that size are exact.
    """
    cascade = stored(cascade_frame(spark, root).select("Substance_norm", "Code_substance"), "linked_texts")
    columns = {
        "distinct_norm": F.col("Substance_norm"),
        "distinct_unmatched": F.when(F.col("Code_substance").isNull(), F.col("Substance_norm")),
    }
    return cascade.agg(*[
        F.theta_sketch_estimate(F.theta_sketch_agg(c, log_size)).cast("long").alias(n) for n, c in columns.items()
    ])


def approx_top_unmatched(spark: SparkSession, root: str, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent unmatched normalised texts (occurrences before any distinct).

    One aggregation keeps counters for ``tracked`` texts at most. A count is never too low, and
    too high by at most about ``3.5 / tracked`` of all occurrences.
    """
    unmatched = cascade_frame(spark, root).filter("Code_substance is null and Substance_norm is not null")
    top = unmatched.agg(F.expr(f"approx_top_k(Substance_norm, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).toDF("Substance_norm", "occurrences")


# ---------------------------------------------------------------- register pages over time


def register_page_audit(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Whether the products of each register page can be read, and if not, the first reason:
    ``http``, ``no_table``, ``no_name``, ``no_dci`` or ``no_rows``. In strict mode a page with a
    problem fails the job."""
    responses = read_table(spark, root, "register_responses")
    rows = payload_tables(routed(responses), headers=True)
    found = resolve_columns(rows.groupBy("url").agg(F.first("header").alias("header"), F.count("row_idx").cast("int").alias("n_rows")))
    pages = responses.select("url", "status", (F.coalesce(F.length("body"), F.lit(0)) == 0).alias("blank")).join(found, "url", "left")
    problem = (
        F.when(~F.coalesce(F.col("status") == 200, F.lit(False)), "http")
        .when(F.col("blank") | F.col("header").isNull(), "no_table")
        .when(F.col("name_pos").isNull(), "no_name")
        .when(F.col("dci_pos").isNull(), "no_dci")
        .when(F.col("n_rows") == 0, "no_rows")
    )
    audit = stored(pages.select("url", "status", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), problem.alias("problem")), "register_page_audit")
    if strict and (bad := audit.filter(F.col("problem").isNotNull()).first()):
        raise RuntimeError(f"register page {bad['url']}: {bad['problem']}")
    return audit


def register_wide_export(spark: SparkSession, root: str) -> DataFrame:
    """The whole register as one wide table with a column per distinct header text.

    A header that repeats a text has a column for each time. Cells without a header text, or
    beyond the header's end, belong to the empty text. Returns url, row_idx, the column names
    and the row's values in that order. The same table is exported as one CSV table: the first
    part file holds the header line, after a byte-order mark, and the others hold the rows. Only
    the column names pass through the driver.
    """
    rows = stored(payload_tables(register_pages(spark, root), headers=True), "register_tables")
    places = F.expr("transform(slice(sequence(0, wide), 2, wide), i -> coalesce(get(header, i - 1), ''))")
    counted = "transform(texts, (t, i) -> struct(t as text, size(filter(slice(texts, 1, i + 1), u -> u = t)) as nth))"
    placed = rows.withColumn("wide", F.expr("greatest(size(header), coalesce(size(cells), 0))")).withColumn("texts", places).withColumn("columns", F.expr(counted))
    columns = placed.select(F.explode("columns").alias("c")).distinct().select("c.*").orderBy("text", "nth").collect()
    names = [c["text"] for c in columns]
    values = F.map_from_arrays("columns", F.expr("transform(columns, (c, i) -> get(cells, i))"))
    keys = [F.struct(F.lit(c["text"]).alias("text"), F.lit(c["nth"]).alias("nth")) for c in columns]
    wide = placed.filter("row_idx is not null").withColumn("values", values)
    cells = F.array(*[F.col("values")[k] for k in keys]) if keys else F.array().cast("array<string>")
    header = F.array(*map(F.lit, names)).cast("array<string>")
    wide = stored(wide.select("url", "row_idx", header.alias("header"), cells.alias("cells")), "register_wide")

    first = spark.range(0, 1, 1, 1).select(*[F.lit(n).alias(f"c{i}") for i, n in enumerate(["\ufeffurl", "row_idx", *names])])
    lines = wide.select(F.col("url").alias("c0"), F.col("row_idx").cast("string").alias("c1"), *[F.col("cells")[i].alias(f"c{i + 2}") for i in range(len(names))])
    write_rows(first.union(lines), run_dir(spark, "register_wide_export"))
    return wide


def extend_product_codes(spark: SparkSession, names: DataFrame, table: str) -> DataFrame:
    """The code table ``(name, rank, Code_ARP, first_seen)`` called ``table``, extended by the names
    that it lacks.

    ``names`` has name and first_seen. New names get the next numbers in the order in which
    they were first seen, then in binary order; a code once given never changes. Without new
    names nothing is written.
    """
    known = kept(spark, table)
    new = stored(names if known is None else names.join(known, "name", "left_anti"), "new_names")
    if known is not None and new.isEmpty():
        return known
    given = known.agg(F.max("rank")).first()[0] or 0 if known is not None else 0
    ranked = row_numbers(new, [F.col("first_seen").asc(), F.col("name").asc()]).withColumn("rank", F.col("rank") + F.lit(given))
    ranked = ranked.select("name", "rank", format_code(F.col("rank")).alias("Code_ARP"), "first_seen")
    return keep(ranked if known is None else known.unionByName(ranked), table)


def names_first_seen(responses: DataFrame) -> DataFrame:
    """Each distinct product name of the register pages with its earliest ``fetched_at``."""
    rows = register_fields(payload_tables(routed(responses))).select("url", "name").filter(F.col("name").isNotNull()).distinct()
    return rows.join(responses.select("url", "fetched_at"), "url").groupBy("name").agg(F.min("fetched_at").alias("first_seen"))


def stable_product_codes(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Product codes kept in a stored table, which later register pages only extend.

    ``table`` is its name in the catalog, by default one for the folder ``root``: pages that come in
    there later find the codes given before.
    """
    names = names_first_seen(read_table(spark, root, "register_responses"))
    codes = extend_product_codes(spark, names, table or table_name("stable_product_codes", root.rstrip("/")))
    return codes.select("name", "Code_ARP", "first_seen")


def register_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Products with their ingredient lists that only one of two sets of register responses has.

    Spanned cells count in every place they cover, and whitespace doesn't matter. ``change`` is
    ``added`` for pairs of ``new`` alone and ``removed`` for pairs of ``old`` alone.
    """

    def clean(c: str):
        return F.nullif(strip_text(F.regexp_replace(c, f"(?U){WS}+", " ")), F.lit("")).alias(c)

    def products(responses: DataFrame, is_new: bool) -> DataFrame:
        fields = register_fields(payload_tables(routed(responses), spans=True)).select(clean("name"), clean("dci"))
        return fields.filter(F.col("name").isNotNull()).select("*", F.lit(is_new).alias("new"))

    sides = products(old, False).union(products(new, True)).groupBy("name", "dci").agg(F.bool_and("new").alias("added"), F.bool_or("new").alias("kept"))
    return sides.filter("added or not kept").select("name", F.col("dci").alias("DCI_brute"), F.when(F.col("added"), "added").otherwise("removed").alias("change"))


# ---------------------------------------------------------------- straight from the web


FROM_WEB_COLUMNS = [
    "output", "Code_ARP", "Libelle_medicament", "Code_substance", "Libelle_substance",
    "DCI_brute", "Substance_texte", "Substance_norm", "Nb_medicaments",
]


def register_from_web(spark: SparkSession, urls: DataFrame, request: Request, components: DataFrame, links: str, attempts: int = 3) -> DataFrame:
    """Fetches the register pages ``urls (url)`` and links their products to the substances of
    ``components``, in one run.

    Pages are requested through ``request``, over HTTP with :func:`curata.sources.web.over_http`,
    ``attempts`` times at most, and stored before anything reads them. Addresses without a status 200
    are logged and listed beside the pages; if no address gave one, the job fails. ``links`` names the
    table of links that runs share. Each of the four outputs - products, substances, unmatched_detail
    and unmatched_summary - is exported with a byte-order mark; they are returned as one table, told
    apart by ``output``.
    """
    none = spark.createDataFrame([], "source string, url string, status int, content_type string, body string, error string, fetched_at timestamp")
    wanted = urls.select(F.lit("register").alias("source"), "url").distinct()
    now = datetime.datetime.now(datetime.timezone.utc)
    pages = stored(refresh(none, wanted, request, now, attempts=attempts), "register_web_pages")
    missing = stored(pages.filter("not refreshed").select("url", "requests"), "register_web_failures")
    if pages.filter("refreshed").isEmpty():
        raise RuntimeError("no address of the register answered with status 200")
    log.warning("register addresses without a page: %d", missing.count())

    products = build_products(payload_tables(routed(pages), spans=True)).select("Code_ARP", "Libelle_medicament", "dci")
    products = stored(products, "register_web_products")
    pieces = build_pieces(products)
    entries = cut_lineage(canonical_dictionary(components))
    cascade = build_cascade(pieces, entries, kept_links(spark, pieces, entries, links))
    cascade = stored(cascade.select(*pieces.columns, "Code_substance", "Libelle_substance"), "register_web_links")
    by_code = [F.col("Code_ARP").asc_nulls_last()]

    def output(name: str, rows: DataFrame, order: list = by_code) -> DataFrame:
        return _stored(spark, rows, f"register_web_{name}", sort=order)

    outputs = {
        "products": output("products", products.select("Code_ARP", "Libelle_medicament").distinct()),
        "substances": output("substances", substances_of(cascade)),
        "unmatched_detail": (detail := output("unmatched_detail", unmatched_of(cascade))),
        "unmatched_summary": output("unmatched_summary", summary_of(detail), [F.col("Nb_medicaments").desc(), "Substance_norm", "Substance_texte"]),
    }
    union = spark.createDataFrame([], ", ".join(f"{c} {'bigint' if c == 'Nb_medicaments' else 'string'}" for c in FROM_WEB_COLUMNS))
    for name, table in outputs.items():
        union = union.unionByName(table.withColumn("output", F.lit(name)), allowMissingColumns=True)
    return union


# ---------------------------------------------------------------- restartable job


def _step(spark: SparkSession, folder: str, build, export=None) -> DataFrame:
    """Runs a step once: a finished one is read back, and one that stopped is built again in a
    new folder, so a restart neither loses nor repeats rows. Its export is written the same way."""
    table = spark.read.parquet(once(spark, f"{folder}/table", lambda path: build().write.parquet(path)))
    if export is not None:
        once(spark, f"{folder}/export", lambda path: export(table, path))
    return table


def register_linkage(spark: SparkSession, root: str, job_dir: str, cutoff: float = CUTOFF) -> dict[str, DataFrame]:
    """The four register outputs from one consistent linkage, resumable in ``job_dir``.

    The parsed register and the links are persisted before any output is written; each
    output is written once, and a restart skips what is complete.
    """
    def linked() -> DataFrame:
        pieces, dict_ = build_pieces(products), dictionary(spark, root)
        links = kept_links(spark, pieces, dict_, links_table(root, cutoff), cutoff)
        return build_cascade(pieces, dict_, links).select(*pieces.columns, "Code_substance", "Libelle_substance")

    def sorted_by(*order):
        return lambda df, path: write_csv_bom(df.orderBy(*order), path)

    products = _step(spark, f"{job_dir}/products", lambda: register_products(spark, root).select("Code_ARP", "Libelle_medicament", "dci"))
    cascade = _step(spark, f"{job_dir}/links", linked)
    codes = _step(spark, f"{job_dir}/product_codes", lambda: products.select("Code_ARP", "Libelle_medicament").distinct(), write_csv_bom)
    subs = _step(spark, f"{job_dir}/product_substances", lambda: substances_of(cascade), sorted_by(F.col("Code_ARP").asc_nulls_last()))
    detail = _step(spark, f"{job_dir}/unmatched_detail", lambda: unmatched_of(cascade), write_csv_bom)
    summary = _step(spark, f"{job_dir}/unmatched_summary", lambda: summary_of(detail),
                    sorted_by(F.col("Nb_medicaments").desc(), "Substance_norm", "Substance_texte"))
    return {"product_codes": codes, "product_substances": subs, "unmatched_detail": detail, "unmatched_summary": summary}


def register_linkage_restart(spark: SparkSession, root: str) -> DataFrame:
    """The register linkage as one resumable job; returns its unmatched summary.

    The job folder is named after the fingerprints of the inputs and of this package's code
    below the shared folder, so a rerun of the same code over the same inputs resumes where
    a stopped run ended.
    """
    inputs = [f"{root.rstrip('/')}/register_responses.parquet", f"{root.rstrip('/')}/substance_components.parquet"]
    job_dir = f"{shared_root(spark)}/curata/register_linkage/{input_fingerprint(spark, inputs)}-{code_fingerprint()}"
    return register_linkage(spark, root, job_dir)["unmatched_summary"]


# ---------------------------------------------------------------- result statements (SQL)
# DuckDB statement over the input tables that states what the job above returns.

ROUTE_BY_CONTENT_TYPE_SQL = """
select url, content_type,
       case when contains(lower(coalesce(content_type, '')), 'html') then 'html' else 'delimited' end as route
from register_responses where status = 200
"""
