"""Record extraction from yearly release lines, and consolidation of versioned code lists.

All operators here are single-stage projections and filters, plus one partial/final
aggregation for :func:`latest_per_key`. Everything is a JVM expression, so the release jobs
run inside whole-stage code generation without any Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.functions.text import WS, WS_CLASS, drop_trailing_cr, is_blank, prefer_label, strip_text

# A code-order record: optional whitespace, sequence digits, whitespace, the 7-character
# code, whitespace, one level digit, whitespace, the label part (starting with a character
# that is not whitespace), optional trailing whitespace. The label part splits at its first
# run of two or more whitespace characters.
CODE_RECORD = (
    rf"(?Us)^{WS}*\d+{WS}+([A-Z0-9]{{7}}){WS}+\d{WS}+([^{WS_CLASS}].*?)(?:{WS}{{2,}}(.+))?{WS}*$"
)

# A heading line of a code-order release: a 3- to 6-character code at level 0.
CODE_HEADING = rf"(?Us)^{WS}*\d+{WS}+[A-Z0-9]{{3,6}}{WS}+0"

# A deletion entry of the index addenda: the whole word Delete, the shortest description,
# then a 7-character code that ends the line before optional whitespace.
DELETE_RECORD = rf"(?Us)\bDelete\b(.*?)([A-Z0-9]{{7}}){WS}*$"

# An entry that brings a code in: the whole words Add or Revise to, and a code ending the line.
ADDED_CODE = rf"(?Us)\b(?:Add|Revise to)\b.*?([A-Z0-9]{{7}}){WS}*$"


#: Stands between captured fields: a code point that Unicode keeps out of texts, for uses like this.
FIELD_MARK = "\ufdd0"


def captured(text: Column, pattern: str, groups: int) -> Column:
    """An array with the captured ``groups`` of the line ``text``, or an empty one where ``pattern``, which
    reaches to the line's end, doesn't match. The line is matched once; explode the array to keep it so."""
    marked = F.regexp_replace(text, pattern, "".join(f"{FIELD_MARK}${n}" for n in range(1, groups + 1)))
    return F.filter(F.array(F.split(marked, FIELD_MARK)), lambda fields: F.size(fields) == groups + 1)


def extract_code_records(
    lines: DataFrame, line: str = "line", year: str = "year", line_no: str = "line_no"
) -> DataFrame:
    """Parse code-order release lines into ``line_no, year_order, code, libelle,
    libelle_court, libelle_long``. Lines that are not records give no row; repeats stay."""
    fields = F.explode(captured(F.col(line), CODE_RECORD, 3)).alias("_f")
    recs = lines.select(F.col(line_no).alias("line_no"), F.col(year).cast("int").alias("year_order"), fields)
    recs = recs.select("line_no", "year_order", F.col("_f")[1].alias("code"), F.col("_f")[2].alias("_short"), F.col("_f")[3].alias("_long"))
    short, long_ = strip_text(F.col("_short")), strip_text(F.col("_long"))
    return recs.select(
        "line_no",
        "year_order",
        "code",
        prefer_label(long_, short).alias("libelle"),
        short.alias("libelle_court"),
        long_.alias("libelle_long"),
    )


def rejected_code_lines(
    lines: DataFrame, line: str = "line", year: str = "year", line_no: str = "line_no"
) -> DataFrame:
    """Lines that are neither blank nor code records, flagged ``heading`` when they are the
    expected level-0 heading lines rather than defects."""
    text = F.col(line)
    return lines.filter(~is_blank(text) & ~text.rlike(CODE_RECORD)).select(
        F.col(line_no).alias("line_no"),
        F.col(year).cast("int").alias("year"),
        text.alias("line"),
        text.rlike(CODE_HEADING).alias("heading"),
    )


def extract_delete_records(
    lines: DataFrame, line: str = "line", year: str = "year", line_no: str = "line_no"
) -> DataFrame:
    """Parse decoded addenda lines into ``line_no, annee_suppression, code, desc_addenda``.

    The cheap ``contains`` test runs before the regular expression.
    """
    fields = F.explode(captured(F.col(line), DELETE_RECORD, 2)).alias("_f")
    recs = lines.filter(F.col(line).contains("Delete")).select(
        F.col(line_no).alias("line_no"), F.col(year).cast("int").alias("annee_suppression"), fields
    )
    return recs.select("line_no", "annee_suppression", F.col("_f")[2].alias("code"), strip_text(F.col("_f")[1]).alias("desc_addenda"))


# Hex pairs of one complete UTF-8 sequence (RFC 3629: no overlong forms, no surrogates, at
# most U+10FFFF) in group 1, or else any single byte. Scanning a line's hex digits with it
# keeps every valid sequence and skips every other byte, one at a time.
UTF8_SEQUENCE_HEX = (
    "([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|[0-9A-F]{2}"
)


def lenient_utf8(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, removing every byte that is not part of a valid sequence;
    valid sequences, a genuine U+FFFD included, are kept.

    Valid lines (nearly all) are cast directly; the others are repaired by keeping the
    valid sequences of their hex form. Both paths are JVM expressions.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    as_text = raw.cast("string")
    kept = F.regexp_extract_all(F.hex(raw), F.lit(UTF8_SEQUENCE_HEX), 1)
    repaired = F.decode(F.unhex(F.array_join(kept, "")), "UTF-8")
    return F.when(F.is_valid_utf8(as_text), as_text).otherwise(repaired)


def decode_lines(
    raw_lines: DataFrame, raw: str = "raw", keep: tuple[str, ...] = ("line_no", "year")
) -> DataFrame:
    """Raw line bytes to ``line`` text, bad bytes dropped and one trailing CR removed."""
    return raw_lines.select(*keep, drop_trailing_cr(lenient_utf8(raw)).alias("line"))


def bad_byte_report(
    raw_lines: DataFrame, raw: str = "raw", keep: tuple[str, ...] = ("line_no", "year")
) -> DataFrame:
    """Lines whose bytes are not valid UTF-8: the number of bytes dropped and the repaired
    text."""
    r = F.col(raw)
    invalid = raw_lines.filter(~F.is_valid_utf8(r.cast("string")))
    repaired = lenient_utf8(r)
    return invalid.select(
        *keep,
        (F.octet_length(r) - F.octet_length(repaired)).cast("int").alias("bad_bytes"),
        drop_trailing_cr(repaired).alias("repaired"),
    )


def latest_per_key(
    records: DataFrame,
    key: str,
    value: str,
    version: str,
    tiebreak: str,
    keep_version: bool = False,
) -> DataFrame:
    """Per ``key``, ``value`` of the row with the greatest ``(version, tiebreak)``.

    ``max_by`` aggregates partially before the shuffle, so a hot key costs one row per map
    task, not one row per record.
    """
    order = F.struct(F.col(version), F.col(tiebreak))
    aggs = [F.max_by(F.col(value), order).alias(value)]
    if keep_version:
        aggs.append(F.max(F.col(version)).alias(version))
    return records.groupBy(key).agg(*aggs)
