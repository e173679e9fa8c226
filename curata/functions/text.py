"""Text column expressions.

Everything here is a ``Column -> Column`` function built from Spark's own expressions, so it
runs inside whole-stage code generation. The one exception is :func:`fold_accents_upper`, a
vectorised pandas UDF, because Spark has no Unicode normaliser; callers apply it to distinct
values only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whitespace as Python's str.isspace() sees it: the Unicode White_Space property plus the
# file, group, record and unit separators U+001C..U+001F.
WS = r"[\s\x1c-\x1f]"
WS_CLASS = r"\s\x1c-\x1f"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; inner whitespace is kept, null stays null.

    ``trim`` removes only spaces, so this is a regular expression over the full class.
    """
    return F.regexp_replace(_col(c), rf"(?U)^{WS}+|{WS}+$", "")


def is_blank(c: Column | str) -> Column:
    """True when the value is empty after :func:`strip_text` (null for null)."""
    return _col(c).rlike(rf"(?U)^{WS}*$")


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the end of a line."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def prefer_label(long_label: Column | str, short_label: Column | str) -> Column:
    """The long label when non-empty after stripping, else the short one."""
    long_s = strip_text(long_label)
    return F.coalesce(F.nullif(long_s, F.lit("")), strip_text(short_label))


def compose_label(name: Column | str, packaging: Column | str | None) -> Column:
    """Stripped name, then `` - `` and the stripped packaging when there is one.

    A null name gives null; a null packaging (or no packaging column) gives the name alone.
    """
    name_s = strip_text(name)
    if packaging is None:
        return name_s
    pack_s = strip_text(packaging)
    return F.when(name_s.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" - ", name_s, pack_s)
    )


def strip_code_prefix(item: Column | str, code: Column | str) -> Column:
    """Remove a leading code from list-item text, then trim spaces, ``-``, ``:`` and NBSP.

    Text that does not start with its code is returned unchanged.
    """
    item, code = _col(item), _col(code)
    rest = F.substr(item, F.length(code) + 1)
    return F.when(item.startswith(code), F.btrim(rest, F.lit(" -:\u00a0"))).otherwise(item)


def format_code(n: Column | str, prefix: str = "ARP", width: int = 6) -> Column:
    """``prefix`` + the number zero-padded to at least ``width`` digits (never truncated)."""
    return F.format_string(f"{prefix}%0{width}d", _col(n))


def cast_text(c: Column | str) -> Column:
    """Integer value as plain decimal text: 42 gives ``42``, never ``42.0``."""
    return _col(c).cast("long").cast("string")


def normalize_language_tag(c: Column | str) -> Column:
    """Primary subtag, lower-cased: ``zh-CN`` gives ``zh``; null stays null."""
    return F.lower(F.substring_index(_col(c), "-", 1))


@F.pandas_udf(T.StringType())
def fold_accents_upper(s: pd.Series) -> pd.Series:
    """NFD, drop combining marks (category Mn), then full Unicode upper case.

    Spark has no Unicode normaliser and Python's ``unicodedata`` has one, hence a pandas UDF.
    """

    def fold(v):
        if v is None:
            return ""
        d = unicodedata.normalize("NFD", v)
        return "".join(ch for ch in d if unicodedata.category(ch) != "Mn").upper()

    return s.map(fold, na_action=None).astype(object)


def normalize_text(c: Column | str) -> Column:
    """Matching key: null to empty, NFD, marks removed, upper case, ``'`` and ``-`` to space,
    whitespace runs collapsed to one space, ends stripped.

    Other characters, such as ``œ`` or a typographic apostrophe, stay. The first step runs in Python,
    so apply it to distinct values where they are at hand.
    """
    folded = fold_accents_upper(_col(c))
    spaced = F.translate(folded, "'-", "  ")
    collapsed = F.regexp_replace(spaced, rf"(?U){WS}+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def escape_html(c: Column | str) -> Column:
    """Escape ``&``, then ``<``, then ``>``, then each LF to ``<br>``; null gives ``""``."""
    t = F.coalesce(_col(c), F.lit(""))
    t = F.replace(t, F.lit("&"), F.lit("&amp;"))
    t = F.replace(t, F.lit("<"), F.lit("&lt;"))
    t = F.replace(t, F.lit(">"), F.lit("&gt;"))
    return F.replace(t, F.lit("\n"), F.lit("<br>"))


# Markup around one rendered page: the block's opening up to the page number, the text
# between heading and escaped text, and the block's closing.
PAGE_OPEN = "<div style='margin-bottom: 40px; border-bottom: 1px solid #ccc;'><h2 style='color: #2c3e50;'>Page "
PAGE_MIDDLE = "</h2><p>"
PAGE_CLOSE = "</p></div>"


def render_page(page_no: Column | str, escaped: Column | str) -> Column:
    """One page as an HTML block headed ``Page n``, wrapping already escaped text."""
    return F.concat(
        F.lit(PAGE_OPEN), _col(page_no).cast("string"), F.lit(PAGE_MIDDLE), _col(escaped), F.lit(PAGE_CLOSE)
    )
