"""Text column expressions shared by parsers and queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as understood by Python's str.strip(), which is what loaders of
# these file formats conventionally apply: ASCII white space and the control
# separators 0x1c-0x1f, NEL, NBSP and the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Byte-order mark that some publishers put at the start of a file.
BOM = "﻿"

# One CSV field after its separator: a double-quoted field with "" escapes,
# or a run of non-comma characters. Lines get a leading comma first, so that
# every match is non-empty (an empty match would make the regex engine step
# over the following separator). The quoted part never gives back what it took,
# so that long or unclosed fields don't exhaust the stack.
_CSV_FIELD = r',("(?:[^"]|"")*+"|[^,]*)'

# Em dash with spaces: the separator of a 'Payer — Plan' label.
PLAN_SEPARATOR = " — "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (Python ``str.strip`` semantics). Uses
    ``trim`` with an explicit character set, which needs no regex."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when null or empty after stripping white space."""
    x = _col(c)
    return x.isNull() | (strip_ws(x) == F.lit(""))


def fold_name(c: Column | str) -> Column:
    """Entity key: surrounding white space removed, case folded."""
    return F.lower(strip_ws(c))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every maximal run of letters and
    lower-case the rest; other characters stay ('blue-cross o'neil' becomes
    'Blue-Cross O'Neil'). ``initcap`` only restarts after spaces."""
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(
        F.transform(
            runs,
            lambda e: F.when(
                e.rlike(r"^\p{L}"),
                F.concat(F.upper(F.substring(e, 1, 1)), F.lower(F.substring(e, 2, 1 << 30))),
            ).otherwise(e),
        ),
        "",
    )


def drop_bom(c: Column | str) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(_col(c), "^﻿", "")


def split_lines(c: Column | str) -> Column:
    """Split text into lines at LF or CRLF; a final line break ends the last
    line instead of starting an empty one."""
    x = _col(c)
    return F.split(F.regexp_replace(x, r"\r?\n\z", ""), r"\r?\n", -1)


def csv_fields(line: Column | str) -> Column:
    """Fields of one CSV line under double-quote rules ("" is a literal quote)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def field_at(fields: Column, position: Column) -> Column:
    """1-based field of a parsed line; '' when the position is missing or past
    the end of a short line."""
    return F.coalesce(F.try_element_at(fields, position), F.lit(""))


def contains_ci(c: Column | str, fragment: str) -> Column:
    """Case-insensitive substring test (null never matches)."""
    return F.lower(_col(c)).contains(fragment.lower())


def plan_label(payer: Column, plan: Column | None) -> Column:
    """'Payer — Plan', or the payer alone when the plan is blank or absent."""
    if plan is None:
        return payer
    return F.when(is_blank(plan), payer).otherwise(F.concat(payer, F.lit(PLAN_SEPARATOR), plan))


def is_json_object(text: Column | str) -> Column:
    """Whether a text is one complete JSON object, whatever its fields: no second
    document, single quotes or NaN."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = F.from_json(F.concat(F.lit("["), _col(text), F.lit("]")), "array<map<string,string>>", strict)
    return F.coalesce((F.size(wrapped) == 1) & wrapped[0].isNotNull(), F.lit(False))
