"""Scalar column expressions: safe division, rounding, keyword and LIKE matching, amount parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

EY = ["corp_code", "fs_div", "bsns_year"]
ENTITY = ["corp_code", "fs_div"]


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is NULL or 0 (never an error or an infinity)."""
    return F.when(b.isNull() | (b == F.lit(0.0)), F.lit(None).cast("double")).otherwise(
        a.cast("double") / b.cast("double")
    )


def round_half_away(c: Column, places: int) -> Column:
    """Round half away from zero: sign(x) * floor(|x| * 10^d + 0.5) / 10^d.

    From 2^53 / 10^d on a double has no digits left to round, and is kept.
    """
    scale = float(10**places)
    # Adding 0.0 turns a negative zero (a small negative value rounded away) into 0.0.
    rounded = F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)
    return F.when(F.abs(c) * F.lit(scale) >= F.lit(2.0**53), c).otherwise(rounded)


def contains_any(c: Column, keywords: list[str], ignore_case: bool = True) -> Column:
    """True when the text contains any keyword (literal substrings, ASCII case folded).

    Keywords without ASCII letters have no case to fold and are plain substring
    tests; the rest become one case-insensitive regex of quoted literals.
    """
    plain = [k for k in keywords if not (ignore_case and re.search(r"[A-Za-z]", k))]
    cased = [k for k in keywords if k not in plain]
    tests = [c.contains(k) for k in plain]
    if cased:
        tests.append(c.rlike("(?i)(?:" + "|".join(re.escape(k) for k in cased) + ")"))
    if not tests:
        return F.lit(False)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def like_regex(pattern: str) -> str:
    """Java regex equal to a SQL LIKE pattern with % and _ wildcards, no escape, case ignored."""
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append(re.escape(ch))
    # \z is the very end of the text: $ would also match before a final line break.
    return "(?is)^" + "".join(out) + r"\z"


def like_regex_col(pattern: Column) -> Column:
    """Column form of :func:`like_regex`, for pattern tables kept in Spark."""
    quoted = F.regexp_replace(pattern, r"([\\\[\]\(\)\{\}\.\*\+\?\^\$\|])", r"\\$1")
    wild = F.regexp_replace(F.regexp_replace(quoted, "%", ".*"), "_", ".")
    return F.concat(F.lit("(?is)^"), wild, F.lit(r"\z"))


# Amount text after trimming and comma removal must look like a decimal number.
_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean_amount_text(raw: Column) -> Column:
    """Trim (any Unicode white space) and drop commas."""
    return F.regexp_replace(F.regexp_replace(raw, r"(?U)^\s+|\s+$", ""), ",", "")


def parse_amount_text(raw: Column) -> Column:
    """Lenient amount parser: trims, drops commas; blank, 'null' or junk give NULL."""
    t = clean_amount_text(raw)
    return F.when(t.rlike(_NUMBER_RE), t.cast("double"))


def amount_text_is_junk(raw: Column) -> Column:
    """Present text that is neither blank, 'null' (any case) nor a decimal number."""
    t = clean_amount_text(raw)
    return raw.isNotNull() & (t != "") & (F.lower(t) != "null") & ~t.rlike(_NUMBER_RE)


def whole_json(text: Column, fields: str) -> Column:
    """The text as a JSON value, or NULL when it is no JSON or has anything before or after it.

    Where an object repeats a field, the last one counts, and of such an object
    only ``fields`` (a DDL list of names and types) are kept.
    """
    # The parser ignores what follows a value. As an array's only element, a value can't have anything after it.
    alone = F.concat(F.lit("["), text, F.lit("]"))
    repeated = F.from_json(alone, f"array<struct<{fields}>>")

    def only(parsed: Column) -> Column:
        at = lambda i: F.try_variant_get(parsed, f"$[{i}]", "variant")
        return F.when(parsed.isNotNull(), F.when(at(1).isNull(), at(0))).when(
            F.size(repeated) == 1, F.try_parse_json(F.to_json(repeated[0]))
        )

    # As a function's argument, the text is parsed once for all uses.
    return F.transform(F.array(F.try_parse_json(alone)), only)[0]
