"""Column expressions for white space, character classes and boilerplate tests.

All of them compile to JVM regular expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace() accepts, written as the body of a
# Java (and RE2) character class: tab, LF, VT, FF, CR, U+001C..U+001F, space,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

WS_RUN = f"[{WS}]+"
# Java tests a class part by part, so printable ASCII is settled first, by one comparison.
NON_WS_RUN = f"[!-~[^{WS}]]+"
WS_CHARACTERS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

# A getter or setter signature followed by a block, searched anywhere in the
# code: 'get' or 'set' not preceded by an ASCII word character, a capital, word
# characters, '(' ... ')' on one line, optional white space, then '{'.
ACCESSOR = rf"(?<![A-Za-z0-9_])[gs]et[A-Z][A-Za-z0-9_]*\([^\n]*\)[{WS}]*\{{"

NON_ASCII = r"[^\x00-\x7F]"

END_MARK = "</s>"
START_MARK = "<s>"


def strip_ws(col: Column) -> Column:
    """Remove white space (the WS class) from both ends."""
    return F.trim(col, F.lit(WS_CHARACTERS))


def collapse_ws(col: Column) -> Column:
    """Replace every run of white space by one space, then strip both ends."""
    return strip_ws(F.regexp_replace(col, WS_RUN, " "))


def ws_tokens(col: Column) -> Column:
    """The maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(col, F.lit(NON_WS_RUN), 0)


def is_ascii(col: Column) -> Column:
    """True when every code point is below 128 (control characters pass)."""
    return ~col.rlike(NON_ASCII)


def has_accessor(col: Column, pattern: str = ACCESSOR) -> Column:
    """True when a getter or setter followed by a block occurs anywhere."""
    return col.rlike(pattern)


def code_length(col: Column) -> Column:
    """Length in code points."""
    return F.length(col)
