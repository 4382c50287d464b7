"""Column expressions for text: words, case, line breaks, shortcodes, templates.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.split() treats as white space: the separators a
# word never contains.
WHITESPACE_CLASS = (r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
# A word: a maximal run of characters outside WHITESPACE_CLASS. Unicode's own white space lacks
# only four separators of it, and tells each character by one look-up instead of by every range.
WORD = r"(?U)[^\s\x{1C}-\x{1F}]+"
# Characters that end a line for str.splitlines(): LF, CR, VT, FF, the three
# information separators U+001C..U+001E, NEL and the two Unicode separators.
LINE_BREAK_CLASS = r"\n\r\x{0B}\x{0C}\x{1C}-\x{1E}\x{85}\x{2028}\x{2029}"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def word_count(col: Column | str) -> Column:
    """Number of words; 0 for empty or blank text, NULL for NULL."""
    return F.regexp_count(_c(col), F.lit(WORD)).cast("long")


def first_words(col: Column | str, k: int) -> Column:
    """The first ``k`` words joined by one space ('' when there is no word)."""
    words = F.regexp_extract_all(F.coalesce(_c(col), F.lit("")), F.lit(f"({WORD})"), 1)
    return F.array_join(F.slice(words, 1, k), " ")


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space (the word separators)."""
    return F.regexp_replace(_c(col), f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")


def upper_full(col: Column | str) -> Column:
    """Full Unicode upper-case mapping without locale (ß becomes SS)."""
    return F.upper(_c(col))


def lower_full(col: Column | str) -> Column:
    """Full Unicode lower-case mapping without locale."""
    return F.lower(_c(col))


def lf_count(col: Column | str) -> Column:
    """Number of LF characters in the text."""
    c = _c(col)
    return (F.length(c) - F.length(F.replace(c, F.lit("\n"), F.lit("")))).cast("long")


def cut_at_line_break(col: Column | str) -> Column:
    """The text before its first line break of any kind (NULL stays NULL)."""
    c = _c(col)
    return F.when(c.isNotNull(), F.regexp_extract(c, f"^[^{LINE_BREAK_CLASS}]*", 0))


def normalized_query(col: Column | str) -> Column:
    """Search text trimmed of white space and lower-cased; NULL when nothing is left."""
    stripped = lower_full(strip_whitespace(col))
    return F.when(stripped != "", stripped)


def fill_template(template: Column, replacements: dict[str, Column]) -> Column:
    """Replace every literal ``{name}`` placeholder; replacement text is not read again.

    Placeholders are replaced one name after another, so a value that itself
    holds ``{other}`` would be expanded by a later pass. Callers put values
    that may hold braces last.
    """
    out = template
    for name, value in replacements.items():
        out = F.replace(out, F.lit("{" + name + "}"), value)
    return out
