"""Text column expressions: tokenizers, counters and line rewrites.

All are native Spark expressions, so they run inside whole-stage code
generation and work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII word characters of Java's and Python's ASCII ``\w``.
WORD_CHARS = "A-Za-z0-9_"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_on_space(text) -> Column:
    """Tokens between single U+0020 spaces.

    Leading, trailing and repeated spaces give empty tokens, and an empty text
    one empty token; tabs, newlines and CR stay inside tokens.
    """
    return F.split(_c(text), " ", -1)


def normalized_tokens(text) -> Column:
    """Lower-case, then split on runs of non-word characters (ASCII word class).

    Matches Java's ``String.split("\\\\W+")``: a leading run yields one empty
    first token, trailing runs yield none, a non-empty text without any word
    character yields no tokens and an empty text one empty token.
    """
    t = F.lower(_c(text))
    stripped = F.regexp_replace(t, f"[^{WORD_CHARS}]+$", "")
    return (F.when(t == "", F.array(F.lit("")))
             .when(~t.rlike(f"[{WORD_CHARS}]"), F.array().cast("array<string>"))
             .otherwise(F.split(stripped, f"[^{WORD_CHARS}]+", -1)))


def words_per_message(text, trim: bool = True) -> Column:
    """Pieces left after collapsing runs of space, comma, period, tab and newline.

    Each run becomes one space; with ``trim`` the outer spaces are removed
    before splitting. An empty result counts as one word, a null text has none. CR is not a separator.
    """
    collapsed = F.regexp_replace(_c(text), "[ ,.\t\n]+", " ")
    if trim:
        collapsed = F.trim(collapsed)
    return F.when(_c(text).isNull(), 0).otherwise(F.size(F.split(collapsed, " ", -1))).cast("int")


def digits_only(text) -> Column:
    """The ASCII digits of a text with leading zeros removed, ``'0'`` if none.

    The result is text, so numbers of any length are kept exactly.
    """
    digits = F.regexp_replace(F.regexp_replace(_c(text), "[^0-9]", ""), "^0+", "")
    return F.when(_c(text).isNull(), F.lit(None)).when(digits == "", F.lit("0")).otherwise(digits)


def split_key_value(line) -> tuple[Column, Column]:
    """(key, rest) of a ``key,rest`` line split at its first comma.

    A line without a comma is both key and rest; ``'k,'`` has rest ``''``.
    """
    parts = F.split(_c(line), ",", 2)
    return F.element_at(parts, 1), F.element_at(parts, -1)


def concat_values(left, right) -> Column:
    """``left,right`` with a missing right side printed as ``null``."""
    return F.concat(_c(left), F.lit(","), F.coalesce(_c(right), F.lit("null")))


def ascii_only(text) -> Column:
    """Delete every code point above U+007F; ASCII (controls included) stays."""
    return F.regexp_replace(_c(text), "[^\\x00-\\x7F]", "")


def starts_with_prefix(text, prefix: str) -> Column:
    """Whether the text begins with exactly ``prefix`` (case-sensitive)."""
    return F.startswith(_c(text), F.lit(prefix))


def after_prefix(text, prefix: str) -> Column:
    """The text following ``prefix`` (1-based substring, code points)."""
    return F.substring(_c(text), len(prefix) + 1, 2_147_483_647)


def code_points(text) -> Column:
    """Length of a text in characters (Unicode code points)."""
    return F.char_length(_c(text)).cast("int")


def has_hashtag(text, tag: str) -> Column:
    """Whether the text carries ``#tag`` as a whole tag, in any letter case.

    Both sides are compared in Unicode lower case, and the character after the
    tag must not be a letter, digit or underscore.
    """
    quoted = "\\Q" + tag.lower().replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return F.lower(_c(text)).rlike("#" + quoted + "(?![\\p{L}\\p{N}_])")
