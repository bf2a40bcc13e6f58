"""Line-level text expressions: tokens, declaration fragments, version labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, decimal digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{Nd}_]+"

# For searching, a Han character is a token of its own, as no spaces part words there.
SEARCH_TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{Nd}_&&[^\p{IsHan}]]+"

# A declaration fragment: optional leading spaces/tabs, the word "public"
# (case-sensitive), one or more spaces, a type name of letters and digits,
# then nothing but white space (a trailing carriage return included).
DECLARATION_PATTERN = r"^[ \t]*public +([\p{L}\p{Nd}]+)[ \t\r\n\f\x0B]*\z"

# A version label: optional v/V, then two or more dot-separated runs of ASCII
# digits, not preceded by a letter, a digit or a dot.  Greedy, so maximal.
VERSION_LABEL_PATTERN = r"(?<![\p{L}\p{Nd}.])[vV]?[0-9]+(?:\.[0-9]+)+"


def simple_lower(text: Column) -> Column:
    """Lower case with exactly one character for each.

    Full case mapping turns a dotted capital I into two characters and a capital
    sigma at the end of a word into the final form.
    """
    return F.lower(F.translate(text, "İΣ", "iσ"))


def tokens(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Array of lower-cased tokens of ``text``, in order, repeats kept."""
    return F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), simple_lower)


def declared_type(text: Column) -> Column:
    """Lower-cased type name of a declaration fragment, null if not one."""
    name = F.regexp_extract(text, DECLARATION_PATTERN, 1)
    return F.when(text.rlike(DECLARATION_PATTERN), simple_lower(name))


def strip_one_cr(text: Column) -> Column:
    """``text`` without one trailing carriage return."""
    return F.regexp_replace(text, "\r\\z", "")


def labels_with_positions(message: Column) -> Column:
    """Array of ``struct(position, raw_label)`` for each version label in order.

    Positions are 1-based code-point offsets.  The message is split on the same
    pattern the labels are extracted with, so the text before match ``i`` is the
    first ``i`` pieces plus the first ``i - 1`` matches.
    """
    matches = F.regexp_extract_all(message, F.lit(VERSION_LABEL_PATTERN), 0)
    pieces = F.split(message, VERSION_LABEL_PATTERN, -1)
    piece_len = F.transform(pieces, F.length)
    match_len = F.transform(matches, F.length)

    def position(m, i):
        before = F.aggregate(F.slice(piece_len, 1, i + 1), F.lit(0), lambda a, x: a + x)
        earlier = F.aggregate(F.slice(match_len, 1, i), F.lit(0), lambda a, x: a + x)
        return F.struct((before + earlier + 1).alias("position"), m.alias("raw_label"))

    return F.transform(matches, position)
