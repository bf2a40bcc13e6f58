"""Find credentials in texts, with column functions only.

Three patterns find what is written like a secret: a value assigned to a telling
name, an access key id and a long hexadecimal string.  A second search looks at
every other long string of key-like characters and reports the stretches whose
characters are as evenly spread as in a random key.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# kind: (pattern, group that must reach the length, least length).  A run of
# characters is always matched whole, so two patterns can ask for the length
# themselves; a short assignment, though, hides what overlaps it.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

BLOCK = 256  # array elements combined at a time
PIECE = 4096  # characters
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Character class: (characters, least entropy in bits of a window that looks random).
# Of random windows about one in 200 stays below the limit.  Only strings with signs
# must reach more, as dated names and paths come close to random ones.
CLASSES = {
    "hex": ("0123456789abcdef", 2.8),
    "one_case": ("0123456789abcdefghijklmnopqrstuvwxyz", 3.3),
    "letters": ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 3.55),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=", 3.9),
}
# The runs of a candidate that are measured as each class.
RUNS = {
    "hex": r"[0-9a-f]{20,}|[0-9A-F]{20,}",
    "one_case": r"[0-9a-z]{20,}|[0-9A-Z]{20,}",
    "letters": r"[0-9A-Za-z]{20,}",
    "base64": CANDIDATE,
}
# Strings that are evenly spread and yet no secrets: plain words and names joined
# by signs, paths, numbers, UUIDs and documentation examples.
# Possessive repeats keep the test linear in the string's length.
ALLOWED = (r"^(?:[A-Za-z]++[0-9]{0,4}+(?:[/_=-]++[A-Za-z]*+[0-9]{0,4}+)*+|[0-9+/_=-]++"
           r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|.*EXAMPLE.*)$")

SPAN = "array<struct<start: int, rank: int, kind: string, end: int>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed only once."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array all that come before it combined, 0 for the first.

    An array is copied whenever it grows, so results are gathered in blocks, and
    the work stays near in proportion to the array's length.
    """
    def step(done: Column, value: Column) -> Column:
        return F.concat(done, F.array(combine(F.element_at(done, -1), value)))

    zero = F.array(F.lit(0))
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int")),
                         lambda i: F.aggregate(F.slice(values, i * BLOCK + 1, BLOCK), zero, step))
    return _with(blocks, lambda inner: _with(
        F.aggregate(F.transform(inner, lambda b: F.element_at(b, -1)), zero, step),
        lambda outer: F.flatten(F.transform(inner, lambda b, i: F.transform(
            F.slice(b, 1, F.size(b) - 1), lambda x: combine(F.get(outer, i), x))))))


def _matches(text: Column, pattern: str) -> Column:
    """All leftmost matches as structs of start, end (code points) and the matched string.

    The texts between matches come from splitting; their lengths and those of
    the matches before add up to each start.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.zip_with(found, F.slice(between, 1, F.greatest(F.size(found), F.lit(0))),
                       lambda m, g: F.struct(F.length(g).alias("gap"), F.length(m).alias("size"), m.alias("match")))

    def placed(pair: Column, before: Column) -> Column:
        start = before + pair["gap"]
        return F.struct(start.alias("start"), (start + pair["size"]).alias("end"), pair["match"].alias("match"))

    return _with(pairs, lambda all_: F.zip_with(all_, _running(
        F.transform(all_, lambda p: p["gap"] + p["size"]), lambda a, b: a + b), placed))


def _span(kind: str, rank: int, start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(rank).alias("rank"),
                    F.lit(kind).alias("kind"), end.cast("int").alias("end"))


def pattern_spans(text: Column, kind: str) -> Column:
    """Spans of one of the three patterns; matches that are too short are dropped."""
    pattern, group, least = PATTERNS[kind]
    rank = list(PATTERNS).index(kind)
    long_enough = lambda m: F.length(F.regexp_extract(m["match"], pattern, group)) >= least
    spans = F.transform(F.filter(_matches(text, pattern), long_enough),
                        lambda m: _span(kind, rank, m["start"], m["end"]))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def random_stretch(string: Column, characters: str, least: float) -> Column:
    """Start and end of the windows of ``string`` whose entropy reaches ``least``.

    One pass keeps the count of every character in the window.  A character that
    enters or leaves changes its count by one, and with it the sum of
    n log2 n from which the entropy follows.  Returns the reach from the first
    to the last such window, with start -1 if there is none.
    """
    weight = F.lit([0.0, *(n * math.log2(n) for n in range(1, WINDOW + 2))])
    most = math.log2(WINDOW) - least  # bound of sum / WINDOW
    places = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(characters), c) - 1)
    late = F.concat(F.array_repeat(F.lit(None).cast("int"), WINDOW), places)
    pairs = F.zip_with(places, late, lambda e, l: F.struct(e.alias("enters"), l.alias("leaves")))
    moves = F.transform(F.filter(pairs, lambda p: p["enters"].isNotNull()), lambda p, i: F.struct(
        p["enters"].alias("enters"), p["leaves"].alias("leaves"), (i + 1).alias("end")))

    def step(state: Column, move: Column) -> Column:
        enters, leaves, end = move["enters"], move["leaves"], move["end"]
        more, fewer = F.get(state["counts"], enters), F.get(state["counts"], leaves)
        change = (F.get(weight, more + 1) - F.get(weight, more)
                  + F.coalesce(F.get(weight, fewer - 1) - F.get(weight, fewer), F.lit(0.0)))
        total = state["total"] + F.when(enters.eqNullSafe(leaves), 0.0).otherwise(change)
        even = (end >= WINDOW) & (total / WINDOW <= most + 1e-9)
        counts = F.transform(state["counts"], lambda n, i: F.when(enters.eqNullSafe(leaves), n)
                             .when(i == enters, n + 1).when(i == leaves, n - 1).otherwise(n))
        return F.struct(
            counts.alias("counts"), total.alias("total"),
            F.when(even & (state["first"] < 0), end - WINDOW).otherwise(state["first"]).alias("first"),
            F.when(even, end).otherwise(state["last"]).alias("last"))

    start = F.struct(F.array_repeat(F.lit(0), len(characters)).alias("counts"),
                     F.lit(0.0).alias("total"), F.lit(-1).alias("first"), F.lit(-1).alias("last"))
    return F.aggregate(moves, start, step, lambda state: F.struct(
        state["first"].alias("first"), state["last"].alias("last")))


def entropy_spans(text: Column) -> Column:
    """Evenly spread stretches of long key-like strings that are not on the allow-list.

    Each run of a string is measured as the class of its characters, so a prefix
    or another case does not hide a key.  A string gives one span at most.
    """
    rank = len(PATTERNS)
    doubtful = F.filter(_matches(text, CANDIDATE), lambda m: ~m["match"].rlike(ALLOWED))

    def reaches(string: Column, name: str) -> Column:
        characters, least = CLASSES[name]
        plain = F.lower if characters == characters.lower() else lambda run: run
        runs = F.filter(_matches(string, RUNS[name]), lambda r: ~r["match"].rlike(ALLOWED))
        found = F.transform(runs, lambda r: F.struct(r["start"].alias("at"), random_stretch(
            plain(r["match"]), characters, least).alias("reach")))
        return F.transform(F.filter(found, lambda r: r["reach"]["first"] >= 0), lambda r: F.struct(
            (r["at"] + r["reach"]["first"]).alias("first"), (r["at"] + r["reach"]["last"]).alias("last")))

    found = F.transform(doubtful, lambda m: F.struct(m["start"].alias("start"), F.concat(
        *(reaches(m["match"], name) for name in CLASSES)).alias("reaches")))
    spans = F.transform(F.filter(found, lambda s: F.size(s["reaches"]) > 0), lambda s: _span(
        "entropy", rank, s["start"] + F.array_min(s["reaches"]["first"]),
        s["start"] + F.array_max(s["reaches"]["last"])))
    return F.when(text.rlike(CANDIDATE), spans).otherwise(F.array().cast(SPAN))


def with_secrets(docs: DataFrame, column: str = "secret_spans", text: str = "text") -> DataFrame:
    """Add a column with the spans of all secrets, by start and then kind.

    Each span has start, end (code points, end exclusive), kind and the kind's
    rank.  A null text has none.  Every row is kept with all its columns.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = [*(pattern_spans(whole, kind) for kind in PATTERNS), entropy_spans(whole)]
    return docs.withColumn(column, F.array_sort(F.concat(*spans)))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``.

    Finding a place in a string means reading it from the start, so the text is cut
    into pieces first.
    """
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))

    def result(cut: Column, reach: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            first = F.floor(start / PIECE).cast("int")
            n = F.floor(end / PIECE).cast("int") - first + 1
            return F.substring(F.array_join(F.slice(cut, first + 1, n), ""), start - first * PIECE + 1, end - start)

        kept = F.zip_with(spans, reach, lambda s, at: F.when(s["start"] < at, "").otherwise(
            F.concat(part(at, s["start"]), F.lit(mark))))
        last = F.array_max(spans["end"])
        return F.concat(F.array_join(kept, ""), part(last, F.length(text)))

    clean = _with(pieces, lambda cut: _with(_running(spans["end"], F.greatest),
                                            lambda reach: result(cut, reach)))
    return F.when(F.size(spans) > 0, clean).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
