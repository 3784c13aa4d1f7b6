"""Secrets in texts: known forms, and strings that look random.

Known forms are found by pattern: a value assigned to a credential name, an
access key id, a long lower-case hexadecimal number.  Other candidates are
long unbroken strings; one counts as a secret when some window of it has a
high Shannon entropy for its class of characters.  The entropy moves along
the string by incremental counts: one character enters the window, one
leaves.  Strings on the allow list (no digit, or sample values) are passed
over.

Everything is a projection of the row's own text, so no rows move.  Long
texts are scanned in pieces that cut no secret, so the work grows with their
length alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")
# A run that is too short hides no longer one, so the least length can stand in the pattern.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/=_-]{24,}"
#: A stretch of text that ends where no secret can go on: after a character that none has, or
#: after a space that is not beside an equals sign, a colon or another space.
PIECE = (r"""(?s).{2000,}?(?:[^A-Za-z0-9+/_.=\-"':\x20]|(?<![\x20:=])\x20(?![\x20:=]))|.+""")
KINDS = ("assign", "access", "hex", "entropy")
LEAST_ASSIGNED = 6
#: Bits a character that a window must reach, for hexadecimal strings and for all others.
HEX_BITS, OTHER_BITS = 3.0, 4.0
WINDOW = 24
#: Strings that are passed over: without any digit, or with a run that samples use.
ALLOWED = (r"^[^0-9]*$", r"(?i)example|sample|0123456789|abcdefghij")


def _spans(piece: Column, pattern: str, rank: int) -> Column:
    """Spans of a pattern's matches, from the matches and the text before each."""
    def step(state, pair):
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        pair["hit"].alias("value"))
        # The text after the last match has no match to go with.
        return F.when(pair["hit"].isNull(), state).otherwise(F.struct(
            end.alias("at"), F.array_append(state["spans"], span).alias("spans")))

    none = F.expr("cast(array() as array<struct<start:int, rank:int, end:int, value:string>>)")
    pairs = F.zip_with(F.split(piece, pattern, -1), F.regexp_extract_all(piece, F.lit(pattern),
                                                                         F.lit(0)),
                       lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
                       lambda state: state["spans"])


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any window of an ASCII string.

    With c occurrences of each character, the entropy of w characters is
    log2(w) - sum(c * log2(c)) / w; the sum changes by two terms a step.
    Null if the string is shorter than the window.
    """
    term = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    # The same string, late by a window, tells which character leaves; NUL stands for none.
    late = F.left(F.concat(F.repeat(F.lit("\0"), F.lit(window)), value), F.length(value))
    moves = F.zip_with(F.split(value, ""), F.split(late, ""), lambda a, b: F.struct(
        F.ascii(a).alias("enters"), F.ascii(b).alias("leaves")))

    # A string holds the count of each code at its place: cheap to change a character at a time.
    def count(state, code):
        return F.ascii(F.substring(state["counts"], code + 1, F.lit(1)))

    def changed(counts, code, to):
        return F.overlay(counts, F.char(to), code + 1, F.lit(1))

    def step(state, move):
        enters, leaves = move["enters"], move["leaves"]
        more, less = count(state, enters), count(state, leaves)
        grown = changed(state["counts"], enters, more + 1)
        total = state["total"] + F.get(term, more + 1) - F.get(term, more)
        same = enters == leaves
        full = leaves > 0
        total = F.when(same, state["total"]).when(
            full, total + F.get(term, less - 1) - F.get(term, less)).otherwise(total)
        counts = F.when(same, state["counts"]).when(
            full, changed(grown, leaves, less - 1)).otherwise(grown)
        return F.struct((state["seen"] + 1).alias("seen"), counts.alias("counts"),
                        total.alias("total"), F.when(state["seen"] >= window - 1, F.least(
                            state["least"], total)).alias("least"))

    start = F.struct(F.lit(0).alias("seen"), F.repeat(F.lit("\0"), F.lit(128)).alias("counts"),
                     F.lit(0.0).alias("total"), F.lit(None).cast("double").alias("least"))
    return F.aggregate(moves, start, step,
                       lambda state: F.lit(math.log2(window)) - state["least"] / window)


def looks_random(value: Column) -> Column:
    """Whether a candidate string is off the allow list and has a window of high entropy."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    bits = F.when(value.rlike("^[0-9A-Fa-f]+$"), HEX_BITS).otherwise(OTHER_BITS)
    return F.when(allowed, False).otherwise(window_entropy(value) >= bits)


def secret_spans(documents: DataFrame) -> DataFrame:
    """Secrets of each document: doc_id and ``spans``, in order of start and kind.

    A span has start, rank (place of its kind in KINDS), end and value;
    positions count code points and the end is exclusive.  Null and empty
    texts have none.  Each row is scanned alone: repeated rows give repeated
    results, other columns are ignored.
    """
    pieces = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(PIECE), F.lit(0))

    def scan(piece):
        assigned = F.filter(_spans(piece, ASSIGNED, 0), lambda s: F.length(
            F.regexp_extract(s["value"], ASSIGNED, 2)) >= LEAST_ASSIGNED)
        return F.struct(
            F.length(piece).alias("length"),
            F.concat(assigned, _spans(piece, ACCESS_KEY, 1), _spans(piece, HEX_RUN, 2))
            .alias("known"), _spans(piece, CANDIDATE, 3).alias("others"))

    def choose(found):
        random = F.filter(found["others"], lambda s: ~F.exists(
            found["known"], lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
            & looks_random(s["value"]))
        return F.struct(found["length"].alias("length"),
                        F.array_sort(F.concat(found["known"], random)).alias("spans"))

    def place(state, found):
        moved = F.transform(found["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), s["rank"].alias("rank"),
            (s["end"] + state["at"]).alias("end"), s["value"].alias("value")))
        return F.struct((state["at"] + found["length"]).alias("at"),
                        F.when(F.size(moved) > 0, F.array_append(state["spans"], moved))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.expr("cast(array() as array<array<struct<start:int, rank:int, end:int, "
                  "value:string>>>)")
    return documents.select("doc_id", F.aggregate(
        F.transform(F.transform(pieces, scan), choose),
        F.struct(F.lit(0).alias("at"), none.alias("spans")), place,
        lambda state: F.flatten(state["spans"])).alias("spans"))


def span_report(spans: DataFrame) -> DataFrame:
    """Counts of each known kind, a digest of their spans, and all spans as text."""
    def listed(column):
        names = F.array(*[F.lit(k) for k in KINDS])
        return F.concat_ws(",", F.transform(column, lambda s: F.concat_ws(
            ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))))

    def count(rank):
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")

    known = F.filter("spans", lambda s: s["rank"] < 3)
    return spans.select(
        "doc_id", *[count(k).alias(f"n_{KINDS[k]}") for k in range(4)],
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
