"""Finding secrets in texts, with built-in column functions only.

Three kinds have a known form: values assigned to a name such as password,
access keys, and long hexadecimal strings.  A fourth kind, entropy, is any
other long string of key characters that looks random: a window slides over
the string, and the Shannon entropy within it is kept up to date from the
counts of the character that enters and the one that leaves.  Each character
class has its own limit.  An allow-list suppresses strings that are known to be
harmless: numbers, dates, identifiers of a known form, and samples.  Words, also
joined ones as in paths and names, are told from random letters by their pairs of
letters, most of which are common in European languages.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vizframe.llm.tables import read_corpus

ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_VALUE = 8
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
# The first pattern that a string matches is its character class.  Beside it, the bits per character that about 99 of
# 100 random strings of that class reach in a single window.
CLASS_BITS = (
    ("^[0-9a-fA-F]+$", 2.85),
    ("^[^0-9]+$", 3.2),
    ("^[^A-Z]+$", 3.35),
    ("^[^a-z]+$", 3.3),
    ("", 3.6),
)
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
    r"|(?i)example|sample|placeholder|abcdef|012345|123456"
)
# Neighbours of which one is a letter at least, and those that are common within words.
PAIR = "(?=[A-Za-z][A-Za-z0-9]|[0-9][A-Za-z])"
COMMON_PAIR = (
    "(?i)(?=a[bcdgilmnprstuvy]|b[aeiloru]|c[aehiklotu]|d[aeiorsu]|e[acdeilmnprstuvx]|f[aefioru]|g[aehiloru]|h[aeiort]"
    "|i[acdefglmnorstvz]|j[aeou]|k[aeit]|l[adeiloty]|m[abeimopu]|n[acdegiostu]|o[bcdfgilmnoprstuvw]|p[aehiloprt]|qu"
    "|r[acdeikmnorstuy]|s[acehiopstu]|t[aehiorstuy]|u[bcegilmnprst]|v[aeio]|w[aeiho]|x[pt]|y[os]|z[aeu])"
)
# Words have at most this share of uncommon pairs; fewer than FEW_PAIRS say nothing, as in numbers with a short prefix.
UNCOMMON_SHARE = 0.4
FEW_PAIRS = 4
MASK = "[SECRET]"
SPAN = "array<struct<start: int, kind: int, end: int>>"


def located(text: Column, pattern: str, matches: Column, wanted: Column, kind: int) -> Column:
    """Spans of those matches of a pattern for which `wanted` (an array of booleans beside `matches`) is true.

    The texts between the matches and the matches themselves add up to the places.
    """
    gaps = F.transform(F.slice(F.split(text, pattern), 1, F.size(matches)), lambda gap: F.length(gap))
    steps = F.arrays_zip(gaps.alias("gap"), F.transform(matches, lambda m: F.length(m)).alias("own"), wanted.alias("ok"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def step(state: Column, item: Column) -> Column:
        begin = state["at"] + item["gap"]
        end = begin + item["own"]
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(item["ok"], F.array_append(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    found = F.aggregate(steps, start, step, lambda state: state["found"])
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(SPAN))


def highest_entropy(string: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any WINDOW characters in a row."""

    def change(character: Column, within: Column) -> Column:
        """What one of the equal characters within a window adds to the sum of count * log2(count)."""
        count = F.length(within) - F.length(F.replace(within, character, F.lit("")))
        return F.when(count > 1, count * F.log2(count.cast("double")) - (count - 1) * F.log2(
            F.greatest(count - 1, F.lit(1)).cast("double"))).otherwise(0.0)

    def step(state: Column, character: Column) -> Column:
        recent = state["recent"]
        full = F.length(recent) == WINDOW
        now = F.concat(F.when(full, F.substring(recent, 2, WINDOW)).otherwise(recent), character)
        total = (state["sum"] - F.when(full, change(F.left(recent, F.lit(1)), recent)).otherwise(0.0)
                 + change(character, now))
        bits = F.when(F.length(now) == WINDOW, math.log2(WINDOW) - total / WINDOW).otherwise(0.0)
        return F.struct(now.alias("recent"), total.alias("sum"), F.greatest(state["most"], bits).alias("most"))

    start = F.struct(F.lit("").alias("recent"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("most"))
    # Each step sees one character and the window before it, so the time grows with the length of the string only.
    characters = F.filter(F.split(string, ""), lambda c: c != "")
    return F.aggregate(characters, start, step, lambda state: state["most"])


def made_of_words(string: Column) -> Column:
    """Whether the letters of a string look like words, or are too few to tell."""
    pairs = F.regexp_count(string, F.lit(PAIR))
    uncommon = pairs - F.regexp_count(string, F.lit(COMMON_PAIR))
    return (uncommon < FEW_PAIRS) | (uncommon <= UNCOMMON_SHARE * pairs)


def looks_random(string: Column) -> Column:
    """Whether a candidate string is as random as its character class can be, and neither words nor on the allow-list."""
    limit = F.coalesce(*[F.when(string.rlike(pattern), bits) for pattern, bits in CLASS_BITS])
    return F.when(string.rlike(ALLOWED) | made_of_words(string), False).otherwise(highest_entropy(string) >= limit)


def blanked(text: Column, spans: Column) -> Column:
    """The text with a space in place of each character within the spans, which are in the order of their starts."""

    def step(state: Column, span: Column) -> Column:
        at, begin, end = state["at"], span["start"], span["end"]
        gap = F.substring(text, at + 1, F.greatest(begin - at, F.lit(0)))
        spaces = F.repeat(F.lit(" "), F.greatest(end - F.greatest(at, begin), F.lit(0)))
        return F.struct(F.greatest(at, end).alias("at"), F.concat(state["out"], gap, spaces).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(spans, start, step, lambda state: F.concat(
        state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def with_secrets(docs: DataFrame, name: str = "secrets") -> DataFrame:
    """docs and a column `name`: the spans of all secrets in `text`, by start, then kind.

    A span has start, kind (place in KINDS) and end, in characters; end is
    exclusive.  Entropy counts only in what secrets of a known form leave of a
    string, so a key that is joined to one is found too.  A missing or empty text has no spans.  Every row
    is kept, with all its columns; a column that is already called `name` is replaced.

    Save the result before filtering by its spans: Spark would move the filter,
    and with it a second search, below the first one.
    """
    every = [lambda _: F.lit(True)] * 2
    # Each step is a projection of its own, as later ones use its columns more than once.
    rows = docs.drop(name).select(F.struct("*").alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    patterns = (ASSIGNED, ACCESS_KEY, HEXADECIMAL)
    matched = rows.select("row", "text", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k)
                                           for k, p in zip(KINDS, patterns)])
    long_values = F.transform(F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(2)),
                              lambda v: F.length(v) >= ASSIGNED_VALUE)
    wanted = [long_values, *[F.transform(k, each) for k, each in zip(KINDS[1:3], every)]]
    known = matched.select("row", "text", F.array_sort(F.concat(*[
        located(F.col("text"), p, F.col(k), w, i) for i, (k, p, w) in enumerate(zip(KINDS, patterns, wanted))])).alias("known"))
    left = known.select("row", "known", blanked(F.col("text"), F.col("known")).alias("text"))
    strings = left.select("row", "known", "text", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("strings"))
    others = located(F.col("text"), CANDIDATE, F.col("strings"), F.transform("strings", looks_random), 3)
    return strings.select("row", "known", others.alias("others")).select(
        "row.*", F.array_sort(F.concat("known", "others")).alias(name))


def described(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with MASK in place of each span, and of each run of overlapping spans."""

    def step(state: Column, span: Column) -> Column:
        at, begin = state["at"], span["start"]
        out = F.when(begin >= at, F.concat(state["out"], F.substring(text, at + 1, begin - at), F.lit(MASK)))
        return F.struct(F.greatest(at, span["end"]).alias("at"), out.otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(spans, start, step, lambda state: F.concat(
        state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each known form every document holds, and where all its secrets are."""
    found = with_secrets(read_corpus(spark, folder).select("doc_id", "text")).select(
        "doc_id", "secrets", F.filter("secrets", lambda s: s["kind"] < 3).alias("known"))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.transform(kinds, lambda k: k == i), False)).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(described(F.col("known")), 256).alias("base_sha256"),
                        described(F.col("secrets")).alias("spans"))
