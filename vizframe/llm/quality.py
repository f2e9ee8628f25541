"""Quality rules as a short-circuit cascade, with built-in column functions only.

A text is rejected by the first rule that it breaks; later rules are not
evaluated for it.  Which rule comes first does not change what is kept, only
the work: a rule's cost is estimated by the functions that it applies to a text,
its share of rejections is measured on a sample, and rules with more rejections
per cost go first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vizframe.llm.tables import one_in, read_corpus, sample_step, saved

WHITE_SPACE = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
SAMPLED_DOCUMENTS = 2000


def without(text: Column, characters: str) -> Column:
    """Length of a text without these characters."""
    return F.length(F.translate(text, characters, ""))


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.filter(F.split(text, "[ \t-\r]+"), lambda w: w != "")


def lines_of(text: Column) -> Column:
    """The lines of a text that have a word."""
    return F.filter(F.split(text, "\n"), lambda line: without(line, WHITE_SPACE) > 0)


def copied_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier one."""
    return F.aggregate(F.array(lines_of(text)), F.lit(0), lambda _, lines: F.size(lines) - F.size(F.array_distinct(lines)))


def symbols(text: Column) -> Column:
    return F.length(text) - without(text, SYMBOLS)


def solid(text: Column, counted: Column | None = None) -> Column:
    """How many characters of a text are no white space, or that number if it was counted before."""
    return without(text, WHITE_SPACE) if counted is None else counted


# A rule takes a text and, if it is known, the number of its solid characters, which is then counted once for all rules.


def too_many_symbols(text: Column, counted: Column | None = None) -> Column:
    return symbols(text) * 20 > solid(text, counted)


def mostly_capitals(text: Column, counted: Column | None = None) -> Column:
    return (F.length(text) - without(text, CAPITALS)) * 2 > solid(text, counted)


def mostly_marks(text: Column, counted: Column | None = None) -> Column:
    return (F.length(text) - without(text, "0123456789!?.,;:-_=+/()[]{}\"'")) * 2 > solid(text, counted)


def mostly_copied_lines(text: Column, counted: Column | None = None) -> Column:
    return copied_lines(text) * 10 > F.size(lines_of(text)) * 3


def odd_word_lengths(text: Column, counted: Column | None = None) -> Column:
    """Words of less than two or more than twenty characters on average."""
    words, characters = F.size(words_of(text)), solid(text, counted)
    return (characters < 2 * words) | (characters > 20 * words)


RULES = {
    "too_many_symbols": too_many_symbols,
    "mostly_capitals": mostly_capitals,
    "mostly_marks": mostly_marks,
    "mostly_copied_lines": mostly_copied_lines,
    "odd_word_lengths": odd_word_lengths,
}


def cost(rule: Column) -> int:
    """How many functions a rule applies; a measured time would order the rules differently in each run."""
    return len(re.findall(r"\w\(", str(rule)))


def order_rules(docs: DataFrame, rules: dict = RULES, sampled: int = SAMPLED_DOCUMENTS) -> list[str]:
    """Names of the rules by falling rejections per cost, counted on about `sampled` documents (doc_id, text)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sample = docs.where(one_in(F.col("doc_id"), sample_step(docs.count(), sampled)))
    rejected = sample.agg(*[F.count_if(rule(text)).alias(name) for name, rule in rules.items()]).first()
    return sorted(rules, key=lambda name: (-rejected[name] / cost(rules[name](text)), name))


def rejected_by(text: Column, order: list[str], rules: dict = RULES, counted: Column | None = None) -> Column:
    """The first rule that rejects the text, null if none does; `counted` is the number of its solid characters."""
    verdict = F.when(rules[order[0]](text, counted), order[0])
    for name in order[1:]:
        verdict = verdict.when(rules[name](text, counted), name)
    return verdict


def with_measures(docs: DataFrame) -> DataFrame:
    """doc_id, text, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of documents (doc_id, text).

    n_repeat_words counts the words within windows of eight words that are in
    the text at least twice.  Windows are compared by 64-bit hashes.  A missing
    text has no words.  Every row gives a row.  Other columns are left out.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Each step is a projection of its own: later steps use its columns for every element.
    hashed = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    count = F.size("words")
    windows = F.transform(F.sequence(F.lit(0), count - WINDOW_WORDS), lambda i: F.xxhash64(
        *[F.get(F.col("words"), i + k) for k in range(WINDOW_WORDS)]))
    found = hashed.select("doc_id", "text", count.cast("long").alias("n_words"),
                          F.when(count > WINDOW_WORDS, windows).alias("windows"))
    # Few texts repeat a window; only theirs are sorted, so that equal ones become neighbours.
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = found.select("doc_id", "text", "n_words", F.when(repeats, placed).alias("placed"))
    same = lambda x, i: ((x["hash"] == F.get(F.col("placed"), i - 1)["hash"])
                         | F.coalesce(x["hash"] == F.get(F.col("placed"), i + 1)["hash"], F.lit(False)))
    repeated = ordered.select("doc_id", "text", "n_words", F.array_sort(F.transform(
        F.filter("placed", lambda x, i: F.coalesce(same(x, i), F.get(F.col("placed"), i + 1)["hash"] == x["hash"])),
        lambda x: x["at"])).alias("places"))
    # Windows that overlap share words: each adds those up to the next one.
    start = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("words"))
    covered = F.aggregate("places", start, lambda state, at: F.struct(
        at.alias("last"), (state["words"] + F.least(at - state["last"], F.lit(WINDOW_WORDS))).alias("words")),
        lambda state: state["words"])
    own = F.col("text")
    return repeated.select(
        "doc_id", "text", "n_words", without(own, WHITE_SPACE).cast("long").alias("word_chars"),
        symbols(own).cast("long").alias("n_symbols"), copied_lines(own).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's text, whether it fails the basic limits, and whether it is kept.

    The result is saved: Spark would repeat all measures inside a filter on it.
    """
    docs = read_corpus(spark, folder).select("doc_id", "text")
    order = order_rules(docs)
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT))
    judged = with_measures(docs).withColumn("base_failed", failed).withColumn(
        "rejected_by", F.when(~F.col("base_failed"), rejected_by(F.col("text"), order, counted=F.col("word_chars"))))
    return saved(judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"), "rejected_by"), "quality")
