"""Quality rules for texts, tried in the order that rejects most documents per second.

Everything is a column expression.  A word is a run of characters other than space,
tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 2000
REPEATS = 20
SHORTEST = 0.002


class Rule(NamedTuple):
    """A named condition over a document's columns that rejects it; null does not reject."""

    name: str
    rejects: Column


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, with `value` worked out once however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """All words of a text, in order; none for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), BLANKS, " " * len(BLANKS))
    return F.filter(F.split(spaced, " "), lambda word: word != "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of a text are among `characters`."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of `width` words that occurs twice or more in the text.

    Windows are sorted by a 64-bit hash, which puts equal ones side by side; the starts of those
    that have an equal neighbour then cover `width` words each, less what the next one covers.
    """
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, *(F.get(words, i + k) for k in range(1, width))).alias("hash"), i.alias("at")),
    )
    starts = bind(
        F.sort_array(windows),
        lambda ordered: F.transform(
            F.filter(
                ordered,
                lambda x, k: (x["hash"] == F.get(ordered, k - 1)["hash"]) | (x["hash"] == F.get(ordered, k + 1)["hash"]),
            ),
            lambda x: x["at"],
        ),
    )
    covered = bind(
        F.sort_array(starts),
        lambda at: F.aggregate(
            F.transform(at, lambda x, k: F.least(F.lit(width), F.coalesce(F.get(at, k + 1) - x, F.lit(width))).cast("long")),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        ),
    )
    return covered


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Doc_id, text and its words with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Null counts as the empty text, for which all of them are 0.  Duplicate lines are those with a
    word that equal an earlier line of the text.  What only one rule needs is left to that rule.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    from_words = bind(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_words(words).alias("n_repeat_words"),
            words.alias("words"),
        ),
    )
    counted = docs.select(
        "doc_id",
        text.alias("text"),
        from_words.alias("from_words"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).alias("n_symbols"),
        bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
    )
    return counted.select("doc_id", "text", "from_words.*", "word_chars", "n_symbols", "n_dup_lines")


def text_rules() -> list[Rule]:
    """Rules over `with_text_counts`: signs of markup, shouting, boilerplate, word lists and broken text."""
    n = F.col("n_words")
    expected = F.sqrt(n) * F.least(F.sqrt(n), F.lit(30))  # a text's vocabulary grows ever more slowly
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * n),
        Rule("exclamations", count_of(F.col("text"), "!") > 0.3 * n),
        Rule("repeated_lines", F.col("n_dup_lines") > 0.4 * F.size(F.split("text", "\n"))),
        Rule("few_distinct_words", F.size(F.array_distinct("words")) < 0.3 * expected),
        Rule("word_length", ~F.col("word_chars").between(2 * n, 15 * n)),
        Rule("no_letters", ~F.rlike("text", F.lit(r"\p{L}"))),
    ]


def sampled(docs: DataFrame, rows: int = SAMPLE_ROWS, seed: int = 11) -> DataFrame:
    """About `rows` rows from all over `docs`; all of them where there are no more."""
    total = docs.count()
    return docs if total <= rows else docs.sample(rows / total, seed)


def seconds_of(sample: DataFrame, value: Column) -> float:
    """The shorter of two times that `value` takes over all rows of a sample, each row `REPEATS` times, and the job around it."""
    repeated = sample.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))
    times = []
    for _ in range(2):
        began = time.perf_counter()
        repeated.agg(F.count(F.when(value, 1))).first()
        times.append(time.perf_counter() - began)
    return min(times)


def order_rules(sample: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """The rules by falling share of rejected documents per second of evaluation, both measured on `sample`.

    A rule's time is what it adds to a job that evaluates nothing.  The sample sets only the order, and so the
    cost: a document passes if no rule rejects it, in any order.
    """
    sample = sample.cache()
    try:
        shares = sample.agg(F.count("*"), *(F.avg(F.when(rule.rejects, 1).otherwise(0)) for rule in rules)).first()[1:]
        idle = seconds_of(sample, F.col("turn") < 0)
        costs = [max(SHORTEST, seconds_of(sample, rule.rejects) - idle) for rule in rules]
    finally:
        sample.unpersist()
    ranked = sorted(zip(shares, costs, rules, strict=True), key=lambda x: -(x[0] or 0.0) / x[1])
    return [rule for _, _, rule in ranked]


def failed_rule(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects a row, or null; later rules are not evaluated then."""
    first = F.lit(None).cast("string")
    for rule in reversed(rules):
        first = F.when(rule.rejects, F.lit(rule.name)).otherwise(first)
    return first


def judge_texts(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document: base_failed, kept and the failed_rule of those the cascade rejects.

    `docs` has doc_id and text; other columns are ignored and repeated rows are judged each for
    itself.  Documents of under 50 words, or with more than half of their words in repeated
    three-word windows, fail before the cascade; so do null and empty texts.  Where several rules reject a
    document, failed_rule names the one that was tried first, which measured times decide.
    """
    counted = with_text_counts(docs)
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rules = order_rules(with_text_counts(sampled(docs.select("doc_id", "text"))).where(~base), text_rules())
    judged = counted.withColumn("base_failed", base).withColumn(
        "failed_rule", F.when(~F.col("base_failed"), failed_rule(rules))
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"), "failed_rule",
    )
