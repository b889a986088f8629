"""Keep or reject documents by rules that may be wrong.

Each rule votes good or bad, or abstains. Expectation-maximisation over the
counts of vote patterns estimates how often each rule votes how for good and
for bad documents, without labels. A document is kept if, given its votes, it
is more likely good than bad. Everything is DataFrame expressions.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8  # words that count as repeated together
BLOCK = 200  # words among which distinct ones are counted, so that long texts aren't held to have fewer
SYMBOLS = "#*$%&|<>"
GOOD, BAD, ABSTAIN = 1, 0, 2


class Rule(NamedTuple):
    """Votes good up to one value of a measure and bad from another, and abstains between."""

    name: str
    measure: str
    good_up_to: float
    bad_from: float


#: Shares of a document's words, characters or lines that speak against it.
RULES = [
    Rule("symbols", "n_symbols / greatest(n_words, 1)", 0.02, 0.1),
    Rule("symbol_share", "n_symbols / greatest(word_chars, 1)", 0.01, 0.05),
    Rule("marked_words", "n_marked / greatest(n_words, 1)", 0.02, 0.1),
    Rule("repeated_words", "n_repeat_words / greatest(n_words, 1)", 0.05, 0.2),
    Rule("few_distinct_words", "1 - n_distinct_words / greatest(n_words, 1)", 0.55, 0.8),
    Rule("capitals", "n_capitals / greatest(word_chars, 1)", 0.15, 0.4),
    Rule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", 0.1, 0.3),
    Rule("odd_word_length", "abs(word_chars / greatest(n_words, 1) - 6)", 3, 6),
    Rule("exclamations", "n_exclamations / greatest(n_words, 1)", 0.05, 0.3),
]


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over each whole text that the rules look at; a null text has no words.

    ``n_words``; ``word_chars``, code points in them; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in runs of eight found twice or more in the text;
    ``n_distinct_words``, the distinct words of each 200 in a row, added up.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    removed = lambda characters: F.length("text") - F.length(F.translate("text", characters, ""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.trim(F.translate(line, "\t\x0b\f\r", ""))) > 0)
    counted = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word)).alias("words"),
        (F.length("text") - removed(" \t\n\x0b\f\r")).cast("long").alias("word_chars"),
        removed(SYMBOLS).cast("long").alias("n_symbols"),
        removed("".join(map(chr, range(65, 91)))).alias("n_capitals"),
        removed("!").alias("n_exclamations"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]+")).alias("n_marked"),
        lines.alias("lines"),
    )
    windows = F.transform(
        F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, F.lit(WINDOW)))
    )
    counted = counted.withColumn("windows", F.when(F.size("words") >= WINDOW, windows).otherwise(F.array().cast("array<long>")))
    # Only texts that repeat a window, which are few, have their windows sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    in_order = F.array_sort(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    counted = counted.withColumn("in_order", F.when(repeats, in_order))
    same = lambda x, i: (x["window"] == F.get("in_order", i + 1)["window"]) | (
        (i > 0) & (x["window"] == F.get("in_order", F.greatest(i - 1, F.lit(0)))["window"])
    )
    again = F.array_sort(F.transform(F.filter("in_order", lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"]))
    counted = counted.withColumn("again", again)
    covered = F.transform("again", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("again", i + 1) - at, F.lit(WINDOW))))
    blocks = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(BLOCK))
    distinct = F.transform(blocks, lambda i: F.size(F.array_distinct(F.slice("words", i, F.lit(BLOCK)))))
    return counted.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.aggregate(distinct, F.lit(0), lambda a, b: a + b).alias("n_distinct_words"),
        F.size("lines").alias("n_lines"),
        "n_capitals",
        "n_exclamations",
        "n_marked",
    )


def vote(rule: Rule) -> Column:
    measure = F.expr(rule.measure)
    return F.when(measure <= rule.good_up_to, GOOD).when(measure >= rule.bad_from, BAD).otherwise(ABSTAIN)


def quality_probability(prior: float, odds: dict[str, list[float]]) -> Column:
    """The probability that a document is good. ``odds`` has, for each rule and vote, how much likelier good documents get it."""
    total = F.lit(math.log(prior / (1 - prior)))
    for rule, ratios in odds.items():
        total = total + F.element_at(F.array(*(F.lit(math.log(x)) for x in ratios)), F.col(rule) + 1)
    return 1 / (1 + F.exp(-total))


def learn_accuracies(patterns: DataFrame, rules: list[str], rounds: int = 50) -> tuple[float, dict[str, list[float]]]:
    """The share of good documents, and for each rule and vote how much likelier a good one gets it.

    ``patterns`` has a column per rule with its vote, and ``n``. Rules look for
    one fault each, so at first a vote for bad is taken to say much and a vote for
    good little. Counts start at one, so no estimate becomes zero or one.
    """
    prior, odds = 0.8, {rule: [1 / 30, 1.4, 1.0] for rule in rules}
    for _ in range(rounds):
        good = F.col("n") * quality_probability(prior, odds)
        cells = {(rule, v): F.col(rule) == v for rule in rules for v in (BAD, GOOD, ABSTAIN)}
        sums = [F.sum(F.when(cell, good).otherwise(0.0)).alias(f"{r}{v}") for (r, v), cell in cells.items()]
        counts = [F.sum(F.when(cell, F.col("n")).otherwise(0)).alias(f"{r}{v}n") for (r, v), cell in cells.items()]
        row = patterns.agg(F.sum(good).alias("good"), F.sum("n").alias("n"), *sums, *counts).first()
        if not row["n"]:
            return prior, odds
        n_good, n_bad = row["good"], row["n"] - row["good"]
        before, prior = prior, (n_good + 1) / (row["n"] + 2)
        odds = {
            r: [(row[f"{r}{v}"] + 1) / (n_good + 3) / ((row[f"{r}{v}n"] - row[f"{r}{v}"] + 1) / (n_bad + 3)) for v in (BAD, GOOD, ABSTAIN)]
            for r in rules
        }
        if abs(prior - before) < 1e-5:
            break
    return prior, odds


def judge_quality(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    Documents with fewer than 20 words, or with over 30% of them in repeated runs,
    fail outright and take no part in the estimates. The others are kept if
    ``quality`` is at least 0.5. Null and empty texts fail; repeated rows are
    judged alike; other columns are ignored.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = stored(text_measures(docs).withColumn("base_failed", failed), "measures")
    names = [rule.name for rule in rules]
    voted = measured.withColumns({rule.name: vote(rule) for rule in rules})
    patterns = stored(voted.where(~F.col("base_failed")).groupBy(*names).agg(F.count("*").alias("n")), "votes")
    quality = quality_probability(*learn_accuracies(patterns.coalesce(1), names))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return voted.select(*columns, (~F.col("base_failed") & (quality >= 0.5)).alias("kept"), F.when(~F.col("base_failed"), quality).alias("quality"))
