"""Document quality: a ledger of rule failures, and policies that read it.

Each rule is evaluated once per document.  The ledger stores its
measurements and one bit per failed rule.  A policy is a versioned mask of
the bits that reject a document, so a new policy, or the question what a
single rule costs, needs no second look at the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.expressions import SPACE, chars_without, let

#: Words in each window that is looked for again in the same text.
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A named condition on a document's measurements under which it fails.

    The rule's place in the rule list is its bit in the ledger.
    """

    name: str
    fails: Callable[[Column], Column]


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document, under a version name."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: tuple[Rule, ...]) -> int:
        return sum(1 << k for k, rule in enumerate(rules) if rule.name in self.rules)


RULES = (
    Rule("few_words", lambda m: m["n_words"] < 10),
    Rule("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["word_chars"]),
    Rule("capitals", lambda m: 10 * m["n_capitals"] > 3 * m["word_chars"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("stutter", lambda m: 5 * m["n_stutter"] > m["n_words"]),
)
BASE = Policy("base", ("few_words", "repeated_windows"))
STRICT = Policy("strict", tuple(rule.name for rule in RULES))


def _covered(starts: Column) -> Column:
    """Words covered by windows that begin at the sorted ``starts``."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("end"))
    return F.aggregate(
        starts, zero,
        lambda acc, at: F.struct(
            (acc["n"] + WINDOW - F.greatest(F.lit(0), acc["end"] - at)).alias("n"),
            (at + WINDOW).alias("end")),
        lambda acc: acc["n"])


def _repeated_starts(windows: Column) -> Column:
    """Places of the window hashes that occur more than once, sorted."""
    placed = F.sort_array(F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))

    def repeats(rows: Column) -> Column:
        again = F.filter(rows, lambda row, k: F.coalesce(
            (F.get(rows, k - 1)["h"] == row["h"]) | (F.get(rows, k + 1)["h"] == row["h"]), F.lit(False)))
        return F.sort_array(F.transform(again, lambda row: row["at"]))

    return let(placed, repeats)


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window found twice or more; windows are compared by a 64-bit hash."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda at: F.xxhash64(*[F.get(words, at + k) for k in range(WINDOW)]))
    repeats = let(windows, lambda all_: F.when(
        F.size(F.array_distinct(all_)) == F.size(all_), F.lit(0).cast("long"))
        .otherwise(_covered(_repeated_starts(all_))))
    return F.when(F.size(words) < WINDOW, F.lit(0).cast("long")).otherwise(repeats)


def _stutter(words: Column) -> Column:
    """Words equal to the word before them."""
    return F.size(F.filter(words, lambda word, at: F.coalesce(F.get(words, at - 1) == word, F.lit(False))))


def measurements(text: Column) -> Column:
    """What the rules read, as one struct.

    Words are runs of characters other than ASCII white space.  A null text
    counts as empty, and all its measurements are zero.  ``n_dup_lines``
    counts lines with a word that equal an earlier line of the text.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    length = F.char_length(text)
    return let(words, lambda w: let(lines, lambda l: F.struct(
        F.size(w).cast("long").alias("n_words"),
        chars_without(text, f"[{SPACE}]+").cast("long").alias("word_chars"),
        (length - chars_without(text, "[#*$%&|<>]+")).cast("long").alias("n_symbols"),
        (F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines"),
        _repeat_words(w).alias("n_repeat_words"),
        F.size(l).cast("long").alias("n_lines"),
        (length - chars_without(text, r"\p{Lu}+")).cast("long").alias("n_capitals"),
        _stutter(w).cast("long").alias("n_stutter"))))


def failures(measured: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The bits of the rules that ``measured`` fails."""
    bits = F.lit(0).cast("long")
    for k, rule in enumerate(rules):
        bits = bits + F.when(rule.fails(measured), F.lit(1 << k)).otherwise(F.lit(0))
    return bits


def ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, every measurement, and ``failures``, the bits of failed rules."""
    entry = let(measurements(F.col("text")), lambda m: F.struct(
        m.alias("measured"), failures(m, rules).alias("failures")))
    return docs.select("doc_id", entry.alias("entry")).select(
        "doc_id", "entry.measured.*", "entry.failures")


def passes(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask(rules))) == 0


def ablations(kept_ledger: DataFrame, policies: tuple[Policy, ...] = (BASE, STRICT),
              rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule of each policy costs: documents that fail it, and that fail it alone.

    Documents are first counted per combination of failure bits, so the
    texts are not read again and one small table answers every policy.
    """
    spark = kept_ledger.sparkSession
    asked = spark.createDataFrame(
        [(p.version, rule.name, p.mask(rules), 1 << k) for p in policies
         for k, rule in enumerate(rules) if rule.name in p.rules],
        "policy string, rule string, mask long, bit long")
    combinations = kept_ledger.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    single = F.col("failures").bitwiseAND(F.col("mask")) == F.col("bit")
    failed = F.col("failures").bitwiseAND(F.col("bit")) != 0
    return combinations.join(F.broadcast(asked), failed).groupBy("policy", "rule").agg(
        F.sum("n").alias("n_failed"), F.coalesce(F.sum(F.when(single, F.col("n"))), F.lit(0)).alias("n_only"))


def judged_documents(docs: DataFrame) -> DataFrame:
    """The ledger with the verdicts of the base and the strict policy as ``base_failed`` and ``kept``.

    A null text counts as empty, and repeated rows are each judged.
    """
    return ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(STRICT).alias("kept"), "failures")


def good_documents(docs: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """The rows of ``docs`` that ``policy`` keeps, with their columns unchanged.

    A null text counts as empty, and repeated rows share their fate.
    """
    bits = let(measurements(F.col("text")), failures)
    return docs.where(bits.bitwiseAND(F.lit(policy.mask(RULES))) == 0)
