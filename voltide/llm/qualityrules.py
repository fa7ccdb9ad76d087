"""Quality rules over a ledger of failure bits.

Every rule is judged once for every text.  The ledger keeps what was measured and one bit for each rule
that the text fails.  A policy is a named set of rules: it drops the texts that fail any of them.  So
policies can be changed, compared and taken apart from the ledger alone, without reading a text again.
(The rules follow J. Rae et al., Scaling Language Models: Methods, Analysis and Insights, 2021.)

All of it consists of Spark's own functions, and building the ledger needs no exchange.  A text's words
stand in one array while it is measured, so memory follows the longest text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = r"[ \t-\r]+"


@dataclass(frozen=True)
class Rule:
    """A text fails when ``fails``, a condition over the measurements, holds."""

    name: str
    fails: str


#: A rule's place is its bit: add new ones at the end, and never reuse a place.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("words_without_letters", "100 * n_plain_words < 80 * n_words"),
    Rule("marks", "100 * n_marks > 20 * word_chars"),
)


@dataclass(frozen=True)
class Policy:
    """A version of what to keep: texts that fail none of the named rules."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: tuple[Rule, ...] = RULES) -> int:
        """The bits of the policy's rules."""
        places = {r.name: 1 << i for i, r in enumerate(rules)}
        return sum(places[name] for name in set(self.rules))


#: Length and repetition only.
BASE = Policy("base", ("few_words", "repeated_words"))
#: All rules.
STRICT = Policy("strict", tuple(r.name for r in RULES))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, also where it is read inside a loop over an array."""
    return F.transform(F.array(value), use)[0]


def _repeated(words: Column) -> Column:
    """How many words stand in a window of three that occurs more than once."""
    def same(a: Column, b: Column) -> Column:
        return (a["a"] == b["a"]) & (a["b"] == b["b"]) & (a["c"] == b["c"])

    def covered(windows: Column) -> Column:
        again = F.filter(windows, lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1)))
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(F.sort_array(F.transform(again, lambda x: x["at"])), start,
                           lambda s, at: F.struct((s["n"] + F.least(F.lit(3), at - s["last"])).alias("n"), at.alias("last")),
                           lambda s: s["n"])

    places = F.sequence(F.lit(0), F.size(words) - 3)
    windows = F.transform(places, lambda i: F.struct(words[i].alias("a"), words[i + 1].alias("b"), words[i + 2].alias("c"), i.alias("at")))
    hashes = F.transform(places, lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    # Most texts repeat nothing, which hashes tell sooner than a sort.
    repeats_none = _with(hashes, lambda h: F.size(F.array_distinct(h)) == F.size(h))
    return F.when(F.size(words) < 3, 0).when(repeats_none, 0).otherwise(_with(F.sort_array(windows), covered))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with what its text measures, as struct ``measures`` of long values.

    ``n_words``: runs of characters other than ASCII white space.  ``word_chars``: characters in them.
    ``n_symbols``: characters of ``#*$%&|<>``.  ``n_marks``: characters in words that are neither letters,
    digits nor accents.  ``n_plain_words``: words with a letter.  ``n_lines``: lines with a word.
    ``n_dup_lines``: those equal to an earlier line.  ``n_repeat_words``: words in three-word windows that occur more
    than once.  NULL counts as an empty text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def of_text(words: Column, lines: Column, marks: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.char_length(F.array_join(words, "")),
            "n_symbols": F.char_length(marks) - F.char_length(F.translate(marks, "#*$%&|<>", "")),
            "n_marks": F.char_length(marks),
            "n_plain_words": F.size(F.filter(words, lambda w: w.rlike(r"\p{L}"))),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated(words),
        }
        return F.struct(*(v.cast("long").alias(name) for name, v in values.items()))

    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    words = F.array_remove(F.split(whole, _SPACES), "")
    marks = F.regexp_replace(whole, r"[\p{L}\p{M}\p{N} \t-\r]+", "")
    return docs.withColumn("measures", _with(words, lambda w: _with(lines, lambda l: _with(marks, lambda m: of_text(w, l, m)))))


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: key, the measurements, and long ``failed`` with a bit for each failed rule.

    Repeated rows and NULL keys are kept as they are; other columns are left out, so their names can't clash.
    """
    if len(rules) > 63:
        raise ValueError("a ledger has room for 63 rules")
    found = measured(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text").select("key", "measures.*")
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(rules)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return found.withColumn("failed", failed).withColumnRenamed("key", key)


def passes(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger row passes the policy."""
    return F.col("failed").bitwiseAND(policy.mask(rules)) == 0


def ablation(entries: DataFrame, policies: list[Policy], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule of each policy does: rows (version, rule, failing, only_by_rule, words_only_by_rule, dropped).

    ``failing`` texts fail the rule, ``only_by_rule`` of them no other of the policy: so many more would stay
    without it.  ``dropped`` is what the whole policy drops.  Texts are first counted by their bits.
    """
    places = {r.name: 1 << i for i, r in enumerate(rules)}
    cases = [F.struct(F.lit(p.version).alias("version"), F.lit(name).alias("rule"), F.lit(places[name]).cast("long").alias("bit"),
                      F.lit(p.mask(rules)).cast("long").alias("mask")) for p in policies for name in sorted(set(p.rules))]
    counted = entries.groupBy("failed").agg(F.count(F.lit(1)).alias("n"), F.sum("n_words").alias("words"))
    return (counted.select("failed", "n", "words", F.inline(F.array(*cases)))
            .groupBy("version", "rule").agg(
                F.expr("sum(if(failed & bit != 0, n, 0))").alias("failing"),
                F.expr("sum(if(failed & mask = bit, n, 0))").alias("only_by_rule"),
                F.expr("sum(if(failed & mask = bit, words, 0))").alias("words_only_by_rule"),
                F.expr("sum(if(failed & mask != 0, n, 0))").alias("dropped")))
