"""Measurements against a plain count, and policies against their rules."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter

from rows import ODD, documents, prose
from voltide.llm import qualityrules
from voltide.llm.qualityrules import BASE, RULES, STRICT, Policy


def counted(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_marks": sum(unicodedata.category(c)[0] not in "LMN" for w in words for c in w),
            "n_plain_words": sum(any(unicodedata.category(c)[0] == "L" for c in w) for w in words),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


def texts(rng: random.Random) -> list[tuple]:
    line = "a line that comes again"
    made = [prose(rng, rng.randrange(1, 200), rng.choice((3, 20, 4000))) for _ in range(60)]
    made += ["x y " * 3, "x y x y", "a b c", "a b c a b c", "a a a a", f"{line}\n{line}\n other\n\n \n{line} ", "tab\tand\x0bother\x0c\rspaces\x1f here",
             "no break spaces", "😀 ünï<code># 12 $$", "w " * 30_000, prose(rng, 40_000, 4000)]
    return [*enumerate(made, 100), *ODD]


def test_measures_equal_a_plain_count(spark):
    rows = texts(random.Random(1))
    found = qualityrules.ledger(documents(spark, rows)).collect()
    names = list(counted(""))
    assert sorted((r.doc_id or 0, *(r[n] for n in names)) for r in found) == sorted((k or 0, *counted(t).values()) for k, t in rows)
    for r in found:
        failed = {rule.name for i, rule in enumerate(RULES) if r.failed >> i & 1}
        assert ("few_words" in failed) == (r.n_words < 50)
        assert ("repeated_words" in failed) == (100 * r.n_repeat_words > 50 * r.n_words)


def test_policies_and_what_each_rule_does(spark):
    rng = random.Random(2)
    rows = [(k, prose(rng, 80, 4000)) for k in range(10)]
    rows += [(k, prose(rng, 80, 4000).replace("w", "###")) for k in range(10, 13)] + [(13, "short"), (14, "$$ $$"), (15, "say it again " * 20)]
    entries = qualityrules.ledger(documents(spark, rows)).cache()

    def kept(policy: Policy) -> list[int]:
        return sorted(r.doc_id for r in entries.filter(qualityrules.passes(policy)).collect())

    assert kept(STRICT) == list(range(10)) and kept(BASE) == list(range(13)) and kept(Policy("all", ())) == list(range(16))
    policies = [BASE, STRICT, Policy("symbols", ("symbols",))]
    for r in qualityrules.ablation(entries, policies).collect():
        policy = next(p for p in policies if p.version == r.version)
        without = Policy("", tuple(n for n in policy.rules if n != r.rule))
        assert r.failing == 16 - len(kept(Policy("", (r.rule,)))) and r.dropped == 16 - len(kept(policy))
        assert r.only_by_rule == len(kept(without)) - len(kept(policy))


def test_other_columns_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "one two", 5, "m", 7)], "id long, body string, failed int, measures string, n_words int")
    found = qualityrules.ledger(docs, "id", "body")
    assert [(r.id, r.n_words, r.failed & 1) for r in found.collect()] == [(1, 2, 1)]
    assert qualityrules.ledger(docs.limit(0), "id", "body").count() == 0
    assert qualityrules.ablation(found.limit(0), [STRICT]).count() == 0


def test_ledger_runs_without_python_or_exchange(spark, capsys):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    qualityrules.ledger(docs).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
