"""Shared passages that the tests plant, and chains against all subsets."""

from __future__ import annotations

import random
from itertools import combinations

from rows import ODD, documents, prose
from voltide.llm import passages


def test_planted_passages(spark):
    rng = random.Random(8)
    rows = [(k, prose(rng, rng.randrange(100, 400), 5000)) for k in range(100, 160)]
    expected = {}
    for k in range(8):
        part = prose(rng, 60 + 20 * k, 5000).split()
        for i in range(3):
            at = rng.randrange(90)
            words = rows[k * 6 + i][1].split()
            changed = [w if i < 2 or j % 25 != 12 else "changed" for j, w in enumerate(part)]
            words[at:at] = changed
            rows[k * 6 + i] = (rows[k * 6 + i][0], " ".join(words))
            if i:
                expected[100 + k * 6 + i] = (100 + k * 6, at, at + len(part))
    line = prose(rng, 40, 5000)
    rows += [(200 + i, f"{line} {prose(rng, 30, 5000)}") for i in range(5)]  # too short to count
    rows += [(300, rows[59][1].upper()), (301, rows[59][1]), *ODD]
    found = {r.doc_id: r for r in passages.repeated_passages(documents(spark, rows)).collect()}
    assert set(found) == {*expected, 300, 301}
    for k, (other, start, end) in expected.items():
        assert found[k].other_doc_id == other and found[k].equal > 0.9
        # A changed word near the edge may end the passage.
        assert abs(found[k].start - start) <= 3 and abs(found[k].end - end) <= 3
    assert {(found[k].other_doc_id, found[k].start, found[k].equal) for k in (300, 301)} == {(159, 0, 1.0)}


def test_passages_with_other_text_between(spark):
    rng = random.Random(3)
    top, end, copy = prose(rng, 100, 5000), prose(rng, 100, 5000), prose(rng, 400, 5000).split()
    rows = [(k, f"{top} {prose(rng, 200, 5000)} {end}") for k in (10, 11)]
    rows += [(20, " ".join(copy)), (21, " ".join(copy[:200] + prose(rng, 200, 5000).split() + copy[200:]))]
    found = {(r.doc_id, r.other_doc_id, r.start, r.end, r.other_start, r.other_end, r.equal)
             for r in passages.repeated_passages(documents(spark, rows)).collect()}
    assert found == {(11, 10, 0, 100, 0, 100, 1.0), (11, 10, 300, 400, 300, 400, 1.0), (21, 20, 0, 200, 0, 200, 1.0), (21, 20, 400, 600, 200, 400, 1.0)}


def test_passage_whose_halves_stand_in_earlier_documents(spark):
    rng = random.Random(4)
    part = prose(rng, 90, 5000).split()
    held = {1: part[:45], 2: part[45:], 3: part, 4: part}
    rows = [(k, " ".join([prose(rng, 70, 5000), *p, prose(rng, 70, 5000)])) for k, p in held.items()]
    found = [(r.doc_id, r.other_doc_id, r.start, r.end) for r in passages.repeated_passages(documents(spark, rows)).collect()]
    assert found == [(4, 3, 70, 160)]


def test_passages_with_many_changed_words(spark):
    rng = random.Random(5)
    rows = []
    for k in range(0, 40, 2):
        part = prose(rng, 60, 5000).split()
        changed = [f"changed{k}-{j}" if j % 6 == 5 else w for j, w in enumerate(part)]
        rows += [(10 + k + i, " ".join([prose(rng, 40, 5000), *p, prose(rng, 40, 5000)])) for i, p in enumerate((part, changed))]
    found = {(r.doc_id, r.other_doc_id): r for r in passages.repeated_passages(documents(spark, rows)).collect()}
    assert set(found) == {(11 + k, 10 + k) for k in range(0, 40, 2)}
    assert all(r.equal > 0.8 and (r.start, r.end) == (40, 99) for r in found.values())


def test_best_chain_is_best_of_all():
    rng = random.Random(1)
    for _ in range(60):
        xs = sorted(rng.sample(range(120), 8))
        ys = [rng.randrange(120) for _ in xs]

        def score(c):
            return len(c) * passages.SEED - passages.GAP_COST * (xs[c[-1]] - xs[c[0]] + ys[c[-1]] - ys[c[0]])

        rising = [c for n in range(1, 9) for c in combinations(range(8), n) if all(ys[a] < ys[b] for a, b in zip(c, c[1:]))]
        found = passages.chains(xs, ys, [passages.SEED] * 8)
        assert sorted(i for c in found for i in c) == list(range(8))
        assert abs(score(found[0]) - max(map(score, rising))) < 1e-9


def test_no_documents(spark):
    assert passages.repeated_passages(documents(spark, ODD).limit(0)).count() == 0


def test_repetitive_texts_give_one_passage(spark):
    rows = [(10, "same " * 16_000), (11, "same " * 16_000), (12, "0 0 1 " * 3_000), (13, "x y z " + "0 0 1 " * 2_000)]
    found = {(r.doc_id, r.other_doc_id, r.start, r.end, r.equal) for r in passages.repeated_passages(documents(spark, rows)).collect()}
    assert found == {(11, 10, 0, 16_000, 1.0), (13, 12, 3, 6_003, 1.0)}


def test_passages_whose_short_runs_all_stand_in_earlier_documents(spark):
    rng = random.Random(11)
    pairs, pieces = [], []
    for i in range(160):
        part = prose(rng, 60, 5000).split()
        changed = [f"v{rng.randrange(5000)}" if rng.random() < (0.05, 0.1, 0.15, 0.2)[i % 4] else w for w in part]
        if sum(map(str.__eq__, part, changed)) >= 49:  # above the bound even if a word at an edge is lost
            pairs.append((part, changed))
            pieces += [" ".join(p[j:j + 5]) for p in (part, changed) for j in range(56)]
    rng.shuffle(pieces)
    rows = [(1000 + i, " ".join(pieces[i::200])) for i in range(200)]
    for i, both in enumerate(pairs):
        rows += [(2000 + 2 * i + j, " ".join([prose(rng, 40, 5000), *p, prose(rng, 40, 5000)])) for j, p in enumerate(both)]
    found = {(r.doc_id, r.other_doc_id) for r in passages.repeated_passages(documents(spark, rows)).collect()}
    caught = [(2001 + 2 * i, 2000 + 2 * i) in found for i in range(len(pairs))]
    print(len(pairs), sum(caught))
    assert sum(caught) >= 0.9 * len(pairs)
