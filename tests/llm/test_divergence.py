"""Differences between sources against a direct calculation."""

import random
import re
from collections import Counter, defaultdict

import pytest

from logweave.llm import divergence


def brute(docs, min_documents, top=10):
    times, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        times[lang, source].update(words)
        held[lang].update(set(words))
        sources[lang].add(source)
    rows = []
    for lang, names in sources.items():
        kept = [t for t, n in held[lang].items() if n >= min_documents]
        groups = {s: times[lang, s] for s in names}
        whole = sum(groups.values(), Counter())
        share = lambda counts, t: 1 + 10**9 * (counts[t] + 2) // (sum(counts[k] for k in kept) + 2 * len(kept))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s in names:
            pair = [(o, sum(f(share(groups[s], t), share(groups[o], t)) for t in kept)) for o in names - {s}]
            term = [(t, f(share(groups[s], t), share(whole, t))) for t in kept if groups[s][t] and share(groups[s], t) > share(whole, t)]
            for part, found, last in (("pair", pair, None), ("term", term, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                rows += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found[:last])]
    return rows


@pytest.mark.parametrize("block", [7, 400_000])
def test_differences_equal_a_direct_calculation(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_ROWS", block)
    pick = random.Random(3)
    words = [f"{a}{b}" for a in ("the", "Of", "é", "中文", "ABC") for b in ("", "x", "Yz", "É", " ")]
    docs = [(pick.choice(["en", "de", "", None]), pick.choice(["a", "b", "é", "z", None]),
             " ,.1\n"[pick.randint(0, 4)].join(pick.choices(words, [2.0**-i for i in range(len(words))], k=pick.randint(0, 30)))) for _ in range(150)]
    docs += [("fr", "a", "rare words only"), ("fr", "b", None), ("fr", "c", ""), ("it", "a", "alone")]
    df = spark.createDataFrame(docs, "lang string, source string, text string").selectExpr("*", "1 as n", "2 as term", "3 as value")
    got = [tuple(r) for r in divergence.source_divergence(df, min_documents=3).collect()]
    assert sorted(got) == sorted(brute(docs, 3))
    assert divergence.source_divergence(df.limit(0)).count() == 0
