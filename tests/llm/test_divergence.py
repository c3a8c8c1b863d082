"""The source audit against plain counting, and pointer sorting of long and repeated words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from turnout.llm import divergence


def plain_audit(rows, least_docs, most_terms):
    words, found_in, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        group = lang or "", source or ""
        groups.add(group)
        words[group].update(terms)
        found_in[group[0]].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in found_in[lang].items() if n >= least_docs]
        sources = [s for x, s in groups if x == lang]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        own = {s: shares(words[lang, s]) for s in sources}
        whole = shares(sum((words[lang, s] for s in sources), Counter()))
        for s in sources:
            parts = {"pair": [(sum(apart(own[s][t], own[o][t]) for t in kept), o)
                              for o in sources if o != s],
                     "term": [(apart(own[s][t], whole[t]), t) for t in kept
                              if words[lang, s][t] and own[s][t] > whole[t]]}
            for part, items in parts.items():
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, v, i + 1) for i, (v, item) in enumerate(items)
                        if part == "pair" or i < most_terms]
    return sorted(out)


def test_audit_of_odd_rows(odd_rows):
    docs = odd_rows.withColumnRenamed("digest", "source")
    assert divergence.audit_sources(docs.limit(0)).collect() == []
    assert divergence.audit_sources(docs, 1).columns == ["lang", "source", "part", "item", "value", "rank"]


def test_pointers_are_sorted():
    random.seed(1)
    words = [random.choice("ab") * random.choice([1, 7, 8, 9, 16, 17, 63, 64, 65, 72, 300])
             + random.choice(["", "a", "b"]) for _ in range(3000)]
    data = " ".join(words).encode()
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = ends - [len(w) for w in words]
    order, fresh = divergence.sort_pointers(data, starts, ends)
    ordered = [words[i] for i in order]
    assert ordered == sorted(words)
    assert fresh.tolist() == [i == 0 or ordered[i] != ordered[i - 1] for i in range(len(words))]


def test_large_counts_stay_exact():
    n, total = np.array([3, 10**13, 123_456_789_012]), np.array([7, 10**13 + 9, 10**14 + 7])
    assert divergence._share(n, total).tolist() == [1 + 10**9 * a // b for a, b in
                                                    zip(n.tolist(), total.tolist(), strict=True)]
