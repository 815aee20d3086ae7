"""Plain-Python versions of the corpus operators, and small rows for them. All texts are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text, lower=False):
    text = text or ""
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text) if lower else text)


def repeats(docs, size):
    split = [words(t) for _, t in docs]
    count = Counter(tuple(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for (doc_id, _), w in zip(docs, split, strict=True):
        gone = set()
        for i in range(len(w) - size + 1):
            if count[tuple(w[i : i + size])] > 1:
                gone |= set(range(i, i + size))
        out.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=repr)


def near_groups(docs, size, percent):
    sets = []
    for _, text in docs:
        w = words(text, lower=True)
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()})
    parent, holders = list(range(len(docs))), defaultdict(list)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, own in enumerate(sets):
        for j, both in Counter(j for s in own for j in holders[s]).items():
            if 100 * both >= percent * (len(own) + len(sets[j]) - both):
                parent[root(i)] = root(j)
        for s in own:
            holders[s].append(i)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted((d, len(sets[i]), least[root(i)], d == least[root(i)]) for i, (d, _) in enumerate(docs))


def quality_counts(text):
    text, w = text or "", words(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    count = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    twice = {i + k for i in range(len(w) - 2) if count[tuple(w[i : i + 3])] > 1 for k in range(3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice)
