"""Plain restatements of what the operators compute, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = "".join(map(chr, (32, *range(9, 14))))
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall(text or "")


def secrets(text):
    text = text or ""
    found = {
        "assign": [m.span() for m in re.finditer(
            r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text,
            re.ASCII) if len(m[2]) >= 6 and m[1].isascii()],
        "access": [m.span() for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m.span() for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    order = sorted((a, k, b) for k, (_, spans) in enumerate(found.items()) for a, b in spans)
    listed = ",".join(f"{[*found][k]}:{a}:{b}" for a, k, b in order)
    return [len(v) for v in found.values()], listed, hashlib.sha256(listed.encode()).hexdigest()


def quality(text):
    text = text or ""
    w = words(text)
    windows = defaultdict(list)
    for i in range(len(w) - 2):
        windows[tuple(w[i:i + 3])].append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(3)}
    full = [line for line in text.split("\n") if words(line)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(repeated),
            len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def deduplicated_lines(rows):
    """{doc_id: (lines, dropped lines, kept text)} of (doc_id, text) rows with distinct ids."""
    def key(line):
        return line.strip(SPACES).translate(LOWER)

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in rows:
        old = (text or "").split("\n")
        new = [x for x in old if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc]
        out[doc] = (len(old), len(old) - len(new), "\n".join(new))
    return out


def shingles(text, size=5):
    w = [x.translate(LOWER) for x in words(text)]
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def near_duplicates(rows, percent=85, size=5):
    """{doc_id: (shingles, smallest linked doc_id)} by comparing all pairs."""
    sets = {doc: shingles(text, size) for doc, text in rows}
    label = {doc: doc for doc in sets}

    def root(doc):
        while label[doc] != doc:
            doc = label[doc]
        return doc

    docs = sorted(d for d in sets if sets[d])
    holding = defaultdict(list)
    for doc in docs:
        for shingle in sets[doc]:
            holding[shingle].append(doc)
    shared = Counter()
    for members in holding.values():
        for i, a in enumerate(members):
            for b in members[i + 1:]:
                shared[a, b] += 1
    for (a, b), both in shared.items():
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((root(a), root(b)))
            label[b] = a
    return {doc: (len(sets[doc]), root(doc)) for doc in sets}
