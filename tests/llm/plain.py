"""Plain-Python versions of what the corpus reports return, one text at a time."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

AZ = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def copies(docs: list[tuple]) -> dict:
    groups = defaultdict(list)
    for i, text in docs:
        groups[(text or "").translate(AZ)].append(i)
    return {i: (max(ids), len(ids), i == max(ids), sha(text))
            for text, ids in groups.items() for i in ids}


def secrets(docs: list[tuple]) -> dict:
    patterns = (
        ("assign", re.compile(r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*"
                              r"[\"']?([A-Za-z0-9+/_.=-]+)"), 2, 6),
        ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile(r"[0-9a-f]+"), 0, 24))
    out = {}
    for i, text in docs:
        spans = [(m.start(), k, m.end(), kind) for k, (kind, p, g, least) in enumerate(patterns)
                 for m in p.finditer(text or "") if len(m[g]) >= least]
        line = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))
        n = Counter(s[3] for s in spans)
        out[i] = (n["assign"], n["access"], n["hex"], sha(line), line)
    return out


def lines(docs: list[tuple], least: int = 10) -> dict:
    key = lambda line: line.strip(" \t\n\v\f\r").translate(AZ)
    seen = Counter(k for _, text in docs for k in {key(x) for x in (text or "").split("\n")})
    out = {}
    for i, text in docs:
        parts = (text or "").split("\n")
        kept = [x for x in parts if not key(x) or seen[key(x)] < least]
        out[i] = (len(parts), len(parts) - len(kept), sha("\n".join(kept)))
    return out


def fingerprint(text: str | None, size: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(AZ))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def near_copies(docs: list[tuple], bits: int = 4) -> dict:
    prints = {i: fingerprint(text) for i, text in docs}
    component = {i: i for i in prints}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= bits:
                one, two = root(a), root(b)
                component[max(one, two)] = min(one, two)
    return {i: (f"{p:016x}", root(i)) for i, p in prints.items()}


def overlaps(docs: list[tuple], items: list[tuple], window: int = 10) -> dict:
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(AZ))
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[i:i + size])].add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                if names := windows.get(tuple(own[at:at + size])):
                    hit.update(range(at, at + size))
                    found |= names
        out[i] = (len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    return out


def luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def private(docs: list[tuple]) -> dict:
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+",
         lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15))
    out = {}
    for i, text in docs:
        found = [[(kind, m.start(), m.end()) for m in re.finditer(pattern, text or "") if good(m[0])]
                 for kind, pattern, good in rules]
        out[i] = (*map(len, found), sha(",".join(f"{k}:{a}:{b}" for f in found for k, a, b in f)))
    return out


def chats(turns: list[tuple]) -> dict:
    """Turn count, digests and learned length per conversation; rows are in any order."""
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, rows in own.items():
        rows.sort()
        learned = "".join(t for _, _, r, t in rows if r == "assistant")
        out[conv] = (len(rows), sha("".join(f"{r}\n{t}\n" for _, _, r, t in rows)), len(learned),
                     sha(learned))
    return out
