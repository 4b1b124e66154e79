"""Plain Python versions of the corpus operators: one loop over everything, no Spark.

Rows are ``(doc_id, text)`` with distinct, non-null ids unless a function says otherwise.
"""

import re
from collections import defaultdict
from hashlib import sha256

BLANKS = " \t\n\x0b\x0c\r"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(text):
    return sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shared_lines(rows, limit=1):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(BLANKS).translate(UPPER)].add(doc)
    result = {}
    for doc, text in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            key = line.strip(BLANKS).translate(UPPER)
            if len(key) < 10 or len(holders[key]) <= limit or min(holders[key]) == doc:
                kept.append(line)
        result[doc] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    return result


def repeated_passages(rows, size=13):
    first = {}
    for doc, text in rows:
        found = words(text)
        for i in range(len(found) - size + 1):
            window = tuple(found[i:i + size])
            first[window] = min(first.get(window, doc), doc)
    result = {}
    for doc, text in rows:
        found = words(text)
        drop = set()
        for i in range(len(found) - size + 1):
            if first[tuple(found[i:i + size])] < doc:
                drop.update(range(i, i + size))
        kept = [w for i, w in enumerate(found) if i not in drop]
        result[doc] = (len(found), len(drop), digest(" ".join(kept)))
    return result


def components(nodes, links):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def shingles(text, size=5):
    found = words((text or "").translate(UPPER))
    if not found:
        return set()
    return {tuple(found[i:i + size]) for i in range(max(len(found) - size + 1, 1))}


def similar_documents(rows, percent=75):
    sets = {doc: shingles(text) for doc, text in rows}
    holders = defaultdict(list)
    for doc, found in sets.items():
        for s in found:
            holders[s].append(doc)
    links = []
    for doc, found in sets.items():
        both = defaultdict(int)
        for s in found:
            for other in holders[s]:
                if other < doc:
                    both[other] += 1
        links += [(doc, other) for other, n in both.items()
                  if 100 * n >= percent * (len(found) + len(sets[other]) - n)]
    group = components(sets, links)
    return {doc: (len(found), group[doc]) for doc, found in sets.items()}


def benchmark_leaks(rows, items, size=10):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        found = word.findall((text or "").translate(UPPER))
        for i in range(max(len(found) - size + 1, 1) if found else 0):
            windows[tuple(found[i:i + size])].add(str(item))
    lengths = {len(w) for w in windows}
    result = {}
    for doc, text in rows:
        found = word.findall((text or "").translate(UPPER))
        hit, seen = set(), set()
        for n in lengths:
            for i in range(len(found) - n + 1):
                if (window := tuple(found[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    seen |= windows[window]
        result[doc] = (len(found), len(hit), len(seen), digest(",".join(sorted(seen))), bool(hit))
    return result


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def private_data(text):
    """Spans ``(kind, start, end)`` that the rules prove."""
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    found = [(m.start(), order, kind, m.end()) for order, (kind, pattern, valid) in enumerate(rules)
             for m in re.finditer(pattern, text) if valid(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def linked_vectors(rows, threshold=0.9):
    """``vec_id: (links, component)`` for rows ``(vec_id, numbers)``."""
    import numpy as np

    usable = {i: np.array(v, float) for i, v in rows
              if v is not None and len(v) and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    links = []
    if usable:
        ids = list(usable)
        unit = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids])
        links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= threshold, 1)))]
    group = components([i for i, _ in rows], links)
    count = defaultdict(int)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    return {i: (count[i], group[i]) for i, _ in rows}
