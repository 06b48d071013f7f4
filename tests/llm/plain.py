"""Plain Python versions of the operators' results, over lists of (doc_id, text)."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
KINDS = ("email", "ip", "card", "phone")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shingles(text: str | None, size: int = 5) -> set:
    words = WORD.findall(lower(text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def near_duplicates(rows: list[tuple]) -> dict:
    """doc_id: (shingles, component, kept)."""
    sets = {d: shingles(t) for d, t in rows}
    part = {d: d for d in sets}

    def top(d):
        while part[d] != d:
            d = part[d]
        return d

    holders: dict = {}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)
    shared = Counter((a, b) for h in holders.values() for i, a in enumerate(h) for b in h[i + 1 :])
    for (a, b), n in shared.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
            x, y = sorted((top(a), top(b)))
            part[y] = x
    return {d: (len(s), top(d), top(d) == d) for d, s in sets.items()}


def without_repeats(rows: list[tuple], length: int, keep_first: bool = False) -> list[tuple]:
    """(doc_id, bytes, removed, spans, kept bytes) for each row."""
    raw = [(t or "").encode() for _, t in rows]
    places: dict = {}
    for i, r in enumerate(raw):
        for s in range(len(r) - length + 1):
            places.setdefault(r[s : s + length], []).append((rows[i][0], s))
    out = []
    for (d, _), r in zip(rows, raw, strict=True):
        gone = bytearray(len(r))
        for s in range(len(r) - length + 1):
            found = places[r[s : s + length]]
            if (d, s) != min(found) if keep_first else len(found) > 1:
                gone[s : s + length] = b"\1" * length
        spans = len(re.findall(b"\1+", bytes(gone)))
        out.append((d, len(r), sum(gone), spans, bytes(b for b, g in zip(r, gone, strict=True) if not g)))
    return out


def quality(text: str | None) -> tuple:
    """Words, characters in words, symbols, repeated lines, words in repeated sequences, base check failed."""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered.update(range(i, i + 8))
    n = len(words)
    return (
        n,
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
        n < 20 or 100 * len(covered) > 30 * n,
    )


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def personal_data(text: str | None) -> list[tuple]:
    """(start, kind number, kind, end) of the valid base matches."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for rank, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and _luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if valid[kind]:
                found.append((m.start(), rank, kind, m.end()))
    return sorted(found)


def span_digest(spans: list[tuple]) -> str:
    return hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, _, k, e in spans).encode()).hexdigest()


def stored_tokens(rows: list[tuple], tokenizer) -> list[tuple]:
    """(doc_id, start, ids, crc) in order of doc_id."""
    out, at = [], 0
    for d, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        out.append((d, at, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        at += len(ids)
    return out


def target_sizes(sizes: dict) -> dict:
    """The target of each source, by sharing out what is over again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, stopped = 1.5 * sum(sizes.values()), set()
    while True:
        left = total - sum(2 * sizes[s] for s in stopped)
        free = [s for s in order if s not in stopped]
        target = {s: 2 * sizes[s] for s in stopped} | {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if target[s] > 2 * sizes[s] + 1e-9}
        if not over:
            return target
        stopped |= over


def without_passages(rows: list[tuple], window: int) -> list[tuple]:
    """(doc_id, words, removed, kept text) for each row; rows equal in id and text are one document."""
    words = {row: WORD.findall(row[1] or "") for row in rows}
    found = Counter(tuple(w[s : s + window]) for w in words.values() for s in range(len(w) - window + 1))
    out = []
    for row in rows:
        w = words[row]
        gone = {s + k for s in range(len(w) - window + 1) if found[tuple(w[s : s + window])] > 1 for k in range(window)}
        out.append((row[0], len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
ROLES = {"u": "user", "a": "assistant"}


def repair(messages: list[tuple]) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, repaired messages) of ordered (turn, role, text) rows.

    Goes through the messages and keeps the best edits for each role that may come last.
    """
    seen, faults = set(), []
    for _, role, text in messages:
        core = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "sound" if core[-1] in ".!?" else "truncated")
        seen.add((role, text))

    def with_inserts(best: dict) -> dict:
        for _ in range(3):
            for last, (cost, audit, out) in list(best.items()):
                due = "a" if last == "u" else "u"
                best[due] = min(best.get(due, (10**9,)), (cost + 5, audit + "I", [*out, (ROLES[due], "")]))
        return best

    best = with_inserts({"": (0, "", [])})
    for (_, role, text), fault in zip(messages, faults, strict=True):
        after: dict = {}
        for last, (cost, audit, out) in best.items():
            moves = [(last, cost + 2, "D", out)]
            if fault in ("sound", "truncated"):
                left = cost + 5 * (fault == "truncated")
                moves.append((STEPS.get((last, role[:1])), left, "K", [*out, (role, text)]))
                moves += [(STEPS.get((last, k)), left + 1, "R", [*out, (ROLES[k], text)]) for k in "ua"]
            for state, total, edit, kept in moves:
                if state is not None:
                    after[state] = min(after.get(state, (10**9,)), (total, audit + edit, kept))
        best = with_inserts(after)
    turns = [t for t, *_ in messages if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    pairs = zip(messages, messages[1:], strict=False)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairs)
    return gaps, *(faults.count(k) for k in ("blank", "duplicate", "truncated")), illegal, *min(best[k] for k in ("", "a") if k in best)
