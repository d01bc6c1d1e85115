"""Plain single-machine versions of what the corpus jobs report, for comparison on small tables."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import xxhash

UPPER = {c: c + 32 for c in range(65, 91)}


def groups(n: int, links) -> list[int]:
    low = list(range(n))

    def top(i):
        while low[i] != i:
            i = low[i]
        return i

    for i, j in links:
        i, j = top(i), top(j)
        low[max(i, j)] = min(i, j)
    return [top(i) for i in range(n)]


def licenses(text: str | None) -> tuple[int, int, int | None, int | None, str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    found = []
    for phrase, label in (("under the mit license", "mit"), ("apache license version 2", "apache-2"),
                          ("cc by nc", "cc-by-nc")):
        own = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i:i + len(own)] == own]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def deduped_lines(texts: list[str | None], min_docs: int) -> list[tuple[int, int, str]]:
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(UPPER)

    docs = [(t or "").split("\n") for t in texts]
    seen = Counter(k for lines in docs for k in {key(x) for x in lines})
    out = []
    for lines in docs:
        kept = [x for x in lines if not key(x) or seen[key(x)] < min_docs]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def fingerprint(text: str | None, shingle: int) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(UPPER)) if w]
    runs = [words[i:i + shingle] for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def luhn(value: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(value)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def personal_data(text: str | None) -> list[str]:
    text = text or ""

    def digits(v):
        return re.sub("[^0-9]", "", v)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    }
    spans = [(m.start(), rank, kind, m.end()) for rank, (kind, (pattern, valid)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text) if valid(m[0])]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def usable(vector) -> bool:
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def vector_links(rows: list[tuple], least: float) -> dict[int, tuple[int, int]]:
    rows = sorted(rows, key=lambda r: r[0])
    links = []
    for label in {r[2] for r in rows} - {None}:
        own = [i for i, r in enumerate(rows) if r[2] == label and usable(r[1]) and any(r[1])]
        if own:
            x = np.array([rows[i][1] for i in own], np.float64)
            cosine = x @ x.T / np.sqrt(np.outer((x * x).sum(1), (x * x).sum(1)))
            links += [(own[a], own[b]) for a, b in zip(*np.nonzero(cosine >= least)) if a < b]
    n = Counter(i for pair in links for i in pair)
    return {r[0]: (n[i], rows[low][0]) for i, (r, low) in enumerate(zip(rows, groups(len(rows), links)))}


def top_products(rows: list[tuple], k: int) -> set[tuple]:
    own = [(i, np.floor(64 * np.array(v, np.float64)).astype(np.int64)) for i, v in rows if usable(v)]
    out = set()
    for q, x in own:
        if q % 20 == 0:
            best = sorted((-int(x @ v), i) for i, v in own if i != q)[:k]
            out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    return out


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def digest(text: str) -> str:
    return sha256(text.encode())


def encoding():
    import base64
    import os

    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def infilling(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    n = len(text)
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, digest(text), digest(text)
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    spm = h4 % 100 < 20
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, "spm" if spm else "psm", low, high - low, digest(out), digest(text)


def audited(rows: list[tuple], good: set, toxic: set) -> set[tuple]:
    """`rows` are (doc_id, text, part)."""
    from itertools import permutations

    def fails(doc_id, text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        return {name for name, failed in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(other < doc_id for other in ids[text])}.items() if failed}

    rows = [(i, text or "", part or "") for i, text, part in rows]
    ids = {}
    for i, text, _ in rows:
        ids.setdefault(text, []).append(i)
    failed = [(i, part, fails(i, text)) for i, text, part in rows]
    out, removed_by = [], Counter()
    for part in {part for _, part, _ in failed}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, own) for i, p, own in failed if p == part]
            before = set()
            for step, name in enumerate(order, 1):
                gone = [i for i, own in left if name in own]
                everyone = [own for _, p, own in failed if p == part and name in own]
                left = [(i, own) for i, own in left if name not in own]
                removed_by[part, name] += len(gone)
                out.append((part, order, step, len(left), len(gone), len(everyone) - len(gone),
                            sum(own == {name} for own in everyone), len(good & set(gone)), len(toxic & set(gone)), name))
    return {(*row[:-1], removed_by[row[0], row[-1]]) for row in out}
