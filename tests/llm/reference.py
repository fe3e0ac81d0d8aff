"""Plain, slow versions of the operators, for comparison on small inputs."""

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter

SPACE = "[^\x20\x09-\x0d]+"


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def duplicate_groups(rows):
    """{(id, n_shingles, component)} by comparing all pairs."""
    sets = []
    for key, text in rows:
        w = re.findall(SPACE, ascii_lower(text or ""))
        sets.append((key, {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()))
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (i, (_, a)), (j, (_, b)) in itertools.combinations(enumerate(sets), 2):
        if a and b and 100 * len(a & b) >= 80 * len(a | b):
            parent[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(sets):
        if key is not None:
            least[root(i)] = min(least.get(root(i), key), key)
    return Counter((key, len(s), None if key is None else least[root(i)]) for i, (key, s) in enumerate(sets))


def text_statistics(text):
    text = text or ""
    w = re.findall(SPACE, text)
    runs = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    again = {i + j for i in range(len(w) - 2) if runs[tuple(w[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(SPACE, x)]
    symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
    return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(again), failed


def phrase_places(text):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    found = [(i, label) for p, label in phrases.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
    at = [i for i, _ in found]
    return len(w), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in found}))


def notice_labels(text, notices, least, shift):
    """(labels, best share) from trying every start, every shift and every cut of each notice."""
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    found = []
    for notice, label in notices.items():
        t = notice.split()
        placed = {}
        for start in range(-len(t), len(w) + 1):
            twos = [j for j in range(len(t) - 1) if start + j >= 0 and w[start + j : start + j + 2] == t[j : j + 2]]
            placed[start] = {j + k for j in twos for k in (0, 1)}
        for start in filter(placed.get, placed):
            share = max(
                sum(j < cut for j in placed[start]) + sum(j >= cut for j in placed.get(start + moved, ())) - max(moved, 0)
                for moved in range(-shift, shift + 1)
                for cut in range(len(t) + 1)
            ) / len(t)
            found.append((start, share, label))
    kept = [(share, label) for start, share, label in found if share >= least and share == max(s for at, s, _ in found if abs(at - start) <= shift)]
    return {label for _, label in kept}, max((share for share, _ in kept), default=0.0)


def judged(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match("([^/?#]*)([^?#]*)", rest, re.S).groups()
    host = ascii_lower(host)
    fits = [(len(r), r, v) for r, v in rules for h, p in [r.split("/", 1)] if ("." + host).endswith("." + h) and path.startswith("/" + p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def equal_texts(rows):
    """Counter of (id, keep_id, group_size, text_sha256) of (id, text) rows."""
    groups = {}
    for key, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(key)
    return Counter(
        (key, min((k for k in keys if k is not None), default=None), len(keys), digest(text)) for text, keys in groups.items() for key in keys
    )


def _levels(digests):
    """All levels of a tree over ``digests``, each hashed in runs of 16."""
    out = [digests]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def manifest(rows, received):
    """{(id, leaf, subroot, root, proof, folded root, verified)} of (id, source, text) rows; ``received`` gives a row's text now."""

    def leaf(key, source, text):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, source, text)))

    trees = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(*r))):
        trees.setdefault(row[1], []).append(row)
    levels = {source: _levels([leaf(*r) for r in members]) for source, members in trees.items()}
    top = _levels([tree[-1][0] for tree in levels.values()])
    out = Counter()
    for place, (source, members) in enumerate(trees.items()):
        for i, row in enumerate(members):
            now, beside = leaf(row[0], source, received(row)), ""
            for tree, at in ((levels[source], i), (top, place)):
                for level in tree[:-1]:
                    run = list(level[at // 16 * 16 : at // 16 * 16 + 16])
                    run[at % 16] = ""
                    beside += "".join(run)
                    run[at % 16] = now
                    now, at = digest("".join(run)), at // 16
            out[row[0], levels[source][0][i], levels[source][-1][0], top[-1][0], digest(beside), now, now == top[-1][0]] += 1
    return out


def resampled(docs, target, percent, least_words, seed, most, buckets):
    """{(id, n_features, weight, score, rank)}"""

    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
        return len(w), [zlib.crc32(" ".join(w[i : i + k]).encode()) % buckets for k in range(1, most + 1) for i in range(len(w) - k + 1)]

    corpus = Counter(b for _, text in docs for b in features(text)[1])
    wanted = Counter(b for text in target for b in features(text)[1])
    gain = {
        b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + buckets) / ((corpus[b] + 1) * (wanted.total() + buckets))))
        for b in corpus
    }
    scored = []
    for key, text in docs:
        n, found = features(text)
        weight = sum(gain[b] for b in found) // max(1, len(found))
        h = int(digest(f"{seed}:{key}")[:8], 16)
        score = None if key is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((key, len(found), weight, score, n >= least_words and key is not None))
    able = sorted((s for s in scored if s[4]), key=lambda s: (-s[3], s[0]))
    drawn = able[: percent * len(able) // 100]
    return Counter([(*s[:4], i) for i, s in enumerate(drawn, 1)] + [(*s[:4], None) for s in able[len(drawn) :] + [s for s in scored if not s[4]]])
