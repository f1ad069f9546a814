"""Clustering, importance resampling and repeated passages against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from sensorflow.llm import centroids, importance, repeated_passages
from tests.llm.helpers import documents, sentence


def plain_clusters(rows, k, rounds, dimensions):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    middles = [v for _, v in order[:k]]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(middles)), key=lambda c: (away(v, middles[c]), c))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)].append(v)
        middles = [[sum(c) // len(c) for c in zip(*members[i])] if i in members else m for i, m in enumerate(middles)]
    out = [(i, nearest(v), away(v, middles[nearest(v)])) for i, v in kept]
    sums = Counter()
    for _, c, d in out:
        sums[c] += d
    return sorted((i, c, d, sums[c], sum(sums.values()), hashlib.sha256(",".join(map(str, middles[c])).encode()).hexdigest())
                  for i, c, d in out)


def test_clusters_equal_plain_k_means(spark):
    pick = random.Random(4)
    rows = [(i, [pick.choice([-1.0, 0.0, 0.5, 1.0]) + (i % 5) for _ in range(4)]) for i in range(300)]  # many ties
    rows += [(7, rows[7][1]), (400, None), (401, []), (402, [1.0] * 3), (403, [1.0, None, 1.0, 1.0]),
             (404, [float("nan")] * 4), (405, [float("inf")] * 4)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, cluster string, distance int")
    for k in (1, 6):
        found = centroids.clusters(table, k=k, rounds=3, dimensions=4)
        assert sorted(map(tuple, found.collect())) == plain_clusters(rows, k, 3, 4)
    few = centroids.clusters(table.where("vec_id < 3"), k=6, rounds=2, dimensions=4)
    assert sorted(map(tuple, few.collect())) == plain_clusters(rows[:3], 6, 2, 4)
    assert centroids.clusters(table.where("vec_id < 0"), dimensions=4).count() == 0


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(f.encode()) % 10000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def plain_resampling(docs, target):
    source = Counter(f for _, t in docs for f in plain_features(t)[1])
    wanted = Counter(f for t in target for f in plain_features(t)[1])
    s_all, t_all = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000))))
    out = []
    for i, text in docs:
        words, found = plain_features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)])
    able = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:25 * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=str)


def test_resampling_equals_a_plain_version(spark):
    texts = [sentence(i % 70, 10 + i % 40) for i in range(160)] + [None, "", "!?", "Ünder-Straße 9 A", "a b " * 3000]
    target = [sentence(i, 30).upper() for i in range(5)] + [None]
    docs = documents(spark, texts).selectExpr("*", "0 as rank", "'x' as weight")
    items = spark.createDataFrame([(str(i), t) for i, t in enumerate(target)], "item_id string, text string")
    found = importance.resampled(docs, items).select("doc_id", "n_features", "weight", "score", "rank")
    assert sorted(map(tuple, found.collect()), key=str) == plain_resampling(list(enumerate(texts)), target)
    assert importance.resampled(docs.where("false"), items).count() == 0
    assert importance.resampled(docs, items.where("false")).count() == len(texts)
    copies = importance.resampled(docs.union(docs), items).where("rank is not null")
    assert sorted(r["rank"] for r in copies.collect()) == list(range(1, copies.count() + 1))


def plain_removal(docs):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    first = {}
    for i, own in words:
        for at in range(len(own) - 12):
            key = tuple(own[at:at + 13])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, own in words:
        gone = set()
        for at in range(len(own) - 12):
            if first[tuple(own[at:at + 13])] < i:
                gone.update(range(at, at + 13))
        out.append((i, len(own), len(gone), " ".join(w for at, w in enumerate(own) if at not in gone)))
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_repeated_passages_equal_a_plain_search(spark, seed, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 5000)  # several parts
    pick = random.Random(seed)
    passages = [sentence(i, 13 + 3 * i).split() for i in range(12)] + [["la"] * 40, ["ka", "lo"] * 15]
    texts = [None, "", " \n\t", "one two", sentence(0, 13), sentence(0, 13), sentence(0, 12)]
    for i in range(150):
        own = sentence(100 + i, pick.randint(0, 30)).split()
        for _ in range(pick.randint(0, 4)):  # whole passages and pieces of them, also twice in a text
            passage = pick.choice(passages)
            own += passage[pick.randint(0, 5):len(passage) - pick.randint(0, 5)] * pick.randint(1, 2) + [f"w{pick.randint(0, 9)}"]
        texts.append("\n".join(own))
    rows = list(enumerate(texts)) + [(20, texts[20]), (21, texts[30])]  # repeated rows and ids
    pick.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id int, text string, kept string, key int").repartition(5)
    found = repeated_passages.without_repeats(docs)
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found.collect()) == plain_removal(rows)
    assert repeated_passages.without_repeats(docs.where("false")).count() == 0
