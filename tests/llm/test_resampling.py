"""Importance resampling against a plain Python version."""

import hashlib
import math
import random
import re
import zlib

from pyspark.sql import functions as F

from onsetkit.llm import importance_resampling as R
from onsetkit.llm.tables import stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target):
    read = [(i, *runs(text)) for i, text in docs]
    corpus, wanted = [0] * 10_000, [0] * 10_000
    for counts, all_runs in ((corpus, [r for _, _, r in read]), (wanted, [runs(t)[1] for t in target])):
        for bucket in (b for r in all_runs for b in r):
            counts[bucket] += 1
    gains = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + 10_000) / ((s + 1) * (sum(wanted) + 10_000)))) for s, t in zip(corpus, wanted)]
    rows = []
    for i, n_words, found in read:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in found)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    drawn = sorted([r for r in rows if r[5] >= 20], key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(drawn[:5 * len(drawn) // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in rows]


def in_order(rows):
    return sorted([tuple(r) for r in rows], key=lambda r: [(x is None, x or 0) for x in r])


def test_resampling_matches_plain_python(docs):
    rng = random.Random(2)
    words = ["the", "The", "a1", "über", "snow", "rain", "東京", "x-y", "_", "stop.", "\n"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(400)]
    rows += [(None, "no id " * 20), (400, None), (401, ""), (402, "Twice the same text " * 9), (402, "Twice the same text " * 9)]
    target = ["snow and rain", None, "the rain, the snow"]
    found = R.resample(docs(rows).withColumn("score", F.lit("x")), docs(target)).collect()
    assert in_order(found) == in_order(expected(rows, target))
    assert R.resample(docs([]), docs(target)).count() == 0


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = ("Some wörds and 12 numbers, again and again. " * 50).encode()
    whole = list(R.hashed_runs(text))
    for size in (1, 7, 100):
        monkeypatch.setattr(R, "PIECE_BYTES", size)
        pieces = list(R.hashed_runs(text))
        assert len(pieces) > len(whole) == 1 and sum(n for n, _ in pieces) == whole[0][0]
        assert sorted(b for _, found in pieces for b in found) == sorted(whole[0][1])


def test_ranks_over_many_segments(spark):
    rows = spark.range(5000).select(F.pmod(F.xxhash64("id"), F.lit(40)).alias("score"), F.when(F.col("id") % 9 > 0, F.col("id") % 700).alias("doc_id"))
    found = R.ranked(stored(rows.repartition(5), "test-ranks"), 2000, spacing=10, segment_rows=300).collect()
    order = sorted([(-r.score, r.doc_id is None, r.doc_id or 0) for r in found])
    ranks = {r.rank: (-r.score, r.doc_id is None, r.doc_id or 0) for r in found if r.rank}
    assert [ranks[i + 1] for i in range(2000)] == order[:2000] and len(ranks) == 2000 and len(found) == 5000


def test_texts_like_the_target_are_drawn(docs):
    rng = random.Random(4)
    common, rare = [f"common{i}" for i in range(50)], [f"rare{i}" for i in range(50)]
    rows = [(i, " ".join(rng.choices(rare if i % 20 == 0 else common, k=40))) for i in range(1000)]
    drawn = R.resample(docs(rows), docs([" ".join(rng.choices(rare, k=500))])).where("rank is not null").collect()
    assert len(drawn) == 50 and sum(r.doc_id % 20 == 0 for r in drawn) >= 48
