"""Line dedup, packing and sharding on small tables, against plain Python."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from onsetkit.llm.line_dedup import drop_common_lines
from onsetkit.llm.packing import optimal_boundaries, pack
from onsetkit.llm.sharding import Shard, even_tree, shard_documents

LINE = "a line of more than twenty characters"


def test_common_lines_stay_in_the_last_document_only(docs):
    rng = random.Random(3)
    pool = [LINE, f"\t{LINE.upper()} ", "short", "", "another line that is long enough", "É" * 20, "é" * 20]
    texts = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 6)))) for i in range(40)] + [(40, None), (41, ""), (42, "x\n" * 500)]
    out = {r.doc_id: r for r in drop_common_lines(docs(texts)).collect()}
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    held = {}
    for i, text in texts:
        for k in {key(line) for line in (text or "").split("\n")}:
            held.setdefault(k, []).append(i)
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == i]
        assert (out[i].text, out[i].n_lines, out[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_line_dedup_of_odd_rows(docs):
    rows = [(1, LINE), (1, LINE), (2, LINE), (None, LINE)]
    assert all(r.n_dropped == 0 for r in drop_common_lines(docs(rows)).collect())
    assert drop_common_lines(docs([])).count() == 0


def test_boundaries_have_the_least_padding():
    rng = np.random.default_rng(1)
    for _ in range(20):
        ends = np.sort(rng.choice(60, 7, replace=False)) + 1
        counts = rng.integers(1, 30, 7)
        cost = lambda bounds: sum(n * min(b for b in bounds if b >= e) for e, n in zip(ends, counts))
        for buckets in (1, 2, 3, 9):
            best = min(cost((*c, ends[-1])) for k in range(min(buckets, 7)) for c in itertools.combinations(ends[:-1], k))
            found = optimal_boundaries(ends, counts, buckets)
            assert len(found) <= buckets and cost(found) == best


def test_batches_hold_every_row_within_the_budget(docs):
    texts = [None, "", "one", *["word " * n for n in range(60)], "word " * 3000, "same", "same"]
    rows = pack(docs(texts), buckets=4, token_budget=200).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    batches = {}
    for r in rows:
        assert r.n_tokens == len((texts[r.doc_id] or "").split()) + 1 <= r.padded_length
        batches.setdefault((r.bucket, r.batch), []).append(r)
    for batch in batches.values():
        assert sorted(r.slot for r in batch) == list(range(len(batch)))
        assert len(batch) == 1 or sum(r.padded_length for r in batch) <= 200
    assert pack(docs([])).count() == 0


def test_one_more_shard_takes_rows_only_into_itself(docs):
    rows = shard_documents(docs([*[f"text {i}" for i in range(3000)], None, "é"]), even_tree(40), even_tree(41)).collect()
    assert len(rows) == 3002 and {r.shard for r in rows} == set(range(40))
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {40}
    for shard in range(40):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 35 <= len(slots) <= 120
    assert {r.doc_id: r.size for r in rows}[3000] == 16 and {r.doc_id: r.size for r in rows}[3001] == 18


def test_a_changed_weight_moves_rows_only_into_its_region(docs):
    tree = even_tree(20)
    heavier = [Shard(s.region, s.rack, s.shard, 3.0 if s.shard == 2 else 1.0) for s in tree]
    moved = shard_documents(docs([f"text {i}" for i in range(2000)]), tree, heavier).where(F.col("shard") != F.col("grown_shard")).collect()
    assert moved and all(r.grown_shard < 10 for r in moved)
