"""The Merkle manifest against a plain Python version, with odd rows and many tree shapes."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from onsetkit.llm.merkle_manifest import FANOUT, document_manifest, fold, leaf_of, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string, place long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(hashes):
    """The top digest, and for each hash its siblings (before, after) level by level."""
    places, paths = list(range(len(hashes))), [[] for _ in hashes]
    while len(hashes) > 1:
        for path, place in zip(paths, places):
            first = place - place % FANOUT
            path.append((hashes[first:place], hashes[place + 1:first + FANOUT]))
        hashes = [digest(*hashes[i:i + FANOUT]) for i in range(0, len(hashes), FANOUT)]
        places = [place // FANOUT for place in places]
    return hashes[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = []
    for source in sources:
        group = sorted([(r[0] is not None, r[0] or 0, leaf(*r[:5]), r) for r in rows if r[1] == source], key=lambda g: g[:3])
        groups.append((group, *tree([g[2] for g in group])))
    root, above = tree([subroot for _, subroot, _ in groups])
    out = []
    for (group, subroot, paths), rest in zip(groups, above):
        for (_, _, own, row), path in zip(group, paths):
            found = own
            if row[0] is not None and row[4] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                found = leaf(*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]))
            for before, after in path + rest:
                found = digest(*before, found, *after)
            proof = digest(*[x for before, after in path + rest for x in before + after])
            out.append((row[0], own, subroot, root, proof, found, found == root))
    return out


def by_leaf(rows):
    return sorted([tuple(r) for r in rows], key=lambda r: (r[1], r[4], r[5]))


@pytest.mark.parametrize("sizes", [[1], [2], [16], [17], [257, 16, 1], [1] * 18])
def test_manifest_matches_plain_python(spark, sizes):
    rows = [(i * 7 % 1000, f"s{s}", "en", i, f"Text {i}", "x", 1) for s, n in enumerate(sizes) for i in range(n)]
    assert by_leaf(document_manifest(spark.createDataFrame(rows, SCHEMA)).collect()) == by_leaf(expected(rows))


def test_odd_rows(spark):
    rows = [
        (5, None, None, None, None, None, None), (None, "a", "en", 1, "No id", None, None), (6, "", "en", 0, "", None, None),
        (7, "Ä", "de", 3, "ÄÖÜ A", None, None), (8, "z", "en", 3, "A" * 100_000, None, None), *[(9, "z", "en", 1, "Twice", None, None)] * 20,
    ]
    found = document_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert by_leaf(found) == by_leaf(expected(rows))
    assert document_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_proof_fails_for_any_other_leaf(spark):
    rows = spark.range(300).select("id", F.lit("one").alias("group"), leaf_of(F.col("id")).alias("digest"))
    proved = manifest(rows, ["id"])
    forged = proved.select((fold(F.col("digest"), F.col("path")) == F.lower(F.hex("root"))).alias("own"),
                           (fold(leaf_of(F.col("id") + 1), F.col("path")) == F.lower(F.hex("root"))).alias("other"))
    assert {tuple(r) for r in forged.collect()} == {(True, False)}
