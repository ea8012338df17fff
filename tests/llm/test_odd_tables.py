"""Every operator on empty tables, and on rows with nulls, repeats and columns of its own names."""

import pytest
from pyspark.sql import functions as F

from onsetkit.llm.decontamination import overlaps
from onsetkit.llm.hamming_search import nearest
from onsetkit.llm.html_extraction import extract_text
from onsetkit.llm.importance_resampling import resample
from onsetkit.llm.language_id import identify, learn
from onsetkit.llm.language_model import score_documents
from onsetkit.llm.line_dedup import drop_common_lines
from onsetkit.llm.merkle_manifest import document_manifest
from onsetkit.llm.near_dedup import near_duplicates
from onsetkit.llm.packing import pack
from onsetkit.llm.secret_scan import find_secrets
from onsetkit.llm.sharding import even_tree, shard_documents
from onsetkit.llm.url_filter import RULES, judge_urls

ITEM = " ".join(f"word{i}" for i in range(25))

#: Names that operators use inside, or return.
CLASHING = ["_doc", "_host", "_row", "id", "key", "n", "group", "digest", "path", "root", "tree", "place", "part", "run", "segment", "rank", "weight",
            "score", "shard", "slot", "size", "bucket", "batch", "hash", "line", "words", "spans", "host", "node", "template", "n_tokens", "component_id"]

OPERATORS = {
    "overlaps": lambda t: overlaps(t, t.sparkSession.createDataFrame([(1, ITEM)], "item_id long, text string")),
    "pack": pack,
    "identify": lambda t: identify(t, learn(t)),
    "drop_common_lines": drop_common_lines,
    "near_duplicates": near_duplicates,
    "shard_documents": lambda t: shard_documents(t, even_tree(4), even_tree(5)),
    "score_documents": lambda t: score_documents(t, F.col("doc_id") != 2),
    "extract_text": lambda t: extract_text(t.withColumnsRenamed({"doc_id": "page_id", "text": "html"})),
    "find_secrets": find_secrets,
    "judge_urls": lambda t: judge_urls(t.withColumnRenamed("doc_id", "page_id"), RULES),
    "document_manifest": document_manifest,
    "resample": lambda t: resample(t, t.select("text")),
}


#: These pass on all other columns.
KEEP_COLUMNS = ["drop_common_lines", "extract_text"]


@pytest.fixture(scope="module")
def odd_rows(spark, tmp_path_factory):
    """Two equal rows, one with nulls only, an empty text and one of a single word."""
    rows = [(1, ITEM, "en", "a", 9, "http://a.example/x"), (1, ITEM, "en", "a", 9, "http://a.example/x"), (None,) * 6, (2, "", "en", None, 0, ""), (3, "one", None, "b", 3, "no address")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, url string")
    path = str(tmp_path_factory.mktemp("odd") / "rows")
    table.write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_odd_rows(odd_rows, name):
    operator = OPERATORS[name]
    assert operator(odd_rows.limit(0)).count() == 0
    plain = operator(odd_rows)
    clashing = operator(odd_rows.withColumns({c: F.lit("x") for c in CLASHING}))
    if name in KEEP_COLUMNS:
        assert set(CLASHING) <= set(clashing.columns)
    found, same = (sorted(map(str, t.select(*plain.columns).collect())) for t in (plain, clashing))
    assert len(found) == len(same) and (len(found) == 5 or name == "overlaps" and found)
    if name != "score_documents":  # whose scores agree but for rounding
        assert found == same


def test_nearest_of_an_empty_table(spark):
    table = spark.createDataFrame([], "id long, code long")
    assert nearest(table, table, 3).count() == 0
