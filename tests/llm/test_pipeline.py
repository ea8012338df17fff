"""Stages of the corpus pipeline on rows without an id of their own."""

import corpus_pipeline


def test_rows_without_or_with_repeated_ids_are_removed_by_their_text(spark, docs, tmp_path):
    question = " ".join(f"word{i}" for i in range(20))
    other = " ".join(f"other{i}" for i in range(20))
    docs([question]).withColumnRenamed("doc_id", "item_id").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = docs([(None, question), (7, question), (7, other), (None, other), (None, None)])
    clean = corpus_pipeline.without_benchmark(spark, table, str(tmp_path))
    assert clean.columns == table.columns
    assert sorted(map(str, (r.text for r in clean.collect()))) == ["None", other, other]
    once = corpus_pipeline.without_near_duplicates(spark, table, str(tmp_path))
    assert sorted(map(str, (r.text for r in once.collect()))) == ["None", other, question]


def test_common_lines_go_from_rows_without_an_id_too(spark, docs, tmp_path):
    line = "a line that all of these documents share"
    docs([(None, f"{line}\nown text {i}") for i in range(5)] + [(3, "short"), (3, None)]).write.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.without_common_lines(spark, spark.read.parquet(f"{tmp_path}/docs"), str(tmp_path))
    assert kept.columns == ["doc_id", "text"]
    rows = kept.collect()
    assert len(rows) == 7 and sum(line in r.text for r in rows) == 1 and sum(r.doc_id == 3 for r in rows) == 2
