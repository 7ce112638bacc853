"""The stages of the corpus pipeline in a row, and each on odd rows. Small texts are made up."""

from collections import Counter

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int"


def test_all_stages_in_a_row(spark, data_root):
    base = str(data_root / "sf0.001")
    given = {r.doc_id: r for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    benchmark = [r.text for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()]
    left = corpus_pipeline.run(spark, base).collect()
    assert 0 < len(left) < len(given)
    words = {r.doc_id: " ".join(r.decoded.lower().split()) for r in left}
    assert len(words) == len(left) and max(Counter(words.values()).values()) == 1
    for r in left:
        lines = iter(given[r.doc_id].text.split("\n"))
        assert all(line in lines for line in r.decoded.split("\n"))  # what is left is in the old order
        assert not any(item in r.decoded for item in benchmark if len(item.split()) > 8)


def test_documents_of_repeated_lines_only_are_dropped(spark):
    line, own = "one line of more than five words", "another line that only one text has"
    rows = [(1, f"{line}\n{own}", "en", "s", 0), (2, line, "en", "s", 0), (3, f"{line}\nshort", "en", "s", 0), (4, None, None, None, None), (5, "", "en", "s", 0)]
    left = corpus_pipeline.remove_repeated_lines(spark, spark.createDataFrame(rows, DOCUMENTS), "")
    assert {r.doc_id: (r.text, r.n_chars) for r in left.collect()} == {1: (f"{line}\n{own}", len(line) + 1 + len(own)), 3: ("short", 5), 4: (None, None), 5: ("", 0)}


def test_stages_without_documents(spark, scratch_dir):
    spark.createDataFrame([(1, "an item")], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    none = spark.createDataFrame([], DOCUMENTS)
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, none, scratch_dir)
        assert left.isEmpty(), name
        assert name == "pieces" or left.columns == none.columns
