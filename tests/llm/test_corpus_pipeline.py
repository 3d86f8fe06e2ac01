"""The stages of the pipeline, one by one."""

import corpus_pipeline
from ledgerlens.llm import quality
from ledgerlens.llm.frames import table


def test_one_row_of_each_group_of_near_copies_stays(spark):
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(80)) for name in ("sun", "sea", "air", "ice"))
    rows = [(1, one), (1, one), (2, one), (2, two), (None, three), (None, three), (None, four), (7, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, one), (2, two), (None, three), (7, four)], key=str)


def test_each_stage_does_its_work_and_hands_on_documents(spark, sf0001):
    docs = table(spark, sf0001, "documents")
    net = quality.train(docs, table(spark, sf0001, "labels"))
    good = corpus_pipeline.keep_good(spark, docs, sf0001)
    scores = {r.doc_id: r.score for r in quality.with_scores(docs, net).collect()}
    assert {r.doc_id for r in good.select("doc_id").collect()} == {i for i, s in scores.items() if s >= quality.GOOD}

    # A passage made up for the test stands in two of three documents.
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, "en", "s", 0, f"one\n{passage}"), (2, "en", "s", 0, f"two\n{passage}\nend"), (3, None, None, None, None)]
    few = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_chars long, text string")
    cut = corpus_pipeline.drop_repeated_lines(spark, few, sf0001)
    assert cut.columns == few.columns
    assert sorted(((r.doc_id, r.text, r.n_chars) for r in cut.collect())) == [
        (1, rows[0][4], len(rows[0][4])), (2, "two\nend", 7), (3, None, None)]
    mixed = corpus_pipeline.mix_sources(spark, few, sf0001)
    assert [c for c in mixed.columns if c != "turn"] == few.columns
    assert all(r.n_chars == len(r.text) for r in mixed.collect() if r.text is not None)
    coded = corpus_pipeline.encode_pieces(spark, mixed, sf0001).collect()
    assert len(coded) == mixed.count() and all(r.lossless for r in coded)
