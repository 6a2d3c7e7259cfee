"""Stages from raw documents to a training mix, on made-up documents."""
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillpoint.llm.near_duplicates import banding
from tillpoint.llm.staging import staged

COLUMNS = "doc_id long, text string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, len(t or "")) for i, t, s in rows], COLUMNS)


def test_copies_that_share_four_fifths_go(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles
    near = words[:94] + [f"x{i}" for i in range(10)]  # 90 of them in common: 90 of 110
    far = words[:92] + [f"y{i}" for i in range(12)]  # 88 of 112
    docs = documents(spark, [(1, " ".join(words), "a"), (2, " ".join(near), "a"), (3, " ".join(far), "a")])
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_rows_without_id_and_with_repeated_ids_are_told_apart(spark, tmp_path):
    """The passwords are made up for the test."""
    text = " ".join(f"w{i}" for i in range(40))
    docs = documents(spark, [(None, text, "a"), (2, text, "a"), (2, text, "a"), (1, "other", "a"), (1, "more", "a")])
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [(1, "more"), (1, "other"), (2, text)]

    spark.createDataFrame([(1, text)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [(1, "more"), (1, "other")]

    docs = documents(spark, [(None, "password=madeup-one1", "a"), (1, "see password=madeup-two2", "a"),
                             (1, "clean text that stays as it is", "a"), (1, "token=madeup-three3 end", "a")])
    kept = corpus_pipeline.without_secrets(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"], r["n_chars"]) for r in kept) == [
        (0, "[secret]", 8), (1, "[secret] end", 12), (1, "clean text that stays as it is", 30), (1, "see [secret]", 12)]


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_bands_find_pairs_at_the_threshold(percent):
    rows, bands = banding(percent)
    assert (1 - (percent / 100) ** rows) ** bands <= 5e-6


CLASHING = ["spans", "position", "reading", "score", "_row", "_live", "size", "times", "lang_pred", "c0"]


def sample(spark, rows):
    """Made-up documents with columns called like those that the stages make."""
    docs = documents(spark, rows).withColumn("lang", F.lit("en"))
    return docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in CLASHING})


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, "one two three four five six seven")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_columns_with_any_name_pass_through(spark, folder):
    docs = sample(spark, [(1, "some text here", "a"), (2, "password=madeup-one1 and text", "b"), (3, None, None)])
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert result.columns[:len(docs.columns)] == docs.columns
        assert name == "training_mix" or result.columns == docs.columns
        rows = result.collect()
        assert {r["doc_id"] for r in rows} >= {1, 2}
        assert all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in CLASHING)


def test_stages_of_an_empty_table(spark, folder):
    docs = sample(spark, []).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []


def test_run_keeps_clean_documents_and_its_tables_go(spark, folder):
    english, german = "the house and the garden of the man", "das haus und der garten von dem mann"
    rows = [(i, f"{english} {i} " + " ".join(f"word{i}x{k}" for k in range(30)), "en", "a") for i in range(20)]
    rows += [(20 + i, f"{german} {i} " + " ".join(f"wort{i}x{k}" for k in range(30)), "de", "b") for i in range(20)]
    rows += [(50, rows[3][1], "en", "b"), (51, "12345 678", "en", "a"), (52, "one two three four five six seven", "en", "a"),
             (53, "the man of the house has token=madeup-three3", "en", "a")]
    spark.createDataFrame([(i, t, l, s, len(t)) for i, t, l, s in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    before = set(staged())
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in mixed} | {53} == {*range(40), 53}
    assert all("madeup" not in r["text"] for r in mixed)
    assert [r["position"] for r in mixed] == sorted(r["position"] for r in mixed)
    taken = {r["doc_id"]: (r["taken"], r["size"]) for r in mixed}
    assert all(0 < taken <= 2 * size for taken, size in taken.values())
    assert len(set(staged()) - before) <= 2


def test_mix_reads_documents_in_order_of_position(spark):
    docs = documents(spark, [(i, "w " * (i % 7 + 1), "ab"[i % 2]) for i in range(40)])
    rows = corpus_pipeline.training_mix(spark, docs, "").collect()
    assert [r["position"] for r in rows] == sorted(r["position"] for r in rows)
    words = sum(r["taken"] for r in {r["doc_id"]: r for r in rows}.values())
    assert abs(words - 1.5 * sum(i % 7 + 1 for i in range(40))) <= 2
