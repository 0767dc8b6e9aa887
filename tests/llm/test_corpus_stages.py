"""Stages of the corpus pipeline on small made-up documents, with odd rows and columns of clashing names."""

import random

import corpus_pipeline as stages
import pytest
from pyspark.sql import functions as F

OWN = ("copy", "spans", "text_hash", "times", "n_words", "hash")


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(3000):x}z" for _ in range(n))


@pytest.fixture
def docs(spark):
    def build(texts):
        rows = spark.createDataFrame([(i, t, "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)], "doc_id bigint, text string, source string, n_chars int")
        return rows.select("*", *[F.lit("own").alias(c) for c in OWN])

    return build


def test_toxic_documents_go(spark, docs, tmp_path):
    # A made-up word stands for toxic language.
    texts = [prose(i, 30) + (" vile scum vile" if i % 3 == 0 else "") for i in range(300)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = docs(texts)
    kept = stages.drop_toxic(spark, rows, str(tmp_path))
    assert kept.columns == rows.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {i for i in range(302) if i % 3 or i >= 300}


def test_one_of_each_group_of_near_duplicates_stays(spark, docs, tmp_path):
    text = prose(1, 80)
    rows = docs([text, text + " end", prose(2, 80), text, None, "", ""])
    kept = stages.drop_near_duplicates(spark, rows, str(tmp_path))
    assert kept.columns == rows.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 4, 5, 6]


def test_documents_with_benchmark_items_go(spark, docs, tmp_path):
    spark.createDataFrame([(1, prose(5, 20))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = docs([prose(1, 30) + " " + prose(5, 20), prose(2, 50), None, ""])
    kept = stages.drop_benchmark_leaks(spark, rows, str(tmp_path))
    assert kept.columns == rows.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]


def test_personal_data_is_replaced_and_all_else_stays(spark, docs, tmp_path):
    # Made-up address.
    rows = docs(["write to me@site.example now", "nothing here", None, ""])
    clean = stages.redact_personal_data(spark, rows, str(tmp_path))
    assert clean.schema.names == rows.columns
    got = [(r.text, r.n_chars, r.spans) for r in clean.orderBy("doc_id").collect()]
    assert got == [("write to [EMAIL] now", 20, "own"), ("nothing here", 12, "own"), (None, 0, "own"), ("", 0, "own")]
    assert stages.redact_personal_data(spark, rows.drop("n_chars"), str(tmp_path)).count() == 4


def test_the_mix_repeats_documents_by_weight(spark, docs, tmp_path):
    rows = docs([prose(i, 10) for i in range(40)])
    mixed = stages.mix(spark, rows, str(tmp_path))
    assert set(mixed.columns) == set(rows.columns)
    taken = {(r.doc_id, r.copy): r for r in mixed.collect()}
    assert len(taken) == 60 and {copy for _, copy in taken} == {1, 2}
    assert sum(r.source == "a" for r in taken.values()) == 40 and all(r.n_words == r.times == "own" for r in taken.values())
    assert stages.mix(spark, rows.limit(0), str(tmp_path)).count() == 0
