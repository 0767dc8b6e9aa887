"""From raw documents to a training mix, one stage after another.

Each stage takes ``(spark, docs, folder)`` and returns documents; ``folder``
holds the labels and the benchmark.  ``run`` writes every stage's result to the
shared checkpoint folder and reads it again for the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackshape.llm.decontamination import leaked_items
from trackshape.llm.lineage import shared_folder
from trackshape.llm.mixing import mix_sources, word_count
from trackshape.llm.near_duplicates import link_near_duplicates
from trackshape.llm.personal_data import find_personal_data, redact
from trackshape.llm.samples import labelled_sample
from trackshape.llm.toxicity import REJECT_FROM, fit_toxicity, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones among them, does not reject.

    Null and empty texts are scored like any other; an empty table stays empty.
    """
    model = fit_toxicity(labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet"), "toxic"))
    return docs.filter(toxicity_score("text", model) < REJECT_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, that of the smallest id; rows without id stay."""
    later = link_near_duplicates(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item.  Null and empty texts hold none."""
    return docs.filter(F.size(leaked_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))) == 0)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars``, if there is one, counted again where it was.

    Null and empty texts stay as they are, and so do all other columns.
    """
    found = find_personal_data(docs).filter(F.size("spans") > 0).select("doc_id", "text_hash", "spans").distinct()
    # Columns of the documents travel as one, so that none can clash with those found.
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64(F.coalesce("doc.text", F.lit(""))) == F.col("text_hash"))
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(redact("doc.text", "spans"))
    clean = rows.join(found, same, "left").withColumn("text", text)
    size = F.when(F.col("spans").isNull(), F.col("doc.n_chars")).otherwise(F.length("text").cast(dict(docs.dtypes).get("n_chars", "int")))
    new = {"text": F.col("text"), "n_chars": size}
    return clean.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the weighted mix takes, each as often as it takes it, numbered by ``copy``.

    Texts without words go along as often as their source is taken in full.
    An existing column ``copy`` is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "copy"]
    rows = docs.select(F.struct(*columns).alias("doc"), "doc_id", "source", word_count("text").alias("n_words"))
    mixed = mix_sources(rows, "n_words").filter("times > 0")
    return mixed.select("doc.*", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("copy"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` of ``folder``."""
    work = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
