"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackshape.llm.decontamination import leaked_items
from trackshape.llm.lineage import saved
from trackshape.llm.mixing import mix_sources, word_count
from trackshape.llm.near_duplicates import link_near_duplicates
from trackshape.llm.personal_data import KINDS, find_personal_data, listed
from trackshape.llm.phrases import collocations
from trackshape.llm.quality_classifier import ACCEPT_FROM, fit_quality, quality_score
from trackshape.llm.quality_rules import apply_rules, choose_cutoffs, measure
from trackshape.llm.repeated_bytes import remove_repeated_bytes
from trackshape.llm.repeated_passages import cut_repeated_passages
from trackshape.llm.samples import labelled_sample
from trackshape.llm.toxicity import REJECT_FROM, fit_toxicity, toxicity_score


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> F.Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one of three folds by id is kept out of the fit."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = fit_toxicity(labelled_sample(docs, labels.filter(_fold(3) != 1), "toxic"))
    return docs.select("doc_id", (_fold(3) == 1).alias("held_out"), toxicity_score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= REJECT_FROM).cast("int")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix takes from each document."""
    docs = saved(_table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size")))
    return mix_sources(docs, "size").select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return link_near_duplicates(_table(spark, folder, "documents"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; one of five folds by id is kept out of the fit."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = fit_quality(labelled_sample(docs, labels.filter(_fold(5) != 0), "quality", max_rows=6000))
    return docs.select("doc_id", (_fold(5) == 0).alias("held_out"), quality_score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT_FROM).cast("int")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the edits between item and document."""
    docs = _table(spark, folder, "documents")
    items = leaked_items(docs, _table(spark, folder, "benchmark"))
    return docs.select("doc_id", F.inline(items))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the fixed rules and those with chosen cutoffs."""
    measured = saved(measure(_table(spark, folder, "documents").select("doc_id", "lang", "text")))
    good = _table(spark, folder, "labels").filter("quality = 1").select("doc_id").distinct()
    cutoffs = choose_cutoffs(measured.join(good, "doc_id"), "lang")
    return apply_rules(measured, cutoffs, "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat passages of earlier ones, and their text without these."""
    return cut_repeated_passages(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, by fixed patterns and by learned contexts."""
    found = find_personal_data(_table(spark, folder, "documents"))

    def count(kind: int) -> F.Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats long byte strings, and a digest of the rest."""
    found = remove_repeated_bytes(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        (F.length("kept") + removed).cast("bigint").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations(_table(spark, folder, "documents"))
