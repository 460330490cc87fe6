"""A corpus made ready for training: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.decontamination import contamination
from tabulo.llm.near_duplicates import near_duplicates
from tabulo.llm.secrets import find_secrets, mask
from tabulo.llm.source_mix import mixed_blocks
from tabulo.llm.stages import growing, stored
from tabulo.llm.toxicity import score_toxicity, toxicity_chain

SEQUENCE_WORDS = 512


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain, fitted on the labelled documents of ``sf_dir``, lets pass; without labels, all."""
    _, chain = toxicity_chain(spark, sf_dir)
    return score_toxicity(docs, chain).where("p_toxic IS NULL OR p_toxic < 0.5").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    kept = near_duplicates(docs).where("kept").groupBy("doc_id", "text_key").agg(
        F.min("component_id").alias("component_id"), F.min("set_key").alias("set_key"), F.count("*").alias("rows"))
    alone = F.when(F.col("component_id").isNull(), F.col("text_key"))
    kept = stored(kept.withColumn("alone", alone).dropDuplicates(["component_id", "set_key", "alone"]), "kept")
    return _chosen(docs, kept.where("rows = 1")).unionByName(_chosen(docs, kept.where("rows > 1")).dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no 10-word window with the benchmark of ``sf_dir``."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _chosen(docs, found.where("NOT contaminated").select("doc_id", "text_key"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their text replaced by a mark and ``n_chars`` counted anew."""
    found = find_secrets(docs).where("size(spans) > 0").select("text_key", "spans").dropDuplicates(["text_key"])
    keyed = docs.withColumn("text_key", F.md5("text"))
    masked = F.when(F.col("spans").isNull(), F.col("text")).otherwise(mask(F.col("text"), F.col("spans")))
    joined = keyed.join(growing(stored(found, "secret-spans")), "text_key", "left").withColumn("text", masked)
    return joined.withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blocks of text, about a training sequence each, in shards, with each source at its target weight."""
    return mixed_blocks(docs, SEQUENCE_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def _chosen(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` with an id and text among ``chosen``."""
    keys = stored(chosen.select(F.col("doc_id").alias("chosen_id"), "text_key").distinct(), "chosen")
    text_key = F.md5(F.coalesce("text", F.lit("")))
    same = docs["doc_id"].eqNullSafe(keys["chosen_id"]) & (text_key == keys["text_key"])
    return docs.join(growing(keys), same, "left_semi")
