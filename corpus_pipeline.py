"""From raw documents to training sequences: filter, de-duplicate, mix and pack.

Each stage is a function of (spark, docs, tables_dir). It gets all that the stage
before it kept and returns the columns of ``documents``; the last one returns
packed sequences. ``run`` writes every stage's result as Parquet under the shared
checkpoint folder and reads it again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.llm.frames import others, stage
from tankline.llm.mixing import mix_sources
from tankline.llm.near_duplicates import keep_one_of_each
from tankline.llm.packing import pack_documents
from tankline.llm.quality_rules import judge_quality
from tankline.llm.tokens import default_tokenizer
from tankline.llm.toxicity import fit_toxicity, score_toxicity
from tankline.plans import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the voting rules together hold to be good, short ones too, if they have words and repeat few."""
    return judge_quality(docs, min_words=1).where("kept").select(*others(docs))


def civil_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.7, by a model fitted on the labels of those that are left."""
    machine = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, machine).where("score < 0.7").select(*others(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*others(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of up to 2048 tokens, none of which crosses documents."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", civil_documents),
    ("near duplicates", distinct_documents),
    ("mixing", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
