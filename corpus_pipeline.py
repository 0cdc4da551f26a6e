"""From raw documents to packed training sequences.

Each stage is a function ``(spark, docs, folder) -> DataFrame`` and is judged on what the stage
before it kept; ``run`` writes each result as Parquet and reads it back for the next stage.  All
stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import decontamination, language_id, ngram_join, packing, personal_data, tokens
from txrisk.session import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised; those that the classifier rejects go."""
    model = language_id.fit(docs.where(F.col("lang").isNotNull()))
    return language_id.keep_recognised(docs, model)


def one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.keep_one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("matches") == 0).select(*docs.columns)


def masked_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = personal_data.find_personal_data(docs, mask=True)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, placed in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, tokens.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_per_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", masked_personal_data),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; the result of the last one."""
    docs, written = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
