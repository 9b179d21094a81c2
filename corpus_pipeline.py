"""Turns a folder of raw documents into token files for training.

The stages reject toxic documents, keep one of each group of near-identical ones, drop
those that hold passages of the benchmark, order the rest so that sources are mixed to
their target weights, and write token ids in that order. Each stage's result is
written as Parquet and read again as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotide.llm.decontamination import benchmark_hits
from geotide.llm.mixing import mix_sources, source_sizes
from geotide.llm.near_duplicates import near_duplicates, text_key
from geotide.llm.queries import SIZE_POWER, TOKENIZER
from geotide.llm.token_files import read_token_files, write_token_files
from geotide.llm.toxicity import score_toxicity, train_on
from geotide.session import new_run_dir

REJECTED_TOXICITY = 0.5
#: Benchmark items of fewer words occur in any text and give no document away.
LEAST_ITEM_WORDS = 3


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the trained machine or their own label call toxic; clean labels don't overrule it."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    machine = train_on(docs, labels)
    labelled = labels.where("toxic = 1").select(F.col("doc_id").alias("_toxic"))
    unlabelled = docs.join(labelled, F.col("doc_id") == F.col("_toxic"), "leftanti")
    return score_toxicity(unlabelled, machine, carry=True).where(F.col("score") < REJECTED_TOXICITY).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group, that with the smallest id; repeated ids with the same text become one."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept"), F.col("text_key").alias("_key")).distinct()
    rows = docs.withColumn("_text", text_key())
    joined = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")) & (F.col("_text") == F.col("_key")), "leftsemi")
    return joined.dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item, or a shorter item as a whole.

    Items of one or two words are exempt, as clean documents hold them too.
    """
    words = F.regexp_count("text", F.lit(r"[0-9A-Za-z[^\x00-\x7F]]+"))
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(words >= LEAST_ITEM_WORDS)
    return benchmark_hits(docs, items, carry=True).where("n_hit = 0").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Orders all documents so that sources, weighted by their damped size, are mixed evenly."""
    weights = {source: n**SIZE_POWER for source, n in source_sizes(docs).items()}
    mixed = mix_sources(docs, weights or {None: 1})
    return mixed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place").select(docs.columns)


def _unused(docs: DataFrame, name: str) -> str:
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes token ids in the order in which the documents are stored, and returns the written rows."""
    folder = new_run_dir(spark, "tokens")
    order = [_unused(docs, "stored_file"), _unused(docs, "stored_row")]
    number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")  # names stop sorting at 100,000 files
    stored = docs.select("*", number.alias(order[0]), F.col("_metadata.row_index").alias(order[1]))
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_token_files(stored.drop("n_chars"), path, folder, order=order)
    return read_token_files(spark, folder).select("doc_id", "source", "lang", "start", "n_tokens", "ids")


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; returns each kept document's token ids and their place."""
    folder = new_run_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
