"""Corpus operators applied with production parameters to the tables of one folder.

Each function takes (spark, folder) and returns one row per document, page or query.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotide.llm import language, toxicity
from geotide.llm.byte_pairs import encode_texts, read_vocabulary, token_digests
from geotide.llm.decontamination import benchmark_hits
from geotide.llm.mixing import mix_sources, source_sizes
from geotide.llm.near_duplicates import near_duplicates
from geotide.llm.neighbours import nearest
from geotide.llm.secrets import find_secrets
from geotide.llm.token_files import read_token_files, token_checksums, write_token_files
from geotide.llm.url_filter import judge_urls
from geotide.llm.warc import read_archive, record_fields, write_archive
from geotide.session import new_run_dir

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
PIECES = "byte_bpe_multi_50k.tiktoken"
#: Sources are weighted by this power of their size, which lifts small ones.
SIZE_POWER = 0.7
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def decontamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark."""
    hits = benchmark_hits(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        "items_sha256",
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-identical documents of each document, and whether it is the one to keep."""
    return near_duplicates(_table(spark, base_dir, "documents"), percent=85)


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes every document's token ids in doc_id order; returns each one's place and checksum from the files."""
    folder = new_run_dir(spark, "tokens")
    write_token_files(_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), folder)
    return token_checksums(read_token_files(spark, folder))


def byte_pair_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encodes every document's text by byte pairs and decodes it again; returns digests of the ids and of the bytes."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    tokens = encode_texts(_table(spark, base_dir, "documents").select("doc_id", "text"), vocabulary)
    return token_digests(tokens, vocabulary)


def web_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives every page as a WARC record and describes the records as read back."""
    folder = new_run_dir(spark, "archive")
    write_archive(_table(spark, base_dir, "pages"), folder)
    return record_fields(read_archive(spark, folder))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document in an order that mixes sources by their damped size."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "source")
    return mix_sources(documents, {s: n**SIZE_POWER for s, n in source_sizes(documents).items()} or {None: 1})


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans of credentials in every document."""
    return find_secrets(_table(spark, base_dir, "documents"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(_table(spark, base_dir, "pages").select("page_id", "url"), rules).drop("url")


def _held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their id, is kept out of all training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic, by a machine trained on labelled documents that are not held out."""
    documents = _table(spark, base_dir, "documents")
    machine = toxicity.train_on(documents, _table(spark, base_dir, "labels").where(~_held_out()))
    scored = toxicity.score_toxicity(documents, machine)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learned from the documents that are not held out."""
    documents = _table(spark, base_dir, "documents")
    pieces = language.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    model = language.train_on(documents.where(~_held_out()), pieces)
    return language.identify(documents, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, base_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
