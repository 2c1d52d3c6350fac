"""Corpus jobs over a folder of tables: each takes (spark, tables folder) and returns one table.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names, unless
a path is given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpanel.llm.byte_pairs import encode_round_trip
from riskpanel.llm.frames import free_name
from riskpanel.llm.line_dedup import dedup_lines
from riskpanel.llm.main_text import extract_main_text
from riskpanel.llm.merkle import fingerprint_edits, part_count
from riskpanel.llm.ngram_join import ngram_join
from riskpanel.llm.packing import pack_documents
from riskpanel.llm.pitman_yor import language_model_scores
from riskpanel.llm.quality import fit_quality, score_quality
from riskpanel.llm.token_counts import count_tokens
from riskpanel.llm.token_files import read_token_files, token_index, write_token_files
from riskpanel.llm.vector_dedup import near_vectors
from riskpanel.session import checkpoint_dir


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run, shared by the cluster."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def document_token_counts(spark: SparkSession, tables: str, cache: str | None = None, limit: int = 1024) -> DataFrame:
    """Tokens of every document, and whether they exceed ``limit``; name a lasting ``cache`` folder to count only new contents."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), cache or run_folder(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_byte_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text they decode to."""
    return encode_round_trip(table(spark, tables, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Which piece of which document lies where in the training sequences of 2048 tokens."""
    pieces = pack_documents(table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Writes every document's token ids to ORC files and returns their index as read back."""
    folder = run_folder(spark, "token-files")
    write_token_files(table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"), 0, folder)
    return token_index(read_token_files(spark, folder))


def held_out(key: str = "doc_id"):
    """Every fifth document by checksum of its id is kept from training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, tables: str):
    """The quality classifier, fitted on the labelled documents of the tables that aren't held out."""
    return fit_quality(table(spark, tables, "documents"), table(spark, tables, "labels").where(~held_out()), "quality")


def document_quality(spark: SparkSession, tables: str, least: float = 0.3) -> DataFrame:
    """Quality score of every document and whether it reaches ``least``."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_model(spark, tables))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy, with their likeness."""
    docs = table(spark, tables, "documents")
    return fingerprint_edits(docs, part_count(docs, 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))))


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(table(spark, tables, "pages"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Class of near-duplicates of every document, and how many others it is linked with."""
    return ngram_join(table(spark, tables, "documents"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that earlier ones hold."""
    return dedup_lines(table(spark, tables, "documents")).select("doc_id", "text", "n_removed")


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate links and components of every embedding."""
    return near_vectors(table(spark, tables, "embeddings"))


def quality_stage(spark: SparkSession, docs: DataFrame, tables: str, least: float = 0.3) -> DataFrame:
    """Keeps the documents whose quality score reaches ``least``; the classifier learns from the tables' labels."""
    score = free_name("score", docs)
    return score_quality(docs, quality_model(spark, tables), score).where(F.col(score) >= least).select(docs.columns)


def line_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Takes out lines that an earlier document holds, and counts the characters anew."""
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def similarity_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document, that of the smallest id, of each group of near-duplicates, also where rows repeat an id."""
    own, copy = free_name("own", docs), free_name("copy", docs)
    named = docs.withColumn(own, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest")))
    copies = ngram_join(named, key=own).where(F.col(own) != F.col("class_id")).select(own)
    rest = named.join(copies, own, "left_anti")
    # What is left of a group has one id and one text; of rows that repeat both, any one stays.
    return rest.withColumn(copy, F.row_number().over(Window.partitionBy(own).orderBy(F.lit(0)))).where(F.col(copy) == 1).select(docs.columns)


def pack_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the documents into training sequences of 2048 tokens; one row for each piece, with its ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is under a language model of six sevenths of them."""
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = language_model_scores(table(spark, tables, "documents"), ~apart)
    return scores.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
