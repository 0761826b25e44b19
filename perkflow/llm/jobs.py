"""The corpus operators on the tables of a folder, with the settings of regular runs.

Every job takes the session and the folder that holds the tables.  Some
return digests of what the operator makes (checksums of texts and token ids),
so that results can be compared without the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkflow.llm.codes import read_codes, write_codes
from perkflow.llm.common import written
from perkflow.llm.exact import exact_copies
from perkflow.llm.language import identify, learn_languages
from perkflow.llm.mixing import mix
from perkflow.llm.near import near_copies
from perkflow.llm.packing import encoded_pieces, packed
from perkflow.llm.quality import learn_quality, with_quality
from perkflow.llm.scoring import score_texts
from perkflow.llm.sharding import shard
from perkflow.llm.tokens import tokenizer_file
from perkflow.llm.vectors import near_vectors
from perkflow.session import job_dir

SEQUENCE_TOKENS = 2048


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def fold(parts: int) -> Column:
    """A document's part in a split for training and test, by a checksum of its id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(parts))


def text_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every document by a language model of four fifths of them."""
    scores = score_texts(documents(spark, base), fold(5) != 1)
    return scores.withColumn("held_out", fold(5) == 1)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Training sequences of at most 2048 tokens: where every piece of every document lies."""
    pieces = encoded_pieces(documents(spark, base), tokenizer_file("word_bpe_49k.json"), 1, SEQUENCE_TOKENS)
    return packed(written(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "packed-pieces"), SEQUENCE_TOKENS)


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document the one that stays of all with its text."""
    return exact_copies(documents(spark, base))


def coded_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of all documents as directly addressable codes, and read them back."""
    path = job_dir(spark, "llm/token-codes")
    write_codes(documents(spark, base), path, tokenizer_file("byte_bpe_50k.json"), 2)
    return read_codes(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = documents(spark, base)
    return identify(docs, learn_languages(docs.where(fold(5) != 0)), keep={"held_out": fold(5) == 0})


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How often each document enters a mix in which sources weigh 5, 2 and 1 in turn."""
    return mix(documents(spark, base)).drop("sources")


def vector_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings of the same label with a cosine of 0.98 or more."""
    return near_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, by rules learned from two thirds of the labels."""
    labels = spark.read.parquet(f"{base}/labels.parquet").where(fold(3) != 1)
    docs = documents(spark, base).select("doc_id", "text")
    scored = with_quality(docs, learn_quality(docs, labels)).drop("text")
    return scored.withColumns({"predicted": (F.col("score") >= 0.5).cast("int"), "held_out": fold(3) == 1})


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are similar by 80 % or more."""
    return near_copies(documents(spark, base), length=2)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Forty shards of nearly equal bytes that keep equal texts together."""
    return shard(documents(spark, base), 40).withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
