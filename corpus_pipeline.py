"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before has kept, and is written before the next
one starts.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkflow.llm.exact import exact_copies
from perkflow.llm.mixing import mix
from perkflow.llm.near import near_copies
from perkflow.llm.packing import packed_sequences
from perkflow.llm.quality import learn_quality, with_quality
from perkflow.llm.tokens import tokenizer_file
from perkflow.session import job_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules, learned from all labels, reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    score = "_quality_score"
    return with_quality(docs, learn_quality(docs, labels), name=score).where(F.col(score) >= 0.5).drop(score)


def kept(docs: DataFrame, decide: Callable[..., DataFrame]) -> DataFrame:
    """The rows that ``decide`` keeps.

    Rows get a number of their own, as ids may be missing or repeated: a
    document that is delivered twice is a copy, and one that shares its id with
    another text is not lost.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    dropped = decide(rows, key="_row").where("not kept").select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text; null and empty texts are one text."""
    return kept(docs, exact_copies)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles; blank texts stay."""
    return kept(docs, near_copies)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources to their target weights: a document has as many rows as the mix takes copies of it.

    Documents are told apart by id and text.  A null source is a source of its
    own; texts without words add nothing to a mix and are left out.
    """
    docs = docs.withColumn("_id", F.xxhash64("doc_id", "text"))
    copies = (mix(docs, key="_id").where("taken > 0").select(F.col("doc_id").alias("_id"), (F.col("taken") / F.col("size")).cast("int").alias("_copies"))
              .dropDuplicates(["_id"]))
    repeated = docs.join(copies, "_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.drop("_id", "_copies", "_copy")


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all rows into sequences of at most 2048."""
    return packed_sequences(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality", good_documents),
    ("exact copies", different_documents),
    ("near copies", dissimilar_documents),
    ("mixing", mixed_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written to the shared folder."""
    docs, path = spark.read.parquet(f"{sf_dir}/documents.parquet"), job_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
