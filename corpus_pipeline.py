"""From raw documents to token ids of a training corpus.

``STAGES`` run in order, each over all documents that the one before it kept. Every stage's result
is written as Parquet and read again, so a later failure never repeats earlier stages' work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.benchmark_index import drop_contaminated
from mallpulse.llm.byte_bpe import encode
from mallpulse.llm.jaccard_join import keep_one_per_class
from mallpulse.llm.language_codes import keep_known_languages
from mallpulse.llm.personal_data import mask_personal_data
from mallpulse.llm.storage import read_table, stored


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the languages that the documents name."""
    return keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return keep_one_per_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts; the character counts follow."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; the digest of the decoded bytes lets readers compare them with the text."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode(docs, ranks_file, with_decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [("language ID", language), ("near duplicates", near_duplicates), ("benchmark decontamination", decontamination),
          ("personal data", personal_data), ("token ids", token_ids)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
