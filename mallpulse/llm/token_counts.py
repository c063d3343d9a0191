"""Token counts of whole texts, without keeping the tokens.

Texts are cut at safe boundaries: single spaces between two other characters, which no token of
the vocabulary spans. The pieces are encoded in batches of about equal bytes and only their
lengths are kept, so neither a very long text nor a batch of long texts needs much memory.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.storage import read_table
from mallpulse.llm.word_cache import WordCache, by_bytes

#: The model writes a space as this character, so its own occurrences count as spaces.
SPACE_MARK = "▁"
UNUSUAL_SPACES = re.compile(f"  |^ | $|{SPACE_MARK}")
SAFE_BOUNDARY = re.compile(f"(?<=[^ {SPACE_MARK}]) (?=[^ {SPACE_MARK}])")

BATCH_CHARS = 1_000_000


def safe_pieces(text: str) -> list[str]:
    """Cut a text where its tokens can be counted separately."""
    return SAFE_BOUNDARY.split(text) if UNUSUAL_SPACES.search(text) else text.split(" ")


@lru_cache(maxsize=2)
def piece_counter(model_file: str) -> Callable[[list[str]], list[int]]:
    """A function from whole texts to their token counts under a ``sentencepiece`` model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)

    def lengths(pieces: list[str]) -> Iterator[int]:
        for part in by_bytes(pieces, BATCH_CHARS):
            yield from map(len, model.encode(pieces[part], num_threads=1))

    cache = WordCache(lengths)

    def count(texts: list[str]) -> list[int]:
        counts = []
        for part in by_bytes(texts, BATCH_CHARS):
            pieces = [safe_pieces(text) for text in texts[part]]
            length_of = cache.look_up(pieces)
            counts += [sum(map(length_of, each)) for each in pieces]
        return counts

    return count


def token_count(text: str | Column, model_file: str) -> Column:
    """Tokens of a text column as the model gives them, without begin or end tokens; null: 0."""

    @F.pandas_udf("bigint")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = piece_counter(model_file)
        for batch in batches:
            yield pd.Series(count(batch.fillna("").tolist()), dtype="int64")

    return counts(text)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it has more than ``limit`` tokens.

    Reads ``doc_id`` and ``text`` and ignores other columns. A null or empty text has 0 of both;
    repeated rows and null ids are kept as they are.
    """
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                        token_count("text", model_file).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, marking those that exceed a 4,096-token context."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, tables_dir, "documents"), f"{folder}/piece_bpe_32k.model")
