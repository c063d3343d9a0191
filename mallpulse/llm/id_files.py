"""Token-id files packed with word-aligned codes.

Ids are stored in 64-bit words. The top four bits of a word name its selector, which says how
many ids of how many bits the other sixty bits hold: sixty 1-bit ids down to one 60-bit id.
Ids of more than sixty bits are escaped: the word then holds an index into the block's list of
wide ids. Every document starts on a new word, and a block lists where, so one document can be
read without unpacking the rest, and whole blocks unpack with a few array operations.

A dataset is a folder of Parquet files with one row per block of consecutive documents. Its
documents are in ascending ``doc_id`` order: shard by shard, block by block.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallpulse.llm.storage import new_path, read_table
from mallpulse.llm.word_cache import by_bytes, packed, text_encoder

#: Selector n holds PACKINGS[n - 1]: ids per word, bits per id. Selector 15 is the escape.
PACKINGS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12),
            (4, 15), (3, 20), (2, 30), (1, 60)]
ESCAPE = 15
IDS_PER_WORD = np.array([0, *(many for many, _ in PACKINGS), 1], np.uint8)
WALL = 255

BLOCK_CHARS = 2_000_000

BLOCK_SCHEMA = ("shard int, block int, doc_ids array<bigint>, n_tokens array<bigint>, first bigint, "
                "word_offsets array<bigint>, words binary, wide binary")


def pack(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack the ids of consecutive documents.

    Returns the 64-bit words, the offset of each document's first word, and the escaped ids.
    """
    ids, ends = ids.astype(np.uint64), np.cumsum(lengths)
    # Bits of every id, then the widest of each run of ids, doubling the run. A wall after each
    # document keeps words from reaching into the next one.
    widest = {1: np.insert(np.frexp(ids.astype(np.float64))[1].astype(np.uint8), ends, WALL)}
    selector = np.where(widest[1] <= 60, np.uint8(len(PACKINGS)), np.uint8(ESCAPE))
    for number, (many, bits) in reversed(list(enumerate(PACKINGS[:-1], 1))):
        half = next(k for k in reversed(widest) if 2 * k >= many)
        run, more = widest[half], many - half
        widest[many] = np.maximum(run[:-more], run[more:])
        selector[:len(widest[many])][widest[many] <= bits] = number
    walls, counts, starts, i = (ends + np.arange(len(ends))).tolist(), IDS_PER_WORD[selector].tobytes(), [], 0
    for wall in walls:
        while i < wall:
            starts.append(i)
            i += counts[i]
        i = wall + 1
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    starts -= np.searchsorted(walls, starts)
    words = chosen.astype(np.uint64) << np.uint64(60)
    for number, (many, bits) in enumerate(PACKINGS, 1):
        rows = np.flatnonzero(chosen == number)
        for k in range(many if len(rows) else 0):
            words[rows] |= ids[starts[rows] + k] << np.uint64(k * bits)
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(starts, ends - lengths), ids[starts[escaped]]


def unpack(words: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """The ids held by ``words``; ``wide`` are the block's escaped ids."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    many = IDS_PER_WORD[chosen].astype(np.int64)
    starts = np.cumsum(many) - many
    ids = np.empty(int(many.sum()), np.uint64)
    for number, (count, bits) in enumerate(PACKINGS, 1):
        rows = np.flatnonzero(chosen == number)
        mask = np.uint64((1 << bits) - 1)
        for k in range(count if len(rows) else 0):
            ids[starts[rows] + k] = (words[rows] >> np.uint64(k * bits)) & mask
    escaped = np.flatnonzero(chosen == ESCAPE)
    ids[starts[escaped]] = wide[(words[escaped] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return ids


def write_id_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode whole texts and write their ids to the folder ``path`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``end_id`` closes every
    document. A null text counts as empty; a null ``doc_id`` sorts first; rows that share an id
    follow each other in the order of their texts.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, shard = text_encoder(tokenizer_file), TaskContext.get().partitionId()
        end, number, first = packed([end_id]), 0, 0
        for batch in batches:
            texts, doc_ids = batch["text"].fillna("").tolist(), batch["doc_id"].astype("Int64")
            for part in by_bytes(texts, BLOCK_CHARS):
                encoded = [ids + end for ids in encode(texts[part])]
                lengths = np.array([len(ids) // 4 for ids in encoded], np.int64)
                words, offsets, wide = pack(np.frombuffer(b"".join(encoded), "<u4"), lengths)
                yield pd.DataFrame({
                    "shard": [shard], "block": [number],
                    "doc_ids": [[None if x is pd.NA else int(x) for x in doc_ids[part]]],
                    "n_tokens": [lengths], "first": [first], "word_offsets": [offsets],
                    "words": [words.astype("<u8").tobytes()], "wide": [wide.astype("<u8").tobytes()]})
                number, first = number + 1, first + int(lengths.sum())

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_id_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read a dataset back: per document its place, token count, checksum and, if asked, its ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of its
    ids as little-endian unsigned 32-bit integers.
    """
    columns = ["shard", "doc_id", "first", "n_tokens", "ids_crc32"] + ["ids"] * with_ids

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = unpack(np.frombuffer(row.words, "<u8"), np.frombuffer(row.wide, "<u8"))
                ends = np.cumsum(row.n_tokens)
                each = np.split(ids, ends[:-1])
                yield pd.DataFrame({
                    "shard": row.shard, "doc_id": pd.array([None if x is None or x != x else int(x) for x in row.doc_ids], "Int64"),
                    "first": row.first + ends - row.n_tokens, "n_tokens": row.n_tokens,
                    "ids_crc32": [zlib.crc32(x.astype("<u4").tobytes()) for x in each],
                    "ids": [x.astype(np.int64) for x in each] if with_ids else None})[columns]

    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    schema = "shard int, doc_id bigint, first bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    # One row per written shard: small enough for one window and for a broadcast at any size.
    sizes = stored.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("size"))
    before = sizes.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    return (stored.mapInPandas(documents, schema).join(F.broadcast(before), "shard")
            .select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids))


def document_id_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents as packed files and return what the files say per document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = new_path(spark, "id_files")
    write_id_files(read_table(spark, tables_dir, "documents"), path, f"{folder}/word_bpe_49k.json", end_id=2)
    return read_id_files(spark, path, with_ids=False)
