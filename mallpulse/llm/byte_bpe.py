"""Byte-level BPE encoding that treats each distinct word of a corpus once, and decoding.

Texts are read in blocks. A block lists its distinct words, and each text becomes the positions of
its words in that list. The lists are dealt out by a hash of the word, so that all blocks' copies
of a word meet in one task, which encodes it once. The ids go back to their blocks, where every
text is put together by position. Words travel packed, many to a row. Decoding looks the ids up in
the vocabulary's table of token bytes.

A word here starts at a space that follows a visible character. The vocabulary's split pattern
never matches across such a place, so a word may hold several matches but never a part of one.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.storage import read_table, stored_in_buckets
from mallpulse.llm.word_cache import WordCache, by_bytes, packed

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WORD_START = re.compile(r"(?<=\S)(?= )")
UNUSUAL_SPACES = re.compile(r" (?:\s|\Z)")

BLOCK_CHARS = 16_000_000

#: A task meets each word of its share of the corpus in many blocks, one after the other.
REMEMBERED_WORDS = 100_000

BLOCK_SCHEMA = "block string, part int, words binary, doc_ids array<bigint>, n_words array<bigint>, positions binary"
DECODED_SCHEMA = "doc_id bigint, ids binary, decoded binary"


def split_words(text: str) -> list[str]:
    """Cut a text at every space that follows a visible character; the pieces join to the text."""
    if UNUSUAL_SPACES.search(text):
        return WORD_START.split(text)
    return text.replace(" ", "\0 ").split("\0") if "\0" not in text else WORD_START.split(text)


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def word_encoder(ranks_file: str) -> WordCache:
    import tiktoken

    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_file), special_tokens={})
    return WordCache(lambda words: [packed(encoding.encode_ordinary(word)) for word in words], REMEMBERED_WORDS)


def encode(docs: DataFrame, ranks_file: str, with_decoded: bool = False) -> DataFrame:
    """``(doc_id, ids)`` of whole texts; ids are little-endian unsigned 32-bit integers in bytes.

    ``with_decoded`` adds what ``decode`` would, in the same Python workers instead of further ones.

    Reads ``doc_id`` and ``text``; other columns are ignored. A null text counts as empty and has
    no ids. Every row gives one row, repeated and null ``doc_id`` included.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            doc_ids = [None if x is pd.NA else int(x) for x in batch["doc_id"].astype("Int64")]
            for some in by_bytes(texts, BLOCK_CHARS):
                block, number_of, numbers, n_words = uuid.uuid4().hex, {}, [], []
                for text in texts[some]:
                    words = split_words(text)
                    numbers.append(np.fromiter((number_of.setdefault(w, len(number_of)) for w in words), np.int32, len(words)))
                    n_words.append(len(words))
                encoded = [w.encode("utf-8", "surrogatepass") for w in number_of]
                part_of = np.fromiter((zlib.crc32(w) % parts for w in encoded), np.int32, len(encoded))
                order = np.array(sorted(range(len(encoded)), key=encoded.__getitem__), np.int64)  # neighbours compress well
                order = order[np.argsort(part_of[order], kind="stable")]
                place = np.empty(len(order), np.int32)
                place[order] = np.arange(len(order), dtype=np.int32)
                yield pd.DataFrame({"block": [block], "part": [None], "words": [None], "doc_ids": [doc_ids[some]], "n_words": [n_words],
                                    "positions": [pack_numbers(place[np.concatenate(numbers)])]})
                found, starts = np.unique(part_of[order], return_index=True)
                groups = np.split(order, starts[1:])
                yield pd.DataFrame({"block": block, "part": found, "words": [pack_words([encoded[i] for i in group]) for group in groups],
                                    "doc_ids": None, "n_words": None, "positions": None})

    def encoded_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = word_encoder(ranks_file)
        for batch in batches:
            for row in batch.itertuples():
                words = [w.decode("utf-8", "surrogatepass") for w in unpack_words(row.words)]
                ids = list(map(cache.look_up([words]), words))
                yield pd.DataFrame({"block": [row.block], "part": [row.part], "ids": [pack_words(ids)]})

    def texts_put_together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids_of = [ids for _, packed_ids in sorted((x["part"], bytes(x["ids"])) for x in row.encoded) for ids in unpack_words(packed_ids)]
                positions, ends = unpack_numbers(row.positions), list(accumulate(row.n_words))
                texts = [b"".join(map(ids_of.__getitem__, positions[end - n:end].tolist())) for end, n in zip(ends, row.n_words, strict=True)]
                doc_ids = pd.array([None if x is None or x != x else int(x) for x in row.doc_ids], "Int64")
                for some in by_bytes(texts, BLOCK_CHARS):
                    yield pd.DataFrame({"doc_id": doc_ids[some], "ids": texts[some]})

    def texts_and_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return add_decoded(texts_put_together(batches), ranks_file)

    read = stored_in_buckets(docs.select("doc_id", "text").mapInPandas(blocks, BLOCK_SCHEMA), "word_blocks", "block", parts)
    words = (read.where("part is not null").select("block", "part", "words").repartition(parts, "part")
             .mapInPandas(encoded_words, "block string, part int, ids binary"))
    of_block = words.groupBy("block").agg(F.collect_list(F.struct("part", "ids")).alias("encoded"))  # one row per part
    return (read.where("part is null").select("block", "doc_ids", "n_words", "positions").join(of_block, "block")
            .mapInPandas(texts_and_bytes if with_decoded else texts_put_together, DECODED_SCHEMA if with_decoded else "doc_id bigint, ids binary"))


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, their bytes sorted by place value, since the high ones hardly vary."""
    return zstandard.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack_numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def pack_words(words: list[bytes]) -> bytes:
    """Byte strings in one, compressed: their number, their lengths, then all their bytes."""
    return zstandard.compress(np.array([len(words), *map(len, words)], "<u4").tobytes() + b"".join(words), 1)


def unpack_words(data: bytes) -> list[bytes]:
    data = zstandard.decompress(data)
    n = int(np.frombuffer(data, "<u4", 1)[0])
    ends = (np.cumsum(np.frombuffer(data, "<u4", n, 4), dtype=np.int64) + 4 * (n + 1)).tolist()
    return [data[a:b] for a, b in zip([4 * (n + 1), *ends[:-1]], ends, strict=True)] if n else []


def add_decoded(batches: Iterator[pd.DataFrame], ranks_file: str) -> Iterator[pd.DataFrame]:
    bytes_of = {rank: token for token, rank in read_ranks(ranks_file).items()}
    for batch in batches:
        yield batch.assign(decoded=[b"".join(map(bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in batch["ids"]])


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for.

    The table of token bytes has one entry per id of the vocabulary, so every task can hold it.
    """
    return encoded.select("doc_id", "ids").mapInPandas(lambda batches: add_decoded(batches, ranks_file), DECODED_SCHEMA)


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per document: number of ids, digest of the ids, and digest of the bytes they decode to."""
    return encode(docs, ranks_file, with_decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_byte_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents with the byte-level vocabulary and decode them again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(read_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.tiktoken")
