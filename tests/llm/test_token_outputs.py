import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from mallpulse.llm.id_files import pack, read_id_files, unpack, write_id_files
from mallpulse.llm.token_counts import count_tokens


def test_pack_round_trip_with_escapes_and_document_starts():
    rng = np.random.default_rng(1)
    widths = rng.integers(0, 64, 5000)
    ids = np.array([int(rng.integers(0, 2**62)) >> int(62 - min(w, 62)) for w in widths] + [2**63 + 5, 2**60, 0, 0], np.uint64)
    lengths = np.array([0, 1, 999, 0, 3000, len(ids) - 4000, 0])
    words, offsets, wide = pack(ids, lengths)
    assert len(wide) > 10 and (unpack(words, wide) == ids).all()
    start = offsets[4]
    assert (unpack(words[start:], wide)[:3000] == ids[1000:4000]).all()


def test_small_ids_pack_densely():
    words, _, wide = pack(np.ones(600, np.int64), np.array([600]))
    assert len(words) == 10 and not len(wide)


def test_id_files_round_trip(spark, tmp_path, tokenizer_dir, odd_texts):
    rows = [(i * 3 - 5, text, "extra") for i, text in enumerate(odd_texts)] + [(None, "no id", "x"), (7, "same id", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start string").repartition(5)
    file = f"{tokenizer_dir}/word_bpe_49k.json"
    write_id_files(docs, str(tmp_path / "ids"), file, end_id=2)
    got = sorted(read_id_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["start"])
    tokenizer, start = Tokenizer.from_file(file), 0
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [r["doc_id"] for r in got] == [r[0] for r in expected]
    for row, (_, text, _) in zip(got, expected, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (list(row["ids"]), row["start"], row["n_tokens"]) == (ids, start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_id_files_of_no_documents(spark, tmp_path, tokenizer_dir):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    write_id_files(docs, str(tmp_path / "ids"), f"{tokenizer_dir}/word_bpe_49k.json", end_id=2)
    assert read_id_files(spark, str(tmp_path / "ids")).count() == 0


@pytest.mark.parametrize("copies", [1, 3])
def test_token_counts_equal_the_library(spark, tokenizer_dir, odd_texts, copies):
    file = f"{tokenizer_dir}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    rows = [(i, text, 1) for i, text in enumerate(odd_texts)] * copies
    got = count_tokens(spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int"), file, limit=100).collect()
    assert len(got) == len(rows)
    for row in got:
        text = odd_texts[row["doc_id"]] or ""
        n = len(model.encode(text))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 100)
