import tiktoken

from mallpulse.llm.byte_bpe import SPLIT_PATTERN, decode, encode, read_ranks, split_words

import numpy as np


def test_every_text_equals_the_library_and_decodes_to_itself(spark, tokenizer_dir, odd_texts):
    file = f"{tokenizer_dir}/byte_bpe_50k.tiktoken"
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(file), special_tokens={})
    texts = odd_texts + ["a   b", "a \nb", "a  \nb", "a\n \nb", "a\n b ", "x \t y", "  b", "a  b  "]
    rows = [(n, text, 5) for n, text in enumerate(texts)] * 2 + [(None, "no id", 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids int").repartition(3)
    got, at_once = decode(encode(docs, file), file).collect(), encode(docs, file, with_decoded=True).collect()
    assert len(got) == len(at_once) == len(rows)
    for row in got + at_once:
        text = "no id" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text), text
        assert bytes(row["decoded"]) == text.encode()


def test_words_join_to_the_text(odd_texts):
    assert all("".join(split_words(text or "")) == (text or "") for text in odd_texts)


def test_no_documents(spark, tokenizer_dir):
    assert encode(spark.createDataFrame([], "doc_id int, text string"), f"{tokenizer_dir}/byte_bpe_50k.tiktoken").count() == 0
