import os
import random

import numpy as np
from pyspark.sql import functions as F

from mallpulse.llm.language_codes import codewords, document_languages, held_out, keep_known_languages, language, train


def test_codewords_differ_in_many_bits():
    for n in (2, 3, 4, 9, 40):
        code = codewords(n)
        distance = (code[:, None] != code[None]).sum(2) + 1000 * np.eye(n, dtype=int)
        assert distance.min() >= max(1, code.shape[1] // 4), n


def test_held_out_accuracy(spark):
    found = document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    truth = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "lang")
    row = found.join(truth, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.min("score"), F.max("score")).first()
    assert row[0] > 0.97 and row[1] > 150 and 0 <= row[2] <= row[3] <= 1


def test_odd_texts_and_tables(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en", 1), (2, "le chat et le chien", "fr", 1), (3, None, "fr", 1), (4, "", "en", 1), (5, "12 ?!", None, 1), (6, "the dog", None, 1)],
                                 "doc_id int, text string, lang string, score int")
    model = train(docs)
    got = {r["doc_id"]: r["p"] for r in docs.select("doc_id", language("text", model).alias("p")).collect()}
    assert [got[n]["lang"] for n in range(1, 7)] == ["en", "fr", "und", "und", "und", "en"]
    assert {r["doc_id"] for r in keep_known_languages(docs).collect()} == {1, 2, 6} and keep_known_languages(docs).columns == docs.columns
    none = train(docs.where("false"))
    assert none.predict("some text") == ("und", 0.0)


def test_only_text_in_a_known_language_is_kept(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    clean = [r["text"] for r in docs.where(held_out("doc_id")).collect()]
    model = train(docs.where(~held_out("doc_id")))
    share = lambda texts: sum(model.decode(t)[2] for t in texts) / len(texts)
    assert share(clean) >= 0.999 and share([" ".join(t.split()[:4]) for t in clean]) >= 0.99

    # Made-up junk: random letters and digits.
    rng = random.Random(6)
    junk = [" ".join("".join(rng.choice(signs) for _ in range(rng.randint(2, 12))) for _ in range(60)) for signs in ("abcdefghijklmnopqrstuvwxyz", "0123456789abcdef") for _ in range(50)]
    assert share(junk) <= 0.05
    without_german = train(docs.where("lang != 'de'"))
    german = [r["text"] for r in docs.where("lang = 'de'").collect()]
    assert sum(without_german.decode(t)[2] for t in german) <= 0.1 * len(german)
    added = docs.union(spark.createDataFrame([(10**9 + n, text, None) for n, text in enumerate(junk)], docs.schema))
    kept = keep_known_languages(added)
    assert kept.where("doc_id >= 1000000000").count() <= 5 and kept.where("doc_id < 1000000000").count() >= 0.999 * docs.count()


def test_texts_stay_if_no_document_names_its_language(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", None), (2, "12 ?!", None), (3, None, None)], "doc_id int, text string, lang string")
    assert [r["doc_id"] for r in keep_known_languages(docs).collect()] == [1]
