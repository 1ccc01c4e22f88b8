"""The pipeline on a few made-up documents, and on none."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from dockstat.llm.folders import new_folder, written

from .conftest import tokenizer

KIND = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_columns(spark):
    source = random.Random(1)
    words = ["".join(source.choices(["an", "er", "on", "ti"], k=3)) for _ in range(300)]
    prose = lambda n: " ".join(source.choices(words, k=n))
    passage, base = prose(60), prose(200)
    rows = {1: prose(80), 2: prose(30) + "\n" + passage, 3: prose(30) + "\n" + passage, 4: base, 5: base + " more", 6: None,
            7: "12 34", 8: "token = abcdefgh12 " + prose(40)}  # the token is made up
    short = prose(45)
    rows |= {9: short, 10: short + " more"}
    docs = spark.createDataFrame([(i, t, "en", "s", t and len(t)) for i, t in rows.items()], KIND)
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, ""), "test-pipeline")
        seen.append({r.doc_id: r for r in docs.collect()})
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in KIND.split(", ")]
    languages, lines, near, secrets, packed = seen
    assert set(languages) == {1, 2, 3, 4, 5, 8, 9, 10}
    assert lines[2].text == rows[2] and passage not in lines[3].text and lines[3].n_chars == len(lines[3].text)
    assert lines[5].text == "more" and lines[10].text == rows[10]  # passages under 50 words stay
    assert set(near) == {1, 2, 3, 4, 5, 8, 9}
    assert secrets[8].text.startswith("[SECRET] ") and secrets[1].text == rows[1]
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    ids = library.encode(rows[1], add_special_tokens=False).ids + [0]
    assert set(packed) == set(near) and np.frombuffer(packed[1].ids, "<u4").tolist() == ids


def test_documents_stay_where_no_language_is_known(spark):
    rows = [(1, "some text"), (2, "текст"), (3, None), (4, "12 + 3!"), (5, "")]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in rows], KIND)
    assert [(r.doc_id, r.text, r.lang) for r in corpus_pipeline.keep_languages(spark, docs, "").orderBy("doc_id").collect()] == [
        (1, "some text", None), (2, "текст", None)]


def test_near_copies_of_four_fifths_go(spark):
    words = [f"w{i}" for i in range(200)]
    changed = ["new" if i in (30, 75, 120, 165) else w for i, w in enumerate(words)]  # 176 of 216 sequences in common
    rows = [(i, " ".join(w), "en", "s", 1) for i, w in enumerate([words, changed])]
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, KIND), "").collect()] == [0]


def test_no_documents(spark):
    path = new_folder(spark, "test-pipeline")
    spark.createDataFrame([], KIND).write.parquet(f"{path}/documents.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
