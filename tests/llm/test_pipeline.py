"""The whole pipeline on small tables, and every operator on tables without rows.

All texts, insults, credentials and benchmark items are made up for these tests.
"""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from corpusflow.llm import decontamination, lattice_lm, near_copies, packing, page_text, quality_rules, repeats, secrets
from corpusflow.llm import token_files, toxicity
from corpusflow.session import new_output_dir

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
SCHEMAS = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
           "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string",
           "pages": "page_id long, url string, html string"}
OPERATORS = [toxicity.score_documents, quality_rules.judge_documents, lattice_lm.score_documents, packing.pack_documents,
             page_text.extract_pages, near_copies.group_documents, token_files.encode_documents,
             decontamination.check_documents, repeats.cut_documents, secrets.scan_documents, corpus_pipeline.run]


def save(spark, **tables):
    folder = new_output_dir(spark, "small_tables")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def no_rows(spark):
    return save(spark)


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f"{f.__module__.rpartition('.')[2]}.{f.__name__}")
def test_tables_without_rows_give_no_rows(spark, no_rows, operator):
    assert operator(spark, no_rows).collect() == []


def prose(rng, words=60):
    """Few different words, so that none goes with a label by chance."""
    return " ".join(f"word{i}" for i in rng.integers(0, 20, words))


def test_pipeline_drops_masks_and_packs(spark):
    """One labelled text in eight holds an insult; nothing else tells the labels apart."""
    rng = np.random.default_rng(5)
    texts = {i: prose(rng) + (" you grumblefink" if i % 8 == 0 else "") for i in range(240)}
    item = " ".join(f"item{i}" for i in range(15))
    clean = prose(rng)
    texts |= {300: clean, 301: clean, 302: clean + " more", 310: f"{prose(rng)} {item}", 321: "", 322: None,
              320: f"{prose(rng)} password=Zx81kQp04v {prose(rng)}"}
    folder = save(spark, documents=[(i, t, "en", "s", len(t or "")) for i, t in texts.items()], benchmark=[(1, item)],
                  labels=[(i, 1, int(i % 8 == 0)) for i in range(240)])
    rows = corpus_pipeline.run(spark, folder).collect()
    assert len(rows) == len({r.doc_id for r in rows})
    assert {r.doc_id for r in rows} ^ ({i for i in range(240) if i % 8} | {300, 320, 321, 322}) == set()

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    texts[320] = texts[320].replace("password=Zx81kQp04v", secrets.MASK)
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.length, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_columns_with_clashing_names_do_no_harm(spark):
    """Extra columns named like those that the operators add or use inside."""
    rng = np.random.default_rng(6)
    docs = spark.createDataFrame([(i, f"{prose(rng)} token=abcdef{i}99 {'x' * i}") for i in range(6)], "doc_id long, text string")
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("https://h.example/").alias("url"), F.col("text").alias("html"))
    names = ["host", "slots", "article", "template", "constant", "spans", "value", "values", "n_live", "owner", "source", "id",
             "n_words", "words", "start", "key", "score", "toxic", "label", "held_out", "item_id", "shingles", "bands"]
    extra = lambda df: df.select("*", *[F.lit(-1).alias(n) for n in names if n not in df.columns])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    same = lambda a, b: sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert same(page_text.extract(extra(pages)), page_text.extract(pages))
    assert same(secrets.find_secrets(extra(docs)), secrets.find_secrets(docs.withColumn("source", F.lit(-1))))
    assert np.allclose(toxicity.train(extra(docs), labels).intercept, toxicity.train(docs, labels).intercept)
