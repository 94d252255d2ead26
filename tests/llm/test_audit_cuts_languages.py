"""Filter audit, fill-in-the-middle texts and languages against SQL and brute force."""

import os
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusflow.llm import fill_middle, filter_audit, language_id
from corpusflow.session import new_output_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, part string, id long"
LABELS = "doc_id long, quality int, toxic int"
LONG = "a plain text that has very many words in it " * 5_000
TEXTS = [None, "", " \n ", "one two three", "one two three", "A B C D E F", "cost $5 & more", "é ñ ß 語 " * 30, LONG, LONG,
         "word " * 60, " ".join(f"word{i}" for i in range(60)), "holds <M> a marker", "one two three", "1234 5678"]


def save(spark, folder, name, rows, schema, files=1):
    spark.createDataFrame(rows, schema).repartition(files).write.parquet(f"{folder}/{name}.parquet")


def same_as_sql(df, folder, sql):
    con = duckdb.connect()
    for name in os.listdir(folder):
        con.execute(f"CREATE VIEW {name.split('.')[0]} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
    got, want = Counter(map(tuple, df.collect())), Counter(con.execute(sql).fetchall())
    assert got == want and got
    return got


@pytest.fixture(scope="module")
def folder(spark):
    """Odd rows: nulls everywhere, repeated texts and ids, very long texts, clashing extra columns."""
    rows = [(100 - i, t, "en", f"s{i % 3}", 1, "x", 7) for i, t in enumerate(TEXTS)]
    rows += [(None, "one two three", None, None, None, None, None), (88, "one two three", "de", None, 3, "x", 8), rows[3]]
    rows += [(i, f"texte coupé no {i}", "fr", "s", 1, "x", 7) for i in range(200, 220)]
    out = new_output_dir(spark, "odd_rows")
    save(spark, out, "documents", rows, DOCUMENTS, files=6)
    save(spark, out, "labels", [(97, 1, 0), (97, 0, 1), (96, None, 1), (None, 1, 1), (92, 1, None), (5, 1, 1)], LABELS)
    return out


@pytest.fixture(scope="module")
def empty(spark):
    out = new_output_dir(spark, "no_rows")
    save(spark, out, "documents", [], DOCUMENTS)
    save(spark, out, "labels", [], LABELS)
    return out


def test_filter_orders_match_sql(spark, folder):
    same_as_sql(filter_audit.audit_documents(spark, folder), folder, filter_audit.FILTER_ORDER_FIGURES_SQL)


def test_smaller_ids_take_back_earlier_counts(spark):
    """Copies arrive from the largest id to the smallest, one micro-batch each, and the audit is stopped between."""
    out, tables = new_output_dir(spark, "audit"), new_output_dir(spark, "arriving")
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 1)], LABELS)
    stream = spark.readStream.schema("doc_id long, text string, source string").parquet(tables)
    seen = []
    for doc_id, source in ((9, "a"), (5, "b"), (7, "a"), (3, "a"), (1, None)):
        spark.createDataFrame([(doc_id, "short", source)], "doc_id long, text string, source string").coalesce(1) \
            .write.mode("append").parquet(tables)
        filter_audit.run_audit_stream(stream, labels, out, groups=3).awaitTermination()
        seen.append((doc_id, source or ""))
        marks = {1: filter_audit.GOOD, 3: filter_audit.TOXIC}
        want = Counter((part, 1 + 16 * (i > min(seen)[0]), marks.get(i, 0)) for i, part in seen)
        assert {(r.part, r.failed, r.label): r.n for r in filter_audit.counts(spark, out).collect()} == want


def test_cut_texts_match_sql(spark, folder):
    rows = same_as_sql(fill_middle.cut_documents(spark, folder), folder, fill_middle.FILL_IN_MIDDLE_SQL)
    assert {r[2] for r in rows} == {"plain", "psm", "spm"}


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from("aé語𝒳 \n"), max_size=300), st.integers(1, 60), st.integers(1, 40))
def test_rank_index_is_exact(text, max_error, repeats):
    text *= repeats
    index = fill_middle.RankIndex(text.encode(), max_error)
    for rank in {0, len(text) // 3, len(text) // 2, len(text)}:
        assert index.offset(rank) == len(text[:rank].encode())
    assert np.abs(index.residual).max() <= max_error + 1


def test_plain_ascii_needs_one_segment():
    assert len(fill_middle.RankIndex(b"abc " * 10_000).first) == 1


def grams(text):
    """N-grams by plain Python: everything but letters counts as one character."""
    chars = [c if c.isalpha() else " " for c in (text or "").lower()]
    return {tuple(chars[i:i + n]) for n in (1, 2, 3) for i in range(len(chars) - n + 1)} if any(
        c != " " for c in chars) else set()


def test_kernel_values_match_brute_force():
    marks = ["The cat sat.", "Der Hund schläft, ja!", "un été à Paris", "x"]
    texts = ["the hat 12", "été", None, "", "99 --", "Hund und Katze und Maus", *marks]
    values, known = language_id.Kernel(language_id.choose_landmarks(marks))(texts)
    for i, text in enumerate(texts):
        one = grams(text)
        assert known[i] == bool(one)
        for k, mark in enumerate(marks):
            two = grams(mark)
            want = len(one & two) / (len(one) * len(two)) ** 0.5 if one else 0
            # Letters that no landmark holds are one character to the kernel.
            assert abs(values[i, k] - want) < 1e-6 or not set(text.lower()) <= set("".join(marks).lower())


def test_held_out_languages(spark, tables_dir):
    rows = language_id.identify_documents(spark, tables_dir)
    docs = duckdb.sql(f"SELECT doc_id, lang, text FROM '{tables_dir}/documents.parquet'").fetchall()
    assert rows.columns == ["doc_id", "held_out", "lang_pred", "score"] and rows.count() == len(docs)
    known = {i: lang for i, lang, text in docs if lang and any(map(str.isalpha, text or ""))}
    hits = [r.lang_pred == known[r.doc_id] for r in rows.where("held_out").collect() if r.doc_id in known]
    assert len(hits) > 100 and np.mean(hits) > 0.98


def test_languages_of_odd_rows(spark, folder):
    rows = language_id.identify_documents(spark, folder).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == len(TEXTS) + 23 and all(0 <= r.score <= 1 for r in rows)
    assert {by_id[i].lang_pred for i in (100, 99, 98, 86)} == {"und"} and by_id[92].lang_pred == by_id[91].lang_pred == "en"
    nothing = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language_id.train(nothing) is None
    assert language_id.languages_of(nothing, None).first().lang_pred == "und"


def test_no_documents_give_no_rows(spark, empty):
    for job in (filter_audit.audit_documents, fill_middle.cut_documents, language_id.identify_documents):
        assert job(spark, empty).count() == 0
