"""Text columns against a plain-Python statement of their rules, on generated and odd inputs."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpusflow.functions.text import clean_text, parse_label, strip_text, token_count, word_tokens
from corpusflow.sources.tables import load_stop_words


@pytest.fixture(scope="module")
def stop(spark, small_dir):
    return load_stop_words(spark, small_dir)


def words(text, stop):
    """The rule: runs of a-z after lower-casing, without stop words."""
    return [w for w in re.findall("[a-z]+", (text or "").lower()) if w not in stop]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="abTHE the0-9,.\u00e9\n\u3000", max_size=60)), min_size=1, max_size=12))
def test_clean_text_and_count_follow_the_rule(spark, stop, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(clean_text("t", stop).alias("c"), token_count(word_tokens("t", stop)).alias("n")).collect()
    assert [(r.c, r.n) for r in got] == [(" ".join(words(t, set(stop))), len(words(t, set(stop)))) for t in texts]


@pytest.mark.parametrize("edge", ["\t", "\u3000", "\xa0", "\r\n", "\u2028"])
def test_strip_takes_every_kind_of_white_space_off_both_ends_only(spark, edge):
    df = spark.createDataFrame([(f"{edge}one{edge}two{edge}{edge}",), (edge,), (None,)], "t string")
    assert [r.s for r in df.select(strip_text("t").alias("s")).collect()] == [f"one{edge}two", "", None]


def test_strip_reads_long_inner_white_space_once(spark):
    df = spark.range(8).select(F.expr("concat(' a', repeat(' ', 200000), 'b ')").alias("t"))
    began = time.monotonic()
    assert {r.n for r in df.select(F.length(strip_text("t")).alias("n")).collect()} == {200_002}
    assert time.monotonic() - began < 20  # minutes if each blank starts another search for the end


def test_parse_label_truncates_and_rejects(spark):
    vals = ["2.0 ", "+1", ".5", "-2.99", "1,0", "0x1", "", "12345678901", "007"]
    df = spark.createDataFrame([(v,) for v in vals], "l string")
    got = [r.p for r in df.select(parse_label("l").alias("p")).collect()]
    assert got == [2, 1, 0, -2, None, None, None, None, 7]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=40), min_size=1, max_size=8))
def test_cleaning_is_idempotent(spark, stop, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(clean_text("t", stop).alias("c"))
    twice = once.select("c", clean_text("c", stop).alias("cc")).collect()
    assert all(r.c == r.cc for r in twice)
