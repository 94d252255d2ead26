"""Packing, token files and the language model: exact round trips and brute force."""

import math
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpusflow.llm import lattice_lm, packing, token_files
from corpusflow.llm.token_ids import TextEncoder
from corpusflow.llm.wavelet import WaveletMatrix, wavelet_bytes
from corpusflow.session import new_output_dir

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
TEXTS = [None, "", " \n ", "A plain text, it's short.", "tab\there  two  spaces\n\nlines ", "naïve ÉTÉ 12,5 % \x1c odd",
         "long " * 9000, "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int")


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab'sT é1. \n\t　\x1cß-"), max_size=40))
def test_chunks_give_the_ids_of_the_whole_text(text):
    for name, keeps in (("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)):
        encode = TextEncoder(os.path.join(FOLDER, name), keeps, remembered=5)
        assert encode(text).tolist() == encode._tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["a <|endoftext|> b", "x<|endoftext|>", "<|startoftext|>word <|endoftext", "| plain |>"])
def test_names_of_special_tokens_are_encoded_as_the_library_does(text):
    for name, keeps in (("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)):
        file = os.path.join(FOLDER, name)
        assert TextEncoder(file, keeps)(text).tolist() == Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("file, keeps_spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_plain_words_go_straight_to_the_model(file, keeps_spaces, monkeypatch):
    encoder = TextEncoder(os.path.join(FOLDER, file), keeps_spaces)
    text = 'Unseenword, (2024) costs $15.70 a-b "C3PO"!'
    whole = encoder._encode([text])[0]
    monkeypatch.setattr(encoder, "_encode", None)
    assert encoder(text).tobytes() == whole
    assert encoder(text).tobytes() == whole


@pytest.mark.parametrize("file, keeps_spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_accents_and_short_endings_need_no_whole_call(file, keeps_spaces, monkeypatch):
    encoder = TextEncoder(os.path.join(FOLDER, file), keeps_spaces)
    text = "L'ÉTÉ français, don't we'll WE'LL 'tis ''s Straße÷2×ÿ à% ça's"
    whole = encoder._encode([text])[0]
    monkeypatch.setattr(encoder, "_encode", None)
    assert encoder(text).tobytes() == whole


def test_a_word_is_encoded_once_whatever_sign_follows():
    encoder = TextEncoder(os.path.join(FOLDER, "byte_bpe_50k.json"), True)
    encoder("an unseenword, an unseenword. An unseenword!")
    assert encoder._piece_ids.cache_info().misses == len({"an", " unseenword", ",", " an", ".", " An", "!"})


def test_shards_are_read_by_several_tasks(spark, docs):
    """Also when their number asks for just as many tasks as the session's shuffles have."""
    file, folder = os.path.join(FOLDER, "byte_bpe_50k.json"), new_output_dir(spark, "files")
    manifest = token_files.write_shards(docs, file, folder, shard_tokens=1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(-(-manifest.count() // 2)))
    try:
        tasks = token_files.read_shards(manifest, folder).select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tasks > 2


def test_packing_is_gapless_and_tight(docs):
    pieces = packing.token_pieces(docs, os.path.join(FOLDER, "word_bpe_49k.json"), capacity=64)
    rows = packing.pack(pieces, capacity=64, bins_per_task=3).collect()
    assert sorted({r.doc_id for r in rows}) == list(range(len(TEXTS)))
    bins = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == bins.get(r.sequence_id, 0)
        bins[r.sequence_id] = r.offset + r.length
    assert max(bins.values()) <= 64
    assert len(bins) <= -(-sum(bins.values()) // 64) + 1


def test_best_fit_takes_the_tightest_bin():
    assert [sorted(b) for b in packing.best_fit([5, 6, 4, 5, 10], 10)] == [[4], [1, 2], [0, 3]]
    assert packing.best_fit([], 10) == []


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 40), max_size=60))
def test_wavelet_matrix(ids):
    data = wavelet_bytes(np.array(ids, np.uint16), 6, block_bits=8)
    matrix = WaveletMatrix(lambda start, size: data[start:start + size])
    assert matrix.decode().tolist() == ids == [matrix.access(i) for i in range(len(ids))]
    for token in {*ids, 41}:
        places = [i for i, x in enumerate(ids) if x == token]
        assert matrix.count(token) == len(places)
        assert [matrix.locate(token, k) for k in range(len(places))] == places
        assert [matrix.count(token, end) for end in range(len(ids) + 1)] == [ids[:end].count(token) for end in range(len(ids) + 1)]


def test_wavelet_lookups_read_few_blocks():
    ids = np.random.default_rng(1).integers(0, 1 << 16, 1_000_000).astype(np.uint16)
    data, sizes = wavelet_bytes(ids, 16), []

    def read(start, size):
        sizes.append(size)
        return data[start:start + size]

    matrix = WaveletMatrix(read)
    assert matrix.access(654_321) == ids[654_321]
    assert sum(sizes) < len(data) / 6
    places = np.flatnonzero(ids == ids[7])
    assert matrix.count(int(ids[7])) == len(places) and matrix.locate(int(ids[7]), len(places) - 1) == places[-1]
    assert (matrix.decode() == ids).all()


def test_token_files_hold_every_document(spark, docs):
    file, folder = os.path.join(FOLDER, "byte_bpe_50k.json"), new_output_dir(spark, "files")
    found = token_files.read_shards(token_files.write_shards(docs, file, folder, shard_tokens=20), folder).collect()
    encode, start = TextEncoder(file, True), 0
    for row in sorted(found, key=lambda r: r.doc_id):
        ids = np.append(encode(TEXTS[row.doc_id]), 2).astype("<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(found) == len(TEXTS)


def test_lattice_sums_over_all_segmentations():
    logs = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "b": -2.5, "ab": -3.0, "▁ab": -4.0}
    lattice = lattice_lm.Lattice(list(logs), np.array(list(logs.values())), byte_log=-6.0)

    def total(text):
        if not text:
            return 1.0
        known = [math.exp(v) * total(text[len(p):]) for p, v in logs.items() if text.startswith(p)]
        spelled = 0 if text[0] in logs else math.exp(-6.0 * len(text[0].encode())) * total(text[1:])
        return sum(known) + spelled

    words = ["ab", "aab", "b", "é", "abéab", "a"]
    assert np.allclose(lattice.score(words), [math.log(total("▁" + w)) for w in words])


def test_language_model_scores(docs):
    held_out = F.col("doc_id") % 2 == 0
    rows = lattice_lm.score_texts(docs, held_out, os.path.join(FOLDER, "piece_bpe_32k.model")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    by = {r.doc_id: r for r in rows}
    assert by[0].n_tokens == by[1].n_tokens == 1 and by[6].n_tokens == 9001
    assert by[7].score == by[8].score < 0 and by[7].n_known == 2
