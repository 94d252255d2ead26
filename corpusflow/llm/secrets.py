"""Secret scan: spans that look like credentials, judged by who else holds the same value.

Assignments to secret-like names, access key ids and long hexadecimal strings are always
reported.  Other random-looking strings are only candidates: their values are counted over
the whole corpus by distinct owner and by distinct document.  A value that many owners or many
documents hold is a widely copied example; any other is a live-looking credential and is
reported too, as kind ``key``.

Cases: null texts count as empty; a null owner is an owner of its own; copies of a document
count once, for one of their owners.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.common import read, stored
from corpusflow.session import ship_package

KINDS = ("assign", "access", "hex", "key")
MASK = "[secret]"

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Texts are searched for long runs only if this cheaper map of their bytes shows one.
_HEX_MAP = bytes(49 if chr(b) in "0123456789abcdef" else 48 for b in range(256))
_RUN_MAP = bytes(49 if b < 128 and (chr(b).isalnum() or chr(b) in "+/_=-") else 48 for b in range(256))
# Bits per character from which a string with letters and digits looks random.
MIN_ENTROPY = 3.5
# From so many owners, or so many different documents, a value is a widely copied example.  A live
# key may well be in dozens of its owner's documents and be quoted by a few others.
WIDE_OWNERS, WIDE_DOCUMENTS = 10, 100


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive); ``value``: a hash of the secret itself."""

    kind: int
    start: int
    end: int
    value: int


def _hash(value: str) -> int:
    return xxhash.xxh64_intdigest(value.encode()) - (1 << 63)


def _random_looking(value: str) -> bool:
    if not (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)):
        return False
    counts, n = Counter(value), len(value)
    return -sum(c / n * math.log2(c / n) for c in counts.values()) >= MIN_ENTROPY


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text by start and kind; those of kind ``key`` are candidates only."""
    if not text:
        return []
    found: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [Span(0, *m.span(), _hash(m[2])) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [Span(1, *m.span(), _hash(m[0])) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    raw = text.encode("utf-8", "surrogatepass")
    if b"1" * 20 in raw.translate(_RUN_MAP):
        if b"1" * 24 in raw.translate(_HEX_MAP):
            found += [Span(2, *m.span(), _hash(m[0])) for m in _HEX.finditer(text)]
        taken = sorted((s.start, s.end) for s in found)
        for m in _RUN.finditer(text):
            if _random_looking(m[0]) and not any(a < m.end() and m.start() < b for a, b in taken):
                found.append(Span(3, *m.span(), _hash(m[0])))
    return sorted(found, key=lambda s: (s.start, s.kind))


def _scan(docs: DataFrame, owner: str) -> DataFrame:
    """``doc_id, row, owner, document, spans`` for every document.

    ``row`` tells repeated ids apart; ``document`` is a hash of the text, equal for copies.
    """
    ship_package(docs.sparkSession)
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(t)] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], batch["owner"], batch["document"], pa.array(spans, pa.list_(span))],
                ["doc_id", "row", "owner", "document", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                       F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                       F.xxhash64("text").alias("document"), "text")
    return stored(rows.mapInArrow(
        run, "doc_id long, row long, owner string, document long, "
             "spans array<struct<kind:int,start:int,end:int,value:bigint>>"), "secret_spans")


def ownership(scanned: DataFrame) -> DataFrame:
    """``value, owners, documents``: who holds each found value, counted over the corpus without copies."""
    held = scanned.select("owner", "document",
                          F.explode(F.array_distinct(F.transform("spans", lambda s: s["value"]))).alias("value"))
    return (held.groupBy("value", "document").agg(F.min("owner").alias("owner"))
            .groupBy("value", "owner").agg(F.count("*").alias("n"))
            .groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("documents")))


def find_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """``docs(doc_id, text, <owner>)`` as ``doc_id``, ``spans`` and ``n_live``.

    ``spans``: the certain spans and the live-looking candidates, by start and kind;
    ``n_live``: how many of all of them have a value that is not widely copied.
    """
    scanned = _scan(docs, owner)
    wide = ownership(scanned).where(
        (F.col("owners") >= WIDE_OWNERS) | (F.col("documents") >= WIDE_DOCUMENTS)).select("value")
    live = (scanned.select("row", F.explode("spans").alias("span")).withColumn("value", F.col("span.value"))
            .join(wide, "value", "left_anti").groupBy("row").agg(F.collect_list("span").alias("live")))
    live_spans = F.coalesce("live", F.array().cast("array<struct<kind:int,start:int,end:int,value:bigint>>"))
    certain = F.filter("spans", lambda s: s["kind"] < 3)
    keys = F.filter(live_spans, lambda s: s["kind"] == 3)
    ordered = F.array_sort(F.transform(F.concat(certain, keys), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["value"].alias("value"))))
    return scanned.join(live, "row", "left").select(
        "doc_id", ordered.alias("spans"), F.size(live_spans).cast("long").alias("n_live"))


def _written(spans) -> F.Column:
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secret-like spans of every document."""
    found = find_secrets(read(spark, tables_dir, "documents"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(_written(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"), "n_live")


def masked(text: str | None, live: list[int] | None) -> str | None:
    """The text with certain secrets, and candidates whose value is in ``live``, masked."""
    if not text:
        return text
    keys, parts, at = set(live if live is not None else ()), [], 0
    for span in find_spans(text):
        if span.end > at and (span.kind < 3 or span.value in keys):
            if span.start >= at:
                parts += [text[at:span.start], MASK]
            at = span.end
    return "".join([*parts, text[at:]])


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with their secrets masked and their lengths counted anew."""
    found = find_secrets(docs).select("doc_id", F.transform(
        F.filter("spans", lambda s: s["kind"] == 3), lambda s: s["value"]).alias("values"))
    live = (found.where(F.size("values") > 0).select("doc_id", F.explode("values").alias("value"))
            .groupBy("doc_id").agg(F.collect_set("value").alias("__live_values")))

    @F.pandas_udf("string")
    def mask(texts: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series([masked(t, v) for t, v in zip(texts, values)], dtype=object)

    clean = docs.join(live, "doc_id", "left").withColumn("text", mask("text", "__live_values"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)
