"""Fill-in-the-middle training texts: a prefix and a suffix first, the part between them last.

Cuts are given in code points, texts are stored in bytes.  A learned rank index leads from
one to the other: error-bounded line segments are fitted to the byte offsets of all code
points of a text, a cut is predicted by its segment and then corrected by the stored
residual, which makes it exact.

Where a text is cut, whether it stays plain and in which form it is written follow from a
hash of the document's id, so every run gives the same texts.

Cases: null and empty texts stay plain and empty; a text that holds a marker stays plain,
as it could not be rebuilt; rows with equal ids are cut at the same draws; a missing id
draws as an empty one.  Texts are cut whole, whatever their length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.common import read
from corpusflow.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 documents so many stay plain, and of 100 cut ones so many give the suffix first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
SEED = 1
# Largest distance, in bytes, between a segment and an offset it stands for.
MAX_ERROR = 60


class RankIndex:
    """Byte offsets of the code points of a UTF-8 text, as line segments and residuals."""

    def __init__(self, raw: bytes, max_error: int = MAX_ERROR):
        starts = (np.frombuffer(raw, np.uint8) & 0xC0) != 0x80
        offsets = np.append(np.flatnonzero(starts), len(raw))
        self.first, self.base, self.slope = self._segments(offsets, max_error)
        # One small number per code point, as no segment is further off than the bound.
        self.residual = (offsets - self._predicted(np.arange(len(offsets)))).astype(np.int8)

    @staticmethod
    def _segments(offsets: np.ndarray, max_error: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Segments from their first point on: each goes on while one slope fits all its points."""
        found, at, n = [], 0, len(offsets)
        while at < n:
            low, high, end, block = 0.0, np.inf, at + 1, 1024
            while end < n:
                stop = min(n, end + block)
                run, rise = np.arange(end - at, stop - at), offsets[end:stop] - offsets[at]
                lows = np.maximum(np.maximum.accumulate((rise - max_error) / run), low)
                highs = np.minimum(np.minimum.accumulate((rise + max_error) / run), high)
                fits = lows <= highs
                good = len(fits) if fits.all() else int(np.argmin(fits))
                if good:
                    low, high = lows[good - 1], highs[good - 1]
                end += good
                if good < len(fits):
                    break
                block *= 2
            found.append((at, offsets[at], (low + high) / 2 if end > at + 1 else 0.0))
            at = end
        first, base, slope = zip(*found)
        return np.array(first), np.array(base), np.array(slope)

    def _predicted(self, rank):
        k = np.searchsorted(self.first, rank, "right") - 1
        return self.base[k] + np.rint(self.slope[k] * (rank - self.first[k])).astype(np.int64)

    def offset(self, rank: int) -> int:
        """The byte at which code point ``rank`` starts; the length of the text for the last rank."""
        return int(self._predicted(rank)) + int(self.residual[rank])


def draws(doc_id: int | None, seed: int = SEED) -> list[int]:
    """Four reproducible 32-bit numbers of a document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def rearranged(doc_id: int | None, text: str | None) -> tuple[int, str, int | None, int | None, str]:
    """``(code points, form, prefix length, middle length, output)`` of one text."""
    text = text or ""
    n, (one, two, plain, form) = len(text), draws(doc_id)
    if not n or plain % 100 >= 100 - PLAIN_PERCENT or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    start, end = sorted((one % (n + 1), two % (n + 1)))
    raw = text.encode("utf-8")
    index = RankIndex(raw)
    a, b = index.offset(start), index.offset(end)
    prefix, middle, suffix = raw[:a].decode(), raw[a:b].decode(), raw[b:].decode()
    if form % 100 < SUFFIX_FIRST_PERCENT:
        return n, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    for batch in batches:
        # Pieces of at most 1,000 texts, so that outputs stay small next to their batch.
        for part in (batch.slice(i, 1_000) for i in range(0, batch.num_rows, 1_000)):
            rows = zip(*map(rearranged, part["doc_id"].to_pylist(), part["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *[pa.array(column, kind) for column, kind in zip(rows, types)]],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for ``docs(doc_id, text)``."""
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    pattern = lambda a, b: f"(?s)^{a}(.*){b}(.*){MIDDLE}(.*)$"
    return (F.when(form == "psm", F.regexp_replace(output, pattern(PREFIX, SUFFIX), "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, pattern(SUFFIX, PREFIX), "$2$3$1")).otherwise(output))


def cut_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in its training form, with checksums of the output and of the text rebuilt from it."""
    rows = fill_in_middle(read(spark, tables_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       digest(F.col("output")).alias("output_sha256"),
                       digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


FILL_IN_MIDDLE_SQL = r"""
WITH h AS (SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n,
                  sha256('1:' || coalesce(CAST(doc_id AS VARCHAR), '')) AS h FROM documents),
g AS (SELECT *, CAST('0x' || h[1:8] AS BIGINT) % (n + 1) AS a, CAST('0x' || h[9:16] AS BIGINT) % (n + 1) AS b,
             CAST('0x' || h[17:24] AS BIGINT) % 100 AS h3, CAST('0x' || h[25:32] AS BIGINT) % 100 AS h4 FROM h),
f AS (SELECT doc_id, n, text, least(a, b) AS s, greatest(a, b) AS e,
             CASE WHEN n = 0 OR h3 >= 90 OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>')
                  THEN 'plain' WHEN h4 < 20 THEN 'spm' ELSE 'psm' END AS form FROM g),
p AS (SELECT *, substring(text, 1, s) AS prefix, substring(text, s + 1, e - s) AS middle,
             substring(text, e + 1, n - e) AS suffix FROM f)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN s END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN e - s END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
              ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM p
"""
