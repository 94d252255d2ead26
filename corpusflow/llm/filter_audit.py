"""How text filters interact: what each filter removes in every order of applying them.

Five filters look at a text: A too few words, B too few different words, C too many
capitals, D symbols of markup, E a repeated text.  Whether A to D fail follows from the
text; E fails for every copy but the one with the smallest id, which is only known once
all copies were seen.  The documents are therefore read as a stream: each micro-batch
updates the smallest id per text in Spark's keyed state, counts its rows per part of the
corpus and set of failed filters, and takes back what an earlier micro-batch had counted
for a document that turns out to be a copy.  A stopped audit goes on from its checkpoint.
The figures of all 120 orders follow from the counts, without looking at a text again.

Cases: a null text counts as empty, a null source as the part ""; a document without an
id is compared with no other; rows with equal ids are no copies of each other; a document
is good or toxic if any of its label rows says so.  Texts are read whole, whatever their
length, and compared by a 128-bit hash.  Without documents there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from corpusflow.llm.common import read
from corpusflow.session import new_output_dir, ship_package
from corpusflow.streaming.sinks import read_batches, write_batch

FILTERS = "ABCDE"
BIT = {name: 1 << i for i, name in enumerate(FILTERS)}
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 50, 65, 5
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
GOOD, TOXIC = 1, 2

# Texts whose smallest ids one group of the keyed state holds.
TEXTS_PER_GROUP = 2_000
# Micro-batches that one audit of a table in many files takes.
MICRO_BATCHES = 4
COUNTS = "part string, failed int, label int, n long"
_KEYS = ["part", "failed", "label"]


def failed_filters(text: str | None) -> int:
    """The filters A to D that a text fails, as a sum of their bits."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return (BIT["A"] * (len(words) < MIN_WORDS)
            + BIT["B"] * (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words))
            + BIT["C"] * (100 * capitals > MAX_CAPITAL_PERCENT * len(text))
            + BIT["D"] * (len(raw) != len(raw.translate(None, SYMBOLS))))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        names = [xxhash.xxh3_128_digest((t or "").encode("utf-8", "surrogatepass")) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["part"], pa.array(names, pa.binary()),
             pa.array([failed_filters(t) for t in texts], pa.int32())], ["id", "part", "text", "failed"])


def _summed(rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    return rows.groupby(keys, as_index=False, dropna=False, sort=False)["n"].sum()


def _condense(groups: int):
    """Counts of a batch with every document taken for a copy, and its smallest id per text.

    However often a text or a part occurs, few rows of each batch go to its group.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            if rows.empty:
                continue
            rows["n"] = 1
            with_id = rows["id"].notna()
            counted = rows.assign(failed=rows["failed"] + BIT["E"] * with_id)
            counted = _summed(counted, _KEYS)
            counted["bucket"] = range(len(counted))
            named = rows[with_id]
            least = named[named["id"] == named.groupby("text")["id"].transform("min")]
            least = _summed(least, ["text", "id", *_KEYS])
            least["bucket"] = [int.from_bytes(t[:6], "little") for t in least["text"]]
            found = pd.concat([counted, least])
            found["bucket"] %= groups
            yield found.reindex(columns=["bucket", "text", "id", *_KEYS, "n"]).astype({"id": "Int64"})
    return run


def _as_originals(least: pd.DataFrame, sign: int) -> list[pd.DataFrame]:
    """The change of the counts when the documents of ``least`` turn from copies into originals."""
    return [least[_KEYS].assign(n=sign * least["n"]),
            least[_KEYS].assign(n=-sign * least["n"], failed=least["failed"] + BIT["E"])]


def _settle(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Update the smallest id of every text of a group; the result are changes of the counts."""
    rows = pd.concat(list(frames))
    counted, new = rows[rows["text"].isna()], rows[rows["text"].notna()].drop(columns="bucket")
    old = new.iloc[:0]
    if state.exists:
        old = pa.ipc.open_stream(state.get[0]).read_pandas()
    both = pd.concat([old, new]) if len(old) else new
    least = _summed(both[both["id"] == both.groupby("text")["id"].transform("min")], ["text", "id", *_KEYS])
    table = pa.Table.from_pandas(least, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    changes = _summed(pd.concat([counted[[*_KEYS, "n"]], *_as_originals(least, 1), *_as_originals(old, -1)]), _KEYS)
    yield changes[changes["n"] != 0]


def run_audit_stream(docs: DataFrame, labels: DataFrame, out: str, groups: int):
    """Count a stream ``docs(doc_id, text, source)`` into ``out``; returns the StreamingQuery.

    ``groups`` is the number of groups of the keyed state and stays the same for the life
    of the folder.  Which state store holds it is a setting of the session.
    """
    ship_package(docs.sparkSession)
    marks = (labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"))
        .select("id", (GOOD * F.col("good") + TOXIC * F.col("toxic")).alias("label")))
    judged = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("source", F.lit("")).alias("part"),
                         "text").mapInArrow(_judge, "id long, part string, text binary, failed int")
    rows = judged.join(marks, "id", "left").select("id", "part", "text", "failed",
                                                   F.coalesce("label", F.lit(0)).alias("label"))
    changes = (rows.mapInPandas(_condense(groups), f"bucket long, text binary, id long, {COUNTS}")
               .groupBy("bucket").applyInPandasWithState(_settle, COUNTS, "least binary", "append",
                                                         GroupStateTimeout.NoTimeout))
    totals = lambda df: df.groupBy(*_KEYS).agg(F.sum("n").alias("n"))
    return (changes.writeStream.outputMode("append")
            .foreachBatch(lambda df, batch_id: write_batch(totals(df), f"{out}/changes", batch_id))
            .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())


def counts(spark: SparkSession, out: str) -> DataFrame:
    """``part, failed, label, n``: the documents counted so far by the set of filters they fail."""
    changes = read_batches(spark, f"{out}/changes", spark.createDataFrame([], COUNTS).schema)
    return changes.groupBy(*_KEYS).agg(F.sum("n").alias("n")).where(F.col("n") != 0)


def order_figures(found: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from ``found(part, failed, label, n)``.

    What a step does depends on which filters came before it, not on their order: 80
    combinations are counted and then dealt to the 600 steps of all orders.
    """
    steps = [("".join(order), i + 1, sum(BIT[f] for f in order[:i]), BIT[name])
             for order in permutations(FILTERS) for i, name in enumerate(order)]
    pairs = sorted({(before, own) for _, _, before, own in steps})
    orders = found.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, own int")
    each = found.select("*", F.explode(F.array(*[F.struct(F.lit(b).alias("before"), F.lit(o).alias("own"))
                                                 for b, o in pairs])).alias("at")).select("*", "at.*")
    failed, before, own = F.col("failed"), F.col("before"), F.col("own")
    fails, gone = failed.bitwiseAND(own) != 0, failed.bitwiseAND(before) != 0
    total = lambda where, name: F.coalesce(F.sum(F.when(where, F.col("n"))), F.lit(0)).alias(name)
    labelled = lambda mark: F.col("label").bitwiseAND(F.lit(mark)) != 0
    sums = each.groupBy("part", "before", "own").agg(
        total(~fails & ~gone, "kept"), total(fails & ~gone, "removed"), total(fails & gone, "redundant"),
        total(failed == own, "unique_fails"), total(fails & ~gone & labelled(GOOD), "good_lost"),
        total(fails & ~gone & labelled(TOXIC), "toxic_lost"))
    # In so many orders exactly the filters of ``before`` come first.
    rest = len(FILTERS) - 1
    ways = F.element_at(F.array(*[F.lit(factorial(k) * factorial(rest - k)) for k in range(rest + 1)]),
                        F.bit_count("before") + 1)
    sums = sums.withColumn("shapley", F.sum(F.col("removed") * ways).over(Window.partitionBy("part", "own")))
    return sums.join(F.broadcast(orders), ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        "shapley")


def document_stream(spark: SparkSession, tables_dir: str, micro_batches: int = MICRO_BATCHES) -> DataFrame:
    """The stored documents, a Parquet file or a folder of them, as a stream."""
    whole = read(spark, tables_dir, "documents")
    base = str(tables_dir).rstrip("/")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/documents.parquet")
    folder = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    per_batch = max(1, -(-len(whole.inputFiles()) // micro_batches))
    reader = spark.readStream.schema(whole.schema).option("maxFilesPerTrigger", per_batch)
    return (reader.parquet(f"{base}/documents.parquet") if folder
            else reader.option("pathGlobFilter", "documents.parquet").parquet(base))


def audit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every filter removes from the documents of each source, in all orders."""
    out = new_output_dir(spark, "filter_audit")
    groups = 1 + read(spark, tables_dir, "documents").count() // TEXTS_PER_GROUP
    run_audit_stream(document_stream(spark, tables_dir), read(spark, tables_dir, "labels"), out,
                     groups).awaitTermination()
    return order_figures(counts(spark, out))


FILTER_ORDER_FIGURES_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
                  regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
m AS (SELECT doc_id, part, text,
             CAST(len(words) < 50 AS INT) + 2 * CAST(100 * len(list_distinct(words)) < 65 * len(words) AS INT)
             + 4 * CAST(100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text) AS INT)
             + 8 * CAST(regexp_matches(text, '[#$%&*|]') AS INT) AS own,
             coalesce(doc_id > min(doc_id) OVER (PARTITION BY text), false) AS copy FROM d),
l AS (SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id),
g AS (SELECT part, own + 16 * CAST(copy AS INT) AS failed, count(*) AS n, count(*) FILTER (WHERE good) AS good,
             count(*) FILTER (WHERE toxic) AS toxic FROM m LEFT JOIN l USING (doc_id) GROUP BY 1, 2),
f AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS name, unnest([1, 2, 4, 8, 16]) AS bit),
o AS (SELECT a.name || b.name || c.name || d.name || e.name AS filter_order,
             [a.bit, b.bit, c.bit, d.bit, e.bit] AS bits
      FROM f a, f b, f c, f d, f e WHERE a.bit + b.bit + c.bit + d.bit + e.bit = 31
      AND len(list_distinct([a.bit, b.bit, c.bit, d.bit, e.bit])) = 5),
s AS (SELECT filter_order, step, bits[step] AS bit, coalesce(list_sum(bits[1:step - 1]), 0)::INT AS before
      FROM o, (SELECT unnest([1, 2, 3, 4, 5]) AS step)),
r AS (SELECT part, filter_order, step, bit,
             sum(CASE WHEN failed & (before | bit) = 0 THEN n ELSE 0 END) AS kept,
             sum(CASE WHEN failed & before = 0 AND failed & bit <> 0 THEN n ELSE 0 END) AS removed,
             sum(CASE WHEN failed & before <> 0 AND failed & bit <> 0 THEN n ELSE 0 END) AS redundant,
             sum(CASE WHEN failed = bit THEN n ELSE 0 END) AS unique_fails,
             sum(CASE WHEN failed & before = 0 AND failed & bit <> 0 THEN good ELSE 0 END) AS good_lost,
             sum(CASE WHEN failed & before = 0 AND failed & bit <> 0 THEN toxic ELSE 0 END) AS toxic_lost
      FROM g, s GROUP BY ALL)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, bit) AS shapley FROM r
"""
