"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

A sketch has a fixed number of bins.  In each round every shingle of a document falls
into one bin by a new hash, and empty bins keep the smallest value that falls into them.
After as many rounds as there are bins, each further round serves one bin alone, so every
bin fills.  Equal bins estimate the Jaccard similarity with concentration bounds.  Documents
that agree in all bins of one band are compared on their full shingle sets.

Documents with equal sets form a class with one representative before anything is joined.
Inside a bucket the members are compared with one hub at a time, the one that meets most
others: the least changed copy is close to all of a group.  Only members that are not yet
connected go on, so a large group of copies costs its size and not its square.

What the hubs leave open is settled exactly by differences.  Each member is described by
the shingles that it has and the hub lacks, or the other way round.  Two similar members of
which one is far from the hub must have a good part of these differences in common, hence
one of the rarest; changes made apart from each other are not, so hardly a pair is compared.

Cases: null and blank texts have no shingles and are linked with nothing; a text shorter
than a shingle is one shingle; rows with equal ids are one document with the union of links.
Texts are compared whole, whatever their length; without documents there are no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.llm.common import read, stored
from corpusflow.llm.components import connected_components
from corpusflow.llm.hashing import mixed, shingle_hashes, word_hashes, words_of
from corpusflow.session import ship_package

# 40 bands of 8 bins: a pair with similarity 0.8 is missed with probability 0.0006, and one
# with similarity 0.5 is compared with probability 0.15.
BANDS, ROWS = 40, 8
SIMILARITY_PERCENT = 80
# Rounds in which a bucket's members meet one hub; in the last one their differences meet too.
HUB_ROUNDS = 2


def sketch(shingles: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """The fast similarity sketch of a set of 64-bit shingle hashes (not empty)."""
    filled = np.zeros(bins, bool)
    values = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    for turn, seed in enumerate(mixed(np.arange(1, 2 * bins + 1, dtype=np.uint64))):
        hashes = mixed(shingles + seed)
        if turn < bins:
            found = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
            at = (hashes % np.uint64(bins)).astype(np.int64)
            np.minimum.at(found, at, hashes)
            hit = np.zeros(bins, bool)
            hit[at] = True
            new = hit & ~filled
            values[new] = found[new]
            filled |= new
        elif not filled[turn - bins]:
            values[turn - bins], filled[turn - bins] = hashes.min(), True
        if filled.all():
            break
    return values


def band_keys(values: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One key per band; equal keys mean equal bins (and the same band)."""
    keys = np.arange(bands, dtype=np.uint64)
    for column in values.reshape(bands, -1).T:
        keys = mixed(keys) + column
    return mixed(keys)


def _shingles(text: str | None, size: int) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(words_of(text, lower=True)), size))


def sketched(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_id`` (of the whole set) and ``bands`` for every document."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, bands = [], [], []
            for text in batch["text"].to_pylist():
                found = _shingles(text, size)
                counts.append(len(found))
                names.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                bands.append(band_keys(sketch(found)).view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id binary, bands array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_shingles(t, size).view(np.int64) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))],
                                             ["id", "shingles"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "id long, shingles array<long>").dropDuplicates(["id"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
            .where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b"))


def _difference_pairs(open_: DataFrame, sets: DataFrame, percent: int, near) -> DataFrame:
    """Pairs ``(a, b)`` that can be similar though one of them is far from their bucket's hub.

    With q = (100 - percent) / (100 + percent), sets x and y are similar if they differ in at
    most q (|x| + |y|) shingles.  Let D be the number of differences between a member and the
    hub.  By the triangle inequality a similar pair has at least D - q (|x| + |y|) of them in
    common, and if the partner is far from the hub more than (1 - q) D / 2.  Two sets with s
    common elements share one of their D - s + 1 rarest.  The first element that a pair has in
    common, counted from the rarest, must leave room for the others that it needs.
    """
    q, widest = (100 - percent) / (100 + percent), 1 + 100 / percent
    side = lambda name, found: sets.select(F.col("id").alias(name), F.col("shingles").alias(found))
    members = (open_.select(F.col("hub.id").alias("hub_id"), F.col("hub.n").alias("hub_n"), "id", "n", "part").distinct()
               .where(F.col("id") != F.col("hub_id")))
    apart = F.concat(F.array_except("mine", "theirs"), F.array_except("theirs", "mine"))
    members = (members.join(side("id", "mine"), "id").join(side("hub_id", "theirs"), "hub_id")
               .select("hub_id", "hub_n", "id", "n", "part", apart.alias("apart"))
               .withColumn("d", F.size("apart")).withColumn("far", F.col("d") > q * (F.col("n") + F.col("hub_n")) - 1e-6))
    each = stored(members.select("hub_id", "id", "n", "part", "d", "far", F.explode("apart").alias("shingle")), "differences")
    held = each.groupBy("hub_id", "shingle").agg(F.count("*").alias("held"), F.max("far").alias("met"))
    place = F.row_number().over(Window.partitionBy("hub_id", "id").orderBy("held", "shingle"))
    # The bounds are lowered a little, so that rounding can't hide a pair.
    common = F.greatest(F.lit(1), F.ceil(F.col("d") - q * widest * F.col("n") - 1e-6))
    with_far = F.greatest(common, F.floor((1 - q) * F.col("d") / 2 - 1e-6) + 1)
    ranked = each.join(held, ["hub_id", "shingle"]).withColumn("place", place).where((F.col("held") > 1) & F.col("met"))
    ranked = stored(ranked.select("hub_id", "shingle", "id", "n", "part", "far", (F.col("d") - F.col("place")).alias("after"), "d",
                                  (F.col("place") <= F.col("d") - common + 1).alias("leads"),
                                  (F.col("place") <= F.col("d") - with_far + 1).alias("follows")), "rare_differences")
    one, two = ranked.where("far AND leads").alias("one"), ranked.where("follows").alias("two")
    needed = (F.col("one.d") + F.col("two.d") - q * (F.col("one.n") + F.col("two.n"))) / 2 - 1e-6
    # The first common element of a pair leaves room for all others that the pair needs.
    room = F.least("one.after", "two.after") + 1 >= needed
    return one.join(two, ["hub_id", "shingle"]).where(
        (F.col("one.part") != F.col("two.part")) & near(F.col("one.n"), F.col("two.n")) & room).select(
        F.least("one.id", "two.id").alias("a"), F.greatest("one.id", "two.id").alias("b"))


def near_copies(docs: DataFrame, size: int, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document of ``docs(doc_id, text)``."""
    found = stored(sketched(docs, size), "sketches")
    classes = stored(found.where(F.col("set_id").isNotNull()).groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"),
        F.first("n_shingles").alias("n")), "equal_sets")
    members = classes.select(F.explode("bands").alias("key"), "id", "n")
    shared = members.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    meets = F.sum("size").over(Window.partitionBy("id")).alias("meets")
    members = stored(members.join(shared, "key").select("key", "id", "n", meets), "bucket_members")
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(_sets(docs.join(wanted, "doc_id", "left_semi"), size), "candidate_sets")

    # Sets whose sizes differ too much can't be similar enough.
    near = lambda x, y: 100 * F.least(x, y) >= percent * F.greatest(x, y)
    links, components = None, None
    for turn in range(HUB_ROUNDS):
        if components is None:
            labelled = members.withColumn("part", F.col("id"))
        else:
            labelled = members.join(components.withColumnRenamed("component", "part"), "id", "left").withColumn(
                "part", F.coalesce("part", "id"))
        hubs = labelled.groupBy("key").agg(F.min_by(F.struct("id", "part", "n"), F.struct(-F.col("meets"), "id")).alias("hub"),
                                           F.min("part").alias("least"), F.max("part").alias("most"))
        open_ = stored(labelled.join(hubs.where(F.col("least") < F.col("most")).select("key", "hub"), "key"), "open_buckets")
        if open_.isEmpty():
            break
        pairs = open_.where((F.col("part") != F.col("hub.part")) & near(F.col("n"), F.col("hub.n"))).select(
            F.least("hub.id", "id").alias("a"), F.greatest("hub.id", "id").alias("b"))
        if turn == HUB_ROUNDS - 1:
            pairs = pairs.union(_difference_pairs(open_, sets, percent, near))
        new = stored(_confirmed(pairs.distinct(), sets, percent), "similar_pairs")
        links = new if links is None else links.union(new)
        components = connected_components(links)
        members = open_.where(F.col("id") != F.col("hub.id")).select("key", "id", "n", "meets")

    names = classes.select("set_id", F.col("id").alias("class_id"))
    rows = found.select("doc_id", "n_shingles", "set_id").join(names, "set_id", "left")
    if components is not None:
        rows = rows.join(components.withColumnRenamed("id", "class_id"), "class_id", "left")
    else:
        rows = rows.withColumn("component", F.lit(None).cast("long"))
    component = F.coalesce("component", "class_id", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"),
                       F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents, compared on pairs of words."""
    return near_copies(read(spark, tables_dir, "documents"), size=2)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, compared on runs of five words."""
    copies = near_copies(docs, size=5).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
