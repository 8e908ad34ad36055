"""Near-duplicate documents: MinHash with tensored banding, links confirmed on whole shingle sets.

Tables of a usual banding need their own minhashes each. Here two small
collections of half keys are made, and every pair of one half key from each
collection is the key of a table: 12 + 12 half keys of two minhashes give 144
tables of four minhashes for the price of 48 minhashes instead of 576. Sets with
Jaccard similarity 0.75 share a table with probability 0.9999.

Documents with equal shingle sets are one class, and only its smallest doc_id
goes on. In a table every class is first compared with the smallest one there,
which links large groups with one comparison per member. Where classes of one
table still lie in different components, pairs across these components are
compared too, so no link between candidates is lost. In crowded tables, such as
those of a passage that many documents share, classes must also have a rare
shingle in common, as all sets of the wanted similarity do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.operators.graph import components
from jobsift.llm.text_arrays import LOWER, SpanHash, mix, slices, utf8_column, windows, word_spans
from jobsift.sources.tables import materialize

WORDS = 5
HALF_KEYS, PER_HALF = 12, 2
SIMILARITY = 75  # percent
SMALL_TABLE = 30  # classes of one table that are compared directly
PER_LEADER = 500  # members compared by one task with a copy of their leader

_FACTORS = np.random.default_rng(7).integers(1, 2**63, 2 * HALF_KEYS * PER_HALF, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """Each text's distinct hashed shingles, ascending; a text of fewer words is one shingle."""
    data, at = utf8_column(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, at)
    hashes = SpanHash(data)(starts, ends)
    keys, word = windows(hashes, first, words)
    bounds = np.searchsorted(word, first)
    out = []
    for k in range(len(at) - 1):
        if bounds[k] < bounds[k + 1]:
            out.append(np.unique(keys[bounds[k]:bounds[k + 1]]))
        elif first[k] < first[k + 1]:
            n = int(first[k + 1] - first[k])
            whole, _ = windows(hashes[first[k]:first[k + 1]], np.array([0, n]), n)
            out.append(mix(whole + np.uint64(n)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the shingle set (set_a, set_b) and the half keys."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column("text"))
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            every = np.concatenate(sets)
            at = np.concatenate([[0], np.cumsum(sizes[full])])[:-1]
            halves = np.zeros((len(sets), 2 * HALF_KEYS), np.uint64)
            digest = np.zeros((len(sets), 2), np.uint64)
            if len(full):
                for h in range(2 * HALF_KEYS):
                    key = np.full(len(full), h + 1, np.uint64)
                    for f in _FACTORS[h * PER_HALF:(h + 1) * PER_HALF]:
                        key = mix(key ^ np.minimum.reduceat(every * f, at))
                    halves[full, h] = key
                digest[full, 0] = np.add.reduceat(mix(every), at)
                digest[full, 1] = np.add.reduceat(mix(every ^ np.uint64(0x5DEECE66D)), at)
            flat = pa.array(halves.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digest.view(np.int64)[:, 0]), pa.array(digest.view(np.int64)[:, 1]),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * 2 * HALF_KEYS, pa.int32()), flat),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "halves"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_a long, set_b long, halves array<long>")


def tables(classes: DataFrame) -> DataFrame:
    """(key, id, n): the table keys of each class that another class may share.

    Half keys that only one class has can't be part of a shared key, so they are left out before
    the pairs are formed.
    """
    halves = classes.select("id", "n", F.posexplode("halves").alias("place", "half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    live = halves.join(shared, "half", "left_semi")
    first = live.where(F.col("place") < HALF_KEYS).select("id", "n", F.col("half").alias("x"))
    second = live.where(F.col("place") >= HALF_KEYS).select("id", F.col("half").alias("y"))
    return first.join(second, "id").select(F.xxhash64("x", "y").alias("key"), "id", "n")


def similar(pairs: DataFrame, texts: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """Of the pairs (a, b), those whose whole shingle sets reach the similarity.

    `a` leads and `b` follows: a task gets a leader's text once and then its followers one by one, so no
    group is held in memory. Leaders with many followers are copied to several tasks.
    """
    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / PER_LEADER).alias("shares"))
    followers = pairs.join(sizes, "a").select("a", F.pmod(F.xxhash64("b"), F.col("shares")).alias("share"), F.col("b").alias("doc_id"), F.lit(1).alias("place"))
    leaders = sizes.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), F.col("a").alias("doc_id"), F.lit(0).alias("place"))
    spread = followers.union(leaders).join(texts, "doc_id").select("a", "share", "place", "doc_id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, leading = None, []
        for part in slices(batches):
            found = []
            for a, share, place, doc_id, own in zip(*(part.column(c).to_pylist() for c in ("a", "share", "place", "doc_id")), shingle_sets(part.column("text")), strict=True):
                if (a, share) != group:
                    group, leading = (a, share), []
                if place == 0:
                    leading.append(own)
                    continue
                for other in leading:
                    small, large = sorted((own, other), key=len)
                    if 100 * len(small) < percent * len(large):
                        continue
                    at = np.searchsorted(large, small)
                    both = int((large[np.minimum(at, len(large) - 1)] == small).sum())
                    if 100 * both >= percent * (len(small) + len(large) - both):
                        found.append((a, doc_id))
                        break
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])

    return spread.repartition("a", "share").sortWithinPartitions("a", "share", "place").mapInArrow(compare, "a long, b long")


def sizes_fit() -> Column:
    """Sets whose sizes n and other differ more than this can't be similar enough."""
    return 100 * F.least("n", "other") >= SIMILARITY * F.greatest("n", "other")


def rare_shingles(texts: DataFrame) -> DataFrame:
    """(id, key, rank): the rarest quarter of each text's shingles, plus one, with their rank from 0.

    Two sets with the wanted similarity share a shingle among these, whatever the order, as long as it is
    the same for all. Rare first keeps texts apart that share only a widespread passage.
    """
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column("text"))
            ids = np.repeat(part.column("doc_id").to_numpy(), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(sets).view(np.int64))], ["id", "key"])

    every = texts.select("doc_id", "text").mapInArrow(explode, "id long, key long")
    ranked = every.join(every.groupBy("key").count(), "key").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("count", "key"))).alias("keys"))
    kept = F.size("keys") - F.ceil(F.size("keys") * F.lit(SIMILARITY) / 100).cast("int") + 1
    return ranked.select("id", F.posexplode(F.slice("keys", F.lit(1), kept)).alias("rank", "k")).select("id", "k.key", "rank")


def pairs_across(keyed: DataFrame, found: DataFrame, texts: DataFrame, every_pair: bool) -> DataFrame:
    """Pairs (a, b) of classes that share a key and lie in different components.

    Tables with up to SMALL_TABLE classes are compared as they are. The classes of larger ones meet by their
    rare shingles instead. With `every_pair` off, a component sends only its smallest class to each key:
    that merges most components at little cost, before the rest is compared in full.
    """
    spark = keyed.sparkSession

    def split(members: DataFrame) -> DataFrame:
        members = members.join(found, "id", "left").select("key", "id", "n", "rank", F.coalesce("component", "id").alias("component"))
        mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("classes")).where("low < high")
        return members.join(mixed.select("key", "classes"), "key")

    tables_split = materialize(spark, split(keyed.withColumn("rank", F.lit(0))), "split-tables")
    crowded = tables_split.where(F.col("classes") > SMALL_TABLE).groupBy("id").agg(F.first("n").alias("n"))
    own_texts = texts.join(crowded.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    rare = split(rare_shingles(own_texts).join(crowded, "id"))
    members = materialize(spark, tables_split.where(F.col("classes") <= SMALL_TABLE).unionByName(rare), "members")
    if not every_pair:
        members = members.groupBy("key", "component").agg(F.min(F.struct("id", "n", "rank")).alias("m")).select("key", "component", "m.*")
    other = members.select("key", F.col("id").alias("a"), F.col("n").alias("other"), F.col("rank").alias("place"), F.col("component").alias("far"))
    # At the first shingle that two sets share, what is left of the shorter rest bounds their overlap.
    most = F.least(F.col("n") - F.col("rank"), F.col("other") - F.col("place"))
    reach = (100 + SIMILARITY) * most >= SIMILARITY * (F.col("n") + F.col("other"))
    return members.join(other, "key").where((F.col("component") > F.col("far")) & reach).select("a", F.col("id").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable over links), one row for each row of `docs`.

    `docs` needs doc_id and text; other columns are ignored. A null, empty or blank text has no
    shingles and is linked with nothing. Rows without doc_id are left out. Rows that share a doc_id are
    one document for the links: it has those of all its texts.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null")
    all_sketches = materialize(spark, sketches(docs), "sketches")
    digest = ["n_shingles", "set_a", "set_b"]
    classes = all_sketches.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("id"), F.first("halves").alias("halves"))
    classes = materialize(spark, classes, "classes")
    keyed = materialize(spark, tables(classes.select("id", F.col("n_shingles").alias("n"), "halves")), "tables")

    leaders = keyed.groupBy("key").agg(F.min(F.struct("id", "n")).alias("top"), F.max("id").alias("last")).where("top.id < last")
    led = keyed.join(leaders.select("key", F.col("top.id").alias("a"), F.col("top.n").alias("other")), "key")
    pairs = materialize(spark, led.where((F.col("id") != F.col("a")) & sizes_fit()).select("a", F.col("id").alias("b")).distinct(), "pairs")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts = materialize(spark, texts.join(keyed.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "texts")
    links = materialize(spark, similar(pairs, texts), "similar")

    for every_pair in (False, True):
        across = materialize(spark, pairs_across(keyed, components(links), texts, every_pair).join(pairs, ["a", "b"], "left_anti"), "pairs-across")
        links = materialize(spark, links.union(similar(across, texts)), "similar")
        pairs = pairs.union(across)

    # A class joins its members to its smallest doc_id; repeated doc_ids tie their classes together.
    copies = all_sketches.where("n_shingles > 0").join(classes.select(*digest, "id"), digest).select(F.col("id").alias("a"), F.col("doc_id").alias("b"))
    found = components(links.union(copies.where("a <> b")))
    return all_sketches.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is the smallest of its near-duplicate group, with all their columns."""
    gone = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
