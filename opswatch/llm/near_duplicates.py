"""Near-duplicate documents: a set-similarity join along chosen paths.

A document is the set of its five-word shingles.  Documents are split
recursively by tokens sampled from these sets, in such a way that similar sets
tend to sample the same token and so stay together.  Buckets that have become
small are compared exactly, every set with every other.  Several independent
runs make sure that a similar pair meets in at least one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opswatch.llm.common import saved
from opswatch.llm.graph import components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold samples the same first token with probability 0.8 in
# each run, so four runs miss at most 0.2 ** 4 = 0.2 % of such pairs.
RUNS = 4
# A bucket that is still too large samples this many further tokens, each of which opens a bucket of its own.
BRANCHES = 2
LEVELS = 14
BUCKET_ROWS = 256
MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, RUNS + BRANCHES * LEVELS, np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = np.random.default_rng(11).integers(0, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit keys of the distinct runs of five words; a shorter text is one run."""
    from xxhash import xxh3_64_intdigest

    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    keys = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs += keys[i : i + len(runs)] * PLACES[i]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs * PLACES[0])


def samples(docs: DataFrame) -> DataFrame:
    """Each document's set as a key, and the tokens sampled from it: doc_id, set_key, tokens."""

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            keys, tokens = [], []
            for text in batch["text"]:
                found = shingles(text)
                keys.append(xxh3_128_digest(found) if found.size else None)
                tokens.append(np.array([(found * m).min() for m in MULTIPLIERS]).view(np.int64) if found.size else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "set_key": keys, "tokens": tokens})

    return docs.select("doc_id", "text").mapInPandas(sample, "doc_id long, set_key binary, tokens array<long>")


def counted(entries: DataFrame) -> DataFrame:
    """Add to each entry the size and the fingerprint of its bucket; entries alone in theirs go."""
    sizes = entries.groupBy(F.col("bucket").alias("of")).agg(F.count("*").alias("rows"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
    return entries.drop("rows", "members").join(sizes.where("rows > 1"), F.col("bucket") == F.col("of")).drop("of")


def buckets(sets: DataFrame) -> DataFrame:
    """Which documents to compare with each other: doc_id, bucket.

    Buckets of more than BUCKET_ROWS are split again.  One that hardly shrinks
    holds sets that are all alike; it is cut into blocks, and every two blocks
    become a bucket.
    """
    entries = counted(
        sets.select("doc_id", "tokens", F.posexplode(F.slice("tokens", 1, RUNS)).alias("run", "token")).select("doc_id", "tokens", "run", F.xxhash64("run", "token").alias("bucket"))
    ).withColumn("parent_rows", F.lit(None).cast("long"))
    found = None
    for level in range(LEVELS + 1):
        entries = saved(entries)
        alike = (F.col("rows") > 0.5 * F.col("parent_rows")) if level < LEVELS else F.lit(True)
        small = entries.where(F.col("rows") <= BUCKET_ROWS).select("doc_id", "bucket", "rows", "members")
        found = small if found is None else found.union(small)
        large = entries.where(F.col("rows") > BUCKET_ROWS)
        if large.isEmpty():
            break
        found = found.union(in_blocks(large.where(F.coalesce(alike, F.lit(False)))))
        if level < LEVELS:
            # Runs take the further tokens in different order, so that a pair parted in one run may meet in another.
            place = lambda branch: F.pmod(branch + BRANCHES * level + 7 * F.col("run"), F.lit(BRANCHES * LEVELS)) + RUNS
            more = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BRANCHES - 1)), lambda b: F.get("tokens", place(b)))).alias("branch", "token")
            split = large.where(~F.coalesce(alike, F.lit(False))).select("doc_id", "tokens", "run", "bucket", F.col("rows").alias("parent_rows"), more)
            entries = counted(split.withColumn("bucket", F.xxhash64("bucket", "branch", "token")).drop("branch", "token"))
    # Runs often find the same group again; it is compared once.
    once = found.groupBy("rows", "members").agg(F.min("bucket").alias("kept"))
    return found.select("doc_id", "bucket").join(once.select("kept"), F.col("bucket") == F.col("kept"), "left_semi")


def in_blocks(large: DataFrame) -> DataFrame:
    """Cut buckets of like sets into blocks of half a bucket, and make a bucket of every two blocks."""
    blocks = F.ceil(2 * F.col("rows") / BUCKET_ROWS).cast("int")
    own = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.col("blocks")).cast("int")
    pairs = large.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.where("own <> other").withColumn("bucket", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
    return pairs.select("doc_id", "bucket", F.lit(0).cast("long").alias("rows"), F.col("bucket").alias("members"))


def linked(bucket: pd.DataFrame, least: float) -> pd.DataFrame:
    """Compare all sets of a bucket: doc_id, root (the least document linked to it here), partners."""
    bucket = bucket.sort_values("doc_id").reset_index(drop=True)
    sets = [np.frombuffer(s, np.uint64) for s in bucket["set"]]
    sizes = np.array([len(s) for s in sets])
    _, token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, common = np.repeat(np.arange(len(sets)), sizes), seen[token] > 1
    row, token = row[common], np.unique(token[common], return_inverse=True)[1]
    order = np.argsort(token, kind="stable")
    row, token = row[order], token[order]
    overlap = np.zeros((len(sets), len(sets)))
    for start in range(0, int(token.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(token, (start, start + 4096)))
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[part], token[part] - start] = 1
        overlap += has @ has.T
    alike = overlap >= least * (sizes[:, None] + sizes - overlap) - 1e-9
    np.fill_diagonal(alike, True)
    root = np.arange(len(sets))
    while True:
        lower = np.where(alike, root, len(sets)).min(axis=1)
        if (lower == root).all():
            break
        root = lower
    np.fill_diagonal(alike, False)
    ids, some = bucket["doc_id"].to_numpy(), alike.any(axis=1)
    return pd.DataFrame({"doc_id": ids[some], "root": ids[root[some]], "partners": pd.Series([ids[a] for a in alike[some]], dtype=object)})


def with_sets(docs: DataFrame) -> DataFrame:
    """Replace each text by its set of shingles."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"], "buckets": part["buckets"], "set": [shingles(t).tobytes() for t in part["text"]]})

    return docs.mapInPandas(read, "doc_id long, buckets array<long>, set binary")


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have a Jaccard similarity of at least ``least``.

    Returns one row for each row of ``docs``: doc_id, group_id (the least
    doc_id of all documents linked to it directly or through others), text_id
    (the least doc_id with the same set of shingles), n_copies (rows with that
    set) and n_links (different sets that are similar to it).  Links are
    checked exactly.  Texts that are null or have no words, and rows without
    a doc_id, are groups of their own.  Further columns are ignored.
    """
    rows = saved(samples(docs))
    texts = rows.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("n_copies"))
    texts = saved(texts)
    first = rows.join(texts.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    wanted = buckets(first).groupBy("doc_id").agg(F.collect_set("bucket").alias("buckets"))
    compared = with_sets(docs.select("doc_id", "text").join(wanted, "doc_id")).select("doc_id", "set", F.explode("buckets").alias("bucket"))
    schema = "doc_id long, root long, partners array<long>"
    links = saved(compared.groupBy("bucket").applyInPandas(lambda bucket: linked(bucket.drop_duplicates("doc_id"), least), schema))
    counts = links.groupBy("doc_id").agg(F.size(F.array_distinct(F.flatten(F.collect_list("partners")))).alias("n_links"))
    roots = components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    groups = (
        texts.join(counts.withColumnRenamed("doc_id", "text_id"), "text_id", "left")
        .join(roots.withColumnRenamed("node", "text_id"), "text_id", "left")
        .select("set_key", "text_id", "n_copies", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "text_id").alias("group_id"))
    )
    known = F.col("doc_id").isNotNull()
    return rows.withColumn("set_key", F.when(known, F.col("set_key"))).join(groups, "set_key", "left").select(
        "doc_id",
        F.coalesce("group_id", "doc_id").alias("group_id"),
        F.coalesce("text_id", "doc_id").alias("text_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The documents without near-duplicates of an earlier one, all columns kept.

    Of each group the document with the least doc_id stays.  Rows that repeat
    a doc_id are one document and stay or go together.
    """
    later = near_duplicates(docs, least).where("group_id <> doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
