"""Removal of near-duplicate lines: an exact set-similarity join with prefix filtering.

A line is the set of its words.  Two sets with a Jaccard similarity of at least
0.8 share a word among the rarest fifth of the longer one and the rarest ninth
of the shorter one, so only lines that share such a word are compared, after
filters on length, position and the parities of the set.  The words of all
lines are written once and stay there until the join is done: what is shuffled
are single words with the number of their line.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opswatch.llm.common import SPACE_CLASS, SPACES, fresh, let, scratch, stored, with_stored_order

SIMILARITY = 0.8
# Word frequencies are counted in this many hash slots. Any order of the words gives exact results;
# the better it follows rarity, the fewer lines meet.
SLOTS = 1 << 20
# All words are compared, in this many steps.
SHARES = 4
# A line is known by its document, the version of the text where a doc_id has several, and its number from 0.
PLACE = ["doc_id", "version", "line"]
KEY = ["key", "more_key"]
# For each of 128 groups of words, whether a line has an odd number of them. Two lines differ in at least as many words
# as parities, and unrelated ones in about half of these, however long they are.
PARITIES = ["bits", "more_bits"]

GAP = rf"{SPACE_CLASS}+"


def slot(word: Column) -> Column:
    return F.pmod(word, F.lit(SLOTS))


def frequencies(docs: DataFrame) -> np.ndarray:
    """How often the words of each slot occur, in powers of two: 0 for never, 1 for once."""
    words = docs.where("doc_id is not null").select(F.explode(F.split(F.lower("text"), GAP)).alias("word")).where("word <> ''")
    counts = words.groupBy(slot(F.hash("word")).alias("slot")).count()
    found = counts.select("slot", F.length(F.bin("count")).cast("byte").alias("power")).toArrow()
    powers = np.zeros(SLOTS, np.uint8)
    powers[found["slot"].to_numpy()] = found["power"].to_numpy()
    return powers


def lines(docs: DataFrame, often: np.ndarray) -> DataFrame:
    """Every line with a word in it: its place, a key of its set of words, and the words.

    ``tokens`` are the distinct words, rarest first, of which the first
    ``alone`` occur nowhere else; each word flips one of the 128 bits of ``bits`` and ``more_bits``.
    """
    powers, least = F.lit(often.tobytes()), -(2**31)

    def ranked(word: Column) -> Column:
        """The frequency of a word above its 32 bits."""
        power = F.ascii(F.substring(powers, slot(word) + 1, F.lit(1)).cast("string"))
        return F.shiftleft(power.cast("long"), 32) + (word.cast("long") - least)

    def parities(half: Callable[[Column], Column]) -> Column:
        """One bit for each of 64 groups of half of the words; a shift heeds the last six bits of a word only."""
        flipped = lambda bits, word: bits.bitwiseXOR(F.call_function("shiftleft", one, word))
        return F.aggregate(F.filter("tokens", half), F.lit(0).cast("long"), flipped)

    one, version = F.lit(1).cast("long"), F.xxhash64("text").alias("version")
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), version, F.posexplode(F.split(F.lower("text"), "\n")).alias("line", "content"))
    full = texts.withColumn("content", F.btrim("content", F.lit(SPACES))).where("content <> ''")
    words = full.select(*PLACE, F.transform(F.split("content", GAP), lambda word: F.hash(word)).alias("words"))
    ordered = words.select(*PLACE, F.sort_array(F.transform(F.array_distinct("words"), ranked)).alias("ordered"))
    tokens = F.transform("ordered", lambda word: (word.bitwiseAND(2**32 - 1) + least).cast("int"))
    alone = F.size(F.filter("ordered", lambda word: word < 2 << 32))
    keys = [F.xxhash64("tokens").alias("key"), F.xxhash64(F.lit(1), "tokens").alias("more_key")]
    bits = [parities(half).alias(name) for half, name in zip((lambda word: word < 0, lambda word: word >= 0), PARITIES)]
    return ordered.select(*PLACE, alone.alias("alone"), tokens.alias("tokens")).select(*PLACE, *keys, *bits, "alone", "tokens")


def prefix_size(n: Column, share: float) -> Column:
    """How many of the rarest of ``n`` words hold one of any ``share`` of them."""
    return n - F.ceil(n * share - 1e-9).cast("int") + 1


def similar(a: Column, b: Column, least: float) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return shared >= least * (F.size(a) + F.size(b) - shared) - 1e-9


def confirmed(pairs: DataFrame, sets: DataFrame, found: DataFrame, least: float) -> DataFrame:
    """Of the pairs (later, earlier) those whose sets are similar: the later lines, stored."""
    with scratch(pairs.sparkSession) as keep:
        pairs = keep(pairs.distinct(), "line-pairs")
        either = pairs.select(F.col("later").alias("id")).union(pairs.select(F.col("earlier").alias("id"))).distinct()
        places = keep(sets.join(either, "id").select("id", *PLACE), "paired-places")
        # One share of the documents after the other, since the join shuffles the words of all their lines.
        part = F.pmod(F.xxhash64("doc_id"), F.lit(SHARES))
        words = [keep(found.where(part == share).select(*PLACE, "tokens").join(places.where(part == share), PLACE).select("id", "tokens").dropDuplicates(["id"]), "paired-lines") for share in range(SHARES)]
        wanted = reduce(DataFrame.union, words)
        later = wanted.select(F.col("id").alias("later"), F.col("tokens").alias("a"))
        earlier = wanted.select(F.col("id").alias("earlier"), F.col("tokens").alias("b"))
        both = pairs.join(later, "later").join(earlier, "earlier")
        return stored(both.where(similar(F.col("a"), F.col("b"), least)).select("later").distinct(), "matched-lines")


def with_earlier_match(sets: DataFrame, found: DataFrame, least: float) -> DataFrame:
    """The sets that resemble an earlier one, as ``later``.

    ``sets`` has id (in the order of lines), n, the parities, alone and words (those of
    the prefix that occur elsewhere).  Each line is first compared with the
    earliest line that shares one of its rarest words, which settles most
    members of a large group of variants; only the others are compared with
    all lines that pass the filters.
    """

    def entries(sets: DataFrame, *more: str) -> DataFrame:
        """One row for each word of the prefix, with its place ``i`` among the words of the line."""
        return sets.select("id", "n", *PARITIES, *more, "alone", F.posexplode("words").alias("i", "token")).withColumn("i", F.col("alone") + F.col("i")).drop("alone")

    # Of two similar sets the shorter one holds at least this share of its words in common.
    rarest = F.col("i") < prefix_size(F.col("n"), 2 * least / (1 + least))

    def close(a: str, b: str) -> Column:
        n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
        overlap = F.ceil((n + m) * (least / (1 + least)) - 1e-9)
        differing = reduce(Column.__add__, [F.bit_count(F.col(f"{a}.{bits}").bitwiseXOR(F.col(f"{b}.{bits}"))) for bits in PARITIES])
        return (
            (F.least(n, m) >= least * F.greatest(n, m) - 1e-9)
            & (F.least(n - F.col(f"{a}.i"), m - F.col(f"{b}.i")) >= overlap)
            & (differing <= n + m - 2 * overlap)
        )

    in_order = Window.partitionBy("token").orderBy("id")
    entry = ["id", "n", *PARITIES, "i"]
    firsts = entries(sets).where(rarest).select(F.struct(*entry).alias("a"), F.struct(*[F.first(c).over(in_order).alias(c) for c in entry]).alias("b"))
    pairs = firsts.where((F.col("a.id") > F.col("b.id")) & close("a", "b")).select(F.col("a.id").alias("later"), F.col("b.id").alias("earlier"))
    matched = confirmed(pairs, sets, found, least)

    settled = matched.select(F.col("later").alias("id"), F.lit(True).alias("settled"))
    # Marked before the words become rows, so that only lines are shuffled for it.
    marked = entries(sets.join(settled, "id", "left").withColumn("open", F.col("settled").isNull()), "open")
    order = (F.col("a.n") < F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.id") < F.col("b.id")))
    undecided = F.when(F.col("a.id") > F.col("b.id"), F.col("a.open")).otherwise(F.col("b.open"))

    def met(words: DataFrame) -> DataFrame:
        pairs = words.where(rarest).alias("a").join(words.alias("b"), (F.col("a.token") == F.col("b.token")) & order & undecided & close("a", "b"))
        return pairs.select(F.greatest("a.id", "b.id").alias("later"), F.least("a.id", "b.id").alias("earlier"))

    # One share of the words after the other, since all of them at once take more disk than the texts.
    with scratch(sets.sparkSession) as keep:
        shares = [keep(met(marked.where(F.pmod("token", F.lit(SHARES)) == share)), "met-lines") for share in range(SHARES)]
        return matched.union(confirmed(reduce(DataFrame.union, shares), sets, found, least))


def repeated_lines(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The lines that repeat or resemble an earlier line of any document: doc_id, version, line.

    Lines are ordered by doc_id, version of the text, and line number.
    """
    with scratch(docs.sparkSession) as keep:
        found = keep(lines(docs, frequencies(docs)), "lines")
        n = F.size("tokens")
        words = F.slice("tokens", F.col("alone") + 1, F.greatest(prefix_size(n, least) - F.col("alone"), F.lit(0)))
        first = F.struct(*PLACE, n.alias("n"), *PARITIES, "alone", words.alias("words"))
        distinct = found.groupBy(*KEY).agg(F.min(first).alias("first"), F.count("*").alias("places")).select(*KEY, "first.*", "places")
        sets = with_stored_order(keep(distinct.repartitionByRange(*PLACE).sortWithinPartitions(*PLACE), "distinct-lines"), "id")
        near = with_earlier_match(sets, found, least).select(F.col("later").alias("id"), F.lit(True).alias("near"))
        # Only sets with a line to remove go on.
        decided = sets.join(near, "id", "left").where("near or places > 1").select(*KEY, F.struct(*PLACE).alias("first"), "near")
        again = found.select(*PLACE, *KEY).join(decided, KEY)
        return stored(again.where(F.coalesce("near", F.lit(False)) | (F.struct(*PLACE) != F.col("first"))).select(*PLACE), "repeated-lines")


def without_repeated_lines(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The documents without the lines that repeat or resemble an earlier line of the corpus.

    All rows and columns are kept; ``text`` is shortened, ``n_chars`` follows
    it where the table has one, and a new column ``removed_lines`` counts what
    went.  Blank lines stay, null texts stay null, and a row without a doc_id
    keeps its text.  Equal rows lose the same lines; rows that share a doc_id
    but not their text are documents of their own.
    """
    gone = repeated_lines(docs, least).groupBy("doc_id", "version").agg(F.collect_set("line").alias("lines")).select(F.struct("doc_id", "version", "lines").alias("gone"))
    same = (F.col("row.doc_id") == F.col("gone.doc_id")) & (F.xxhash64("row.text") == F.col("gone.version"))
    joined = docs.select(F.struct("*").alias("row")).join(gone, same, "left")
    parts, lost = F.split("row.text", "\n"), F.col("gone.lines")
    left = let(parts, lambda p: F.transform(F.array_except(F.sequence(F.lit(0), F.size(p) - 1), lost), lambda i: F.get(p, i)))
    text = F.when(lost.isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    changed = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    count = F.coalesce(F.size(lost), F.lit(0)).alias(fresh(docs, "removed_lines"))
    return joined.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns], count)
