"""Hard negatives for contrastive training, with exact scores by the method of four Russians.

Vectors are whole numbers.  For every eight dimensions an anchor has a table of
the sums of all 256 subsets of its components there.  Candidates are stored as
bit planes, so that one byte of a plane names the subset whose sum it adds.
The sums of a plane are added up, shifted by the weight of the plane and give
the full inner product.  Anchors and candidates meet in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opswatch.llm.common import saved
from opswatch.llm.vector_search import whole_numbers

# Candidates and anchors that one task compares at a time.
BLOCK_ROWS, ANCHOR_ROWS = 8_192, 1_024
# Rows scored at once, so that the running totals stay in the processor's cache.
STRIP_ROWS = 64
# The share of a positive's score that a hard negative reaches, in percent.
LEAST, MOST = 50, 95
BLOCK = "length int, block long, ids array<long>, labels array<string>, depth int, planes binary"


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """The two's-complement bits of whole numbers, sign first: planes x rows x bytes of eight dimensions."""
    depth = int((vectors ^ (vectors >> 63)).max(initial=0)).bit_length() + 1
    planes = [np.packbits(((vectors >> bit) & 1).astype(np.uint8), axis=1, bitorder="little") for bit in reversed(range(depth))]
    return np.stack(planes)


def subset_sums(anchors: np.ndarray, depth: int) -> np.ndarray:
    """The sum of every subset of each eight components: bytes x 256 x anchors."""
    narrow = int(np.abs(anchors).sum(axis=1).max(initial=0)) << depth < 1 << 31
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).astype(np.int32 if narrow else np.int64)
    parts = padded.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(parts), 256, len(anchors)), parts.dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + parts[:, bit, None]
    return sums


def scores(planes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products of all candidates with all anchors: rows x anchors."""
    sums = subset_sums(anchors, len(planes))
    total = np.zeros((planes.shape[1], len(anchors)), sums.dtype)
    for start in range(0, len(total), STRIP_ROWS):
        strip = total[start : start + STRIP_ROWS]
        for number, plane in enumerate(planes[:, start : start + STRIP_ROWS]):
            strip += strip
            for table, subset in zip(sums, plane.T):
                # The sign bit has a negative weight.
                (np.subtract if number == 0 else np.add)(strip, table[subset], out=strip)
    return total


def pack(rows: pd.DataFrame) -> pd.DataFrame:
    """One block of candidates as a single row, in order of vec_id."""
    rows = rows.sort_values("vec_id")
    planes = bit_planes(np.stack(rows["vector"].to_numpy()).astype(np.int64))
    first = rows.iloc[0]
    return pd.DataFrame([(first["length"], first["block"], rows["vec_id"].to_numpy(), rows["label"].to_numpy(), len(planes), planes.tobytes())], columns=["length", "block", "ids", "labels", "depth", "planes"])


def unpack(held: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, labels and bit planes of a block."""
    block = held.iloc[0]
    return np.asarray(block["ids"]), np.asarray(block["labels"]), np.frombuffer(block["planes"], np.uint8).reshape(block["depth"], len(block["ids"]), -1)


def closest_of_label(asked: pd.DataFrame, held: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of each anchor's own label in one block."""
    found = [pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
    if len(asked) and len(held):
        ids, labels, planes = unpack(held)
        for label, anchors in asked.groupby("label"):
            at = np.flatnonzero(labels == label)
            score = scores(planes[:, at], np.stack(anchors["vector"].to_numpy()).astype(np.int64)).astype(np.int64)
            order = np.argsort(-score, axis=0, kind="stable")[: k + 1]
            names = np.broadcast_to(anchors["anchor_id"].to_numpy(), order.shape)
            found.append(pd.DataFrame({"anchor_id": names.ravel(), "vec_id": ids[at][order].ravel(), "score": np.take_along_axis(score, order, 0).ravel()}))
    best = pd.concat(found)
    return best[best["anchor_id"] != best["vec_id"]]


def hardest_of_others(asked: pd.DataFrame, held: pd.DataFrame, k: int, least: int, most: int) -> pd.DataFrame:
    """For each positive of each anchor, the k best candidates of other labels within the limits in one block."""
    found = []
    if len(asked) and len(held):
        ids, labels, planes = unpack(held)
        score = scores(planes, np.stack(asked["vector"].to_numpy()).astype(np.int64)).T.astype(np.int64)
        for anchor, label, positives, reached, row in zip(asked["anchor_id"], asked["label"], asked["positives"], asked["reached"], score):
            # The limits in whole numbers: least * positive <= 100 * negative <= most * positive.
            limits = [(-(-least * int(p) // 100), most * int(p) // 100) for p in reached]
            near = np.flatnonzero((row >= min(low for low, _ in limits)) & (row <= max(high for _, high in limits)) & (labels != label))
            near = near[np.argsort(-row[near], kind="stable")]
            falling = -row[near]
            for positive, value, (low, high) in zip(positives, reached, limits):
                start = np.searchsorted(falling, -high)
                found += [(anchor, positive, value, ids[i], row[i]) for i in near[start : start + k] if row[i] >= low]
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]).astype(np.int64)


def first_of(found: DataFrame, keys: list[str], score: str, name: str, k: int) -> DataFrame:
    """The k rows of each key with the highest scores, the smaller id first where they are equal."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = LEAST, most: int = MOST) -> DataFrame:
    """Candidates of other labels that score nearly as high as an anchor's positives.

    ``vectors`` has vec_id, embedding (an array of numbers) and label;
    ``anchors`` is a condition on vec_id.  Components become whole numbers,
    floor(256 * component), and scores are their exact inner products.  An
    anchor's positives are the ``positives`` best other vectors of its label.
    For each of them the result holds up to ``negatives`` vectors of other
    labels with a score of ``least`` to ``most`` percent of the positive's:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.  Equal scores are ordered by id.

    Rows without a vec_id or label and vectors that are null, empty or hold a
    null or non-finite component take no part.  Vectors of different lengths
    are never compared.  Of rows with the same vec_id, one counts: that with
    the least label, then the least vector.  Further columns are ignored.
    """
    named = vectors.where("label is not null").withColumn("label", F.col("label").cast("string"))
    whole = whole_numbers(named, keep=["label"]).where(F.size("vector") > 0)
    once = saved(whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*", F.size("row.vector").alias("length")))
    chosen = once.where(anchors)
    blocks, groups = 1 + once.count() // BLOCK_ROWS, 1 + chosen.count() // ANCHOR_ROWS
    stored = once.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    packed = saved(stored.groupBy("length", "block").applyInPandas(pack, BLOCK))
    held = packed.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).groupBy("length", "block", "group")
    asked = chosen.withColumnRenamed("vec_id", "anchor_id").withColumn("group", F.pmod(F.xxhash64("anchor_id", F.lit(1)), F.lit(groups)).cast("int"))

    def visit(asking: DataFrame):
        """Each group of anchors beside each block of candidates."""
        everywhere = asking.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        return everywhere.groupBy("length", "block", "group").cogroup(held)

    same = visit(asked).applyInPandas(lambda a, h: closest_of_label(a, h, positives), "anchor_id long, vec_id long, score long")
    kept = first_of(same, ["anchor_id"], "score", "vec_id", positives).groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("best"))
    with_positives = asked.join(kept.select("anchor_id", F.col("best.vec_id").alias("positives"), F.col("best.score").alias("reached")), "anchor_id")
    found = visit(with_positives).applyInPandas(
        lambda a, h: hardest_of_others(a, h, negatives, least, most), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    ranked = first_of(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
