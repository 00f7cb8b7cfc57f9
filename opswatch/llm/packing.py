"""Best-fit packing of documents into training sequences of a fixed length.

Documents are dealt to groups of bounded size, at random or by their place in
the training order, and each group is packed on its own: largest piece first, always into the fullest sequence that
has room and no conflict.  Two texts of one duplicate cluster never share a
sequence, and no source fills more than its fair number of places in one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opswatch.llm.common import word_count

CAPACITY = 2048
GROUP_ROWS = 5_000
PIECES = "doc_id long, piece int, start long, size long, sequence long, offset long"


def source_places(sources: list[str | None], mean_size: float, capacity: int) -> dict[str | None, int]:
    """How many documents of each source one sequence may hold: twice its share of an average sequence, one at least."""
    per_sequence = capacity / max(mean_size, 1)
    return {s: max(1, -int(-2 * n * per_sequence // len(sources))) for s, n in Counter(sources).items()}


class Sequences:
    """Open sequences ordered by the room left, each with a bitmap of source places and one of clusters."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.by_room: list[tuple[int, int]] = []
        self.sources: list[int] = []
        self.clusters: list[int] = []

    def place(self, size: int, places: int, cluster: int) -> tuple[int, int]:
        """Put a piece into the tightest sequence without a conflict, or a new one: its number and the offset."""
        at = bisect_left(self.by_room, (size, -1))
        while at < len(self.by_room):
            room, number = self.by_room[at]
            if self.sources[number] & places != places and not self.clusters[number] & cluster:
                del self.by_room[at]
                break
            at += 1
        else:
            room, number = self.capacity, len(self.sources)
            self.sources.append(0)
            self.clusters.append(0)
        free = places & ~self.sources[number]
        self.sources[number] |= free & -free
        self.clusters[number] |= cluster
        if room > size:
            insort(self.by_room, (room - size, number))
        return number, self.capacity - room


def pack_group(group: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack one group: texts longer than a sequence fill whole ones first, and what is left is packed with the rest."""
    group = group.sort_values(["doc_id", "size"], kind="stable")
    sources = [None if pd.isna(s) else s for s in group["source"]]
    bits, width = {}, 0
    for source, places in source_places(sources, float(group["size"].clip(upper=capacity).mean()), capacity).items():
        bits[source] = ((1 << places) - 1) << width
        width += places
    repeated = {c: 1 << i for i, (c, n) in enumerate(Counter(group["cluster"]).items()) if n > 1}
    shard = int(group["shard"].iloc[0]) << 32
    rows, rest, sequences = [], [], Sequences(capacity)
    for doc_id, size, source, cluster in zip(group["doc_id"], group["size"], sources, group["cluster"]):
        doc_id, marks = None if pd.isna(doc_id) else int(doc_id), (bits[source], repeated.get(cluster, 0))
        if size == 0:
            rows.append((doc_id, 0, 0, 0, None, None))
        for piece in range(size // capacity):
            number, offset = sequences.place(capacity, *marks)
            rows.append((doc_id, piece, piece * capacity, capacity, shard + number, offset))
        if left := size % capacity:
            rest.append((left, doc_id, size // capacity, marks))
    for left, doc_id, piece, marks in sorted(rest, key=lambda x: -x[0]):
        number, offset = sequences.place(left, *marks)
        rows.append((doc_id, piece, piece * capacity, left, shard + number, offset))
    return pd.DataFrame(rows, columns=["doc_id", "piece", "start", "size", "sequence", "offset"]).astype(
        {"doc_id": "Int64", "sequence": "Int64", "offset": "Int64"}
    )


def same_text(text: Column) -> Column:
    """A cluster key that copies share, whatever their case and outer white space."""
    return F.xxhash64(F.lower(F.btrim(F.coalesce(text, F.lit("")))))


def pack(docs: DataFrame, capacity: int = CAPACITY, cluster: Column | None = None, position: Column | None = None) -> DataFrame:
    """Deal whole documents (doc_id, text, source) into sequences of ``capacity`` words.

    Returns one row for each piece: doc_id, piece (from 0), start (the word of
    the document it begins at), size, sequence and offset (where it begins in
    that sequence).  A text of up to ``capacity`` words is one piece; longer
    ones are cut only at full sequences.  ``cluster`` names the duplicate
    cluster of a document, by default its text; rows that repeat a document
    belong to one cluster too.  ``position`` is the place of a document in the
    training order, from 0 without large gaps: documents are then packed with
    their neighbours, and sequence numbers follow the order, except within
    GROUP_ROWS documents.  Without it they are dealt at random.  Null and empty texts get one row of size 0
    without a sequence, and a null source counts as a source.  Further
    columns are ignored.
    """
    groups = 1 + docs.count() // GROUP_ROWS
    text = F.col("text")
    slim = docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(text).alias("size"), (same_text(text) if cluster is None else cluster).alias("cluster"), (F.lit(None) if position is None else position).cast("long").alias("position"))
    dealt = slim.withColumn("shard", F.coalesce(F.floor(F.col("position") / GROUP_ROWS), F.pmod(F.xxhash64("doc_id", "cluster", F.lit(5)), F.lit(groups)))).drop("position")
    return dealt.groupBy("shard").applyInPandas(lambda group: pack_group(group, capacity), PIECES)
