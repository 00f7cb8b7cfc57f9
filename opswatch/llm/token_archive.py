"""Token ids of a corpus in compressed files that can be read from any document on.

Ids are kept in shards of about a million.  Each shard has a grammar: pairs of
neighbouring ids that occur often are replaced by new ids, again and again
(Re-Pair).  The file stores the pairs, how many ids each new id stands for, and
where every document begins, so one document can be decoded on its own.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opswatch.llm.common import tokenizer_path

VOCABULARY = "byte_bpe_50k.json"
VOCABULARY_SIZE = 50_257
END = 0
SHARD_IDS = 1_000_000
PART_ROWS = 10_000
# Each turn replaces up to TURN_RULES pairs that occur at least LEAST_COUNT times; all ids still fit 16 bits.
TURNS, TURN_RULES, LEAST_COUNT = 6, 2_500, 16
CACHED_WORDS = 400_000
BATCH_ROWS = 1_000
# The tokenizer never joins text across a space that follows a visible character.
UNSAFE_SPACE = re.compile(r"\s ")
# Words of Latin letters and common marks, also across a line break, and the pieces in which the tokenizer cuts them.
LETTER, MARK = "A-Za-zÀ-ÖØ-öø-ʯ", ".,;:!?"
PLAIN = re.compile(rf"[{LETTER}{MARK}](?:\n?[{LETTER}{MARK}])*")
PIECE = re.compile(rf" ?[{LETTER}]+| ?[{MARK}]+|\n")
# The vocabulary writes each byte as a visible character: those that are none by these.
VISIBLE = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
SHARD = "part int, shard int, doc_ids binary, doc_starts binary, doc_lengths binary, rules binary, rule_lengths binary, symbols binary, n_ids long"


def visible(piece: str) -> str:
    if piece.isascii():
        return piece.replace(" ", "Ġ").replace("\n", "Ċ")
    return piece.encode().decode("latin-1").translate(VISIBLE)


class Encoder:
    """Encodes whole texts; words are encoded once and remembered."""

    def __init__(self, path: str) -> None:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        cutter = self.tokenizer.pre_tokenizer
        self.byte_level = isinstance(cutter, ByteLevel) and cutter.use_regex and self.tokenizer.normalizer is None
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids = np.empty(0, np.uint16)
        self.ends = np.zeros(1, np.int64)

    def plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def pieces(self, words: list[str]) -> tuple[list[list[int]], np.ndarray]:
        """The ids of the pieces of plain words, each after a space, and which of the pieces begin a word."""
        found = PIECE.findall("".join([" " + w for w in words]))
        tokenize = self.tokenizer.model.tokenize
        known = {p: [t.id for t in tokenize(visible(p))] for p in set(found)}
        return [known[p] for p in found], np.fromiter((p[0] == " " for p in found), bool, len(found))

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words that follow a space.

        The model is given the pieces of plain words directly, which takes less
        time than encoding each word as a text.
        """
        plain, others = [], []
        for word in words:
            (plain if self.byte_level and PLAIN.fullmatch(word) else others).append(word)
        found, begins = self.pieces(plain)
        found += self.plain([" " + w for w in others])
        begins = np.concatenate([begins, np.ones(len(others), bool)])
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        self.rows.update(zip(plain + others, range(len(self.rows), len(self.rows) + len(words))))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint16)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends[np.append(begins[1:], True)[: len(ends)]]])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.rows) > CACHED_WORDS:
            self.clear()
        whole = [UNSAFE_SPACE.search(t) is not None for t in texts]
        # The first word follows no space.
        cut = [(t, "", "") if w else t.partition(" ") for t, w in zip(texts, whole)]
        heads = self.plain([head for head, _, _ in cut])
        split = pc.split_pattern(pa.array([rest if space else None for _, space, rest in cut], pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self.learn([w for w in distinct if w not in self.rows])
        rows = np.fromiter(map(self.rows.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        starts, lengths = self.ends[rows], self.ends[rows + 1] - self.ends[rows]
        ids, before = joined(self.ids, starts, lengths), np.concatenate([[0], np.cumsum(lengths)])
        edges = before[np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy())])]
        return [np.concatenate([np.array(head, np.uint16), ids[a:b]]) for head, a, b in zip(heads, edges, edges[1:])]


def joined(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` with these starts and lengths, one after the other."""
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs: the pairs, the remaining symbols, and where each document ends among them.

    No pair spans two documents.
    """
    symbols, rules = ids.astype(np.uint32), [np.empty(0, np.uint32)]
    last = np.zeros(len(ids), bool)
    last[ends - 1] = True
    n_rules = 0
    for _ in range(TURNS):
        pairs = symbols[:-1] << 16 | symbols[1:]
        ordered = np.sort(pairs[~last[:-1]])
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])) if len(ordered) else np.zeros(1, int)
        counts = np.diff(edges)
        often = np.flatnonzero(counts >= LEAST_COUNT)
        often = often[np.argsort(-counts[often], kind="stable")][:TURN_RULES]
        if not len(often):
            break
        chosen = np.sort(ordered[edges[:-1][often]])
        slots = np.zeros(1 << 16, bool)
        mix = lambda keys: (keys * np.uint32(2654435761)) >> np.uint32(16)
        slots[mix(chosen)] = True
        at = np.flatnonzero(slots[mix(pairs)] & ~last[:-1])
        rule = np.minimum(np.searchsorted(chosen, pairs[at]), len(chosen) - 1)
        right = chosen[rule] == pairs[at]
        at, rule = at[right], rule[right]
        # In a run of overlapping pairs every second one is replaced.
        begins = np.concatenate([[True], np.diff(at) != 1])
        run = np.arange(len(at)) - np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
        at, rule = at[run % 2 == 0], rule[run % 2 == 0]
        symbols[at] = VOCABULARY_SIZE + n_rules + rule
        last[at] |= last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(chosen)
        n_rules += len(chosen)
    return np.concatenate(rules), symbols.astype(np.uint16), np.flatnonzero(last) + 1


def expansions(rules: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What every id stands for: a flat array of ids, and a start and a length for each id."""
    known = np.arange(VOCABULARY_SIZE, dtype=np.uint16)
    parts: list[list[int]] = []
    part = lambda i: [i] if i < VOCABULARY_SIZE else parts[i - VOCABULARY_SIZE]
    for pair in rules.tolist():
        parts.append(part(pair >> 16) + part(pair & 0xFFFF))
    lengths = np.concatenate([np.ones(VOCABULARY_SIZE, np.int64), np.fromiter(map(len, parts), np.int64, len(parts))])
    flat = np.array([i for p in parts for i in p], np.uint16)
    return np.concatenate([known, flat]), np.cumsum(lengths) - lengths, lengths


def shard_row(part: int, shard: int, doc_ids: list[int | None], docs: list[np.ndarray]) -> dict[str, object]:
    lengths = np.array([len(d) for d in docs], np.int64)
    rules, symbols, ends = compress(np.concatenate(docs), np.cumsum(lengths))
    return {
        "part": part,
        "shard": shard,
        "doc_ids": np.array([-(2**63) if i is None else i for i in doc_ids], np.int64).tobytes(),
        "doc_starts": np.concatenate([[0], ends[:-1]]).astype(np.int64).tobytes(),
        "doc_lengths": lengths.tobytes(),
        "rules": rules.tobytes(),
        "rule_lengths": expansions(rules)[2][VOCABULARY_SIZE:].astype(np.uint32).tobytes(),
        "symbols": symbols.tobytes(),
        "n_ids": int(lengths.sum()),
    }


def write_archive(docs: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Encode all texts (doc_id, text) and write them to ``folder`` in ascending doc_id order.

    Each document ends with id 0; a null text is empty.  A null doc_id comes
    first.  Rows that repeat a doc_id are kept, one after the other.  Further
    columns are ignored, and an empty table gives an archive without shards.
    """
    path = tokenizer or tokenizer_path(VOCABULARY)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, shard = Encoder(path), TaskContext.get().partitionId(), 0
        doc_ids, found, size = [], [], 0
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                some = batch.iloc[start : start + BATCH_ROWS]
                for doc_id, ids in zip(some["doc_id"], encoder.encode([t or "" for t in some["text"]])):
                    doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                    found.append(np.append(ids, np.uint16(END)))
                    size += len(ids) + 1
                    if size >= SHARD_IDS:
                        yield pd.DataFrame([shard_row(part, shard, doc_ids, found)])
                        doc_ids, found, size, shard = [], [], 0, shard + 1
        if found:
            yield pd.DataFrame([shard_row(part, shard, doc_ids, found)])

    rows = docs.select("doc_id", "text")
    parts = 1 + docs.count() // PART_ROWS
    rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").mapInPandas(encode, SHARD).write.parquet(folder)


class Shard:
    """One shard of an archive; reads any of its documents without the others."""

    def __init__(self, row: object) -> None:
        self.doc_ids = np.frombuffer(row.doc_ids, np.int64)
        self.starts = np.frombuffer(row.doc_starts, np.int64)
        self.lengths = np.frombuffer(row.doc_lengths, np.int64)
        self.symbols = np.frombuffer(row.symbols, np.uint16)
        self.flat, self.begin, self.size = expansions(np.frombuffer(row.rules, np.uint32))

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document, its end id included."""
        symbols = self.symbols[self.starts[i] : self.starts[i + 1] if i + 1 < len(self.starts) else None]
        return joined(self.flat, self.begin[symbols], self.size[symbols])


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What an archive holds: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum is taken over the decoded ids as little-endian 32-bit numbers.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                shard = Shard(row)
                sums = [zlib.crc32(shard.document(i).astype("<u4").tobytes()) for i in range(len(shard.doc_ids))]
                doc_ids = pd.Series(shard.doc_ids, dtype="Int64").mask(shard.doc_ids == -(2**63))
                starts = row.ahead + np.cumsum(shard.lengths) - shard.lengths
                yield pd.DataFrame({"doc_id": doc_ids, "start": starts, "n_tokens": shard.lengths, "ids_crc32": sums})

    shards = spark.read.schema(SHARD).parquet(folder)
    # One row for each written part: ids before it, then before each of its shards.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("part_ids")).withColumn(
        "part_ahead", F.coalesce(F.sum("part_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    in_part = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    ahead = shards.select("part", "shard", F.coalesce(F.sum("n_ids").over(in_part), F.lit(0)).alias("shard_ahead")).join(parts, "part")
    found = shards.join(ahead.select("part", "shard", (F.col("part_ahead") + F.col("shard_ahead")).alias("ahead")), ["part", "shard"])
    return found.mapInPandas(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
