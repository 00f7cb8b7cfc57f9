"""Language identification by unigram piece models that sum over all segmentations.

Every language has a probability for each piece of one fixed public subword
vocabulary.  A word's probability is the sum, over all ways to cut it into
pieces, of the product of their probabilities; a forward pass over its
characters computes that sum.  A text is scored by all its words.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opswatch.llm.common import tokenizer_path

VOCABULARY = "piece_bpe_32k.model"
UNDETERMINED = "und"
WORD_START = "▁"
# Fractions, raised digits and the like count as word characters, but are no letters.
NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
LETTERS = re.compile(rf"[^\W\d_{NUMERALS}]+")
# The same runs, but with numerals in them; much faster to find.
LETTERS_AND_NUMERALS = re.compile(r"[^\W\d_]+")
# Distinct words a task remembers before it starts afresh, which bounds its memory.
CACHED_WORDS = 300_000
# Probability of a character that no piece covers, the same in every language.
UNKNOWN = 1e-9
# Pieces are looked up by a 64-bit key of their characters, after a bitmap of this many bits.
SLOT_BITS = 20
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def words_of(text: str | None) -> list[str]:
    """The runs of letters of a text, in lower case."""
    found = LETTERS_AND_NUMERALS.findall(text.lower()) if text else []
    return found if "".join(found).isalpha() else [part for word in found for part in LETTERS.findall(word)]


def code_points(words: list[str], length: int) -> np.ndarray:
    """Words of one length as a row of code points each."""
    return np.array(words, f"<U{length}").view(np.uint32).reshape(len(words), length).astype(np.uint64)


def spans(points: np.ndarray) -> Callable[[int, int], np.ndarray]:
    """A function that gives the key of the characters from start to end in every row."""
    ahead = np.zeros((points.shape[1] + 1, len(points)), np.uint64)
    power = np.ones(points.shape[1] + 1, np.uint64)
    for i in range(points.shape[1]):
        ahead[i + 1] = ahead[i] * BASE + points[:, i] + np.uint64(1)
        power[i + 1 : i + 2] = power[i : i + 1] * BASE
    return lambda start, end: ahead[end] - ahead[start] * power[end - start]


def slots(keys: np.ndarray) -> np.ndarray:
    return (keys * MIX) >> np.uint64(64 - SLOT_BITS)


def piece_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """How often each vocabulary piece occurs in the texts of each language: lang, piece, n."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=vocabulary)
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(pieces.get_piece_size(), np.int64))
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for start in range(0, len(texts), 500):
                    words = Counter()
                    for text in texts.iloc[start : start + 500]:
                        words.update(words_of(text))
                    cut = pieces.encode(list(words), num_threads=1)
                    lengths = [len(ids) for ids in cut]
                    flat = np.fromiter((i for ids in cut for i in ids), np.int64, sum(lengths))
                    seen = np.repeat(np.fromiter(words.values(), np.int64, len(words)), lengths)
                    totals[lang] += np.bincount(flat, seen, pieces.get_piece_size()).astype(np.int64)
        for lang, n in totals.items():
            found = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "piece": found, "n": n[found]})

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    return known.mapInPandas(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))


class PieceModel:
    """Piece probabilities of every language, and the forward pass over them."""

    def __init__(self, languages: list[str], pieces: list[str], chances: np.ndarray) -> None:
        """``chances`` has a row for each piece, one for any other single character, and a column for each language."""
        self.languages = languages
        self.longest = max(map(len, pieces), default=1)
        keys = np.array([spans(code_points([p], len(p)))(0, len(p))[0] for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.chances = keys[order], np.vstack([chances[:-1][order], chances[-1:]])
        self.maybe = np.zeros(1 << SLOT_BITS, bool)
        self.maybe[slots(keys)] = True

    @classmethod
    def fit(cls, docs: DataFrame, vocabulary: str | None = None, smoothing: float = 0.5) -> PieceModel:
        """Learn from the texts whose ``lang`` is known.

        The table brought to the driver has at most one row for each language
        and vocabulary piece, whatever the size of the corpus.
        """
        from sentencepiece import SentencePieceProcessor

        vocabulary = vocabulary or tokenizer_path(VOCABULARY)
        counts = piece_counts(docs, vocabulary).toPandas()
        names = SentencePieceProcessor(model_file=vocabulary)
        languages, used = sorted(counts["lang"].unique()), np.sort(counts["piece"].unique())
        table = np.full((len(used) + 1, len(languages)), smoothing)
        table[np.searchsorted(used, counts["piece"]), np.searchsorted(languages, counts["lang"])] += counts["n"]
        table /= table.sum(axis=0)
        table[-1] = UNKNOWN
        return cls(languages, [names.id_to_piece(int(i)) for i in used], table)

    def log_chances(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, over all segmentations."""
        out = np.empty((len(words), len(self.languages)))
        by_length: dict[int, list[int]] = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word) + 1].append(i)
        for length, rows in by_length.items():
            step = max(1, 200_000 // length)
            for start in range(0, len(rows), step):
                part = rows[start : start + step]
                out[part] = self._forward([WORD_START + words[i] for i in part], length)
        return out

    def _forward(self, words: list[str], length: int) -> np.ndarray:
        """Words of one length; sums are rescaled at each character so that long words don't vanish."""
        key_of, unknown = spans(code_points(words, length)), len(self.keys)
        sums = np.zeros((length + 1, len(words), len(self.languages)))
        sums[0] = 1
        log = np.zeros((len(words), len(self.languages)))
        for end in range(1, length + 1):
            for start in range(max(0, end - self.longest), end):
                keys = key_of(start, end)
                hit = np.flatnonzero(self.maybe[slots(keys)])
                rows = np.searchsorted(self.keys, keys[hit])
                right = rows < unknown
                right[right] = self.keys[rows[right]] == keys[hit[right]]
                hit, rows = hit[right], rows[right]
                if start == end - 1:
                    every = np.full(len(words), unknown)
                    every[hit] = rows
                    hit, rows = np.arange(len(words)), every
                if hit.size:
                    sums[end, hit] += sums[start, hit] * self.chances[rows]
            scale = sums[end].copy()
            sums[max(0, end - self.longest) : end + 1] /= scale
            log += np.log(scale)
        return log

    def identify(self, text: Column) -> Column:
        """A struct of ``lang`` and ``score`` (the language's posterior, 0 to 1) for each whole text."""
        model = self

        @F.pandas_udf("lang string, score double")
        def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            rows: dict[str, int] = {}
            known = np.empty((0, len(model.languages)))
            for texts in batches:
                found = []
                for start in range(0, len(texts), 200):
                    split = [words_of(t) for t in texts.iloc[start : start + 200]]
                    if len(rows) > CACHED_WORDS:
                        rows, known = {}, known[:0]
                    new = list(set().union(*split) - rows.keys())
                    rows.update(zip(new, range(len(known), len(known) + len(new))))
                    known = np.concatenate([known, model.log_chances(new)])
                    found += [model._best(known[[rows[w] for w in words]].sum(axis=0)) if words else (UNDETERMINED, 0.0) for words in split]
                yield pd.DataFrame(found, columns=["lang", "score"])

        return guess(text)

    def _best(self, log: np.ndarray) -> tuple[str, float]:
        if not self.languages:
            return UNDETERMINED, 0.0
        best = int(log.argmax())
        return self.languages[best], float(1 / np.exp(log - log[best]).sum())


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Predict the language of every text: doc_id, held_out, lang_pred, score.

    Learns from the documents that are not held out and whose ``lang`` is
    known; ids, sources and given languages are never inputs of a prediction.
    A text that is null or has no letters is ``und`` with score 0, and so is
    every text if there is nothing to learn from.  Repeated rows are
    predicted alike; further columns are ignored.
    """
    docs = docs.select("doc_id", "text", "lang")
    model = PieceModel.fit(docs.where(~held_out(F.col("doc_id"))), vocabulary)
    guess = model.identify(F.col("text"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), guess.alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score")
    )


def keep_identified(docs: DataFrame, least: float = 0.5, vocabulary: str | None = None) -> DataFrame:
    """The documents whose language can be told with a posterior of at least ``least``, all columns kept.

    Texts without letters go.
    """
    model = PieceModel.fit(docs.where(~held_out(F.col("doc_id"))), vocabulary)
    return docs.where(model.identify(F.col("text"))["score"] >= least)
