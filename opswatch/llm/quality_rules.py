"""Quality rules whose cutoffs come with a guarantee on wrongly rejected documents.

Signals of each text are compared with a cutoff for each language.  Documents
that people labelled as good decide how strict a cutoff may be: an exact
binomial test, corrected for all tests made, has to show that the cutoff
rejects no more than a fixed share of good documents.  Languages with too few
labelled documents for such a proof are tested together.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opswatch.llm.common import SPACES, saved

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
# Cutoffs are tried from the loosest on; each signal may reject this share of good documents.
CUTOFFS = (0.9, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02)
RISK = 0.005
# The share for languages with too few good documents to prove the stricter one.
SMALL_RISK = 0.02
# Chance that any of the guarantees fails.
ERROR = 0.05
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long"


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur at least twice."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    keys = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW_WORDS):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + keys[i : i + n]
        windows ^= windows >> np.uint64(31)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + WINDOW_WORDS, -1)
    return int((np.cumsum(steps) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(map(str.isupper, text)),
    )


def counts_of(text: Column) -> Column:
    """A struct of the counts of each whole text."""

    @F.pandas_udf(COUNTS)
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(text_counts, texts), columns=[c.split()[0] for c in COUNTS.split(", ")])

    return count(text)


def signals() -> dict[str, Column]:
    """Shares between 0 and 1 that are high in poor texts."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "capitals": share("n_capitals", "word_chars"),
    }


def at_most(k: int, n: int, p: float) -> float:
    """Chance of at most k successes in n trials of probability p."""
    log = lambda i: math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
    return min(1.0, math.fsum(math.exp(log(i)) for i in range(min(k, int(n * p) + 1) + 1))) if k <= n * p else 1.0


def strictest(rejected: list[int], n: int, error: float, risk: float = RISK) -> float | None:
    """The last cutoff up to which every test shows a risk below ``risk``; none without enough documents.

    The tests have a fixed order and stop at the first failure, so they need
    no correction among themselves.
    """
    passed = None
    for cutoff, k in zip(CUTOFFS, rejected):
        if at_most(k, n, risk) > error:
            break
        passed = cutoff
    return passed


def provable(n: int, error: float) -> float | None:
    """The strictest risk that n good documents can prove if none of them is rejected."""
    return next((risk for risk in (RISK, SMALL_RISK) if (1 - risk) ** n <= error), None)


def cutoffs(good: DataFrame) -> tuple[list[tuple[str | None, dict[str, float | None]]], dict[str, float | None]]:
    """The cutoff of each signal, from the counts of good documents: by language, and for all other languages.

    The other languages are tested together.  If they have too few documents
    even so, those of the next larger languages are added until a test can
    succeed.
    """
    tests = [F.count_if(value > c).alias(f"{name}_{i}") for name, value in signals().items() for i, c in enumerate(CUTOFFS)]
    rows = [row.asDict() for row in good.groupBy("lang").agg(F.count("*").alias("n"), *tests).collect()]
    rows.sort(key=lambda row: (-row["n"], row["lang"] or ""))
    error_of = lambda strata: ERROR / (strata * len(signals()))
    # Only the numbers of documents decide which languages stand alone, so the tests stay valid.
    alone = 0
    while alone < len(rows) and provable(rows[alone]["n"], error_of(alone + 2)):
        alone += 1
    error, first = error_of(alone + 1), alone
    while first > 0 and not provable(sum(row["n"] for row in rows[first:]), error):
        first -= 1
    together = {name: sum(row[name] for row in rows[first:]) for name in ["n", *[f"{name}_{i}" for name in signals() for i in range(len(CUTOFFS))]]}

    def limits(row: dict[str, int]) -> dict[str, float | None]:
        risk = provable(row["n"], error)
        return {name: risk and strictest([row[f"{name}_{i}"] for i in range(len(CUTOFFS))], row["n"], error, risk) for name in signals()}

    return [(row["lang"], limits(row)) for row in rows[:alone]], limits(together)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which documents (doc_id, text, lang) pass the quality rules.

    ``labels`` has doc_id and quality (1 for good).  Returns one row for each
    document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (fewer than 10 words, or over 20 % of them in
    repeated five-word windows), kept, and the signals.  A document is kept if
    it passes the base rules and no signal exceeds its language's cutoff.
    Languages without enough labelled documents share their cutoffs; there are
    none only if all good documents together are too few.  A null language
    counts as one.  A null text has no words.  Further columns are
    ignored.
    """
    counted = saved(docs.select("doc_id", "lang", counts_of(F.col("text")).alias("counts")).select("doc_id", "lang", "counts.*"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    good = labels.where("quality = 1").select("doc_id").distinct()
    learned, others = cutoffs(counted.where(~failed).join(good, "doc_id"))
    above = lambda limits: reduce(or_, [signals()[name] > limit for name, limit in limits.items() if limit is not None], F.lit(False))
    exceeded = above(others)
    for lang, limits in learned:
        exceeded = F.when(F.col("lang").eqNullSafe(F.lit(lang)), above(limits)).otherwise(exceeded)
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & ~exceeded).alias("kept"), *[v.alias(k) for k, v in signals().items()]
    )
