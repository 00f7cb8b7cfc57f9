"""Which licences a text names, and how much they demand.

One Aho-Corasick automaton finds the words of licence notices and of identifier
tags.  A tag such as ``SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND ISC``
is followed by an expression, which a shunting-yard parser evaluates.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How much a licence demands: nothing, to be named, to share changes to its own files, to share the whole work, or more than that.
FREE, NOTICE, WEAK, STRONG, RESTRICTED = 0.1, 0.25, 0.5, 0.75, 1.0
# The notices that the base result counts.
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Label, demand, what its identifiers start with, and further phrases of its notices.
LICENSES = [
    ("mit", NOTICE, "mit", ["mit license", "permission is hereby granted free of charge to any person obtaining a copy"]),
    ("apache", NOTICE, "apache", ["apache license"]),
    ("bsd", NOTICE, "bsd", ["bsd license", "redistribution and use in source and binary forms"]),
    ("isc", NOTICE, "isc", ["isc license", "permission to use copy modify and or distribute this software for any purpose"]),
    ("zlib", NOTICE, "zlib", ["zlib license"]),
    ("boost", NOTICE, "bsl-1", ["boost software license"]),
    ("cc-by", NOTICE, "cc-by", ["cc by", "creative commons attribution"]),
    ("cc-by-sa", STRONG, "cc-by-sa", ["cc by sa", "creative commons attribution sharealike"]),
    ("cc-by-nc", RESTRICTED, "cc-by-nc", ["cc by nc", "creative commons attribution noncommercial"]),
    ("cc-by-nd", RESTRICTED, "cc-by-nd", ["cc by nd", "creative commons attribution noderivatives", "creative commons attribution noderivs"]),
    ("cc0", FREE, "cc0", ["cc0", "creative commons zero"]),
    ("unlicense", FREE, "unlicense", ["free and unencumbered software released into the public domain"]),
    ("mpl", WEAK, "mpl", ["mozilla public license"]),
    ("epl", WEAK, "epl", ["eclipse public license"]),
    ("cddl", WEAK, "cddl", ["common development and distribution license"]),
    ("lgpl", WEAK, "lgpl", ["lesser general public license", "library general public license"]),
    ("gpl", STRONG, "gpl", ["general public license"]),
    ("agpl", RESTRICTED, "agpl", ["affero general public license"]),
]
OTHER = ("other", RESTRICTED)
# Tags that a licence expression follows.
TAGS = ["spdx license identifier", "license expression"]
# Operators of licence expressions by how tightly they bind.
OPERATORS = {"or": 1, "and": 2, "with": 3}

# Every byte of a text that is no part of a word becomes a space, and capitals become small.
WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9.+:-]+)")
FOUND = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


@cache
def phrases() -> ahocorasick.Automaton:
    """All phrases between spaces, each with its label (none for a tag) and demand."""
    automaton = ahocorasick.Automaton()
    for label, demand, _, notices in LICENSES:
        for notice in notices:
            automaton.add_word(f" {notice} ", (notice, label, demand))
    for tag in TAGS:
        automaton.add_word(f" {tag} ", (tag, None, 0.0))
    automaton.make_automaton()
    return automaton


def named(identifier: str) -> tuple[str, float]:
    """The label and demand of a licence identifier; unknown ones count as ``other`` and restricted."""
    fitting = [(len(start), label, demand) for label, demand, start, _ in LICENSES if identifier.startswith(start)]
    return max(fitting)[1:] if fitting else OTHER


def well_formed(line: str) -> list[str]:
    """The tokens of the longest complete licence expression at the start of a line."""
    tokens, complete, depth, operand_next, at = [], 0, 0, True, 0
    while match := TOKEN.match(line, at):
        token, at = match[1].lower(), match.end()
        if operand_next != (token == "(" or token not in OPERATORS and token != ")") or token == ")" and not depth:
            break
        tokens.append(token)
        depth += (token == "(") - (token == ")")
        operand_next = token == "(" or token in OPERATORS
        if not operand_next and not depth:
            complete = len(tokens)
    return tokens[:complete]


def evaluate(line: str) -> tuple[set[str], float] | None:
    """The labels in the expression at the start of a line and what it demands; None if there is none.

    ``and`` demands what its stricter side does and ``or`` leaves the choice of
    the milder one.  ``with`` adds an exception, which allows other works to use
    a work that must itself stay free.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        (right, more), (left, demand), operator = values.pop(), values.pop(), waiting.pop()
        if operator == "with":
            values.append((left, min(demand, WEAK)))
        else:
            values.append((left | right, min(demand, more) if operator == "or" else max(demand, more)))

    for token in well_formed(line):
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif token in OPERATORS:
            while waiting and waiting[-1] != "(" and OPERATORS[waiting[-1]] >= OPERATORS[token]:
                apply()
            waiting.append(token)
        else:
            label, demand = named(token)
            values.append(({label}, demand))
    while waiting:
        apply()
    return values[0] if values else None


def outermost(hits: list[tuple[int, int, str | None, float]]) -> list[tuple[int, int, str | None, float]]:
    """The hits (start, end, label, demand) that lie in no longer one."""
    kept, reached = [], 0
    for hit in sorted(hits, key=lambda h: (h[0], -h[1])):
        if hit[1] > reached:
            kept.append(hit)
            reached = hit[1]
    return kept


def scan(text: str | None) -> tuple:
    """The values of FOUND for one text."""
    text = text or ""
    words = text.encode("utf-8", "replace").translate(WORD_BYTES).split()
    spaced = b" " + b" ".join(words) + b" "
    found = list(phrases().iter(spaced.decode("latin-1")))
    if not found:
        return len(words), 0, None, None, "", "", 0.0
    spaces = np.flatnonzero(np.frombuffer(spaced, np.uint8) == 32)
    starts = np.searchsorted(spaces, [end - len(phrase) - 1 for end, (phrase, _, _) in found]).tolist()
    places = [(start, BASE[phrase]) for start, (_, (phrase, _, _)) in zip(starts, found) if phrase in BASE]
    base, first, last = {label for _, label in places}, min(places, default=(None,))[0], max(places, default=(None,))[0]
    labels, demands = set(base), [0.0]
    ends = None
    for _, end, label, demand in outermost([(start, start + phrase.count(" ") + 1, label, demand) for start, (_, (phrase, label, demand)) in zip(starts, found)]):
        if label is None:
            ends = ends or [word.end() for word in WORD.finditer(text)]
            tag, colon, line = text[ends[end - 1] :].partition("\n")[0].partition(":")
            value = evaluate(line) if colon and not tag.strip() else None
            labels |= value[0] if value else set()
            demands.append(value[1] if value else 0.0)
        else:
            labels.add(label)
            demands.append(demand)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), max(demands)


def scan_all(texts: pd.Series) -> pd.DataFrame:
    found = pd.DataFrame(list(map(scan, texts)), columns=[column.split()[0] for column in FOUND.split(", ")])
    return found.astype({"first_word": "Int64", "last_word": "Int64"})


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licences that each document (doc_id, text) names, one row for each of its rows.

    Words are runs of letters, digits and anything outside ASCII; case does not
    matter.  Returned are doc_id, n_words, n_base (places of the phrases in
    BASE), first_word and last_word (where the first and the last of them
    start; null without any), base_labels, labels (these, further notices and
    licence expressions, sorted and joined by commas) and score: 0 for a text
    without licences, up to 1 for the strictest demands; a text with several
    must meet the strictest.  A notice inside a longer one, such as "general
    public license" after "lesser", adds its label but no demand.  A null text
    counts as empty, and further columns are ignored.
    """
    return docs.select("doc_id", F.pandas_udf(scan_all, FOUND)("text").alias("found")).select("doc_id", "found.*")
