"""Licence texts and notices in documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pitchlake.llm.license_texts import TEMPLATES

MIN_DICE = 0.8
_COPYRIGHT = re.compile(r"^\W*(?:copyright\b|\(c\)|©).*$", re.IGNORECASE | re.MULTILINE)
_WORD = re.compile(r"\w+")


def normal_words(text: str) -> list[str]:
    """Words in lower case, without punctuation and without copyright lines that name a holder."""
    return _WORD.findall(_COPYRIGHT.sub("", text).lower())


def bigrams(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


class Matcher:
    """Finds the places of texts that are most similar to templates."""

    def __init__(self, templates: dict[str, list[str]], min_dice: float):
        self.min_dice = min_dice
        # For each template: licence, word pairs, how many of them a match has at least, and its longest length.
        self.templates: list[tuple[str, set, int, int]] = []
        widest = (2 - min_dice) / min_dice
        for name, texts in templates.items():
            for words in map(normal_words, texts):
                if pairs := bigrams(words):
                    least = max(1, ceil(len(pairs) / widest - 1e-9))
                    self.templates.append((name, pairs, least, int(len(words) * widest) + 1))

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(licence, coefficient, first line, lines) of every match; matches have no words in common.

        Of overlapping places the one counts that has most of its template and least else.
        """
        lines = [normal_words(line) for line in text.split("\n")] if text else []
        words = list(chain.from_iterable(lines))
        pairs = list(zip(words, words[1:]))
        distinct = set(pairs)
        near = [t for t in self.templates if len(distinct) >= t[2] and len(t[1] & distinct) >= t[2]]
        if not near:
            return []
        seen: dict[tuple[str, str], int] = {}
        before = np.empty(len(pairs), dtype=np.int64)  # where the same pair was last
        for at, pair in enumerate(pairs):
            before[at] = seen.get(pair, -1)
            seen[pair] = at
        taken = np.zeros(len(pairs) + 1, dtype=bool)
        hits = [np.fromiter(map(t[1].__contains__, pairs), dtype=bool, count=len(pairs)) for t in near]
        places: list[tuple] = []

        def offer(k: int, begin: int) -> None:
            """Note the best place of a template that begins with this pair and holds no taken word."""
            name, wanted, _, longest = near[k]
            end = min(begin + longest, len(pairs))
            if taken[begin:end].any():
                end = begin + int(taken[begin:end].argmax())
            new = before[begin:end] < begin
            sizes, common = new.cumsum(), (new & hits[k][begin:end]).cumsum()
            scores = 2 * common / (sizes + len(wanted))
            gains = np.where(scores >= self.min_dice, 3 * common - sizes - len(wanted), -np.inf)
            if len(gains) and gains[at := int(gains.argmax())] > -np.inf:
                heappush(places, (-gains[at], -scores[at], name, begin, begin + at + 1, k))

        for k, (_, _, least, longest) in enumerate(near):
            # A place that could begin one common pair earlier is no worse for it, so only the first of each run counts.
            begins = np.flatnonzero(hits[k] & ~np.concatenate([[False], hits[k][:-1]]))
            total = np.concatenate([[0], hits[k].cumsum()])
            enough = total[np.minimum(begins + longest, len(pairs))] - total[begins] >= least
            for begin in begins[enough].tolist():
                offer(k, begin)
        line_of = np.repeat(np.arange(len(lines)), list(map(len, lines)))
        found = []
        while places:
            _, score, name, begin, end, k = heappop(places)
            if taken[begin:end].any():
                offer(k, begin)
                continue
            first, last = int(line_of[begin]), int(line_of[end])
            found.append((name, float(-score), first, last - first + 1))
            taken[max(0, begin - 1) : end + 1] = True
            for other, hit in enumerate(hits):
                if end + 1 < len(pairs) and hit[end] and hit[end + 1]:
                    offer(other, end + 1)
        return sorted(found, key=lambda match: match[2])


def find_licenses(
    docs: DataFrame,
    templates: dict[str, list[str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Licence texts and notices that documents hold, by similarity to templates.

    Every run of words, also inside a line or over several paragraphs, is compared
    with ``templates`` (texts by licence name) by the Dice coefficient over sets of
    word pairs, after case, punctuation and copyright lines are taken away.
    Templates of which a text has too few pairs to reach ``min_dice`` are passed over.

    Returns a row per match: ``doc_id``, ``license``, ``dice``, ``first_line`` (from 0)
    and ``n_lines``. Of equally similar licences the first by name counts. Null and
    empty texts have none, and repeated rows are reported each. Other columns are
    not read.
    """
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(templates, min_dice)
        for batch in batches:
            found = [(doc, *hit) for doc, text in zip(batch["doc_id"], batch["text"]) for hit in matcher.scan(text)]
            yield pd.DataFrame(found, columns=["doc_id", "license", "dice", "first_line", "n_lines"])

    return rows.mapInPandas(scan, f"doc_id {kind}, license string, dice double, first_line int, n_lines int")
