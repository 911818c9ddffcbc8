"""Rule-based cleaning of texts, line by line."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
# A text that loses more than this share of its words is rejected.
MAX_LOST = 0.5

# How a sentence can end, and what may follow the mark.
SENTENCE_END = re.compile(r"[.!?:;…。！？؟।][\"'”’»)\]]*\s*$")
SEPARATORS = re.compile(r"[|»›·•]|\s>\s")
# Phrases of page furniture; a short line that has one is dropped.
BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|accept (?:all )?cookies"
    r"|enable javascript|subscribe to our|sign up for|log ?in to|click here|read more|share (?:this|on)"
    r"|back to top|skip to (?:main )?content|lorem ipsum",
    re.IGNORECASE,
)
SHORT_LINE = 12
# Lines of narrower blocks are not taken as wrapped for their length alone.
MIN_WIDTH = 30

METRICS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "lost_words": "long",
    "kept": "boolean",
}


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, total = Counter(windows), 0, 0
    for place, window in enumerate(windows):
        if counts[window] > 1:
            total += place + 3 - max(place, covered)
            covered = place + 3
    return total


def failed_rule(line: str) -> str | None:
    """The rule that a line with words breaks, if any: punctuation, navigation, boilerplate or unfinished."""
    words = line.split()
    n = len(words)
    marked = sum(map(line.count, SYMBOLS))
    if len(SEPARATORS.findall(line)) >= max(3, n / 8):
        return "navigation"
    if 3 * marked > n >= 3 or 3 * line.count("!!") > n >= 3:
        return "punctuation"
    if n < SHORT_LINE and BOILERPLATE.search(line):
        return "boilerplate"
    if n >= 8 and 2 * sum(map(str.__eq__, words, words[1:])) > n:
        return "boilerplate"
    if not SENTENCE_END.search(line[-40:]) and n < SHORT_LINE:
        return "unfinished"
    return None


def goes_on(line: str, following: str, width: int) -> bool:
    """Whether a sentence of ``line`` seems to go on in the next line, in a block that is ``width`` wide.

    The next line begins in lower case, or its first word had no room in this one.
    """
    if SENTENCE_END.search(line[-40:]):
        return False
    word = (following.split(None, 1) or [""])[0]
    return word.lstrip("\"'([“‘«")[:1].islower() or len(line.rstrip()) + 1 + len(word) > max(width, MIN_WIDTH)


def dropped_lines(lines: list[str], verdicts: dict[str, str | None]) -> set[int]:
    """Places of lines that fail a rule, without unfinished ones whose sentence a good neighbour begins or ends."""
    bad = {k for k, line in enumerate(lines) if verdicts.get(line)}
    unfinished = [k for k in sorted(bad) if verdicts[lines[k]] == "unfinished"]
    if not unfinished:
        return bad
    widths, begin = [0] * len(lines), 0
    for end in range(len(lines) + 1):
        if end == len(lines) or lines[end] not in verdicts:
            widths[begin:end] = [max(map(len, lines[begin:end]), default=0)] * (end - begin)
            begin = end + 1
    for step, places in ((1, reversed(unfinished)), (-1, unfinished)):
        for k in places:
            other = k + step
            if 0 <= other < len(lines) and other not in bad and lines[other] in verdicts:
                if goes_on(lines[min(k, other)], lines[max(k, other)], widths[k]):
                    bad.discard(k)
    return bad


def judge(text: str | None) -> tuple:
    """The cleaned text and the values of ``METRICS``."""
    if text is None:
        return None, 0, 0, 0, 0, 0, True, 0, False
    words = text.encode().split()
    n = len(words)
    lines = text.split("\n")
    filled = [line for line in lines if line.strip(SPACES)]
    repeats = repeated_words(words)
    failed = n < MIN_WORDS or repeats > MAX_REPEATED * n
    verdicts = {line: failed_rule(line) for line in set(filled)}
    dropped = dropped_lines(lines, verdicts) if any(verdicts.values()) else set()
    lost = sum(len(lines[k].encode().split()) for k in dropped)
    clean = "\n".join(line for k, line in enumerate(lines) if k not in dropped) if dropped else text
    return (
        clean,
        n,
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(filled) - len(verdicts),
        repeats,
        failed,
        lost,
        not failed and lost <= MAX_LOST * n,
    )


def clean_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Drop lines that fail a rule, and mark texts that are poor or lose too much.

    A line with words fails if it is navigation (items between separators), has
    symbols or exclamation marks in place of prose, repeats one word again and
    again, or is a short line that ends in no sentence mark or holds a phrase of
    page furniture. A short line without a mark stays where its sentence goes on in
    a good line next to it, as in wrapped text. Empty lines stay.

    Returns all rows and columns with the text cleaned, and after them counts
    taken on the text as it came (``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``), ``base_failed`` (under 50 words, or over
    half of them in repeated three-word windows), ``lost_words`` and ``kept``
    (not failed, and at most half of the words lost). Columns of ``docs`` with
    these names are replaced. A null text stays null and is not kept.
    """
    rows = docs.drop(*METRICS)
    at = rows.columns.index(text_column)
    schema = T.StructType(list(rows.schema.fields))
    for name, kind in METRICS.items():
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 512):
                part = batch.slice(begin, 512)
                found = list(zip(*[judge(text) for text in part.column(at).to_pylist()]))
                columns = list(part.columns)
                columns[at] = pa.array(found[0], type=part.column(at).type)
                kinds = [pa.bool_() if kind == "boolean" else pa.int64() for kind in METRICS.values()]
                columns += [pa.array(values, type=kind) for values, kind in zip(found[1:], kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)


def kept_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The texts that the rules keep, cleaned, with the columns that ``docs`` has."""
    return clean_documents(docs, text_column).filter(F.col("kept")).select(*docs.columns)
