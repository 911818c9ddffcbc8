"""Removal of lines that repeat an earlier line, in DataFrame operations alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.tables import sent_if_small, stored, with_running_totals

# Lines with fewer words are compared exactly only: one word is too large a part of them.
MIN_WORDS = 8
# Sums of hashes are kept below this power of two, so that they never overflow.
MODULUS = 1 << 61
PLACE = ["doc", "text_hash", "line"]
LINE_ID = ["h1", "h2"]


def _pair(word: Column, following: Column) -> Column:
    return F.xxhash64(word, following).bitwiseAND(F.lit(MODULUS - 1))


def _variants(lines: DataFrame) -> DataFrame:
    """Every line whole (``gap`` 0) and with each word left out (``gap``: its number), as a hash of what is ``left``.

    The hash is a sum over neighbouring words, so leaving out a word changes three terms.
    """
    end = F.array(F.lit(0).cast("long"))
    words = F.concat(end, F.transform(F.split("text", " "), lambda word: F.xxhash64(word)), end)
    words = lines.select("n", words.alias("words")).withColumn("size", F.size("words") - 1)
    pairs = F.zip_with(F.expr("slice(words, 1, size)"), F.expr("slice(words, 2, size)"), _pair)
    total = F.aggregate(pairs, F.lit(0).cast("long"), lambda done, x: F.pmod(done + x, F.lit(MODULUS)))
    # The first of ``size`` places is the line's begin; leaving that out leaves the line whole.
    words = words.select(
        "n",
        "size",
        total.alias("total"),
        F.concat(end, F.expr("slice(words, 1, size - 1)")).alias("before"),
        F.expr("slice(words, 1, size)").alias("word"),
        F.expr("slice(words, 2, size)").alias("after"),
    )
    out = words.select("n", "size", "total", F.posexplode(F.arrays_zip("before", "word", "after")).alias("gap", "x"))
    before, word, after = (F.col(f"x.{c}") for c in ("before", "word", "after"))
    cut = F.col("total") - _pair(before, word) - _pair(word, after) + _pair(before, after)
    left = F.when(F.col("gap") == 0, F.col("total")).otherwise(F.pmod(cut, F.lit(MODULUS)))
    return out.select("n", "size", "gap", left.alias("left"))


def _sharing(lines: DataFrame, keys: Column, columns: list[str]) -> DataFrame:
    """``columns`` of the lines that have one of their ``keys`` in common with another line."""
    keyed = lines.select(*columns, F.explode(keys).alias("shared"))
    common = keyed.groupBy("shared").count().filter("count > 1").select("shared")
    return keyed.join(common, "shared").select(*columns).distinct()


def _halves() -> Column:
    """Hashes of the first and the last half of a line, for its own number of words and for one less.

    Lines within one changed, added or missing word agree in one of them.
    """
    sizes = ("words", "(words - 1)")
    first = [f"xxhash64(1, substring_index(text, ' ', int({n} div 2)))" for n in sizes]
    last = [f"xxhash64(2, substring_index(text, ' ', -int(({n} + 1) div 2)))" for n in sizes]
    return F.expr(f"array_distinct(array({', '.join(first + last)}))")


def _near_repeats(lines: DataFrame) -> DataFrame:
    """Numbers ``n`` of the ``lines`` that are within one word of a line with a smaller number."""
    counted = lines.withColumn("words", F.size(F.split("text", " ")))
    lines = stored(lines.join(_sharing(counted, _halves(), ["n"]), "n"), "half-equal-lines")
    variants = stored(_variants(lines), "line-variants")
    # Lines of one length match where the same word is left out. A line also matches one that is
    # a word longer, with that word left out: what the one offers the other looks for.
    same = F.xxhash64(F.lit(1), "left", "gap", "size")
    whole, cut = F.xxhash64(F.lit(2), "left"), F.xxhash64(F.lit(3), "left")
    is_whole = F.col("gap") == 0
    offered = F.explode(F.when(is_whole, F.array(whole)).otherwise(F.array(same, cut))).alias("key")
    sought = F.explode(F.when(is_whole, F.array(cut)).otherwise(F.array(same, whole))).alias("key")
    earliest = variants.select("n", "gap", offered).groupBy("key")
    earliest = earliest.agg(F.min("n").alias("other"), F.min_by("gap", "n").alias("other_gap"))
    found = variants.select("n", "gap", sought).join(earliest, "key").filter("other < n")
    # Two lines can meet once for each word. Their texts are joined once, and compared until they match.
    found = found.groupBy("n", "other").agg(
        F.collect_set(F.struct("gap", "other_gap")).alias("gaps"), F.collect_set("key").alias("keys")
    )
    found = stored(found, "line-pairs")
    other = lines.select(F.col("n").alias("other"), F.split("text", " ").alias("other_words"))

    def without(words: str, gap: Column) -> Column:
        return F.concat(F.slice(words, 1, F.greatest(gap - 1, F.lit(0))), F.slice(words, gap + 1, F.size(words)))

    # Equal remains with one word left out on either side at most: the edit distance is one word.
    near = F.exists("gaps", lambda gaps: without("words", gaps["gap"]) == without("other_words", gaps["other_gap"]))
    own = lines.select("n", F.split("text", " ").alias("words"))
    compared = found.join(own, "n").join(other, "other").select("n", "keys", near.alias("near"))
    compared = stored(compared, "compared-lines")
    repeats = compared.filter("near").select("n")
    mixed = compared.filter("not near").select(F.explode("keys").alias("key")).distinct()
    left = F.filter(F.split("text", " "), lambda word, at: at != F.col("gap") - 1)
    if not mixed.isEmpty():
        # Sums don't see the order of word pairs. Where that gave different remains one key, they are told apart by all words.
        def exact(keys: Column) -> DataFrame:
            keyed = variants.select("n", "gap", keys).join(mixed, "key", "left_semi").join(lines, "n")
            return keyed.select("n", "key", F.xxhash64(left).alias("remains"))

        earliest = exact(offered).groupBy("key", "remains").agg(F.min("n").alias("other"))
        repeats = repeats.union(exact(sought).join(earliest, ["key", "remains"]).filter("other < n").select("n"))
    return repeats.distinct()


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every line that equals an earlier line, or is within one word of one.

    Lines are parted by ``\\n`` and words by single spaces. Lines come in the order
    of ids and then of their place in the text. Each is judged against all earlier
    lines as they came, also against removed ones. Lines under eight words must be
    equal. Lines of white space alone stay.

    For each distinct line, hashes of the line and of all its variants with one
    word left out are joined with the earliest line of equal hash, and the words
    are then compared. Where they differ, all lines of that hash are joined again by
    a hash of the words in their order. Only lines that begin or end in the same four words as
    another, and then share a half with one, get that far; the others can't be
    within one word of any.

    Returns all rows and columns with the text cleaned, and ``n_lines`` and
    ``n_removed``; columns of ``docs`` with these names are replaced. A text may
    end up empty. A null text stays null, with no lines. Rows that repeat both id
    and text are treated as one, and keep the same lines.
    """
    docs = docs.drop("n_lines", "n_removed")
    named = docs.select(docs[id_column].alias("doc"), F.xxhash64(docs[text_column]).alias("text_hash"), docs[text_column].alias("text"))

    def split(texts: DataFrame) -> DataFrame:
        rows = texts.select("doc", "text_hash", F.posexplode(F.split("text", "\n")).alias("line", "text"))
        return rows.filter(F.ltrim("text", F.lit(" \t\r\v\f")) != "")

    half = MIN_WORDS // 2
    long_enough = F.substring_index("text", " ", MIN_WORDS - 1) != F.col("text")
    lines = stored(
        split(named).select(
            *PLACE,
            F.xxhash64("text").alias("h1"),
            F.xxhash64(F.lit(1), "text").alias("h2"),
            F.when(long_enough, F.xxhash64(F.lit(2), F.substring_index("text", " ", half))).alias("begins"),
            F.when(long_enough, F.xxhash64(F.lit(3), F.substring_index("text", " ", -half))).alias("ends"),
        ),
        "lines",
    )
    first = lines.groupBy(*LINE_ID).agg(F.min(F.struct(*PLACE)).alias("first"), F.min("begins").alias("begins"), F.min("ends").alias("ends"))
    first = stored(first.select("first.*", "begins", "ends"), "distinct-lines")

    candidates = _sharing(first.filter("begins is not null"), F.array("begins", "ends"), PLACE)
    candidates = stored(candidates, "candidate-places")
    texts = stored(candidates.select("doc", "text_hash").distinct(), "candidate-texts")
    near = split(_matching(named, texts, "left_semi"))
    near = _matching(near, candidates, "left_semi").distinct()
    near = near.repartitionByRange(*PLACE).withColumns({"part": F.spark_partition_id(), "one": F.lit(1)})
    near = with_running_totals(stored(near, "candidate-lines"), "part", [F.col(c) for c in PLACE], {"one": "n"})
    near = stored(near.select("n", *PLACE, "text"), "numbered-lines")
    repeats = near.join(_near_repeats(near.select("n", "text")), "n").select(*PLACE)
    gone = _matching(lines.select(*PLACE), first.select(*PLACE), "left_anti").union(repeats)
    gone = stored(gone.groupBy("doc", "text_hash").agg(F.collect_set("line").alias("gone")), "repeated-lines")

    # The column that takes the number of removed lines first holds the text's hash.
    parts = docs.withColumns({text_column: F.split(text_column, "\n"), "n_removed": F.xxhash64(text_column)})
    gone = sent_if_small(gone)
    same_text = parts[id_column].eqNullSafe(gone["doc"]) & (parts["n_removed"] == gone["text_hash"])
    joined = parts.join(gone, same_text, "left")
    places = F.array_except(F.sequence(F.lit(0), F.size(parts[text_column]) - 1), gone["gone"])
    rest = F.transform(places, lambda at: F.get(parts[text_column], at))
    cleaned = F.array_join(F.when(gone["gone"].isNull(), parts[text_column]).otherwise(rest), "\n")
    return joined.select(
        *[cleaned.alias(c) if c == text_column else parts[c] for c in docs.columns],
        F.when(parts[text_column].isNull(), 0).otherwise(F.size(parts[text_column])).alias("n_lines"),
        F.when(gone["gone"].isNull(), 0).otherwise(F.size(gone["gone"])).alias("n_removed"),
    )


def _matching(rows: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Rows with (or, for an anti join, without) an equal place in ``places``; null ids are equal."""
    places = sent_if_small(places)
    return rows.join(places, [rows[c].eqNullSafe(places[c]) for c in places.columns], how)
