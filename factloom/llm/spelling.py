"""Spelling variants: words one letter apart, grouped under their most frequent form.

Near words are found with pivotal bigrams.  All bigrams have a global order, rarest
first, and a word's *prefix* is its three first bigrams in that order.  Two of them
that do not overlap are its *pivots*, chosen by dynamic programming for the least
total frequency.  One inserted, deleted or replaced letter can touch only one of two
disjoint pivots, so the other is found, unharmed, in the prefix of the near word (or
the other way round, whichever word's prefix ends first in the order).  If the letter
comes after the first pivot, both words agree from their start to that pivot's end;
else they agree from the second pivot on.  Pivots and prefixes therefore meet on one of
these whole texts, which also fixes the position.  A match is verified, after a look at
the letters the two words don't share.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.llm.storage import stored

LEAST_LETTERS = 7
LEAST_OCCURRENCES = 2
# A word is a variant of a near word that occurs at least so many times as often.
RATIO = 10
LETTERS = "A-Za-zÀ-ÿ"
GRAM = 2
PREFIX = 3
# One edit can add two bigrams, so the last bigram of a prefix may stand two occurrences later in a near word.
LAST_GRAM_OCCURRENCES = PREFIX + 2
# Bigram frequencies are kept per hash value, which bounds the table that goes to every task.
GRAM_CODES = 1 << 16


def words_of(documents: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` of each run of at least ``least_letters`` Latin letters, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_letters},}}"), 0)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return documents.select("doc_id", F.explode(runs).alias("run")).select("doc_id", F.translate("run", capitals, capitals.lower()).alias("word"))


def disjoint_pair(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Positions of the two grams that do not overlap and have the least total count.

    ``grams`` are (position, count) by position.  ``single[i]`` is the cheapest of the
    first grams up to i, which extends to the cheapest pair that ends in a later gram.
    """
    single: list[tuple[int, int]] = []
    pair = None
    for position, count in grams:
        before = [best for best, (end, _) in zip(single, grams) if end + GRAM <= position]
        if before and (pair is None or before[-1][0] + count < pair[0]):
            pair = (before[-1][0] + count, before[-1][1], position)
        single.append(min((count, position), single[-1]) if single else (count, position))
    return pair[1], pair[2]


def chosen_grams(word: str, counts: np.ndarray) -> tuple[tuple[int, int], list[int]]:
    """Positions of a word's two pivots and of its prefix, of which the last bigram counts several times if it repeats."""
    grams = [word[i : i + GRAM] for i in range(len(word) - GRAM + 1)]
    rank = {gram: (int(counts[zlib.crc32(gram.encode()) % GRAM_CODES]), gram) for gram in set(grams)}
    first = sorted(range(len(grams)), key=lambda i: rank[grams[i]])[: PREFIX + LAST_GRAM_OCCURRENCES]
    last = grams[first[PREFIX - 1]]
    rarer = [i for i in first if rank[grams[i]] < rank[last]]
    repeats = [i for i in first if grams[i] == last][:LAST_GRAM_OCCURRENCES]
    return disjoint_pair([(i, rank[grams[i]][0]) for i in sorted(first[:PREFIX])]), rarer + repeats


def side_hash(word: str, position: int, start: bool) -> int:
    """Hash of the word from its start to the end of the bigram at ``position``, or from that bigram's start to its end."""
    side = "<" + word[: position + GRAM] if start else ">" + word[position:]
    return xxhash.xxh64_intdigest(side.encode()) - (1 << 63)


def letter_bits(word: str) -> int:
    """A bit for each letter and each repeat of it; one edit changes at most two."""
    seen: dict[str, int] = {}
    bits = 0
    for letter in word:
        seen[letter] = seen.get(letter, 0) + 1
        bits |= 1 << (ord(letter) * 5 + seen[letter] * 29) % 63
    return bits


def _gram_counts(words: DataFrame) -> np.ndarray:
    positions = F.sequence(F.lit(1), F.length("word") - GRAM + 1)
    grams = words.select(F.explode(F.transform(positions, lambda at: F.substring(F.col("word"), at, F.lit(GRAM)))).alias("gram"))
    counted = grams.groupBy((F.crc32(F.encode("gram", "UTF-8")) % GRAM_CODES).alias("code")).count().toPandas()
    counts = np.zeros(GRAM_CODES, np.int64)
    counts[counted["code"].to_numpy(int)] = counted["count"]
    return counts


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word``, ``near`` (and its count ``near_n``) that differ by exactly one letter.

    ``words`` holds distinct words of four letters or more in ``word`` and counts in ``n``.
    """
    counts = _gram_counts(words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sides, pivotal, letters = [], [], [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                (first, second), prefix = chosen_grams(word, counts)
                found = [side_hash(word, first, True), side_hash(word, second, False)]
                found += [side_hash(word, position, start) for position in prefix for start in (True, False)]
                sides += found
                pivotal += [True, True] + [False] * (len(found) - 2)
                rows += [row] * len(found)
                letters += [letter_bits(word)] * len(found)
            words_again = batch.take(pa.array(rows, pa.int32())).columns
            yield pa.RecordBatch.from_arrays([*words_again, pa.array(sides, pa.int64()), pa.array(letters, pa.int64()), pa.array(pivotal, pa.bool_())], ["word", "n", "side", "letters", "pivot"])

    indexed = stored(words.select("word", "n").mapInArrow(index, "word string, n long, side long, letters long, pivot boolean"), "pivotal_grams")
    pivots = indexed.where("pivot").select("side", "word", "n", "letters")
    prefixes = indexed.where("NOT pivot").select("side", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("letters").alias("near_letters"))
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2
    pairs = pivots.join(prefixes, "side").where(alike & (F.levenshtein("word", "near", 1) == 1))
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both)).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for each link ``word``, ``form``: the word that the links end in.

    Every round lets each word follow the links that its form has followed so far, so
    the steps taken double.  The links must not form circles.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(occurrences: DataFrame, least_letters: int = LEAST_LETTERS, least_occurrences: int = LEAST_OCCURRENCES, ratio: int = RATIO) -> DataFrame:
    """Group the words of ``occurrences`` (column ``word``, one row each, any others) by spelling.

    Returns one row per distinct word with at least ``least_letters`` letters and
    ``least_occurrences`` rows: ``word``, ``form`` (its most frequent near word, the first
    in code-point order among equals, if that occurs ``ratio`` times as often), ``root``
    (where the forms lead; the word itself without one), ``n``, ``n_near`` (its near words)
    and ``form_n``.  NULL words are ignored.
    """
    if least_letters < GRAM + PREFIX - 1 or ratio < 2:
        raise ValueError("variants need words of four letters or more and a ratio of at least two")
    counted = occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counted.where(F.col("n") >= least_occurrences), "words")
    # The least struct holds the greatest count and, among equal counts, the first word.
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    grouped = words.join(near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best), "word", "left")
    often = -F.col("best.less") >= F.col("n") * ratio
    formed = stored(
        grouped.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(often, F.col("best.form")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n")),
        "word_forms",
    )
    roots = last_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
