"""Near-duplicate classes by order-preserving min-hashing.

The words of a text form overlapping shingles of five.  A sketch labels every
shingle with its occurrence number, hashes it and keeps the few smallest hashes
*in text order*; two texts agree on a sketch only if they share those shingles in
the same order, which makes it sensitive to edits and moves rather than to the
set of shingles alone.  Texts that agree on any of several independent sketches
are candidates, and a banded alignment of their shingles decides.

Within a group of texts with the same sketch, every text is first compared with
the group's most central one: the text whose sketches are shared most widely,
which is the original when a group holds many edited copies of it.  That mostly
unites a group at the cost of one comparison a member.  Where it does not, the
members outside the group's largest class are compared with all members of other
classes, in blocks, so that no link between two classes is missed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.components import connected_components
from factloom.llm.storage import map_texts, stored

SHINGLE_WORDS = 5
SKETCHES = 24
SKETCH_SHINGLES = 3
SIMILARITY = 0.8
HASHES_AT_ONCE = 1_000_000
BLOCK_TEXTS = 256
SHINGLES_AT_ONCE = 4096


@lru_cache(maxsize=1)
def _word_letters() -> np.ndarray:
    """Whether each code point belongs to a word: letters, digits and the underscore."""
    return np.array([chr(c).isalnum() or c == 95 for c in range(sys.maxunicode + 1)])


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each lower-cased word of ``text``, in text order."""
    letters = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.r_[False, _word_letters()[letters]]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.flatnonzero(inside) - 1
    letters = letters[place].astype(np.uint64)
    first = np.searchsorted(place, starts)
    place -= np.repeat(starts, np.diff(np.r_[first, len(place)]))
    with np.errstate(over="ignore"):
        mixed = (letters + place.astype(np.uint64) * np.uint64(0x1F00001B)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), first)


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit hashes of the overlapping ``words``-word shingles in text order, ignoring case and punctuation.

    A shorter text is a single shingle; a text without words has none.
    """
    ids = word_hashes(text)
    if not len(ids):
        return ids
    width = min(words, len(ids))
    count = len(ids) - width + 1
    with np.errstate(over="ignore"):
        mixed = np.full(count, width, np.uint64)
        for i in range(width):
            mixed = (mixed ^ ids[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
    return mixed


def labelled_shingles(shingles: np.ndarray) -> np.ndarray:
    """Shingles mixed with their occurrence number, which makes those of one text distinct."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    occurrence = np.empty(len(shingles), np.uint64)
    occurrence[order] = np.arange(len(ranked)) - np.repeat(starts, np.diff(np.r_[starts, len(ranked)]))
    with np.errstate(over="ignore"):
        labelled = (shingles + occurrence * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0xBF58476D1CE4E5B9)
        return labelled ^ (labelled >> np.uint64(32))


def order_sketches(shingles: np.ndarray, sketches: int = SKETCHES, kept: int = SKETCH_SHINGLES) -> np.ndarray:
    """One 64-bit value per sketch: the ``kept`` smallest occurrence-labelled shingles, hashed in text order."""
    labelled = labelled_shingles(shingles)
    seeds = np.random.default_rng(20_011).integers(1, 2**63, (2, sketches, 1), dtype=np.uint64)
    values = np.arange(sketches, dtype=np.uint64)
    at_once = max(1, HASHES_AT_ONCE // len(shingles))
    with np.errstate(over="ignore"):
        for n in range(0, sketches, at_once):
            part = slice(n, n + at_once)
            hashed = labelled * (seeds[0, part] | np.uint64(1)) + seeds[1, part]
            smallest = np.sort(np.argpartition(hashed, kept, axis=1)[:, :kept], axis=1) if len(labelled) > kept else np.arange(len(labelled))[None, :].repeat(len(hashed), 0)
            for shingle in labelled[smallest].T:
                values[part] = (values[part] ^ shingle) * np.uint64(0x9E3779B97F4A7C15)
                values[part] ^= values[part] >> np.uint64(31)
    return values


def aligned_similarity(left: np.ndarray, right: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared shingles of the best alignment over all shingles of both texts; 0 if below ``least``.

    Only alignments inside the band that ``least`` allows are considered.  The
    alignment runs on whole columns at once, one bit per shingle of ``left``.
    """
    n, m = len(left), len(right)
    needed = int(np.ceil(least * (n + m) / (1 + least) - 1e-9))
    if not n or not m or needed > min(n, m):
        return 0.0
    same = left[: min(n, m)] == right[: min(n, m)]
    head = int(np.argmin(same)) if not same.all() else len(same)
    left, right = left[head:], right[head:]
    short = min(len(left), len(right))
    same = left[::-1][:short] == right[::-1][:short]
    tail = (int(np.argmin(same)) if not same.all() else short) if short else 0
    left, right = left[: len(left) - tail], right[: len(right) - tail]
    shared = head + tail
    if len(left) and len(right):
        places: dict[int, int] = {}
        for i, shingle in enumerate(left.tolist()):
            places[shingle] = places.get(shingle, 0) | 1 << i
        below, above = n - needed, m - needed
        full = (1 << len(left)) - 1
        band = (1 << below + above + 1) - 1
        open_rows = full
        for j, shingle in enumerate(right.tolist()):
            if match := places.get(shingle, 0) & (band << j - above if j >= above else band >> above - j):
                hit = open_rows & match
                open_rows = ((open_rows + hit) | (open_rows - hit)) & full
        shared += len(left) - open_rows.bit_count()
    similarity = shared / (n + m - shared)
    return similarity if similarity >= least else 0.0


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many labelled shingles each text of ``left`` shares with each of ``right``, in whatever order."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.float32)

    def placed(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values = np.concatenate(texts)
        at = np.minimum(np.searchsorted(common, values), len(common) - 1)
        hit = np.flatnonzero(common[at] == values)
        hit = hit[np.argsort(at[hit], kind="stable")]
        return np.repeat(np.arange(len(texts)), [len(text) for text in texts])[hit], at[hit]

    if len(common):
        sides = [(len(texts), *placed(texts)) for texts in (left, right)]
        for start in range(0, len(common), SHINGLES_AT_ONCE):
            width = min(SHINGLES_AT_ONCE, len(common) - start)
            parts = []
            for size, rows, at in sides:
                some = slice(*np.searchsorted(at, [start, start + width]))
                parts.append(np.zeros((size, width), np.float32))
                parts[-1][rows[some], at[some] - start] = 1
            counts += parts[0] @ parts[1].T
    return counts


def _sketched_texts(texts: DataFrame, sketches: int, kept: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, values = [], []
            for text_id, text in zip(batch["text_id"], batch["text"], strict=True):
                if len(shingles := shingle_hashes(text)):
                    ids.append(text_id)
                    values.append(order_sketches(shingles, sketches, kept).view(np.int64))
            yield pd.DataFrame({"text_id": ids, "sketches": values})

    return map_texts(texts, sketch, "text_id long, sketches array<long>")


def shared_sketches(sketched: DataFrame) -> DataFrame:
    """``text_id``, ``sketch`` and its number of ``members``, for every sketch that several texts have."""
    sketches = sketched.select("text_id", F.explode("sketches").alias("sketch"))
    sizes = sketches.groupBy("sketch").agg(F.count("*").alias("members")).where("members > 1")
    return sketches.join(sizes, "sketch")


def candidate_links(shared: DataFrame) -> DataFrame:
    """Distinct pairs ``a``, ``b``: each text with the most central text of every sketch it shares."""
    weights = shared.groupBy("text_id").agg(F.sum("members").alias("weight"))
    weighed = shared.join(weights, "text_id")
    centers = weighed.groupBy("sketch").agg(F.max(F.struct("weight", -F.col("text_id"))).alias("best"))
    centers = centers.select("sketch", (-F.col("best.col2")).alias("center_id"))
    return shared.join(centers, "sketch").where("text_id != center_id").select(F.least("text_id", "center_id").alias("a"), F.greatest("text_id", "center_id").alias("b")).distinct()


def verified_links(texts: DataFrame, links: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Candidate pairs ``a``, ``b`` whose texts align to a similarity of at least ``least``."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [aligned_similarity(shingle_hashes(x), shingle_hashes(y), least) for x, y in zip(batch["x"], batch["y"], strict=True)]
            yield batch[["a", "b"]].assign(similarity=scores).query("similarity > 0")

    left = texts.select(F.col("text_id").alias("a"), F.col("text").alias("x"))
    right = texts.select(F.col("text_id").alias("b"), F.col("text").alias("y"))
    return map_texts(links.join(left, "a").join(right, "b").select("a", "b", "x", "y"), verify, "a long, b long, similarity double")


def _block_links(least: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Links between the visiting and the resident texts of one block that unite two classes."""

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        rows = rows.sort_values("text_id")
        guests, hosts = rows[rows["visits"]], rows[~rows["visits"]]
        if len(guests) and len(hosts):
            left, right = ([shingle_hashes(text) for text in side["text"]] for side in (guests, hosts))
            n, m = (np.array([len(text) for text in side]) for side in (left, right))
            needed = np.ceil(least * (n[:, None] + m) / (1 + least) - 1e-9)
            near = shared_counts([labelled_shingles(x) for x in left], [labelled_shingles(x) for x in right]) >= needed
            ids, others = guests["text_id"].to_numpy(), hosts["text_id"].to_numpy()
            # Two texts outside the largest class visit each other's blocks; one visit is enough.
            near &= hosts["largest"].to_numpy() | (ids[:, None] < others)
            # Texts that share several sketches are compared for the first of them.
            theirs = np.stack(hosts["sketches"].to_numpy())
            for at, own in enumerate(np.stack(guests["sketches"].to_numpy())):
                near[at] &= own[(theirs == own).argmax(axis=1)] == key[0]
            classes = {c: c for c in rows["component"]}

            def root(c: int) -> int:
                while classes[c] != c:
                    classes[c] = c = classes[classes[c]]
                return c

            for i, j in np.argwhere(near):
                x, y = root(guests["component"].iat[i]), root(hosts["component"].iat[j])
                if x != y and (similarity := aligned_similarity(left[i], right[j], least)):
                    classes[x] = y
                    found.append((min(ids[i], others[j]), max(ids[i], others[j]), similarity))
        return pd.DataFrame(found, columns=["a", "b", "similarity"])

    return compare


def uniting_links(texts: DataFrame, sketched: DataFrame, shared: DataFrame, classes: DataFrame, least: float = SIMILARITY, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Links (``a``, ``b``, ``similarity``) between texts that share a sketch but not yet a class.

    Every two such texts meet, unless other links have united their classes by then.
    A group is cut into blocks; the members outside its largest class visit each of
    them, also in blocks, so that no task holds more than two blocks of texts.
    """
    placed = shared.where("members > 2").join(classes.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn("component", F.coalesce("component", "text_id"))
    parts = placed.groupBy("sketch", "component").agg(F.count("*").alias("n"))
    groups = parts.groupBy("sketch").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("size")).where("size > most.n")
    blocks, visits = F.ceil(F.col("size") / block_texts), F.ceil((F.col("size") - F.col("most.n")) / block_texts)
    groups = groups.select("sketch", F.col("most.component").alias("main"), blocks.alias("blocks"), visits.alias("visits_each"))
    members = stored(placed.join(groups, "sketch").withColumn("largest", F.col("component") == F.col("main")), "divided_groups")
    place = F.xxhash64("text_id")
    common = ["text_id", "sketch", "component", "largest"]
    hosts = members.select(*common, F.pmod(place, "blocks").alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("visits_each") - 1)).alias("visit"), F.lit(False).alias("visits"))
    guests = members.where("NOT largest").select(*common, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.pmod(place, "visits_each").alias("visit"), F.lit(True).alias("visits"))
    rows = hosts.union(guests).join(texts.join(sketched, "text_id"), "text_id")
    return rows.groupBy("sketch", "block", "visit").applyInPandas(_block_links(least), "a long, b long, similarity double")


def near_duplicates(documents: DataFrame, least: float = SIMILARITY, sketches: int = SKETCHES, kept: int = SKETCH_SHINGLES) -> DataFrame:
    """The near-duplicate class of every document (``doc_id``, ``text``, any other columns).

    Returns one row per document: ``doc_id``, ``class_id`` (smallest id of the
    class), ``links`` (verified links of its text to other texts) and ``kept``
    (whether it stands for its class).  Equal texts always share a class, empty
    and NULL ones included; a text without words has no other near duplicate.
    Documents without an id are left out.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.sha2(text, 256).alias("digest"))
    members = stored(rows.select("doc_id", "digest").distinct(), "digests")
    first = members.groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    first = stored(first, "distinct_texts")
    texts = rows.join(first.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi").select(F.col("doc_id").alias("text_id"), "text")
    sketched = stored(_sketched_texts(texts, sketches, kept), "sketches")
    shared = stored(shared_sketches(sketched), "shared_sketches")
    candidates = stored(candidate_links(shared), "candidates")
    ends = candidates.select(F.explode(F.array("a", "b")).alias("text_id")).distinct()
    # Read from storage, the texts meet the links in plain joins, which Spark splits where one text has very many links.
    compared = stored(texts.join(ends, "text_id", "left_semi"), "compared_texts")
    links = stored(verified_links(compared, candidates, least), "links")
    classes = connected_components(links.select("a", "b"))
    uniting = stored(uniting_links(compared, sketched, shared, classes, least), "links")
    if not uniting.isEmpty():
        links = links.union(uniting)
        classes = connected_components(links.select("a", "b"))
    degree = links.select(F.explode(F.array("a", "b")).alias("text_id")).groupBy("text_id").agg(F.count("*").alias("links"))
    labelled = first.join(classes.withColumnRenamed("node", "text_id"), "text_id", "left").join(degree, "text_id", "left")
    labelled = labelled.select("digest", F.coalesce("component", "text_id").alias("class_id"), F.coalesce("links", F.lit(0).cast("long")).alias("links"))
    return members.join(labelled, "digest").select("doc_id", "class_id", "links", (F.col("doc_id") == F.col("class_id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate classes over all documents of ``<source_dir>/documents.parquet``."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
