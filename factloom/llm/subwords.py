"""SentencePiece encoding and decoding.

Texts are encoded where they lie, so nothing is shuffled.  A task takes some million
letters of text at a time and encodes every distinct word among them once, all words
together, by the rules of the model:

* Merge-based models join neighbouring pieces, best rank first.  Every round looks up the
  neighbours in the table of pairs that form a piece, and merges the best pair of each word.
* Unigram models want the path with the best total score: a fold goes through the
  letters of a word and keeps the best path to each, as the Viterbi algorithm does.

Words of more than ``WORD_LETTERS`` letters, such as texts without spaces, would need as many
rounds as they have merges; the same rule is applied to them with a queue of pairs.
Letters that no piece covers are spelled in byte pieces, so decoding returns every
text exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from factloom.llm.tokens import tokenizer_file

SPACE = "▁"
#: Letters of the longest word that is merged together with others.
WORD_LETTERS = 60
#: Bytes of text whose distinct words are encoded together, if a single text isn't longer.
BYTES_AT_ONCE = 8_000_000
#: Score of a letter spelled in bytes, below that of any path of pieces through a word.
BYTES_SCORE = -1e9
LEAST_LOG_PROBABILITY = -100
MODEL = "piece_bpe_32k.model"

# A pair of neighbours is one number, with so many bits for the second; letters without a piece come after all pieces.
PART_BITS = 31
PLACE_BITS = 40
PLACE = (1 << PLACE_BITS) - 1
NO_RANK = np.iinfo(np.int64).max


def piece_table(spark: SparkSession, model_path: str) -> DataFrame:
    """Pieces of a model: ``id``, ``piece``, ``score``, ``rank``, and ``byte`` for the pieces that spell one byte.

    Unigram models score pieces by log-probability and have no ``rank``.  Merge-based
    models number them in the order in which they are merged; pieces that tie, as runs of
    spaces do, are merged by id.
    """
    model = SentencePieceProcessor(model_file=model_path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ordered = sorted(plain, key=lambda i: (-model.get_score(i), i))
    ranks = {i: rank for rank, i in enumerate(ordered)} if model.get_score(ordered[-1]) < LEAST_LOG_PROBABILITY else {}
    rows = [(i, model.id_to_piece(i), model.get_score(i), ranks.get(i), None) for i in plain]
    rows += [(i, None, None, None, int(model.id_to_piece(i)[1:-1], 16)) for i in range(model.get_piece_size()) if model.is_byte(i)]
    return spark.createDataFrame(rows, "id int, piece string, score double, rank int, byte int")


def best_path(word: str, scores: dict[str, float], longest: int) -> list[str]:
    """Pieces and uncovered letters on the path of best score through ``word``; of equal scores the longest last piece wins."""
    best, starts = [0.0], [0]
    for end in range(1, len(word) + 1):
        reached = [(best[start] + scores.get(word[start:end], BYTES_SCORE), -start) for start in range(max(0, end - longest), end) if start == end - 1 or word[start:end] in scores]
        score, start = max(reached)
        best.append(score)
        starts.append(-start)
    parts, end = [], len(word)
    while end:
        parts.append(word[starts[end] : end])
        end = starts[end]
    return parts[::-1]


def merged_pieces(word: str, ranks: dict[str, int]) -> list[str]:
    """Pieces and uncovered letters of ``word`` once no two neighbours can be merged; the best rank goes first, then the leftmost."""
    ends = list(range(1, len(word) + 1))
    starts = list(range(-1, len(word)))  # of the piece before each place
    waiting = [(ranks[word[i : i + 2]], i, i + 2) for i in range(len(word) - 1) if word[i : i + 2] in ranks]
    heapify(waiting)
    while waiting:
        _, start, end = heappop(waiting)
        middle = ends[start]
        if not start < middle < end or middle == len(word) or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, 0, start
        for left, right in ((starts[start], end), (start, ends[end] if end < len(word) else 0)):
            if 0 <= left < right and word[left:right] in ranks:
                heappush(waiting, (ranks[word[left:right]], left, right))
    parts, start = [], 0
    while start < len(word):
        parts.append(word[start : ends[start]])
        start = ends[start]
    return parts


class WordEncoder:
    """Encodes many words at once, given the rows of a :func:`piece_table`."""

    def __init__(self, rows: list):
        self.ids = {row["piece"]: row["id"] for row in rows if row["piece"] is not None}
        self.ranks = {row["piece"]: row["rank"] for row in rows if row["rank"] is not None}
        self.scores = {row["piece"]: row["score"] for row in rows if row["piece"] is not None}
        self.longest = max(map(len, self.ids))
        self.unspelled = max(row["id"] for row in rows) + 1
        self.spelled = np.full(256, -1, np.int64)
        for row in rows:
            if row["byte"] is not None:
                self.spelled[row["byte"]] = row["id"]
        self.letters = np.arange(0x110000) + self.unspelled
        for piece, number in self.ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = number
        self._index_pairs()

    def _part(self, part: str) -> int | None:
        """Number of a piece, or of a letter without one."""
        return self.ids.get(part, int(self.letters[ord(part)]) if len(part) == 1 else None)

    def _index_pairs(self) -> None:
        """Sorted pairs of parts that form a piece, the piece's rank, and its id by rank."""
        pairs = []
        for piece, rank in self.ranks.items():
            for cut in range(1, len(piece)):
                left, right = self._part(piece[:cut]), self._part(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left << PART_BITS | right, rank))
        table = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.pairs, self.pair_ranks = np.append(table[:, 0], NO_RANK), np.append(table[:, 1], NO_RANK)
        self.by_rank = np.array([self.ids[piece] for piece in sorted(self.ranks, key=self.ranks.get)], np.int64)

    def _merge(self, parts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Merge the letters of words with these ``sizes``; a part stands at its first letter's place, -1 at the others."""
        merged = np.full(len(parts), -1, np.int64)
        places = np.arange(len(parts))
        last = np.zeros(len(parts), bool)
        last[np.cumsum(sizes) - 1] = True
        # Rank of the pair that begins at each part, and its place, so that the leftmost of equal ranks comes first.
        order = np.full(len(parts), NO_RANK)
        order[~last] = self._order(parts, np.flatnonzero(~last), places)
        now = places.copy()
        starts = np.cumsum(sizes) - sizes
        while len(parts):
            best = np.minimum.reduceat(order, starts)
            going = best < NO_RANK
            widths = np.diff(np.append(starts, len(parts)))
            keep = np.repeat(going, widths)
            merged[places[~keep]] = parts[~keep]
            best = best[going]
            at = now[best & PLACE]
            parts[at] = self.by_rank[best >> PLACE_BITS]
            last[at] = last[at + 1]
            keep[at + 1] = False
            parts, places, last, order = parts[keep], places[keep], last[keep], order[keep]
            now[places] = np.arange(len(parts))
            widths = widths[going] - 1
            starts = np.cumsum(widths) - widths
            at = now[best & PLACE]
            order[at] = NO_RANK
            # The pairs that begin or end with the new piece.
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[~last[changed]]
            order[changed] = self._order(parts, changed, places)
        return merged

    def _order(self, parts: np.ndarray, at: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Rank and place of the pairs that begin at these parts; ``NO_RANK`` if they form no piece."""
        pairs = parts[at] << PART_BITS | parts[at + 1]
        rows = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[rows] == pairs, self.pair_ranks[rows] << PLACE_BITS | places[at], NO_RANK)

    def _spell(self, parts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the parts of words that have ``sizes`` parts each, with byte pieces for letters without a piece, and their number by word."""
        bare = parts >= self.unspelled
        if not bare.any():
            return parts, sizes
        letters = parts[bare] - self.unspelled
        width = np.ones(len(parts), np.int64)
        width[bare] = 1 + (letters >= 0x80) + (letters >= 0x800) + (letters >= 0x10000)
        ids = np.repeat(parts, width)
        ids[np.repeat(bare, width)] = self.spelled[np.frombuffer(letters.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)]
        ends = np.append(0, np.cumsum(width))[np.append(0, np.cumsum(sizes))]
        return ids, np.diff(ends)

    def _one_by_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [merged_pieces(word, self.ranks) if self.ranks else best_path(word, self.scores, self.longest) for word in words]
        return np.array([self._part(part) for parts in found for part in parts], np.int64), np.array([len(parts) for parts in found], np.int64)

    def encode(self, words: pa.Array) -> pa.Array:
        """The ids of every word, a list each; words aren't empty."""
        sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
        short = (sizes <= WORD_LETTERS) & bool(self.ranks)
        together = words.filter(pa.array(short))
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(together)], pa.int32()), together), "")[0].as_py()
        letters = np.frombuffer(text.encode("utf-32-le"), "<u4")
        merged = self._merge(self.letters[letters], sizes[short])
        counts = np.add.reduceat(merged >= 0, np.cumsum(sizes[short]) - sizes[short], dtype=np.int64) if short.any() else sizes[short]
        parts, more = self._one_by_one(words.filter(pa.array(~short)).to_pylist())
        ids, counts = self._spell(np.append(merged[merged >= 0], parts), np.append(counts, more))
        lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), pa.array(ids.astype(np.int32), mask=ids < 0))
        # Long words were put last.
        order = np.empty(len(words), np.int64)
        order[np.append(np.flatnonzero(short), np.flatnonzero(~short))] = np.arange(len(words))
        return lists if short.all() else lists.take(pa.array(order))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each with the spaces before it, and where each text's words begin and end.

    A text begins with one more space; NULL has no words.
    """
    spaced = pc.binary_join_element_wise("", texts, " ")
    sizes = pc.fill_null(pc.binary_length(spaced), 0).to_numpy()
    ends = np.cumsum(sizes, dtype=np.int64)
    data = np.frombuffer(b"".join(spaced.drop_null().cast(pa.binary()).to_pylist()), np.uint8)
    space = data == ord(" ")
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[(ends - sizes)[sizes > 0]] = True
    starts = np.flatnonzero(begins)
    marks = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
    return pa.StringArray.from_buffers(len(starts), marks, pa.py_buffer(data)), np.searchsorted(starts, np.append(0, ends))


def cut_batch(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cut a batch, whose rows have ``sizes``, into parts of about ``BYTES_AT_ONCE``."""
    group = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
    cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), batch.num_rows)
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(start, end - start)


def encode_texts(texts: DataFrame, pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Piece ids of every ``text``, for rows identified by ``keys``.

    Returns ``keys``, ``ids`` and ``n_pieces``.  A NULL text gives no ids, an empty one
    only that of the leading space; rows that repeat their keys are encoded each.
    """
    rows = pieces.collect()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder([row.asDict() for row in rows])
        for whole in batches:
            for batch in cut_batch(whole, pc.fill_null(pc.binary_length(whole.column(len(keys))), 0).to_numpy()):
                words, marks = split_words(batch.column(len(keys)))
                distinct = words.dictionary_encode()
                marked = pc.replace_substring(distinct.dictionary, " ", SPACE)
                codes = encoder.encode(marked).take(distinct.indices)
                ids = pa.ListArray.from_arrays(codes.offsets.take(pa.array(marks)), codes.values)
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], ids], [*keys, "ids"])

    found = texts.select(*keys, F.replace("text", F.lit(SPACE), F.lit(" ")).alias("__text"))
    schema = T.StructType([*found.schema.fields[:-1], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return found.mapInArrow(run, schema).withColumn("n_pieces", F.size("ids").cast("long"))


def decode_pieces(coded: DataFrame, pieces: DataFrame) -> DataFrame:
    """The rows of ``coded`` with the ``text`` that their piece ``ids`` spell; NULL if there are none.

    The bytes of all pieces are a constant of the plan, so every row is decoded where it is.
    """
    octets = F.coalesce(F.hex(F.encode("piece", "UTF-8")), F.lpad(F.hex("byte"), 2, "0"))
    spelled = {row["id"]: row["octets"] for row in pieces.select("id", octets.alias("octets")).collect()}
    table = F.split(F.lit(",".join(spelled.get(i, "") for i in range(max(spelled) + 1))), ",")
    text = F.decode(F.unhex(F.array_join(F.transform("ids", lambda i: F.element_at(table, i + 1)), "")), "UTF-8")
    return coded.withColumn("text", F.when(F.size("ids") > 0, F.substring(F.replace(text, F.lit(SPACE), F.lit(" ")), 2, 2**31 - 1)))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document of ``<source_dir>/documents.parquet``, and the text decoded from them."""
    pieces = piece_table(spark, tokenizer_file(MODEL))
    coded = encode_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), pieces, ["doc_id"])
    return decode_pieces(coded, pieces)
