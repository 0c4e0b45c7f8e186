"""Language identification with a small bidirectional recurrent network over bytes.

The network reads the bytes of a word, with a space on either side, forwards and
backwards through gated recurrent units, and gives every position a probability
for each language.  The probabilities of all positions of a document are averaged.
A word has the same probabilities wherever it stands, so each distinct word is
read once per group of documents and counted as often as it occurs.

Training runs in NumPy by backpropagation through time, on a bounded sample of
words from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.storage import map_texts

SAMPLE_DOCUMENTS = 120
SAMPLE_WORDS = 50
HIDDEN = 12
WORD_LETTERS = 16
EPOCHS = 4
KNOWN_WORDS = 150_000
UNDETERMINED = "und"


def words_of(text: str) -> list[str]:
    """Lower-cased words; what exceeds ``WORD_LETTERS`` is cut into further words."""
    text = text.lower()
    for mark in ".,":
        text = text.replace(mark, " ")
    words = text.split()
    if max(map(len, words), default=0) > WORD_LETTERS:
        return [word[i : i + WORD_LETTERS] for word in words for i in range(0, len(word), WORD_LETTERS)]
    return words


def word_bytes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of each word between spaces, padded to the longest with 0, and their numbers."""
    coded = [b" " + word.encode("utf-8", "replace") + b" " for word in words]
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    wide = int(lengths.max(initial=1))
    return np.frombuffer(b"".join([word.ljust(wide, b"\0") for word in coded]), np.uint8).reshape(-1, wide), lengths


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class GatedUnit:
    """One direction: update gate, reset gate and candidate state, in this order in each matrix."""

    bytes_in: np.ndarray
    state_in: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator, hidden: int) -> GatedUnit:
        return cls(rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32), rng.normal(0, hidden**-0.5, (hidden, 3 * hidden)).astype(np.float32))

    def forward(self, codes: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each column of ``codes``; a masked position leaves the state as it was."""
        h = self.state_in.shape[0]
        state = np.zeros((len(codes), h), np.float32)
        states = np.empty((codes.shape[1], len(codes), h), np.float32)
        for t in range(codes.shape[1]):
            seen = self.bytes_in[codes[:, t]]
            gates = sigmoid(seen[:, : 2 * h] + state @ self.state_in[:, : 2 * h])
            update, reset = gates[:, :h] * mask[:, t, None], gates[:, h:]
            candidate = np.tanh(seen[:, 2 * h :] + (reset * state) @ self.state_in[:, 2 * h :])
            if keep is not None:
                keep.append((state, update, reset, candidate))
            state = state + update * (candidate - state)
            states[t] = state
        return states

    def backward(self, codes: np.ndarray, mask: np.ndarray, keep: list, upstream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both matrices, given those of the states."""
        h = self.state_in.shape[0]
        bytes_grad, state_grad = np.zeros_like(self.bytes_in), np.zeros_like(self.state_in)
        flow = np.zeros_like(upstream[0])
        for t in range(codes.shape[1] - 1, -1, -1):
            before, update, reset, candidate = keep[t]
            flow = flow + upstream[t]
            to_candidate = flow * update * (1 - candidate**2)
            gate = update / np.maximum(mask[:, t, None], 1e-9)
            to_update = flow * (candidate - before) * mask[:, t, None] * gate * (1 - gate)
            through = to_candidate @ self.state_in[:, 2 * h :].T
            to_reset = through * before * reset * (1 - reset)
            gates = np.hstack([to_update, to_reset])
            state_grad[:, : 2 * h] += before.T @ gates
            state_grad[:, 2 * h :] += (reset * before).T @ to_candidate
            np.add.at(bytes_grad, codes[:, t], np.hstack([gates, to_candidate]))
            flow = flow * (1 - update) + through * reset + gates @ self.state_in[:, : 2 * h].T
        return bytes_grad, state_grad


@dataclass
class LanguageModel:
    """The trained network: a unit for each direction and the weights from their states to the languages."""

    languages: list[str]
    ahead: GatedUnit
    back: GatedUnit
    out: np.ndarray

    def positions(self, codes: np.ndarray, lengths: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities of the languages at every position (first axis), the states behind them and the mask."""
        mask = (np.arange(codes.shape[1]) < lengths[:, None]).astype(np.float32)
        ahead = self.ahead.forward(codes, mask, keep and keep[0])
        back = self.back.forward(codes[:, ::-1], mask[:, ::-1], keep and keep[1])[::-1]
        states = np.concatenate([ahead, back, np.ones((*ahead.shape[:2], 1), np.float32)], axis=2)
        scores = states @ self.out
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), states, mask

    def word_sums(self, words: list[str]) -> np.ndarray:
        """For each word the probabilities summed over its positions, then the number of positions."""
        sums = np.empty((len(words), len(self.languages) + 1), np.float32)
        codes, lengths = word_bytes(words)
        order = np.argsort(lengths)
        for start in range(0, len(words), 4096):
            some = order[start : start + 4096]
            found, _, mask = self.positions(codes[some, : lengths[some[-1]]], lengths[some])
            sums[some, :-1] = np.einsum("tbl,bt->bl", found, mask)
            sums[some, -1] = lengths[some]
        return sums


def train(words: list[str], languages: list[str], hidden: int = HIDDEN, epochs: int = EPOCHS, seed: int = 7) -> LanguageModel:
    """Fit a model to words with their languages, every position of a word carrying its label."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    labels = np.searchsorted(names, languages)
    model = LanguageModel(names, GatedUnit.random(rng, hidden), GatedUnit.random(rng, hidden), rng.normal(0, 0.1, (2 * hidden + 1, len(names))).astype(np.float32))
    weights = [model.ahead.bytes_in, model.ahead.state_in, model.back.bytes_in, model.back.state_in, model.out]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    codes, lengths = word_bytes(words)
    step, steps = 0, epochs * -(-len(words) // 256)
    for _ in range(epochs):
        order = rng.permutation(len(words))
        for start in range(0, len(words), 256):
            some = order[start : start + 256]
            batch, size = codes[some, : lengths[some].max()], lengths[some]
            keep: tuple[list, list] = ([], [])
            found, states, mask = model.positions(batch, size, keep)
            found[:, np.arange(len(some)), labels[some]] -= 1
            error = found * mask.T[:, :, None] / mask.sum()
            down = error @ model.out[:-1].T
            gradients = [
                *model.ahead.backward(batch, mask, keep[0], down[:, :, :hidden]),
                *model.back.backward(batch[:, ::-1], mask[:, ::-1], keep[1], down[::-1, :, hidden:]),
                np.einsum("tbh,tbl->hl", states, error),
            ]
            step += 1
            rate = 0.02 * (1 - 0.9 * step / steps)
            for weight, gradient, mean, square in zip(weights, gradients, means, squares, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document takes no part in training: CRC-32 of its id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_words(documents: DataFrame, per_language: int = SAMPLE_DOCUMENTS, per_document: int = SAMPLE_WORDS) -> pd.DataFrame:
    """At most about ``per_language`` labelled documents of each language, ``per_document`` words from all over each."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    counts = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return pd.DataFrame({"lang": [], "word": []})
    place = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2.0**40
    share = F.create_map(*chain.from_iterable((F.lit(lang), F.lit(per_language / n)) for lang, n in counts.items()))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                words = [word for word in words_of(text) if any(map(str.isalpha, word))]
                found += [(lang, word) for word in words[:: max(1, -(-len(words) // per_document))]]
            yield pd.DataFrame(found, columns=["lang", "word"], dtype=object)

    return labelled.where(place < share[F.col("lang")]).select("lang", "text").mapInPandas(pick, "lang string, word string").toPandas().sort_values(["lang", "word"])


def fit_languages(documents: DataFrame, per_language: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """A model of the labelled documents that aren't held out; None if there are none."""
    sample = training_words(documents, per_language)
    return train(sample["word"].tolist(), sample["lang"].tolist()) if len(sample) else None


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of every text of ``documents`` (``doc_id``, ``text``, any other columns).

    Returns ``doc_id``, ``lang_pred`` and ``score``, the average probability of that
    language over all positions.  A text that is NULL or has no letter is ``und``
    with score 0, as is every text if there is no model.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        sums = np.empty((0, len(model.languages) + 1 if model else 1), np.float32)
        for batch in batches:
            texts = [text if model and text is not None and any(map(str.isalpha, text)) else None for text in batch["text"]]
            languages, scores = [], []
            split = [words_of(text) if text else None for text in texts]
            new = [word for word in dict.fromkeys(chain.from_iterable(filter(None, split))) if word not in known]
            if new:
                known.update(zip(new, range(len(sums), len(sums) + len(new)), strict=True))
                sums = np.concatenate([sums, model.word_sums(new)])
            for words in split:
                if words:
                    total = sums[[known[word] for word in words]].sum(axis=0, dtype=np.float64)
                    best = int(total[:-1].argmax())
                    languages.append(model.languages[best])
                    scores.append(min(1.0, total[best] / total[-1]))
                else:
                    languages.append(UNDETERMINED)
                    scores.append(0.0)
            if len(known) > KNOWN_WORDS:
                known, sums = {}, np.empty((0, sums.shape[1]), np.float32)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "lang_pred": np.array(languages, object), "score": np.array(scores, float)})

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), predict, "doc_id long, lang_pred string, score double")


def least_score(documents: DataFrame, found: DataFrame, languages: int) -> float:
    """The score below which a text of some length resembles none of the ``languages``.

    It lies two fifths of the way from a mere guess to what 99 of 100 rightly identified labelled
    documents reach, so clean texts pass and bad ones among the labelled hardly matter.
    """
    labels = documents.where("lang IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("lang").alias("lang_pred"))
    usual = found.join(labels, ["doc_id", "lang_pred"]).agg(F.percentile_approx("score", 0.01, 10_000)).first()[0]
    return 0.6 / languages + 0.4 * usual if usual is not None else 0.0


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents that aren't held out."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = identify_languages(documents, fit_languages(documents))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
