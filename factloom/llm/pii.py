"""Personal data in texts: fixed patterns first, then identifiers found by their context.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their
form.  They seed a bootstrapping search: the word before a seed is a lexical
pattern ("contact:", "reach-me"), and what stands behind patterns that nearly
always introduce personal data is personal data too, whatever its form.  Patterns
and instances form a graph that Spark scores in rounds over the whole corpus:
patterns earn trust from the trusted instances behind them as a share of *all*
their occurrences, and pass it on to their other instances.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from factloom.llm.storage import small_batches, stored

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*\Z")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IDENTIFIER = re.compile(r"(?<!\S)(?=\S*[0-9@_])\S{5,64}(?!\S)")
ROUNDS = 3
LEAST_TRUST = 0.8
LEAST_INSTANCES = 3
COUNTED_WORDS = 100_000
ROWS = pa.schema(
    [(name, pa.string()) for name in ("row", "text_row", "base_sha256", "spans", "word", "instance")]
    + [(name, pa.int64()) for name in ("doc_id", "n_email", "n_ip", "n_card", "n_phone", "start", "end", "n")]
    + [("seed", pa.bool_())]
)


def passes_luhn(digits: str) -> bool:
    """Whether a digit string ends in its Luhn check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def email_spans(text: str) -> list[tuple[int, int]]:
    """Addresses, found from their @ signs so that long runs of letters cost no rescans."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL_PART.match(text, max(free, start - 64), start):
            start = max(free, start - 64)
        if start > free:
            start = LOCAL_PART.search(text, max(free, start - 64), start).start()
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            spans.append((start, free))
        at = text.find("@", max(at + 1, free))
    return spans


def fixed_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans (code points, end exclusive) of each fixed kind, leftmost first; failing matches are dropped."""
    cards = [m.span() for m in CARD.finditer(text) if 16 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and passes_luhn(d)]
    phones = [m.span() for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15] if "+" in text else []
    ips = [m.span() for m in IP.finditer(text) if all(len(part) < 4 and int(part or 0) <= 255 for part in [p.lstrip("0") for p in m[0].split(".")])]
    return {"email": email_spans(text), "ip": ips, "card": cards, "phone": phones}


def word_before(text: str, start: int) -> str | None:
    """The lower-cased word that ends before ``start``, or None where a span begins inside a word."""
    if start == 0 or not text[start - 1].isspace():
        return None
    before = text[max(0, start - 80) : start].split()
    return before[-1].lower() if before else None


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text one ``document`` row and a ``seen`` row per identifier with its context; ``word`` counts per task."""
    words: Counter[str] = Counter()
    task, number = TaskContext.get().partitionId(), 0

    def counted() -> pa.RecordBatch:
        columns = {"row": ["word"] * len(words), "word": list(words), "n": list(words.values())}
        batch = pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * len(words)), f.type) for f in ROWS], schema=ROWS)
        words.clear()
        return batch

    for batch in small_batches(batches):
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            text, key, number = text or "", f"{task}-{number}", number + 1
            found = fixed_spans(text)
            listed = ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in found[kind])
            rows.append({"row": "document", "text_row": key, "doc_id": doc_id, **{f"n_{kind}": len(found[kind]) for kind in KINDS}, "base_sha256": hashlib.sha256(listed.encode()).hexdigest(), "spans": listed})
            taken = sorted(span for spans in found.values() for span in spans)
            seen = [(span, True) for span in taken] + [(m.span(), False) for m in IDENTIFIER.finditer(text) if not any(s < m.end() and m.start() < e for s, e in taken)]
            for (start, end), seed in seen:
                if word := word_before(text, start):
                    rows.append({"row": "seen", "text_row": key, "word": word, "instance": text[start:end].lower(), "seed": seed, "start": start, "end": end})
            words.update(text.lower().split())
            if len(words) > COUNTED_WORDS:
                yield counted()
        yield pa.RecordBatch.from_pylist(rows, schema=ROWS)
    yield counted()


def trusted_patterns(seen: DataFrame, words: DataFrame, rounds: int = ROUNDS, least_trust: float = LEAST_TRUST) -> DataFrame:
    """Words that introduce personal data, with their ``trust``.

    ``seen`` has one row per identifier (``word`` before it, ``instance``,
    ``seed``), ``words`` counts (``n``) every word of the corpus.  A pattern's trust
    is the trusted share of all its occurrences, and it needs several different
    trusted instances; words that too rarely precede an identifier can never reach
    the least trust and leave before the first round.
    """
    edges = seen.groupBy("word", "instance").agg(F.count("*").alias("times"), F.max(F.col("seed").cast("double")).alias("known"))
    usable = edges.groupBy("word").agg(F.sum("times").alias("times")).join(words.groupBy("word").agg(F.sum("n").alias("total")), "word").where(F.col("times") >= least_trust * F.col("total")).select("word", "total")
    edges = stored(edges.join(usable, "word"), "pattern_graph")
    trust = F.sum(F.col("times") * F.col("known")) / F.max("total")
    support = F.count_if(F.col("known") >= least_trust)
    for _ in range(rounds):
        patterns = edges.groupBy("word").agg(trust.alias("trust"), support.alias("support")).where((F.col("support") >= LEAST_INSTANCES) & (F.col("trust") >= least_trust)).drop("support")
        earned = edges.join(patterns, "word").groupBy("instance").agg(F.max("trust").alias("earned"))
        edges = stored(edges.join(earned, "instance", "left").select("word", "instance", "times", "total", F.greatest("known", F.coalesce("earned", F.lit(0.0))).alias("known")), "pattern_graph")
    return edges.groupBy("word").agg(trust.alias("trust"), support.alias("support")).where((F.col("support") >= LEAST_INSTANCES) & (F.col("trust") >= least_trust)).drop("support")


def personal_data(documents: DataFrame, rounds: int = ROUNDS, least_trust: float = LEAST_TRUST) -> DataFrame:
    """Personal data in every text of ``documents`` (``doc_id``, ``text``, any other columns).

    Returns one row per input row: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``, ``base_sha256`` (digest of the fixed kinds' spans) and ``spans``:
    all spans as ``kind:start:end`` joined by commas, those found by context last as
    kind ``context``.  A NULL text counts as empty; repeated rows are searched each.
    """
    scanned = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, from_arrow_schema(ROWS)), "scanned", "row")
    seen, words = scanned.where("row = 'seen'"), scanned.where("row = 'word'")
    patterns = stored(trusted_patterns(seen, words, rounds, least_trust), "patterns")
    new = seen.where("NOT seed").join(patterns, "word").groupBy("text_row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found"))
    listed = F.transform("found", lambda x: F.concat_ws(":", F.lit("context"), x["start"], x["end"]))
    rows = scanned.where("row = 'document'").join(new, "text_row", "left")
    spans = F.concat_ws(",", F.nullif("spans", F.lit("")), F.array_join(listed, ","))
    return rows.select("doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", spans.alias("spans"))


def without_spans(text: str | None, spans: str | None) -> str | None:
    """``text`` with every listed span replaced by its kind in square brackets; overlapping spans become one."""
    if not spans:
        return text
    parts, free = [], 0
    for start, end, kind in sorted((int(start), int(end), kind) for kind, start, end in (span.split(":") for span in spans.split(","))):
        if start >= free:
            parts += [text[free:start], f"[{kind}]"]
        free = max(free, end)
    return "".join([*parts, text[free:]])


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents of ``<source_dir>/documents.parquet``."""
    return personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"))
