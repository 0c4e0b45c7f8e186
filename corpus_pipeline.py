"""Preparation of a document corpus for language-model training, stage by stage.

Every stage takes the documents its predecessor kept and returns those it keeps,
with the same columns; the last returns the packed training sequences.  Each
stage's result is written as Parquet and read again, so a lost executor never costs
more than the stage it worked on.  Stages that remove or change documents
number the rows they get and decide on each by its number, so rows that repeat an
id, with the same text or another, don't affect each other.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.exact_dedup import exact_duplicates
from factloom.llm.language import UNDETERMINED, fit_languages, identify_languages, least_score
from factloom.llm.near_dedup import near_duplicates
from factloom.llm.packing import TOKENIZER, pack_documents
from factloom.llm.pii import personal_data, without_spans
from factloom.llm.storage import discard, noting_stored, stored
from factloom.llm.tokens import tokenizer_file
from factloom.operators.lookup import spread_join

JUDGED_LETTERS = 200
ROW = "__row"
# Rows of one file that can be told apart.
FILE_ROWS = 1 << 40

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_leftovers: list[str] = []


def _stage(function: Stage) -> Stage:
    """Let a stage delete what earlier ones stored on their way; their own results must be written by then."""

    @functools.wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        discard(spark, _leftovers)
        with noting_stored(_leftovers):
            return function(spark, docs, sf_dir)

    return run_stage


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``ROW`` that stays the same whenever they are read.

    It is made of a row's file and its place there.  Documents that don't come straight
    from files are stored with their numbers.
    """
    spark = docs.sparkSession
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias(ROW))
    except AnalysisException:
        return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    files = sorted(r[0] for r in placed.select("__file").distinct().collect())
    if len(files) == 1:
        return placed.drop("__file")
    # One row per file, as the driver lists them anyway.
    numbers = spark.createDataFrame(enumerate(files), "number long, __file string").select("__file", (F.col("number") * FILE_ROWS).alias("__first"))
    return placed.join(F.broadcast(numbers), "__file").withColumn(ROW, F.col(ROW) + F.col("__first")).drop("__file", "__first")


def _by_row(rows: DataFrame) -> DataFrame:
    """Numbered rows as the operators take them, with the number for an id."""
    return rows.withColumn("doc_id", F.col(ROW)).drop(ROW)


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` but the ``dropped``, whose numbers are far smaller than the texts of those that stay."""
    return rows.join(stored(dropped.select(ROW), "dropped"), ROW, "left_anti").drop(ROW)


def _one_of_each(rows: DataFrame, groups: DataFrame, largest: bool) -> DataFrame:
    """Keep the row with the largest or the smallest ``doc_id`` of each group (``ROW``, ``group``); NULL ids come last."""
    members = stored(groups.join(rows.select(ROW, "doc_id"), ROW), "members")
    best = F.max(F.struct("doc_id", ROW)) if largest else F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))
    chosen = members.groupBy("group").agg(best.alias("best"), F.count("*").alias("n")).where("n > 1").select("group", F.col(f"best.{ROW}").alias("kept"))
    return _without(rows, spread_join(members, chosen, "group", how="inner").where(F.col(ROW) != F.col("kept")))


@_stage
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that resemble no language of the labelled documents.

    Texts of fewer than ``JUDGED_LETTERS`` characters say too little for the latter and stay.
    """
    model = fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = _numbered(docs)
    found = stored(identify_languages(_by_row(rows), model), "languages")
    least = least_score(_by_row(rows), found, len(model.languages))
    found = found.withColumnRenamed("doc_id", ROW)
    judged = rows.where(F.length("text") >= JUDGED_LETTERS).select(ROW)
    return _without(rows, found.where(F.col("lang_pred") == UNDETERMINED).select(ROW).union(found.where(F.col("score") < least).select(ROW).join(judged, ROW)))


@_stage
def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text: of repeated rows one, and NULL and empty texts count as equal."""
    rows = _numbered(docs)
    return _one_of_each(rows, exact_duplicates(_by_row(rows)).where("group_size > 1").select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group")), largest=True)


@_stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class; equal texts, NULL and empty ones included, share a class."""
    rows = _numbered(docs)
    return _one_of_each(rows, near_duplicates(_by_row(rows)).select(F.col("doc_id").alias(ROW), F.col("class_id").alias("group")), largest=False)


@_stage
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    rows = _numbered(docs)
    found = stored(personal_data(_by_row(rows)).where("spans != ''").select(F.col("doc_id").alias(ROW), "spans"), "spans")
    masked = F.udf(lambda text, spans: without_spans(text, spans), "string")
    # Only texts with spans travel to Python.
    changed = rows.join(found, ROW).withColumn("text", masked("text", "spans"))
    changed = changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed
    return rows.join(found, ROW, "left_anti").select(docs.columns).union(changed.select(docs.columns))


@_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; a NULL or empty text is only its end mark, and repeated rows are each packed."""
    return pack_documents(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("language", keep_known_languages),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``."""
    docs, written = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for name, stage in STAGES:
        result, before = stage(spark, docs, sf_dir), written
        written = []
        with noting_stored(written):
            docs = stored(result, name)
        discard(spark, before)
    discard(spark, _leftovers)
    return docs
