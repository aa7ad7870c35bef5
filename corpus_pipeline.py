"""From raw documents to token ids, one stage at a time.

``STAGES`` lists the stages in order. Each takes the documents that its predecessor kept, as a table
that was written and read again, so a failed run can go on from the last finished stage. The first
stage numbers the rows, as a ``doc_id`` can be null or shared; the last one drops the numbers. Only ``doc_id``,
``text`` and ``lang`` are needed; other columns, whatever their names, come out as they went in, but for
``n_chars``, which follows the text. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.benchmark_leaks import without_leaks
from logweave.llm.byte_pairs import default_ranks_path, load_ranks, tokenize
from logweave.llm.languages import UNKNOWN, fit_languages, with_language
from logweave.llm.near_duplicates import near_duplicates
from logweave.llm.secrets import redact_secrets
from logweave.operators.materialize import checkpointed
from logweave.session import job_dir
from logweave.sources.files import path_exists, read_table

# Texts with a smaller share of known n-grams are in none of the languages. Shorter ones than this have too few
# n-grams to tell and are kept.
LEAST_LANGUAGE_SCORE = 0.2
LEAST_JUDGED_CHARS = 20

ROW = "corpus_pipeline_row_number"


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored unique number in each row, unless they have one already."""
    return docs if ROW in docs.columns else checkpointed(
        docs.withColumn(ROW, F.monotonically_increasing_id()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts without letters and texts in none of the languages that ``docs`` are labelled with.

    Texts of fewer than ``LEAST_JUDGED_CHARS`` characters are kept if they have a letter. If no language can be
    learned from the labels, all texts with letters are kept.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))
    filters = fit_languages(docs.select(key.alias("doc_id"), "text", "lang"), "doc_id")
    numbered = docs.select(*docs.columns, F.monotonically_increasing_id().alias(ROW))
    if not filters.languages:
        return numbered.where(F.col("text").rlike(r"\p{L}"))
    judged = with_language(numbered.select(F.struct("*").alias("doc"), "text"), filters)
    return judged.where((F.col("lang_pred") != UNKNOWN) & (
        (F.col("score") >= LEAST_LANGUAGE_SCORE) | (F.length("text") < LEAST_JUDGED_CHARS))).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Null ids come last; of equal ids the first row counts.
    """
    docs = with_row_numbers(docs)
    groups = near_duplicates(docs.select(F.col(ROW).alias("doc_id"), "text"))
    rank = F.struct(F.col("id").isNull().alias("no_id"), "id", ROW)
    kept = (groups.select(F.col("doc_id").alias(ROW), "component_id")
            .join(docs.select(ROW, F.col("doc_id").alias("id")), ROW)
            .groupBy("component_id").agg(F.min(rank).alias("first")).select(f"first.{ROW}"))
    return docs.join(kept, ROW, "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return without_leaks(with_row_numbers(docs), read_table(spark, folder, "benchmark"), key=ROW)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts; keeps all documents."""
    clean = redact_secrets(with_row_numbers(docs), path="source" if "source" in docs.columns else None, key=ROW)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the token ids of each text."""
    return tokenize(docs.drop(ROW), load_ranks(default_ranks_path()))


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Applies all stages to the ``documents`` in ``folder``.

    With a ``run_id``, a later call with the same id goes on after the last stage that was finished.
    """
    docs = read_table(spark, folder, "documents")
    target = job_dir(spark, "corpus", folder, fresh=True, run_id=run_id)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            stage(spark, docs, folder).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
