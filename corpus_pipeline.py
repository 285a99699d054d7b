"""Prepares a document collection for language-model training.

``run`` takes the ``documents`` table through the stages of ``STAGES``.  Each
stage reads what the one before has written, whose copy is then deleted.  With
a folder to work in, a run that broke off goes on after its last whole stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arclake.llm import decontamination, language_mix, mixing, secret_scan, simhash
from arclake.session import discard, work_dir
from arclake.sources.storage import read_if_there
from arclake.sources.tables import load


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, that is, those without
    letters, and note the language of those that have no label.  If there is
    no label to learn from, documents with letters stay as they are."""
    return language_mix.keep_identified(docs, language_mix.fit_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark.  Null and empty
    texts contain none and stay."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return _counted(secret_scan.mask_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources to weights 1, 2 and 3 in turn, at most 3
    repetitions of a document."""
    return _counted(mixing.repeated_documents(docs, mixing.cycling_weight(1, 2, 3)))


def _counted(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` counted anew."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """The training mixture made from the ``documents`` of ``sf_dir``.

    ``work`` names a shared folder that keeps a run's place: called again with
    it, the run goes on after the last stage that was written whole, and a
    finished one only gives its result."""
    docs, done, before = load(spark, sf_dir, "documents"), 0, None
    if work is not None:
        written = read_if_there(lambda: spark.read.parquet(f"{work}/written"))
        if written is not None:
            done, folder = written.orderBy(F.desc("stages")).select("stages", "folder").first()
            docs = spark.read.parquet(folder)
    for number, (name, stage) in enumerate(STAGES[done:], done + 1):
        folder = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if work is not None:
            spark.createDataFrame([(number, folder)], "stages int, folder string").write.mode("append").parquet(f"{work}/written")
        if before is not None:
            discard(spark, before)
        before = folder
    return docs
