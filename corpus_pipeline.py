"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that the one before it kept and returns them as
a table of the same columns; it is written before the next one starts, so a
failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewright.llm.decontaminate import drop_contaminated
from candlewright.llm.mixing import take_mix
from candlewright.llm.near_duplicates import drop_near_duplicates
from candlewright.llm.secrets import redact_secrets
from candlewright.llm.tables import keep, read
from candlewright.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the table ``labels``, accepts."""
    return drop_toxic(docs, read(spark, tables_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no passage of the table ``benchmark``."""
    return drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets blotted out."""
    return redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: documents taken up to twice, so that sources get their weights."""
    return take_mix(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark text", without_benchmark_text),
    ("secrets", without_secrets),
    ("source mix", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the table ``documents``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
