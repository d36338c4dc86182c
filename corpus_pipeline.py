"""From crawled documents to encoded training rows.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables; its result is written as Parquet and read again, so a
lost executor never takes work back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import decontamination, language, line_dedup, near_duplicates, pieces
from ledgerlake.llm.queries import piece_model, read
from ledgerlake.llm.tables import saved


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the model knows; those it rejects go."""
    return language.keep_identified(docs, language.learn_languages(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that stand on many sites."""
    return line_dedup.remove_boilerplate(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document with their places in the text, and the text decoded again."""
    return pieces.encode_documents(docs, piece_model())


STAGES = [
    ("languages", identify_languages),
    ("boilerplate lines", remove_boilerplate),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
