"""From raw documents to a training mix, stage by stage.

Each stage is a function of (spark, docs, tables) that works on all that its
predecessor kept; ``run`` writes every stage's result as Parquet to the shared
folder and reads it again for the next one. All but the last return the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baldosa.llm.decontaminate import remove_contaminated
from baldosa.llm.line_dedup import remove_repeated_passages
from baldosa.llm.line_quality import keep_content_documents
from baldosa.llm.mixing import mix_documents
from baldosa.llm.simhash import keep_one_of_each_group
from baldosa.session import shared_dir
from baldosa.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the word and repetition rules or are mostly boilerplate lines."""
    return keep_content_documents(docs, read_table(spark, tables, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; ``n_chars`` follows the text."""
    cut = remove_repeated_passages(docs).drop("removed_lines")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents with a verbatim passage of a benchmark item."""
    return remove_contaminated(docs, read_table(spark, tables, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return mix_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table and return the mix."""
    docs = read_table(spark, tables, "documents")
    folder = shared_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
