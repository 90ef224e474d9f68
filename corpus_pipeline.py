"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before it kept and the folder of the tables, and returns a DataFrame;
``run`` writes every step's result to the shared folder and starts the next one
from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.llm._tables import stored, table
from faresight.llm.packing import pack_documents
from faresight.llm.queries import END_ID, tokenizer_file
from faresight.llm.stages import in_known_languages, one_of_each, without_benchmarks, without_repeats


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in no known language."""
    return in_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that occur more than once."""
    return without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmarks(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), END_ID)


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
