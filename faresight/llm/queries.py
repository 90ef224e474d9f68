"""The operators applied to the tables of a folder.

Each function takes the session and the folder that holds ``documents``,
``pages``, ``embeddings`` and ``benchmark`` as Parquet.  Tokenizer files come
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm._tables import table
from faresight.llm.archive import record_digests, write_archive
from faresight.llm.decontaminate import contaminations
from faresight.llm.divergence import source_divergence
from faresight.llm.language import identify_languages, learn_languages
from faresight.llm.lengths import context_limits, length_histogram
from faresight.llm.manifest import folded, prove_rows, row_digest, siblings
from faresight.llm.near_duplicates import near_duplicate_classes
from faresight.llm.neighbours import build_index, search
from faresight.llm.packing import pack_documents
from faresight.llm.repeats import strip_repeats
from faresight.llm.similar_vectors import similar_vectors
from faresight.llm.token_files import document_digests, read_token_file, write_token_file
from faresight.llm.urls import judge_urls
from faresight.workspace import new_run_dir

# The id that closes every document.
END_ID = 1


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record, then read the archive's records back."""
    path = new_run_dir(spark, "warc-archive")
    write_archive(table(spark, folder, "pages"), path)
    return record_digests(spark, path)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The host, path and verdict of every page's URL."""
    return judge_urls(table(spark, folder, "pages"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    return strip_repeats(table(spark, folder, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token file, then read every document's ids from it."""
    path = new_run_dir(spark, "token-file")
    write_token_file(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return document_digests(read_token_file(spark, path))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into sequences of 2048 tokens."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the documents every context limit keeps."""
    return context_limits(length_histogram(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a quarter of them is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "unknown")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contaminations(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    embeddings = table(spark, folder, "embeddings")
    return search(build_index(embeddings), embeddings.where("vec_id % 20 = 0"), 20)


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in the manifest, held against texts of which half have
    lost their line breaks."""
    docs = table(spark, folder, "documents")
    text = F.col("text")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    leaves = docs.select("doc_id", "source", row_digest(*columns, text).alias("leaf"),
                         F.when(altered & F.contains(text, F.lit("\n")), row_digest(*columns, F.replace(text, F.lit("\n"), F.lit(""))))
                         .alias("altered_leaf"))
    proven = prove_rows(leaves, "source", "doc_id", "leaf")
    found = folded(F.coalesce("row.altered_leaf", "row.leaf"), F.col("proof"))
    return (proven.select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"),
                          found.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ from each other, and by which terms."""
    return source_divergence(table(spark, folder, "documents"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors that point in nearly the same direction, and one to keep of each group."""
    return similar_vectors(table(spark, folder, "embeddings"))
