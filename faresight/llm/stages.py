"""Cleaning steps that take documents and return documents.

``docs`` needs ``doc_id``, ``text`` and ``lang``; all of its columns come back.
Rows are told apart by id and text together, so null and repeated ids do no
harm, and a row that is repeated whole counts as a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm._tables import row_key, sized, stored
from faresight.llm.decontaminate import contaminations
from faresight.llm.language import UNDETERMINED, identify_languages, learn_languages
from faresight.llm.near_duplicates import near_duplicate_classes
from faresight.llm.repeats import strip_repeats

# Share of words that no language explains better than chance, above which a
# text isn't in any of the languages.
MOST_UNKNOWN = 0.8

# Repeated passages are cut from this length: about 40 words, so that a passage of
# 50 short words goes too.
PASSAGE_BYTES = 250

_KEY = "row key of the step"


def in_known_languages(docs: DataFrame, most_unknown: float = MOST_UNKNOWN) -> DataFrame:
    """Documents in the languages that the labelled ones among them are in.
    Texts without letters go, and texts of mostly unknown words."""
    found = identify_languages(docs, learn_languages(docs), carry=True)
    return (found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("unknown") <= most_unknown))
            .select(*["text" if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every class of near duplicates."""
    keyed = docs.withColumn(_KEY, row_key("doc_id", "text"))
    classes = stored(near_duplicate_classes(keyed.select(F.col(_KEY).alias("doc_id"), "text")), "near-classes")
    extra = stored(classes.where("doc_id != class_id").select(F.col("doc_id").alias(_KEY)).distinct(), "near-extra")
    again = stored(classes.where("doc_id = class_id").groupBy(F.col("doc_id").alias(_KEY)).count().where("count > 1").select(_KEY),
                   "near-again")
    kept = keyed.join(sized(extra), _KEY, "left_anti")
    if not again.isEmpty():
        kept = kept.join(sized(again), _KEY, "left_anti").unionByName(
            keyed.join(sized(again), _KEY, "left_semi").dropDuplicates([_KEY]))
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])


def without_repeats(docs: DataFrame, min_bytes: int = PASSAGE_BYTES) -> DataFrame:
    """Documents without their repeated passages; those of which nothing is left
    go.  A character that a cut splits goes with the passage."""
    text = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns if c != "text"}
    columns["text"] = F.when(F.col("n_removed") > 0, text).otherwise(F.col("kept").cast("string"))
    if "n_chars" in columns:
        columns["n_chars"] = F.length(columns["text"]).cast(docs.schema["n_chars"].dataType)
    return (strip_repeats(docs, min_bytes).where((F.col("n_removed") == 0) | (F.trim(text) != ""))
            .select(*[columns[c].alias(c) for c in docs.columns]))


def without_benchmarks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    keyed = docs.withColumn(_KEY, row_key("doc_id", "text"))
    found = contaminations(keyed.select(F.col(_KEY).alias("doc_id"), "text"), benchmark)
    found = stored(found.select(F.col("doc_id").alias(_KEY)).distinct(), "contaminated")
    return keyed.join(sized(found), _KEY, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
