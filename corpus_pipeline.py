"""From raw documents to token ids: the corpus operators as stages over one table.

Each stage takes the documents its predecessor kept and returns those it keeps itself, with the
same columns; the last returns them encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast.llm.byte_bpe import encode_documents
from eventcast.llm.decontamination import find_leaks
from eventcast.llm.language_id import UNDETERMINED, detect_languages, learn_filters
from eventcast.llm.line_dedup import drop_repeated_lines
from eventcast.llm.queries import rank_file, table
from eventcast.llm.simhash import near_duplicates
from eventcast.session import new_run_dir


def packed(docs: DataFrame, *without: str) -> DataFrame:
    """Ids and texts, with the row in one column that no column of an operator can clash with."""
    row = F.struct("doc_id", *(c for c in docs.columns if c not in ("doc_id", *without)))
    return docs.select("doc_id", "text", row.alias("_row"))


def unpacked(packs: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed."""
    return packs.select(*((changed[c] if c in changed else F.col("_row")[c]).cast(docs.schema[c].dataType).alias(c)
                          for c in docs.columns))


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their ``lang`` as their text shows it; those without any letter go."""
    filters = learn_filters(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = detect_languages(packed(docs), filters, keep=("_row",)).where(F.col("lang_pred") != UNDETERMINED)
    return unpacked(found, docs, lang=F.col("lang_pred"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that repeat across them."""
    found = drop_repeated_lines(packed(docs, "text", "n_chars"), keep=("_row",))
    return unpacked(found, docs, text=F.col("kept_text"), n_chars=F.char_length("kept_text"))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    kept = (near_duplicates(docs, words=3, max_bits=3)
            .where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    # Known by their text, as documents may lack an id.
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = find_leaks(texts, table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leak"], "left_anti")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text they decode to."""
    return encode_documents(docs, rank_file()).select(
        "doc_id", F.col("decoded").cast("string").alias("text"), "token_ids",
        F.array_size("token_ids").alias("n_tokens"))


STAGES = [
    ("language", identified),
    ("line dedup", without_repeated_lines),
    ("near dedup", one_of_near_duplicates),
    ("decontamination", decontaminated),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    docs, folder = table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
