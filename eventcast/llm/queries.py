"""The corpus operators applied to the tables of a folder, with production parameters.

Every function takes the session and the folder that holds ``documents``, ``benchmark``,
``labels`` and ``pages`` as Parquet tables, and returns its result for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast.llm.byte_bpe import encode_documents
from eventcast.llm.decontamination import find_leaks
from eventcast.llm.exact_dedup import exact_duplicates
from eventcast.llm.html_text import extract_text
from eventcast.llm.language_id import detect_languages, learn_filters
from eventcast.llm.line_dedup import drop_repeated_lines
from eventcast.llm.periodic_runs import periodic_runs
from eventcast.llm.quality import learn_quality, score_quality
from eventcast.llm.simhash import near_duplicates
from eventcast.llm.token_files import read_token_files, write_token_files
from eventcast.llm.toxicity import labelled_sample, learn_insults, score_toxicity
from eventcast.session import new_run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Documents that no model may learn from, so that its results on them are honest."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs, held = table(spark, tables_dir, "documents"), held_out(4, 2)
    found = detect_languages(docs, learn_filters(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once lines found in three or more of them are dropped."""
    return drop_repeated_lines(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


DOCUMENTS_WITHOUT_REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, pos, lines[pos] AS line,
           translate(trim(lines[pos], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, lines, unnest(range(1, len(lines) + 1)) AS pos
          FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents))
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos)
                       FILTER (keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
FROM lines LEFT JOIN repeated USING (key) GROUP BY doc_id
"""


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(table(spark, tables_dir, "documents"), words=3, max_bits=3)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item whose passage stands in it."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_documents(table(spark, tables_dir, "documents"), rank_file()).select(
        "doc_id", F.array_size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and which one stays."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


EXACT_DUPLICATE_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, by insults learned from three quarters of the labels."""
    docs, held = table(spark, tables_dir, "documents"), held_out(4, 2)
    labels = table(spark, tables_dir, "labels").where(~held).select("doc_id", "toxic")
    learned = learn_insults(labelled_sample(docs, labels))
    return score_toxicity(docs, learned).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good every document's text is, learned from good ones among two thirds of the labels."""
    docs, held = table(spark, tables_dir, "documents"), held_out(3, 1)
    labels = table(spark, tables_dir, "labels").where(~held).where("quality = 1").select("doc_id")
    texts = docs.where(~held).select("doc_id", "text")
    scorer = learn_quality(texts.join(labels, "doc_id", "left_semi"), texts)
    return score_quality(docs, scorer).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(table(spark, tables_dir, "pages"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document stands in the corpus of token ids, read back from the files written."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(table(spark, tables_dir, "documents"), tokenizer, new_run_dir(spark, "token_files"))
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """For each row, its strongest repetition and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    # Runs are in order, so the first of equal exponents stays. Compared exactly, as fractions.
    best = F.reduce("runs", F.expr("cast(null as struct<start bigint, length bigint, period bigint>)"),
                    lambda a, r: F.when(a.isNull() | (r["length"] * a["period"] > a["length"] * r["period"]), r)
                    .otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
