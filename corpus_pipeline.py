"""From raw documents to training tokens: clean, de-duplicate, decontaminate, encode.

Each stage takes (spark, documents, folder of the tables) and returns the
documents that it keeps, with the same columns; the last returns their tokens.  ``run``
writes every stage's result and reads it again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail.llm.byte_bpe import encode_texts, read_ranks
from calltrail.llm.decontamination import flag_contaminated
from calltrail.llm.jaccard_join import similar_groups
from calltrail.llm.line_cleaning import quality_verdicts
from calltrail.llm.suffix_dedup import remove_repeats
from calltrail.session import run_dir


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and all other columns in one, ``others``, where no stage's own columns can replace them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("__row"), *others).alias("others"))


def _unpacked(rows: DataFrame, columns: list[str], text: Column | None = None) -> DataFrame:
    """The columns of documents again, with a new text and its length if given."""
    own = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if text is not None:
        rows = rows.withColumn("text", text)
        own["n_chars"] = F.length("text").cast("long")
    return rows.select(*(own.get(c, F.col(f"others.`{c}`")).alias(c) for c in columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and the documents that are too short, repeat themselves or lose too much.

    Documents without text go; repeated rows are judged alike.
    """
    return _unpacked(quality_verdicts(_packed(docs)).where("kept"), docs.columns, F.col("clean_text"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest id.

    Documents without an id stay.  Of repeated rows one stays; different texts that share an id are different documents.
    """
    first = similar_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    named = _packed(docs).join(first, "doc_id", "left_semi").withColumn("content", F.xxhash64("text")).dropDuplicates(["doc_id", "content"])
    return _unpacked(named, docs.columns).union(docs.where("doc_id is null"))


#: A noncharacter that stands in for U+FFFD, and for itself, while half-cut characters are taken out.
_STAND_IN = "\uffff"


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stand in an earlier document or earlier in the same one; half-cut characters go too.

    NULL and empty texts stay as they are.
    """
    text = F.col("kept_bytes").cast("string")
    for char, stand_in in ((_STAND_IN, _STAND_IN + "0"), ("\ufffd", _STAND_IN + "1")):
        text = F.replace(text, F.lit(char), F.lit(stand_in))
    text = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    for char, stand_in in (("\ufffd", _STAND_IN + "1"), (_STAND_IN, _STAND_IN + "0")):
        text = F.replace(text, F.lit(stand_in), F.lit(char))
    return _unpacked(remove_repeats(_packed(docs)), docs.columns, F.when(F.col("n_removed") > 0, text).otherwise(F.col("text")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark; those without text stay."""
    flagged = flag_contaminated(_packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _unpacked(flagged.where("not contaminated"), docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document (little-endian unsigned 32-bit integers), and whether they decode to its text."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks, decoded="decoded")
    return coded.select("doc_id", "lang", "source", F.expr("cast(octet_length(token_ids) / 4 as long)").alias("n_tokens"), "token_ids",
                        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", remove_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
