"""Prepares a training corpus in stages, each written as Parquet and read again by the next.

Poor texts go, one document of each group of near-copies stays, documents that contain benchmark
passages go, sources are mixed to their weights, and the rest is written as token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.mixing import mix_sources
from meterwise.llm.near_copies import first_near_copies
from meterwise.llm.phrase_index import build_index, find_items
from meterwise.llm.quality_rules import base_failed, learn_rules, text_statistics, verdict
from meterwise.llm.queries import TOKENIZER, is_contaminated
from meterwise.llm.storage import discard, stored
from meterwise.llm.token_files import read_token_files, write_token_files
from meterwise.session import run_dir


def _placed(docs: DataFrame) -> DataFrame:
    """Each document as the struct ``document``, beside the number of its ``place`` in the files it is
    read from.

    Ids may repeat or be null, and columns may have any name, so stages tell rows apart by their place.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    order = F.row_number().over(Window.orderBy("file"))
    files = rows.select("file").distinct().select("file", order.alias("number"))  # one row per file
    place = F.shiftleft(F.col("number").cast("long"), 40) + F.col("row")
    return rows.join(F.broadcast(files), "file").select("document", place.alias("place"))


def _documents(placed: DataFrame, docs: DataFrame) -> DataFrame:
    return placed.select(*[F.col(f"document.`{name}`") for name in docs.columns])


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that neither the fixed nor the learned quality rules reject.

    Empty and null texts go. Repeated rows fare alike, and an id isn't needed.
    """
    rules = learn_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _documents(text_statistics(docs).where(~base_failed() & verdict(rules)), docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-copies, the one with the smallest id; a null id comes last."""
    placed = _placed(docs)
    rows = placed.select("place", F.col("document.doc_id").alias("doc_id"), F.col("document.text").alias("text"))
    first = first_near_copies(rows, F.col("place"))
    return _documents(placed.join(first, placed["place"] == first["key"], "left_semi"), docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents of which benchmark passages make up a twentieth or more.

    Each row is judged by its own text, whatever its id. Null texts stay.
    """
    placed = _placed(docs)
    index = build_index(placed.select("place", F.col("document.text").alias("text")), doc_id="place")
    found = find_items(index, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    dirty = stored(found.where(is_contaminated()).select("doc_id"), "contaminated")
    discard(index)
    return _documents(placed.join(dirty, placed["place"] == dirty["doc_id"], "left_anti"), docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.

    Each row is drawn for itself, also those that repeat an id or have none. Null texts count no words.
    """
    placed = _placed(docs)
    rows = placed.select("place", F.col("document.source").alias("source"), F.col("document.text").alias("text"))
    mix = mix_sources(rows, doc_id="place").where("copies > 0").select("doc_id", F.col("copies").cast("int").alias("copies"))
    chosen = placed.join(mix, placed["place"] == mix["doc_id"]).select("document", F.explode(F.sequence(F.lit(1), "copies")))
    return _documents(chosen, docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token ids; what the files give back for each document.

    Null texts have the end id alone, and a null id comes first.
    """
    path = run_dir(spark, "token-files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(spark, path, ids=False)


STAGES = [
    ("quality rules", quality),
    ("near-copies", near_copies),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns what the last one does."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = run_dir(spark, name.replace(" ", "-"))
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
