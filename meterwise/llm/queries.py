"""The corpus operators over the tables of a folder, each over whole tables and whole texts."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm import ranked_search
from meterwise.llm.license_notices import find_licenses
from meterwise.llm.main_text import main_text
from meterwise.llm.manifest import build_manifest, digest_of, folded, proofs
from meterwise.llm.mixing import mix_sources
from meterwise.llm.near_copies import near_copy_groups
from meterwise.llm.personal_data import KINDS, find_personal_data
from meterwise.llm.phrase_index import build_index, find_items
from meterwise.llm.quality_rules import base_failed, learn_rules, text_statistics, verdict
from meterwise.llm.repeated_passages import remove_repeated_passages
from meterwise.llm.repeated_strings import remove_repeated_strings
from meterwise.llm.token_files import read_token_files, write_token_files
from meterwise.session import run_dir

#: The tokenizer file in the folder that TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that earlier documents have."""
    found = remove_repeated_strings(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that earlier documents have."""
    found = remove_repeated_passages(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids, and what the files give back for each."""
    path = run_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(spark, path, ids=False)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items whose passages of 13 words occur in each document.

    A document is contaminated if such passages hold a twentieth of its words or more.
    """
    found = find_items(build_index(_table(spark, folder, "documents")), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        F.size("near").cast("long").alias("n_near_items"),
    )


def is_contaminated() -> Column:
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents, and the groups they form within three bits."""
    return near_copy_groups(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of all documents, and which ones the fixed and the learned rules keep."""
    documents = _table(spark, folder, "documents")
    rules = learn_rules(documents, _table(spark, folder, "labels"))
    return text_statistics(documents, carry=["doc_id"]).select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & verdict(rules)).alias("kept"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of each document in a mix whose sources weigh 1, 2, 3 in turn."""
    return mix_sources(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages, and its length."""
    found = main_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data each document has, and where."""
    found = find_personal_data(_table(spark, folder, "documents"))
    order = F.array(*[F.lit(kind) for kind in KINDS])
    both = F.array_sort(
        F.transform(
            F.concat("base", "added"),
            lambda span: F.struct(F.array_position(order, span["kind"]).alias("rank"), span["start"].alias("start"), span.alias("span")),
        )
    )
    return found.select(
        "doc_id",
        *[_number_of(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.transform(both, lambda ranked: ranked["span"])).alias("spans"),
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf, root and proof of each document, and whether a copy of it still passes verification."""
    return verified_documents(_table(spark, folder, "documents"))


def verified_documents(documents: DataFrame) -> DataFrame:
    """Check a copy of each document against the manifest of all.

    As an audit of the check itself, A-Z are lowered in the copies of a third of all documents. Those
    whose text that changes must fail, and all others pass.
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaf = digest_of(*fields, F.col("text"))
    copy = F.when(altered, digest_of(*fields, lowered)).otherwise(leaf)
    manifest = build_manifest(documents, "lang", "doc_id", leaf, {"doc_id": F.col("doc_id"), "copy": copy})
    beside = F.array_join(F.transform("proof", lambda level: F.concat(level["left"], level["right"])), "")
    checked = proofs(manifest).withColumn("folded_root", folded(F.col("copy"), F.col("proof")))
    return checked.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(beside.cast("binary"), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item, by the words they share."""
    return ranked_search.search(ranked_search.build_index(_table(spark, folder, "documents")), _table(spark, folder, "benchmark"))


#: The notices whose places are counted; others only add labels.
COUNTED_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names in notices and identifier tags, and how free they leave it."""
    return licenses_of(_table(spark, folder, "documents"))


def licenses_of(documents: DataFrame) -> DataFrame:
    """Counted notices of each document, all licences found, and a score of how freely it may be used.

    The score is that of the least free notice or expression, and 1 without any.
    """
    counted = F.filter("notices", lambda notice: notice["phrase"].isin(*COUNTED_NOTICES))
    labels = F.concat("notices.label", F.flatten("expressions.labels"))
    return find_licenses(documents).select(
        "doc_id",
        "n_words",
        F.size(counted).cast("long").alias("n_base"),
        F.array_min(counted["start"]).alias("first_word"),
        F.array_max(counted["start"]).alias("last_word"),
        _sorted_list(counted["label"]).alias("base_labels"),
        _sorted_list(labels).alias("labels"),
        F.coalesce(F.array_min(F.concat("notices.freedom", "expressions.freedom")), F.lit(1.0)).alias("score"),
    )


def _sorted_list(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, with commas between them."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
