"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

Each stage reads what its predecessor stored, so a lost executor or a stopped run
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rawzone.llm import leaks, near_copies, packing, passages, quality
from rawzone.llm.tables import read_table, save


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject poor documents and take boilerplate lines out of the others."""
    return quality.keep_good_documents(docs)


def near_copy_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each family of near copies."""
    return near_copies.keep_one_of_each(docs)


def passage_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each passage that several documents share in one of them."""
    return passages.cut_repeated_passages(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the folder's ``benchmark`` table."""
    return leaks.drop_leaked_documents(docs, read_table(spark, sf_dir, "benchmark"))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_copy_removal),
    ("substring dedup", passage_removal),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
