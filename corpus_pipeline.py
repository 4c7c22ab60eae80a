"""The corpus pipeline: from raw documents to the token ids of a training mix.

Every stage reads what the one before it wrote. Quality rules drop poor
documents, near copies are reduced to one each, personal data is replaced by
pseudonyms, sources are mixed to their weights, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.common import documents, stored
from panelforge.llm.mixing import mix_documents
from panelforge.llm.piece_encoding import default_model, encode_documents
from panelforge.llm.pseudonyms import hide_personal_data
from panelforge.llm.quality_rules import keep_good_documents
from panelforge.llm.simhash import keep_one_per_group


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return keep_good_documents(docs)


def near_copy_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one_per_group(docs)


def personal_data_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal values in the texts by pseudonyms."""
    return hide_personal_data(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mixes the sources to their weights; a document taken twice is there twice."""
    return mix_documents(docs)


def encoding_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document of the mix: ``doc_id``, ``lang``, ``source``, ``n_tokens``, ``ids``."""
    encoded, name = encode_documents(docs.select("doc_id", "lang", "source", "text"), default_model())
    ids = F.col(name)["ids"]
    return encoded.select("doc_id", "lang", "source", F.size(ids).cast("long").alias("n_tokens"), ids.alias("ids"))


STAGES = [
    ("quality rules", quality_stage),
    ("near copies", near_copy_stage),
    ("personal data", personal_data_stage),
    ("source mix", mixing_stage),
    ("token ids", encoding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``, each to the stored result of the one before."""
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES):
            docs = stored(docs)
    return docs
