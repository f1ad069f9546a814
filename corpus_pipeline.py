"""Clean a document corpus for training and encode it.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the
stage before it kept, and is written before the next one starts, so a restart or
a lost executor never goes back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.llm.common import staged, table
from sensorflow.llm.decontamination import keep_clean_documents
from sensorflow.llm.near_duplicates import keep_one_per_group
from sensorflow.llm.quality import keep_good_documents
from sensorflow.llm.site_lines import strip_boilerplate
from sensorflow.llm.tokens import encode_kept_documents

STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", strip_boilerplate),
    ("near-duplicate removal", keep_one_per_group),
    ("benchmark decontamination", keep_clean_documents),
    ("BPE encoding", encode_kept_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; return the encoded documents."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
