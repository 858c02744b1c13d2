"""From raw documents to training-ready piece ids, one stage after another.

``run`` applies the stages of ``STAGES`` in order.  Each takes the documents that its
predecessor kept; its result is written to the cluster's shared folder and read back, so
a stage starts from files and a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.llm.common import materialize, read_table
from rowtide.llm.mixing import mix_documents
from rowtide.llm.pieces import tokenize_documents
from rowtide.llm.quality import keep_good_documents
from rowtide.llm.repeats import remove_repeats
from rowtide.llm.simhash import keep_one_of_each_group

STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeats),
    ("source mix", mix_documents),
    ("pieces", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of the documents that pass all stages, mixed by source."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
