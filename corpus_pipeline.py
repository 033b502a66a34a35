"""Build a training sequence plan from raw documents: filter, deduplicate, mix and pack.

Every stage except the last preserves the document schema. Null text is treated as empty, deduplication
keeps one of any identical rows, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from fareground.llm import stages
from fareground.llm.corpus import read_documents
from fareground.scratch import materialize

STAGES = [
    ("toxicity", stages.filter_toxic),
    ("exact_dedup", stages.dedup_exact),
    ("simhash_near_dedup", stages.dedup_near),
    ("mixing", stages.mix_domains),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
