"""Pipeline stages from raw documents to a packing plan. Each takes the current documents and the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from fareground.llm import corpus
from fareground.llm.exact_dedup import drop_duplicates
from fareground.llm.mixing import fit_mixture
from fareground.llm.packing import split_examples, encode_examples, assign_sequences
from fareground.llm.simhash import drop_near_duplicates
from fareground.llm.tokenization import tokenizer_file
from fareground.llm.toxicity import drop_toxic


def filter_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``data_dir``."""
    return drop_toxic(docs, corpus.train_toxicity_model(spark, data_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents whose texts are identical apart from whitespace."""
    return drop_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per SimHash near-duplicate group."""
    return drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents to the target domain weights. Upsampling is disabled because it would reintroduce duplicates."""
    classifier = corpus.train_domain_classifier(spark, data_dir)
    return fit_mixture(docs, classifier, corpus.DOMAIN_WEIGHTS, max_rate=1.0).sample(
        docs
    )


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return one row per chunk, with its position in the document and packed sequence and its token ID checksum."""
    encoded = encode_examples(
        docs,
        tokenizer_file(corpus.PACKING_TOKENIZER, tokenizer_dir),
        corpus.PACKING_END_ID,
    )
    chunks = (
        split_examples(encoded, corpus.PACKING_LIMITS)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    packed = assign_sequences(chunks, corpus.PACKING_LIMITS)
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )
