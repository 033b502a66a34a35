"""Jobs that run each corpus operator on a data directory, reporting checksums instead of text and token ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    col,
    concat_ws,
    crc32,
    explode,
    flatten,
    format_string,
    get,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
    trim,
)

from fareground.llm import (
    corpus,
    exact_dedup,
    licence_scan,
    neighbours,
    secret_scan,
    simhash,
    stages,
    toxicity,
)
from fareground.llm.mixing import fit_mixture
from fareground.llm.rows import doc_id, text_or_empty
from fareground.llm.substring_dedup import WINDOW_WORDS, remove_repeated_substrings
from fareground.llm.token_store import TokenStore
from fareground.llm.tokenization import ID_TYPE, tokenizer_file
from fareground.scratch import new_scratch_path


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        corpus.read_documents(spark, data_dir), shingle_words, max_distance
    )
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "group_size", "kept")


def store_tokens(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to a compressed store, then read them back and summarise each document."""
    store = TokenStore(spark, store_path or new_scratch_path(spark, "tokens"))
    tokenizer = tokenizer_file(corpus.STORE_TOKENIZER, tokenizer_dir)
    stored_df = store.write(
        corpus.read_documents(spark, data_dir), tokenizer, corpus.STORE_END_ID
    ).read()
    n_tokens = (length("ids") / ID_TYPE.itemsize).cast("long")
    return stored_df.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    factor: float = 1.5,
    query_step: int = 100,
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is a multiple of the query step."""
    vectors = corpus.read_corpus_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors, new_scratch_path(spark, "trees"))
    neighbours_df = neighbours.search_index(
        index, vectors.filter(col("vec_id") % query_step == 0), k, factor
    )
    return neighbours_df.withColumnRenamed("distance", "score")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace."""
    digest = sha2(exact_dedup.remove_whitespace(text_or_empty()), 256)
    return exact_dedup.find_duplicate_groups(
        corpus.read_documents(spark, data_dir), text_sha256=digest
    ).drop("text_hash")


def domain_mix(
    spark: SparkSession, data_dir: str, max_rate: float = 4.0, seed: int = 0
) -> DataFrame:
    """Return each document's domain posteriors, sampling rate for the target mix and sampled copy count."""
    classifier = corpus.train_domain_classifier(spark, data_dir)
    mixture = fit_mixture(
        corpus.read_documents(spark, data_dir),
        classifier,
        corpus.DOMAIN_WEIGHTS,
        max_rate,
    )
    domains = lit(list(classifier.domains)).cast("array<string>")
    top_domain = get(
        domains, array_position("posterior", array_max("posterior")).cast("int") - 1
    )
    exploded_df = mixture.draw(seed).withColumn(
        "repeat", explode(sequence(lit(1), "n_rows"))
    )
    posteriors = to_json(map_from_arrays(domains, "posterior")).alias("posteriors")
    return exploded_df.select(
        "doc_id", "n_tokens", top_domain.alias("domain"), posteriors, "rate", "copies"
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, restriction score and the positions of its base-phrase notices."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*licence_scan.BASE_PHRASES)
    )
    scanned_df = licence_scan.scan_licences(
        corpus.read_documents(spark, data_dir)
    ).withColumn("base", base_notices)
    return scanned_df.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct(flatten("base.labels"))), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token training sequences and return the position of each segment."""
    return stages.pack_sequences(
        spark, corpus.read_documents(spark, data_dir), data_dir, tokenizer_dir
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a toxicity model without the held-out labels, optionally save it, and score every document."""
    model = corpus.train_toxicity_model(spark, data_dir)
    if model_path:
        toxicity.save_model(spark, model, model_path)
    score = toxicity.toxicity_score(model).alias("score")
    scored_df = corpus.read_documents(spark, data_dir).select(
        doc_id(), corpus.is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = WINDOW_WORDS
) -> DataFrame:
    """Count each document's words in repeated passages and return a checksum of the remaining text."""
    deduped_df = remove_repeated_substrings(
        corpus.read_documents(spark, data_dir), window
    )
    # The pattern skips single spaces, which are by far the most common case and need no replacement.
    normalized_text = trim(regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of credentials in each document, with counts and a checksum for the base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
