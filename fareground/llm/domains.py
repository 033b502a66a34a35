"""Soft domain classification with naive Bayes over hashed words, using only built-in expressions."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    transform,
    when,
)

from fareground.frames import collect_bounded, pushdown_barrier
from fareground.llm.expressions import let
from fareground.llm.rows import ROW_KEY, keyed_texts, text_or_empty
from fareground.scratch import materialize

# Bound the size of the broadcast model: one row per bucket, with one value per domain.
N_BUCKETS = 1 << 16
MAX_DOMAINS = 64

EVIDENCE_WORDS = 16

_SMOOTHING = 0.5
_CHUNK_CHARACTERS = 1 << 16


def _words(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``word``, flagging each text's first row with ``is_first``.

    A chunk with no words produces a row with a null ``word``.
    """
    # Split long texts into chunks at whitespace first, to avoid building one huge array of words.
    split_text = regexp_extract_all(
        "text", lit(rf"(?s).{{1,{_CHUNK_CHARACTERS}}}+\S*+"), 0
    )
    chunks = when(octet_length("text") > _CHUNK_CHARACTERS, split_text).otherwise(
        array("text")
    )
    other_cols = texts.drop("text").columns
    words = regexp_extract_all("piece", lit(r"\S+"), 0)
    exploded = pushdown_barrier(texts).select(
        *other_cols, posexplode(chunks).alias("piece_no", "piece")
    )
    exploded = exploded.select(
        *other_cols, "piece_no", posexplode_outer(words).alias("at", "word")
    )
    return exploded.select(
        *other_cols, "word", (greatest("piece_no", "at") == 0).alias("is_first")
    )


def _word_bucket() -> Column:
    return when(isnotnull("word"), pmod(F.hash("word"), lit(N_BUCKETS))).alias("bucket")


def _softmax(scores: Column) -> Column:
    def normalize(exp_scores: Column) -> Column:
        total = aggregate(exp_scores, lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: transform(exp_scores, lambda x: x / denominator)
        )

    return let(
        let(
            array_max(scores),
            lambda maximum: transform(scores, lambda x: exp(x - maximum)),
        ),
        normalize,
    )


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model holding the sorted ``domains``, their log priors and ``log_likelihoods`` per ``bucket``."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame) -> "DomainClassifier":
        """Fit on the word counts of a DataFrame with ``text`` and ``domain``, ignoring rows with a null domain."""
        labelled = labelled.select("text", col("domain").cast("string")).filter(
            isnotnull("domain")
        )
        n_texts = dict(
            sorted(
                collect_bounded(
                    labelled.groupBy("domain").count(), MAX_DOMAINS, "domains"
                )
            )
        )
        domain_index = (
            array_position(lit(list(n_texts)).cast("array<string>"), col("domain")) - 1
        )
        words = _words(
            labelled.withColumns({"text": text_or_empty(), "domain": domain_index})
        )
        domain_counts = [count_if(col("domain") == i) for i in range(len(n_texts))]
        counts = words.groupBy(_word_bucket()).agg(
            array(*domain_counts).cast("array<long>").alias("counts")
        )
        counts = materialize(counts, "domain-words")
        n_buckets, *totals = counts.agg(
            count("*"), *[F.sum(col("counts")[i]) for i in range(len(n_texts))]
        ).first()
        log_likelihoods = [
            log(
                (col("counts")[i] + _SMOOTHING) / (total + _SMOOTHING * (n_buckets + 1))
            )
            for i, total in enumerate(totals)
        ]
        weights = counts.select(
            "bucket",
            array(*log_likelihoods).cast("array<double>").alias("log_likelihoods"),
        )
        return cls(
            tuple(n_texts),
            tuple(math.log(n / sum(n_texts.values())) for n in n_texts.values()),
            weights,
        )

    def posteriors(
        self, docs: DataFrame, evidence_words: int = EVIDENCE_WORDS
    ) -> DataFrame:
        """Return ``n_rows``, ``n_tokens`` (word count) and each domain's ``posterior`` per ``ROW_KEY``.

        Words are not independent, so plain naive Bayes is overconfident on nearly every text. The mean per-word
        log-likelihood is therefore weighted as at most ``evidence_words`` words. Texts with no words get the priors.
        """
        words = _words(keyed_texts(docs)).select(*ROW_KEY, "is_first", _word_bucket())
        weighted_words = words.join(broadcast(self.weights), "bucket", "left")
        evidence = [
            coalesce(F.sum(col("log_likelihoods")[i]), lit(0.0))
            for i in range(len(self.domains))
        ]
        doc_totals = weighted_words.groupBy(*ROW_KEY).agg(
            count_if("is_first").alias("n_rows"),
            expr("count(bucket) div count_if(is_first)").alias("n_tokens"),
            array(*evidence).cast("array<double>").alias("evidence"),
        )
        scale = (
            evidence_words / greatest("n_tokens", lit(evidence_words)) / col("n_rows")
        )
        scores = [
            log_prior + scale * col("evidence")[i]
            for i, log_prior in enumerate(self.log_priors)
        ]
        posterior = let(array(*scores).cast("array<double>"), _softmax)
        return doc_totals.select(
            *ROW_KEY, "n_rows", "n_tokens", posterior.alias("posterior")
        )
