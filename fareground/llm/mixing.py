"""Mixing a corpus to target weights when documents belong to domains only with some probability.

A document with t tokens, posterior p and rate r is expected to give r * t * p[k] tokens to domain k. The
rates minimise the squared gaps between those totals and their targets, each relative to the domain's size,
within 0 and a greatest rate. Every step of projected gradient descent is one aggregation over a narrow table,
of which only a few sums per domain come back. Everything is built-in expressions.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from fareground.llm.domains import DomainClassifier
from fareground.llm.rows import ROW_KEY, row_key
from fareground.operators.joins import join_null_safe, with_join_hint
from fareground.scratch import materialize

# A step of 1 never raises the loss. Longer ones are tried in the same pass, and the best is taken.
_STEP_SIZES = (1.0, 2.0, 4.0, 16.0, 64.0)
_CHECKPOINT_INTERVAL = 8
# The descent has settled when a step takes less than this share off the loss.
_MIN_IMPROVEMENT = 1e-3
# Part of a domain lies in documents that mostly belong elsewhere, so not all of it can be used.
_USABLE_SHARE = 0.9

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """The tokens that each domain has, should give and is expected to give, and the fitted ``rates``.

    ``rates`` has the columns of ``DomainClassifier.posteriors`` and ``rate``.
    """

    available: dict[str, float]
    targets: dict[str, float]
    expected: dict[str, float]
    rates: DataFrame

    def draw(self, seed: int = 0) -> DataFrame:
        """``rates`` with ``copies``: the rate rounded up or down by a hash, so that it is right on average."""
        chance = shiftrightunsigned(xxhash64(*ROW_KEY, lit(seed)), 32) / float(1 << 32)
        return self.rates.withColumn("copies", floor(col("rate") + chance).cast("int"))

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Each row of the fitted documents as often as ``draw`` says. Repeats of a row are drawn alike."""
        exceptions = materialize(
            self.draw(seed).filter(col("copies") != 1).select(*ROW_KEY, "copies"),
            "copies",
        )
        keyed = docs.select(struct("*").alias("row"), *row_key())
        marked = join_null_safe(
            keyed, with_join_hint(exceptions, "broadcast"), ROW_KEY, "left"
        )
        repeats = array_repeat(lit(0), coalesce("copies", lit(1)))
        return marked.select("row", explode(repeats)).select("row.*")


def target_shares(
    available: Mapping[str, float], weights: Mapping[str, float]
) -> dict[str, float]:
    """Domains without a weight keep their share of the tokens; the others, if present, divide the rest."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights cannot be negative")
    natural = {
        domain: tokens / (sum(available.values()) or 1.0)
        for domain, tokens in available.items()
    }
    weighted = {
        domain: weights[domain]
        for domain, share in natural.items()
        if domain in weights and share > 0
    }
    scale = sum(natural[domain] for domain in weighted) / (
        sum(weighted.values()) or 1.0
    )
    return natural | {domain: weight * scale for domain, weight in weighted.items()}


def _expected_domain_tokens(
    rows: DataFrame, rates: Sequence[Column], n_domains: int
) -> list[list[float]]:
    """The expected tokens of each domain under each of several ``rates``, from one pass."""
    tried = rows.select(
        "n_rows",
        "n_tokens",
        "posterior",
        posexplode(array(*rates)).alias("trial", "tried"),
    )
    tokens = col("tried") * col("n_rows") * col("n_tokens")
    sums = [F.sum(tokens * col("posterior")[at]) for at in range(n_domains)]
    found = dict(tried.groupBy("trial").agg(array(*sums)).collect())
    return [found.get(trial, [0.0] * n_domains) for trial in range(len(rates))]


def _optimize_rates(
    rows: DataFrame,
    sizes: list[float],
    targets: list[float],
    max_rate: float,
    tolerance: float,
) -> tuple[DataFrame, list[float]]:
    """``rows`` with their ``rate``, and the expected totals. The start is one rate for all."""

    def gaps(totals: list[float]) -> list[float]:
        return [
            (total - target) / (size or 1.0)
            for total, target, size in zip(totals, targets, sizes)
        ]

    def loss(totals: list[float]) -> float:
        return sum(gap * gap * size for gap, size in zip(gaps(totals), sizes))

    uniform = min(sum(targets) / sum(sizes) if any(sizes) else 1.0, max_rate)
    rows, totals = rows.withColumn("rate", lit(float(uniform))), [
        uniform * size for size in sizes
    ]
    for step in count(1):
        if all(
            abs(total - target) <= tolerance * sum(targets)
            for total, target in zip(totals, targets)
        ):
            break
        rows = rows.withColumn(
            "slope",
            sum(col("posterior")[at] * gap for at, gap in enumerate(gaps(totals))),
        )
        moved = [col("rate") - size * col("slope") for size in _STEP_SIZES]
        projected = [
            least(greatest(rate, lit(0.0)), lit(float(max_rate))) for rate in moved
        ]
        rate, reached = min(
            zip(projected, _expected_domain_tokens(rows, projected, len(sizes))),
            key=lambda one: loss(one[1]),
        )
        has_settled = loss(reached) >= (1 - _MIN_IMPROVEMENT) * loss(totals)
        rows, totals = rows.withColumn("rate", rate).drop("slope"), reached
        if has_settled:
            _LOG.warning(
                "The rates cannot meet the targets %s; the closest totals are %s",
                targets,
                totals,
            )
            break
        if step % _CHECKPOINT_INTERVAL == 0:
            rows = materialize(rows, "rates")
    return rows, totals


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    max_rate: float = 4.0,
    total_tokens: float | None = None,
    tolerance: float = 1e-3,
) -> Mixture:
    """Fit a rate for every document, until each domain is within ``tolerance`` of the total from its target.

    Tokens are words, and ``weights`` are read as by ``target_shares``. The total is by default that of the
    corpus, or less if the scarcest domain could not fill its share at ``max_rate``. Targets out of reach give
    the least-squares fit and a warning. Without any token or any known domain, every rate is 1.
    """
    rows = materialize(classifier.posteriors(docs), "posteriors")
    domains = classifier.domains
    available = dict(
        zip(domains, _expected_domain_tokens(rows, [lit(1.0)], len(domains))[0])
    )
    shares = target_shares(available, weights)
    corpus_tokens = sum(available.values())
    if total_tokens is None:
        short = [
            name
            for name in domains
            if (shares[name] - tolerance) * corpus_tokens > available[name]
        ]
        ceilings = [
            _USABLE_SHARE * max_rate * available[name] / shares[name] for name in short
        ]
        total_tokens = min([corpus_tokens, *ceilings])
    targets = {domain: shares[domain] * total_tokens for domain in domains}
    rates, totals = _optimize_rates(
        rows, list(available.values()), list(targets.values()), max_rate, tolerance
    )
    return Mixture(available, targets, dict(zip(domains, totals)), rates)
