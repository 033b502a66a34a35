"""Finding credentials, with built-in expressions only.

Each rule's pattern yields a query for the trigram index, and the pattern itself runs only on the documents
that the index names. A rule without mandatory trigrams, such as a run of hex digits, runs on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from fareground.llm.expressions import running_totals
from fareground.llm.rows import doc_id, text_or_empty
from fareground.llm.trigrams import (
    build_postings,
    posting_position,
    search_postings,
    trigram_query,
)
from fareground.operators.joins import MAX_BROADCAST_TEXT_BYTES, with_join_hint
from fareground.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches of ``pattern`` are leftmost, do not overlap and must not be empty.

    The secret is ``group``, which has to end where the match ends. Matches whose secret has fewer than
    ``min_length`` characters are dropped afterwards. A span covers the secret alone, or with ``whole_match``
    also what leads up to it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Assigned passwords and keys, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented formats of further credentials.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("bearer", r"\bBearer ([A-Za-z0-9._~+/-]{20,}=*)", 1),
    Rule("url_password", r"://[^\s:/@]{1,64}:([^\s:/@]{3,128})(?=@)", 1),
)


def _match_spans(text: Column, rule: Rule, number: int) -> Column:
    """The ``start``, rule ``number`` and ``end`` of each secret. No function returns positions, so lengths add up."""
    gaps = split(text, rule.pattern)
    wholes, secrets = (
        regexp_extract_all(text, lit(rule.pattern), group) for group in (0, rule.group)
    )
    ends = running_totals(
        zip_with(gaps, wholes, lambda gap, whole: length(gap) + length(whole))
    )

    def span(match: Column) -> Column:
        start = match["end"] - length(match["whole" if rule.whole_match else "secret"])
        return struct(
            start.alias("start"), lit(number).alias("number"), match["end"].alias("end")
        )

    matches = arrays_zip(
        ends.alias("end"), wholes.alias("whole"), secrets.alias("secret")
    )
    return transform(
        F.filter(matches, lambda match: length(match["secret"]) >= rule.min_length),
        span,
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, postings: DataFrame | None = None
) -> DataFrame:
    """``doc_id``, ``text`` and the ``spans`` of the secrets of every row.

    A span has ``kind``, ``start`` and ``end``, in code points with the end excluded. Spans are in order of
    start, then of ``rules``; those of different kinds may overlap. ``postings`` is a stored full index of
    these documents; without it, one is built for the trigrams that the rules ask about.
    """
    queries = {
        rule: query for rule in rules if (query := trigram_query(rule.pattern)).parts
    }
    texts = docs.select(doc_id(), text_or_empty().alias("text"), *posting_position())
    if queries:
        if postings is None:
            postings = build_postings(
                docs, set().union(*(query.trigrams() for query in queries.values()))
            )
        candidates = materialize(
            search_postings(postings, list(queries.values())), "candidates"
        )
        max_blocks = MAX_BROADCAST_TEXT_BYTES // (8 * (len(queries) + 4))
        texts = texts.join(
            with_join_hint(candidates, "broadcast", max_blocks), "block", "left"
        )
    named = {
        rule: col("masks")[place].bitwiseAND(col("bit")) != 0
        for place, rule in enumerate(queries)
    }

    text = col("text")
    kinds = lit([rule.kind for rule in rules])
    verified = [
        when(
            named.get(rule, lit(True)),
            when(text.rlike(rule.pattern), _match_spans(text, rule, number)),
        )
        for number, rule in enumerate(rules)
    ]
    spans = transform(
        sort_array(flatten(array_compact(array(*verified)))),
        lambda one: struct(
            kinds[one["number"]].alias("kind"),
            one["start"].alias("start"),
            one["end"].alias("end"),
        ),
    )
    return texts.select("doc_id", "text", spans.alias("spans"))
