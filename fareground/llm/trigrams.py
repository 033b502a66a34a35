"""An inverted index of trigrams, which tells where a regular expression cannot match.

The approach is that of Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three
bytes of the lower-cased text. A posting is a 64-bit mask over a block of neighbouring document ids, so
posting lists are intersected and united by bitwise operations, block by block, and a trigram that every
document holds is no hot key. Indexing and searching are built-in expressions throughout.
"""

import re
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    substring,
    try_element_at,
    xxhash64,
)

from fareground.frames import pushdown_barrier
from fareground.llm.rows import doc_id, text_or_empty

# Beyond these, listing what a part of a pattern can match costs more than it saves.
_MAX_STRINGS = 16
_MAX_CLASS = 8

_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class Query:
    """All of ``parts``, or with ``any_of`` at least one. Without parts it holds for every text."""

    parts: frozenset["Query | str"] = frozenset()
    any_of: bool = False

    def trigrams(self) -> set[str]:
        """The trigrams that the query asks about."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def mask(self, postings_of: Callable[[str], Column]) -> Column:
        """The documents of a block that meet a query with parts, from the masks of its trigrams."""
        masks = [
            postings_of(part) if isinstance(part, str) else part.mask(postings_of)
            for part in self.parts
        ]
        return reduce(
            lambda one, other: (
                one.bitwiseOR(other) if self.any_of else one.bitwiseAND(other)
            ),
            masks,
        )


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(frozenset(query for query in queries if query.parts))


def _any_of(queries: Collection[Query]) -> Query:
    return (
        Query(frozenset(queries), any_of=True)
        if all(query.parts for query in queries)
        else Query()
    )


def _contains_any_query(strings: Iterable[str]) -> Query:
    return _any_of(
        [
            Query(frozenset(string[at : at + 3] for at in range(len(string) - 2)))
            for string in strings
        ]
    )


def _cross_concat(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_STRINGS:
        return None
    return {head + tail for head in heads for tail in tails}


def _bounded_union(
    options: Sequence[set[str] | None], limit: int = _MAX_STRINGS
) -> set[str] | None:
    united = None if None in options else set().union(*options)
    return united if united and len(united) <= limit else None


def _exact_strings(nodes: Iterable[tuple]) -> set[str] | None:
    """Everything that a sequence of pattern nodes can match, in lower case; None unless few and ASCII."""
    return reduce(_cross_concat, (_node_exact_strings(*node) for node in nodes), {""})


def _node_exact_strings(kind: int, value: object) -> set[str] | None:
    match kind:
        case syntax.LITERAL if value < 128:
            return {chr(value).lower()}
        case syntax.RANGE if value[1] < 128:
            return {chr(code).lower() for code in range(value[0], value[1] + 1)}
        case syntax.IN:
            return _bounded_union(
                [_node_exact_strings(*member) for member in value], _MAX_CLASS
            )
        case syntax.BRANCH:
            return _bounded_union([_exact_strings(option) for option in value[1]])
        case syntax.SUBPATTERN:
            return _exact_strings(value[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT if value[1] <= _MAX_STRINGS:
            return _bounded_union(
                [
                    _exact_strings([*value[2]] * times)
                    for times in range(value[0], value[1] + 1)
                ]
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return None


def _required_trigrams(nodes: Iterable[tuple]) -> Query:
    required, run = [], {""}
    for kind, value in nodes:
        options = _node_exact_strings(kind, value)
        if longer := _cross_concat(run, options):
            run = longer
            continue
        required.append(_contains_any_query(run))
        run = options or {""}
        if options is None and kind is syntax.BRANCH:
            required.append(
                _any_of([_required_trigrams(option) for option in value[1]])
            )
        elif options is None and kind is syntax.SUBPATTERN:
            required.append(_required_trigrams(value[-1]))
        elif options is None and kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT):
            required.append(_required_trigrams([*value[2]] * min(value[0], 3)))
    return _all_of([*required, _contains_any_query(run)])


def trigram_query(pattern: str) -> Query:
    """A condition that every text with a match meets. The pattern must mean the same in Java and Python."""
    return _required_trigrams(syntax.parse(pattern, re.ASCII))


def posting_position() -> list[Column]:
    """A document's ``block`` and its ``bit`` there. Rows that share a place only add to each other's candidates."""
    slot = coalesce(doc_id(), xxhash64(text_or_empty()))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), slot.bitwiseAND(63).cast("int")
    )
    return [shiftright(slot, 6).alias("block"), bit.alias("bit")]


def build_postings(docs: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """The index: ``trigram``, ``block`` and the ``mask`` of its documents that hold the trigram.

    A full index can be stored and serves any later pattern. ``only`` restricts it to some trigrams.
    """

    def windows(column: str, size: int, step: int) -> tuple[Column, Column]:
        starts = sequence(lit(1), greatest(length(column) - 2, lit(1)), lit(step))
        return explode(starts), substring(column, col("at"), lit(size))

    rows = docs.select(
        *posting_position(), lower(text_or_empty()).cast("binary").alias("bytes")
    )
    # A long text is first cut into overlapping pieces, so that its positions need no huge array.
    for size, step in (_CHUNK_BYTES + 2, _CHUNK_BYTES), (3, 1):
        at, window = windows("bytes", size, step)
        rows = (
            pushdown_barrier(rows)
            .withColumn("at", at)
            .select("block", "bit", window.alias("bytes"))
        )
    wanted = (
        length("bytes") == 3
        if only is None
        else col("bytes").cast("string").isin(sorted(only))
    )
    return (
        rows.filter(wanted)
        .groupBy(col("bytes").alias("trigram"), "block")
        .agg(bit_or("bit").alias("mask"))
    )


def search_postings(postings: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Each ``block`` with a candidate, and as ``masks`` its documents that meet each of ``queries``."""

    def postings_of(trigram: str) -> Column:
        return coalesce(try_element_at("lists", lit(trigram)), lit(0).cast("long"))

    trigram = col("trigram").cast("string")
    asked = postings.filter(
        trigram.isin(sorted(set().union(*(query.trigrams() for query in queries))))
    )
    blocks = asked.groupBy("block").agg(
        map_from_entries(collect_list(struct(trigram, "mask"))).alias("lists")
    )
    candidates = blocks.select(
        "block", array(*[query.mask(postings_of) for query in queries]).alias("masks")
    )
    return candidates.filter(exists("masks", lambda mask: mask != 0))
