"""Exact deduplication of texts, ignoring ASCII whitespace.

A text's fingerprint is its length and its polynomial hash in ``_BASE``. Since h(ab) = h(a) * base^|b| + h(b),
the chunks of a large document can be hashed by different tasks, and chunk boundaries do not affect the result.
Fingerprints only identify candidates: texts that share one are then compared chunk by chunk, so a hash
collision adds work but never drops a distinct document.
"""

from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
)

from fareground.llm.batches import bytes_udf
from fareground.llm.expressions import let
from fareground.llm.rows import (
    ROW_KEY,
    apply_dedup_decisions,
    keyed_texts,
    row_key,
    materialize_with_serial,
    text_or_empty,
    with_group_aggregates,
)
from fareground.operators.joins import join_null_safe, with_join_hint
from fareground.scratch import materialize

CHUNK_BYTES = 1 << 16
MODULUS = (1 << 61) - 1

_BASE = 0x1D8E4E27C47D124F
_WHITE_SPACE = " \t\n\v\f\r"
# Powers are split at this bit so that the sum over a chunk of up to 2 ** 24 bytes fits in 64 bits.
_LOW_BITS = 31


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    for char in _WHITE_SPACE:
        text = replace(text, lit(char))
    return text


def _explode_chunks(text: Column, chunk_bytes: int) -> Column:
    """Explode text into rows of ``chunk_no`` and binary ``chunk``. Empty text produces one empty chunk."""

    def split_chunks(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data), lit(1)), lit(chunk_bytes))
        return transform(starts, lambda start: substring(data, start, lit(chunk_bytes)))

    return posexplode(let(text.cast("binary"), split_chunks)).alias("chunk_no", "chunk")


def _chunk_hasher(chunk_bytes: int, modulus: int) -> Callable[[Column], Column]:
    """Build a UDF returning a chunk's ``hash``, ``length`` and ``shift`` (base ** length), ignoring whitespace."""

    def make_hasher() -> Callable[[pa.Array], pa.Array]:
        powers = list(
            accumulate(
                range(chunk_bytes), lambda power, _: power * _BASE % modulus, initial=1
            )
        )
        powers_desc = np.array(powers[::-1])
        split_powers = np.stack(
            [powers_desc >> _LOW_BITS, powers_desc & (1 << _LOW_BITS) - 1]
        )

        def hash_chunk(chunk: bytes) -> dict[str, int]:
            data = np.frombuffer(chunk.translate(None, _WHITE_SPACE.encode()), np.uint8)
            high, low = (split_powers[:, len(powers) - len(data) :] @ data).tolist()
            return {
                "hash": ((high << _LOW_BITS) + low) % modulus,
                "length": len(data),
                "shift": powers[len(data)],
            }

        return lambda chunks: pa.array(
            [hash_chunk(chunk) for chunk in chunks.to_pylist()]
        )

    return bytes_udf(make_hasher, "hash long, length long, shift long")


def with_fingerprint(
    texts: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Replace ``text`` with the ``hash`` and ``length`` of its normalized bytes. Requires the ``ROW_KEY`` columns."""
    if not (0 < chunk_bytes <= 1 << 24 and 1 < modulus <= MODULUS):
        raise ValueError("chunk_bytes or modulus is out of range")
    other_cols = texts.drop("text").columns
    hash_chunk = _chunk_hasher(chunk_bytes, modulus)

    def combine_hashes(acc: Column, part: Column) -> Column:
        value = (
            acc["hash"].cast("decimal(19)") * part["shift"].cast("decimal(19)")
            + part["hash"]
        ) % modulus
        return struct(
            value.cast("long").alias("hash"),
            (acc["length"] + part["length"]).alias("length"),
        )

    is_short = octet_length("text") <= chunk_bytes
    short_df = texts.filter(is_short).withColumn("whole", hash_chunk(col("text")))
    chunks = texts.filter(~is_short).select(
        *other_cols, _explode_chunks(col("text"), chunk_bytes)
    )
    hashed_chunks = chunks.repartition(*ROW_KEY, "chunk_no").withColumn(
        "part", hash_chunk(col("chunk"))
    )
    hashes_by_doc = hashed_chunks.groupBy(*other_cols).agg(
        sort_array(collect_set(struct("chunk_no", "part")))["part"].alias("parts"),
        count_if(col("chunk_no") == 0).alias("n_rows"),
    )
    empty_fingerprint = struct(
        *[lit(0).cast("long").alias(name) for name in ("hash", "length")]
    )
    long_df = hashes_by_doc.withColumn(
        "whole", aggregate("parts", empty_fingerprint, combine_hashes)
    )
    long_df = long_df.withColumn("repeat", explode(sequence(lit(1), "n_rows")))
    return short_df.select(*other_cols, "whole.hash", "whole.length").union(
        long_df.select(*other_cols, "whole.*")
    )


def _find_hash_collisions(
    docs: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame | None:
    """Find texts that share a fingerprint but differ in content, or return None if there are none.

    The distinct versions of each chunk are numbered. Identical chunks are deduplicated map-side, so heavy
    duplication does not cause skew. A text's ``variant`` lists the chunks that differ from the first version.
    """
    chunk_key = ["hash", "length", "chunk_no"]
    candidates = materialize(
        candidates.select(*ROW_KEY, "hash", "length").distinct(), "suspects"
    )
    texts = join_null_safe(
        keyed_texts(docs), with_join_hint(candidates, "broadcast"), ROW_KEY
    )
    chunks = texts.select(
        *candidates.columns,
        _explode_chunks(remove_whitespace(col("text")), chunk_bytes),
    )
    version = row_number().over(Window.partitionBy(*chunk_key).orderBy("chunk"))
    versions = (
        chunks.select(*chunk_key, "chunk").distinct().withColumn("version", version)
    )
    mismatched_chunks = materialize(
        versions.filter(col("version") > 1), "deviant-chunks"
    )
    if mismatched_chunks.isEmpty():
        return None
    variant = to_json(sort_array(collect_set(array("chunk_no", "version"))))
    return (
        chunks.join(mismatched_chunks, [*chunk_key, "chunk"])
        .groupBy(*ROW_KEY)
        .agg(variant.alias("variant"))
    )


def find_duplicate_groups(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    modulus: int = MODULUS,
    **extra_cols: Column,
) -> DataFrame:
    """Return ``ROW_KEY``, ``keep_id``, ``group_size`` and ``kept`` for every row, followed by ``extra_cols``.

    Exactly one row per group is kept: the one with the most code points, with ties broken by lowest ``doc_id``
    (nulls last), then lowest text hash. Null, empty and whitespace-only texts form one group. ``extra_cols``
    are expressions over ``docs`` that are passed through to the result, saving the caller a join.
    """

    def assign_groups(df: DataFrame, *keys: str) -> DataFrame:
        rank = struct(
            (-col("n_chars")).alias("brevity"),
            isnull("doc_id").alias("no_id"),
            *ROW_KEY,
            "serial",
        )
        ranked = with_group_aggregates(
            df, keys, first=F.min(rank), group_size=count("*")
        )
        decision_cols = {
            "keep_id": col("first.doc_id"),
            "kept": col("first.serial") == col("serial"),
        }
        return materialize(
            ranked.withColumns(decision_cols).drop("first"), "duplicate-groups"
        )

    aliases = {name: f"carried_{i}" for i, name in enumerate(extra_cols)}
    extras = [expr.alias(aliases[name]) for name, expr in extra_cols.items()]
    texts = docs.select(
        *row_key(),
        length(text_or_empty()).alias("n_chars"),
        *extras,
        text_or_empty().alias("text"),
    )
    hashed = materialize_with_serial(
        with_fingerprint(texts, chunk_bytes, modulus), "fingerprints"
    )
    groups = assign_groups(hashed, "hash", "length")
    variants = _find_hash_collisions(
        docs, groups.filter(col("group_size") > 1), chunk_bytes
    )
    if variants is not None:
        resolved = join_null_safe(
            hashed, materialize(variants, "variants"), ROW_KEY, "left"
        ).fillna({"variant": ""})
        groups = assign_groups(resolved, "hash", "length", "variant")
    return groups.select(
        *ROW_KEY,
        "keep_id",
        "group_size",
        "kept",
        *[col(aliases[c]).alias(c) for c in aliases],
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents, keeping the row that ``find_duplicate_groups`` selects from each group."""
    return apply_dedup_decisions(docs, find_duplicate_groups(docs))
