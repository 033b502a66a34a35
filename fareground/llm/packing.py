"""Pack examples into training sequences under three capacity constraints.

Each sequence has a limit on tokens, on segments (attention masks have a per-segment cost) and on tokens that
contribute to the loss (which balances the gradient across sequences of instruction data). This is vector bin
packing, solved with the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).
The steps are ``encode_examples``, ``split_examples``, ``assign_sequences`` and ``assemble_sequences``.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fareground.llm.batches import split_batches
from fareground.llm.rows import doc_id, materialize_with_serial, text_or_empty
from fareground.llm.tokenization import ID_TYPE, ids_to_bytes, shared_encoder

_ID_BYTES = ID_TYPE.itemsize


@dataclass(frozen=True)
class Limits:
    """Capacity limits for a single sequence."""

    tokens: int
    segments: int
    loss_tokens: int

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1 or self.loss_tokens > self.tokens:
            raise ValueError("Limits must be positive, and loss_tokens at most tokens")


def encode_examples(
    examples: DataFrame, tokenizer_path: str, end_id: int, prompt: str | None = None
) -> DataFrame:
    """Tokenize each row and return its ``doc_id``, ``ids`` and ``prompt_tokens``.

    ``ids`` concatenates the tokens of the ``prompt`` column (excluded from the loss), the tokens of ``text``
    and ``end_id``. Nulls are treated as empty text, so every example contains at least ``end_id``.
    """
    encoder = shared_encoder(examples.sparkSession, tokenizer_path)
    end_bytes = ids_to_bytes(end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(split_batches(batches, "prompt")):
            prompts = encoder()(batch["prompt"])
            responses = encoder()(batch["text"])
            ids = pc.binary_join_element_wise(prompts, responses, end_bytes, b"")
            prompt_tokens = pc.divide(
                pc.binary_length(prompts).cast(pa.int64()), _ID_BYTES
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "prompt_tokens": prompt_tokens}
            )

    text_columns = {
        "prompt": text_or_empty(prompt) if prompt else lit(""),
        "text": text_or_empty(),
    }
    texts = examples.select(
        doc_id(),
        *[column.cast("binary").alias(name) for name, column in text_columns.items()]
    )
    return texts.mapInArrow(encode, "doc_id long, ids binary, prompt_tokens long")


def split_examples(encoded_df: DataFrame, limits: Limits) -> DataFrame:
    """Split oversized examples into the fewest segments that fit the limits, leaving other examples intact.

    Returns ``doc_id``, ``doc_tokens`` and each segment's ``start``, ``length``, ``ids`` and ``loss_tokens``.
    Loss tokens are always at the end of a segment.
    """
    prompt_tokens = col("prompt_tokens")
    doc_tokens = col("doc_tokens")
    # Prompt-only segments come first, then one mixed prompt/response segment, then response-only segments.
    n_prompt_only = floor(prompt_tokens / limits.tokens)
    mixed_end = least(
        (n_prompt_only + 1) * limits.tokens,
        prompt_tokens + limits.loss_tokens,
        doc_tokens,
    )
    last_index = n_prompt_only + ceil((doc_tokens - mixed_end) / limits.loss_tokens)

    def segment_start(index: Column) -> Column:
        response_only_start = least(
            mixed_end + (index - n_prompt_only - 1) * limits.loss_tokens, doc_tokens
        )
        return when(index <= n_prompt_only, index * limits.tokens).otherwise(
            response_only_start
        )

    with_length_df = encoded_df.withColumn(
        "doc_tokens", (length("ids") / _ID_BYTES).cast("long")
    )
    segments = with_length_df.withColumn(
        "number", explode(sequence(lit(0), last_index))
    )
    start = segment_start(col("number"))
    stop = segment_start(col("number") + 1)
    return segments.select(
        "doc_id",
        "doc_tokens",
        start.alias("start"),
        (stop - start).alias("length"),
        substring(
            "ids",
            (start * _ID_BYTES + 1).cast("int"),
            ((stop - start) * _ID_BYTES).cast("int"),
        ).alias("ids"),
        (greatest(stop, prompt_tokens) - greatest(start, prompt_tokens)).alias(
            "loss_tokens"
        ),
    )


def pack_vectors(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins and return each item's bin and its offset along the bin's first dimension.

    Bins are filled one at a time. Among the items that fit, the one whose demand has the largest dot product
    with the remaining capacity is chosen next, taking the first on a tie. Dimensions are weighted by scarcity.
    """
    if (demands > capacity).any():
        raise ValueError("An item is larger than a bin")
    unique_demands, item_groups, pending_counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    queue = np.argsort(item_groups.ravel(), kind="stable")
    heads = np.cumsum(pending_counts) - pending_counts
    scarcity = demands.sum(axis=0) / capacity
    weighted_demands = unique_demands * (scarcity / capacity**2)
    demands_by_dim = np.ascontiguousarray(unique_demands.T)
    bins = np.empty(len(demands), np.int64)
    offsets = np.empty(len(demands), np.int64)
    current_bin, free_capacity = 0, capacity
    for _ in range(len(demands)):
        fits = (pending_counts > 0) & (demands_by_dim <= free_capacity[:, None]).all(
            axis=0
        )
        if not fits.any():
            current_bin = current_bin + 1
            free_capacity = capacity
            fits = pending_counts > 0
        group = np.where(fits, weighted_demands @ free_capacity, -1.0).argmax()
        item = queue[heads[group]]
        bins[item], offsets[item] = current_bin, capacity[0] - free_capacity[0]
        free_capacity = free_capacity - unique_demands[group]
        heads[group] += 1
        pending_counts[group] -= 1
    return bins, offsets


def assign_sequences(
    segments: DataFrame, limits: Limits, pool_size: int = 4096
) -> DataFrame:
    """Add each segment's ``sequence_id`` and ``offset``. Segments in a sequence are contiguous from offset 0.

    Only ``length`` and ``loss_tokens`` are used. Other columns pass through the shuffle, so drop unneeded ones
    first. Segments are hash-partitioned evenly into pools of about ``pool_size``, regardless of source or id,
    and each pool is packed independently. Sequence ids are unique but not consecutive. Duplicate rows are
    packed once per occurrence.
    """
    segments = segments.drop("sequence_id", "offset")
    numbered_df = materialize_with_serial(
        segments.select(struct("*").alias("piece")), "pieces"
    )
    n_pools = max(1, math.ceil(numbered_df.count() / pool_size))
    capacity = np.array(astuple(limits))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool_segments = pool.sort_by("serial")["piece"]
        tokens, loss_tokens = (
            pc.struct_field(pool_segments, name).to_numpy()
            for name in ("length", "loss_tokens")
        )
        bins, offsets = pack_vectors(
            np.column_stack([tokens, np.ones_like(tokens), loss_tokens]), capacity
        )
        return pa.table(
            {
                "piece": pool_segments,
                "sequence_id": bins * n_pools + pool["pool"][0].as_py(),
                "offset": offsets,
            }
        )

    schema = (
        StructType([numbered_df.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    pools = numbered_df.withColumn(
        "pool", pmod(xxhash64("serial"), lit(n_pools))
    ).groupBy("pool")
    return pools.applyInArrow(pack_pool, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    assigned_df: DataFrame, limits: Limits, pad_id: int
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and ordered ``segments``."""
    segment_fields = ["offset", "doc_id", "start", "length", "loss_tokens"]
    sequences = assigned_df.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(*segment_fields, "ids"))).alias("all")
    )
    ids = aggregate("all", lit(b""), lambda acc, segment: concat(acc, segment["ids"]))
    return sequences.select(
        "sequence_id",
        rpad(ids, limits.tokens * _ID_BYTES, lit(ids_to_bytes(pad_id))).alias("ids"),
        transform("all", lambda segment: segment.dropFields("ids")).alias("segments"),
    )
