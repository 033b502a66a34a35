"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

A *window* is a fixed number of consecutive words. A word is removed if any window covering it is duplicated.
Duplicate passages are verified and compiled into Aho-Corasick automata, which then scan the documents to
locate every occurrence. The passages of a large corpus do not fit in a single automaton, and scanning all
text against every shard would take quadratic time, so the text is partitioned as follows:

1. A window's *anchor* is its n-gram with the minimum hash (winnowing; Schleimer et al., 2003). Identical
   windows have the same anchor and about ten adjacent windows share one, so counting anchors is cheap and
   has no false negatives.
2. The first document containing a repeated anchor is its *owner*. Adjacent windows with the same owner form
   a *segment* (or *stretch*), which is sent to the owner's shard to co-locate it with all its potential
   duplicates.
3. The segments of a *hot* owner (``is_crowded``), such as an owner of boilerplate, are instead salted across
   all shards. Their globally unique windows are identified by counting 128-bit digests across shards.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from fareground.frames import shuffle_partitions
from fareground.llm.batches import (
    concat_ranges,
    run_starts,
    split_batches,
    split_text_blocks,
    word_offsets,
)
from fareground.llm.rows import (
    ROW_KEY,
    keyed_texts,
    materialize_with_serial,
    with_group_aggregates,
)
from fareground.operators.joins import join_null_safe, lookup_join
from fareground.scratch import materialize

WINDOW_WORDS = 35
SHARD_WORDS = 1 << 17

_MULTIPLIER = 0x9E3779B97F4A7C15
_SEGMENT_BITS = 11
_MAX_HOT_ANCHORS = 20_000
_SPAN = pa.struct({"first": pa.int64(), "stop": pa.int64()})


def _anchor_runs(
    texts: list[bytes], window: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the text index and the ``anchor``, ``first`` and ``n_windows`` of each run of same-anchor windows."""
    hashes = [np.empty(0, np.uint64)]
    n_words = np.zeros(len(texts), np.int64)
    for text_index, text in enumerate(texts):
        for block in split_text_blocks(text):
            hashes.append(
                np.fromiter(map(xxhash.xxh3_64_intdigest, block.split()), np.uint64)
            )
            n_words[text_index] += len(hashes[-1])
    ngrams, width = np.concatenate(hashes), 1
    while 4 * width <= window:
        ngrams = (
            ngrams[:-width] * np.uint64(pow(_MULTIPLIER, width, 1 << 64))
            + ngrams[width:]
        )
        width *= 2
    # Pack the position into the low 32 bits so that the sliding minimum breaks ties by the leftmost n-gram.
    minima = ngrams >> 32 << 32 | np.arange(len(ngrams), dtype=np.uint64)
    covered = 1
    per_window = window - width + 1
    while step := min(covered, per_window - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    text_starts = np.cumsum(n_words) - n_words
    windows = concat_ranges(text_starts, np.maximum(n_words - window + 1, 0))
    anchor_positions = minima[windows].astype(np.uint32)
    starts = run_starts(anchor_positions)
    text_indices = np.searchsorted(text_starts, windows[starts], "right") - 1
    return text_indices, {
        "anchor": ngrams[anchor_positions[starts]].view(np.int64),
        "first": windows[starts] - text_starts[text_indices],
        "n_windows": np.diff(starts, append=len(windows)),
    }


def _take_row_keys(
    source: pa.RecordBatch | pa.Table, indices: Iterable[int]
) -> dict[str, pa.Array]:
    indices = pa.array(indices, pa.int64())
    return {name: source[name].take(indices) for name in ROW_KEY}


def _plan_segments(texts: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Build a ``plan`` that assigns word ranges to shards for each text that may contain duplicates."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_indices, runs = _anchor_runs(batch["text"].to_pylist(), window)
            yield pa.record_batch(_take_row_keys(batch, row_indices) | runs)

    schema = "doc_id long, text_hash long, anchor long, first long, n_windows long"
    runs = materialize(texts.mapInArrow(find_anchors, schema), "anchors")
    anchors = runs.groupBy("anchor").agg(
        F.count("*").alias("n_runs"), F.min("text_hash").alias("owner")
    )
    repeated_anchors = materialize(
        anchors.filter(col("n_runs") > 1), "recurring-anchors"
    )
    runs = lookup_join(runs, repeated_anchors, ["anchor"], "n_runs", _MAX_HOT_ANCHORS)
    runs = runs.groupBy(*ROW_KEY, "owner", "first", "n_windows").agg(
        (F.count("*") > 1).alias("is_repeated_row")
    )

    # Gaps and islands: the cumulative number of skipped windows is constant across contiguous runs.
    running_total = F.sum("n_windows").over(
        Window.partitionBy(*ROW_KEY, "owner").orderBy("first")
    )
    runs = runs.withColumn("left_out", col("first") + col("n_windows") - running_total)
    segments = runs.groupBy(
        *ROW_KEY,
        "owner",
        "is_repeated_row",
        "left_out",
        shiftright("first", _SEGMENT_BITS),
    )
    segments = segments.agg(
        F.min("first").alias("first"),
        (F.sum("n_windows") + window - 1).alias("n_words"),
    )
    segments = materialize_with_serial(
        segments.select(*ROW_KEY, "owner", "is_repeated_row", "first", "n_words"),
        "stretches",
    )

    n_words = segments.agg(F.sum("n_words")).first()[0] or 0
    n_shards = max(shuffle_partitions(texts), math.ceil(n_words / shard_words))
    segments = with_group_aggregates(
        segments, ["owner"], is_crowded=2 * F.sum("n_words") > shard_words
    )
    shard = pmod(
        xxhash64("owner", when(col("is_crowded"), col("serial"))), lit(n_shards)
    )
    plan_entry = struct(
        shard.alias("shard"), "is_crowded", "is_repeated_row", "first", "n_words"
    )
    return segments.groupBy(*ROW_KEY).agg(collect_list(plan_entry).alias("plan"))


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    previous = None
    for batch in split_batches(batches):
        row_indices, segments = [], []
        for row_index, row in enumerate(batch.to_pylist()):
            # The plan already flags duplicate rows, so skip consecutive copies to avoid overloading a shard.
            if row != previous:
                offsets, previous = word_offsets(row["text"]), row
                for entry in row["plan"]:
                    text = row["text"][
                        offsets[entry["first"]] : offsets[
                            entry["first"] + entry["n_words"]
                        ]
                    ]
                    row_indices.append(row_index)
                    segments.append(entry | {"text": text})
        if segments:
            columns = {
                name: [segment[name] for segment in segments] for name in segments[0]
            }
            yield pa.record_batch(_take_row_keys(batch, row_indices) | columns)


class _Windows:
    """The sliding windows of a table of segments, in order. Identical windows share a ``kind`` id."""

    def __init__(self, stretches: pa.Table, window: int):
        texts = [text.split() for text in stretches["text"].to_pylist()]
        n_words = np.array([len(words) for words in texts], np.int64)
        self._words = [word for words in texts for word in words]
        self._window = window
        self._starts = concat_ranges(np.cumsum(n_words) - n_words, n_words - window + 1)
        self.stretch = np.repeat(np.arange(len(texts)), n_words - window + 1)
        encoded = np.fromiter(
            map(defaultdict(count().__next__).__getitem__, self._words), np.int32
        ).tobytes()
        kind_ids = defaultdict(count().__next__)
        width = 4 * window
        self.kind = np.array(
            [
                kind_ids[encoded[pos : pos + width]]
                for pos in (4 * self._starts).tolist()
            ],
            np.int64,
        )
        self.n_alike = np.bincount(self.kind)[self.kind]
        self.is_crowded, is_repeated_row = (
            np.array(stretches[flag], bool)[self.stretch]
            for flag in ("is_crowded", "is_repeated_row")
        )
        self.recurs_here = (self.n_alike > 1) | is_repeated_row

    def text(self, first: int, last: int) -> bytes:
        """Return the text from the start of window ``first`` to the end of window ``last``."""
        return b" ".join(
            self._words[self._starts[first] : self._starts[last] + self._window]
        )

    def digests(self, indices: np.ndarray) -> list[bytes]:
        """Return 128-bit digests of the given windows for comparison across shards."""
        return [xxhash.xxh3_128_digest(self.text(i, i)) for i in indices.tolist()]

    def passages(self, is_repeated: np.ndarray) -> list[bytes]:
        """Return the distinct repeated passages, merging adjacent windows that always occur together."""
        same_segment = self.stretch[1:] == self.stretch[:-1]
        pairs = np.where(
            same_segment, self.kind[:-1] * len(self.kind) + self.kind[1:], -1
        )
        _, pair_ids, pair_counts = np.unique(
            pairs, return_inverse=True, return_counts=True
        )
        mergeable = same_segment & (
            pair_counts[pair_ids] == np.maximum(self.n_alike[:-1], self.n_alike[1:])
        )
        starts = np.flatnonzero(
            np.append(True, ~(mergeable & is_repeated[:-1] & is_repeated[1:]))
        )
        ends = np.append(starts[1:], len(is_repeated)) - 1
        distinct = np.unique(self.kind[starts], return_index=True)[1]
        return [
            self.text(starts[i], ends[i])
            for i in distinct[is_repeated[starts[distinct]]]
        ]


def _find_repeated_passages(stretches: DataFrame, window: int) -> DataFrame:
    """Return each ``shard``'s repeated ``passage`` texts. Each repeated window of a shard is in exactly one."""

    def count_hot_windows(shard: pa.Table) -> pa.Table:
        windows = _Windows(shard.filter(shard["is_crowded"]), window)
        distinct = np.unique(windows.kind, return_index=True)[1]
        digests = pa.array(windows.digests(distinct), pa.binary())
        shard_ids = pa.repeat(shard["shard"][0], len(distinct))
        return pa.table(
            {
                "digest": digests,
                "shard": shard_ids,
                "n": 1 + windows.recurs_here[distinct],
            }
        )

    def verify_passages(shard: pa.Table, singletons: pa.Table) -> pa.Table:
        windows = _Windows(shard, window)
        singleton_digests = set(singletons["digest"].to_pylist())
        is_repeated = windows.recurs_here.copy()
        unresolved = np.flatnonzero(windows.is_crowded & ~is_repeated)
        is_repeated[unresolved] = [
            digest not in singleton_digests for digest in windows.digests(unresolved)
        ]
        passages = pa.array(windows.passages(is_repeated), pa.binary())
        return pa.table(
            {"shard": pa.repeat(shard["shard"][0], len(passages)), "passage": passages}
        )

    shards = stretches.groupBy("shard")
    counts = shards.applyInArrow(
        count_hot_windows, "digest binary, shard long, n long"
    ).groupBy("digest")
    singletons = (
        counts.agg(F.min("shard").alias("shard"), F.sum("n").alias("n"))
        .filter(col("n") == 1)
        .drop("n")
    )
    return shards.cogroup(singletons.groupBy("shard")).applyInArrow(
        verify_passages, "shard long, passage binary"
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for first, stop in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((first, stop))
    return merged


def _locate_passages(stretches: pa.Table, passages: pa.Table) -> pa.Table:
    """Find passage spans in a shard using an Aho-Corasick automaton that encodes each word as one character."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    word_to_char = defaultdict(map(chr, count(1)).__next__)
    for passage in passages["passage"].to_pylist():
        automaton.add_word("".join(map(word_to_char.__getitem__, passage.split())))
    automaton.make_automaton()
    row_indices, spans = [], []
    for row_index, segment in enumerate(
        stretches.select(["first", "text"]).to_pylist() if len(automaton) else []
    ):
        encoded = "".join(
            [word_to_char.get(word, "\0") for word in segment["text"].split()]
        )
        matches = (
            (segment["first"] + last + 1, length)
            for last, length in automaton.iter(encoded)
        )
        matched_spans = _merge_spans((stop - length, stop) for stop, length in matches)
        row_indices += [row_index] * len(matched_spans)
        spans += matched_spans
    return pa.table(
        _take_row_keys(stretches, row_indices) | {"span": pa.array(spans, _SPAN)}
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(_SPAN),
    }
    for batch in split_batches(batches):
        rows = []
        for text, matches in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            offsets, spans = word_offsets(text), _merge_spans(
                (span["first"], span["stop"]) for span in matches or []
            )
            boundaries = [
                0,
                *(offsets[word_index] for span in spans for word_index in span),
                len(text),
            ]
            remaining_text = b"".join(
                text[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            )
            rows.append(
                (
                    remaining_text,
                    len(offsets) - 1,
                    sum(stop - first for first, stop in spans),
                    spans,
                )
            )
        yield pa.record_batch(
            [batch["doc_id"], *pa.array(rows, pa.struct(fields)).flatten()],
            ["doc_id", *fields],
        )


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the removed ``spans`` per row.

    Words are split on ASCII whitespace and compared without normalisation. A word and its trailing
    whitespace are removed if the word is part of ``window`` consecutive words that also occur at any other
    position in the input, whether in the same text or in another row, including a duplicate row. All
    occurrences are removed, even the first. Spans are zero-based word ranges with an exclusive ``stop``.
    Each shard holds about ``shard_words`` words.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    with_plan = join_null_safe(
        texts, _plan_segments(texts, window, shard_words), ROW_KEY
    )
    segment_schema = "shard long, is_crowded boolean, is_repeated_row boolean, first long, n_words long, text binary"
    segments = with_plan.mapInArrow(
        _extract_segments, f"doc_id long, text_hash long, {segment_schema}"
    )
    shards = segments.groupBy("shard").cogroup(
        _find_repeated_passages(segments, window).groupBy("shard")
    )
    span_type = "struct<first: long, stop: long>"
    matches = shards.applyInArrow(
        _locate_passages, f"doc_id long, text_hash long, span {span_type}"
    )
    with_spans = join_null_safe(
        texts,
        matches.groupBy(*ROW_KEY).agg(collect_set("span").alias("spans")),
        ROW_KEY,
        "left",
    )
    deduped = with_spans.mapInArrow(
        _remove_spans,
        f"doc_id long, text binary, n_words long, n_removed long, spans array<{span_type}>",
    )
    return deduped.withColumn("text", col("text").cast("string"))
