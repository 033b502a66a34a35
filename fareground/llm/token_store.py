"""On-disk storage for token ids, compressed per document with a shared Zstandard dictionary.

A store is a directory containing:

* ``shards/*.bin``: one Zstandard frame per document, in ascending ``doc_id`` order. A frame holds
  little-endian ids, 16-bit if the vocabulary fits and 32-bit otherwise.
* ``index``: each document's shard, frame byte range and token offset within the shard.
* ``manifest``: each shard's file name, global token offset and dictionary hash.
* ``dictionary``: the dictionary, its SHA-256 and the id width. It is written last.

The dictionary supplies the compression context that short documents lack, so frames can be small and any
document can be fetched with one range read. Each task attempt writes a uniquely named file and only files
listed in the manifest are read, so failed and retried tasks are safe.
"""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, substring, xxhash64

from fareground.frames import create_local_df
from fareground.llm.batches import SLICE_BYTES, run_starts, split_batches
from fareground.llm.rows import ROW_KEY, sample_by_hash, keyed_texts
from fareground.llm.tokenization import ID_TYPE, ids_to_bytes, shared_encoder
from fareground.operators.joins import with_join_hint
from fareground.sources.filesystem import entry_names, qualified_uri
from fareground.sources.tables import stage, write_parquet

_INDEX_SCHEMA = "doc_id long, shard int, byte_offset long, n_bytes long, shard_start long, n_tokens long"
_MANIFEST_SCHEMA = "shard int, file string, first_token long, dictionary_sha256 string"
_DICTIONARY_SCHEMA = "dictionary binary, sha256 string, id_width int"

# Sample only text prefixes: a dictionary stops helping once a frame has built up its own history.
_SAMPLE_CHARACTERS = 2048


def _serialize(ids: pa.Array, end_id: int, id_width: int) -> list[bytes]:
    suffix = ids_to_bytes(end_id)
    return [
        np.frombuffer(encoded + suffix, ID_TYPE).astype(f"<u{id_width}").tobytes()
        for encoded in ids.to_pylist()
    ]


def _sample_texts(texts: DataFrame, n: int) -> pa.Array:
    prefixes = texts.withColumn(
        "text", substring("text", 1, _SAMPLE_CHARACTERS).cast("binary")
    )
    return pa.array(
        [
            bytes(row.text)
            for row in sample_by_hash(prefixes, xxhash64(*ROW_KEY), n).collect()
        ],
        pa.binary(),
    )


def train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    """Train a dictionary of at most ``size`` bytes, falling back to the raw samples if there are too few."""
    try:
        return zstandard.train_dictionary(
            size, samples, k=64, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # The leading zeros prevent the content from being parsed as a trained dictionary's header.
        return (bytes(8) + b"".join(samples))[:size]


@dataclass(frozen=True)
class TokenStore:
    """A token store at a ``path`` accessible to both Spark and PyArrow."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        dictionary_bytes: int = 64 << 10,
        sample_documents: int = 1000,
        level: int = 3,
    ) -> "TokenStore":
        """Tokenize each text in full, append ``end_id`` and write the ids to a new path.

        The dictionary is trained on the prefixes of at most ``sample_documents`` texts. A null or empty
        text is stored as just ``end_id``. Rows with a null ``doc_id`` sort first, and rows that share a
        ``doc_id`` are all stored, ordered by text hash. Each sorted partition is written as one shard.
        """
        if entry_names(self.spark, self.path):
            raise FileExistsError(f"{self.path} already exists")
        texts = keyed_texts(docs)
        get_encoder = shared_encoder(self.spark, tokenizer_path)
        id_width = (
            2
            if max(end_id, *get_encoder().tokenizer.get_vocab().values()) < 1 << 16
            else 4
        )
        samples = _serialize(
            get_encoder()(_sample_texts(texts, sample_documents)), end_id, id_width
        )
        dictionary = train_dictionary(samples, dictionary_bytes, level)
        shards_uri = qualified_uri(self.spark, f"{self.path}/shards")

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_batch = next(batches, None)
            if first_batch is None:
                return
            shard = TaskContext.get().partitionId()
            file_name = f"{shard:06d}-{uuid.uuid4().hex}.bin"
            fs, root = FileSystem.from_uri(shards_uri)
            fs.create_dir(root)
            zstd_dict = zstandard.ZstdCompressionDict(dictionary)
            compressor = zstandard.ZstdCompressor(
                level, zstd_dict, write_checksum=True, write_dict_id=False
            )
            token_offset = 0
            with fs.open_output_stream(f"{root}/{file_name}", compression=None) as file:
                for batch in split_batches(chain([first_batch], batches)):
                    arrays = _serialize(get_encoder()(batch["text"]), end_id, id_width)
                    frames = [compressor.compress(array) for array in arrays]
                    n_bytes = np.array([len(frame) for frame in frames])
                    n_tokens = np.array([len(array) // id_width for array in arrays])
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"],
                            "shard": np.full(len(frames), shard, np.int32),
                            "byte_offset": file.tell() + np.cumsum(n_bytes) - n_bytes,
                            "n_bytes": n_bytes,
                            "shard_start": token_offset
                            + np.cumsum(n_tokens)
                            - n_tokens,
                            "n_tokens": n_tokens,
                            "file": pa.repeat(file_name, len(frames)),
                        }
                    )
                    file.write(b"".join(frames))
                    token_offset += n_tokens.sum()

        # Salt with the input partition id so that heavily duplicated rows can span several partitions.
        partitioned = texts.withColumn("task", spark_partition_id()).repartitionByRange(
            *ROW_KEY, "task"
        )
        sorted_texts = partitioned.sortWithinPartitions(*ROW_KEY).select(
            "doc_id", col("text").cast("binary")
        )
        index = stage(
            sorted_texts.mapInArrow(write_shard, f"{_INDEX_SCHEMA}, file string"),
            f"{self.path}/index",
        )
        self._seal(index, dictionary, id_width)
        return self

    def _seal(self, index: DataFrame, dictionary: bytes, id_width: int) -> None:
        digest = hashlib.sha256(dictionary).hexdigest()
        shards = index.groupBy("shard", "file").agg(F.sum("n_tokens").alias("n_tokens"))
        # An unpartitioned window is safe here: there is only one row per file.
        first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        manifest = shards.withColumns(
            {"first_token": first_token, "dictionary_sha256": lit(digest)}
        )
        write_parquet(manifest, f"{self.path}/manifest")
        dictionary_df = create_local_df(
            self.spark, [(dictionary, digest, id_width)], _DICTIONARY_SCHEMA
        )
        write_parquet(dictionary_df.coalesce(1), f"{self.path}/dictionary")

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def read(self, where: Column | None = None) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (its global token offset) and 32-bit ``ids``.

        If ``where``, a predicate on ``doc_id``, is given, only the frames of matching documents are read.
        Reading fails if a frame is corrupt or a shard was written with a different dictionary.
        """
        dictionary, _, id_width = self._table("dictionary", _DICTIONARY_SCHEMA).first()
        digest = hashlib.sha256(dictionary).hexdigest()
        shards_uri = qualified_uri(self.spark, f"{self.path}/shards")
        manifest = self._table("manifest", _MANIFEST_SCHEMA)
        if not manifest.filter(col("dictionary_sha256") != digest).isEmpty():
            raise ValueError(
                f"The shards of {self.path} were written with another dictionary"
            )

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(shards_uri)
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(bytes(dictionary))
            )
            for run in chain.from_iterable(map(_coalesce_frame_reads, batches)):
                sizes = run["n_bytes"].to_pylist()
                with fs.open_input_file(f"{root}/{run['file'][0]}") as file:
                    frames = pa.BufferReader(
                        file.read_at(sum(sizes), run["byte_offset"][0].as_py())
                    )
                arrays = (decompressor.decompress(frames.read(size)) for size in sizes)
                ids = [
                    np.frombuffer(array, f"<u{id_width}").astype(ID_TYPE).tobytes()
                    for array in arrays
                ]
                yield run.select(["doc_id", "start"]).append_column(
                    "ids", pa.array(ids, pa.binary())
                )

        index = self._table("index", _INDEX_SCHEMA).filter(
            lit(True) if where is None else where
        )
        entries = index.join(
            with_join_hint(manifest.drop("dictionary_sha256"), "broadcast"), "shard"
        )
        entries = entries.withColumn("start", col("first_token") + col("shard_start"))
        sorted_entries = entries.sortWithinPartitions("shard", "byte_offset")
        return sorted_entries.mapInArrow(
            read_frames, "doc_id long, start long, ids binary"
        )


def _coalesce_frame_reads(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index entries into contiguous runs that each take one moderately sized range read."""
    shard, offset, size, start = (
        entries[name].to_numpy()
        for name in ("shard", "byte_offset", "n_bytes", "start")
    )
    bytes_skipped = offset - (np.cumsum(size) - size)
    slice_id = start * ID_TYPE.itemsize // SLICE_BYTES
    boundaries = np.unique(
        np.concatenate(
            [run_starts(values) for values in (shard, bytes_skipped, slice_id)]
        )
    )
    for first, stop in zip(boundaries, [*boundaries[1:], len(entries)]):
        yield entries[first:stop]
