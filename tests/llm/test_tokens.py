"""Test the encoder against full-text tokenization, and the token store with write/read round trips."""

import itertools
import zlib
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models

from fareground.llm import corpus, jobs
from fareground.llm.token_store import TokenStore
from fareground.llm.tokenization import Encoder, ids_to_bytes, tokenizer_file
from tests.llm.corpora import make_documents, read_texts
from tests.support import assert_same_rows, session_settings

FRAGMENTS = st.sampled_from(
    [*"  \n\t\x1c\x85  　́aZéß1.,'Σ語😀", "'s", "'ll", "<|endoftext|>", "word"]
)


@cache
def small_encoder(name):
    return Encoder(Path(tokenizer_file(name)).read_text(), cache_bytes=2000)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [corpus.STORE_TOKENIZER, corpus.PACKING_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(st.lists(FRAGMENTS).map("".join) | st.text(), max_size=5))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder = small_encoder(name)
    encoded = encoder(
        pa.array([b"before", *map(str.encode, texts)], pa.binary())[1:]
    ).to_pylist()
    assert encoder.by_word
    assert encoded == [
        ids_to_bytes(*reference_token_ids(encoder.tokenizer, text)) for text in texts
    ]


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces():
    encoder = Encoder(
        Tokenizer(models.BPE({"q": 0, " ": 1, "q ": 2}, [("q", " ")])).to_str()
    )
    assert encoder(pa.array([b"q q"])).to_pylist() == [ids_to_bytes(2, 0)]


def test_store_round_trips_token_ids_in_order(spark, corpus_dir, tmp_path):
    tokenizer = small_encoder(corpus.STORE_TOKENIZER).tokenizer
    tokenized_docs = [
        (doc_id, [*reference_token_ids(tokenizer, text), 1])
        for doc_id, text in read_texts(corpus_dir)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = jobs.store_tokens(
            spark, corpus_dir, str(tmp_path / "a store")
        ).collect()
    actual.sort(key=lambda row: row.start)
    expected = [
        (doc_id, len(token_ids), zlib.crc32(ids_to_bytes(*token_ids)))
        for doc_id, token_ids in tokenized_docs
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in actual], expected
    )
    assert [row.start for row in actual] == [
        0,
        *itertools.accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row.doc_id for row in actual[2:]),
    ]
    shards = list(tmp_path.glob("*/shards/*.bin"))
    assert len(shards) > 1 and sum(
        shard.stat().st_size for shard in shards
    ) < 1.5 * sum(row.n_tokens for row in actual)


def test_store_supports_random_access_and_detects_corruption(spark, tmp_path):
    def write_store(name, text):
        docs_df = make_documents(
            spark, [(doc_id, f"{text} {doc_id}") for doc_id in range(30)]
        )
        return TokenStore(spark, str(tmp_path / name)).write(
            docs_df, tokenizer_file(corpus.STORE_TOKENIZER), 70_000
        )

    store = write_store("store", "short text")
    tokenizer = small_encoder(corpus.STORE_TOKENIZER).tokenizer
    with pytest.raises(FileExistsError):
        write_store("store", "again")
    # Corrupt the last document's frame and simulate an orphaned shard from a failed task.
    last_shard = max(tmp_path.glob("store/shards/*.bin"))
    last_shard.write_bytes(last_shard.read_bytes()[:-4] + b"oops")
    last_shard.with_name("000000-lost.bin").write_bytes(b"half a frame")
    actual = store.read(col("doc_id").isin(3, 5, 28)).select("doc_id", "ids").collect()
    assert dict(actual) == {
        n: ids_to_bytes(*reference_token_ids(tokenizer, f"short text {n}"), 70_000)
        for n in (3, 5, 28)
    }
    with pytest.raises(PythonException, match="ZstdError"):
        store.read().collect()

    write_store("other", "other words")
    (dict_path,), (other_dict_path,) = (
        tmp_path.glob(f"{name}/dictionary/*.parquet") for name in ("store", "other")
    )
    for template in "{}", ".{}.crc":
        dict_path.with_name(template.format(dict_path.name)).write_bytes(
            other_dict_path.with_name(
                template.format(other_dict_path.name)
            ).read_bytes()
        )
    with pytest.raises(ValueError, match="another dictionary"):
        store.read()
