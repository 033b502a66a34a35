"""Encode texts as token ids, stored as little-endian unsigned 32-bit integers in a binary column."""

import os
import re
import string
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fareground.llm.batches import binary_array, to_byte_buffers

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 40 << 20

# Mask of UTF-8 leading bytes that cannot start a whitespace character.
_STARTS_WORD = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_WORD_BOUNDARY = re.compile(r"(?= \S)|(?<=[A-Za-z])(?=[.,])")
_PROBE_TEXT = "  It's one of the   best,\n\n 1 234 567 é \u0301 ΟΣ Σ ( a )\t. . 'll 語 e.g., in... the end.\n"

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" [{_LATIN_LETTERS}]+")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer's JSON file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def ids_to_bytes(*ids: int) -> bytes:
    """Serialize ``ids`` as little-endian unsigned 32-bit integers."""
    return np.array(ids, ID_TYPE).tobytes()


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalise and pre-tokenize ``text`` into the pieces passed to the tokenizer's model."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check that a probe text pre-tokenizes the same whole as word by word, and that no added token conflicts."""
    has_conflicts = any(
        token.lstrip
        or token.rstrip
        or token.content.isalpha()
        or re.search("[ .,]", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or has_conflicts:
        return False
    return _pre_tokenize(tokenizer, _PROBE_TEXT) == [
        piece
        for word in _WORD_BOUNDARY.split(_PROBE_TEXT)
        for piece in _pre_tokenize(tokenizer, word)
    ]


def _build_char_mapping(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Return a translation table that pre-tokenizes plain words, or None if it fails for any letter pair."""
    table = {
        ord(letter): "".join(_pre_tokenize(tokenizer, letter))
        for letter in _LATIN_LETTERS
    }
    table[ord(" ")] = "".join(_pre_tokenize(tokenizer, " a")).removesuffix(
        table[ord("a")]
    )
    probe = " " + "".join(
        left + right for left in _LATIN_LETTERS for right in _LATIN_LETTERS
    )
    return (
        table if _pre_tokenize(tokenizer, probe) == [probe.translate(table)] else None
    )


class Encoder:
    """A caching encoder that tokenizes only unseen words, giving the same ids as whole-text tokenization.

    Per-word caching is valid for tokenizers that never look across the space before a word or the comma or
    full stop after it, as is usual for BPE and WordPiece. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cache_bytes = cache_bytes
        self._cache = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()
        self.by_word = _supports_per_word_encoding(self.tokenizer)
        self._model, self._spelling = (
            self.tokenizer.model,
            self.by_word and _build_char_mapping(self.tokenizer),
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Encode each text without adding special tokens. Invalid UTF-8 is replaced with U+FFFD."""
        return self._encode_words(texts) if self.by_word else self._encode_whole(texts)

    def _ids(self, text: str) -> list[int]:
        # Fast path for plain words: normalisation and pre-tokenization cost several times as much as the model.
        if self._spelling and _PLAIN_WORD.fullmatch(text):
            return [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        ids, offsets = array("I"), [0]
        for text in texts.to_numpy(zero_copy_only=False):
            ids.extend(self._ids(text.decode(errors="replace")))
            offsets.append(len(ids))
        return binary_array(
            np.array(ids, ID_TYPE), np.array(offsets) * ID_TYPE.itemsize
        )

    def _encode_words(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[
            spaces[_STARTS_WORD[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        ] = True
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(binary_array(data, boundaries))
        ids, word_offsets = to_byte_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return binary_array(
            ids, word_offsets[np.searchsorted(boundaries, text_offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        indices = pc.index_in(self._cache["word"], words)
        hits = self._cache.filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        uncached_words = words.take(miss_indices)
        misses = pa.table(
            {"word": uncached_words, "ids": self._encode_whole(uncached_words)}
        )
        self._cache = pa.concat_tables(
            [self._cache if self._cache.nbytes < self._cache_bytes else hits, misses]
        )
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_tables([hits, misses])["ids"].combine_chunks().take(order)


def shared_encoder(spark: SparkSession, tokenizer_path: str) -> Callable[[], Encoder]:
    """Return a getter for a per-process ``Encoder``. Only the driver needs the tokenizer file."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        state = broadcast.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]

    return get_encoder
