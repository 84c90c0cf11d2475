"""Tokenize full texts using a vocabulary file from the ``tokenizers`` library.

Most BPE vocabularies never merge a word with the whitespace or punctuation that follows it. A
text's token ids are then the concatenation of its words' ids, so a worker can tokenize each
distinct word once and cache the result.
"""

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trackloom.llm.batches import split_texts, text_bytes, text_slices

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

# A batch of tokenized documents: (doc ids, concatenated token ids, document offsets).
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]
EncodeFn = Callable[[Iterator[pa.RecordBatch]], Iterator[EncodedBatch]]

# The cache grows by one Arrow chunk per text slice to avoid copying existing entries.
_CACHE_BYTES = 48 << 20
_CACHE_CHUNKS = 256

_ID_LIST_TYPE = pa.large_list(pa.uint32())

# Small enough for each call's encodings to fit in the CPU cache.
_WORDS_PER_CALL = 256

# For words made of these letters, normalizers and pre-tokenizers only map individual characters.
_LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"

# If tokenizing this text word by word changes its ids, fall back to tokenizing full texts.
_PROBE_TEXT = "It's 1999 , of McCoy  café!\n\n  In e.g. the\t end.\nSo, it-is: ÀÉß ΟΔΟΣ 中文 \xa0 é 's "


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition and its end-of-document token id."""

    definition: str
    end_id: int = 0
    special_tokens_as_text: bool = False

    @classmethod
    def load(cls, file_name: str, folder: str | None = None, **options) -> "Vocabulary":
        """Load a vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        The tokenizer never adds special tokens. One that appears literally in a text is encoded
        as its special id, unless ``special_tokens_as_text`` is set.
        """
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), **options)

    def for_tasks(self, spark: SparkSession) -> EncodeFn:
        """Return a function that tasks use to encode batches of ``doc_id`` and non-null ``text``.

        The definition is broadcast, so executors do not need the file. Workers reuse the broadcast
        value across tasks, which also preserves the encoder and its word cache.
        """
        broadcast_state = spark.sparkContext.broadcast({"fields": vars(self)})

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
            state = broadcast_state.value
            for batch in batches:
                if "encoder" not in state:
                    state["encoder"] = Encoder(Vocabulary(**state["fields"]))
                for rows in text_slices(batch["text"]):
                    yield batch["doc_id"][rows], *state["encoder"].encode(
                        batch["text"][rows]
                    )

        return encode


class Encoder:
    """A tokenizer with a bounded cache of token ids per word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._end_id = vocabulary.end_id
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = vocabulary.special_tokens_as_text
        self._known_words = pa.chunked_array([], pa.large_string())
        self._known_ids = pa.chunked_array([], _ID_LIST_TYPE)
        chars = re.findall(f"[ {_LATIN_LETTERS}]", "".join(map(chr, range(256))))
        self._spelling = {ord(char): self._respelled(char) for char in chars}
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT, *(f"a {token} b" for token in added_tokens)])
        self._is_word_local = self._by_word(probe) == self._one_by_one(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return their concatenated token ids and offsets.

        Each text is terminated with the end-of-document token.
        """
        ids = self._by_word(texts) if self._is_word_local else self._one_by_one(texts)
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], self._end_id)
        return terminated_ids.astype(TOKEN_DTYPE, copy=False), offsets + np.arange(
            len(offsets)
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        words = split_texts(data, offsets, _find_word_boundaries(data))
        ids = self._look_up(words.distinct).take(words.codes)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(words.text_bounds), ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._known_words, words)
        cache_hits = match_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        is_latin = pc.match_substring_regex(
            words.take(cache_misses), f"^ ?[{_LATIN_LETTERS}]+$"
        )
        cache_misses = cache_misses[
            pc.array_sort_indices(is_latin, order="descending").to_numpy()
        ]
        new_words = words.take(cache_misses)
        latin_words = new_words[: is_latin.true_count]
        other_words = new_words[is_latin.true_count :]
        new_ids = pa.concat_arrays(
            [self._by_model(latin_words), self._one_by_one(other_words)]
        )
        ids = pa.concat_arrays(
            [*self._known_ids.filter(match_indices.is_valid()).chunks, new_ids]
        )
        # Frequent words appear early, so nothing is evicted once the cache is full.
        cache_arrays = [self._known_words, self._known_ids, new_words, new_ids]
        fits_in_cache = sum(array.nbytes for array in cache_arrays) <= _CACHE_BYTES
        if (
            len(new_words)
            and fits_in_cache
            and self._known_words.num_chunks < _CACHE_CHUNKS
        ):
            self._known_words = pa.chunked_array([*self._known_words.chunks, new_words])
            self._known_ids = pa.chunked_array([*self._known_ids.chunks, new_ids])
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _by_model(self, latin_words: pa.Array) -> pa.Array:
        """Normalize words in bulk and call the tokenizer model directly, at a third of the cost."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        normalized = "\n".join(latin_words.to_pylist()).translate(self._spelling)
        for word in normalized.split("\n")[: len(latin_words)]:
            ids += [token.id for token in tokenize(word)]
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(
            np.array(offsets), np.array(ids, np.uint32)
        )

    def _respelled(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        pieces = (
            [(text, None)]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(text)
        )
        return "".join(piece for piece, _ in pieces)

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(chunks)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 split offsets where whitespace follows a word or punctuation follows a letter.

    Only visible ASCII and U+00C0 to U+07FF can end a word, since neither range contains whitespace.
    Apostrophes stay attached to their word. A single newline is split on both sides.
    """
    candidates = np.flatnonzero(data[2:-1] < ord("0")) + 2
    byte = data[candidates]
    prev_byte = data[candidates - 1]
    lead_byte = data[candidates - 2]
    next_byte = data[candidates + 1]
    follows_word = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    follows_letter = (prev_byte | 0x20 >= ord("a")) & (prev_byte | 0x20 <= ord("z"))
    ends_word = ((byte == ord(" ")) | (byte == ord("\n"))) & follows_word
    is_punctuation = (byte > 0x20) & (byte != ord("'")) & follows_letter
    is_single_newline = (
        ends_word & (byte == ord("\n")) & (next_byte > 0x20) & (next_byte < 0x7F)
    )
    return np.concatenate(
        [candidates[ends_word | is_punctuation], candidates[is_single_newline] + 1]
    )
