"""Encode full texts as token IDs using a `tokenizers` vocabulary file."""

import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, normalizers
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

# Storage dtype for token IDs in binary columns.
ID_TYPE = np.dtype("<u4")

# Larger batches have a higher share of duplicate words, which are encoded only once.
BATCH_BYTES = 6 << 20

# Size limit for each worker's cache of words and their token IDs.
_MAX_CACHE_BYTES = 48 << 20

_TEXTS_PER_CALL = 64
_WORDS_PER_TEXT = 256
_SPACING_PROBE = " One  word,\tand\r\n\nthe\x0b\x0cnext 1 2. "
_FORM_PROBE = "The, HTML. Über; straße: It! d? McCoy café,"
_PLAIN_PROBE = "a the unthinkingly straße déjà así señor ÿ"

# Lowercase Latin letters, which are unchanged by lowercasing and Unicode composition.
_PLAIN_LETTERS = "a-zß-öø-ÿ"
_PLAIN_WORD = f"^[{_PLAIN_LETTERS}]+$"

# Letters with optional trailing punctuation. The last letter is restricted because some, such as İ,
# end in a combining accent when lowercased, which would be tokenized together with the punctuation.
_TRAILING_PUNCTUATION = ".,;:!?"
_WORD_FORM = rf"^\pL*[A-Z{_PLAIN_LETTERS}][{_TRAILING_PUNCTUATION}]?$"


class Encoder:
    """Encodes each text to the same token IDs as the underlying tokenizer, followed by `end_id`.

    If the tokenizer ignores whitespace between words, texts can be encoded word by word. Each
    distinct word is then tokenized only once, which is several times faster. If it also ignores
    case and splits off punctuation, variants such as `Word` and `word,` share a cache entry.
    """

    def __init__(self, definition: str, end_id: int):
        self._definition = definition
        self._end = np.array(end_id, ID_TYPE).tobytes()
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token IDs as packed `ID_TYPE` bytes."""
        # Release buffers from earlier batches that Arrow's memory pool would otherwise retain.
        pa.default_memory_pool().release_unused()
        if self._splits_at_spaces:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            dict_encoded = words.values.dictionary_encode()
            encode = self._encode_forms if self._shares_stems else self._encode_words
            word_encodings = encode(dict_encoded.dictionary).take(dict_encoded.indices)
            ids = pc.binary_join(
                pa.ListArray.from_arrays(words.offsets, word_encodings), b""
            )
        else:
            ids = _ask(self._tokenizer, texts.to_pylist())
        return pc.binary_join_element_wise(ids, self._end, b"")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, but the library defaults to one thread per host core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_at_spaces(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join([_SPACING_PROBE, *(token.content for token in added_tokens)])
        text_encoding, *word_encodings = _ask(
            self._tokenizer, [probe, *probe.split()]
        ).to_pylist()
        return text_encoding == b"".join(word_encodings)

    @cached_property
    def _has_added_words(self) -> bool:
        """Whether any added token could match inside a word."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return any(
            token.content.strip(_TRAILING_PUNCTUATION).isalpha()
            for token in added_tokens
        )

    @cached_property
    def _shares_stems(self) -> bool:
        forms = _FORM_PROBE.split()
        ids_match = self._encode_forms(pa.array(forms)).equals(
            _ask(self._tokenizer, forms)
        )
        return ids_match and not self._has_added_words

    @cached_property
    def _plain_tokenizer(self) -> Tokenizer:
        """Tokenizer for lowercase Latin words that skips costly preprocessing when it is a no-op."""
        minimal = Tokenizer(self._tokenizer.model)
        minimal.normalizer = normalizers.ByteLevel()
        minimal.pre_tokenizer = CharDelimiterSplit(
            minimal.normalizer.normalize_str(" ")
        )
        ids_match = _ask(minimal, [_PLAIN_PROBE]).equals(
            _ask(self._tokenizer, [_PLAIN_PROBE])
        )
        return minimal if ids_match and not self._has_added_words else self._tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray | None:
        """Boolean mask of end-of-word token IDs, or None if any byte lacks an end-of-word token."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        if not suffix or any(
            byte + suffix not in vocabulary for byte in ByteLevel.alphabet()
        ):
            return None
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return mask

    def _ask_at_once(self, tokenizer: Tokenizer, words: list[str]) -> pa.Array:
        """Encode alphabetic words as one string to reduce overhead, then split the IDs by word.

        Splitting requires exactly one end-of-word token per word; otherwise, encode each separately.
        """
        if self._ends_word is not None:
            ids = _ask(tokenizer, [" ".join(words)])[0].as_buffer()
            ends = np.flatnonzero(self._ends_word[np.frombuffer(ids, ID_TYPE)]) + 1
            if len(ends) == len(words):
                offsets = pa.py_buffer(
                    ID_TYPE.itemsize * np.append(0, ends).astype(np.int32)
                )
                return pa.Array.from_buffers(
                    pa.binary(), len(words), [None, offsets, ids]
                )
        return _ask(tokenizer, words)

    def _ask_in_parts(
        self, tokenizer: Tokenizer, words: list[str]
    ) -> Iterator[pa.Array]:
        for start in range(0, len(words), _WORDS_PER_TEXT):
            yield self._ask_at_once(tokenizer, words[start : start + _WORDS_PER_TEXT])

    def _encode_forms(self, words: pa.Array) -> pa.Array:
        """Encode words by concatenating the IDs of their lowercase stems and trailing punctuation."""
        is_word_form = pc.match_substring_regex(words, _WORD_FORM)
        stems = pc.if_else(
            is_word_form,
            pc.ascii_lower(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)),
            words,
        )
        has_punctuation = pc.less(pc.binary_length(stems), pc.binary_length(words))
        punctuation = pc.if_else(
            has_punctuation, pc.binary_slice(words.view(pa.binary()), -1), b""
        )
        dict_encoded = pa.concat_arrays(
            [stems, punctuation.view(pa.string())]
        ).dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return token IDs for distinct words, caching new entries if they fit the size limit."""
        positions = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        uncached_words = words.take(misses)
        is_plain = np.asarray(pc.match_substring_regex(uncached_words, _PLAIN_WORD))
        is_alpha = np.asarray(pc.utf8_is_alpha(uncached_words))
        miss_groups = misses[is_plain], misses[is_alpha & ~is_plain], misses[~is_alpha]
        plain_words, alpha_words, other_words = (
            np.asarray(words.take(group)).tolist() for group in miss_groups
        )
        ids = pa.concat_arrays(
            [
                self._known_ids,
                *self._ask_in_parts(self._plain_tokenizer, plain_words),
                *self._ask_in_parts(self._tokenizer, alpha_words),
                _ask(self._tokenizer, other_words),
            ]
        )
        order = np.concatenate(miss_groups)
        new_words, cache_indices[order] = words.take(order), len(
            self._known_words
        ) + np.arange(len(order))
        if self._known_words.nbytes + new_words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)


def _ask(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    ids = []
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = texts[start : start + _TEXTS_PER_CALL]
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ids += [array("I", encoding.ids).tobytes() for encoding in encodings]
    return pa.array(ids, pa.binary())


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | Path, end_id: int
) -> Broadcast:
    """Broadcast an `Encoder` so that only the driver needs the vocabulary file."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    return spark.sparkContext.broadcast(Encoder(definition, end_id))
