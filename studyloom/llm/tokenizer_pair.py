"""Encode texts with both a byte-level `tokenizers` vocabulary and a SentencePiece model."""

import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Size limit for each worker's cache of words and their token IDs.
_MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 256


class Vocabulary:
    """Base class that maps token IDs to bytes and encodes texts with a leading space.

    If `splits_at_spaces` is true, a space after a non-whitespace character always starts a new
    token, and the text on either side is tokenized independently.
    """

    def __init__(self, token_bytes: list[bytes], splits_at_spaces: bool):
        self.spellings = pa.array(token_bytes, pa.binary())
        self.splits_at_spaces = splits_at_spaces
        self.lengths = pc.binary_length(self.spellings).to_numpy()
        self.id_type = np.min_scalar_type(len(token_bytes))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return each text's token IDs by calling the underlying tokenizer directly."""
        lengths, ids = [0], [np.empty(0, self.id_type)]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            encoded = self._ask(texts[start : start + _WORDS_PER_CALL])
            lengths += map(len, encoded)
            ids.append(np.fromiter(chain.from_iterable(encoded), self.id_type))
        return pa.ListArray.from_arrays(
            np.cumsum(lengths, dtype=np.int32), np.concatenate(ids)
        )

    def _ask(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError


class _ByteLevelVocabulary(Vocabulary):
    def __init__(self, definition: str):
        # Spark allocates one core per task, but the library defaults to one thread per host core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        # Printable bytes map to themselves; the rest map to consecutive code points from 256.
        unprintable = sorted(set(range(256)).difference(map(ord, ByteLevel.alphabet())))
        byte_decoder = dict(enumerate(unprintable, 256))
        vocabulary = tokenizer.get_vocab()
        token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for piece, token_id in vocabulary.items():
            token_bytes[token_id] = piece.translate(byte_decoder).encode(
                "latin-1", "replace"
            )
        added_tokens = tokenizer.get_added_tokens_decoder()
        pre_tokenizer = tokenizer.pre_tokenizer
        for token_id, token in added_tokens.items():
            token_bytes[token_id] = token.content.encode()
        is_standard = tokenizer.normalizer is None and all(
            token.special for token in added_tokens.values()
        )
        splits_words = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        super().__init__(token_bytes, is_standard and splits_words)

    def _ask(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class _SentencePieceVocabulary(Vocabulary):
    def __init__(self, definition: bytes):
        self._model = model = SentencePieceProcessor(model_proto=definition)
        pieces = [
            model.id_to_piece(i).replace(_SPACE_MARK, " ") for i in range(len(model))
        ]
        token_bytes = [
            bytes.fromhex(piece[3:5]) if model.is_byte(token_id) else piece.encode()
            for token_id, piece in enumerate(pieces)
        ]
        super().__init__(
            token_bytes, not any(re.search("[^ ] ", piece) for piece in pieces)
        )

    def _ask(self, texts: list[str]) -> list[list[int]]:
        # Strip the leading space because SentencePiece adds its own.
        return self._model.encode([text[1:] for text in texts], num_threads=1)


class TokenizerPair:
    """Encodes texts with two tokenizers, prepending a space and adding no special tokens.

    Token IDs match each library's output exactly. If both vocabularies split at spaces, each
    distinct word is tokenized only once. Both files' contents are serialized with the instance,
    so the files are needed only on the machine that creates it.
    """

    def __init__(self, byte_level_path: str | Path, sentencepiece_path: str | Path):
        self._byte_level = Path(byte_level_path).read_text(encoding="utf-8")
        self._sentencepiece = Path(sentencepiece_path).read_bytes()

    def __getstate__(self) -> dict[str, str | bytes]:
        return {"_byte_level": self._byte_level, "_sentencepiece": self._sentencepiece}

    @cached_property
    def vocabularies(self) -> tuple[Vocabulary, Vocabulary]:
        """The byte-level and SentencePiece vocabularies, in that order."""
        return _ByteLevelVocabulary(self._byte_level), _SentencePieceVocabulary(
            self._sentencepiece
        )

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return token IDs per vocabulary. A text gets empty lists unless it round-trips in both."""
        # Release buffers from earlier batches that Arrow's memory pool would otherwise retain.
        pa.default_memory_pool().release_unused()
        prefixed = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        if all(vocabulary.splits_at_spaces for vocabulary in self.vocabularies):
            words, word_offsets = _split_words(prefixed)
        else:
            words = prefixed
            word_offsets = np.arange(len(prefixed) + 1)
        dict_encoded = words.dictionary_encode()
        word_encodings = self._encode_words(dict_encoded.dictionary)
        encoded = []
        is_valid = pc.not_equal(prefixed, " ")
        for vocabulary, id_lists in zip(self.vocabularies, word_encodings, strict=True):
            id_lists = id_lists.take(dict_encoded.indices)
            offsets = id_lists.offsets.take(word_offsets)
            encoded.append(pa.ListArray.from_arrays(offsets, id_lists.values))
            decoded = pa.ListArray.from_arrays(
                offsets, vocabulary.spellings.take(id_lists.values)
            )
            is_valid = pc.and_(
                is_valid, pc.equal(pc.binary_join(decoded, b""), prefixed)
            )
        if is_valid.false_count:
            return [
                pc.if_else(is_valid, id_lists, pa.scalar([], id_lists.type))
                for id_lists in encoded
            ]
        return encoded

    @cached_property
    def _known(self) -> pa.RecordBatch:
        return self._ask(pa.array([], pa.string()))

    def _ask(self, words: pa.Array) -> pa.RecordBatch:
        strings = np.asarray(words).tolist()
        encoded = (vocabulary.encode(strings) for vocabulary in self.vocabularies)
        return pa.record_batch([words, *encoded], ["word", "a", "b"])

    def _encode_words(self, words: pa.Array) -> list[pa.ListArray]:
        """Return token IDs for distinct words, caching new entries if they fit the size limit."""
        positions = pc.index_in(self._known["word"], words)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = self._known.num_rows + np.arange(len(misses))
        updated_cache = pa.concat_batches([self._known, self._ask(words.take(misses))])
        if updated_cache.nbytes <= _MAX_CACHE_BYTES:
            self._known = updated_cache
        return updated_cache.drop_columns("word").take(cache_indices).columns


def _split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split before each space that follows a word. Return the words and each text's word offset."""
    _, offsets, data_buffer = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, bounds[-1])
    spaces = np.flatnonzero(data == ord(" "))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # Non-ASCII whitespace and the SentencePiece space marker start with these UTF-8 lead bytes.
    after_space = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((0xE1 <= prev3) & (prev3 <= 0xE3))
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[spaces[~after_space]] = True
    # Don't split off a trailing space: SentencePiece emits no token for the empty string after it.
    is_split[bounds[1:] - 1] = False
    is_split[bounds] = True
    splits = np.flatnonzero(is_split).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), data_buffer
    )
    return words, np.searchsorted(splits, bounds)
