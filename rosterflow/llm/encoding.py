"""Encode texts with the tokenizers library, either directly or from a per-word cache of token ids."""

import string
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rosterflow.llm.texts import TextBuffer, binary_column, list_column
from rosterflow.llm.vectors import offsets

# Maximum number of words in an encoder's token id cache.
MAX_KNOWN_WORDS = 2_000_000
_WORDS_PER_CALL = 64
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

_OTHER, _SPACE, _MARK, _LOWER, _UPPER = range(5)
_CHARS_BY_CLASS = {
    _SPACE: string.whitespace,
    _MARK: string.punctuation,
    _LOWER: string.ascii_lowercase,
    _UPPER: string.ascii_uppercase,
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (kind for kind in _CHARS_BY_CLASS if chr(byte) in _CHARS_BY_CLASS[kind]), _OTHER
    )
    for byte in range(256)
)
_PROBE_TEXT = " ".join(
    f"It{char}s Unheardofword{char}{char} x{char}1"
    for char in string.punctuation + string.whitespace
)


class Encoder:
    """A tokenizer wrapper that caches the token ids of previously seen words."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._added = [
            token.content.encode().lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    def whole(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, bypassing the word cache."""
        encode = self._tokenizer.encode
        return pa.array(
            (encode(text.as_py(), add_special_tokens=False).ids for text in texts),
            _TOKEN_IDS_TYPE,
        )

    def works_by_word(self) -> bool:
        """Check that the tokenizer ignores case and whitespace and never merges a letter with following punctuation."""
        probe = pa.array([_PROBE_TEXT])
        return self.by_word(probe) == self.whole(probe)

    def by_word(self, texts: pa.Array) -> pa.Array:
        """Encode texts, tokenizing each word only once. Matches :meth:`whole` if :meth:`works_by_word` is true."""
        words, word_offsets = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        token_ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        encoded = pa.ListArray.from_arrays(
            token_ids.offsets.take(word_offsets), token_ids.values
        )

        # Added tokens are matched first, case-sensitively and across punctuation, so encode those texts directly.
        lowercased = pc.ascii_lower(texts).cast(pa.binary())
        matches = (pc.match_substring(lowercased, token) for token in self._added)
        has_added_token = reduce(pc.or_, matches, pa.repeat(False, len(texts)))
        if not has_added_token.true_count:
            return encoded
        return pc.if_else(
            has_added_token, self.whole(pc.if_else(has_added_token, texts, "")), encoded
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words. Frequent words tend to appear early, so the cache never evicts."""
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        is_alpha = pc.ascii_is_alpha(words.take(misses)).to_numpy(zero_copy_only=False)
        alpha_words = words.take(misses[is_alpha])
        other_words = words.take(misses[~is_alpha])
        cache_idx[np.concatenate([misses[is_alpha], misses[~is_alpha]])] = len(
            self._words
        ) + np.arange(len(misses))
        new_ids = self._encode_plain_words(alpha_words.to_pylist()), self._encode_words(
            other_words.to_pylist()
        )
        token_ids = pa.concat_arrays([self._word_ids, *new_ids])
        self._words = pa.concat_arrays([self._words, alpha_words, other_words])[
            :MAX_KNOWN_WORDS
        ]
        self._word_ids = token_ids[:MAX_KNOWN_WORDS]
        return token_ids.take(cache_idx)

    def _encode_plain_words(self, words: list[str]) -> pa.Array:
        """Encode a-z words directly with the tokenizer's model, as they need no normalization or pre-tokenization."""
        tokenize = self._tokenizer.model.tokenize
        ids, counts = [], []
        for tokens in map(tokenize, words):
            ids += [token.id for token in tokens]
            counts.append(len(tokens))
        return list_column(np.array(ids, np.uint32), np.array(counts, int))

    def _encode_words(self, words: list[str]) -> pa.Array:
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        ids = []
        batch_word_idx = []
        for start in batch_starts:
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            batch_word_idx.append(encoding.word_ids)
        batch_offsets = np.repeat(
            np.array(batch_starts, int), list(map(len, batch_word_idx))
        )
        word_idx = batch_offsets + np.fromiter(chain.from_iterable(batch_word_idx), int)
        return list_column(
            np.array(ids, np.uint32), np.bincount(word_idx, minlength=len(words))
        )


def _pretokenize(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with each text's offset into it.

    Words are split on whitespace and between a letter and following punctuation. Uppercase letters are lowercased
    unless followed by a non-ASCII character, which could be a combining accent that composes with only one case.
    """
    texts = TextBuffer(column)
    classes = np.frombuffer(texts.data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    prev_classes = np.roll(classes, 1)
    lowercased = texts.data | (
        (classes == _UPPER) & (np.roll(texts.data, -1) < 0x80)
    ).view(np.uint8) * np.uint8(0x20)
    in_word = classes != _SPACE
    is_word_start = in_word & (
        (prev_classes == _SPACE) | ((classes == _MARK) & (prev_classes >= _LOWER))
    )
    data = lowercased[in_word]
    words = binary_column(
        data, np.diff(np.flatnonzero(is_word_start[in_word]), append=len(data))
    ).view(pa.string())
    return words, offsets(np.add.reduceat(is_word_start, texts.starts, dtype=np.int32))
