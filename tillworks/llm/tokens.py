"""Encode text as token ids with a pretrained tokenizer."""

import os
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillworks.errors import MissingInputError

_PROBE_TEXT = "It's  one\tword, 12 or\n\nmore: Naïve.  -- (TEXT ! Really? so; yes!"
# The last letter must be Latin-1. Others, such as İ, may lowercase to multiple code points.
_PUNCTUATED_WORD_PATTERN = r"^\pL*[A-Za-zß-öø-ÿ][.,:;!?]$"
_TEXT_BATCH_SIZE = 128


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            f"set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """ASCII-lowercase alphabetic words and split off trailing punctuation; leave others intact."""
    prefixes = pc.utf8_slice_codeunits(words, 0, -1)
    last_chars = pc.utf8_slice_codeunits(words, -1)
    is_punctuated = pc.match_substring_regex(words, _PUNCTUATED_WORD_PATTERN)
    stems = pc.if_else(is_punctuated, prefixes, words)
    lowered = pc.if_else(pc.utf8_is_alpha(stems), pc.ascii_lower(stems), stems)
    return [lowered, pc.if_else(is_punctuated, last_chars, "")]


class TextEncoder:
    """An encoder backed by a `tokenizers` file, read once and small enough to broadcast.

    A probe text detects tokenizers that drop whitespace, ignore case and split off punctuation.
    These give a word the same ids in any context, so each worker encodes it only once, caching up
    to `remembered_bytes` of words. Other tokenizers encode whole texts, which is slower.
    """

    def __init__(self, path: str, remembered_bytes: int = 32 * 2**20):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._remembered_bytes = remembered_bytes
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())
        tokenizer = self._load()
        self.greatest_id = max(tokenizer.get_vocab().values())
        self.dtype = np.dtype("H" if self.greatest_id < 2**16 else "I")
        pairs = zip(*_split_trailing_punctuation(pa.array(_PROBE_TEXT.split())))
        texts = [_PROBE_TEXT, *(part.as_py() for pair in pairs for part in pair)]
        full_ids, *part_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        self.by_word = full_ids == [token_id for ids in part_ids for token_id in ids]

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, but by default the tokenizer starts a thread per core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._load()

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        packed, typecode = [], self.dtype.char
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = (
                texts.slice(start, _TEXT_BATCH_SIZE)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            packed += [
                array(typecode, encoding.ids).tobytes() for encoding in encodings
            ]
        return pa.array(packed, pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        cache_indices = pc.index_in(dict_encoded.dictionary, self._words)
        new_words = dict_encoded.dictionary.filter(cache_indices.is_null())
        new_ids = self._encode_each(new_words)
        ids = pc.replace_with_mask(
            self._word_ids.take(cache_indices), cache_indices.is_null(), new_ids
        )
        if self._words.nbytes < self._remembered_bytes:
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return ids.take(dict_encoded.indices)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each full text as token ids packed as `dtype`, without adding special tokens."""
        if not self.by_word:
            return self._encode_each(texts)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        part_ids = self._encode_words(
            pa.concat_arrays(_split_trailing_punctuation(words.dictionary))
        )
        num_distinct = len(words.dictionary)
        ids = pc.binary_join_element_wise(
            part_ids[:num_distinct], part_ids[num_distinct:], b""
        ).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")
