"""Getting a tokenizer's ids word by word, which is several times quicker where it is exact."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain, compress

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from shelfcast.llm.word_memo import RaggedArray, WordCache

_WORDS_PER_CALL = 256
_WORD_DELIMITER = "~"
_PUNCT_AFTER_LETTER_PATTERN = re.compile(rb"[.,](?<=[a-z].)")
# The first bytes of combining marks, which compose differently with small and capital letters.
_COMBINING_MARK_LEAD_BYTES = (b"\xcc", b"\xcd")
_PROBE_TEXT = (
    "  It's One\ttext,,  with\r\n\n3.5 kinds\x0bof\x0cBlänk ́. So it.'s unforeseeable. "
)


def make_text_encoder(tokenizer: Tokenizer) -> Callable[[Sequence[bytes]], RaggedArray]:
    """A function from UTF-8 texts to their ids, with no special tokens added.

    A tokenizer that marks word ends and ignores case and spacing is asked about each word once.
    Any other, and any that gives other ids that way on a probe, encodes whole texts.
    """
    whole = partial(_encode_texts, tokenizer)
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix or any(" " in token or token.isalpha() for token in added):
        return whole
    probe = [_PROBE_TEXT.encode()]
    agrees = np.array_equal(
        _WordEncoder(tokenizer, added)(probe).values, whole(probe).values
    )
    return _WordEncoder(tokenizer, added) if agrees else whole


class _WordEncoder:
    def __init__(self, tokenizer: Tokenizer, added: Sequence[str]) -> None:
        self.tokenizer, self.memo = tokenizer, WordCache(self.encode_words)
        self.delicate = (
            *_COMBINING_MARK_LEAD_BYTES,
            *[token.encode().lower() for token in added],
        )
        # Words of small ASCII letters need no normalising and no splitting, only the model.
        self.bare = Tokenizer(tokenizer.model)
        self.bare.pre_tokenizer = WhitespaceSplit()
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [n for token, n in vocabulary.items() if token.endswith(suffix)]
        ] = True

    def __call__(self, texts: Sequence[bytes]) -> RaggedArray:
        # A task has one core, so the library's own threads would only get in each other's way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self.memo(list(map(self.folded, texts)))

    def folded(self, text: bytes) -> bytes:
        """A text with the same ids and fewer distinct words: in lower case, its stops apart."""
        lowered = text.lower()
        if any(part in lowered for part in self.delicate):
            return text
        return _PUNCT_AFTER_LETTER_PATTERN.sub(rb" \g<0>", lowered)

    def encode_words(self, words: list[str]) -> RaggedArray:
        is_plain = np.array(
            [w.isascii() and w.isalpha() and w.islower() for w in words], bool
        )
        plain = _encode_in_batches(
            self.encode_plain, list(compress(words, is_plain.tolist()))
        )
        other = _encode_in_batches(
            self.encode_other, list(compress(words, (~is_plain).tolist()))
        )
        counts = np.empty(len(words), np.int64)
        counts[is_plain], counts[~is_plain] = plain.counts, other.counts
        ids = np.empty(counts.sum(), np.uint32)
        from_plain = np.repeat(is_plain, counts)
        ids[from_plain], ids[~from_plain] = plain.values, other.values
        return RaggedArray(ids, counts)

    def encode_plain(self, words: list[str]) -> RaggedArray:
        ids = _encode_text(self.bare, " ".join(words))
        return RaggedArray(
            ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        )

    def encode_other(self, words: list[str]) -> RaggedArray:
        """In one text with a marker after each word, unless a word yields the marker's id too."""
        marker = _encode_text(self.tokenizer, _WORD_DELIMITER)
        ids = _encode_text(self.tokenizer, f" {_WORD_DELIMITER} ".join([*words, ""]))
        ends = np.flatnonzero(np.isin(ids, marker))
        if len(marker) == 1 and len(ends) == len(words):
            return RaggedArray(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)
        return _encode_texts(self.tokenizer, [word.encode() for word in words])


def _encode_in_batches(
    encode: Callable[[list[str]], RaggedArray], words: list[str]
) -> RaggedArray:
    starts = range(0, len(words) + 1, _WORDS_PER_CALL)
    parts = [encode(words[n : n + _WORDS_PER_CALL]) for n in starts]
    return RaggedArray(*map(np.concatenate, zip(*parts)))


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32
    )


def _encode_texts(tokenizer: Tokenizer, texts: Sequence[bytes]) -> RaggedArray:
    spelled = (text.decode(errors="replace") for text in texts)
    ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in spelled]
    counts = np.array(list(map(len, ids)), np.int64)
    return RaggedArray(np.fromiter(chain.from_iterable(ids), np.uint32), counts)
