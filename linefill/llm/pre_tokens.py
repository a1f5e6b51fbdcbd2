"""Pre-tokenization: splitting text into segments, mostly words, before the tokenizer's vocabulary lookup."""

import re
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

# Placeholder for any added token, such as an end-of-text marker. No other pre-token is empty.
ADDED_TOKEN = ""
# Prefix that ``SpaceSplitter`` adds to the first pre-token of a text. All later pre-tokens start with a space.
TEXT_START = "^"
# SentencePiece's representation of a space.
METASPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_WORD_END_RE = re.compile(rf"(?<=[^\s{METASPACE}])(?= )")

# Latin-1 letters, which behave the same in every Unicode version, and common trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?)"
# A fast path is only used if it matches the tokenizer's own output on this text.
PROBE_TEXT = f" One's  two,\nTHREE\t45\v6\f7\r\n\N{COMBINING ACUTE ACCENT}e {_LETTERS}{_PUNCTUATION} "


@dataclass(frozen=True)
class Frequencies:
    """Sparse pre-token counts per text, sorted by ``rows``.

    Text ``rows[i]`` contains ``pre_tokens[which[i]]`` exactly ``counts[i]`` times.
    """

    pre_tokens: pa.Array
    rows: np.ndarray
    which: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, pre_tokens: pa.Array, row_indices: pa.Array, token_indices: pa.Array
    ) -> "Frequencies":
        """Count occurrences, given as parallel arrays of text row indices and indices into ``pre_tokens``."""
        pairs, counts = np.unique(
            row_indices.to_numpy() << 32 | token_indices.to_numpy(), return_counts=True
        )
        return cls(pre_tokens, pairs >> 32, pairs & 0xFFFFFFFF, counts)


class SpaceSplitter:
    """Splits at each space that follows a word, for tokenizers that attach whitespace to the next word."""

    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens, each including its leading whitespace."""
        first, *rest = _WORD_END_RE.split(text)
        return [TEXT_START + first, *rest]

    def frequencies(self, texts: pa.Array) -> Frequencies:
        """Count the pre-tokens in each text. ``texts`` must not contain nulls."""
        token_lists = pa.array(
            (self.split(text.as_py()) for text in texts),
            pa.list_(pa.string()),
            size=len(texts),
        )
        encoded_tokens = token_lists.flatten().dictionary_encode()
        return Frequencies.of(
            encoded_tokens.dictionary,
            pc.list_parent_indices(token_lists),
            encoded_tokens.indices,
        )


@dataclass(frozen=True)
class Splitter:
    """The stages of a tokenizer pipeline that run before vocabulary lookup.

    If the tokenizer drops whitespace and separates letters from punctuation, ``spelling`` maps each plain character
    to its normalized form. Plain words then take a vectorized fast path, and only the remaining words fall back to
    the tokenizer's own, slower pipeline.
    """

    added_tokens: re.Pattern
    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    spelling: dict[int, str] | None = None

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "Splitter":
        """Build a splitter from a tokenizer, whose added tokens must be matched literally."""
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            token.normalized or token.single_word or token.lstrip or token.rstrip
            for token in added_tokens
        ):
            raise ValueError(
                "The tokenizer has added tokens that aren't matched literally."
            )
        if tokenizer.pre_tokenizer is None:
            raise ValueError("The tokenizer has no pre-tokenizer.")
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        pattern = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        base = cls(pattern, tokenizer.normalizer, tokenizer.pre_tokenizer)
        fast = replace(
            base,
            spelling={
                ord(char): "".join(base.split(char)) for char in _LETTERS + _PUNCTUATION
            },
        )
        outputs_match = fast._split_words(
            pa.array(PROBE_TEXT.split())
        ).flatten().to_pylist() == base.split(PROBE_TEXT)
        return fast if outputs_match else base

    def split(self, text: str) -> list[str]:
        """Return the normalized pre-tokens of a text, followed by one ``ADDED_TOKEN`` per added token found."""
        segments = self.added_tokens.split(text)
        normalized = (
            map(self.normalizer.normalize_str, segments)
            if self.normalizer is not None
            else segments
        )
        pre_tokens = [
            part
            for segment in normalized
            if segment
            for part, _ in self.pre_tokenizer.pre_tokenize_str(segment)
        ]
        return pre_tokens + [ADDED_TOKEN] * (len(segments) - 1)

    def frequencies(self, texts: pa.Array) -> Frequencies:
        """Count the pre-tokens in each text, splitting each distinct word once. ``texts`` must not contain nulls."""
        if self.spelling:
            words = pc.ascii_split_whitespace(texts)
            split_fn = self._split_words
        else:
            words = pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
            split_fn = self._split_each
        encoded_words = words.flatten().dictionary_encode()
        token_lists = split_fn(encoded_words.dictionary)
        encoded_tokens = token_lists.flatten().dictionary_encode()
        token_indices = pa.ListArray.from_arrays(
            token_lists.offsets, encoded_tokens.indices
        ).take(encoded_words.indices)
        row_indices = pc.list_parent_indices(words).take(
            pc.list_parent_indices(token_indices)
        )
        return Frequencies.of(
            encoded_tokens.dictionary, row_indices, token_indices.flatten()
        )

    def _split_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            map(self.split, texts.to_numpy(zero_copy_only=False)), pa.list_(pa.string())
        )

    def _split_words(self, words: pa.Array) -> pa.ListArray:
        """Split each word into pre-tokens. Plain words (letters, then trailing punctuation) take the fast path."""
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        stem_bytes, suffix_bytes, word_bytes = (
            pc.binary_length(part).to_numpy() for part in (stems, suffixes, words)
        )
        is_plain = stem_bytes + suffix_bytes == word_bytes
        stem_indices, suffix_indices = (
            np.flatnonzero(is_plain & (size > 0)) for size in (stem_bytes, suffix_bytes)
        )
        fallback_indices = np.flatnonzero(~is_plain)
        fallback_tokens = self._split_each(words.take(fallback_indices))
        plain_tokens = pa.concat_arrays(
            [stems.take(stem_indices), suffixes.take(suffix_indices)]
        )
        pre_tokens = pa.concat_arrays(
            [self._spelled(plain_tokens), fallback_tokens.flatten()]
        )
        word_indices = np.concatenate(
            [
                stem_indices,
                suffix_indices,
                fallback_indices[pc.list_parent_indices(fallback_tokens).to_numpy()],
            ]
        )
        offsets = np.bincount(word_indices + 1, minlength=len(words) + 1).cumsum()
        return pa.ListArray.from_arrays(
            offsets, pre_tokens.take(np.argsort(word_indices, kind="stable"))
        )

    def _spelled(self, plain_tokens: pa.Array) -> pa.Array:
        """Normalize strings of plain characters using ``spelling``, joining them for a single vectorized lookup."""
        lookup_table = np.array(
            [self.spelling.get(code, " ").encode() for code in range(256)]
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(plain_tokens)], plain_tokens), " "
        )[0].as_py()
        padded = lookup_table[np.frombuffer(joined.encode("latin-1"), np.uint8)].view(
            np.uint8
        )
        normalized = pa.array([padded[padded > 0].tobytes()], pa.string())
        return pc.split_pattern(normalized, " ").flatten()[: len(plain_tokens)]
