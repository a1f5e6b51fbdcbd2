"""Load sentencepiece, tiktoken and tokenizers files as a pre-token splitter and a piece counter for token counting."""

import base64
import re
from collections.abc import Callable, Sized
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from linefill.llm.pre_tokens import (
    ADDED_TOKEN,
    PROBE_TEXT,
    METASPACE,
    TEXT_START,
    SpaceSplitter,
    Splitter,
)

# The published split pattern for byte-level BPE. A tiktoken ranks file doesn't store its own pattern.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Placeholder for the text preceding a pre-token, since some tokenizers treat the start of a text differently.
_DUMMY_PREFIX = "a"

EncodeFn = Callable[[str], Sized]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer adapter for counting. A text's token count is the sum of ``pieces`` over its ``splitter`` output."""

    splitter: Splitter | SpaceSplitter
    pieces: Callable[[str], int]

    @classmethod
    def open(cls, path: str, pattern: str = BYTE_BPE_PATTERN) -> "Vocabulary":
        """Load a sentencepiece ``.model`` file, a ``.tiktoken`` file with its split ``pattern``, or a tokenizers file.

        For sentencepiece and tiktoken, special tokens are treated as ordinary text, and ``ValueError`` is raised if a
        piece may span word boundaries.
        """
        match Path(path).suffix:
            case ".model":
                model = SentencePieceProcessor(model_file=path)
                piece_texts = [
                    model.id_to_piece(piece_id).replace(METASPACE, " ")
                    for piece_id in range(len(model))
                ]
                return cls._cut_at_spaces(
                    partial(_encode_with_model, model), piece_texts
                )
            case ".tiktoken":
                lines = map(bytes.split, Path(path).read_bytes().splitlines())
                ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
                encoding = Encoding(
                    Path(path).name,
                    pat_str=pattern,
                    mergeable_ranks=ranks,
                    special_tokens={},
                )
                return cls._cut_at_spaces(
                    encoding.encode_ordinary,
                    [piece.decode(errors="ignore") for piece in ranks],
                )
            case _:
                tokenizer = Tokenizer.from_file(path)
                return cls(
                    Splitter.of(tokenizer),
                    partial(_count_pieces_standalone, tokenizer.model.tokenize),
                )

    @classmethod
    def _cut_at_spaces(cls, encode: EncodeFn, piece_texts: list[str]) -> "Vocabulary":
        vocabulary = cls(
            SpaceSplitter(),
            partial(_count_pieces_with_prefix, encode, len(encode(_DUMMY_PREFIX))),
        )
        counts_match = sum(
            map(vocabulary.pieces, vocabulary.splitter.split(PROBE_TEXT))
        ) == len(encode(PROBE_TEXT))
        if not counts_match or any(re.search(r"\S ", piece) for piece in piece_texts):
            raise ValueError("The tokenizer has pieces that span words.")
        return vocabulary


def _encode_with_model(model: SentencePieceProcessor, text: str) -> list[int]:
    return model.encode(text, num_threads=1)


def _count_pieces_standalone(encode: EncodeFn, pre_token: str) -> int:
    return 1 if pre_token == ADDED_TOKEN else len(encode(pre_token))


def _count_pieces_with_prefix(
    encode: EncodeFn, pieces_of_lead: int, pre_token: str
) -> int:
    if pre_token.startswith(TEXT_START):
        return len(encode(pre_token.removeprefix(TEXT_START)))
    return len(encode(_DUMMY_PREFIX + pre_token)) - pieces_of_lead
