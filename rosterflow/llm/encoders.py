"""A common interface to tokenizer libraries, with a check for safe split points in a text.

Each library is imported lazily, so only the one that a model needs has to be installed.
"""

import importlib
import itertools
from abc import ABC, abstractmethod
from functools import cached_property

# Number of characters inspected on each side of a split point.
CONTEXT_CHARS = 4


class Encoder(ABC):
    """A tokenizer that adds no special tokens, and neither truncates nor pads."""

    @abstractmethod
    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""

    @abstractmethod
    def offsets(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offsets of each token, in code points."""

    @abstractmethod
    def is_stable(self, before: str, after: str) -> bool:
        """Return whether the tokens around a split between these strings are independent of any surrounding text."""


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece ``.model`` file.

    A split point is stable if normalization leaves the surrounding text unchanged and no vocabulary piece contains the
    character pair that spans it. No merge can then cross the boundary.
    """

    def __init__(self, model: bytes):
        self._processor = importlib.import_module(
            "sentencepiece"
        ).SentencePieceProcessor(model_proto=model)

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))

    def offsets(self, text: str) -> list[tuple[int, int]]:
        return self._processor.encode_as_offset_mapping(text)["offsets"]

    def is_stable(self, before: str, after: str) -> bool:
        escaped = (before + after).replace(" ", "▁")
        boundary_pair = escaped[len(before) - 1], escaped[len(before)]
        return boundary_pair not in self._joinable and self._processor.normalize(
            before + after
        ).endswith(escaped)

    @cached_property
    def _joinable(self) -> set[tuple[str, str]]:
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        return {pair for piece in pieces for pair in itertools.pairwise(piece)}


class JsonEncoder(Encoder):
    """Encoder for a Hugging Face tokenizers ``.json`` file.

    A split point before a single space between alphanumeric characters is stable if the pre-tokenizer splits there and
    no added token contains or strips a space. The model encodes each pre-token independently.
    """

    def __init__(self, model: bytes):
        self._tokenizer = importlib.import_module("tokenizers").Tokenizer.from_buffer(
            model
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Without special tokens, post-processing only trims offsets.
        self._tokenizer.post_processor = None
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._can_split = self._tokenizer.pre_tokenizer is not None and not any(
            " " in token.content or (token.rstrip and token.content[-1:].isalnum())
            for token in added_tokens
        )

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def offsets(self, text: str) -> list[tuple[int, int]]:
        return self._tokenizer.encode(text, add_special_tokens=False).offsets

    def is_stable(self, before: str, after: str) -> bool:
        if not (
            self._can_split
            and after[0] == " "
            and before[-1].isalnum()
            and after[1].isalnum()
        ):
            return False
        normalize = (
            self._tokenizer.normalizer.normalize_str
            if self._tokenizer.normalizer is not None
            else str
        )
        pre_tokens = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            normalize(before + after)
        )
        return any(end == len(normalize(before)) for _, (_, end) in pre_tokens)


def get_encoder_class(file_name: str) -> type[Encoder]:
    """Return the encoder class for a tokenizer file, based on its extension."""
    for extension, encoder_class in (
        (".model", SentencePieceEncoder),
        (".json", JsonEncoder),
    ):
        if file_name.endswith(extension):
            return encoder_class
    raise ValueError(f"{file_name} is neither a .model nor a .json tokenizer")
