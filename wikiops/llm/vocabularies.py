"""Adapters for tokenizer libraries whose tokens map to bytes of the input text."""

import os
import re
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders, pre_tokenizers

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_MULTIWORD_PATTERN = re.compile(rb"\S ")


class Vocabulary:
    """A tokenizer loaded from the serialized `model`. Each text is encoded with a leading space."""

    def __init__(self, model: bytes):
        self._model = model

    def __reduce__(self):
        return type(self), (self._model,)

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        return pa.array(self._spellings(), pa.binary())

    @cached_property
    def keeps_words_apart(self) -> bool:
        """Whether a text can be split at a space after a word without changing its tokens."""
        return not any(map(_MULTIWORD_PATTERN.search, self.token_bytes.to_pylist()))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode each text with a leading space. Special tokens are neither added nor parsed."""
        raise NotImplementedError

    def _spellings(self) -> list[bytes]:
        raise NotImplementedError


class _ByteLevelVocabulary(Vocabulary):
    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._model)
        if not isinstance(tokenizer.decoder, decoders.ByteLevel):
            raise ValueError("The tokens of a .json tokenizer must be byte-level")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def keeps_words_apart(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        prefixed_texts = [f" {text}" for text in texts]
        encodings = self._tokenizer.encode_batch_fast(
            prefixed_texts, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def _spellings(self) -> list[bytes]:
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        codepoint_to_byte = dict(enumerate(non_printable_bytes, 0x100))
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return [
            (token or "").translate(codepoint_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]


class _SentencePieceVocabulary(Vocabulary):
    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _missing_space(self) -> str:
        adds_space = self._processor.encode("a", out_type=str)[0].startswith("▁")
        return "" if adds_space else " "

    def encode(self, texts: list[str]) -> list[list[int]]:
        prefixed_texts = [self._missing_space + text for text in texts]
        return self._processor.encode(prefixed_texts, num_threads=1)

    def _spellings(self) -> list[bytes]:
        def token_to_bytes(token_id: int) -> bytes:
            piece = self._processor.id_to_piece(token_id)
            if self._processor.is_byte(token_id):
                return bytes([int(piece[1:-1], 16)])
            return piece.replace("▁", " ").encode()

        return list(map(token_to_bytes, range(self._processor.vocab_size())))


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` (``.json``) or ``sentencepiece`` (``.model``) tokenizer file."""
    classes_by_suffix = {
        ".json": _ByteLevelVocabulary,
        ".model": _SentencePieceVocabulary,
    }
    file = Path(path)
    if file.suffix not in classes_by_suffix:
        raise ValueError(
            f"Expected a tokenizer file that ends in {' or '.join(classes_by_suffix)}: {path}"
        )
    return classes_by_suffix[file.suffix](file.read_bytes())
