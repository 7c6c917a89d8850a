"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillmart.llm.words import RaggedArray, CachedWordEncoder, to_ragged_array

ID_TYPE = "<u4"

# Normalizers that never cross word boundaries, and a split pattern that drops all whitespace.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORDS_PER_CALL = 64
_SEPARATOR = " \x01 "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with the job so that executors do not need the file."""

    definition: str

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load the file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Tokenize ``texts``, appending ``end_id`` to each. Return the flat ids and text offsets."""
        ids, offsets = _load_tokenizer(self.definition)(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str):
    """Build an encoder, single-threaded by default because Spark already runs one task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    supports_per_word = _supports_per_word_encoding(definition)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if supports_per_word:
        return CachedWordEncoder(partial(_encode_words, tokenizer))
    return lambda texts: _encode_texts(tokenizer, texts.to_pylist())


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> RaggedArray:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False) for text in texts
    )
    return to_ragged_array([encoding.ids for (encoding,) in encodings], ID_TYPE)


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> RaggedArray:
    """Encode words in separator-delimited batches to amortize the per-call overhead.

    Fall back to one call per word if the separator's id does not occur exactly once per word.
    """
    batches = (
        words[i : i + _WORDS_PER_CALL] for i in range(0, len(words), _WORDS_PER_CALL)
    )
    ids, _ = _encode_texts(
        tokenizer, [_SEPARATOR.join([*batch, ""]) for batch in batches]
    )
    separator_ids, _ = _encode_texts(tokenizer, [_SEPARATOR])
    word_ends = np.flatnonzero(np.isin(ids, separator_ids))
    if len(word_ends) != len(words):
        return _encode_texts(tokenizer, words)
    return np.delete(ids, word_ends), np.append(
        0, word_ends - np.arange(len(word_ends))
    )


def _supports_per_word_encoding(definition: str) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""
    config = json.loads(definition)

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            config[stage].get(steps_key, [config[stage]]) if config.get(stage) else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and pre_tokenizers[:1]
        in ([_WORD_SPLIT], [{"type": "Whitespace"}], [{"type": "WhitespaceSplit"}])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )
