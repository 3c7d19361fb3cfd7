"""Pre-tokenization and token counting for byte-level BPE tokenizers.

Tokens never cross pre-token boundaries, so a text's token count is the sum of the counts of its pre-tokens.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stallwise.llm.kernels.texts import Texts, WordSpans

# Suffixes that the byte-level split regex groups with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
MAX_CACHED_BYTES = 64

_UNKNOWN, _LETTER, _DIGIT, _OTHER, _SPACE = range(5)
# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LETTERS = [
    0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


class PreTokenizer:
    """Wraps a tokenizer definition with per-worker caches of character classes and token counts."""

    def __init__(self, tokenizer_json: str, cache_entries: int):
        self._specials = _get_special_tokens(json.loads(tokenizer_json))
        self._definition = tokenizer_json
        self._cache_entries = cache_entries
        self._tokenizer: Tokenizer | None = None
        self._kinds = np.zeros(0x110000, np.uint8)
        self._recent: dict[bytes, int] = {}
        self._older: dict[bytes, int] = {}

    def between_specials(self, column: pa.Array) -> pa.ListArray:
        """Split each text on special tokens, dropping the tokens themselves."""
        column = column.fill_null("")
        if not self._specials:
            return pa.ListArray.from_arrays(
                np.arange(len(column) + 1, dtype=np.int32), column
            )
        return pc.split_pattern_regex(column, "|".join(map(re.escape, self._specials)))

    def split(self, texts: Texts) -> WordSpans:
        """Split texts into pre-tokens.

        A pre-token is a contraction, whitespace, or a run of letters, digits or symbols with an optional leading space.
        """
        code_points = np.frombuffer(texts.data.decode().encode("utf-32-le"), np.uint32)
        byte_offsets = np.flatnonzero(texts.numbers("u1") & 0xC0 != 0x80)
        char_classes = self._kinds_of(code_points[: len(byte_offsets)])
        is_text_start = np.zeros(len(byte_offsets), bool)
        is_text_start[np.searchsorted(byte_offsets, texts.offsets)] = True

        is_boundary = is_text_start.copy()
        is_boundary[1:] |= char_classes[1:] != char_classes[:-1]
        is_last_space = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_text_start[1:]
        )
        is_boundary[:-1] |= is_last_space
        is_boundary[1:] &= ~(
            is_last_space & (code_points[: len(is_last_space)] == ord(" "))
        )

        apostrophes = np.flatnonzero(
            is_boundary & (code_points[: len(byte_offsets)] == ord("'"))
        )
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_text_start[matches + offset]
                ]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        boundaries = byte_offsets[is_boundary]
        return WordSpans(
            boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, texts.offsets)
        )

    def lengths(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token, encoding it only on a miss in both cache generations."""
        pre_tokens = [
            texts.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.array(
            [
                self._recent.get(pre_token) or self._remember(pre_token)
                for pre_token in pre_tokens
            ],
            np.int32,
        )

    def _remember(self, pre_token: bytes) -> int:
        token_count = self._older.get(pre_token)
        if token_count is None:
            token_count = len(
                self._library().model.tokenize(
                    pre_token.decode("latin-1").translate(_BYTE_LETTERS)
                )
            )
        if len(pre_token) <= MAX_CACHED_BYTES:
            if 2 * len(self._recent) >= self._cache_entries:
                self._older, self._recent = self._recent, {}
            self._recent[pre_token] = token_count
        return token_count

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the tokenizer for new ones because Unicode versions disagree on letters."""
        char_classes = self._kinds.take(code_points)
        if char_classes.all():
            return char_classes
        split = self._library().pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(code_points[char_classes == _UNKNOWN]).tolist():
            matches = (
                class_id
                for class_id, probe in enumerate("a1!", _LETTER)
                if len(split(probe + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)
        return self._kinds.take(code_points)

    def _library(self) -> Tokenizer:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
        return self._tokenizer


def _get_special_tokens(config: dict) -> list[str]:
    """Validate that the tokenizer splits text as this module does, and return its added tokens, longest first."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or config["model"].get("dropout")
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only byte-level BPE tokenizers that leave the text as it is are supported"
        )
    return sorted((token["content"] for token in added_tokens), key=len, reverse=True)
