"""Normalize text and pre-tokenize it into words for byte-level BPE."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_SYMBOL = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
    byte: chr(0x100 + index)
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}

# Matches anything except newlines and printable Latin characters, on which all Unicode versions and regex engines agree.
_NON_LATIN_PATTERN = "[^\n -~¡-ſ]"


class WordPreTokenizer:
    """Follows a `tokenizer.json`, with the `tokenizers` library's own Unicode tables where they matter."""

    def __init__(self, description: str):
        config = json.loads(description)
        tokenizer = Tokenizer.from_str(description)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = (
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        self._special = re.compile(f"({special_pattern})")
        self._latin_steps = _latin_steps(config)
        self._needs_library = re.compile(
            f"{_NON_LATIN_PATTERN}|{special_pattern}" if self._latin_steps else ""
        )

    def words(self, text: str) -> list[str | int]:
        """Split text into words in the byte-level alphabet. Special tokens are returned as their ids."""
        if self._needs_library.search(text):
            return self._library_words(text)
        is_ascii, result = text.isascii(), text
        for step in self._latin_steps:
            result = step(result)
        if is_ascii and all(map(str.isalnum, result)):
            return result
        return [
            word.encode().decode("latin-1").translate(BYTE_TO_SYMBOL) for word in result
        ]

    def _library_words(self, text: str) -> list[str | int]:
        words = []
        for part in self._special.split(text):
            if part in self.special_ids:
                words.append(self.special_ids[part])
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words


def _latin_steps(config: dict) -> list[Callable] | None:
    """Return equivalent fast-path steps that normalize Latin text and split it into words, or None if unsupported."""
    steps = []
    for normalizer in _members(config["normalizer"], "normalizers"):
        match normalizer:
            case {"type": "NFC"}:
                pass
            case {"type": "Lowercase"}:
                steps.append(str.lower)
            case {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}:
                steps.append(partial(re.compile(r"\s+").sub, " "))
            case _:
                return None
    match _members(config["pre_tokenizer"], "pretokenizers"):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            "(" not in pattern
        ):
            return [*steps, regex.compile(pattern).findall]
    return None


def _members(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []
