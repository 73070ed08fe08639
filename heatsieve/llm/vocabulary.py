"""Byte-level BPE vocabularies, loaded from the JSON files of the `tokenizers` library."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial
from pathlib import Path

import regex
import tokenizers

# The two supported pre-tokenization patterns: one keeps leading spaces, the other drops whitespace.
_SPACED_WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BARE_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BEFORE_SPACED_WORD = re.compile(rb"(?= [!-~])")
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# Tokenizer files store printable bytes as themselves and map the rest to characters from U+0100 up.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
]
_UNICODE_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
)

# A symbol is a byte stored as a character. This offset is added to the last byte of a word when the
# tokenizer defines an end-of-word suffix.
_WORD_END = 256

_NON_LATIN = re.compile(r"[^\x00-\u017f]")


class Vocabulary:
    """The data from a tokenizer file that is needed for encoding and decoding.

    Raises `ValueError` if the file uses an unsupported step, rather than producing tokens that
    differ from the `tokenizers` library's. Truncation, padding and post-processing are not applied.
    """

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        _require_supported(
            model["type"] == "BPE" and not any(map(model.get, unsupported_options)),
            "this model",
        )
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        _require_supported(
            not any(
                token[flag] for token in added_tokens for flag in unsupported_flags
            ),
            "flags on added tokens",
        )

        vocab = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self.splitter = PreTokenizer(config["normalizer"], config["pre_tokenizer"])
        self.special_tokens = {token["content"]: token["id"] for token in added_tokens}
        self.alphabet = {
            chr(byte): vocab[chr(code_point)]
            for code_point, byte in _UNICODE_TO_BYTE.items()
        }
        if self._suffix:
            for code_point, byte in _UNICODE_TO_BYTE.items():
                self.alphabet[chr(byte + _WORD_END)] = vocab[
                    chr(code_point) + self._suffix
                ]

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = {
            (vocab[left], vocab[right]): vocab[left + right] for left, right in pairs
        }
        id_order = [max(self.alphabet.values()), *self.merges.values()]
        _require_supported(
            id_order == sorted(set(id_order)),
            "ids that don't follow the order of merges",
        )

        decoder = (config["decoder"] or {}).get("type")
        _require_supported(decoder in (None, "ByteLevel"), f"the decoder {decoder}")
        self.separator = b"" if decoder else b" "
        to_bytes = _token_to_bytes if decoder else str.encode
        self.spellings = {token_id: to_bytes(text) for text, token_id in vocab.items()}
        self.spellings |= {
            token_id: text.encode() for text, token_id in self.special_tokens.items()
        }

    def symbols(self, word: str) -> str:
        """Convert a word to a string of `alphabet` keys."""
        symbols = word.encode().decode("latin-1")
        return (
            symbols[:-1] + chr(ord(symbols[-1]) + _WORD_END)
            if self._suffix
            else symbols
        )


class PreTokenizer:
    """Normalizes a text and splits it into the words within which BPE merges apply.

    A cheap whitespace split first produces chunks that can be processed independently.

    Python and the `tokenizers` library use different Unicode versions. They agree on everything in
    Unicode 3.2, so only chunks with newer characters fall back to the slower library path.
    """

    def __init__(self, normalizer: dict | None, pre_tokenizer: dict | None) -> None:
        self._word = regex.compile(
            _get_word_pattern(_flatten_steps(pre_tokenizer, "pretokenizers"))
        )
        drops_spaces = self._word.pattern == _BARE_WORD
        self.chunks = bytes.split if drops_spaces else _BEFORE_SPACED_WORD.split
        self._normalizers = [
            _build_normalizer(step["type"])
            for step in _flatten_steps(normalizer, "normalizers")
            if not (drops_spaces and step == _COLLAPSE_SPACES)
        ]
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        config = {
            "normalizer": normalizer,
            "pre_tokenizer": pre_tokenizer,
            "model": empty_model,
        }
        self._library = tokenizers.Tokenizer.from_str(json.dumps(config))

    def words(self, chunk: bytes) -> list[str]:
        """Normalize a UTF-8 chunk produced by `chunks` and split it into words."""
        text = chunk.decode(errors="replace")
        if _NON_LATIN.search(text) and "Cn" in map(
            unicodedata.ucd_3_2_0.category, text
        ):
            return self._cut_by_library(text)
        for normalize in self._normalizers:
            text = normalize(text)
        return [text] if text.isalpha() else self._word.findall(text)

    def _cut_by_library(self, text: str) -> list[str]:
        if self._normalizers:
            text = self._library.normalizer.normalize_str(text)
        words = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [_token_to_bytes(word).decode() for word, _ in words]


def _token_to_bytes(written: str) -> bytes:
    return written.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _flatten_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _build_normalizer(kind: str) -> Callable[[str], str]:
    if kind == "Lowercase":
        # The library lowercases one character at a time, so it never produces a final sigma.
        return lambda text: text.replace("Σ", "σ").lower()
    _require_supported(kind == "NFC", f"the normalizer {kind}")
    return partial(unicodedata.normalize, kind)


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _SPACED_WORD
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _BARE_WORD
        ):
            return pattern
    raise ValueError("tokenizer files with this pre-tokenizer are not supported")


def _require_supported(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise ValueError(f"tokenizer files with {feature} are not supported")
