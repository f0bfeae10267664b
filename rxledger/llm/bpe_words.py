"""Text normalization and pre-tokenization, as configured by a tokenizer file."""

import json
import re
import sys
import unicodedata
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

# Default word pattern for byte-level tokenizers that do not define their own.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Word pattern for tokenizers that use an end-of-word marker instead of preserving whitespace.
SPACELESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# Unicode whitespace, excluding the four ASCII separators that Python also treats as whitespace.
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
_NORMALIZERS = {
    "NFC": lambda text: unicodedata.normalize("NFC", text),
    # The tokenizer format lowercases per character, so sigma never takes its word-final form.
    "Lowercase": lambda text: text.replace("Σ", "σ").lower(),
    "Replace": lambda text: _SPACE.sub(" ", text),
}


@dataclass(frozen=True)
class WordSplitter:
    """Normalizes and pre-tokenizes text like the tokenizers library, but several times faster.

    Python and the library use different Unicode versions. Texts containing a character that the
    two may handle differently fall back to the library's own pipeline.
    """

    normalizers: tuple[str, ...]
    pattern: str
    special: str
    recent_characters: str
    library_steps: str

    @classmethod
    def of(cls, spec: dict) -> "WordSplitter":
        """Build a splitter from a parsed tokenizer file; raise ValueError on unsupported steps."""
        normalizers = _flatten_steps(spec["normalizer"], "normalizers")
        for step in normalizers:
            if step not in ({"type": "NFC"}, {"type": "Lowercase"}, _COLLAPSE_SPACE):
                raise ValueError(f"unsupported normalizer: {step}")
        flags = "single_word", "lstrip", "rstrip", "normalized"
        if any(token[flag] for token in spec["added_tokens"] for flag in flags):
            raise ValueError("added tokens must match literally")
        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        pattern = _word_pattern(_flatten_steps(spec["pre_tokenizer"], "pretokenizers"))
        split_step = {
            "type": "Split",
            "pattern": {"Regex": pattern},
            "behavior": "Removed",
        }
        library_steps = {
            "normalizer": spec["normalizer"],
            "pre_tokenizer": {**split_step, "invert": True},
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        return cls(
            tuple(step["type"] for step in normalizers),
            pattern,
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})",
            _recent_unicode_class(),
            json.dumps(library_steps),
        )

    @property
    def drops_space(self) -> bool:
        """Whether splitting a text on whitespace first yields the same words."""
        return self.pattern == SPACELESS_PATTERN and not regex.search(
            r"\s", self.special
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, list[str], np.ndarray]:
        """Return all words (null for special tokens), the special tokens and per-text counts."""
        tokenizer = tokenizers.Tokenizer.from_str(self.library_steps)
        special_re = re.compile(self.special)
        word_re = regex.compile(self.pattern)
        fallback_mask = np.asarray(
            pc.match_substring_regex(texts, self.recent_characters)
        )
        words, special_tokens, offsets = [], [], [0]
        for text, needs_fallback in zip(np.asarray(texts), fallback_mask):
            for i, part in enumerate(special_re.split(text or "")):
                if i % 2:
                    special_tokens.append(part)
                    words.append(None)
                elif needs_fallback:
                    words += _pre_tokenize_with_library(tokenizer, part)
                else:
                    words += word_re.findall(self._normalized(part))
            offsets.append(len(words))
        return pa.array(words, pa.string()), special_tokens, np.diff(offsets)

    def _normalized(self, text: str) -> str:
        for name in self.normalizers:
            text = _NORMALIZERS[name](text)
        return text


def _pre_tokenize_with_library(tokenizer: tokenizers.Tokenizer, text: str) -> list[str]:
    text = (
        tokenizer.normalizer.normalize_str(text)
        if tokenizer.normalizer is not None
        else text
    )
    return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _flatten_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _recent_unicode_class() -> str:
    """Build a regex class of post-Unicode 3.2 characters, except symbols, which no step changes."""

    def is_recent(code_point: int) -> bool:
        unassigned_in_3_2 = unicodedata.ucd_3_2_0.category(chr(code_point)) == "Cn"
        return (
            unassigned_in_3_2 and unicodedata.category(chr(code_point))[0] not in "SP"
        )

    # Code points above the first two planes are rare enough to treat them all as recent.
    ranges = [(0x20000, sys.maxunicode)]
    for recent, code_points in groupby(range(0x20000), is_recent):
        if recent:
            code_points = list(code_points)
            ranges.append((code_points[0], code_points[-1]))
    return "[" + "".join(rf"\x{{{low:x}}}-\x{{{high:x}}}" for low, high in ranges) + "]"
