"""Pre-tokenization for byte-level BPE tokenizer files from the ``tokenizers`` library.

Special tokens are extracted, and the remaining text is normalized and split into pre-tokens. The
library is slow at this because it tracks the original offset of every character, so plain string
operations are used wherever they are known to give the same result.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import count
from pathlib import Path

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Tokenizer files are broadcast, so their size is capped.
MAX_TOKENIZER_BYTES = 64 << 20

# Default split pattern of the library's ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _byte_alphabet() -> str:
    substitutes = map(chr, count(256))
    latin1_chars = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in latin1_chars
    )


# Maps each byte to its vocabulary character: itself if visible, else a code point from U+0100 up.
BYTE_ALPHABET = _byte_alphabet()


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer file's path. The directory defaults to the ``TOKENIZER_DIR`` env var."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Validate a tokenizer file and broadcast its contents so executors need no local copy."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} has more than {MAX_TOKENIZER_BYTES} bytes")
    description = Path(path).read_text(encoding="utf-8")
    splitter_of(description)
    return spark.sparkContext.broadcast(description)


def _component_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return [] if component is None else component.get(sequence_key, [component])


def _split_pattern(pre_tokenizer: dict | None) -> str:
    match _component_steps(pre_tokenizer, "pretokenizers"):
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
        ]:
            return pattern
    raise ValueError(f"this pre-tokenizer is not supported: {pre_tokenizer}")


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content.replace("\\", r"\\"))
    raise ValueError(f"this normalizer is not supported: {step}")


class PreTokenizer:
    """Splits text into the same pre-tokens as the library. Each special token is one pre-token."""

    def __init__(self, description: str) -> None:
        config = json.loads(description)
        self.library = Tokenizer.from_str(description)
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._pattern = regex.compile(_split_pattern(config["pre_tokenizer"]))
        self._normalisations = list(
            map(
                _build_normalizer, _component_steps(config["normalizer"], "normalizers")
            )
        )
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._plain: set[str] = set()
        self._disputed: set[str] = set()

        if config["model"]["type"] != "BPE" or config["model"]["dropout"]:
            raise ValueError("only BPE models without dropout are supported")
        for token in config["added_tokens"]:
            has_options = any(
                map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
            )
            if has_options or self._pattern.fullmatch(token["content"]):
                raise ValueError(f"this added token is not supported: {token}")

    def _quickly(self, text: str) -> list[str]:
        for normalize in self._normalisations:
            text = normalize(text)
        return self._pattern.findall(text)

    def _by_library(self, text: str) -> list[str]:
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        pre_tokens = self.library.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in pre_tokens]

    def _is_plain(self, text: str) -> bool:
        """Check that the text is NFC and the fast path matches the library on every character.

        The two can disagree when they use different Unicode versions.
        """
        if not self._plain.issuperset(text):
            for c in set(text) - self._plain - self._disputed:
                probe = f"q{c}q 1{c}1 !{c}! Q{c} {c}{c} "
                matches_library = self._quickly(probe) == self._by_library(probe)
                (self._plain if matches_library else self._disputed).add(c)
            if not self._disputed.isdisjoint(text):
                return False
        return unicodedata.is_normalized("NFC", text)

    def split(self, text: str) -> list[str]:
        """Split one text into pre-tokens, without mapping them to the byte alphabet."""
        has_special = any(token in text for token in self.special_ids)
        pre_tokens = []
        for index, part in enumerate(
            self._special.split(text) if has_special else [text]
        ):
            if index % 2:
                pre_tokens.append(part)
            else:
                pre_tokens += (
                    self._quickly(part)
                    if self._is_plain(part)
                    else self._by_library(part)
                )
        return pre_tokens

    def split_all(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into a list of pre-tokens."""
        return pa.array(
            [self.split(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )


@lru_cache(maxsize=2)
def splitter_of(description: str) -> PreTokenizer:
    """Return the pre-tokenizer for a tokenizer file's JSON contents, cached per process."""
    return PreTokenizer(description)
