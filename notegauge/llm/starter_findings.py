"""Synthetic labelled findings to train on until a team has reviewed findings of its own.

All values come from a seeded random generator; none is a real credential. The data covers common
secret formats and typical scanner false positives, placed in similar contexts.
"""

from __future__ import annotations

import random
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from notegauge.llm.secret_features import DICTIONARY

_HEX = "0123456789abcdef"
_ALPHANUMERIC = ascii_letters + digits

# Prefix, alphabet and number of random characters of well-known key formats.
_KEY_FORMATS = (
    ("AKIA", ascii_uppercase + "234567", 16),
    ("ASIA", ascii_uppercase, 16),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("xoxb-", _ALPHANUMERIC + "-", 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("AIza", _ALPHANUMERIC + "_-", 35),
    ("eyJ", _ALPHANUMERIC + "_-.", 140),
    ("-----BEGIN PRIVATE KEY-----\n", _ALPHANUMERIC + "+/\n", 400),
)
_SECRET_NAMES = "password DB_PASSWORD passwd secret client_secret SECRET_KEY token apiKey api_key".split()
_NON_SECRET_NAMES = (
    "commit sha256 md5 checksum etag digest request_id uuid revision integrity".split()
)
_ASSIGNMENTS = (
    ("=", ""),
    (" = ", ""),
    (": ", ""),
    (' = "', '"'),
    ("='", "'"),
    ('": "', '",'),
)
_PRODUCTION_PATHS = (
    "",
    "",
    "",
    "web",
    "src/app/client.py",
    ".env",
    "config/prod.yaml",
    "deploy/run.sh",
)
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/config.yaml",
    "README.md",
)


class _FindingGenerator(random.Random):
    """Generates synthetic values and their surrounding context as ``(before, after)`` pairs."""

    def characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def word(self, syllables: int) -> str:
        onsets = "b ch d f g h k l m n nd p r s sch sh st t th v w z".split()
        return "".join(
            self.choice(onsets) + self.characters("aeiou", 0, 2)
            for _ in range(syllables)
        )

    def prose(self) -> str:
        return " ".join(
            self.word(self.randint(1, 3)) for _ in range(self.randint(0, 6))
        )

    def in_prose(self) -> tuple[str, str]:
        return f"{self.prose()} ", f" {self.prose()}"

    def assigned_to(self, names: list[str]) -> tuple[str, str]:
        (opening, closing), (before, after) = self.choice(_ASSIGNMENTS), self.in_prose()
        return before + self.choice(names) + opening, closing + after

    def as_credential(self) -> tuple[str, str]:
        url_context = f"postgres://{self.word(2)}:", f"@{self.word(2)}.invalid/app"
        contexts = [
            self.assigned_to(_SECRET_NAMES),
            ("Authorization: Bearer ", ""),
            url_context,
        ]
        return self.choices(contexts, [8, 1, 1])[0]

    def as_other(self) -> tuple[str, str]:
        return self.choice([self.in_prose(), self.assigned_to([self.word(3)])])

    def anywhere(self) -> tuple[str, str]:
        return self.choice([self.as_credential(), self.as_other()])

    def issued_key(self) -> str:
        prefix, alphabet, length = self.choice(_KEY_FORMATS)
        return prefix + self.characters(alphabet, length, length)

    def random_key(self) -> str:
        alphabet = self.choice(
            [_HEX, _HEX, _HEX.upper(), _ALPHANUMERIC, _ALPHANUMERIC + "+/"]
        )
        suffix = self.characters("=!#$*", 1, 3) if self.random() < 0.25 else ""
        return self.characters(alphabet, 12, self.choice([20, 64])) + suffix

    def password(self) -> str:
        memorable = (
            self.word(4).title() + self.characters(digits, 2, 4) + self.choice("!#$%*")
        )
        return self.choice(
            [memorable, self.characters(_ALPHANUMERIC + "!#$%&*", 10, 24)]
        )

    def short_password(self) -> str:
        memorable = self.word(4)[: self.randint(4, 7)] + self.characters(digits, 1, 3)
        return self.choice([memorable, memorable, memorable.title()])

    def punctuated_password(self) -> str:
        pairs = [
            self.choice(ascii_letters) + self.choice(_ALPHANUMERIC) for _ in range(6)
        ]
        chunks = [
            pair + self.characters(" ,;:=!#", 0, 1)
            for pair in pairs[: self.randint(2, 6)]
        ]
        return (
            "".join(chunks) + self.choice(digits) + self.characters(ascii_letters, 0, 1)
        )

    def short_stand_in(self) -> str:
        word = self.word(self.randint(1, 3))
        name = self.choice(DICTIONARY)
        literal = self.choice(
            "null None true False yes no 0 1 60 3600 [] {} ... ***".split()
        )
        words = [word, word.title(), word + self.choice(",.;")]
        return self.choice(
            [*words, literal, literal, name, f"${name.upper()}", f"<{name}>"]
        )

    def placeholder(self) -> str:
        words = self.sample(DICTIONARY, self.randint(2, 4))
        name = "_".join(words)
        prefix = self.choice(_KEY_FORMATS[:-1])[0]
        masked = self.choice("xX*0") * self.randint(16, 32)
        forms = [
            name,
            name.upper(),
            f"${{{name.upper()}}}",
            f"<{name}>",
            f"{'.'.join(words)}(",
        ]
        return self.choice(
            [*forms, "".join(map(str.title, words)), masked, prefix + masked]
        )

    def name_or_word(self) -> str:
        parts = [self.word(self.randint(2, 4)) for _ in range(self.randint(2, 4))]
        joined = self.choice(["", "", "_", "-", "/", "."]).join(parts)
        return self.choice(
            [joined, joined.upper(), joined.title(), "".join(map(str.title, parts))]
        )

    def number(self) -> str:
        sizes = self.choice([(16,), (16,), (20,), (4, 4, 4, 4), (4, 2, 2), (3, 3, 4)])
        return "-".join(self.characters(digits, size, size) for size in sizes)

    def uuid(self) -> str:
        return "-".join(self.characters(_HEX, size, size) for size in (8, 4, 4, 4, 12))

    def one_of_each_kind(self) -> list[dict]:
        all_paths = _PRODUCTION_PATHS + _SAMPLE_PATHS
        weak_password = "".join(self.sample(DICTIONARY, 2)) + self.characters(
            digits, 2, 4
        )
        before, after = self.as_credential()
        examples = [
            (True, self.issued_key(), self.anywhere(), all_paths),
            (True, self.issued_key(), self.in_prose(), _PRODUCTION_PATHS),
            (True, self.random_key(), self.as_credential(), all_paths),
            (True, self.random_key(), self.as_credential(), _PRODUCTION_PATHS),
            (True, self.password(), self.as_credential(), _PRODUCTION_PATHS),
            (True, weak_password, self.as_credential(), _PRODUCTION_PATHS),
            (True, self.short_password(), self.as_credential(), _PRODUCTION_PATHS),
            (True, self.punctuated_password(), self.as_credential(), _PRODUCTION_PATHS),
            (False, self.short_stand_in(), self.as_credential(), all_paths),
            (False, weak_password, self.as_credential(), _SAMPLE_PATHS),
            (False, self.password(), (f"for example {before}", after), _SAMPLE_PATHS),
            (False, self.random_key(), self.assigned_to(_NON_SECRET_NAMES), all_paths),
            (False, self.random_key(), self.as_other(), all_paths),
            (
                False,
                self.choice([self.uuid(), self.number()]),
                self.as_other(),
                all_paths,
            ),
            (False, self.placeholder(), self.anywhere(), all_paths),
            (False, self.placeholder(), self.as_credential(), all_paths),
            (False, self.name_or_word(), self.anywhere(), all_paths),
        ]
        return [
            dict(
                value=value,
                before=before,
                after=after,
                path=self.choice(paths),
                is_secret=label,
            )
            for label, value, (before, after), paths in examples
        ]


def generate_synthetic_findings(
    spark: SparkSession, per_kind: int = 300, seed: int = 0
) -> DataFrame:
    """Generate findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    generator = _FindingGenerator(seed)
    rows = [row for _ in range(per_kind) for row in generator.one_of_each_kind()]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
