"""Quality rules defined as thresholds and compiled into a single projection of built-in functions.

No shuffle or UDF is needed, and the cost per text is at most that of sorting its words. Several
default thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from notegauge.llm.columns import (
    WHITE_SPACE,
    let,
    text_or_empty,
    with_struct_fields,
    split_words,
)

REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

_SKETCH_OFFSETS = (0, REPEAT_WINDOW // 2, REPEAT_WINDOW - 1)

# The most common function words in each language.
STOP_WORDS = {
    "en": "a and are as at be by for from in is it not of on that the this to was with".split(),
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    "es": "al con de del el en es la las lo los no para por que se su un una y".split(),
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une".split(),
}


@dataclass(frozen=True)
class Threshold:
    """A rule requiring ``count``, or its ratio to the ``per`` count, to be within inclusive bounds.

    The rule is skipped for texts with fewer than ``from_words`` words, or when ``per`` is zero.
    """

    name: str
    count: str
    per: str | None = None
    lowest: float | None = None
    highest: float | None = None
    from_words: int = 0

    def broken(self, counts: Column) -> Column:
        """Return true if the counts violate this rule, otherwise false or null."""
        value = counts[self.count]
        if self.per:
            value = try_divide(value, counts[self.per])
        out_of_bounds = (value < lit(self.lowest)) | (value > lit(self.highest))
        return out_of_bounds & (counts["n_words"] >= self.from_words)


THRESHOLDS = (
    Threshold("too_short", "n_words", lowest=20),
    Threshold("word_length", "word_chars", per="n_words", lowest=2.5, highest=12),
    Threshold("repeated_passages", "n_repeat_words", per="n_words", highest=0.3),
    Threshold("stutter", "n_stutter_words", per="n_words", highest=0.3),
    Threshold("symbols", "n_symbols", per="n_words", highest=0.2),
    Threshold("shouting", "n_capitals", per="word_chars", highest=0.4),
    Threshold(
        "few_stop_words", "n_stop_words", per="n_words", lowest=0.02, from_words=50
    ),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", highest=0.5),
    Threshold("repeated_line_text", "dup_line_chars", per="line_chars", highest=0.3),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", highest=0.9),
    Threshold("cut_off_lines", "n_ellipsis_lines", per="n_lines", highest=0.3),
)


def _count_characters(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def _total_length(strings: Column) -> Column:
    return length(concat_ws("", strings))


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate key. Entries must sort by key so duplicates are adjacent."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_entries, index - 1)
            next_entry = get(sorted_entries, index + 1)
            return (key(entry) == key(prev_entry)) | (key(entry) == key(next_entry))

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), select_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window (word n-gram) that occurs more than once.

    Identical windows have the same hash for any subset of their words, so the full window text is
    built only for candidates whose hashes collide.
    """

    def pack_hash_and_start(start: Column) -> Column:
        sketch_hash = F.hash(*[words[start + offset] for offset in _SKETCH_OFFSETS])
        return shiftleft(sketch_hash.cast("long"), 32) + start

    def build_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        window = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    sketches = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW), pack_hash_and_start
    )
    candidates = _find_duplicate_entries(
        sketches, lambda packed: shiftright(packed, 32)
    )
    duplicates = _find_duplicate_entries(
        transform(candidates, build_window), lambda entry: entry["window"]
    )
    count = let(sort_array(duplicates["start"]), count_covered_words)
    return when(size(words) > REPEAT_WINDOW, count).otherwise(0)


def _count_stop_words(
    words: Column, language: Column, stop_words: Mapping[str, Sequence[str]]
) -> Column:
    """Count stop words from all listed languages, so a mislabeled text is not penalized."""
    all_stop_words = sorted(
        {word for word_list in stop_words.values() for word in word_list}
    )
    max_bytes = max((len(word.encode()) for word in all_stop_words), default=0)
    matches = F.filter(
        words, lambda w: (octet_length(w) <= max_bytes) & lower(w).isin(all_stop_words)
    )
    return when(language.isin(list(stop_words)), size(matches))


def text_counts(
    text: Column, language: Column, stop_words: Mapping[str, Sequence[str]] = STOP_WORDS
) -> Column:
    """Return a struct of all counts that thresholds can reference. Blank lines are ignored."""
    text = text_or_empty(text)

    def compute_counts(split_text: Column) -> Column:
        words = split_text["words"]
        lines = split_text["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": _total_length(words),
            "n_symbols": _count_characters(text, SYMBOLS),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
            "n_stop_words": _count_stop_words(words, language, stop_words),
            "n_repeat_words": _count_repeated_words(words),
            "n_stutter_words": size(
                F.filter(words, lambda w, i: w == get(words, i - 1))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "line_chars": _total_length(lines),
            "dup_line_chars": _total_length(lines)
            - _total_length(array_distinct(lines)),
            "n_bullet_lines": size(F.filter(lines, _is_bullet)),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    return let(
        struct(split_words(text).alias("words"), lines.alias("lines")), compute_counts
    )


def _is_bullet(line: Column) -> Column:
    return substring(ltrim(line, lit(" \t")), 1, 2).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def compile_rules(
    text: Column,
    language: Column,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> Column:
    """Compile all rules into one struct expression with the counts, ``broken_rules`` and ``kept``."""

    def evaluate_rules(counts: Column) -> Column:
        rule_names = array(
            *[when(rule.broken(counts), rule.name) for rule in thresholds]
        )
        return let(
            F.filter(rule_names.cast("array<string>"), lambda name: name.isNotNull()),
            lambda violations: counts.withField("broken_rules", violations).withField(
                "kept", size(violations) == 0
            ),
        )

    return let(text_counts(text, language, stop_words), evaluate_rules)


def judge_quality(
    docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS
) -> DataFrame:
    """Add counts for the full ``text``, violated rule names in ``broken_rules``, and a ``kept`` flag.

    Null or empty text has zero counts and fails as too short. If ``lang`` is null or has no stop
    word list, ``n_stop_words`` is null and its rule is skipped. Bounds are inclusive. Rows are
    evaluated independently, including duplicates. Outputs overwrite columns of the same name.
    """
    return with_struct_fields(docs, compile_rules(col("text"), col("lang"), thresholds))


def filter_by_quality(
    docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with their columns unchanged."""
    return docs.filter(compile_rules(col("text"), col("lang"), thresholds)["kept"])
