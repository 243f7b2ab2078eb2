"""Generate random tables from small pools of adversarial values, so edge cases and ties are common.

All text is synthetic test data and is intentionally malformed.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from notegauge.settings import NOTE_TYPES
from tests.building import days_ago

_TAGS = [
    *("a", "A", "b", "c", "d", "inbox", "Inbox", "inbex", "inboxx", "nibox", "in box"),
    *("a/b", "a/b/c", "A/B", "/a", "a/", "a//b", "é", "É", "Жук", "🌱seeds", "seeds"),
    *("", " ", "c.", "c..", "c .", " d ", "x]]", "[#[y", "C#", "y::z", "a,b", "\td"),
    *("e\N{COMBINING ACUTE ACCENT}", "d.\N{LINE SEPARATOR}"),
    *(
        "twenty-one characters",
        "twenty-one characterz",
        "exactly twenty chars",
        "untagged",
    ),
    *("🧪Experiments", "🧪experiments", "🗞Articles", "📚books"),
]
_NAMES = [
    *(
        "a.md",
        "A.md",
        "a.MD",
        "b.md",
        "c.md",
        "d",
        "inbox.md",
        "é.md",
        "a.md.md",
        "b.txt",
    ),
    *(
        "in%20box.md",
        "100%25.md",
        "5%2520.md",
        "why%3F.md",
        "a+b.md",
        ".hidden.md",
        "_draft.md",
    ),
]
_SUBFOLDERS = ["", "x/", "x/y%20z/", "z.d/", ".trash/", "_templates/"]
_MARKERS = ["- Tags:: "] * 8 + [
    "  * Tags::",
    "Tags:: ",
    "- tags:: ",
    "- TAGS: ",
    "a:: b Tags:: ",
]
_SEPARATORS = [", "] * 6 + [",", " ,\t", "\x0b,\x0c", ",\xa0", " ", ",, "]
_LINKS = [
    *(
        "[[a]]",
        "[[ A ]]",
        "[[b|see]]",
        "[[c#part]]",
        "![[d]]",
        "[[in box]]",
        "[[É]]",
        "[[[b]]]",
    ),
    *(
        "[[]]",
        "[[#part]]",
        "[[|x]]",
        "[[nowhere]]",
        "[[open",
        "[[a\nb]]",
        "[[a.md]]",
        "[[b.txt]]",
    ),
]
_LINE_ENDS = ["\n", "\n", "\r\n", "\r", "\n\r"]
_COLLECTIONS = [1, 1, 1, 2, 3, 2**40]


def _random_body(rng: Random) -> str | None:
    if rng.random() < 0.12:
        return rng.choice([None, "", " ", "\n", "\N{BYTE ORDER MARK}"])
    lines = []
    for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
        tags = rng.choices(NOTE_TYPES[2:6], k=rng.choice([0, 1, 1, 2, 3]))
        tags += rng.choices(
            rng.choice([_TAGS[:7], _TAGS]), k=rng.choice([0, 1, 3, 4, 12])
        )
        formatted_tags = [rng.choice(["[[{}]]", "#{}"]).format(tag) for tag in tags]
        line = "".join(tag + rng.choice(_SEPARATORS) for tag in formatted_tags[:-1])
        lines += [
            rng.choice(_MARKERS) + line + "".join(formatted_tags[-1:])
        ] * rng.choice([1, 1, 2])
    words = rng.choices(_LINKS, k=rng.randrange(4)) + ["word"] * rng.choice([0, 5, 357])
    lines.append(rng.choice([" ", "  ", "\t"]).join(words))
    rng.shuffle(lines)
    return "".join(line + rng.choice(_LINE_ENDS) for line in lines[:-1]) + lines[-1]


def _random_path(rng: Random, collection_id: int) -> str:
    return f"/v{collection_id}/{rng.choice(_SUBFOLDERS)}{rng.choice(_NAMES)}"


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp on or near a half-hour boundary.

    Most fall in the week after the run date; the rest are around a daylight saving gap or in 1969.
    """
    base_times = [datetime(2024, 1, 15)] * 8 + [
        datetime(2023, 3, 12),
        datetime(1969, 12, 31),
    ]
    return rng.choice(base_times) + timedelta(
        days=rng.choice([0, 0, 0, 1, 1, 3, 7]),
        minutes=30 * rng.randrange(8),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _changes(rng: Random, paths: list[str]) -> list[tuple]:
    rows = []
    changed_paths = rng.sample(paths, 25) + [_random_path(rng, 1) for _ in range(8)]
    for change_id in rng.sample(range(-20, 500), 160):
        changed_at = _random_timestamp(rng)
        is_delete = rng.random() < 0.2
        delay = timedelta(seconds=rng.choice([-5, 0, 600, 601]))
        if changed_at.day == 16:
            received_at = changed_at + delay
        else:
            received_at = datetime(2024, 1, rng.choice([15, 18]))
        body = None if is_delete else _random_body(rng)
        row = (
            change_id,
            rng.choice(_COLLECTIONS),
            rng.choice(changed_paths),
            is_delete,
            body,
        )
        rows += [(*row, changed_at, received_at)] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _random_content(rng: Random) -> tuple:
    tags = rng.choices([*_TAGS, None], k=rng.choice([0, 1, 3, 6]))
    note_type = rng.choice([None, None, "unlisted", *NOTE_TYPES[2:5]])
    return (
        rng.choice([0, 1, 7, 357, 8211, 2**30]),
        note_type,
        rng.choice([tags] * 4 + [None]),
    )


def _generate_history(
    rng: Random, collection_id: int, ages: range, run_rate: float
) -> list[tuple]:
    rows = []
    names = [f"{letter}.md" for letter in "abcdefghijklmnAB"]
    notes = {name: [_random_content(rng)] for name in names[:10]}
    for age in ages:
        for _ in range(rng.randrange(4)):
            name, event_draw = rng.choice(names), rng.random()
            if event_draw < 0.3 and name in notes:
                notes[rng.choice(names)] = notes.pop(name)
            elif event_draw < 0.45:
                notes.pop(name, None)
            else:
                notes[name] = [
                    _random_content(rng) for _ in range(rng.choice([1, 1, 2]))
                ]
        if rng.random() > run_rate:
            continue
        sample_rate, copies = rng.choice([(1.0, 1)] * 8 + [(0.3, 1), (1.0, 2)])
        for name, records in notes.items():
            if rng.random() < sample_rate:
                rows += [
                    (collection_id, days_ago(age), name, *record) for record in records
                ] * copies
    return rows


def _generate_legacy_histories(rng: Random) -> dict[str, list[tuple]]:
    tables = [
        (10, "pages"),
        (10, "raw_highlights"),
        (10, "Pages"),
        (11, "pages"),
        (11, ""),
        (12, ""),
    ]

    def random_date() -> date:
        return days_ago(rng.randrange(18, 30))

    def random_note() -> tuple:
        return rng.choice(_NAMES[:3]), *_random_content(rng)

    return {
        "folder_history": [
            (vault_id, f"{name}_metrics", random_date(), *random_note())
            for vault_id, name in rng.choices(tables, k=200)
        ],
        "history_versions": [
            (
                collection_id,
                *random_note(),
                random_date(),
                random_date(),
                rng.choice([-1, 0, 1, 1, 3]),
            )
            for collection_id in rng.choices(_COLLECTIONS, k=80)
        ],
        "history_dates": [
            (collection_id, random_date())
            for collection_id in rng.choices([1, 2, 9], k=20)
        ],
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all tables, keyed by table name."""
    rng = Random(seed)
    collection_by_path = {
        _random_path(rng, c): c for c in rng.choices(_COLLECTIONS, k=220)
    }
    history = [
        *_generate_history(rng, 1, range(24, -2, -1), 0.9),
        *_generate_history(rng, 2, range(24, -2, -1), 0.3),
        *_generate_history(rng, 3, range(24, 9, -1), 0.9),
        *_generate_history(rng, 7, range(5, -1, -1), 1.0),
        (8, days_ago(-1), "only.md", 0, None, None),
    ]
    rng.shuffle(history)
    return {
        "note_files": [
            (path, c, _random_body(rng), _random_timestamp(rng))
            for path, c in collection_by_path.items()
        ],
        "note_history": history,
        "note_changes": _changes(rng, list(collection_by_path)),
        "note_folders": [
            (1, 10, "/v1/pages//"),
            (2, 10, "/v2/raw highlights"),
            (3, 11, "/v3/Pages"),
            (4, 11, "/"),
        ],
        **_generate_legacy_histories(rng),
    }
