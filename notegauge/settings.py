"""Defaults shared by the jobs. Each can be overridden by an argument of the job that uses it."""

# Average silent reading speed of adults.
WORDS_PER_MINUTE = 238

# The tags that mark a note's type, highest priority first.
NOTE_TYPES = (
    "✍️OwnPosts",
    "📝CuratedNotes",
    "✒️SummarizedBooks",
    "🗞️Articles",
    "📚Books",
    "🎙️Podcasts",
    "📜Papers",
    "🗣️Talks",
    "🦜FavoriteQuotes",
)

# Ranks of the two types that are meant to appear together: a summarized book is also a book.
COMPANION_TYPE_RANKS = (3, 5)

# Gains cover the last GAIN_DAYS days; the baseline can be up to LOOKBACK_DAYS days old.
GAIN_DAYS = 7
LOOKBACK_DAYS = 14

# Number of bars in the tag charts.
TOP_TAGS = 10
TOP_GAINS = 5

# Below this length, names that differ by one character are more often distinct words than typos.
MIN_TYPO_LENGTH = 5

# A change whose sync delay exceeds this threshold counts as late-arriving.
LATE_AFTER_MINUTES = 10
