"""Regex patterns for secret candidates and the features a random forest uses to classify them.

A candidate is a struct with the matched ``value``, the text ``before`` and ``after`` it on the same
line, and the document ``path``. Labelled findings have the same four columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    greatest,
    lit,
    regexp_count,
    regexp_replace,
)

CONTEXT_CHARS = 48

_PEM_BOUNDARY = "-----{} [A-Z ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----"
_PRIVATE_KEY = rf"{_PEM_BOUNDARY.format('BEGIN')}(?:[\w+/=\s\\]*+{_PEM_BOUNDARY.format('END')}|[\w+/=\r\n\\]*+)"
_URL_PASSWORD = r"""(?<=:)[^\s:@/"']{6,}+(?=@)"""
_PADDING = r"""(?:=++(?!["']?\w))?"""
_ASSIGNED_VALUE = rf"""(?<=[=:][ \t]{{0,3}}["'`]?)(?!//)[^\s"'`,;=:]{{8,}}+{_PADDING}"""
_PLAIN_WORD = r"[A-Z]?[a-z]++(?![\w+/-])"
_LONG_TOKEN = (
    rf"(?<![+/-])(?!{_PLAIN_WORD})[\w+/-]{{16,}}+(?:\.[\w-]{{10,}}+){{0,2}}{_PADDING}"
)

# Key prefixes used by well-known services.
_ISSUER_PREFIX = (
    r"^(?:A[KS]IA[A-Z0-9]{16}|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ"
    r"|npm_|-----BEGIN)"
)

# Common words in identifiers, paths and placeholders.
DICTIONARY = """
    access account admin api app application auth base bucket build cache change class client code
    com config connection content context controller data database default demo dev docs dummy
    enter env environ error event example factory fake file format get handler here home host http
    image index info input insert item key lib list load local login main manager message model
    module name new none null number object option order org output page pass password path
    placeholder private process product project public read redacted replace request resource
    response result sample secret server service session set settings source src static status
    store string system table test text the this time token type update url user util value
    version view with word write your
""".split()

# Context keywords that indicate a credential, a non-secret such as a hash, or an example value.
_SECRET_KEYWORDS = "passw(?:or)?d|passphrase|pwd|secret|token|(?:api|access|private).?key|credential|bearer|auth"
_NON_SECRET_KEYWORDS = r"commit|sha\d*|md5|hash|digest|checksum|etag|uuid|(?<![a-z])id|revision|version|integrity"
_SAMPLE_KEYWORDS = "example|sample|dummy|placeholder|fake|replace|your"

_SAMPLE_PATH = "(?i)(?<![a-z])(?:tests?|spec|fixtures?|docs?|examples?|samples?|readme|lock)(?![a-z])"
_CONFIG_PATH = r"(?i)\.env|config|settings|secret|credential|deploy|\.(?:ya?ml|ini|properties|pem)$"

_SECRET_FIELD_NAME = (
    rf"""(?i:(?:{_SECRET_KEYWORDS})[_-]?[a-z]{{0,5}})["'`]?[ \t]{{0,3}}"""
)
_ASSIGNMENT_OPERATOR = r"[=:][=>]?[ \t]{0,3}"
_ISSUED_KEY = (
    rf"(?<![\w+/-])(?={_ISSUER_PREFIX.removeprefix('^')})(?:[\w+/-]{{16}}|-----BEGIN )"
)
_NEXT_FIELD = rf"""[,;{{]["'][\w-]++["']:|[,;&][\w.-]{{0,{CONTEXT_CHARS}}}{_SECRET_FIELD_NAME}[=:]"""

# After a credential field name, match the whole value at any length, up to the closing quote or
# else the next whitespace. URLs, well-known keys and the next field are matched separately.
_QUOTED_VALUE = "|".join(
    rf"(?<={_SECRET_FIELD_NAME}{_ASSIGNMENT_OPERATOR}{quote})(?:(?!{_ISSUED_KEY})(?:\\.|[^{quote}\r\n]))++(?={quote})"
    for quote in "\"'`"
)
_BARE_VALUE = (
    rf"""(?<={_SECRET_FIELD_NAME}{_ASSIGNMENT_OPERATOR}["'`]?)(?!["'`]|(?<=[=:])[=>]|(?<=:)//)"""
    rf"(?:(?!{_ISSUED_KEY}|{_NEXT_FIELD})\S)++"
)
_URL_USERINFO_PASSWORD = (
    rf"""(?=[^\s@/"']{{1,256}}+@)(?<=://[^\s/:]{{0,256}}:)[^\s@/"']++"""
)
_SECRET_FIELD_VALUE = rf"""(?<={_ASSIGNMENT_OPERATOR}["'`]?)(?!\w++://)(?:{_URL_USERINFO_PASSWORD}|{_QUOTED_VALUE}|{_BARE_VALUE})"""

# Intentionally broad: the random forest filters out false positives. The leading lookarounds reject
# most positions cheaply, and possessive quantifiers keep matching linear.
CANDIDATE = (
    rf"(?<!\w)(?:{_SECRET_FIELD_VALUE}"
    rf"|(?=\S{{6}})(?:{_PRIVATE_KEY}|{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_TOKEN}))"
)

_CLASS_RUN = "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"


def features_of(candidate: Column) -> Column:
    """Return a candidate's feature vector as an array of doubles."""
    value, before, after, path = (
        candidate[name] for name in ("value", "before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))
    context = concat_ws(" ", before, after)

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?i)(?:{keywords})(?:[_-]?[a-z]{{0,5}})\W{{1,6}}$")

    features = [
        length,
        # Character transitions: random strings change between classes far more often than words.
        regexp_count(value, lit(_CLASS_RUN)) / length,
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[^a-zA-Z0-9]"),
        match_ratio("[aeiouAEIOU]"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio(f"(?i){'|'.join(sorted(DICTIONARY, key=len, reverse=True))}"),
        value.rlike(_ISSUER_PREFIX),
        path.rlike(_SAMPLE_PATH),
        path.rlike(_CONFIG_PATH),
        preceded_by(_SECRET_KEYWORDS)
        | (before.rlike(r"://[^\s/:]*:$") & after.startswith("@")),
        preceded_by(_NON_SECRET_KEYWORDS),
        context.rlike(f"(?i){_SECRET_KEYWORDS}"),
        context.rlike(f"(?i){_SAMPLE_KEYWORDS}"),
    ]
    return array(*[feature.cast("double") for feature in features])
