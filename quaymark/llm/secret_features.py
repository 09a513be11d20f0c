"""Regex patterns for candidate secrets and the features used to classify them."""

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
    substring,
)

CONTEXT_CHARS = 48
MIN_VALUE_CHARS = 8

PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{1,40}-----|(?:\s*+[A-Za-z0-9+/=]{16,}+)*+)"
)
URL_PASSWORD_PATTERN = r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/@]{8,256}+(?=@)"
ELEMENT_VALUE_PATTERN = r"(?<=\w>)[^\s<>]{8,}+(?=</)"
# Allow escaped quotes, which appear when config is embedded in a string (e.g. JSON in a log).
QUOTED_VALUE_PATTERN = (
    r"""(?<=["'`])(?<=[=:>][ \t]{0,24}\\?["'`])"""
    r"""(?:[^\s"'`\\]|\\(?!["'])){8,}+(?=\\?["'`])"""
)
# A value after an assignment or CLI option. An & is included unless it starts a new parameter.
UNQUOTED_VALUE_PATTERN = (
    r"(?<=[=:][ \t]{0,24}|--\w[\w-]{0,23} )[\w$%*!#+][\w$%*!#+/.^~{}@?-]{7,}"
    r"(?:&(?![\w.#-]{1,40}[=;])[\w$%*!#+/.^~{}@?-]+){0,8}(?<![.?])={0,2}+(?![\p{IsLatin}\p{N}(])"
)
LONG_TOKEN_PATTERN = (
    r"(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w+/-]{16,}+){0,4}+(?:={1,2}+(?![\w+/$]))?+"
)
ANY_VALUE_PATTERN = "|".join(
    [
        PRIVATE_KEY_PATTERN,
        URL_PASSWORD_PATTERN,
        ELEMENT_VALUE_PATTERN,
        QUOTED_VALUE_PATTERN,
        UNQUOTED_VALUE_PATTERN,
        LONG_TOKEN_PATTERN,
    ]
)
# The two leading lookarounds reject most positions in prose before the alternatives are tried.
CANDIDATE_PATTERN = (
    rf"(?<![a-zA-Z0-9])(?=\S{{{MIN_VALUE_CHARS}}})(?:{ANY_VALUE_PATTERN})"
)

# Documented prefixes of access tokens, JWTs and key files.
ISSUER_PREFIXES = (
    "-----BEGIN AIza AKIA ASIA eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ rk_live_ sk- "
    "sk_live_ xoxb- xoxp-"
).split()

# Words common in identifiers, config and placeholders.
COMMON_WORDS = """
    access account action address admin api application auth backup base bucket build cache change
    class client cloud code config connection content context control count create data database
    date default demo development document dummy element enter environment error event example
    factory fake false field file filter form function get group handler header here home host
    image index input insert internal item key length library list local location login main manager
    message method model module name network none null number object option output package page
    password path placeholder private process production project property provider public query
    read redacted replace report request required resource response result sample search secret
    server service session set setting source static storage string system table template test text
    the this time token true type update user value version view window with write your
""".split()

# Keywords that indicate a credential, a non-sensitive hash or ID, and an example value.
SECRET_WORDS = r"""
    api_?key auth authorization(?:\W+basic)? bearer credential key pass passphrase passwd password
    pwd secret token
""".split()
DIGEST_WORDS = (
    r"checksum commit digest etag hash id integrity md5 revision sha\d* uuid".split()
)
EXAMPLE_WORDS = "dummy example fake placeholder sample".split()

# Path keywords that indicate config files, examples and generated files.
SETTINGS_PATHS = (
    "cfg conf config credentials env ini pem properties secrets toml ya?ml".split()
)
EXAMPLE_PATHS = "docs? examples? fixtures? mocks? readme samples? spec tests?".split()
GENERATED_PATHS = "css lock map min sum svg".split()


def finding_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Return a candidate's feature vector as an array<double> column."""
    length = greatest(F.length(value), lit(1))
    before = substring(before, -CONTEXT_CHARS, CONTEXT_CHARS)
    context = concat_ws(" ", before, substring(after, 1, CONTEXT_CHARS))
    common_words_pattern = "|".join(sorted(COMMON_WORDS, key=len, reverse=True))

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    features = [
        length,
        match_rate(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        match_rate(r"[a-z](?=[A-Z])"),
        match_rate(r"[A-Za-z\d](?=[-_./])"),
        match_rate(r"[A-Za-z\d](?=[^\w./-])"),
        match_rate(r"(.)(?=\1)"),
        match_rate(r"\d(?=\d)"),
        match_rate(r"\p{XDigit}(?=\p{XDigit})"),
        1 - F.length(regexp_replace(value, f"(?i){common_words_pattern}", "")) / length,
        value.rlike(f"^(?:{'|'.join(ISSUER_PREFIXES)})"),
        *[
            _contains_keyword(path, keywords)
            for keywords in (SETTINGS_PATHS, EXAMPLE_PATHS, GENERATED_PATHS)
        ],
        *[
            _ends_with_keyword(before, keywords)
            for keywords in (SECRET_WORDS, DIGEST_WORDS)
        ],
        *[
            _contains_keyword(context, keywords)
            for keywords in (SECRET_WORDS, EXAMPLE_WORDS)
        ],
        before.rlike(r"""[=:>]\s*\\?["'`]?\z"""),
        before.rlike(r"://[^\s/:]*:\z") & after.startswith("@"),
    ]
    return array(*[feature.cast("double") for feature in features])


def _contains_keyword(text: Column, keywords: list[str]) -> Column:
    return text.rlike(rf"{_keyword_pattern(keywords)}(?![a-z])")


def _ends_with_keyword(text: Column, keywords: list[str]) -> Column:
    return text.rlike(rf"{_keyword_pattern(keywords)}(?: is)?\W*\z")


def _keyword_pattern(keywords: list[str]) -> str:
    """Build a regex that matches any keyword, including within snake_case or camelCase names."""
    return rf"(?:(?<!\p{{IsLatin}})|(?<=[a-z])(?=[A-Z]))(?i:{'|'.join(keywords)})"
