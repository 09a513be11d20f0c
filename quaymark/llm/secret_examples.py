"""Synthetic training data to bootstrap a secret scanner until reviewed findings are available.

All values are generated from hashes of row IDs. None is a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_replace,
    repeat,
    replace,
    reverse,
    right,
    sha2,
    split,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from quaymark.llm.secret_features import COMMON_WORDS, ISSUER_PREFIXES

VARIABLE_NAMES = {
    "credential": "ACCESS_KEY api_key apiKey auth client_secret DB_PASSWORD password TOKEN token",
    "digest": "checksum commit ETag hash integrity md5 request_id revision sha256 userId uuid",
    "setting": "class color host label LOG_DIR Note name src theme title url version",
}
ASSIGNMENT_TEMPLATES = (
    *('{} = "|"', "{}='|'", '"{}": "|",', r"\"{}\": \"|\"", "<{}>|</{}>"),
    *("{}=|", "{}: |", "{} = |", "{} |", "{} is |", "--{} |"),
)
CONNECTION_TEMPLATES = (
    "postgres://app:|@db.invalid/app",
    "https://bot:|@git.invalid",
    "Bearer |",
    "Authorization: Basic |",
)
PROSE_SNIPPETS = (
    "",
    "\n",
    " and the rest of it was ",
    " mit der Zeit, und ",
    ". Pour la suite ",
    " as in this example ",
    " the key point of the text, ",
    " *** | ",
)
FILE_PATHS = {
    "plain": ("", "", "", "crawl", "news", "src/app/main.py", "lib/client.js"),
    "settings": (".env", "deploy/config.yaml", "conf/app.properties"),
    "example": ("tests/test_login.py", "docs/setup.md", "examples/client.go"),
    "generated": ("package-lock.json", "static/app.min.js", "go.sum"),
}


def generate_synthetic_findings(
    spark: SparkSession, num_rows: int = 8_000
) -> DataFrame:
    """Generate deterministic findings with `value`, `before`, `after`, `path` and `is_secret`.

    Issuer-prefixed tokens and private keys are always labeled as secrets. Other random strings are
    secrets in a credential context, and mixed-case ones also in prose outside generated files.
    Passwords are secrets in a credential context, except in tests, examples and documentation.
    Words, numbers and placeholders are never secrets.
    """
    df = spark.range(num_rows).withColumns(_random_strings())
    generators = _value_generators()
    df = df.withColumns(
        {
            "kind": _random_string_choice("kind", list(generators)),
            "context": _random_string_choice(
                "context",
                [*VARIABLE_NAMES, "credential", "connection", "prose", "prose"],
            ),
            "folder": _random_string_choice("folder", [*FILE_PATHS, "plain", "plain"]),
        }
    )
    assignment = _random_string_choice("assignment", ASSIGNMENT_TEMPLATES)
    templates = {
        context: replace(
            assignment, lit("{}"), _random_string_choice("name", names.split())
        )
        for context, names in VARIABLE_NAMES.items()
    }
    templates |= {
        "connection": _random_string_choice("connection", CONNECTION_TEMPLATES),
        "prose": lit("|"),
    }
    prefix, suffix = (
        split(_case_when("context", templates), r"\|")[side] for side in (0, 1)
    )
    paths = {
        category: _random_string_choice("path", names)
        for category, names in FILE_PATHS.items()
    }

    kind = col("kind")
    is_credential_context = col("context").isin("credential", "connection")
    is_non_generated_prose = (col("context") == "prose") & (
        col("folder") != "generated"
    )
    is_secret = (
        kind.isin("issued", "issued_capitals", "private_key")
        | (
            kind.isin("hex", "hex_capitals", "uuid", "mixed", "base64")
            & is_credential_context
        )
        | ((kind == "mixed") & is_non_generated_prose)
        | (
            kind.isin("password", "generated")
            & is_credential_context
            & (col("folder") != "example")
        )
    )
    return df.select(
        _case_when("kind", generators).alias("value"),
        concat(_random_string_choice("before", PROSE_SNIPPETS), prefix).alias("before"),
        concat(suffix, _random_string_choice("after", PROSE_SNIPPETS)).alias("after"),
        _case_when("folder", paths).alias("path"),
        is_secret.alias("is_secret"),
    )


def _random_strings() -> dict[str, Column]:
    hex_digits = concat(*[sha2(concat_ws("/", "id", lit(salt)), 512) for salt in "ab"])
    base64 = regexp_replace(F.base64(unhex(hex_digits)), r"[\s=]", "")
    words = array(
        *[_random_string_choice(f"word {index}", COMMON_WORDS) for index in range(5)]
    )
    return {
        "hex": hex_digits,
        "base64": base64,
        "mixed": translate(base64, "+/", ""),
        "digits": translate(hex_digits, "abcdef", ""),
        "letters": lower(regexp_replace(base64, "[^A-Za-z]", "")),
        "words": F.slice(words, 1, 2 + _random_int("words", 4)),
    }


def _value_generators() -> dict[str, Column]:
    """Map each kind of value to an expression that builds it from the `_random_strings` columns."""

    def random_prefix(column: str, min_len: int, max_len: int) -> Column:
        return left(
            column, min_len + _random_int(f"length of {column}", max_len - min_len + 1)
        )

    def join_words(separator: str | Column) -> Column:
        return call_function("array_join", col("words"), lit(separator))

    digest = left(
        "hex",
        _random_string_choice("digest", ["20", "24", "32", "40", "40", "64"]).cast(
            "int"
        ),
    )
    uuid = regexp_replace(
        random_prefix("hex", 32, 32), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    word = random_prefix("letters", 8, 40)
    camel_case = replace(initcap(join_words(" ")), lit(" "))
    password = _random_column_choice(
        "password",
        initcap(random_prefix("letters", 5, 9)),
        random_prefix("mixed", 6, 14),
    )
    symbol = _random_string_choice("sign", ["", "", *"!#$%&*?@_"])
    mailbox = concat(
        random_prefix("letters", 3, 9),
        _random_string_choice("joint", "._"),
        right("letters", lit(6)),
    )
    grouped_digits = regexp_replace(random_prefix("digits", 7, 15), r"(..)\B", "$1-")
    pem_template = "-----BEGIN {0}-----\n%s\n-----END {0}-----".format("PRIVATE KEY")
    issuer_prefix = _random_string_choice(
        "issuer", [prefix for prefix in ISSUER_PREFIXES if not prefix.isupper()]
    )
    return {
        "issued": concat(issuer_prefix, random_prefix("mixed", 20, 120)),
        "issued_capitals": concat(lit("AKIA"), upper(random_prefix("mixed", 16, 16))),
        "private_key": format_string(
            pem_template, repeat("base64", 1 + _random_int("lines", 12))
        ),
        "hex": digest,
        "hex_capitals": upper(digest),
        "uuid": uuid,
        "mixed": random_prefix("mixed", 20, 64),
        "base64": concat(
            random_prefix("base64", 24, 120),
            _random_string_choice("padding", ["", "=", "=="]),
        ),
        "password": concat(password, symbol, random_prefix("digits", 2, 4)),
        "generated": concat(
            random_prefix("mixed", 6, 12), symbol, right("mixed", lit(6))
        ),
        "address": concat(
            mailbox, random_prefix("digits", 0, 4), lit("@"), join_words(".")
        ),
        "word": _random_column_choice("case", word, initcap(word), upper(word)),
        "compound": concat_ws("-", random_prefix("letters", 6, 14), reverse(word)),
        "identifier": _random_column_choice(
            "style", join_words(_random_string_choice("joint", "_-./")), camel_case
        ),
        "placeholder": _random_column_choice(
            "placeholder",
            repeat(
                _random_string_choice("filler", "xX0*"), 8 + _random_int("fillers", 40)
            ),
            format_string("${%s}", upper(join_words("_"))),
            upper(join_words("_")),
            join_words(""),
        ),
        "file": concat_ws(
            "/",
            random_prefix("letters", 3, 9),
            join_words("/"),
            random_prefix("digits", 1, 6),
        ),
        "number": _random_column_choice(
            "number", random_prefix("digits", 8, 24), grouped_digits
        ),
    }


def _random_int(salt: str, upper_bound: int) -> Column:
    return pmod(xxhash64(lit(salt), "id"), lit(upper_bound)).cast("int")


def _random_string_choice(salt: str, options: Sequence[str]) -> Column:
    return split(lit("\t".join(options)), "\t")[_random_int(salt, len(options))]


def _random_column_choice(salt: str, *options: Column) -> Column:
    return array(*options)[_random_int(salt, len(options))]


def _case_when(column: str, cases: dict[str, Column]) -> Column:
    return coalesce(
        *[when(col(column) == name, value) for name, value in cases.items()]
    )
