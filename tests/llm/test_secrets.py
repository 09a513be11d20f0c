"""Secret scanner tests. All credentials are synthetic, generated from a seeded RNG."""

import random
import string

import pytest
from pyspark.sql.functions import array, lit

from quaymark.llm import jobs
from quaymark.llm.secret_features import CONTEXT_CHARS
from quaymark.llm.secrets import REDACTED, SecretScanner
from tests.llm.support import (
    make_documents,
    random_prose,
    evaluate_on_texts,
    with_clashing_columns,
)
from tests.support import as_multiset, frame, get_physical_plan

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
HEX = string.hexdigits[:16]
MIXED = string.ascii_letters + string.digits


def random_string(alphabet, length, seed=0):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def held_out_lines(seed):
    """Return (line, secret or None) pairs written independently of the default training set."""
    pem_template = "-----BEGIN {0}-----\n{1}\n{1}\n-----END {0}-----"
    secrets = [
        ('token = "{}"', random_string(HEX, 40, seed)),
        ("export SERVICE_API_KEY={}", random_string(MIXED, 32, seed)),
        ("curl -H 'Authorization: Bearer {}'", random_string(MIXED, 48, seed)),
        ("mysql://root:{}@db.invalid/shop", random_string(MIXED, 12, seed) + "!7"),
        ('{{"clientSecret": "{}"}}', random_string(MIXED + "+/", 43, seed) + "="),
        ("pushed with {} yesterday", "ghp_" + random_string(MIXED, 36, seed)),
        (
            "{}",
            pem_template.format(
                "RSA PRIVATE KEY", random_string(MIXED + "+/", 64, seed)
            ),
        ),
    ]
    negatives = [
        f"fixed in commit {random_string(HEX, 40, seed)} last week",
        f"sha256: {random_string(HEX, 64, seed)}",
        'api_key = "your_api_key_here"',
        f"password = '{'x' * (12 + seed)}'",
        "token: ${DEPLOY_ACCESS_TOKEN}",
        "call AbstractConnectionFactoryProvider first",
        "see https://docs.invalid/guides/getting-started/first-steps",
        f"die {random_string(string.ascii_lowercase, 24, seed).title()} ist lang",
    ]
    positives = [(line.format(value), value) for line, value in secrets]
    return positives + [(line, None) for line in negatives]


@pytest.fixture(scope="module")
def scanner(spark):
    return jobs.fit_default_scanner(spark)


def test_redacts_held_out_secrets_and_preserves_non_secrets(spark, scanner):
    cases = [case for seed in range(20) for case in held_out_lines(seed)]
    texts = [
        f"{random_prose(n, 12)} {line}\n{random_prose(-n, 12)}"
        for n, (line, _) in enumerate(cases)
    ]
    mismatches = [
        redacted
        for text, (_, secret), redacted in zip(
            texts,
            cases,
            evaluate_on_texts(spark, texts, scanner.redact("text")),
            strict=True,
        )
        if redacted != (text.replace(secret, REDACTED) if secret else text)
    ]
    assert len(mismatches) <= 0.02 * len(cases), mismatches


@pytest.mark.parametrize(
    ("line", "shape"),
    [
        ("aws_secret_access_key = {}", "{:.27}/{:.12}"),
        ("DATABASE_ADMIN_PASSWORD={}", "{:.14}"),
        ("password={}", "{:.8}@{:.6}"),
        ("password={}", "{:.8}&{:.6}"),
        ("https://api.invalid/v1?api_key={}&page=2", "{:.32}"),
        ("redis://:{}@cache.invalid", "{:.7}({:.7}"),
        ("<password>{}</password>", "{:.14}"),
        ("password:\t   {}", "{:.14}"),
        ("login --password {} --verbose", "{:.14}"),
        ("secret = `{}`", "{:.14}"),
        (r"{{\"password\": \"{}\"}}", "{:.14}"),
        ("Authorization: Basic {}", "{:.26}=="),
        ("密码token={}在这里", "{:.32}"),
    ],
)
def test_redacts_entire_secret_across_formats(spark, scanner, line, shape):
    secret_parts = [
        (random_string(MIXED, 32, seed), random_string(MIXED, 32, seed + 20))
        for seed in range(20)
    ]
    texts = [line.format(shape.format(*pair)) for pair in secret_parts]
    redacted = evaluate_on_texts(spark, texts, scanner.redact("text"))
    assert redacted.count(line.format(REDACTED)) >= 19, redacted


def test_preserves_emails_cli_options_and_xml_elements(spark, scanner):
    texts = [
        "contact: jo.miller84@mail.invalid",
        "run --output build/reports/latest --format markdown",
        "<title>Unterhaltung</title> <version>12.4.1-beta2</version>",
        "Question:    Absolutely?",
        "AWS_SECRET_ACCESS_KEY=${AWS_SECRET_ACCESS_KEY}",
    ]
    assert evaluate_on_texts(spark, texts, scanner.redact("text")) == texts


def test_context_window_includes_adjacent_candidates(spark, scanner):
    text = " ".join(
        f"k={random_string(MIXED, 8 + seed % 3, seed)}" for seed in range(30)
    )
    findings = scanner.findings(make_documents(spark, [text])).collect()
    assert len(findings) == 30
    for row in findings:
        assert row.before == text[: row.start][-CONTEXT_CHARS:]
        assert row.after == text[row.start + len(row.value) :][:CONTEXT_CHARS]


def test_finding_offsets_are_relative_to_full_text_for_edge_case_rows(spark, scanner):
    secret = random_string(HEX, 40)
    digest = random_string(HEX, 64, seed=1)
    long_text = f'🎬 sha256={digest} {random_prose(0, 200_000)} token = "{secret}"'
    rows = [
        (1, None, "a"),
        (2, "", None),
        (3, long_text, None),
        (3, long_text, None),
        (None, long_text[-99:], ""),
    ]
    documents = with_clashing_columns(
        frame(spark, "doc_id bigint, text string, path string", rows)
    )
    findings_df = scanner.findings(documents, path="path")

    assert "Python" not in get_physical_plan(findings_df)
    long_text_findings = [
        (3, 9, digest, False),
        (3, long_text.index(secret), secret, True),
    ]
    assert as_multiset(
        findings_df.select("doc_id", "start", "value", "is_secret")
    ) == as_multiset(
        [*long_text_findings, *long_text_findings, (None, 58, secret, True)]
    )
    assert scanner.findings(make_documents(spark, [])).collect() == []


def test_redaction_leaves_edge_case_texts_unchanged(spark, scanner):
    texts = [
        None,
        "",
        " \n",
        "a" * 300_000,
        "-" * 100_000,
        "x=" * 50_000,
        random_prose(0, 100_000),
    ]
    texts += ['x="' + "a" * 300_000, "x=" + "aaaaaaaa&" * 30_000, "<b>" + "a" * 300_000]
    assert evaluate_on_texts(spark, texts, scanner.redact("text")) == texts


def test_scanner_learns_from_custom_labels(spark):
    labelled = [
        (random_string(MIXED, 24, seed), "key=", None, path, path != "tests/keys.py")
        for seed in range(40)
        for path in ("tests/keys.py", None)
    ]
    custom_scanner = SecretScanner.fit(
        frame(spark, FINDING_SCHEMA, [*labelled, (None,) * 5]), trees=5
    )
    redactions = array(
        custom_scanner.redact("text", lit("tests/other.py")),
        custom_scanner.redact("text"),
    )
    line = f"key={random_string(MIXED, 24, 99)}"
    assert evaluate_on_texts(spark, [line], redactions) == [[line, f"key={REDACTED}"]]


def test_redacts_every_candidate_without_training_data(spark):
    untrained_scanner = SecretScanner.fit(frame(spark, FINDING_SCHEMA, []))
    assert evaluate_on_texts(
        spark, ["name: something"], untrained_scanner.redact("text")
    ) == [f"name: {REDACTED}"]
