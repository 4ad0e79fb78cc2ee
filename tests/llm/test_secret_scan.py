"""All credentials in these tests are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from clickhub.llm.crf import INSIDE, OUTSIDE, ChainCrf
from clickhub.llm.queries import secret_spans
from clickhub.llm.secret_examples import generate_secret_examples
from clickhub.llm.secret_scan import find_secrets, scan_secrets, train_secret_tagger
from tests.llm import corpora
from tests.llm.corpora import values_sorted_by_id, documents, generate_text
from tests.support import values

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def find_reference_spans(
    text: str, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    return train_secret_tagger(
        documents(
            spark,
            [generate_text(rng, 60) for _ in range(300)] + corpora.EDGE_CASE_TEXTS,
        )
    )


def find_secret_spans(texts: list[str], tagger: ChainCrf) -> list[list[tuple]]:
    return [
        [tuple(span.values()) for span in row]
        for row in find_secrets(pa.array(texts), tagger).to_pylist()
    ]


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 7, size=30)
    transitions = rng.normal(size=(3, 3))
    transitions[OUTSIDE, INSIDE] = -1e4
    emissions = (
        rng.normal(size=(lengths.sum(), 3))
        * rng.choice([1, 20], (lengths.sum(), 1))
        * [0, 1, 1]
    )
    best_tags, marginals = [], []
    for scores in np.split(emissions, lengths.cumsum()[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(scores))))
        padded = np.pad(paths, [(0, 0), (1, 1)])
        path_scores = scores[np.arange(len(scores)), paths].sum(1) + transitions[
            padded[:, :-1], padded[:, 1:]
        ].sum(1)
        best_tags += paths[path_scores.argmax()].tolist()
        marginals += list(
            np.average(np.eye(3)[paths], 0, np.exp(path_scores - path_scores.max()))
        )
    model = ChainCrf(np.zeros((1, 2)), transitions)
    assert (
        model.decode(emissions, np.insert(lengths, [0, 3, 30], 0)).tolist() == best_tags
    )
    assert np.allclose(model.expectations(emissions, lengths)[0], marginals)


def test_tagger_detects_held_out_secrets_with_few_false_positives(tagger):
    examples = generate_secret_examples(
        [generate_text(random.Random(1), 5000)], 1500, seed=1
    )
    predictions = find_secret_spans([text for text, _ in examples], tagger)
    detected = [
        span in [s[1:] for s in spans]
        for (_, expected), spans in zip(examples, predictions)
        for span in expected
    ]
    false_positives = [
        span
        for (_, expected), spans in zip(examples, predictions)
        for span in spans
        if not expected and span[0] == "tagged"
    ]
    assert np.mean(detected) > 0.95 and len(false_positives) < 10


def test_tagger_detects_secrets_missed_by_patterns(tagger):
    cases = [
        ("größe 😀 postgres://app:{}@db.example.com/shop", "Winter2031"),
        ("curl -H Authorization: Bearer {} now", "q8Zr3LmT0vXa7NcB1yKe5HsW"),
        ("we pushed {} by mistake", "ghp_" + "Ab3dE6gH9jK2mN5pQ8sT1vW4"),
        ("The token is valid for 30 days, see https://example.com/docs?page=2{}", ""),
        ("password = os.environ['PASSWORD']{}", ""),
    ]
    texts = [template.format(secret) for template, secret in cases]
    for text, spans, (_, secret) in zip(texts, find_secret_spans(texts, tagger), cases):
        assert "".join(text[start:end] for _, start, end in spans) == secret


def test_pattern_spans_match_reference_regexes(tagger):
    rng = random.Random(2)
    parts = [
        "token",
        "API_KEY",
        "paſſwd",
        "Secret",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "é😀",
        " ",
    ]
    texts = [
        "".join(rng.choices(parts, [2, 1, 1, 1, 4, 1, 1, 2, 4, 6, 1, 1], k=40))
        for _ in range(500)
    ]
    actual = [
        [span for span in spans if span[0] != "tagged"]
        for spans in find_secret_spans(texts, tagger)
    ]
    assert actual == [find_reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_sample_corpus_matches_reference(sample):
    expected = []
    for row in corpora.read_table_rows(sample.path, "documents"):
        spans = find_reference_spans(row["text"], whole_matches=True)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                serialized.count("assign"),
                serialized.count("hex"),
                hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    assert (
        values_sorted_by_id(
            secret_spans(sample.spark, sample.path), "n_assign", "n_hex", "base_sha256"
        )
        == expected
    )


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = {
        'é😀 Token = "0123456789abcdef"': "assign:3:28,hex:12:28",
        "api_key:AKIAMADEUPMADEUP00": "assign:0:26,access:8:26",
        "password = only_eleven": "",
        "": "",
        None: "",
    }
    documents(spark, list(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = secret_spans(spark, str(tmp_path))
    assert values_sorted_by_id(
        report_df, "n_assign", "n_access", "n_hex", "base_sha256"
    ) == [
        (
            *map(spans.count, ["assign", "access", "hex"]),
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        for spans in cases.values()
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, tagger):
    long_text = "é " * 500_000 + "f" * 16
    docs_df = documents(
        spark,
        [*corpora.EDGE_CASE_TEXTS, long_text, long_text],
        [None] * (len(corpora.EDGE_CASE_TEXTS) + 2),
    )
    scanned_df = scan_secrets(
        corpora.with_conflicting_columns(docs_df, "secrets"), tagger
    )
    assert (
        values(scanned_df.selectExpr("inline(secrets)", "value"))
        == [("hex", 1_000_000, 1_000_016, "mine")] * 2
    )
    assert find_secret_spans([""], tagger) == [[]]


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert scan_secrets(docs_df, train_secret_tagger(docs_df, 100)).collect() == []
