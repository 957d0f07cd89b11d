"""Tests that PII seeds match reference regexes and bootstrapping finds more without semantic drift.

All addresses, numbers and identifiers in this file are synthetic test data.
"""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

from tests.builders import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
    read_sample_rows,
)
from warmtrail.llm import queries
from warmtrail.llm.pii import BootstrapConfig, find_personal_data


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = [
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        13 <= len(luhn_terms) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_seed_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def collect_seed_spans(result_df):
    return Counter(
        (doc_id, tuple(span[:3] for span in spans if span.kind in PII_RULES))
        for doc_id, spans in result_df.collect()
    )


def test_seed_spans_match_reference_on_edge_case_and_random_texts(spark):
    rng = Random(9)
    fragments = [*"..- _@+(😀\n", "a@b.c", "1.2", "255", "256", "007"]
    fragments += ["4111 1111 1111 1111", "+1 555 010"]
    rows = [(n, "".join(rng.choices(fragments, k=30))) for n in range(600)]
    rows += [
        *EDGE_CASE_ROWS,
        *rows[:20],
        (None, "a@b.c_d@e.f"),
        (5, "1.2.3.4.5.6.7.8 999.1.1.1.1"),
    ]
    actual = collect_seed_spans(find_personal_data(documents(spark, rows)))
    assert actual == Counter(
        (doc_id, reference_seed_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == set(PII_RULES)


def test_long_repetitive_texts_do_not_hang_or_overflow_regex_matching(spark):
    texts = ["a" * 300_000 + "1", "7" * 300_000, "1 " * 150_000, "x@y" + ".z" * 100_000]
    texts.append("a@b.c " * 9000)
    result_df = find_personal_data(documents(spark, enumerate(texts)))
    assert collect_row_counts(result_df, "doc_id", "size(spans)") == Counter(
        enumerate([0, 0, 0, 1, 9000])
    )


def reference_bootstrap(texts, config):
    """Return each discovered token's confidence. Supports only plain words, emails and ``name_1`` tokens."""
    tokens_by_context = defaultdict(Counter)
    ngram_counts = Counter()
    for text in texts:
        words = re.findall(r"[^\W_]+", text)
        ngram_counts.update([*zip(words), *pairwise(words)])
        for match in re.finditer(r"\S*[_@]\S*", text):
            before = text[: match.start()].split()
            after = text[match.end() :].split()
            for size in (1, 2):
                tokens_by_context["before", *before[-size:]][match[0]] += 1
                tokens_by_context["after", *after[:size]][match[0]] += 1
    confidence_pcts = {
        token: 100
        for token_counts in tokens_by_context.values()
        for token in token_counts
        if "@" in token
    }
    while True:
        updated_pcts = dict(confidence_pcts)
        for (_, *phrase), token_counts in tokens_by_context.items():
            known_counts = {
                token: count
                for token, count in token_counts.items()
                if token in confidence_pcts
            }
            weighted_support = sum(
                count * confidence_pcts[token] for token, count in known_counts.items()
            )
            non_candidate_count = ngram_counts[*phrase] - token_counts.total()
            unknown_penalty = config.doubt * (
                token_counts.total() - sum(known_counts.values())
            )
            pct = int(
                weighted_support
                / (
                    sum(known_counts.values())
                    + non_candidate_count
                    + unknown_penalty
                    + 1
                )
            )
            if (
                len(known_counts) >= config.min_support
                and pct / 100 >= config.min_confidence
            ):
                updated_pcts |= {
                    token: max(updated_pcts.get(token, 0), pct)
                    for token in token_counts
                }
        if updated_pcts == confidence_pcts:
            return {
                token: pct / 100
                for token, pct in confidence_pcts.items()
                if "@" not in token
            }
        confidence_pcts = updated_pcts


def collect_pii_spans(spark, texts):
    """Count the detected PII spans by ``(kind, text, confidence)``."""
    rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    return Counter(
        (span.kind, texts[doc_id][span.start : span.end], span.confidence)
        for doc_id, spans in rows
        for span in spans
    )


def test_bootstrapping_matches_reference_over_five_iterations(spark):
    contexts = ["please contact", "signed by", "ticket of", "badge number", "room key"]
    texts = [f"please contact user{n}@example.com" for n in range(40)]
    texts += [
        f"{context} step{step}_{n}"
        for step, context in enumerate(contexts)
        for n in range(4)
    ]
    texts += [
        f"{contexts[step + 1]} step{step}_{n % 4}"
        for step in range(4)
        for n in range(40)
    ]
    texts += ["unrelated step4_0", *(f"the user{n}@example.com" for n in range(8))]
    texts += ["the model_3000"] + ["the weather"] * 60
    texts = [
        f"{generate_text(n, 4)} {text} {generate_text(-n - 1, 4)}"
        for n, text in enumerate(texts)
    ]

    expected = reference_bootstrap(texts, BootstrapConfig())
    assert set(expected) == {f"step{step}_{n}" for step in range(5) for n in range(4)}
    tokens = (token for text in texts for token in text.split() if token in expected)
    actual = Counter(
        span
        for span in collect_pii_spans(spark, texts).elements()
        if span[0] != "email"
    )
    assert actual == Counter(("identifier", token, expected[token]) for token in tokens)


def test_keys_below_seed_length_are_detected_from_distant_context(spark):
    rng, padding = Random(3), " " * 200
    long_keys, short_keys, non_secrets = (
        [rng.randbytes(n).hex() for _ in range(8)] for n in (32, 8, 16)
    )
    texts = [
        f"{generate_text(key, 3)} passphrase{padding}{key} {generate_text([key], 3)}"
        for key in long_keys + short_keys
    ]
    texts += [
        f"{generate_text(key, 3)} {key} {generate_text([key], 3)}"
        for key in non_secrets
    ]
    texts.append(
        "see docs/a-very-long-path/with-many-different-words/version2/index.html"
    )
    actual = sorted(span[:2] for span in collect_pii_spans(spark, texts).elements())
    assert actual == sorted(
        [("secret", key) for key in long_keys] + [("identifier", k) for k in short_keys]
    )


def test_detects_sample_pii_without_python_udfs(spark, large_sample_dir):
    result_df = queries.personal_data(spark, large_sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))
    texts = dict(read_sample_rows(large_sample_dir, "documents", "doc_id", "text"))
    hex_key_spans, extra_spans = set(), {}
    for doc_id, *base_values, serialized_spans, span_count in result_df.collect():
        text = texts.pop(doc_id)
        seed_spans = [":".join(map(str, span)) for span in reference_seed_spans(text)]
        counts = (
            sum(span.startswith(kind) for span in seed_spans) for kind in PII_RULES
        )
        assert base_values == [
            *counts,
            hashlib.sha256(",".join(seed_spans).encode()).hexdigest(),
        ]
        spans = serialized_spans.split(",") if serialized_spans else []
        assert spans[: len(seed_spans)] == seed_spans and len(spans) == span_count
        for kind, start, end in (span.split(":") for span in spans[len(seed_spans) :]):
            extra_spans[doc_id, int(start), int(end)] = kind
        hex_key_spans |= {
            (doc_id, *match.span()) for match in re.finditer("[0-9a-fA-F]{40}", text)
        }
    assert (
        not texts
        and extra_spans.keys() <= hex_key_spans
        and len(extra_spans) >= 0.9 * len(hex_key_spans)
    )
    assert set(extra_spans.values()) == {"secret", "identifier"}
