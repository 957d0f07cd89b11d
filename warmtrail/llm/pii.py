"""Detect PII with regular expressions and bootstrapped context patterns.

Valid email addresses, IP addresses, card numbers and phone numbers serve as *seeds*, along with
high-entropy tokens such as keys. A *pattern* is the one or two words before or after a seed.
Patterns and identifiers are scored against each other iteratively, as in Agichtein and Gravano,
"Snowball" (2000). The implementation uses only Spark SQL.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from warmtrail.functions.sql import Sql, columns, literal
from warmtrail.llm.rows import row_key
from warmtrail.operators.joins import join_one, lookup_join
from warmtrail.sources.scratch import as_table

SECRET_KIND = "secret"
IDENTIFIER_KIND = "identifier"


class _PiiKind(NamedTuple):
    name: str
    pattern: str
    is_valid: Sql


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_PASSES_LUHN = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (digit, place) ->
        int(IF(place % 2 = 0, digit, translate(digit, '0123456789', '0246813579')))),
    0, (total, digit) -> total + digit) % 10 = 0"""

# Lookbehinds and possessive quantifiers keep matching linear and avoid deep recursion. They do not
# affect which strings match.
_PII_KINDS = (
    _PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    _PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> try_cast(part AS int) <= 255)",
    ),
    _PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        f"IF(length({_DIGITS}) BETWEEN 13 AND 19, {_PASSES_LUHN}, false)",
    ),
    _PiiKind(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 9 AND 15"
    ),
    _PiiKind(
        IDENTIFIER_KIND,
        r"(?<![\p{L}0-9_@./-])(?=[\p{L}./-]*+[0-9_@])[\p{L}0-9_@]++(?:[./-][\p{L}0-9_@]++)*+",
        "length(value) >= 5 AND value RLIKE '[0-9_@]'",
    ),
)
STRUCTURED_KINDS = tuple(kind.name for kind in _PII_KINDS[:-1])

# A match of the last regex is a secret if it is random enough, otherwise a candidate identifier.
_KIND_NAMES = (*STRUCTURED_KINDS, SECRET_KIND, IDENTIFIER_KIND)
_IS_STRUCTURED = f"kind < {len(STRUCTURED_KINDS)}"
_IS_SEED = f"kind < {_KIND_NAMES.index(IDENTIFIER_KIND)}"

# Paths and compound words alternate between letters and digits far less often than keys do.
_IS_MIXED_ALPHANUMERIC = (
    "regexp_count(value, '[0-9][A-Za-z]|[A-Za-z][0-9]') * 10 >= length(value)"
)
_SYMBOL_COUNT = "(length(value) - length(replace(value, symbol)))"
_ENTROPY_BITS = f"""aggregate(array_distinct(split(value, '')), 0D,
    (bits, symbol) -> bits + {_SYMBOL_COUNT} * log2(length(value) / {_SYMBOL_COUNT}))"""

_CONTEXT_WORD = literal(r"[\p{L}0-9]+")
_TWO_WORDS = literal(r"\A(?:[^\p{L}0-9]*+[\p{L}0-9]++){0,2}")


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and weights for pattern bootstrapping.

    A pattern's confidence is the integer percentage of its corpus occurrences that are adjacent to
    an accepted identifier, weighted by that identifier's confidence. An identifier's confidence is
    the highest that any of its patterns has reached, so it never decreases. The two are scored
    alternately until convergence.

    Attributes:
        secret_bits: Minimum total character entropy, in bits, for a token to be a seed. The default
            is just above the maximum for a UUID. Shorter keys are detected by context patterns.
        min_support: Minimum number of distinct accepted identifiers per pattern.
        min_confidence: Minimum confidence for a pattern to be accepted.
        doubt: Penalty weight for a pattern occurrence next to an unknown identifier. An occurrence
            next to an ordinary word has weight 1.
    """

    secret_bits: float = 150
    min_support: int = 3
    min_confidence: float = 0.6
    doubt: float = 0.1


def find_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id, spans`` for each document, with spans of ``kind, start, end, confidence``.

    Offsets are in code points and end-exclusive. Spans are sorted by kind (``email``, ``ip``,
    ``card``, ``phone``, ``secret``, ``identifier``), then by start. Matches of each structured kind
    are leftmost and non-overlapping, and are dropped if they fail validation. The last two kinds
    are tokens of at least five characters that contain a digit, ``_`` or ``@`` and overlap no
    structured match. Seeds have confidence 1. An ``identifier`` is discovered by bootstrapping and
    is tagged wherever it occurs.

    Null or empty texts have no spans. Long texts are not truncated, and context words may be any
    distance from a match. Every row produces a result, even if its id is null or duplicated, and
    each duplicate row counts as separate evidence. Empty input returns no rows. Other columns are
    ignored.
    """
    texts = documents.select("doc_id", "text")
    texts = texts.selectExpr("*", f"{row_key(texts)} AS row_key")
    mentions = as_table(_extract_mentions(texts, config.secret_bits), "mentions")
    graph = as_table(
        _build_pattern_graph(texts, mentions, config.min_support), "pattern-graph"
    )

    mention_spans = mentions.select("instance", "row_key", "kind", "start", "end")
    seeds = mention_spans.filter(_IS_SEED).selectExpr("*", "1D AS confidence")
    candidates = mention_spans.filter(f"NOT {_IS_SEED}")
    discovered = lookup_join(
        candidates, _discover_identifiers(graph, config), ["instance"], "inner"
    )
    kind_names = f"array({', '.join(map(literal, _KIND_NAMES))})"
    spans_expr = f"""transform(sort_array(collect_list(struct(kind, start, end, confidence))), span ->
        struct({kind_names}[span.kind] AS kind, span.start AS start, span.end AS end,
               span.confidence AS confidence)) AS spans"""
    spans_by_row = (
        seeds.unionByName(discovered).groupBy("row_key").agg(*columns(spans_expr))
    )
    annotated = join_one(texts.drop("text"), spans_by_row, ["row_key"], "left")
    return annotated.selectExpr("doc_id", "coalesce(spans, array()) AS spans")


def _extract_mentions(texts: DataFrame, secret_bits: float) -> DataFrame:
    """Extract seeds and candidate identifiers with their offsets and context words.

    Spark returns regex matches and the gaps between them but not their offsets, so offsets are
    computed as a running sum of match and gap lengths.
    """
    search_exprs = ", ".join(
        f"struct({index} AS kind, regexp_extract_all(text, {literal(kind.pattern)}, 0) AS found, "
        f"split(text, {literal(kind.pattern)}) AS gaps)"
        for index, kind in enumerate(_PII_KINDS)
    )
    explode_matches = "posexplode(arrays_zip(found, gaps, next_gaps)) AS (place, at)"
    left_context = f"reverse(regexp_extract(reverse(at.gaps), {_TWO_WORDS}, 0))"
    right_context = f"regexp_extract(at.next_gaps, {_TWO_WORDS}, 0)"
    matches = (
        texts.filter("text RLIKE '[0-9_@]'")
        .selectExpr("row_key", f"inline(array({search_exprs}))")
        .filter("size(found) > 0")
        .selectExpr("*", "slice(gaps, 2, size(found)) AS next_gaps")
        .selectExpr("row_key", "kind", explode_matches)
        .filter("at.found IS NOT NULL")
        .selectExpr(
            "row_key",
            "kind",
            "place",
            "at.found AS value",
            "length(at.gaps) AS gap",
            f"slice(reverse({_extract_words(left_context)}), 1, 2) AS before",
            f"slice({_extract_words(right_context)}, 1, 2) AS after",
        )
    )
    checks = " ".join(
        f"WHEN {index} THEN {kind.is_valid}" for index, kind in enumerate(_PII_KINDS)
    )
    end_offset = (
        "sum(gap + length(value)) OVER (PARTITION BY row_key, kind ORDER BY place)"
    )
    valid_matches = (
        matches.groupBy(*matches.columns)
        .agg(*columns("count(*) AS uses"))
        .selectExpr("*", f"{end_offset} AS end")
        .filter(f"CASE kind {checks} END")
        .selectExpr("*", "end - length(value) AS start")
    )
    window_prefix = "OVER (PARTITION BY row_key ORDER BY start"
    overlaps_structured = f"""max(IF({_IS_STRUCTURED}, end, NULL)) {window_prefix}) > start
        OR min(IF({_IS_STRUCTURED}, start, NULL)) {window_prefix} DESC) < end"""
    is_secret = (
        f"{_IS_MIXED_ALPHANUMERIC} AND {_ENTROPY_BITS} >= {literal(secret_bits)}"
    )
    return (
        valid_matches.selectExpr("*", f"{overlaps_structured} AS is_covered")
        .filter(f"{_IS_STRUCTURED} OR is_covered IS NOT TRUE")
        .selectExpr(
            "* EXCEPT (kind, place, value, gap, is_covered)",
            f"IF({_IS_STRUCTURED} OR {is_secret}, kind, {_KIND_NAMES.index(IDENTIFIER_KIND)}) AS kind",
            "unhex(sha2(concat(string(kind), value), 256)) AS instance",
        )
    )


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, min_support: int
) -> DataFrame:
    """Return co-occurring pattern-instance pairs for patterns that meet ``min_support``.

    ``uses`` is the pair's co-occurrence count, ``mentions`` is the total across the pattern's
    pairs, and ``occurrences`` is the corpus frequency of the pattern's phrase.
    """
    patterns_expr = """stack(4,
        'before', get(before, 0), 'before', get(before, 1) || ' ' || get(before, 0),
        'after', get(after, 0), 'after', get(after, 0) || ' ' || get(after, 1)) AS (side, phrase)"""
    edges = as_table(
        mentions.selectExpr("instance", f"{_IS_SEED} AS is_seed", "uses", patterns_expr)
        .filter("phrase IS NOT NULL")
        .groupBy("side", "phrase", "instance", "is_seed")
        .agg(*columns("sum(uses) AS uses")),
        "pattern-links",
    )
    patterns = as_table(
        edges.groupBy("side", "phrase")
        .agg(*columns("sum(uses) AS mentions", "count(*) AS instances"))
        .filter(f"instances >= {min_support}")
        .drop("instances"),
        "patterns",
    )
    phrases = lookup_join(
        _extract_phrases(texts), patterns.select("phrase"), ["phrase"], "semi"
    )
    phrase_counts = phrases.groupBy("phrase").agg(*columns("count(*) AS occurrences"))
    return join_one(edges, patterns.join(phrase_counts, "phrase"), ["side", "phrase"])


def _extract_phrases(texts: DataFrame) -> DataFrame:
    """Return every word unigram and bigram in the corpus as ``phrase``."""
    words = texts.selectExpr(f"{_extract_words('text')} AS words")
    bigrams_expr = (
        "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, following)"
    )
    return words.selectExpr(bigrams_expr).selectExpr(
        "explode(array(word, word || ' ' || following)) AS phrase"
    )


def _discover_identifiers(graph: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return ``instance, confidence`` for identifiers matched by high-confidence patterns."""
    identifiers = graph.filter("false").selectExpr("instance", "0L AS percent")
    total = 0
    while True:
        patterns = as_table(
            _select_confident_patterns(graph, identifiers, config), "confident-patterns"
        )
        matched = lookup_join(
            graph.filter("NOT is_seed"), patterns, ["side", "phrase"], "inner"
        )
        grouped = (
            matched.select(*identifiers.columns).union(identifiers).groupBy("instance")
        )
        identifiers = as_table(
            grouped.agg(*columns("max(percent) AS percent")), "identifiers"
        )
        total, prev_total = (
            identifiers.selectExpr("coalesce(sum(percent), 0)").first()[0],
            total,
        )
        if total == prev_total:
            return identifiers.selectExpr("instance", "percent / 100 AS confidence")


def _select_confident_patterns(
    graph: DataFrame, identifiers: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return ``side, phrase, percent`` for patterns with enough support and confidence.

    Patterns are scored against the seeds and the ``identifiers`` discovered so far.
    """
    accepted = lookup_join(graph, identifiers, ["instance"]).filter(
        "is_seed OR percent IS NOT NULL"
    )
    pattern_stats = accepted.groupBy("side", "phrase", "mentions", "occurrences").agg(
        *columns(
            "count(*) AS support",
            "sum(uses) AS known",
            "sum(uses * coalesce(percent, 100)) AS vouched",
        )
    )
    penalty = f"greatest(occurrences - mentions, 0) + {literal(config.doubt)} * (mentions - known)"
    return (
        pattern_stats.filter(f"support >= {config.min_support}")
        .selectExpr(
            "side", "phrase", f"floor(vouched / (known + {penalty} + 1)) AS percent"
        )
        .filter(f"percent / 100 >= {literal(config.min_confidence)}")
    )


def _extract_words(text: Sql) -> Sql:
    return f"regexp_extract_all(lower({text}), {_CONTEXT_WORD}, 0)"
