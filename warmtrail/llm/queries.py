"""Queries that run each corpus operator with production settings on a directory of tables.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``. Queries return counts
and hashes instead of text. Call the operators directly for texts, spans, token ids and models.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from warmtrail.functions.sql import Sql, is_one_of, literal
from warmtrail.llm import settings
from warmtrail.llm.clustering import cluster_embeddings
from warmtrail.llm.exact_dedup import find_exact_duplicates
from warmtrail.llm.jaccard import jaccard_components
from warmtrail.llm.language import identify_languages, train_identifier
from warmtrail.llm.mixing import plan_mix
from warmtrail.llm.packing import pack_documents, explode_pieces
from warmtrail.llm.pii import STRUCTURED_KINDS, find_personal_data
from warmtrail.llm.quality import evaluate_quality
from warmtrail.llm.simhash import near_duplicates
from warmtrail.llm.substring_dedup import remove_duplicate_substrings
from warmtrail.llm.toxicity import score_toxicity
from warmtrail.llm.url_filter import evaluate_urls
from warmtrail.llm.vectors import quantise_embeddings
from warmtrail.llm.whitening import fit_whitening, identity_error, whiten

# Documents with a null id are excluded from both the holdout and training sets.
_IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier chain trained on the labelled documents."""
    documents = settings.read(spark, data_dir, "documents")
    chain = settings.train_toxicity_chain(
        documents, settings.read(spark, data_dir, "labels")
    )
    return score_toxicity(documents, chain, settings.TOXICITY_THRESHOLDS).selectExpr(
        "doc_id",
        "rejected AS toxic",
        "probabilities['toxic'] AS toxic_probability",
        "probabilities['spam'] AS spam_probability",
    )


def packed_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_layout(settings.read(spark, data_dir, "documents")).drop("ids")


def build_packing_layout(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` and return each piece's position, token ``ids`` and their CRC-32."""
    sequences = pack_documents(
        documents,
        settings.tokenizer_path(),
        settings.SEQUENCE_TOKENS,
        settings.END_OF_DOCUMENT,
    )
    checksum = "crc32(ids) AS ids_crc32"
    return explode_pieces(sequences).selectExpr(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document consists of long duplicate substrings.

    The last two columns report passages of more than ``PASSAGE_WORDS`` words shared with other
    documents, including those below the byte threshold for removal.
    """
    documents = settings.read(spark, data_dir, "documents")
    word_counts = f"filter(passages.n_words, words -> words > {settings.PASSAGE_WORDS})"
    return remove_duplicate_substrings(
        documents, settings.REPEAT_BYTES, settings.PASSAGE_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        f"size({word_counts}) > 0 AS has_repeated_passage",
        f"aggregate({word_counts}, 0L, (total, words) -> total + words) AS n_passage_words",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    rows = ", ".join(
        f"({', '.join(map(literal, rule))})" for rule in settings.URL_RULES
    )
    rules = spark.sql(f"VALUES {rows}").toDF("host", "path", "verdict")
    return evaluate_urls(settings.read(spark, data_dir, "pages"), rules).drop("url")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    groups = find_exact_duplicates(settings.read(spark, data_dir, "documents"))
    return groups.selectExpr("* EXCEPT (digest)", "lower(hex(digest)) AS text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    documents = settings.read(spark, data_dir, "documents")
    plan = plan_mix(
        documents, settings.SOURCE_WEIGHTS, settings.MIX_SCALE, settings.MAX_COPIES
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "rate",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    documents = settings.read(spark, data_dir, "documents")
    groups = near_duplicates(
        documents, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    scored = evaluate_quality(settings.read(spark, data_dir, "documents"))
    return scored.selectExpr(
        "* EXCEPT (line_coverage, ngram_coverage)",
        "line_coverage",
        "array_max(map_values(ngram_coverage)) AS ngram_coverage",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the structured spans."""

    def format_spans(spans: Sql) -> Sql:
        span_expr = "concat_ws(':', span.kind, span.start, span.end)"
        return f"array_join(transform({spans}, span -> {span_expr}), ',')"

    def filter_spans(*kinds: str) -> Sql:
        return f"filter(spans, span -> {is_one_of('span.kind', kinds)})"

    return find_personal_data(settings.read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size({filter_spans(kind)})) AS n_{kind}"
            for kind in STRUCTURED_KINDS
        ),
        f"sha2({format_spans(filter_spans(*STRUCTURED_KINDS))}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "bigint(size(spans)) AS n_spans",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    documents = settings.read(spark, data_dir, "documents")
    model = train_identifier(documents.filter(f"NOT ({_IS_HELD_OUT})"))
    return identify_languages(documents, model).selectExpr(
        "doc_id", f"coalesce({_IS_HELD_OUT}, false) AS held_out", "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a word-trigram Jaccard similarity of at least 0.9."""
    documents = settings.read(spark, data_dir, "documents")
    return jaccard_components(
        documents, settings.SHINGLE_WORDS, settings.JACCARD_THRESHOLD
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and squared distance. Inertia is null on bigint overflow."""
    assignments, clusters = cluster_embeddings(
        quantise_embeddings(
            settings.read(spark, data_dir, "embeddings"), settings.EMBEDDING_SCALE
        ),
        settings.EMBEDDING_DIMENSIONS,
        settings.CLUSTER_COUNT,
        settings.CLUSTER_ROUNDS,
        settings.CLUSTER_SEED,
    )
    total_inertia = clusters.selectExpr("coalesce(sum(inertia), 0)").first()[0]
    cluster_stats = clusters.selectExpr(
        "cluster",
        "try_cast(inertia AS bigint) AS cluster_inertia",
        f"try_cast({int(total_inertia)} AS bigint) AS inertia",
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256",
    )
    enriched = assignments.join(broadcast(cluster_stats), "cluster")
    return enriched.select(*assignments.columns, *cluster_stats.columns[1:])


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whitened coordinates and fit diagnostics, one row per embedding and component.

    ``deviation`` is the squared distance from the mean multiplied by ``n`` squared, or null on
    bigint overflow. A zero-variance component has an explained variance of 0 and a null coordinate.
    """

    def build_array(values: Iterable[float], element_type: str) -> Sql:
        return f"try_cast(array({', '.join(map(literal, values))}) AS array<{element_type}>)"

    embeddings = settings.read(spark, data_dir, "embeddings")
    vectors = quantise_embeddings(
        embeddings, settings.EMBEDDING_SCALE, settings.WHITENING_OFFSET
    )
    model = fit_whitening(vectors, settings.WHITENED_COMPONENTS)
    whitened = whiten(vectors, model)
    count = model.centre.count
    deviation = f"""aggregate(
        zip_with(embedding, {build_array(model.centre.sums, "bigint")},
            (entry, total) -> try_subtract(try_multiply({count}L, entry), total)),
        0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"""
    explode_components = (
        f"explode(sequence(1, {settings.WHITENED_COMPONENTS})) AS component"
    )
    return (
        whitened.selectExpr("vec_id", "whitened", f"{deviation} AS deviation")
        .selectExpr("*", explode_components)
        .filter(f"component <= {model.dimensions}")
        .selectExpr(
            "vec_id",
            "component",
            f"{count}L AS n",
            "deviation",
            "get(whitened, component - 1) AS whitened",
            f"coalesce(get({build_array(model.explained, 'double')}, component - 1), 0) AS explained",
            f"{literal(identity_error(whitened, model))} AS identity_error",
        )
    )
