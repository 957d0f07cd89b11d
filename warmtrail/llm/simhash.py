"""Near-duplicate detection using SimHash.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from warmtrail.functions.sql import columns
from warmtrail.llm.batches import map_texts
from warmtrail.llm.hamming import hamming_links
from warmtrail.llm.rows import ID_SORT_KEY, TEXT_BYTES, row_key, resample_documents
from warmtrail.operators.graphs import connected_components
from warmtrail.operators.joins import join_one, lookup_join
from warmtrail.sources.scratch import as_table

_SEED = 42

# Matches a chunk of whole words, small enough that its per-bit counts fit in 16 bits.
_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, fingerprint, component_id`` for every document.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words, or all words of a shorter text. A fingerprint bit is set if it is set in the
    XXH64 of more than half of the shingles. Fingerprints within Hamming distance ``max_distance``
    are linked, and ``component_id`` is the smallest id in the connected component. Only distinct
    fingerprints are searched, so exact duplicates add no search cost.

    A null or blank text has fingerprint 0 and is linked like any other. Very long texts are
    processed in chunks, without truncation. Every input row produces an output row. Rows that share
    an id are linked only by their texts, and a component with only null ids has a null
    ``component_id``. Empty input returns no rows. Other columns are ignored.
    """
    members = _members(documents.select("doc_id", "text"), shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(*columns("min(doc_id) AS component_id"))
    labelled = join_one(members.drop("row_key"), component_ids, ["root"])
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`near_duplicates` component.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by row content.
    """
    members = _members(documents, shingle_words, max_distance)
    first_key_expr = f"min(struct({ID_SORT_KEY}, row_key)).row_key AS first"
    components = members.groupBy("root").agg(
        *columns(first_key_expr, "count(*) AS size")
    )
    representatives = as_table(
        components.filter("size > 1").drop("size"), "group-firsts"
    )
    grouped = lookup_join(members, representatives, ["root"], "inner").groupBy(
        "row_key"
    )
    count_exprs = columns(
        "count(*) AS repeats", "bigint(any(row_key = first)) AS copies"
    )
    return resample_documents(documents, grouped.agg(*count_exprs))


def _members(documents: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return ``row_key, doc_id, fingerprint, root`` for every document.

    ``root`` is the representative fingerprint of the document's connected component.
    """
    fingerprint = map_texts(
        partial(_compute_fingerprints, width=shingle_words), TEXT_BYTES, "bigint"
    )
    keyed = documents.selectExpr(f"{row_key(documents)} AS row_key", "doc_id", "text")
    fingerprints = as_table(
        keyed.withColumn("fingerprint", fingerprint).drop("text"), "fingerprints"
    )
    distinct = as_table(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    roots = connected_components(hamming_links(distinct, max_distance))
    with_roots = join_one(
        fingerprints, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    root_expr = "coalesce(root, fingerprint) AS root"
    return as_table(
        with_roots.selectExpr(*fingerprints.columns, root_expr), "near-duplicates"
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    bits = np.array([_compute_simhash_bits(text, width) for text in texts.to_pylist()])
    return pa.array(np.packbits(bits, axis=1).view(np.int64).ravel())


def _compute_simhash_bits(text: bytes, width: int) -> np.ndarray:
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for words in _iter_word_chunks(text, width):
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(width, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(hashes)
    return 2 * bit_counts > shingle_count


def _iter_word_chunks(text: bytes, width: int) -> Iterator[list[bytes]]:
    """Yield overlapping chunks of words so that each shingle falls in exactly one chunk."""
    words, is_short = [], True
    for match in _CHUNK_PATTERN.finditer(text):
        words += match[0].lower().split()
        if len(words) >= width:
            yield words
            words = words[len(words) - width + 1 :]
            is_short = False
    if is_short:
        yield words
