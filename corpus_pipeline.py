"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input columns,
regardless of their names. Texts are read without truncation, null text is treated as empty, IDs
may be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from warmtrail.llm import settings
from warmtrail.llm.exact_dedup import drop_exact_duplicates
from warmtrail.llm.mixing import mix_sources
from warmtrail.llm.queries import build_packing_layout
from warmtrail.llm.simhash import drop_near_duplicates
from warmtrail.llm.toxicity import drop_toxic
from warmtrail.sources.scratch import as_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier chain trained on ``labels`` in ``sf_dir``.

    Each row is classified by its text alone, so duplicate rows get the same result. A probability
    equal to the threshold counts as toxic. If there are no labels, all rows are kept.
    """
    chain = settings.train_toxicity_chain(docs, settings.read(spark, sf_dir, "labels"))
    return drop_toxic(docs, chain, settings.TOXICITY_THRESHOLDS)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences.

    Keeps the longest text, breaking ties by smallest ID. All null and blank texts collapse to a
    single row, as does each set of duplicate rows.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of SimHash near-duplicates.

    Keeps the smallest ID, with nulls ordered last. Null and blank texts form one group, and
    duplicate rows collapse to a single row.
    """
    return drop_near_duplicates(docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Copies keep their ID.

    Null counts as its own source. Texts with no words are dropped, and duplicate rows share their
    allotted copies.
    """
    return mix_sources(
        docs, settings.SOURCE_WEIGHTS, settings.MIX_SCALE, settings.MAX_COPIES
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, returning each chunk's token IDs and position in a sequence.

    Duplicate rows are packed separately, empty text yields only the end token, and long texts are
    split into chunks.
    """
    return build_packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back.
    """
    docs = settings.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir), name)
    return docs
