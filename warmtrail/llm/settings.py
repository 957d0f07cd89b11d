"""Table access and production settings shared by the corpus queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from warmtrail.llm.toxicity import ClassifierChain, train_chain

# Spam is predicted first as a feature for the toxicity model. Only toxicity determines rejection.
TOXICITY_CATEGORIES = ("spam", "toxic")
TOXICITY_THRESHOLDS = {"toxic": 0.5}

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
REPEAT_BYTES = 400

# Passages shared across documents are reported if they exceed `PASSAGE_WORDS` words. Fifty words of
# prose are often shorter than `REPEAT_BYTES`, but rarely shorter than `PASSAGE_BYTES`.
PASSAGE_WORDS = 50
PASSAGE_BYTES = 200

JACCARD_THRESHOLD = 0.9

# Embeddings are quantised to integers with a step size of 1 / `EMBEDDING_SCALE`.
EMBEDDING_SCALE = 1024
EMBEDDING_DIMENSIONS = 64
CLUSTER_COUNT = 8
CLUSTER_ROUNDS = 10
CLUSTER_SEED = 3
WHITENING_OFFSET = 100_000
WHITENED_COMPONENTS = 8

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_COPIES = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def train_toxicity_chain(documents: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Train a classifier chain on ``quality`` and ``toxic`` labels, treating quality 0 as spam."""
    category_labels = labels.selectExpr("doc_id", "int(quality) = 0 AS spam", "toxic")
    return train_chain(documents, category_labels, TOXICITY_CATEGORIES)
