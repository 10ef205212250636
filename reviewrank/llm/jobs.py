"""Jobs that run each corpus operator on a directory of tables with production settings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.llm import (
    decontamination,
    html_text,
    jaccard_join,
    line_rules,
    merkle,
    mixing,
    neighbour_quality,
    packing,
    passages,
    pii,
    prefix_trie,
    toxicity,
    url_filter,
)
from reviewrank.llm.corpus import read
from reviewrank.llm.training import is_held_out, predict
from reviewrank.operators.joins import skew_join, repartition_if_small

# Minimum scores for classifying a document as toxic and as high quality, respectively.
TOXIC_FROM, GOOD_FROM = 0.7, 0.5

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.reviewrank.surrogateSecret"

# When true (as in CLI runs), PII replacement fails unless the surrogate key is set.
REQUIRE_KEY_SETTING = "spark.reviewrank.requireSurrogateKey"

# Allow/block rules that take precedence over host reputation.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50+ words duplicated from an earlier document, allowing for edits."""
    return passages.find_passages(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, get_training_labels(labels, "toxic"))
    return predict(
        repartition_if_small(docs, "doc_id"), model.score(F.col("text")), TOXIC_FROM
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the training split and score every document."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    model = neighbour_quality.fit_quality(docs, get_training_labels(labels, "quality"))
    return predict(
        repartition_if_small(docs, "doc_id"), model.score(F.col("text")), GOOD_FROM
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with surrogates and count the replacements."""
    docs = read(spark, data_dir, "documents")
    return pii.replace_pii(docs, get_surrogate_key(spark), count_as="n_replaced")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return html_text.extract_main_text(read(spark, data_dir, "pages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    Pages are joined to labels on the document id at the end of the URL path, as in
    ``/en/17.html``. A page is marked ``bad`` if that document is toxic or low quality.
    """
    pages = read(spark, data_dir, "pages")
    labels = read(spark, data_dir, "labels")
    _, path = url_filter.split_url(F.col("url"))
    doc_id = F.regexp_extract(path, r"/(\d+)(?:/|\.\w+)?$", 1).try_cast("bigint")
    url_doc_ids = pages.select("url", doc_id.alias("doc_id")).dropna().distinct()
    doc_flags = labels.groupBy("doc_id").agg(
        F.expr("bool_or(quality = 0 OR toxic = 1) AS bad")
    )
    url_labels = skew_join(url_doc_ids, doc_flags, ["doc_id"], bound=labels)
    return url_filter.classify_urls(pages, url_labels, URL_RULES)


def source_mix(
    spark: SparkSession, data_dir: str, max_epochs: float = 3.0, seed: int = 42
) -> DataFrame:
    """Compute how many times each document is sampled in the weighted source mix."""
    weight_fn = mixing.cycled_weights(SOURCE_WEIGHTS)
    return mixing.plan_mix(
        read(spark, data_dir, "documents"), weight_fn, max_epochs, seed
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains, verbatim or lightly edited."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.find_leaks(docs, benchmark)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join.cluster_near_duplicates(read(spark, data_dir, "documents"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate document quality from word counts and the fraction removed by the line rules."""
    cleaned = line_rules.clean_lines(read(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "* EXCEPT (text)", "bigint(length(text)) AS n_clean_chars"
    )


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Merkle root of the corpus and an inclusion proof for each document."""
    return (
        merkle.build_manifest(read(spark, data_dir, "documents")).proofs().drop("note")
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix and the number of words saved by sharing it."""
    return prefix_trie.build_trie(read(spark, data_dir, "conversations")).nodes


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    window: int = 1024,
) -> DataFrame:
    """Pack the token ids of all documents into sequences, grouping similar texts together."""
    return packing.pack_documents(
        read(spark, data_dir, "documents"), tokenizer_file, window
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    window: int = 1024,
) -> DataFrame:
    """Return the location and checksum of each document chunk in the packed sequences."""
    pieces = packing.explode_pieces(
        packed_sequences(spark, data_dir, tokenizer_file, window)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    placement_columns = "sequence_id", "offset", "score"
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *placement_columns
    )


def get_training_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``(doc_id, label)`` for ``label_column``, excluding held-out rows."""
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_column).alias("label")
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key. Unkeyed surrogates are open to dictionary attacks."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, "")
    if not key and spark.conf.get(REQUIRE_KEY_SETTING, "false").lower() == "true":
        raise ValueError(f"Set {SURROGATE_KEY_SETTING} to the key for surrogates")
    if not key:
        logging.getLogger(__name__).warning(
            "Set %s to keep surrogates safe", SURROGATE_KEY_SETTING
        )
    return key
