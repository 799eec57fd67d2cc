"""Entry points of the form ``(spark, folder) -> DataFrame`` that run the operators on Parquet tables.

The folder contains ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality)``,
``embeddings (vec_id, embedding)`` and ``pages (page_id, url, html)``. Each query runs one operator on
a full table and returns a compact report, with digests in place of long values. Where a report can
be expressed in SQL, a constant provides the DuckDB reference query for its expected output.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    sha2,
    sign,
    size,
    sort_array,
    transform,
)

from tilth.llm.bpe import Tokenizer
from tilth.llm.columns import array_sum
from tilth.llm.extraction import extract_text
from tilth.llm.jaccard_join import jaccard_join
from tilth.llm.licenses import scan_licenses
from tilth.llm.mixing import MixConfig, plan_mix, round_robin_weights
from tilth.llm.neighbours import nearest_neighbours
from tilth.llm.quality import QualityModel, fit_quality
from tilth.llm.repeats import remove_repeats
from tilth.llm.secret_scan import KINDS, PATTERN_KINDS, find_secrets

MIX_CONFIG = MixConfig(round_robin_weights((5, 2, 1)), budget=1.5, max_epochs=2)
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets in each document: counts by kind, a digest of the pattern matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(*kinds: str) -> Column:
        spans = transform(
            filter_by_kind(*kinds),
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_secrets, PATTERN_KINDS),
        sha2(format_spans(*PATTERN_KINDS), 256).alias("base_sha256"),
        format_spans(*KINDS).alias("spans"),
        count_secrets("random"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document under ``MIX_CONFIG``."""
    return plan_mix(read_table(spark, folder, "documents"), MIX_CONFIG).usage()


def is_held_out() -> Column:
    """Flag the 20% of ids whose labels are held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_quality_model(
    spark: SparkSession, folder: str, docs: DataFrame
) -> QualityModel:
    """Train a quality model on ``docs``, excluding the held-out labels."""
    return fit_quality(docs, read_table(spark, folder, "labels").filter(~is_held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``QUALITY_THRESHOLD``."""
    docs = read_table(spark, folder, "documents")
    score = train_quality_model(spark, folder, docs).score(spark, col("text"))
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def load_tokenizer(
    spark: SparkSession, tokenizer_folder: str | None = None
) -> Tokenizer:
    """Load ``TOKENIZER_FILE`` from ``tokenizer_folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer(
        spark, Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_digests() -> list[Column]:
    """Return columns for the length and SHA-256 digest of ``token_ids``."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
    ]


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(spark, tokenizer_folder)
    decoded_df = tokenizer.decode(
        tokenizer.encode(read_table(spark, folder, "documents"))
    )
    return decoded_df.select(
        "doc_id", *token_digests(), sha2("decoded", 256).alias("decoded_sha256")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings and report each document's removal counts and a digest of what remains."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        array_sum(
            transform("removed", lambda span: span["end"] - span["start"]), "long"
        ).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 100 == 0))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and degree, at Jaccard similarity >= 0.8 on five-word shingles."""
    components = jaccard_join(read_table(spark, folder, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text from each web page."""
    return extract_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report where each document mentions a license and which license notices it contains.

    ``score`` is the highest containment score of any notice; an explicit license mention scores 1.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    num_mentions = size("mentions")
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        num_mentions.cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        greatest(array_max("notices.containment"), sign(num_mentions)).alias("score"),
    )


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)
), reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
