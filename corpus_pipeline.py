"""Turn raw documents into token ids: quality filtering, near-deduplication, redaction, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from tilth.llm import queries
from tilth.llm.jaccard_join import drop_near_duplicates
from tilth.llm.mixing import plan_mix
from tilth.llm.secret_scan import redact_secrets
from tilth.llm.staging import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on ``docs`` and the dataset's ``labels``, then drop rows below the threshold.

    Null text is scored as empty, and identical texts get the same score. If there are no labels, all rows are kept.
    """
    score = queries.train_quality_model(spark, sf_dir, docs).score(spark, col("text"))
    return docs.filter(score >= queries.QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate cluster to one row with the lowest id. Texts with no words are not clustered."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in the ``text`` column. No rows are dropped, and null text remains null."""
    return _refresh_n_chars(redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each row once per epoch that samples it, with the sampled words. Rows with no words are dropped."""
    return _refresh_n_chars(plan_mix(docs, queries.MIX_CONFIG).documents())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``(doc_id, source, token_ids, n_tokens, ids_sha256)``. Null text yields no tokens."""
    encoded_df = queries.load_tokenizer(spark).encode(docs)
    return encoded_df.select("doc_id", "source", "token_ids", *queries.token_digests())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("secret_scans", mask_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the dataset's ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for name, stage in upstream_stages:
            docs = workspace.stage(stage(spark, docs, sf_dir), name)
        return workspace.result(last_stage(spark, docs, sf_dir), last_name)


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )
