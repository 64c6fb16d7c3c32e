"""Queries that run each corpus operator with standard settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.decontamination import contamination_report
from riskweave.llm.hidden_markov import score_texts, train_markov_model
from riskweave.llm.jaccard_join import similarity_classes
from riskweave.llm.languages import identify_languages, train_language_model
from riskweave.llm.packing import pack
from riskweave.llm.personal_data import PII_TYPES, find_personal_data
from riskweave.llm.repeated_lines import remove_repeated_runs
from riskweave.llm.secret_scan import BASE_RULES, find_secrets
from riskweave.llm.spans import count_spans_of_kind, format_spans
from riskweave.llm.tokenization import token_pieces
from riskweave.llm.toxicity import score_toxicity, train_toxicity_model
from riskweave.llm.vector_search import top_k_inner_products, quantise
from riskweave.llm.word_table import BytePairs, decode, encode

TOXICITY_THRESHOLD = 0.3


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    """Flag documents in the fold held out from training. Null ids are always held out."""
    doc_fold = F.crc32(F.col("doc_id").cast("string")) % num_folds
    return F.coalesce(doc_fold == held_out_fold, F.lit(True)).alias("held_out")


def _summarise_spans(
    findings: DataFrame, base_spans: Column, kinds: list[str]
) -> DataFrame:
    """Return per-kind counts and a digest of ``base_spans``, plus all spans formatted as text."""
    return findings.withColumn("base", base_spans).select(
        "doc_id",
        *(
            count_spans_of_kind(F.col("base"), kind).alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, with their count and coverage."""
    docs = table(spark, sf_dir, "documents")
    return contamination_report(docs, table(spark, sf_dir, "benchmark"))


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed."""
    return remove_repeated_runs(table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's main language and language mix, training on 75% of the documents."""
    docs = table(spark, sf_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "languages")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the credential spans in each document."""
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("spans", lambda span: span.kind.isin(kinds))
    return _summarise_spans(
        find_secrets(table(spark, sf_dir, "documents")), base_spans, kinds
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    return similarity_classes(table(spark, sf_dir, "documents"), width=3, threshold=0.9)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their positions and checksums."""
    pieces = token_pieces(table(spark, sf_dir, "documents"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    kinds = [pii_type.name for pii_type in PII_TYPES if pii_type.certain]
    base_spans = F.filter("spans", lambda span: span.certain)
    return _summarise_spans(
        find_personal_data(table(spark, sf_dir, "documents")), base_spans, kinds
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top ten neighbours of every hundredth vector by quantised inner product."""
    vectors = table(spark, sf_dir, "embeddings").select(
        "vec_id", quantise(F.col("embedding")).alias("vector")
    )
    return top_k_inner_products(vectors, F.col("vec_id") % 100 == 0)


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on 90% of the documents."""
    docs = table(spark, sf_dir, "documents")
    held_out = _is_held_out(10, 0)
    model = train_markov_model(docs.where(~held_out))
    train_tokens = F.lit(model.vocabulary.total).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 75% of the labels."""
    docs = table(spark, sf_dir, "documents")
    held_out = _is_held_out(4, 2)
    model = train_toxicity_model(docs, table(spark, sf_dir, "labels").where(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", predicted)


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    bpe = BytePairs.load()
    encoded = encode(table(spark, sf_dir, "documents"), bpe).withColumns(
        {"n_tokens": F.size("ids").cast("long"), "ids_sha256": F.sha2("packed", 256)}
    )
    passthrough_columns = ["doc_id", "n_tokens", "ids_sha256"]
    return decode(encoded, bpe, passthrough_columns).select(
        *passthrough_columns, F.sha2("text", 256).alias("decoded_sha256")
    )
