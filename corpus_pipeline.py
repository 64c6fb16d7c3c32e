"""Pipeline from raw documents to packed training sequences, built on ``riskweave.llm`` operators.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages but the last preserve their input columns, regardless of column names. Texts may be of any
length, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.decontamination import decontaminate
from riskweave.llm.jaccard_join import drop_near_duplicates
from riskweave.llm.languages import filter_by_language_share, train_language_model
from riskweave.llm.packing import pack
from riskweave.llm.queries import table
from riskweave.llm.repeated_lines import deduplicate_lines
from riskweave.llm.tokenization import token_pieces
from riskweave.sources.inputs import Inputs
from riskweave.sources.scratch import scratch_scope
from riskweave.sources.tables import ResumingTarget, Target


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on ``lang``; drop texts where no language covers half the words.

    Null, empty and letterless texts are dropped. Duplicate rows are kept or dropped together.
    """
    return filter_by_language_share(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of at least three lines or fifty words; drop documents left empty.

    Shorter spans are kept so the next stage can still detect near-duplicates by their shared lines.
    Null and empty texts and rows without an id are unchanged. Duplicate rows get the same edits.
    """
    return deduplicate_lines(docs, min_lines=3, min_words=50)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard 0.8 on five-word shingles).

    Texts without words and rows without an id are all kept. Rows sharing an id are deduplicated.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of an item in the ``benchmark`` table.

    Null and empty texts are kept. Each row is checked independently, regardless of its id.
    """
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2,048-token sequence.

    A null or empty text yields only its end token, and duplicate rows are packed separately.
    ``packing.assemble_sequences`` concatenates the chunks' ``ids`` into one row per sequence.
    """
    packed = pack(token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, prefix: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each output is written as Parquet and read back, so losing an executor never recomputes an
    earlier stage. A stage's scratch tables are dropped when it finishes.

    Outputs go to the shared checkpoint directory or, given a ``prefix``, to ``<prefix>_<stage>``.
    With a prefix, an interrupted run resumes from its last completed stage if inputs are unchanged.
    """
    target = Target.scratch(spark)
    if prefix:
        sources = {
            name: f"{sf_dir}/{name}.parquet" for name in ("documents", "benchmark")
        }
        input_fingerprint = Inputs(spark, sources).stamp(*sources)
        target = ResumingTarget.of(
            Target(spark, prefix), [name for name, _ in STAGES], input_fingerprint
        )
    df = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            df = target.build(name, partial(stage, spark, df, sf_dir))
    return df
