"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes a session, the current documents and the input table folder. All stages except the
last preserve their input columns. Each result is materialized in the shared folder, so losing an
executor only reruns that executor's tasks. Every stage returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm import (
    mixing,
    quality_classifier,
    secret_scan,
    sentence_pieces,
    simhash,
)
from beatbook.llm.columns import word_count
from beatbook.llm.grouping import settle
from beatbook.llm.tables import PIECE_MODEL, read_corpus_table, tokenizer_path
from beatbook.operators.reshape import unused_name


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and filter out low-scoring documents.

    Scores depend only on the text, with null treated as empty. If no document has a label, all
    documents are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~quality_classifier.is_held_out()
    )
    score = quality_classifier.quality_score(
        quality_classifier.fit_classifier(docs, labels)
    )
    return docs.filter(score >= quality_classifier.MIN_QUALITY_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of SimHash near-duplicates.

    Exact duplicates share a cluster, as do all texts that are null or contain no words.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars`` where masking changes the text length.

    No rows are dropped. Rows without secrets are unchanged, including their nulls.
    """
    length_column = unused_name("length_before", docs)
    same_length = F.length("text").eqNullSafe(F.col(length_column))
    return (
        secret_scan.mask_secrets(docs.withColumn(length_column, F.length("text")))
        .withColumn(
            "n_chars", F.when(same_length, F.col("n_chars")).otherwise(F.length("text"))
        )
        .drop(length_column)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source has its target share of words.

    Upsampled copies keep their id. Null is treated as a separate source, and texts without words
    are dropped.
    """
    return mixing.plan_mix(docs, word_count()).whole_documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row with SentencePiece, varying the segmentation for each copy of a document.

    The mixing stage writes copies consecutively. A copy separated from its original gets the same
    segmentation as the original. Null and empty texts produce no token ids, and columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    return sentence_pieces.encode_documents(
        docs, tokenizer_path(PIECE_MODEL), vary_repeats=True
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the tokenized corpus."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
