"""Jobs that run each corpus operator on full source tables and return one result row per record."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm import (
    embedding_dedup,
    mixing,
    pseudonyms,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secret_scan,
    sentence_pieces,
    simhash,
    token_store,
)
from beatbook.llm.columns import doc_id, word_count
from beatbook.llm.grouping import settle
from beatbook.llm.tables import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_corpus_table,
    tokenizer_path,
)
from beatbook.sources import scratch
from beatbook.sources.tables import Source

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONF_KEY = "spark.beatbook.pseudonyms.secret"

_DEMO_KEY = "a public key for trial runs"

log = logging.getLogger(__name__)


def similar_embeddings(
    spark: SparkSession, source: Source, threshold: float = embedding_dedup.THRESHOLD
) -> DataFrame:
    """Cluster each label's embeddings by cosine similarity and flag one per cluster to keep."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    return embedding_dedup.group_similar_vectors(embeddings, threshold)


def similar_documents(
    spark: SparkSession,
    source: Source,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate cluster."""
    clusters = simhash.group_near_duplicates(
        _read_documents(spark, source), shingle_words, max_distance
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Check each document against length, repetition and per-language perplexity rules."""
    return quality_rules.apply_quality_rules(_read_documents(spark, source))


def quality_scores(
    spark: SparkSession,
    source: Source,
    max_examples: int = quality_classifier.MAX_EXAMPLES,
) -> DataFrame:
    """Score each document with a byte-level neural network trained without the held-out labels."""
    documents = _read_documents(spark, source)
    is_held_out = quality_classifier.is_held_out()
    train_labels = read_corpus_table(spark, source, "labels").filter(~is_held_out)
    model = quality_classifier.fit_classifier(documents, train_labels, max_examples)
    score = quality_classifier.quality_score(model).alias("score")
    return documents.select(doc_id(), is_held_out.alias("held_out"), score).withColumn(
        "predicted",
        (F.col("score") >= quality_classifier.MIN_QUALITY_SCORE).cast("int"),
    )


def pseudonymised_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Replace PII (identifying numbers, dates and addresses) with keyed pseudonyms and count them.

    The key is read from ``spark.beatbook.pseudonyms.secret``. If it is unset, the job logs a
    warning and falls back to a public demo key, so anyone can reverse the pseudonymisation.
    """
    secret_key = spark.conf.get(SECRET_CONF_KEY, None)
    if not secret_key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONF_KEY
        )
    documents = _read_documents(spark, source).select(doc_id(), "text")
    return pseudonyms.pseudonymise(documents, (secret_key or _DEMO_KEY).encode())


def secret_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of base-rule matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    return secret_scan.find_secrets(_read_documents(spark, source)).select(
        doc_id(),
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def export_tokens(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write token ids to ORC, then read back each document's offset, token count and checksum."""
    output_path = scratch.resolve_output_path(spark, target)
    tokenizer_file = tokenizer_file or tokenizer_path(WORD_TOKENIZER)
    token_store.write_tokens(
        _read_documents(spark, source), tokenizer_file, output_path
    )
    return token_store.read_tokens(spark, output_path).select(
        "doc_id", "start", "n_tokens", token_store.ids_crc32("ids").alias("ids_crc32")
    )


def passage_removals(
    spark: SparkSession, source: Source, min_bytes: int = repeated_passages.MIN_BYTES
) -> DataFrame:
    """Remove passages duplicated from earlier documents and report removal stats per document."""
    deduped_df = repeated_passages.remove_repeated_passages(
        _read_documents(spark, source), min_bytes
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(
    spark: SparkSession,
    source: Source,
    share: float = mixing.SHARE,
    max_repeats: int = mixing.MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Mix sources with weights cycling through 5, 2, 1 and report words sampled per document."""
    doc_sizes = settle(
        _read_documents(spark, source).select(
            doc_id(), "source", word_count().alias("size")
        )
    )
    mix = mixing.plan_mix(
        doc_sizes, F.col("size"), share=share, max_repeats=max_repeats, seed=seed
    )
    return mix.documents.select(
        "document.doc_id", "size", "source_size", "target", "taken"
    )


def piece_encodings(
    spark: SparkSession,
    source: Source,
    model_file: str | None = None,
    dropout: float = sentence_pieces.DROPOUT,
    seed: int = 0,
) -> DataFrame:
    """Encode each document as SentencePiece ids with BPE dropout and check the round trip."""
    model_file = model_file or tokenizer_path(PIECE_MODEL)
    return sentence_pieces.encode_documents(
        _read_documents(spark, source), model_file, dropout, seed
    )


def _read_documents(spark: SparkSession, source: Source) -> DataFrame:
    return read_corpus_table(spark, source, "documents")
