"""Each operator applied to a folder of tables, with results in a compact form.

Functions take (spark, folder) and return a DataFrame. They read the whole
tables and leave texts out of their results: digests and counts stand for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmend.llm import (
    bpe,
    contamination,
    copies,
    credentials,
    fingerprints,
    licenses,
    negatives,
    passages,
    privacy,
    quality,
    recurrent,
    texts,
    vectors,
    whitening,
    wordpieces,
)
from starmend.sources.tables import read_parquet_table


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return texts.documents(spark, folder).select("doc_id", "text")


def _span_list(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: quality counts, the base verdict and the verdict of the whole cascade."""
    measured = quality.measure_quality(_texts(spark, folder))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of BPE tokens, and digests of the ids and of the text they decode to."""
    encoded = bpe.encode_documents(_texts(spark, folder))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: license phrases, their places and labels, and how freely the text may be reused."""
    return licenses.scan_licenses(_texts(spark, folder)).select(
        "doc_id",
        F.col("n_license_words").alias("n_words"),
        F.col("n_phrases").alias("n_base"),
        F.col("first_phrase").alias("first_word"),
        F.col("last_phrase").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("license_labels", ",").alias("labels"),
        F.col("freedom").alias("score"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets by kind, a digest of those with a known form, and all spans."""
    spans = F.col("secrets")
    known = ("assign", "access", "hex")
    return credentials.scan_secrets(_texts(spark, folder)).select(
        "doc_id",
        *(F.size(_of_kind(spans, kind)).cast("long").alias(f"n_{kind}") for kind in known),
        F.sha2(_span_list(_of_kind(spans, *known)), 256).alias("base_sha256"),
        _span_list(spans).alias("spans"),
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the class of near-copies it belongs to, and whether it stands for the class."""
    return copies.find_copies(_texts(spark, folder))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds a passage of, with the passage's place."""
    benchmark = read_parquet_table(spark, folder, "benchmark")
    found = contamination.find_overlaps(_texts(spark, folder), benchmark)
    return found.select("doc_id", F.explode("overlaps").alias("o")).select("doc_id", "o.*")


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: greedy longest-match pieces, and the words they lie in."""
    return wordpieces.count_pieces(_texts(spark, folder)).select("doc_id", F.col("n_split_words").alias("n_words"), "n_pieces")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: log probabilities by word counts and by a recurrent network.

    Both learn from four fifths of the documents; the others, drawn by a checksum
    of their id, are held out.
    """
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return recurrent.score_documents(_texts(spark, folder), F.pmod(checksum, F.lit(5)) == 1)


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: personal data by kind, a digest of its places, and all spans with those of revealing terms."""
    spans = F.col("private")
    return privacy.find_private(_texts(spark, folder)).select(
        "doc_id",
        *(F.size(_of_kind(spans, kind)).cast("long").alias(f"n_{kind}") for kind in privacy.KINDS),
        F.sha2(_span_list(_of_kind(spans, *privacy.KINDS)), 256).alias("base_sha256"),
        _span_list(spans).alias("spans"),
    )


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words removed because a passage of 35 words or more recurs, and a digest of what is kept."""
    kept = passages.remove_repeated(_texts(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "embeddings")


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Per anchor and positive: the rows of other labels that score nearly as high.

    Every fiftieth row is an anchor. Every seventh has its label moved on by
    one, as if it were mislabelled.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _vectors(spark, folder).select(
        F.col("vec_id").cast("long").alias("id"), label.cast("long").alias("label"), vectors.scaled(F.col("embedding"), 256, bits=26).alias("vector")
    )
    return negatives.mine_negatives(rows, F.col("id") % 50 == 0)


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint, that of its text with a half replaced, and how alike they are."""
    compared = fingerprints.compare_neighbours(_texts(spark, folder))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("fingerprint")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def whitened_vectors(spark: SparkSession, folder: str, most: int = 8) -> DataFrame:
    """Per row and leading component: the whitened value, and how much of the variance the component explains."""
    whole = _vectors(spark, folder).select("vec_id", vectors.scaled(F.col("embedding"), 1024, 100_000).alias("vector"))
    rows, length = vectors.of_usual_length(whole, "vector")
    fitted = whitening.fit(rows, "vector", length, most)
    error = whitening.identity_error(rows, "vector", length, fitted)
    shares = [float(v / fitted.trace) for v in fitted.values]
    return (
        whitening.whiten(rows, "vector", length, fitted)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(fitted.rows).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(F.lit(shares).cast("array<double>"), F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
