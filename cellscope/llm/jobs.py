"""Corpus jobs over the stored ``documents`` and ``pages`` tables, one row per document or page."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import (
    exact_dedup,
    fingerprints,
    hard_negatives,
    jaccard_join,
    language,
    main_text,
    mixing,
    neighbours,
    packing,
    piece_codec,
    quality,
    substring_dedup,
    token_alignment,
    url_filter,
    word_tokens,
)
from cellscope.llm.samples import held_out
from cellscope.session import ensure_importable
from cellscope.sources.tables import scan_table


def _tokenizer_file(name: str) -> str:
    """Text of a tokenizer file, which travels to the executors with the tasks."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    model = piece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ensure_importable(spark)
    docs = scan_table(spark, folder, "documents")
    coded = docs.select("doc_id", piece_codec.round_trip(F.coalesce("text", F.lit("")), model).alias("coded")).select("doc_id", "coded.*")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.duplicate_groups(scan_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mixing.mix(scan_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = scan_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


#: A document counts as good from this score on.
GOOD = 0.3


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs, labels = scan_table(spark, folder, "documents"), scan_table(spark, folder, "labels")
    model = quality.fit(docs, labels.where(~held_out()), metadata=["n_chars"])
    scored = quality.with_quality(docs, model, metadata=["n_chars"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the language labels outside the held-out fold."""
    docs = scan_table(spark, folder, "documents")
    model = language.fit(docs.where(~held_out()))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_accepted")


def edit_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how like it stays when its second half gives way to the next document."""
    ensure_importable(spark)
    docs = scan_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    pairs = (
        neighbours.in_ranges(docs, "doc_id")
        .withColumn("next_text", F.coalesce(F.lead("text").over(neighbours.window()), F.lit("")))
        .select("_range", "_guest", "_id", "doc_id", size.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    )
    prints = pairs.select(
        "_range",
        "_guest",
        "_id",
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint("text").alias("fingerprint"),
        fingerprints.fingerprint("edited").alias("edited_fingerprint"),
    )
    return (
        prints.withColumn("next", F.lead("fingerprint").over(neighbours.window()))
        .where(~F.col("_guest"))
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            fingerprints.likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
        )
    )


URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl may use each page's URL; where no rule decides, the URLs that rules decide are learned from."""
    pages = scan_table(spark, folder, "pages").select("page_id", "url")
    rule = url_filter.fitting_rule(url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url")), URL_RULES)
    blocked = F.array(*[F.lit(own) for own, verdict in URL_RULES.items() if verdict == url_filter.BLOCK])
    labelled = pages.select("url", rule.alias("rule")).where("rule is not null").select("url", F.array_contains(blocked, F.col("rule")).cast("int").alias("unwanted"))
    judged = url_filter.judge(pages, URL_RULES, labelled)
    return judged.select("page_id", "host", "path", "rule", "verdict", "url_score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 or more words that occur earlier."""
    kept = substring_dedup.without_repeats(scan_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 % or more, directly or through others."""
    return jaccard_join.similar_groups(scan_table(spark, folder, "documents"), shingle=3, percent=90)


#: Put after every document of a packed sequence.
END_OF_DOCUMENT = 1


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every part of every document in training sequences of 2048 tokens."""
    file = _tokenizer_file("word_bpe_49k.json")
    docs = scan_table(spark, folder, "documents")
    pieces = packing.pack(docs, lambda texts: word_tokens.encoder_of(file).encode(texts), end_id=END_OF_DOCUMENT)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common these links are."""
    model = piece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = scan_table(spark, folder, "documents")
    aligned = token_alignment.align(docs, _tokenizer_file("byte_bpe_50k.json"), model, shown=lambda groups: hashlib.sha256(groups).hexdigest())
    return aligned.withColumnRenamed("groups", "groups_sha256")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's own positives.

    Components become whole numbers, so scores are exact. Every seventh id carries the next
    label, as wrongly labelled rows do, and every hundredth is an anchor.
    """
    rows = scan_table(spark, folder, "embeddings").where(hard_negatives.finite(F.col("embedding")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    rows = rows.select("vec_id", moved.alias("label"), whole.alias("vector"))
    found = hard_negatives.hard_negatives(rows, rows.where("vec_id % 100 = 0"))
    return found.withColumns({name: F.col(name).cast("long") for name in ("positive_score", "negative_score")})
