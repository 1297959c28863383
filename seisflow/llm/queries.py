"""The text operators applied to the tables of a folder.

Each function takes a session and the folder that holds the tables as
``<name>.parquet`` and returns a DataFrame with one row per document, page,
vector, sequence or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm import (
    embedding_join,
    exact_dedup,
    html_text,
    lexical_search,
    line_dedup,
    near_dedup,
    packing,
    personal_data,
    quality,
    segmentation,
    token_shards,
    toxicity,
)
from seisflow.llm.common import fold_of
from seisflow.session import configure, new_run_dir

#: A document counts as toxic, or as good, from this score on.
THRESHOLD = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens: one row per piece."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer_file("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages it shares with earlier ones."""
    return line_dedup.remove_repeated_passages(_table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of similar vectors and connected component of every embedding."""
    return embedding_join.similar_vectors(_table(spark, folder, "embeddings"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards in training order; one row per sequence."""
    return token_shards.write_training_shards(
        _table(spark, folder, "documents"),
        _tokenizer_file("word_bpe_49k.json"),
        new_run_dir(spark, "training-shards"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    documents = _table(spark, folder, "documents")
    model = quality.fit(documents, _table(spark, folder, "labels"))
    return _scored(documents, quality.quality_score(model, documents), fold_of("doc_id", 5) == 0)


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Best segmentations of every document: their scores, sizes and checksums."""
    found = segmentation.segment_documents(
        _table(spark, folder, "documents"), _tokenizer_file("piece_bpe_32k.model")
    )
    digest = F.transform(
        "segmentations",
        lambda s: F.struct(
            s["score"].alias("score"),
            (F.octet_length(s["ids"]) / 4).cast("long").alias("pieces"),
            F.crc32(s["ids"]).alias("ids_crc32"),
        ),
    )
    return found.select("doc_id", digest.alias("segmentations"), "restored")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    documents = _table(spark, folder, "documents")
    model = toxicity.fit(documents, _table(spark, folder, "labels"))
    return _scored(documents, toxicity.toxicity_score(model, documents), fold_of("doc_id", 4) == 2)


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that answer each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data: counts of the certain kinds, and
    the places of those and of all finds as text (``kind:start:end``)."""
    found = _table(spark, folder, "documents").select("doc_id", personal_data.personal_data("text").alias("found"))
    certain = [kind.name for kind in personal_data.CERTAIN]

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in certain),
        F.sha2(places(of(*certain)), 256).alias("base_sha256"),
        places(F.col("found")).alias("spans"),
    )


def _scored(documents: DataFrame, score, held_out) -> DataFrame:
    return documents.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
