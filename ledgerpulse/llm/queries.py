"""Ready-made runs of the corpus operators over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbering import number_rows
from .common import held_out
from .contamination import benchmark_overlaps
from .forest import near_duplicates as forest_duplicates
from .language import learn_profiles, predict_language
from .licences import find_licences
from .lines import strip_boilerplate
from .manifest import build_manifest, fold, path_digest, prove, row_digest
from .mixing import mix_sources
from .neighbours import nearest_neighbours
from .privacy import STRICT, find_personal_data
from .quality import score_quality, train_quality
from .repair import conversation_digests, repair_conversations
from .simhash import near_duplicates


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def cyclic_weights(documents: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code-point order, documents without a source last."""
    ranked = number_rows(documents.select("source").distinct(), [F.col("source").asc_nulls_last()], "place")
    return ranked.select("source", ((F.col("place") - 1) % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, repeats counted."""
    documents = _table(spark, folder, "documents")
    mixed = mix_sources(documents, cyclic_weights(documents))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that many sources share, and how many lines went."""
    return strip_boilerplate(_table(spark, folder, "documents")).select("doc_id", "text", "removed_lines")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the items and words found."""
    found = benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "equal_words")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model that saw two thirds of the ids."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    weights = train_quality(documents, labels.filter(~held_out("doc_id")))
    return score_quality(documents.select("doc_id", "text"), weights).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by strict kind, a digest of the strict spans, and all spans."""
    strict = F.filter("spans", lambda s: s.strict)
    return find_personal_data(_table(spark, folder, "documents")).select(
        "doc_id",
        *[_count(strict, kind).alias(f"n_{kind}") for kind in STRICT],
        F.sha2(_listing(strict), 256).alias("base_sha256"), _listing(F.col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by profiles of two thirds of the ids."""
    documents = _table(spark, folder, "documents")
    profiles = learn_profiles(documents.filter(~held_out("doc_id")))
    return predict_language(documents, profiles).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names, in order, with the similarity of the best match."""
    return find_licences(_table(spark, folder, "documents")).select(
        "doc_id", F.array_join(F.array_distinct("notices.licence"), ",").alias("licences"),
        F.array_max("notices.dice").alias("dice"), "notices",
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=5).select(
        "query_id", "rank", "vec_id", "score")


def shared_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document over links of at least four fifths equal word shingles."""
    return forest_duplicates(_table(spark, folder, "documents"), words=4, percent=80)


def received_rows(documents: DataFrame, received: str = "received") -> DataFrame:
    """Proof of every document, and whether its text as ``received`` elsewhere still leads to the manifest's root."""
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    # Only digests travel: texts are read once, where they lie.
    rows = documents.select("doc_id", "source", row_digest(*map(F.col, columns)).alias("sent"),
                            row_digest(*[F.col(received if c == "text" else c) for c in columns]).alias("came"))
    manifest = build_manifest(rows, F.col("sent"), "source", "doc_id")
    top = manifest.tops.filter("tree = 0").first()
    return prove(manifest).select(
        "row.doc_id", "leaf", "subroot", F.lit(top and top["digest"]).alias("root"), path_digest(F.col("path")).alias("proof_sha256"),
        fold(F.col("row.came"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation, and a digest of its repaired turns."""
    repaired = repair_conversations(conversations)
    digests = conversation_digests(repaired.turns).withColumnRenamed("conv_id", "of")
    return repaired.conversations.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        *repaired.conversations.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
