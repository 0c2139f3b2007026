"""Pipeline that turns raw documents into a training mix, one stored stage after another."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.llm.common import held_out
from ledgerpulse.llm.contamination import decontaminate
from ledgerpulse.llm.lines import strip_boilerplate
from ledgerpulse.llm.mixing import mix_sources
from ledgerpulse.llm.quality import score_quality, train_quality
from ledgerpulse.llm.queries import cyclic_weights
from ledgerpulse.llm.simhash import near_duplicates
from ledgerpulse.session import shared_checkpoint_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out("doc_id"))
    rows = docs.select("text", F.struct("*").alias("row"))
    return score_quality(rows, train_quality(docs, labels)).filter("score >= 0.5").select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sources share; ``n_chars`` follows the text."""
    stripped = strip_boilerplate(docs)
    if "n_chars" in docs.columns:
        stripped = stripped.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return stripped.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate component.

    Different texts that share this id all stay, equal ones once.  Documents
    without an id belong to no component; of equal texts among them one stays.
    """
    found = near_duplicates(docs, shingle_words=3, max_distance=2)
    kept = found.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    chosen = docs.join(kept, "doc_id", "left_semi").unionByName(docs.filter("doc_id IS NULL"))
    return chosen.dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights.

    ``copy`` numbers the repetitions of a document; a column of that name is
    replaced, all others stay.
    """
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    mixed = mix_sources(rows, cyclic_weights(docs)).filter("copies > 0").select(
        "document", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return mixed.select(*[F.col(f"document.`{c}`") for c in docs.columns if c != "copy"], "copy")


STAGES = [
    ("quality", keep_quality),
    ("lines", drop_boilerplate),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Every stage's result is written to a new folder beside the session's
    checkpoints, which all executors reach, and goes once the next one is
    complete.  Nulls, empty texts and repeated rows pass through each stage as
    it states; without documents the result is empty.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{number - 1}")
            done.getFileSystem(spark._jsc.hadoopConfiguration()).delete(done, True)
    return docs
