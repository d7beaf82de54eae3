"""Each text operator applied to the whole tables of one input folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetalloc.llm import embedding_links, language_id, whitening
from fleetalloc.llm.chat import fold, read_trained, read_turns, render
from fleetalloc.llm.credentials import learn_formats, scan
from fleetalloc.llm.decontamination import contaminated
from fleetalloc.llm.extraction import main_text
from fleetalloc.llm.language_codes import CODES
from fleetalloc.llm.line_dedup import dedup_lines
from fleetalloc.llm.mixing import mix
from fleetalloc.llm.quality_model import classify, fit
from fleetalloc.llm.quality_rules import quality_rules
from fleetalloc.llm.simhash import near_duplicates


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources by weights 3, 1, 2 takes of each document."""
    mixed = mix(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "epochs", "taken")


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier document holds."""
    return dedup_lines(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row for each such pair."""
    found = contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "equal_tokens", "start")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(_table(spark, data_dir, "documents"), shingle=3, radius=3)
    return groups.select(F.col("id").alias("doc_id"), "fingerprint", "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules(_table(spark, data_dir, "documents")).drop("own_digest", "own_host")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its training text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = turns.select("conv_id", "turn", "role", "text").withColumn("seq", F.row_number().over(order))
    chats = render(fold(rows.select("conv_id", "seq", F.col("seq").alias("message"), F.lit("message").alias("kind"), "role", "text")))
    said = F.transform(read_turns(F.col("formatted")), lambda turn: F.concat(turn, F.lit("\n")))
    read = chats.select("conv_id", "formatted", said.alias("said"), F.array_join(
        read_trained(F.col("formatted"), F.col("loss_spans")), "").alias("trained"))
    return read.select(
        "conv_id", F.size("said").cast("long").alias("n_turns"), F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a network trained on labelled ones.

    Documents with a CRC-32 of their id divisible by 5 are held out from training.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, data_dir, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = classify(docs, fit(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and every page; ``doc_id`` is null for pages, ``page_id`` for documents.

    A document's source takes the place of a page's host, and its ``lang`` that of the declared language.
    """
    docs = _table(spark, data_dir, "documents").select(
        F.struct(F.col("doc_id"), F.lit(None).cast("long").alias("page_id")).alias("id"),
        F.concat(F.lit("source "), "source").alias("host"), F.lower("lang").alias("declared"), F.lit("").alias("mark"), "text")
    pages = language_id.page_texts(_table(spark, data_dir, "pages")).withColumn("id", F.struct(F.lit(None).cast("long").alias("doc_id"), F.col("id").alias("page_id")))
    return language_id.identify(docs.unionByName(pages), codes=CODES).select("id.doc_id", "id.page_id", "language", "probability")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts and spans of the base patterns, and all spans with those of learned formats."""
    docs = _table(spark, data_dir, "documents")
    found = scan(docs, learn_formats(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span.startswith(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(F.array_join("base", ","), 256).alias("base_sha256"), F.array_join("spans", ",").alias("spans"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; one of each group, that with the smallest id, is kept."""
    rows = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    found = embedding_links.near_duplicates(rows, threshold=0.93)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its eight leading principal components, scaled to variance 1.

    Entries become integers with a precision of 1/1024.  Embeddings that are
    null or have an entry that is null, not finite or beyond 2**40 are left out,
    as are those whose length is not the usual one.
    """
    number = F.transform(F.col("embedding").cast("array<double>"), lambda v: F.when(F.abs(v) < 2.0**40, F.floor(v * 1024) + 100_000))
    points = whitening.same_length(_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), number.alias("vector")))
    model = whitening.fit(points, components=8)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]) if len(model.variances) else F.array().cast("array<double>")
    return whitening.whiten(points, model).select(
        F.col("id").alias("vec_id"), "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.try_element_at(shares, F.col("component")).alias("explained"), F.lit(whitening.identity_error(points, model)).alias("identity_error"))
