"""Jobs over the text tables: each takes (spark, tables_dir), runs one operator over a whole table and returns a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.benchmark_overlap import overlap_report
from tickboard.llm.fingerprint_groups import fingerprint_groups
from tickboard.llm.language_id import fitted_model, held_out, language_column
from tickboard.llm.jaccard_join import similar_documents
from tickboard.llm.license_scan import license_report
from tickboard.llm.line_dedup import without_repeated_lines
from tickboard.llm.quality_rules import failed_rules, measures
from tickboard.llm.secret_scan import KNOWN_FORMS, secret_report
from tickboard.llm.sharding import shard_documents
from tickboard.llm.source_mixing import mix_sources
from tickboard.llm.staging import staged_alone
from tickboard.llm.url_rules import DEFAULT_RULES, judge_urls, site_rule
from tickboard.sources.tables import read_table

SITE_RULES = (
    site_rule("org/", "allow"),
    site_rule("example.org/es/", "block"),
    site_rule("example.org/en/1", "block"),
    site_rule("com/fr/", "allow"),
    site_rule("com/de/", "block"),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address; a site rule wins over the unwanted host words."""
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), SITE_RULES + DEFAULT_RULES)
    site = F.col("rule").isin([r.name for r in SITE_RULES])
    return judged.select("page_id", "host", "path", F.when(site, F.col("rule")).alias("rule"), "verdict", F.col("rule").alias("fitted"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 40 with nearly equal bytes, and its slot in the shard."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    crc = F.coalesce(F.crc32("text"), F.lit(0)).cast("long")
    slim = docs.select("doc_id", "text", crc.alias("text_crc32"))
    return shard_documents(slim).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, by source weight."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measures of every document, the rules it fails, and whether it is kept."""
    judged = measures(read_table(spark, tables_dir, "documents").select("doc_id", "text")).withColumn("failed", failed_rules())
    q = F.col("quality")
    base_failed = (q["n_words"] < 10) | (100 * q["n_repeat_words"] > 20 * q["n_words"])
    return judged.select(
        "doc_id",
        *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed.alias("base_failed"),
        (~base_failed & (F.size("failed") == 0)).alias("kept"),
        "failed",
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and wordings found in every document."""
    found = license_report(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and random tokens in every document, as spans."""
    report = secret_report(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.col("known")[i]).cast("long").alias(f"n_{form[0]}") for i, form in enumerate(KNOWN_FORMS)]
    known = written(F.array_sort(F.flatten("known")))
    return report.select("doc_id", *counts, F.sha2(known, 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = docs.select("doc_id", held_out().alias("held_out"), language_column(fitted_model(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in a benchmark text, and in which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    report = overlap_report(docs, read_table(spark, tables_dir, "benchmark").select("item_id", "text"))
    items = F.col("items")
    return report.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated"
    )


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies, named by its smallest document id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = staged_alone(spark, lambda: similar_documents(docs), "similar-documents")
    named = found.groupBy(F.col("component").alias("named")).agg(F.min("doc_id").alias("lowest"))
    return found.join(named, F.col("component") == F.col("named"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("lowest")).alias("component_id")
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat, exactly or nearly, a line before them in the corpus."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def fingerprint_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of documents with nearly the same one."""
    found = fingerprint_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    written = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", written.alias("fingerprint"), "component_id")
