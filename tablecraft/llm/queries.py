"""The operators of this package applied to the corpus tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm import bpe, filter_audit, mixing, passage_dedup, personal_data, secret_scan, sharding, simhash, token_alignment, toxicity, url_filter, vector_dedup, vector_search

#: Rules for the crawl's hosts: verdict, host with its subdomains, start of the path.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def corpus(spark: SparkSession, root: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document and digests of its token ids and of the text decoded from them."""
    return bpe.round_trip_digests(corpus(spark, root), bpe.default_vocabulary_path())


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: 3-word shingles, at most 3 differing bits."""
    found = simhash.near_duplicates(corpus(spark, root), shingle_words=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the basic kinds' spans, and all spans."""
    found = secret_scan.find_secrets(corpus(spark, root).select("doc_id", "text"))
    base = [r.kind for r in secret_scan.BASE_RULES]
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(written(F.filter("secrets", lambda s: s["rule"] < len(base))), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in 16 shards that all have the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = corpus(spark, root).select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = sharding.proportional_shards(rows, 16, shuffle_by=["doc_id", "text_crc32", "size"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes from every document, with its source's size and target."""
    mixed = mixing.mix(corpus(spark, root).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.positions")


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones; the others are held out."""
    docs, labels = corpus(spark, root).select("doc_id", "text"), corpus(spark, root, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    index = toxicity.fit(docs, labels.where(~held_out))
    scored = docs.withColumn("found", toxicity.toxicity(spark, F.col("text"), index))
    return scored.select("doc_id", held_out.alias("held_out"), "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL under URL_RULES."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_filter.judge(corpus(spark, root, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Number of links and component of every embedding, linked at a cosine of 0.9 or more."""
    found = vector_dedup.near_duplicates(corpus(spark, root, "embeddings"), threshold=0.9)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other embeddings by inner product of every fiftieth one."""
    vectors = corpus(spark, root, "embeddings")
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: strict matches by kind with a digest of their spans, and all spans."""
    docs = corpus(spark, root).select("doc_id", "text")
    found = docs.select("doc_id", personal_data.personal_data(spark, F.col("text"), personal_data.fit(docs)).alias("found"))
    base = F.filter("found", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in personal_data.KINDS], F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove in each language, at every step of all their 120 orders."""
    docs = filter_audit.document_failures(corpus(spark, root), corpus(spark, root, "labels"))
    return filter_audit.interactions(docs, "ABCDE", part="lang", marks=["good", "toxic"])


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many lie in passages of 50 words that an earlier one has, and a digest of the rest."""
    found = passage_dedup.without_repeats(corpus(spark, root).select("doc_id", "text"), window=50)
    return found.select("doc_id", F.col("kept.words").alias("n_words"), F.col("kept.removed").alias("n_removed"), F.sha2("kept.text", 256).alias("kept_sha256"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how usual its links are in the whole corpus."""
    return token_alignment.alignment(corpus(spark, root), *token_alignment.default_vocabulary_paths())
