"""The operators applied to whole tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm import chat_format, decontamination, exact_dedup, html_text, language_id, line_dedup, mixing, near_dup, nearest, spelling, token_alignment, toxicity, url_filter
from reelspark.llm.common import cut_lineage, fold, read_parquet


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, lines dropped and the SHA-256 of the text that is left."""
    out = line_dedup.drop_common_lines(read_parquet(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the row of its text that stays, and the size of its group."""
    return exact_dedup.mark_duplicates(read_parquet(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash as 16 hex digits and the smallest id of its group."""
    out = near_dup.near_duplicates(read_parquet(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return out.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the predicted language, learned from the documents outside the held-out fold."""
    docs = read_parquet(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    model = language_id.train(docs.where("not held_out"))
    return language_id.identify(docs, model)


# Target shares of all tokens by language of the training mix.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the rate at which the training mix uses it."""
    docs = read_parquet(spark, data_dir, "documents")
    return mixing.mix(docs, docs, "lang", LANGUAGE_SHARES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how likely it is toxic, learned from the labels outside the held-out fold."""
    docs = read_parquet(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    labels = read_parquet(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs.where("not held_out").select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score(docs, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the benchmark items they contain, and how much of each item."""
    found = decontamination.contaminated(read_parquet(spark, data_dir, "documents"), read_parquet(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "coverage")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its article's text."""
    pages = read_parquet(spark, data_dir, "pages")
    return html_text.extract(pages, html_text.train(pages))


# (host, path prefix, verdict); the longest rule that fits a URL decides.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: whether its URL is allowed, by rule or by its host's reputation.

    A page's outcome comes from the labels of the document that its path
    numbers: good if of good quality and not toxic.
    """
    pages, labels = read_parquet(spark, data_dir, "pages"), read_parquet(spark, data_dir, "labels")
    host, path = url_filter.split_url(F.col("url"))
    number = F.expr("try_cast(_number as bigint)").alias("doc_id")
    numbered = pages.select(host.alias("host"), F.regexp_extract(path, "/([0-9]+)", 1).alias("_number")).select("host", number)
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")
    return url_filter.judge_urls(pages, numbered.join(labels, "doc_id").select("host", good), URL_RULES)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and trainable text, read back from its formatted examples."""
    talks = chat_format.read_back(chat_format.format_examples(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("replies", "")
    return talks.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = read_parquet(spark, data_dir, "embeddings")
    return nearest.search(cut_lineage(nearest.build_index(vectors)), vectors.where("vec_id % 100 = 0"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word with its near words' number, its commoner form and the root of its forms."""
    return spelling.variants(docs)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how the tokens of a byte-level BPE and a SentencePiece model align."""
    out = token_alignment.align(read_parquet(spark, data_dir, "documents"), digest=True)
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
