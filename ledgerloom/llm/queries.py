"""Ready-to-run jobs of this subpackage: each applies an operator to its whole input table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import ann, bpe, chat, decontam, dedup, html, lm, multi_index, pii, quality, repeats, urls
from ledgerloom.llm.common import read

URL_RULES = [
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]
#: Names of hosts that sell pills, bets, adult content or adverts.
SPAM_HOST = r"pill|spam|casino|porn|xxx|viagra|betting|(^|[.-])(bets?|adult|ads?)([.-]|$)"


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(kind: str) -> Column:
    return F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, and all spans."""
    found = pii.find_pii(read(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("pii", lambda s: s["kind"].isin(pii.BASE_KINDS))
    return found.select("doc_id", *map(count_kind, pii.BASE_KINDS), F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("pii")).alias("spans"))


def chat_windows(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted as training windows and read back, with digests of turns and loss text."""
    turns = chat.read_turns(chat.format_windows(conversations))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["target"]), lambda t: t["text"]), "")
    windows = turns.select("conv_id", "window", "n_chars", F.size("turns").alias("n"), told.alias("told"), loss.alias("loss"))

    def whole(part: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("window", part))), lambda w: w[part]), "")

    return (
        windows.groupBy("conv_id")
        .agg(F.sum("n").alias("n_turns"), whole("told").alias("told"), whole("loss").alias("loss"), F.sum("n_chars").alias("formatted_chars"))
        .select(
            "conv_id",
            "n_turns",
            F.sha2("told", 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.col("formatted_chars").cast("long").alias("formatted_chars"),
        )
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL.

    The block list has the hosts that live on other hosts' articles, and those with a spam name.
    """
    pages = read(spark, root, "pages").select("page_id", "url", "html")
    spam = pages.select(urls.host_of(F.col("url")).alias("host")).distinct().filter(F.col("host").rlike(SPAM_HOST))
    return urls.judge_urls(pages, urls.copying_hosts(pages).unionByName(spam), URL_RULES)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage like a benchmark item, with the item and their similarity."""
    return decontam.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def default_vocabulary() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_ids(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded by a byte-level BPE vocabulary and decoded again, with digests of both."""
    tokens = bpe.load_ranks(vocabulary or default_vocabulary())
    encoded = read(spark, root, "documents").select("doc_id", bpe.encode(F.col("text"), tokens).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), tokens), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, without the site's templates."""
    texts = html.extract_text(read(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model that has learnt from four fifths of the labelled ones."""
    documents, labels = read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train(documents, labels.filter(~held_out).select("doc_id", F.col("quality").alias("label")))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPT).cast("int"))


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return dedup.classify(read(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is a multiple of 20."""
    return ann.search(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is by the word pairs of all others."""
    return lm.score_documents(read(spark, root, "documents"))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate vectors of the same label: links and class of every vector."""
    return multi_index.link_vectors(read(spark, root, "embeddings"))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one that repeats most often, and digests of all of them and of the text without repeats."""
    found = documents.select("doc_id", repeats.find_runs(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.collapsed")
    told = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    order = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    return found.withColumn("top", F.array_min(order)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"top.{name}").alias(name) for name in ("start", "length", "period")),
        F.floor(1000 * F.col("top.length") / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(told, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
