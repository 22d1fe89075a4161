"""Ready-made runs of the operators over a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlayer.llm.collocations import mine_phrases
from rawlayer.llm.decontaminate import find_benchmark_passages
from rawlayer.llm.jaccard_join import similar_groups
from rawlayer.llm.language import identify_language, learn_profiles
from rawlayer.llm.lexical_search import search, write_signatures
from rawlayer.llm.mixing import mix, word_counts
from rawlayer.llm.secret_scan import GENERAL_RULES, scan_secrets
from rawlayer.llm.substring_dedup import remove_repeated_windows
from rawlayer.llm.suffix_dedup import remove_repeated_bytes
from rawlayer.llm.token_store import read_token_store, write_token_store
from rawlayer.llm.toxicity import learn_toxicity, score_toxicity
from rawlayer.llm.vector_join import link_vectors
from rawlayer.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 20-word passages that an earlier place already has."""
    found = remove_repeated_windows(_table(spark, folder, "documents"), width=20, with_text=False)
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by an 80% overlap of their five-word shingles."""
    found = similar_groups(_table(spark, folder, "documents"), percent=80, size=5)
    return found.select("doc_id", "n_shingles", "component_id")


def find_leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    return find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"),
                                   least=0.8, size=5)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes: sources weigh 3, 1, 2 in turn, one and a half times all words."""
    docs = word_counts(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    mixed = mix(docs.select("doc_id", F.array("source").alias("sources"), "size"), (3, 1, 2), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token ids, written to a store and read back."""
    store = new_work_dir(spark, "token_ids")
    write_token_store(_table(spark, folder, "documents"), store,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end=1, by_word=True)
    return read_token_store(spark, store, with_ids=False).drop("ids")


def held_out(id_col: Column) -> Column:
    """A quarter of all documents, by a checksum of the id, is never learned from."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels that aren't held out."""
    docs = _table(spark, folder, "documents")
    scored = score_toxicity(docs, learn_toxicity(docs, _table(spark, folder, "labels"), ~held_out(F.col("id"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = _table(spark, folder, "documents")
    found = identify_language(docs, learn_profiles(docs, ~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-equal embeddings of a label, linked from a cosine of 0.98."""
    return link_vectors(_table(spark, folder, "embeddings"), cosine=0.98)


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 200-byte strings that occur anywhere else."""
    return remove_repeated_bytes(_table(spark, folder, "documents"), width=200).drop("kept")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each general kind, and where all of them are."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    general = [rule.kind for rule in GENERAL_RULES]
    found = scan_secrets(_table(spark, folder, "documents"))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in general]
    base = listed(of(*general))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    docs, signatures = _table(spark, folder, "documents"), new_work_dir(spark, "signatures")
    write_signatures(docs, signatures)
    return search(docs, signatures, _table(spark, folder, "benchmark"), most=20)


def fixed_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of two to four words in each language."""
    return mine_phrases(_table(spark, folder, "documents"), least=30, longest=4, percent=80, most=2000)
