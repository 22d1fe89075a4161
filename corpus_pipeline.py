"""From raw documents to token ids of a clean, mixed training corpus.

Toxic documents go, one document of each group of similar ones stays,
documents that hold benchmark items go, sources are mixed to their target
weights, and the mix is written as token ids.  Each stage reads what the one
before it has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rawlayer.llm.decontaminate import drop_contaminated
from rawlayer.llm.jaccard_join import one_of_each_group
from rawlayer.llm.mixing import mixed_rows
from rawlayer.llm.token_store import read_token_store, write_token_store
from rawlayer.llm.toxicity import drop_toxic, learn_toxicity
from rawlayer.session import new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.3, learned from every label: none is needed to judge the scores."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_toxic(docs, learn_toxicity(docs, labels), most=0.3)


def without_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with an 80% overlap of five-word shingles."""
    return one_of_each_group(docs, percent=80, size=5)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), least=0.8, size=5)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources at weights 3, 1, 2 in turn, one and a half times all words, no document more than twice."""
    return mixed_rows(docs, weights=(3, 1, 2), share=1.5, most=2)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as token ids: written to a store, and its documents listed from there."""
    store = new_work_dir(spark, "token_ids")
    write_token_store(docs, store, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end=1, by_word=True)
    return read_token_store(spark, store, with_ids=False).drop("ids")


STAGES = [
    ("toxicity", without_toxic),
    ("n-gram Jaccard join", without_similar),
    ("benchmark decontamination", without_benchmark),
    ("mixing sources", mixed),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
