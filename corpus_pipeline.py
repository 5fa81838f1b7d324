"""From landed documents to token ids for training, in five stages.

Each stage takes (spark, docs, folder of landed tables) and returns a
DataFrame; its result is stored as Parquet before the next one reads it.

Rows that repeat a doc_id and its text are one document, as are rows without a
doc_id that hold the same text.  Different texts under one doc_id are documents
of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, credentials, minhash, mixing, toxicity
from ledgerline.llm.tables import landed, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the grammar learned from the labels rejects."""
    return toxicity.drop_toxic(docs, toxicity.landed_grammar(spark, docs, folder))


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it new to ``docs``."""
    while name in docs.columns:
        name = "_" + name
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that holds a number for every document, and its
    name.  The number is the doc_id.  Documents without one, and all but one of
    the different texts that share one, get a hash instead, above usual ids."""
    key, first, text = (_unused(docs, name) for name in ("_document", "_first", "_hash"))
    doc_id = F.col("doc_id").cast("long")
    hashed = docs.withColumn(text, F.xxhash64("text"))
    shared = hashed.where("doc_id is not null").groupBy(doc_id.alias(key)).agg(F.min(text).alias(first), F.max(text).alias("last"))
    shared = stored(shared.where(F.col(first) != F.col("last")).drop("last"), "shared-ids")
    made = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(2**62)
    own = F.when(F.col(first).isNull() | (F.col(first) == F.col(text)), doc_id)
    keyed = hashed.join(shared.withColumnRenamed(key, key + "_id"), doc_id == F.col(key + "_id"), "left")
    return keyed.select(*[hashed[c] for c in docs.columns], F.coalesce(own, made).alias(key)), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near copies, in one row.
    Documents without words stay."""
    keyed, key = _keyed(docs)
    groups = minhash.near_duplicate_groups(keyed.select(F.col(key).alias("doc_id"), "text"))
    kept = groups.where("kept").select(F.col("doc_id").alias(key))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return credentials.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their share of
    words.  A document taken twice is there twice; the rows of one document in
    a source are taken together."""
    keyed, key = _keyed(docs)
    sizes = mixing.word_counts(keyed.select(F.col(key).alias("doc_id"), "source", "text"))
    sizes = sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    mixed = mixing.mix_sizes(sizes, weights=[3, 1, 2]).where("copies > 0")
    taken = mixed.select("doc_id", "source", F.array_repeat(F.lit(True), F.col("copies").cast("int")).alias("taken"))
    same = (keyed[key] == taken["doc_id"]) & keyed["source"].eqNullSafe(taken["source"])
    copy = _unused(docs, "_copy")
    return keyed.join(taken, same).select(*[keyed[c] for c in docs.columns], F.explode(taken["taken"]).alias(copy)).drop(copy)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, token_ids) of every document."""
    return bpe.encode_texts(docs, bpe.rank_table(), keep="ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = landed(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
