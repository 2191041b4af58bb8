"""From raw documents to packed training sequences.

Every stage takes the documents that the stage before it kept, and returns documents
with the same columns; the last returns the packed pieces. Stages are written to the
shared folder and read back, so a lost executor costs no more than one stage.

Documents are told apart by doc_id and text together: rows that repeat both are copies,
different texts under one doc_id are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.exact_duplicates import exact_duplicates
from larder.llm.near_duplicates import near_duplicates
from larder.llm.packing import pack_documents
from larder.llm.passages import repeated_passages, without_spans
from larder.llm.tables import BROADCAST_IDS, corpus_table, rows_of, stored
from larder.llm.toxicity import THRESHOLD, fit_toxicity, score_texts


def keyed(docs: DataFrame) -> tuple[DataFrame, bool]:
    """The columns doc_id, text and row, the whole row, and whether any key was made up.

    A doc_id that is null or that several rows have gives way to a negative key made from it
    and the text, so that only rows equal in both share one."""
    base = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.struct("*").alias("row"))
    shared = stored(base.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("doc_id is null or n > 1").select("doc_id"), "shared-ids")
    n = shared.count()
    if not n:
        return base, False
    marked = shared.filter("doc_id is not null").withColumn("shared", F.lit(True))
    base = base.join(marked.hint("broadcast") if n <= BROADCAST_IDS else marked, "doc_id", "left")
    own = -1 - F.abs(F.shiftright(F.xxhash64("doc_id", "text"), 1))
    return base.select(F.when(F.col("shared") | F.col("doc_id").isNull(), own).otherwise(F.col("doc_id")).alias("doc_id"), "text", "row"), True


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model, learnt from all labels, does not reject."""
    model = fit_toxicity(docs, corpus_table(spark, sf_dir, "labels"), F.lit(True))
    return score_texts(docs.select("text", F.struct("*").alias("row")), model).filter(F.col("score") < THRESHOLD).select("row.*")


def _keep(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents without those that the verdicts drop; there are fewer to drop than to keep."""
    return rows_of(docs, stored(verdicts.filter("not kept").select("doc_id"), "dropped"), "doc_id", among=False)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, and one of each row that was loaded several times."""
    texts, made_up = keyed(docs)
    kept = _keep(texts, exact_duplicates(texts))
    if made_up:
        kept = kept.filter("doc_id >= 0").unionByName(kept.filter("doc_id < 0").dropDuplicates(["doc_id"]))
    return kept.select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    texts, _ = keyed(docs)
    return _keep(texts, near_duplicates(texts)).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has from all later ones. A text may end up empty."""
    texts, _ = keyed(docs)
    cut = without_spans(texts, repeated_passages(texts))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        same = F.col("text").eqNullSafe(F.col("row.text"))
        changed["n_chars"] = F.when(same, F.col("row.n_chars")).otherwise(F.length("text"))
    return cut.select(*[changed.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
