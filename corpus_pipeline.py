"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written and read back before the next stage.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.language import UNKNOWN, identify_languages
from tidemark.llm.mixing import mix_sources
from tidemark.llm.packing import pack_documents
from tidemark.llm.queries import SOURCE_WEIGHTS, tokenizer_path
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.shingles import near_duplicates
from tidemark.session import read_table, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any language, such as empty ones and those of
    digits and signs alone, and name the language where it is missing."""
    found = identify_languages(docs, keep=COLUMNS[1:])
    return (found.filter(F.col("lang_pred") != UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    extra = near_duplicates(docs).filter("component_id != doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that came before; documents of which
    nothing is left go."""
    found = remove_repeats(docs, whole_characters=True, keep=["lang", "source"])
    text = F.col("kept").cast("string")
    return (found.filter((F.octet_length("kept") > 0) | (F.col("n_bytes") == 0))
            .select("doc_id", text.alias("text"), "lang", "source", F.length(text).cast("long").alias("n_chars")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources have their target weights.  Rows
    that share an id, or have none, are documents of their own."""
    docs = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered", compression="zstd")
    copies = (mix_sources(docs, SOURCE_WEIGHTS, keep=["row"]).filter("taken > 0")
              .select("row", (F.col("taken") / F.col("size")).cast("int").alias("copies")))
    return (docs.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut and pack documents into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", keep_one_of_each),
    ("repeats", cut_repeats),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
