"""Raw documents to token ids, in five stages.

Each stage is a function of (spark, docs, folder): ``docs`` is what the stage
before it kept, ``folder`` the table folder the documents came from. All but the
last return the columns of ``documents``. ``run`` writes every stage's rows as
Parquet and hands them on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.bpe import encoded, word_vocabulary
from contrail.llm.language import UNDETERMINED, trained_network, with_language
from contrail.llm.mixing import mixed_documents
from contrail.llm.ngram_join import near_copies
from contrail.llm.passages import without_repeated_passages
from contrail.llm.tables import read_table
from contrail.operators.lineage import written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAST_SCORE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents whose language cannot be told."""
    found = with_language(docs, trained_network(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies. Documents without an
    id cannot be told apart and stay."""
    copies = near_copies(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that earlier documents hold; drop documents left without a word."""
    cut = without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.where((F.col("removed_words") == 0) | F.col("text").rlike(r"\S")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take of each source as many words as its weight asks for; a document taken
    twice gives two rows."""
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, and their number."""
    tokens = encoded(docs.select("doc_id", "source", "text"), word_vocabulary())
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
