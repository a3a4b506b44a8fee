"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All
stages except the last preserve the input columns. Null and empty texts pass the toxicity filter
and are dropped by the language filter, duplicate rows are removed during near-deduplication, and
every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from reelmart.llm.assembly.mixing import mix_documents
from reelmart.llm.assembly.packing import pack_documents
from reelmart.llm.dedup.simhash import drop_near_duplicates
from reelmart.llm.quality.language import filter_by_language, train_language_model
from reelmart.llm.quality.toxicity import drop_toxic, learn_lexicon
from reelmart.llm.tables import read_table, write_order_key
from reelmart.llm.tokens.encoder import BYTE_BPE_FILE, Encoder, tokenizer_path
from reelmart.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the corpus's `labels` table."""
    return drop_toxic(docs, learn_lexicon(docs, read_table(spark, sf_dir, "labels")))


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not predominantly in one of the corpus languages."""
    return filter_by_language(docs, train_language_model(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources and interleave all sources without repeating documents."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each segment's position, token IDs and checksum.

    Sequences are numbered in the write order of the mixed dataset.
    """
    segments = pack_documents(
        docs, Encoder(tokenizer_path(BYTE_BPE_FILE)), order=write_order_key(docs)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, deduplicate, mix and pack the documents, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
