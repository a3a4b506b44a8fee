"""Jobs that run the corpus operators on a directory with `documents`, `labels` and `embeddings`.

Jobs that train a model hold out a fixed fraction of the documents, selected by the CRC-32 of the
id, so that their results show how well the model performs on unseen texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from reelmart.llm.assembly.mixing import MixtureConfig, schedule_mixture
from reelmart.llm.assembly.packing import WINDOW, pack_documents
from reelmart.llm.dedup.embeddings import find_near_duplicate_vectors
from reelmart.llm.dedup.simhash import (
    MAX_DISTANCE,
    SHINGLE_WORDS,
    find_near_duplicate_groups,
)
from reelmart.llm.quality.language import identify_languages, train_language_model
from reelmart.llm.quality.ngram_counts import ORDER, train_ngram_model
from reelmart.llm.quality.ngram_scores import score_texts
from reelmart.llm.quality.toxicity import THRESHOLD, learn_lexicon, score_toxicity
from reelmart.llm.search.neighbors import build_index, find_nearest_neighbors
from reelmart.llm.tables import read_table, with_checksums
from reelmart.llm.tokens.encoder import BYTE_BPE_FILE, Encoder, tokenizer_path
from reelmart.llm.tokens.files import read_token_files, write_token_files
from reelmart.llm.tokens.wordpiece import PIECES_FILE, PieceAutomaton, count_tokens
from reelmart.sources.scratch import scratch_folder


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity, with a lexicon learned from 80% of the labels."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _is_held_out(0, folds=5)
    lexicon = learn_lexicon(
        docs, read_table(spark, source_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    scored_df = score_toxicity(docs, lexicon)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_matches"
    )


def language_model_scores(
    spark: SparkSession, source_dir: str, order: int = ORDER
) -> DataFrame:
    """Score every document's likelihood under an n-gram model trained on 6/7 of the corpus."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _is_held_out(2, folds=7)
    model = train_ngram_model(docs.where(~held_out), order)
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def simhash_groups(
    spark: SparkSession,
    source_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group duplicate and near-duplicate documents using SimHash."""
    docs = read_table(spark, source_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words, max_distance)


def source_mixture(
    spark: SparkSession,
    source_dir: str,
    size_exponent: float = 0.5,
    max_epochs: int = 2,
) -> DataFrame:
    """Interleave the sources with weights that downsample large ones and upsample small ones."""
    config = MixtureConfig(size_exponent=size_exponent, max_epochs=max_epochs)
    return schedule_mixture(read_table(spark, source_dir, "documents"), config)


def packed_sequences(
    spark: SparkSession,
    source_dir: str,
    window: int = WINDOW,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences and return the placement of each chunk."""
    encoder = Encoder(tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    docs = read_table(spark, source_dir, "documents")
    return with_checksums(pack_documents(docs, encoder, window))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language, with a network trained on 75% of the documents."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _is_held_out(2, folds=4)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(
    spark: SparkSession, source_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbors of each embedding whose id is a multiple of `query_every`."""
    embeddings = read_table(spark, source_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % query_every == 0)
    return find_nearest_neighbors(build_index(embeddings), queries, k)


def token_counts(
    spark: SparkSession, source_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Count the words and greedy WordPiece tokens in every document."""
    automaton = PieceAutomaton.from_file(vocabulary_file or tokenizer_path(PIECES_FILE))
    return count_tokens(read_table(spark, source_dir, "documents"), automaton)


def embedding_groups(
    spark: SparkSession, source_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity."""
    return find_near_duplicate_vectors(
        read_table(spark, source_dir, "embeddings"), threshold
    )


def token_files(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token ids and return the documents read back from them."""
    target_dir = target_dir or scratch_folder(spark, "token-files")
    encoder = Encoder(tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    write_token_files(read_table(spark, source_dir, "documents"), target_dir, encoder)
    return with_checksums(read_token_files(spark, target_dir))


def _is_held_out(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
