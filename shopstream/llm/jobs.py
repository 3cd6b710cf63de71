"""Jobs over a folder of tables, one function per job taking ``(spark, tables_dir)``.

Each applies one operator of this subpackage to its whole table and reports
the result in a compact form: checksums stand for token ids and texts.
Tokenizer files are looked up in ``tokenizer_dir``, by default the folder
named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shopstream.llm.chat import repair_chats
from shopstream.llm.jaccard import near_copies
from shopstream.llm.language import LanguageModel, identify_language, train_language_model
from shopstream.llm.inner_product import top_inner_products
from shopstream.llm.neighbours import nearest_neighbours
from shopstream.llm.packing import pack_sequences
from shopstream.llm.pieces import encode_and_decode
from shopstream.llm.private_data import KINDS, find_private_data, train_secret_model
from shopstream.llm.quality import score_quality
from shopstream.llm.repeats import remove_repeats
from shopstream.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from shopstream.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Path of a tokenizer file."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document into pieces and back; checksums of the ids and of the decoded text."""
    encoded = encode_and_decode(read_table(spark, tables_dir, "documents"), tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_corrected",
    )


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens; one row per piece of a document."""
    pieces = pack_sequences(read_table(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER, tokenizer_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts of the table, dealt by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def language_model(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> LanguageModel:
    """A language model learned from the documents that are not held out."""
    library = SentencePieceProcessor(model_proto=Path(tokenizer_file(PIECE_MODEL, tokenizer_dir)).read_bytes())
    vocabulary = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    return train_language_model(read_table(spark, tables_dir, "documents").where(~in_fold(3, 1)), vocabulary)


def identify_document_languages(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The language of every document, judged by its text alone; a third of them is held out from learning."""
    found = identify_language(read_table(spark, tables_dir, "documents"), language_model(spark, tables_dir, tokenizer_dir))
    return found.select("doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """A toxicity model learned from the labels that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~in_fold(5, 0))
    return train_toxicity_model(read_table(spark, tables_dir, "documents"), labels)


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, judged by its text alone; a fifth of the labels is held out from learning."""
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    return scored.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def find_document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal and secret data in every document: counts by kind, and all spans as text.

    ``base_sha256`` is the checksum of the spans that fixed patterns find;
    ``spans`` also has the secrets that the classifier finds.
    """
    docs = read_table(spark, tables_dir, "documents")
    found = find_private_data(docs, train_secret_model(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind != "secret")
    return found.select("doc_id", *map(counted, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def find_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by Euclidean distance."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def find_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors of highest inner product with every hundredth one, exactly, in whole numbers."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))


def repair_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the order of roles in all conversations and render them, one row per turn."""
    return repair_chats(spark, read_table(spark, tables_dir, "conversations"))


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled as good, and whether to keep it."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1")
    return score_quality(read_table(spark, tables_dir, "documents"), trusted)


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of word 5-grams and the group of near copies it belongs to."""
    return near_copies(spark, read_table(spark, tables_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take passages of 20 words or more that stand earlier too out of all documents; a checksum of what is left."""
    rest = remove_repeats(read_table(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
