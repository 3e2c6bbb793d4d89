"""The operators over whole tables of a folder: each function takes (spark, folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import mixing, toxicity
from freightlens.llm.bpe import WordBpe, encoded_and_decoded
from freightlens.llm.decontamination import leaked_items
from freightlens.llm.language import held_out, identified_languages
from freightlens.llm.licenses import license_statements
from freightlens.llm.lines import repeated_lines
from freightlens.llm.manifest import folded, leaf, manifest, proof_digest
from freightlens.llm.near_duplicates import near_duplicates
from freightlens.llm.nearest import nearest
from freightlens.llm.tables import read
from freightlens.llm.url_filters import ALLOW, BLOCK, judged
from freightlens.llm.warc import read_archives, write_archives
from freightlens.llm.whitening import whitened
from freightlens.sources.storage import shared_dir

#: Hosts and paths that are decided by hand; everything else is left to mined rules.
HOST_RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level BPE file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is blocked or allowed, and by which rule."""
    return judged(read(spark, folder, "pages").select("page_id", "url"), HOST_RULES).drop("url")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages into web archives in the shared folder and returns what reading them back gives."""
    path = f"{shared_dir(spark)}/llm/archives-{uuid.uuid4().hex}"
    write_archives(read(spark, folder, "pages"), path)
    return read_archives(spark, path).drop("url", "payload")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return leaked_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes and decodes every document; token count and digests of ids and decoded text."""
    bpe = WordBpe(tokenizer_file(tokenizers))
    docs = encoded_and_decoded(read(spark, folder, "documents").select("doc_id", "text"), bpe)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return docs.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose three-word shingles overlap by 85 % or more, grouped."""
    return near_duplicates(read(spark, folder, "documents"), shingle_words=3, percent=85)


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of the repeated lines of each document that has some."""
    return repeated_lines(read(spark, folder, "documents")).drop("copy")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fits on the labelled documents outside the held-out fifth and scores every document."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    known = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text").join(known, "doc_id"))
    return toxicity.scored(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents state."""
    return license_statements(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labelled ones."""
    return identified_languages(read(spark, folder, "documents"))


def manifest_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digests and proof, checked on a copy in which a third of the texts lost their capitals."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.translate("text", upper, upper.lower())
    seen = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf(*(changed if c == "text" else F.col(c) for c in fields)))
    rows = manifest(read(spark, folder, "documents"), fields, also={"seen": seen})
    rows = rows.withColumn("folded_root", folded(F.coalesce("seen", "leaf"), F.col("path")))
    return rows.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                       (F.col("folded_root") == F.col("root")).alias("verified"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every vector."""
    return whitened(read(spark, folder, "embeddings"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of them."""
    docs = read(spark, folder, "documents")
    left_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True))
    model = mixing.fit(docs.filter(~left_out).select("text"))
    return mixing.scored(docs, model).select("doc_id", left_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                             "base_score", "score", "bits_per_byte")
