"""Queries that run each operator on the full tables of a data directory and report per document.

The directory contains ``documents``, ``labels``, ``pages``, ``benchmark`` and ``conversations``,
each as ``<name>.parquet``. Reports contain a digest instead of a document's text or token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.llm.chat import format_branches
from statmill.llm.decontamination import find_contamination
from statmill.llm.expressions import create_literal_df
from statmill.llm.language import fit_language_model, identify_languages
from statmill.llm.line_dedup import dedup_lines
from statmill.llm.near_dedup import find_near_duplicates
from statmill.llm.packing import pack_pieces
from statmill.llm.pii import find_pii, fit_pii_model
from statmill.llm.pii_candidates import CANDIDATE_GENERATORS, PII_KINDS
from statmill.llm.pii_examples import generate_synthetic_examples
from statmill.llm.quality import evaluate_quality
from statmill.llm.reply_trees import select_best_branches, turns_to_messages
from statmill.llm.sketches import SimilarityConfig
from statmill.llm.tokens import tokenize_into_pieces, resolve_tokenizer_file
from statmill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from statmill.llm.url_filter import ALLOW, BLOCK, evaluate_urls

URL_RULES = [
    {"host": "com", "path": "/", "verdict": ALLOW},
    {"host": "example.com", "path": "/en/", "verdict": BLOCK},
    {"host": "www.example.com", "path": "/en/", "verdict": ALLOW},
    {"host": "net", "path": "/es/", "verdict": BLOCK},
    {"host": "net", "path": "/fr/", "verdict": BLOCK},
]
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the 25% of documents held out from all model training, selected by ``doc_id`` hash."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity model on ``docs`` and the ``labels`` table, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels")
    return fit_toxicity(docs.filter(~held_out()), labels.filter(~held_out()))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece to a sequence and include a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_file(TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines removed from each document and hash the remaining text."""
    deduped = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return evaluate_urls(read_table(spark, data_dir, "pages"), rules)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and mark passing documents from unblocked sources as ``kept``."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language and flag those in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predicted = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predicted.select(
        "doc_id", held_out().alias("held_out"), *predicted.columns[1:]
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark passage, and the items they match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have at least 80% Jaccard similarity."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the PII spans in each document and list them as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        def to_sort_entry(span: Column) -> Column:
            text = F.concat_ws(":", span["kind"], span["start"], span["end"])
            order = F.array(
                F.array_position(F.lit(list(PII_KINDS)), span["kind"]), span["start"]
            )
            return F.struct(order.alias("order"), text.alias("text"))

        return F.array_join(
            F.sort_array(F.transform(spans, to_sort_entry))["text"], ","
        )

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    model = fit_pii_model(generate_synthetic_examples(spark))
    return find_pii(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        *(
            count_base_spans(gen.kind).alias(f"n_{gen.kind}")
            for gen in CANDIDATE_GENERATORS
            if gen.base
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation, with a loss mask on the assistant's turns."""
    turns = read_table(spark, data_dir, "conversations")
    return format_branches(select_best_branches(turns_to_messages(turns)))
