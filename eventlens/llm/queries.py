"""Predefined corpus queries. Most take a SparkSession and the folder of corpus tables."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import bpe, chat
from eventlens.llm.embeddings import near_duplicate_vectors
from eventlens.llm.lines import dedupe_lines
from eventlens.llm.mixing import cycled_weights, plan_mix
from eventlens.llm.pages import extract_main_text
from eventlens.llm.passages import remove_repeated_passages
from eventlens.llm.quality import fit_log_ratios, score_quality
from eventlens.llm.toxicity import fit_toxicity
from eventlens.operators.bloom import sparse_join
from eventlens.operators.sizing import ensure_parallelism

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
VOCABULARY_FILE = "word_bpe_49k.json"

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_COPIES = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def _read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = read_table(spark, folder, name)
    return ensure_parallelism(df, by=df.columns[0])


def expected_sql(name: str) -> str:
    """Return the reference DuckDB SQL for a query, or for the part expressible in SQL."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Build one training example per assistant turn in each conversation."""
    return chat.prefix_examples(read_table(spark, folder, "conversations"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set's labels."""
    docs = _read_repartitioned(spark, folder, "documents")
    is_held_out = _is_held_out()
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~is_held_out))
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte passages found in earlier documents and summarize the result per document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_bytes=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    mix_plan = training_mix(read_table(spark, folder, "documents"))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(_read_repartitioned(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity threshold of 0.98."""
    return near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), min_cosine=0.98
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-duplicate lines: those matching an earlier line to within 10% of its length."""
    deduplicated = dedupe_lines(read_table(spark, folder, "documents"))
    return deduplicated.select("doc_id", "n_removed_lines", "text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token IDs and decoded text."""
    return token_digests(_read_repartitioned(spark, folder, "documents")).drop(
        "packed_ids"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return with_quality(_read_repartitioned(spark, folder, "documents"), folder).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "log_ratio"),
    )


def with_quality(docs: DataFrame, folder: str) -> DataFrame:
    """Score `docs`, using the documents labeled high quality in `folder` as the trusted corpus."""
    spark = docs.sparkSession
    trusted_ids = (
        read_table(spark, folder, "labels").filter("quality = 1").select("doc_id")
    )
    trusted_docs = sparse_join(
        read_table(spark, folder, "documents"), trusted_ids, ["doc_id"], "left_semi"
    )
    return score_quality(docs, fit_log_ratios(trusted_docs, docs))


def training_mix(docs: DataFrame) -> DataFrame:
    """Plan the training mix using `SOURCE_WEIGHTS`, `MIX_VOLUME` and `MAX_COPIES`."""
    return plan_mix(docs, cycled_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_COPIES)


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode `docs` and hash the results. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    vocabulary_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not vocabulary_dir:
        raise ValueError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {VOCABULARY_FILE}"
        )
    vocabulary = bpe.Vocabulary.load(os.path.join(vocabulary_dir, VOCABULARY_FILE))
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format `turns` as training examples and aggregate counts and digests per conversation."""
    examples = chat.prefix_examples(turns, keep_unanswered=True)
    parsed_turns = F.when(F.col("is_last"), chat.parse_turns(F.col("text")))
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    example_stats = examples.withColumn("turns", parsed_turns).select(
        "conv_id",
        F.array_size("turns").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("digest"),
        F.struct("example", chat.trained_text().alias("text")).alias("reply"),
        F.length("text").alias("chars"),
    )
    loss_text = F.array_join(F.sort_array(F.collect_list("reply"))["text"], "")
    return example_stats.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
