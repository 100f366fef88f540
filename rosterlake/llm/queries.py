"""Queries that run each operator on a full table in a data directory.

Large outputs are replaced with digests, so that two runs or implementations can be compared without
storing token ids or texts twice.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.sql import aliased_columns
from rosterlake.llm import bpe, chat, packing
from rosterlake.llm.exact_dedup import find_duplicates
from rosterlake.llm.language_model import score_documents
from rosterlake.llm.quality import classify_quality
from rosterlake.llm.secret_scan import LEXED_KIND, PATTERNS, find_secrets
from rosterlake.llm.simhash import find_near_duplicates
from rosterlake.llm.tokenizing import TOKEN_ID, tokenize
from rosterlake.llm.url_filter import index_rules, classify_urls
from rosterlake.operators.joins import broadcast_if_small
from rosterlake.sources import files
from rosterlake.sources.frames import literal_frame
from rosterlake.sources.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
HELD_OUT = "crc32(string(doc_id)) % 10 = 0"
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def default_tokenizer() -> str:
    """Return the default tokenizer's path, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str = ""
) -> DataFrame:
    """Return the placement of each document piece in 4,096-token training sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"), tokenizer_path)


def packing_layout(
    docs: DataFrame, tokenizer_path: str = "", with_ids: bool = False
) -> DataFrame:
    """Pack documents, returning each piece with a CRC-32 of its ids and optional ``token_ids``."""
    tokenized = tokenize(docs, tokenizer_path or default_tokenizer())
    pieces = packing.split_into_pieces(tokenized, END_OF_DOCUMENT_ID)
    with_checksum = pieces.withColumn("ids_crc32", F.crc32("token_ids"))
    return packing.pack_pieces(
        with_checksum if with_ids else with_checksum.drop("token_ids"), docs.count()
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rule_index = index_rules(
        literal_frame(spark, URL_RULES, "verdict string, host string, path string")
    )
    classified = classify_urls(read_table(spark, data_dir, "pages"), rule_index)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and masked text parsed back from the output.

    SHA-256 needs the complete text, so the rare conversations that span multiple samples are
    reassembled for this audit. The texts of all other conversations are shuffled only once.
    """
    samples = chat.format_conversations(turns).selectExpr(
        *chat.SAMPLE_KEY,
        f"{chat.parse_turns('formatted')} AS turns",
        f"{chat.masked_text('formatted', 'loss_spans')} AS masked",
        "bigint(length(formatted)) AS formatted_chars",
    )
    max_turns = chat.TURNS_PER_PART
    is_split = (
        f"count(*) > {max_turns} OR bool_or(turn DIV {max_turns} IS DISTINCT FROM 0)"
    )
    split_flags = turns.groupBy(*aliased_columns(long_id="conv_id")).agg(
        *aliased_columns(is_split=is_split)
    )
    split_ids = broadcast_if_small(
        materialize(split_flags.filter("is_split").select("long_id"))
    )
    join_condition = F.expr("conv_id <=> long_id")
    sorted_parts_expr = (
        "sort_array(collect_list(struct(part IS NULL, part, section, turns, masked)))"
    )
    reassembled = (
        samples.join(split_ids, join_condition, "semi")
        .groupBy("conv_id")
        .agg(*aliased_columns(parts=sorted_parts_expr, chars="sum(formatted_chars)"))
        .selectExpr(
            "conv_id", "flatten(parts.turns)", "array_join(parts.masked, '')", "chars"
        )
    )
    conversations = (
        samples.join(split_ids, join_condition, "anti")
        .drop("part", "section")
        .union(reassembled)
    )
    transcript_expr = r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
    return conversations.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({transcript_expr}, 256) AS turns_sha256",
        "bigint(length(masked)) AS loss_chars",
        "sha2(masked, 256) AS loss_sha256",
        "formatted_chars",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex-matched ones."""

    def format_spans(condition: str) -> str:
        formatter = "s -> concat_ws(':', s.kind, s.start, s.end)"
        return (
            f"array_join(transform(filter(spans, s -> {condition}), {formatter}), ',')"
        )

    regex_spans_expr = format_spans(f"s.kind <> '{LEXED_KIND}'")
    docs = read_table(spark, data_dir, "documents")
    return find_secrets(docs, whole_matches=True).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({regex_spans_expr}, 256) AS base_sha256",
        f"{format_spans('true')} AS spans",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str = ""
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, tokenizer_path or default_tokenizer()).selectExpr(
        "doc_id",
        f"length(token_ids) DIV {TOKEN_ID.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, marking the document with the largest id in each group as kept."""
    return find_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity, holding out 10% from training."""
    scored = score_documents(
        read_table(spark, data_dir, "documents"), f"NOT {HELD_OUT}"
    )
    return scored.selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether to keep it."""
    return classify_quality(read_table(spark, data_dir, "documents"))
