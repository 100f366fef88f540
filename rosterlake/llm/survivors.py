"""Apply deduplication decisions to the source documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.sql import aliased_columns
from rosterlake.operators.joins import broadcast_if_small
from rosterlake.sources.scratch import materialize

# Join key that identifies a row across scans, even if its id is null or shared with another text.
ROW_KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(coalesce(text, '')))"


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is marked as ``kept``, preserving all columns.

    Only the keys of dropped rows are joined, so texts are not shuffled as long as those keys can be
    broadcast. Among rows with the same id and text, an arbitrary one is kept.
    """
    keys_with_drops = materialize(
        decisions.groupBy("row_key")
        .agg(*aliased_columns(all_stay="bool_and(kept)", one_stays="bool_or(kept)"))
        .filter("NOT all_stay")
    )
    keyed_docs = docs.selectExpr(f"{ROW_KEY} AS row_key", "struct(*) AS doc")
    deduplicated = keyed_docs.join(
        broadcast_if_small(keys_with_drops.select("row_key")), "row_key", "anti"
    )

    duplicate_keys = keys_with_drops.filter("one_stays").select("row_key")
    if not duplicate_keys.isEmpty():
        duplicate_docs = keyed_docs.join(
            broadcast_if_small(duplicate_keys), "row_key", "semi"
        )
        deduplicated = deduplicated.union(
            duplicate_docs.groupBy("row_key").agg(F.first("doc"))
        )
    return deduplicated.select("doc.*")
