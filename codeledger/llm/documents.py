"""Document keys, and helpers for joining results computed on narrow rows back to the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeledger.llm.steps import fits_broadcast

# A 128-bit content hash, treated as collision-free. Null text hashes like an empty string.
TEXT_ID = "substring(unhex(sha2(coalesce(text, ''), 256)), 1, 16)"
# IDs may be null or duplicated. This struct join key is null-safe and avoids skew from hot IDs.
DOC_KEY = f"struct(doc_id, {TEXT_ID} AS text_id)"


def fetch_texts(docs_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Join ``text`` onto ``selected_df``, a materialized table with a unique ``doc_key``.

    If the selection is small enough to broadcast, the corpus is prefiltered by ID hash during the
    scan and only matching rows are shuffled. Otherwise the whole corpus is shuffled.
    """
    keyed_df = docs_df.selectExpr(f"{DOC_KEY} AS doc_key", "text")
    if fits_broadcast(selected_df, "32"):
        hashes_df = F.broadcast(
            selected_df.selectExpr("xxhash64(doc_key.doc_id) AS id_hash")
        )
        keyed_df = keyed_df.join(
            hashes_df, F.expr("xxhash64(doc_key.doc_id) = id_hash"), "left_semi"
        )
    return keyed_df.join(selected_df, "doc_key").dropDuplicates(["doc_key"])


def repeat_documents(
    docs_df: DataFrame, counts_df: DataFrame, key: str = DOC_KEY
) -> DataFrame:
    """Repeat documents according to ``counts_df`` (``doc_key, n_copies``), dropping unmatched ones.

    Rows are deduplicated by ``key`` before being repeated, keeping an arbitrary row per key.
    """
    keyed_df = docs_df.selectExpr(f"{key} AS doc_key", "struct(*) AS document")
    matched_df = keyed_df.join(counts_df, "doc_key").dropDuplicates(["doc_key"])
    return matched_df.selectExpr("inline(array_repeat(document, int(n_copies)))")
