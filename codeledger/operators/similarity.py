"""Nearest-neighbour search over texts using the Jaccard similarity of their word sets.

Two similar short texts become equal after dropping a few words from each. Examples are therefore
indexed by their word subsets, keeping only the best (shortest) example per subset. Each text then
probes the index with its own subsets, getting at most one match for each. The cost is linear no
matter how many texts are similar. Long texts have too many subsets, so they are matched by prefix
filtering on their rarest words.

``texts`` has columns ``scope, text_id, words`` and ``examples`` has ``scope, words, answer``.
Matches must have the same scope, and ties are broken by the smallest ``answer``.
"""

from pyspark.sql import DataFrame

from codeledger.frames import summarize
from codeledger.operators.joins import join_lookup
from codeledger.sources.scratch import materialize

TEXT_ID = "md5(to_json(struct(scope, words)))"
SIGNATURE = ["signature_0", "signature_1"]
# Subset count grows combinatorially with dropped words. These limits cap it at 378 per short text.
MAX_DROPPED = 3
MAX_SHORT_WORDS = 13


def explode_word_subsets(rows: DataFrame, droppable: str) -> DataFrame:
    """Explode ``words`` into one row per non-empty subset that omits at most ``droppable`` words.

    Each subset has ``n_kept`` of the ``n_words`` words. Its 128-bit ``SIGNATURE`` is the XOR of
    their hashes, so dropping a word takes constant time.
    """
    passthrough_cols = [name for name in rows.columns if name != "words"]
    signature_indices = range(len(SIGNATURE))
    hashed = rows.selectExpr(
        *passthrough_cols,
        "size(words) AS n_words",
        *(
            f"transform(words, word -> xxhash64({i}, word)) AS hashes_{i}"
            for i in signature_indices
        ),
    ).selectExpr(
        "*",
        f"least({droppable}, n_words - 1) AS droppable",
        *(
            f"aggregate(hashes_{i}, 0L, (all, one) -> all ^ one) AS whole_{i}"
            for i in signature_indices
        ),
    )
    # Enumerate dropped word positions in strictly decreasing order; -1 means no word is dropped.
    position_cols = [f"dropped_{n_dropped}" for n_dropped in range(MAX_DROPPED)]
    for n_dropped, (position_col, bound_col) in enumerate(
        zip(position_cols, ["n_words", *position_cols])
    ):
        max_position = (
            f"IF(droppable > {n_dropped} AND {bound_col} > 0, {bound_col} - 1, -1)"
        )
        hashed = hashed.selectExpr(
            "*", f"explode(sequence(-1, {max_position})) AS {position_col}"
        )

    def build_signature_expr(i: int) -> str:
        dropped_hashes = (
            f"coalesce(get(hashes_{i}, {position_col}), 0)"
            for position_col in position_cols
        )
        return f"whole_{i} ^ {' ^ '.join(dropped_hashes)} AS {SIGNATURE[i]}"

    n_kept_expr = " - ".join(
        ["n_words", *(f"int({position_col} >= 0)" for position_col in position_cols)]
    )
    subsets = hashed.selectExpr(
        *passthrough_cols,
        "n_words",
        f"{n_kept_expr} AS n_kept",
        *map(build_signature_expr, signature_indices),
    )
    return subsets.filter("n_kept > 0")


def find_nearest_by_subsets(
    texts: DataFrame, examples: DataFrame, droppable: str
) -> DataFrame:
    """Return ``text_id, similarity, answer`` for each text's nearest example sharing a subset."""
    join_keys = [*SIGNATURE, "scope"]
    index = summarize(
        explode_word_subsets(examples, droppable),
        join_keys,
        "min(struct(n_words, answer)) AS best",
    )
    # Avoid broadcasting either side: Spark's size estimates ignore the fan-out into subsets.
    matches = join_lookup(
        explode_word_subsets(texts, droppable), index.hint("merge"), join_keys
    ).selectExpr("text_id", f"{_jaccard_sql('n_kept')} AS similarity", "best.answer")
    return _best(matches, ["text_id"])


def find_nearest(texts: DataFrame, examples: DataFrame, threshold: float) -> DataFrame:
    """Return ``text_id, similarity, answer`` for each text's nearest example meeting ``threshold``.

    The search is exact for texts of any length.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    threshold_expr = f"double({threshold!r})"
    # Find the longest text length at which subsets cover every overlap that can meet the threshold.
    lengths = range(1, MAX_SHORT_WORDS + 1)
    max_short_len = max(n for n in lengths if (n - MAX_DROPPED - 1) / n < threshold)
    droppable_by_length = [
        sum(n_kept / n >= threshold for n_kept in range(n))
        for n in range(max_short_len + 1)
    ]
    droppable = (
        f"coalesce(get(array({', '.join(map(str, droppable_by_length))}), n_words), 1)"
    )
    subset_matches = find_nearest_by_subsets(texts, examples, droppable).filter(
        f"similarity >= {threshold_expr}"
    )
    word_sets = texts.select("words").union(examples.select("words"))
    if word_sets.filter(f"size(words) > {max_short_len}").isEmpty():
        return subset_matches

    subset_matches = materialize(subset_matches, "near-matches")
    can_match_long = f"size(words) / {max_short_len + 1} >= {threshold_expr}"
    candidate_texts = (
        texts.filter(can_match_long)
        .join(
            subset_matches.selectExpr("text_id", "similarity AS to_beat"),
            "text_id",
            "left",
        )
        .fillna({"to_beat": 0.0})
        .filter("to_beat < 1")
    )
    prefix_matches = _match_by_prefix_filter(
        candidate_texts, examples.filter(can_match_long), threshold_expr, max_short_len
    )
    return _best(subset_matches.unionByName(prefix_matches), ["text_id"])


def _match_by_prefix_filter(
    texts: DataFrame, examples: DataFrame, threshold_expr: str, max_short_len: int
) -> DataFrame:
    """Find matches involving a long text using prefix and positional filters (Xiao et al., 2008).

    With words sorted from rare to common, a suffix is the part of a text from a given word onward.
    Two texts overlap only in the suffixes starting at their first shared word, so suffixes are
    compared instead of texts. Any number of texts differing only in rare words share one suffix.
    """
    examples = summarize(
        examples,
        ["scope", "words", f"{TEXT_ID} AS example_id"],
        "min(answer) AS answer",
    )
    frequencies = summarize(
        examples.selectExpr("scope", "explode(words) AS word"),
        ["word", "scope"],
        "count(*) AS n",
    )
    frequencies = materialize(frequencies, "frequencies")
    text_suffixes = materialize(_build_suffixes(texts, "text_id", frequencies), "tails")
    example_suffixes = materialize(
        _build_suffixes(examples, "example_id", frequencies), "tails"
    )

    can_match = f"n_left / n_words >= {threshold_expr}"
    text_suffixes = text_suffixes.filter(f"{can_match} AND n_left / n_words > to_beat")
    suffix_keys = [*SIGNATURE, "scope", "word", "n_left"]
    lower_bound_agg = "min(to_beat) AS to_beat"
    probes = summarize(
        text_suffixes,
        [*suffix_keys, "n_words"],
        "min(text_id) AS text_id",
        lower_bound_agg,
    )
    shortest_example_agg = "min(struct(n_words, answer, example_id, n_left)) AS best"
    postings = summarize(
        example_suffixes.filter(can_match), suffix_keys, shortest_example_agg
    )
    sorted_words_agg = "sort_array(collect_list(struct(n_left, word))).word AS theirs"
    overlaps = _with_overlap(
        _find_candidate_pairs(probes, postings, threshold_expr, max_short_len),
        texts.select("text_id", "words"),
        summarize(example_suffixes, ["example_id"], sorted_words_agg),
    )
    probe_keys = [*SIGNATURE, "scope", "n_words"]
    matches = overlaps.selectExpr(
        *probe_keys, f"{_jaccard_sql('overlap')} AS similarity", "best.answer"
    )
    best_matches = materialize(
        _best(matches.filter(f"similarity >= {threshold_expr}"), probe_keys), "answers"
    )
    return join_lookup(text_suffixes, best_matches, probe_keys).select(
        "text_id", "similarity", "answer"
    )


def _build_suffixes(rows: DataFrame, id_col: str, frequencies: DataFrame) -> DataFrame:
    """Return a row per word with the size (``n_left``) and ``SIGNATURE`` of the suffix it starts."""
    tokens = rows.selectExpr(
        "* EXCEPT (words)", "size(words) AS n_words", "explode(words) AS word"
    )
    suffix_window = f"OVER (PARTITION BY {id_col} ORDER BY n DESC NULLS LAST, word)"
    signature_exprs = (
        f"bit_xor(xxhash64({i}, word)) {suffix_window} AS {name}"
        for i, name in enumerate(SIGNATURE)
    )
    with_frequencies = join_lookup(tokens, frequencies, ["word", "scope"], "left")
    return with_frequencies.selectExpr(
        *tokens.columns, f"row_number() {suffix_window} AS n_left", *signature_exprs
    )


def _find_candidate_pairs(
    probes: DataFrame, postings: DataFrame, threshold_expr: str, max_short_len: int
) -> DataFrame:
    """Pair sufficiently long suffixes that share a first word, unless both texts are short."""
    probe_side = probes.selectExpr("*", f"n_words > {max_short_len} AS text_is_long")
    length_key_expr = f"explode(IF(best.n_words > {max_short_len}, array(true, false), array(true))) AS text_is_long"
    index_side = postings.selectExpr("word", "scope", "best", length_key_expr)
    pairs = join_lookup(probe_side, index_side, ["word", "scope", "text_is_long"])
    return pairs.filter(
        f"{_jaccard_sql('least(n_left, best.n_left)')} >= greatest({threshold_expr}, to_beat)"
    )


def _with_overlap(pairs: DataFrame, texts: DataFrame, examples: DataFrame) -> DataFrame:
    """Add the ``overlap`` of each suffix pair. Example words must be sorted from common to rare.

    Two long texts can produce many suffix pairs, though at most one per word. Their word sets are
    intersected once and the result is reused for all of those pairs.
    """
    grouped_pairs = summarize(
        pairs, ["text_id", "best.example_id"], "collect_list(struct(*)) AS pairs"
    )
    grouped_pairs = join_lookup(materialize(grouped_pairs, "pairs"), texts, ["text_id"])
    return (
        join_lookup(grouped_pairs, examples, ["example_id"])
        .selectExpr("pairs", "array_intersect(theirs, words) AS shared")
        .selectExpr("shared", "inline(pairs)")
        .selectExpr(*pairs.columns, "array_position(shared, word) AS overlap")
    )


def _jaccard_sql(overlap: str) -> str:
    return f"{overlap} / (n_words + best.n_words - {overlap})"


def _best(matches: DataFrame, group_cols: list[str]) -> DataFrame:
    best_matches = summarize(
        matches, group_cols, "min(struct(-similarity AS distance, answer)) AS best"
    )
    return best_matches.selectExpr(
        *group_cols, "-best.distance AS similarity", "best.answer"
    )
