"""Deduplicate runs of lines across a corpus using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every k consecutive lines and selects the
minimum hash in each window of w. Two copies of a run of w + k - 1 lines are guaranteed to select
the same hash, so only these fingerprints need to be compared. Each occurrence of a repeated
fingerprint is extended in both directions to runs of that length, and each run is compared only
with its first occurrence rather than pairwise. Overlapping runs together cover a longer match.

A passage can also reach the word threshold in fewer lines than a window spans. At least one of its
lines then has a proportional share of the words, so every line that long is also fingerprinted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeledger.frames import summarize
from codeledger.llm.steps import fits_broadcast, checkpoint_to_storage
from codeledger.operators.joins import join_lookup

MIN_RUN_LINES = 3
MIN_RUN_WORDS = 50
GRAM_LINES = 2

# Document sort key: by id with nulls last, with a hash of the text as the tiebreaker.
_DOC_ORDER = "struct(doc_id IS NULL AS no_id, doc_id, xxhash64(text) AS tie)"
_PADDING = r"' \t\r\u000B\u000C'"


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_RUN_LINES,
    gram_lines: int = GRAM_LINES,
    min_words: int = MIN_RUN_WORDS,
) -> DataFrame:
    """Remove long runs of lines from ``text`` if they occur earlier in the corpus.

    A run is long if it has at least ``min_lines`` lines or at least ``min_words`` words. Earlier
    means in a document with a smaller ``doc_id``, or entirely above in the same document. Lines are
    split on line feeds, trimmed, and compared by 64-bit hash. Blank lines are ignored when matching
    and removed only inside a removed run. ``gram_lines`` affects performance but not the result.

    All rows and columns are preserved, and ``n_lines_removed`` is added or replaced. Null and empty
    texts are unchanged. Null ids sort last. Rows with the same id and text are treated as one
    document and get the same result.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must be between 1 and min_run")
    fingerprints = checkpoint_to_storage(
        _select_fingerprints(docs, min_lines, gram_lines, min_words), "fingerprints"
    )
    counts = summarize(fingerprints, ["fingerprint"], "count(*) AS n")
    repeated = checkpoint_to_storage(
        counts.filter("n > 1").drop("n"), "repeated-fingerprints"
    )
    if fits_broadcast(repeated, "32"):
        matches = fingerprints.join(F.broadcast(repeated), "fingerprint", "left_semi")
    else:
        matches = join_lookup(fingerprints, repeated, ["fingerprint"], "left_semi")
    runs = checkpoint_to_storage(
        _extend_matches(matches, min_lines, min_words), "line-runs"
    )
    duplicate_lines = checkpoint_to_storage(
        _find_duplicate_lines(runs), "repeated-lines"
    )
    # Shuffle the texts only if the duplicate line numbers are too large to broadcast.
    can_broadcast = fits_broadcast(duplicate_lines, "160 + 4 * size(doomed)")
    return _remove_lines(
        docs, F.broadcast(duplicate_lines) if can_broadcast else duplicate_lines
    )


def _select_fingerprints(
    docs: DataFrame, min_lines: int, gram_lines: int, min_words: int
) -> DataFrame:
    """Return ``doc, fingerprint, around``: each selected hash with the lines a match may extend to."""
    window_size = min_lines - gram_lines + 1
    hashed_lines = f"""transform(split(text, '\\n'), (line, number) -> named_struct(
        'number', number,
        'hash', xxhash64(btrim(line, {_PADDING})),
        'n_words', regexp_count(line, r'\\S+')))"""
    nonblank_lines = f"filter({hashed_lines}, line -> line.hash != xxhash64(''))"
    gram = _array_slice_sql("lines", "at", f"at + {gram_lines}")
    grams = f"""transform(sequence(0, size(lines) - {gram_lines}), at ->
        named_struct('hash', xxhash64({gram}.hash), 'at', at))"""
    min_positions = f"""array_distinct(transform(sequence(0, size(grams) - {window_size}), at ->
        array_min({_array_slice_sql("grams", "at", f"at + {window_size}")}).at))"""
    gram_context = _array_slice_sql(
        "lines", f"at - {window_size - 1}", f"at + {min_lines}"
    )
    gram_fingerprints = f"""transform({min_positions}, at ->
        named_struct('fingerprint', grams[at].hash, 'around', {gram_context}))"""
    is_long = f"lines[at].n_words * {min_lines - 1}L >= {min_words}"
    line_context = _array_slice_sql(
        "lines", f"at + 2 - {min_lines}", f"at + {min_lines - 1}"
    )
    line_fingerprints = f"""transform(filter(sequence(0, size(lines) - 1), at -> {is_long}), at ->
        named_struct('fingerprint', lines[at].hash, 'around', {line_context}))"""
    has_window = f"size(lines) >= {min_lines}"
    # Exploding a one-element array stops Spark from inlining the expression into lambdas that use it.
    return (
        docs.selectExpr(f"{_DOC_ORDER} AS doc", "text")
        .selectExpr("doc", f"explode(array({nonblank_lines})) AS lines")
        .filter("size(lines) > 0")
        .selectExpr("*", f"explode(array(IF({has_window}, {grams}, NULL))) AS grams")
        .selectExpr(
            "doc",
            f"inline(concat(IF({has_window}, {gram_fingerprints}, array()), {line_fingerprints}))",
        )
    )


def _array_slice_sql(array: str, start: str, stop: str) -> str:
    """Build SQL for the elements in ``[start, stop)``. Using ``slice`` would copy the whole array."""
    indices = f"sequence(greatest({start}, 0), least({stop}, size({array})) - 1)"
    return f"transform({indices}, place -> {array}[place])"


def _extend_matches(matches: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return ``doc, run, first_line, last_line`` for each extension of a match to a long run."""
    lengths = f"sequence(1, least({min_lines}, size(around) - at + 1))"
    candidate_runs = f"""flatten(transform(sequence(1, size(around)), at ->
        transform({lengths}, n -> slice(around, at, n))))"""
    n_words = "aggregate(run, 0L, (total, line) -> total + line.n_words)"
    long_runs = f"filter({candidate_runs}, run -> size(run) = {min_lines} OR {n_words} >= {min_words})"
    return matches.selectExpr(
        "doc", "fingerprint", f"explode({long_runs}) AS lines"
    ).selectExpr(
        "doc",
        "struct(fingerprint, xxhash64(lines.hash) AS hash) AS run",
        "lines[0].number AS first_line",
        "element_at(lines, -1).number AS last_line",
    )


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    """Return ``doc, doomed``: line numbers of runs that start after their first occurrence ends."""
    first_occurrences = summarize(
        runs, ["run"], "min(struct(doc, last_line AS line)) AS first_end"
    )
    duplicate_runs = join_lookup(
        runs, checkpoint_to_storage(first_occurrences, "first-runs"), ["run"]
    ).filter("struct(doc, first_line AS line) > first_end")
    lines = duplicate_runs.selectExpr(
        "doc", "explode(sequence(first_line, last_line)) AS line"
    )
    return summarize(lines, ["doc"], "collect_set(line) AS doomed")


def _remove_lines(docs: DataFrame, duplicate_lines: DataFrame) -> DataFrame:
    remaining_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), doomed), n -> lines[n])"
    )
    deduped_text = f"transform(array(split(row.text, '\\n')), lines -> array_join({remaining_lines}, '\\n'))[0]"
    updated_row = (
        F.col("row")
        .withField("text", F.expr(f"IF(doomed IS NULL, row.text, {deduped_text})"))
        .withField("n_lines_removed", F.expr("bigint(coalesce(array_size(doomed), 0))"))
    )
    keyed_docs = docs.selectExpr(f"{_DOC_ORDER} AS doc", "struct(*) AS row")
    return (
        keyed_docs.join(duplicate_lines, "doc", "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )
