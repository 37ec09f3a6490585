"""Find device codes that refer to the same product, as happens when a product is relisted.

Different sizes in a product family have nearly identical descriptions, so text similarity is not
enough. Two codes match if they contain the same numbers and have

* the same registration and model, regardless of description and manufacturer; or
* the same manufacturer and model, and descriptions that differ by at most one word per side; or
* the same registration or manufacturer, and descriptions within that tolerance that include a size
  and map to only one model.

Text is normalized first, and single-letter typos in the manufacturer or model are corrected to the
most frequent spelling. Each rule is a match key, which avoids pairwise comparisons. All of a code's
listings across all releases are considered.
"""

from pyspark.sql import DataFrame

from codeledger.frames import summarize, union_all
from codeledger.functions.text import is_one_of, literal_array, word_set, words
from codeledger.model import CODE_KEY_COLUMNS, KEY_COLUMNS, SHUFFLE_KEY_COLUMNS
from codeledger.operators.components import connected_components, build_shared_key_edges
from codeledger.operators.joins import join_lookup
from codeledger.operators.makers import REGISTRATION
from codeledger.operators.similarity import SIGNATURE, explode_word_subsets
from codeledger.sources.scratch import materialize

# Tokens from legal suffixes such as "Ltda.", "S.A." and "& Cia", which listings use inconsistently.
LEGAL_FORM_WORDS = ("a", "cia", "eireli", "epp", "ltda", "me", "s", "sa")
# A model's revision suffix, such as "R2" or "Rev 3", does not indicate a different product.
REVISION_SUFFIX_PATTERN = "( (r|rev) ?[0-9]{1,2})+$"
# Placeholders for a missing model, after normalization and with spaces removed.
PLACEHOLDER_MODELS = (
    "",
    "0",
    "diversos",
    "isento",
    "na",
    "naoaplicavel",
    "naoinformado",
    "naoseaplica",
    "nd",
    "null",
    "semmodelo",
    "sn",
    "varios",
)
# In shorter words, such as the size "XL", a one-letter difference indicates a different product.
MIN_FUZZY_MATCH_LENGTH = 5

_DISPLAY_COLUMNS = ["termo", "modelo", "fabricante"]


def find_duplicate_devices(
    terms: DataFrame, devices: DataFrame, unpublished: DataFrame | None = None
) -> DataFrame:
    """Return the latest listing, across all releases, of each code that has duplicates.

    ``unpublished`` optionally adds device rows, including ``termo``, from outside the published list.
    ``product_codigo`` is the product's canonical code: the most recently published one, if any.
    """
    published = devices.join(
        terms.selectExpr(*KEY_COLUMNS, "termo"), SHUFFLE_KEY_COLUMNS
    )
    sources = [published.selectExpr("*", "true AS is_published")]
    if unpublished is not None:
        sources.append(unpublished.selectExpr("*", "false AS is_published"))
    listings = summarize(
        union_all(sources),
        [*CODE_KEY_COLUMNS, *_DISPLAY_COLUMNS, "registro_anvisa", "is_published"],
        "max(versao) AS last_versao",
    )
    listings = materialize(_normalize_listings(listings), "listings")
    corrected = materialize(
        _correct_typos(_correct_typos(listings, "maker"), "model"), "listings"
    )
    edges = build_shared_key_edges(
        _build_match_keys(corrected), having="min(model) <=> max(model)"
    )

    latest_listing = (
        f"max(struct(is_published, last_versao, {', '.join(_DISPLAY_COLUMNS)})) AS last"
    )
    codes = summarize(listings, ["node", *CODE_KEY_COLUMNS], latest_listing).selectExpr(
        "node", *CODE_KEY_COLUMNS, "last.*"
    )
    members = codes.join(connected_components(edges), "node")
    products = summarize(
        members,
        ["component"],
        "max(struct(is_published, last_versao, codigo)).codigo AS product_codigo",
        "count(*) AS n_codes",
        "count_if(is_published) AS n_published",
    )
    return join_lookup(members, products, ["component"]).selectExpr(
        *CODE_KEY_COLUMNS,
        "product_codigo",
        "n_codes",
        "last_versao",
        *_DISPLAY_COLUMNS,
        "is_published",
        "n_published",
    )


def _normalize_listings(listings: DataFrame) -> DataFrame:
    """Tokenize each listing's description, manufacturer and model into arrays of normalized words."""
    base_model = f"regexp_replace(array_join({words('modelo')}, ' '), '{REVISION_SUFFIX_PATTERN}', '')"
    is_placeholder = is_one_of(f"replace({base_model}, ' ')", PLACEHOLDER_MODELS)
    maker_tokens = (
        f"array_except({words('fabricante')}, {literal_array(LEGAL_FORM_WORDS)})"
    )
    return listings.selectExpr(
        "* EXCEPT (registro_anvisa)",
        "to_json(array(tabela, codigo)) AS node",
        f"{REGISTRATION} AS registration",
        f"nullif({maker_tokens}, array()) AS maker",
        f"IF({is_placeholder}, NULL, split({base_model}, ' ')) AS model",
        f"{word_set('termo')} AS words",
    )


def _correct_typos(listings: DataFrame, column: str) -> DataFrame:
    """Replace the tokens in ``column`` with the most frequent spelling at most one typo away.

    Uses symmetric deletion: two such spellings are equal after deleting a letter from one or both,
    so each deletion variant serves as a blocking key. Spaces are ignored except between digits:
    "AB-12" matches "AB12", but "1.5" does not match "15".
    """

    def concat_tokens(tokens: str) -> str:
        return (
            f"regexp_replace(array_join({tokens}, ' '), '(?<![0-9]) | (?![0-9])', '')"
        )

    deletion_variant = f"transform({column}, (w, k) -> IF(k = n, overlay(w PLACING '' FROM at FOR 1), w))"
    blocking_keys = f"""flatten(transform({column}, (word, n) ->
        IF(word RLIKE '^[a-z]{{{MIN_FUZZY_MATCH_LENGTH},}}$',
            transform(sequence(1, length(word)), at -> md5({concat_tokens(deletion_variant)})), array())))"""
    spelling_counts = summarize(
        listings.filter(f"{column} IS NOT NULL"), [column], "count(*) AS n_uses"
    )
    blocks = spelling_counts.selectExpr(
        column,
        f"struct(n_uses, length({concat_tokens(column)}), {concat_tokens(column)} AS text) AS spelling",
        f"explode(array_append({blocking_keys}, md5({concat_tokens(column)}))) AS form",
    )
    blocks = materialize(blocks, "spellings")
    top_spellings = summarize(blocks, ["form"], "max(spelling) AS leader")
    corrections = summarize(
        join_lookup(blocks, top_spellings, ["form"]),
        [column],
        "max(leader).text AS usual",
    )
    corrected = join_lookup(listings, corrections, [column], "left", reduced=True)
    return corrected.selectExpr(f"* EXCEPT ({column}, usual)", f"usual AS {column}")


def _build_match_keys(listings: DataFrame) -> DataFrame:
    numbers = "regexp_extract_all(concat_ws(' ', termo, model), '[0-9]+', 0)"
    size_tokens = "filter(words, word -> word RLIKE '[0-9]')"
    features = listings.selectExpr(
        "node",
        "registration",
        "maker",
        "model",
        f"md5(array_join(sort_array(array_distinct({numbers})), ' ')) AS numbers",
        f"md5(nullif(array_join({size_tokens}, ' '), '')) AS sizes",
        f"array_except(words, {size_tokens}) AS words",
    )
    variants = explode_word_subsets(features, droppable="IF(n_words > 2, 1, 0)")

    def select_match_key(df: DataFrame, *key_columns: str) -> DataFrame:
        non_null_rows = df.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in key_columns)
        )
        match_key = f"md5(to_json(struct({', '.join(key_columns)}))) AS key"
        return non_null_rows.selectExpr("node", "model", match_key)

    return union_all(
        [
            select_match_key(features, "registration", "model", "numbers"),
            select_match_key(variants, "maker", "model", "numbers", *SIGNATURE),
            select_match_key(variants, "registration", "sizes", *SIGNATURE),
            select_match_key(variants, "maker", "sizes", *SIGNATURE),
        ]
    )
