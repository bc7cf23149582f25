"""Detect synonymous clinical columns.

Evidence is pooled across all studies, since a single study has too few rows. Each column is
represented by three bags of tokens: the words in its name and definition, its values, and the files
that contain it. Synonyms have similar words and values, but do not always occur in the same files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.text import has_value, number
from studyloom.operators.clinical import explode_cells
from studyloom.runtime.joins import lookup, measure
from studyloom.runtime.lineage import pin

COLUMN_KEY = ("entity", "attribute")

MIN_WORD_SIMILARITY = 0.4
MIN_VALUE_OVERLAP = 0.5

# Columns that nearly always co-occur are intentionally distinct, and merging them fills no gaps.
MAX_SHARED_FILES = 0.9

# Words that carry no information about a column's contents.
STOP_WORDS = (
    "",
    "a",
    "an",
    "and",
    "as",
    "at",
    "by",
    "for",
    "from",
    "in",
    "of",
    "on",
    "the",
    "to",
)


def _tokenize(text: Column) -> Column:
    """Split text into distinct lowercase words, normalizing British `our` and plural `s`."""
    words = F.array_except(
        F.split(F.lower(text), r"[^\p{L}\p{N}]+"), F.lit(list(STOP_WORDS))
    )
    stems = F.transform(
        words, lambda w: F.regexp_replace(w, r"(?<=..o)u(?=rs?$)|(?<=...)s$", "")
    )
    return F.array_distinct(stems)


def _normalize_name(name: Column | str) -> Column:
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", "")


def _value_token(value: Column) -> Column:
    """Normalize text, or bucket a number by sign, magnitude and presence of a decimal point."""
    numeric = number(value)
    magnitude = F.floor(F.log2(F.abs(numeric)) * 2)
    bucket = F.concat_ws(
        " ", F.lit("number"), F.signum(numeric), magnitude, value.contains(".")
    )
    return F.when(numeric.isNotNull(), bucket).otherwise(F.lower(F.trim(value)))


def _compute_token_shares(columns: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the relative frequency (`share`) per column, `bag` and `token`, plus `n_files`."""

    def select_tokens(df: DataFrame, bag_name: str, token: Column) -> DataFrame:
        return df.select(
            *COLUMN_KEY, F.lit(bag_name).alias("bag"), token.alias("token")
        )

    text = F.concat_ws(
        " ", "attribute", "definition.display_name", "definition.description"
    )
    cells = rows.select("entity", explode_cells()).where(has_value("value"))
    counts = pin(
        select_tokens(columns, "word", F.explode(_tokenize(text)))
        .union(select_tokens(columns, "name", _normalize_name("attribute")))
        .union(
            select_tokens(columns, "file", F.concat_ws("/", "source_id", "file_name"))
        )
        .union(select_tokens(cells, "value", _value_token(F.col("value"))))
        .groupBy(*COLUMN_KEY, "bag", "token")
        .count()
    )

    def bag_total(bag_name: str) -> Column:
        return F.sum(F.when(F.col("bag") == bag_name, F.col("count"))).alias(
            f"n_{bag_name}s"
        )

    totals = counts.groupBy(*COLUMN_KEY).agg(
        bag_total("file"), bag_total("word"), bag_total("value")
    )
    bag_size = (
        F.when(F.col("bag") == "word", F.col("n_words"))
        .when(F.col("bag") == "value", F.col("n_values"))
        .otherwise(F.col("n_files"))
    )
    share = (F.col("count") / bag_size).alias("share")
    with_totals = lookup(counts, totals, COLUMN_KEY, spread_by=["token"])
    return with_totals.select(*COLUMN_KEY, "bag", "token", "n_files", share)


def _generate_candidate_pairs(tokens: DataFrame) -> DataFrame:
    """Pair each column with the most widely used column for each of its word and name tokens.

    That column is the best rename target, and this keeps the number of candidates linear in the
    number of columns.
    """
    blocking_key = ["entity", "bag", "token"]
    blocking_tokens = tokens.where(
        F.col("bag").isin("word", "name") & (F.col("token") != "")
    )
    sort_key = F.struct(-F.col("n_files"), "attribute")
    targets = blocking_tokens.groupBy(*blocking_key).agg(
        F.min(sort_key)["attribute"].alias("suggested_attribute")
    )
    pairs = lookup(blocking_tokens, targets, blocking_key, spread_by=["attribute"])
    candidates = pairs.where(F.col("attribute") != F.col("suggested_attribute"))
    return candidates.select(*COLUMN_KEY, "suggested_attribute").distinct()


def _orient_pairs_to_dictionary(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    sides = ("attribute", "suggested_attribute")
    joined = pairs
    for side in sides:
        canonical_names = dictionary.select(F.col("attribute").alias(f"agreed_{side}"))
        joined = joined.join(
            canonical_names, F.col(side) == F.col(f"agreed_{side}"), "left"
        )
    in_dictionary = F.col("agreed_attribute").isNotNull()
    oriented_columns = {
        side: F.when(in_dictionary, F.col(other)).otherwise(F.col(side))
        for side, other in (sides, sides[::-1])
    }
    renamable_pairs = joined.where(
        ~in_dictionary | F.col("agreed_suggested_attribute").isNull()
    )
    return renamable_pairs.withColumns(oriented_columns).select(*pairs.columns)


def find_synonyms(
    columns: DataFrame, rows: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return suggested renames from `attribute` to `suggested_attribute`, with similarity scores.

    `columns` has one row per file and column with its `definition`; `rows` holds full clinical
    rows. Names that differ only in a number, such as `DRUG_1` and `DRUG_2`, are treated as a series
    and excluded. Dictionary attributes are never paired with each other and are never renamed.
    """
    tokens = measure(_compute_token_shares(columns, rows))
    source_tokens = lookup(
        tokens.frame,
        _generate_candidate_pairs(tokens.frame),
        COLUMN_KEY,
        spread_by=["token"],
    )
    join_key = ["entity", "suggested_attribute", "bag", "token"]
    target_tokens = tokens.select(
        "entity",
        F.col("attribute").alias(join_key[1]),
        "bag",
        "token",
        F.col("share").alias("theirs"),
    )

    def bag_score(bag_name: str, weight: Column) -> Column:
        return F.round(
            F.sum(F.when(F.col("bag") == bag_name, weight).otherwise(0.0)), 4
        )

    share = F.col("share")
    scores = (
        lookup(source_tokens, target_tokens, join_key, spread_by=["attribute"])
        .groupBy(*COLUMN_KEY, "suggested_attribute")
        .agg(
            bag_score("word", F.sqrt(share * F.col("theirs"))).alias("word_similarity"),
            bag_score("value", F.least(share, "theirs")).alias("value_overlap"),
            bag_score("file", share).alias("shared_files"),
        )
    )
    name = _normalize_name("attribute")
    target_name = _normalize_name("suggested_attribute")
    in_series = F.regexp_replace(name, "[0-9]+", "0") == F.regexp_replace(
        target_name, "[0-9]+", "0"
    )
    is_similar = (
        (F.col("word_similarity") >= MIN_WORD_SIMILARITY)
        & (F.col("value_overlap") >= MIN_VALUE_OVERLAP)
        & (F.col("shared_files") <= MAX_SHARED_FILES)
    )
    reason = F.when(name == target_name, "spelling").when(
        is_similar & ~in_series, "meaning"
    )
    return _orient_pairs_to_dictionary(
        scores.withColumn("reason", reason).dropna(), dictionary
    )
