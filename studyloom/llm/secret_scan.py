"""Credential detection by pattern and proximity matching, using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
always reported. Weak patterns, such as a user name, a URL or a random-looking string, are common
in ordinary text, so they are reported only if an interval join finds a complementary part nearby
in the same scope.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.llm.documents import join_by_id, deduplicate_by_key, select_texts
from studyloom.runtime.lineage import pin_as_table

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class DetectionRule:
    """A rule that matches a credential part with `pattern`, directly after `key` if one is set.

    Matches are leftmost and non-overlapping. Parts with no match for `requires` are dropped.
    """

    name: str
    role: str | None
    strong: bool
    pattern: str
    key: str = ""
    requires: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

DETECTION_RULES = (
    DetectionRule(
        "assign",
        SECRET,
        strong=True,
        key=f"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}",
        pattern="[A-Za-z0-9+/_.=-]+",
        requires=".{6}",
    ),
    DetectionRule("access", IDENTIFIER, strong=True, pattern="AKIA[A-Z0-9]{16,}"),
    DetectionRule("hex", SECRET, strong=True, pattern="[0-9a-f]{24,}"),
    DetectionRule(
        "account",
        IDENTIFIER,
        strong=False,
        key=f"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:client|account|app|key)_?id){_ASSIGNMENT_PATTERN}",
        pattern=r"[\w@.+-]{3,}",
    ),
    DetectionRule(
        "passcode",
        SECRET,
        strong=False,
        key=f"(?i)(?<![a-z])(?:pwd|pass|passphrase|pin){_ASSIGNMENT_PATTERN}",
        pattern=r"""[^\s"',;]{4,}""",
    ),
    DetectionRule(
        "userinfo", SECRET, strong=False, pattern=r"(?<=://)[^\s:/@]+:[^\s/@]+(?=@)"
    ),
    DetectionRule(
        "opaque",
        SECRET,
        strong=False,
        pattern=r"(?<![\w+/-])[\w+/-]{20,}={0,2}",
        # Require mixed case and a digit, and reject the long words typical of names and paths.
        requires="^(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z])(?=[^0-9]*[0-9])(?!.*[a-z]{8})",
    ),
    DetectionRule(
        "endpoint",
        ENDPOINT,
        strong=False,
        pattern=r"""(?i)(?<![a-z0-9])(?:[a-z][a-z0-9+]{1,15}+://[^\s"'<>]+"""
        + rf"|(?:host(?:name)?|server){_ASSIGNMENT_PATTERN}[\w.-]+(?::\d+)?|(?:\d{{1,3}}\.){{3}}\d{{1,3}}:\d+)",
    ),
)

# Scopes end at blank lines and at the section headers of configuration files.
_SCOPE_END = DetectionRule(
    "scope_end", None, strong=False, pattern=r"\n[ \t\r]*(?:\n\s*|\[[\w .-]+\])"
)


def find_secrets(docs: DataFrame, max_gap: int = 200) -> DataFrame:
    """Find credential parts in the full text of each document.

    A secret and an identifier or endpoint are linked to each other if they are in the same scope
    and at most `max_gap` code points apart. Returns one row per strong or linked part: `doc_id`,
    `kind`, `role`, `start` and exclusive `end` in code points, `strong`, `match_start` (the start
    offset including the key) and `linked_to` (the sorted kinds of its linked parts). Parts of
    different kinds may overlap or have the same span.

    Null or empty texts have no matches. A very long text needs a few times its size in memory.
    Rows with a null id and extra columns are ignored, rows are deduplicated by id, and empty input
    produces empty output.
    """
    parts = pin_as_table(_parts(select_texts(docs)))
    bin_size = max(1, max_gap)

    def explode_bins(margin: int) -> DataFrame:
        first = (F.col("start") - margin) / bin_size
        last = (F.col("end") + margin) / bin_size
        return parts.withColumn(
            "cell", F.explode(F.sequence(F.floor(first), F.floor(last)))
        )

    # Parts of the same kind never overlap, so each bin stays small even in a text with many parts.
    candidates = explode_bins(0).select(
        "doc_id",
        "scope",
        "cell",
        F.struct("kind", "role", "start", "end").alias("other"),
    )
    is_linked = (
        ((F.col("role") == SECRET) != (F.col("other.role") == SECRET))
        & (F.col("other.start") <= F.col("end") + max_gap)
        & (F.col("start") <= F.col("other.end") + max_gap)
    )
    linked_to = F.sort_array(F.collect_set(F.when(is_linked, F.col("other.kind"))))
    return (
        explode_bins(max_gap)
        .join(candidates, ["doc_id", "scope", "cell"])
        .groupBy("doc_id", "kind", "role", "start", "end", "strong", "match_start")
        .agg(linked_to.alias("linked_to"))
        .where(F.col("strong") | (F.size("linked_to") > 0))
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", max_gap: int = 200
) -> DataFrame:
    """Replace each contiguous span of text flagged by `find_secrets` with `mask`.

    Texts without findings, including null texts, are unchanged. All other columns are preserved,
    except that `n_chars`, if present, is recomputed for redacted texts.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = find_secrets(docs, max_gap).withColumn("covered", prev_max_end)
    unmasked_span = F.struct(
        F.coalesce("covered", F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    is_span_start = F.coalesce(F.col("covered") < F.col("start"), F.lit(True))
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.when(is_span_start, unmasked_span))).alias(
            "clear"
        ),
        F.max("end").alias("tail"),
    )
    packed_docs = deduplicate_by_key(docs).select("doc_id", F.struct("*").alias("row"))
    masked_text = _mask_spans(
        F.make_valid_utf8("row.text"), F.col("clear"), F.col("tail"), mask
    )
    redacted_row = F.col("row").withField("text", F.col("masked"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("masked").cast(docs.schema["n_chars"].dataType)
        )
    return (
        join_by_id(packed_docs, spans_by_doc, "left")
        .withColumn("masked", F.when(F.isnotnull("tail"), masked_text))
        .select(
            F.when(F.isnotnull("masked"), redacted_row)
            .otherwise(F.col("row"))
            .alias("row")
        )
        .select("row.*")
    )


def _extract_matches(kind: DetectionRule) -> Column:
    """Return a struct per match with its length, part length and end offset from the prior match."""
    matches = F.col(kind.name)
    gaps = F.split("text", kind.key + kind.pattern)

    def build_match_struct(match: Column, gap: Column) -> Column:
        part = F.regexp_replace(match, rf"\A{kind.key}", "") if kind.key else match
        return F.struct(
            F.lit(kind.name).alias("kind"),
            F.lit(kind.role).cast("string").alias("role"),
            F.lit(kind.strong).alias("strong"),
            part.rlike(kind.requires).alias("passes"),
            F.length(part).alias("length"),
            F.length(match).alias("match_length"),
            (F.length(gap) + F.length(match)).alias("advance"),
        )

    preceding_gaps = F.when(F.size(matches) > 0, F.slice(gaps, 1, F.size(matches)))
    return F.zip_with(matches, preceding_gaps.otherwise(matches), build_match_struct)


def _parts(docs: DataFrame) -> DataFrame:
    """Return one row per credential part with its offsets and scope id, without shuffling texts."""
    rules = (*DETECTION_RULES, _SCOPE_END)
    extracted = docs.withColumns(
        {
            rule.name: F.regexp_extract_all("text", F.lit(rule.key + rule.pattern), 0)
            for rule in rules
        }
    )
    has_parts = F.greatest(*(F.size(rule.name) for rule in DETECTION_RULES)) > 0
    matches = extracted.select(
        "doc_id",
        F.posexplode(F.when(has_parts, F.concat(*map(_extract_matches, rules)))),
    ).select("doc_id", "pos", "col.*")
    end = F.sum("advance").over(Window.partitionBy("doc_id", "kind").orderBy("pos"))
    scope = F.count_if(F.isnull("role")).over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    return (
        matches.repartition("doc_id")
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .withColumn("scope", scope)
        .where(F.col("passes") & F.isnotnull("role"))
        .select(
            "doc_id", "scope", "kind", "role", "strong", "start", "end", "match_start"
        )
    )


def _mask_spans(
    text: Column, unmasked_spans: Column, tail_start: Column, mask: str
) -> Column:
    """Join the `unmasked_spans` of `text` and its suffix from `tail_start`, separated by `mask`.

    Slicing UTF-8 rescans from the start each time, whereas a UTF-32 slice costs only its length.
    """
    byte_order_mark = F.lit("\ufeff".encode("utf-32-be"))
    spans = F.array_append(
        unmasked_spans,
        F.struct(tail_start.alias("start"), F.length(text).cast("long").alias("end")),
    )

    def extract_span(encoded_text: Column, span: Column) -> Column:
        start = 4 * span["start"] + 1
        length = 4 * (span["end"] - span["start"])
        span_bytes = F.substr(encoded_text, start.cast("int"), length.cast("int"))
        return F.decode(F.concat(byte_order_mark, span_bytes), "UTF-32")

    # Bind the encoded text through a single-element array so it is computed once, not per span.
    segments = F.transform(
        F.array(F.encode(text, "UTF-32")),
        lambda encoded_text: F.transform(
            spans, lambda span: extract_span(encoded_text, span)
        ),
    )
    return F.array_join(segments[0], mask)
