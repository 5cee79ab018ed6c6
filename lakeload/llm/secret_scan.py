"""Detect credentials in text and use ownership counts to distinguish live ones from examples.

A key published by many unrelated owners was copied from documentation. A random-looking key with a
single owner, in any number of repositories, is probably live. Only built-in Spark functions are
used, and candidate values are hashed before they leave the task that reads the text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.steps import join_results, materialize, row_key
from lakeload.runtime.scratch import unique_name


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose leftmost, non-overlapping matches are candidate secrets.

    The credential is capture group ``group``, and a match is dropped if that is shorter than
    ``min_length``. Unless ``certain`` is set, only ``live`` and ``shared`` findings are reported.
    """

    name: str
    pattern: str
    certain: bool
    group: int = 0
    min_length: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        certain=True,
        group=2,
        min_length=8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}", certain=True),
    SecretPattern("hex", r"[0-9a-f]{32,}", certain=True),
    SecretPattern(
        "url", r"://[^\s/:@]+:([^\s/@]+)@", certain=False, group=1, min_length=8
    ),
    SecretPattern(
        "opaque", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{20,}", certain=False
    ),
)
HIGH_CONFIDENCE_KINDS = tuple(spec.name for spec in SECRET_PATTERNS if spec.certain)

# Words and character sequences that commonly mark a value as a placeholder.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|your[_-]|placeholder|password|x{6}|1234567"
)
_MIN_DISTINCT_CHARACTERS = 6
# Random alphanumeric strings switch between lowercase, uppercase and digits at about 60% of their
# characters. Identifiers and paths do so far less often.
_MIN_TRANSITION_RATIO = 0.45


@dataclass(frozen=True)
class OwnershipConfig:
    """Ownership column names and the thresholds for classifying a secret as an example."""

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 5
    example_owners: int = 3


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Add a ``secrets`` array of findings, sorted by start, then :data:`SECRET_PATTERNS` order.

    A finding has the ``start`` and exclusive ``end`` of the full match as zero-based code point
    offsets, its ``kind``, the ``n_repositories`` and ``n_owners`` that have the same value anywhere
    in ``docs``, and a ``verdict``:

    - ``example``: widely copied;
    - ``placeholder``: does not look random;
    - ``live``: looks random and has one owner;
    - ``shared``: looks random and has several owners, but is not widely copied.

    Null and empty texts have no findings. A null owner or repository counts as one distinct value.
    Duplicate rows each get their findings and do not inflate the counts.
    """
    joined_df = join_results(docs, _build_findings(docs, ownership), **row_key())
    return joined_df.withColumn("secrets", F.coalesce("secrets", F.array()))


def mask_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "[SECRET]",
    keep_examples: bool = False,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span of overlapping findings in ``text`` with ``mask``.

    All rows and columns are preserved. ``length_column``, if given, names a character count column
    that is recomputed for masked rows.
    """
    secrets_column = unique_name("secrets")
    findings_df = _build_findings(docs, ownership).withColumnRenamed(
        "secrets", secrets_column
    )
    secrets = F.filter(
        secrets_column, lambda x: (x.verdict != "example") | F.lit(not keep_examples)
    )
    has_secrets = F.size(secrets) > 0
    masked_df = join_results(docs, findings_df, **row_key()).withColumn(
        "text", F.when(has_secrets, _mask_text(secrets, mask)).otherwise(F.col("text"))
    )
    if length_column:
        length = F.when(has_secrets, F.length("text")).otherwise(F.col(length_column))
        masked_df = masked_df.withColumn(length_column, length)
    return masked_df.drop(secrets_column)


def _mask_text(secrets: Column, mask: str) -> Column:
    def mask_spans(characters: Column) -> Column:
        def merge_span(acc: Column, secret: Column) -> Column:
            gap = F.array_join(
                F.slice(characters, acc.end + 1, secret.start - acc.end), ""
            )
            appended = F.when(
                secret.start >= acc.end, F.concat(acc.text, gap, F.lit(mask))
            )
            return build_state(
                F.coalesce(appended, acc.text), F.greatest(acc.end, secret.end)
            )

        return F.aggregate(
            secrets,
            build_state(F.lit(""), F.lit(0)),
            merge_span,
            lambda acc: F.concat(acc.text, F.substr(F.col("text"), acc.end + 1)),
        )

    def build_state(text: Column, end: Column) -> Column:
        return F.struct(text.alias("text"), end.alias("end"))

    # Slice a character array, because each slice of a UTF-8 string would rescan from the start.
    return F.transform(F.array(F.split("text", "")), mask_spans)[0]


def _build_findings(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    candidates_df = materialize(_find_candidates(docs, ownership))
    match_window = Window.partitionBy("row", "kind_no").orderBy("place")
    end = F.sum(F.col("gap") + F.col("length")).over(match_window).cast("int")
    spans_df = (
        candidates_df.withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
        .filter("is_long_enough")
    )
    ownership_counts_df = (
        candidates_df.filter("is_long_enough")
        .groupBy("value_hash", "owner")
        .agg(F.count_distinct("repository").alias("repositories"))
        .groupBy("value_hash")
        .agg(
            F.sum("repositories").alias("n_repositories"),
            F.count("*").alias("n_owners"),
        )
    )
    is_example = (F.col("n_owners") >= ownership.example_owners) & (
        F.col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(~F.col("looks_random"), "placeholder")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    finding = F.struct(
        "start", "kind_no", "end", "kind", "verdict", "n_repositories", "n_owners"
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_set(finding)), lambda x: x.dropFields("kind_no")
    )
    return (
        materialize(spans_df)
        .join(materialize(ownership_counts_df), "value_hash")
        .withColumn("verdict", verdict)
        .withColumn(
            "kind", F.lit([spec.name for spec in SECRET_PATTERNS])[F.col("kind_no")]
        )
        .filter(
            F.col("kind").isin(*HIGH_CONFIDENCE_KINDS)
            | F.col("verdict").isin("live", "shared")
        )
        .groupBy("doc_id", "text_hash")
        .agg(sorted_findings.alias("secrets"))
    )


def _find_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return one row per match, with its length and the ``gap`` since the pattern's last match."""
    matches_df = docs.select(
        F.monotonically_increasing_id().alias("row"),
        *(key.alias(name) for name, key in row_key().items()),
        F.xxhash64(ownership.repository).alias("repository"),
        F.xxhash64(ownership.owner).alias("owner"),
        F.concat(
            *(
                _extract_matches(index, spec)
                for index, spec in enumerate(SECRET_PATTERNS)
            )
        ).alias("matches"),
    )
    value = F.col("value")
    transitions = F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+"))
    is_mixed_case = value.rlike("[a-z]") & value.rlike("[A-Z]")
    has_context = F.col("kind_no") != [spec.name for spec in SECRET_PATTERNS].index(
        "opaque"
    )
    looks_random = (
        ~value.rlike(_PLACEHOLDER_PATTERN)
        & (F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS)
        & (
            has_context
            | (is_mixed_case & (transitions >= _MIN_TRANSITION_RATIO * F.length(value)))
        )
    )
    min_length = F.lit([spec.min_length for spec in SECRET_PATTERNS])[F.col("kind_no")]
    return (
        matches_df.select("*", F.inline("matches"))
        .withColumn("value_hash", F.unhex(F.sha2(value, 256)))
        .withColumn("looks_random", looks_random)
        .withColumn("is_long_enough", F.length(value) >= min_length)
        .drop("matches", "value")
    )


def _extract_matches(pattern_index: int, spec: SecretPattern) -> Column:
    """Return an array of structs describing each match of ``spec``.

    Spark does not report match positions, so the text is also split on the pattern to measure the
    gaps between matches.
    """
    pattern = F.lit(spec.pattern)
    parts = F.arrays_zip(
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.split("text", pattern).alias("gap"),
    )
    match_structs = F.transform(
        F.filter(parts, lambda part: part["match"].isNotNull()),
        lambda part, match_index: F.struct(
            F.lit(pattern_index).alias("kind_no"),
            match_index.alias("place"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            F.regexp_extract(part["match"], spec.pattern, spec.group).alias("value"),
        ),
    )
    return F.when(F.col("text").rlike(spec.pattern), match_structs).otherwise(F.array())
