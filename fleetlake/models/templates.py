"""Mine templates from log messages without assuming any format for variable values.

Lines are lowercased and deduplicated, then tokens are classified by cardinality: a constant token
is shared by all lines of a template, while a variable token differs between them. Low-support
tokens are first masked at positions where similar lines differ. Templates that differ in one
position are then merged until a fixed point is reached. Every step is an aggregation or a join on
tokens; lines are never compared pairwise.

A message's template concatenates the templates of its non-blank lines, in order. Consecutive
duplicates are collapsed so that stack traces group together regardless of depth.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import join_aggregate
from fleetlake.session import materialize, materialize_with_metrics

WILDCARD = "<*>"

# A template position is treated as a variable once it has this many distinct tokens.
MIN_VARIANTS = 3


def mine_templates(messages: DataFrame) -> DataFrame:
    """Return the ``template`` of each distinct lowercased ``message``, treating null as empty."""
    distinct_messages = _with_row_ids(
        messages.select(_normalized_message().alias("message")).distinct()
    )
    exploded_lines = F.posexplode(
        F.regexp_extract_all("message", F.lit(r"\S[^\r\n]*"), 0)
    )
    lines = distinct_messages.select("id", exploded_lines.alias("line_no", "line"))
    ordered_templates = F.sort_array(F.collect_list(F.struct("line_no", "template")))[
        "template"
    ]
    line_templates = (
        lines.join(_mine_line_templates(lines), "line")
        .groupBy("id")
        .agg(ordered_templates.alias("lines"))
    )
    template = F.concat_ws("\n", _collapse_consecutive_duplicates("lines"))
    return distinct_messages.join(line_templates, "id", "left").select(
        "message", template.alias("template")
    )


def assign_templates(events: DataFrame, templates: DataFrame) -> DataFrame:
    """Assign each event its ``template`` and a ``template_id`` that is stable across runs."""
    joined = events.withColumn("message", _normalized_message()).join(
        templates, "message", "left"
    )
    template = F.coalesce("template", "message")
    return joined.select(
        "event_id",
        F.xxhash64(template).alias("template_id"),
        template.alias("template"),
    )


def _mine_line_templates(lines: DataFrame) -> DataFrame:
    """Return the ``template`` of each distinct ``line``."""
    distinct_lines = _with_row_ids(lines.select("line").distinct())
    tokenized = distinct_lines.withColumn(
        "words", F.regexp_extract_all("line", F.lit(r"\S+"), 0)
    )
    candidates = materialize(
        _mask_variable_tokens(materialize(_with_skeletons(tokenized)))
    )
    merged = _merge_similar_templates(
        _with_row_ids(candidates.select("draft", "words").distinct())
    )
    templates = merged.select(
        "draft", F.array_join("words", " ", WILDCARD).alias("template")
    )
    return candidates.join(templates, "draft").select("line", "template")


def _with_skeletons(lines: DataFrame) -> DataFrame:
    """Add ``skeleton``: the higher-support half of a line's tokens, with the rest set to null."""
    token_keys = ["length", "position", "word"]
    tokens = lines.select("id", F.size("words").alias("length"), _explode_words())
    supports = (
        join_aggregate(tokens, tokens.groupBy(*token_keys).count(), token_keys)
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "count")))["count"].alias(
                "supports"
            )
        )
    )
    median_support = F.get(
        F.sort_array("supports"), F.shiftright(F.size("supports") - 1, 1)
    )
    min_support = F.least(
        F.greatest(median_support, F.lit(MIN_VARIANTS)), F.array_max("supports")
    )
    skeleton = F.zip_with(
        "words", "supports", lambda token, n: F.when(n >= F.col("needed"), token)
    )
    with_supports = lines.join(supports.withColumn("needed", min_support), "id", "left")
    return with_supports.select(*lines.columns, skeleton.alias("skeleton"))


def _mask_variable_tokens(lines: DataFrame) -> DataFrame:
    """Null out tokens that vary among lines sharing a skeleton; ``draft`` is the result's hash."""
    grouped = lines.withColumn("group", _hash_words("skeleton"))
    variable_positions = (
        grouped.select("group", _explode_words())
        .groupBy("group", "position")
        .agg(F.count_distinct("word").alias("variants"))
        .filter(F.col("variants") >= MIN_VARIANTS)
        .groupBy("group")
        .agg(F.collect_list("position").alias("blanks"))
    )
    joined = join_aggregate(grouped, variable_positions, ["group"], "left")
    masked = joined.select("line", _masked_words().alias("words"))
    return masked.withColumn("draft", _hash_words("words"))


def _merge_similar_templates(templates: DataFrame) -> DataFrame:
    """Merge templates by masking at most one position per template per iteration.

    The loop terminates because every iteration but the last masks at least one more token.
    """
    while True:
        merged = templates.join(
            _find_merge_positions(templates), "id", "left"
        ).withColumn("words", _masked_words())
        merged, metrics = materialize_with_metrics(merged, changed=F.count("blanks"))
        templates = merged.drop("blanks")
        if not metrics["changed"]:
            return templates


def _find_merge_positions(templates: DataFrame) -> DataFrame:
    """Choose a position to mask for each template that matches others in all but that position.

    Positions where a sibling already has a wildcard are preferred, then those with the most
    variants. A template always keeps at least one constant token. Token hashes are combined with
    XOR, so XORing one out again gives a join key for the remaining tokens without copying them.
    """
    token_hashes = F.transform(
        "words", lambda token, position: F.xxhash64(position, token)
    )
    template_hash = F.aggregate(
        token_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    tokens = templates.select(
        "id",
        "words",
        template_hash.alias("whole"),
        F.size(F.array_compact("words")).alias("fixed"),
    ).select("id", "whole", "fixed", _explode_words())
    tokens = tokens.withColumn(
        "rest", F.col("whole").bitwiseXOR(F.xxhash64("position", "word"))
    )
    position_stats = tokens.groupBy("rest", "position").agg(
        F.count_distinct("word").alias("variants"),
        F.bool_or(F.isnull("word")).alias("has_value"),
    )
    variable_positions = position_stats.filter(
        F.col("has_value") | (F.col("variants") >= MIN_VARIANTS)
    )
    best_position = F.max(F.struct("has_value", "variants", "position"))["position"]
    maskable_tokens = tokens.filter(F.col("word").isNotNull() & (F.col("fixed") > 1))
    return (
        join_aggregate(maskable_tokens, variable_positions, ["rest", "position"])
        .groupBy("id")
        .agg(F.array(best_position).alias("blanks"))
    )


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add a compact surrogate key ``id`` to carry on exploded rows, materialized to stay stable."""
    return materialize(df.withColumn("id", F.monotonically_increasing_id()))


def _normalized_message() -> Column:
    return F.coalesce(F.lower("message"), F.lit(""))


def _collapse_consecutive_duplicates(array_col: str) -> Column:
    return F.filter(
        array_col,
        lambda item, position: ~item.eqNullSafe(F.get(array_col, position - 1)),
    )


def _explode_words() -> Column:
    return F.posexplode("words").alias("position", "word")


def _hash_words(tokens_col: str) -> Column:
    return F.sha2(F.to_json(tokens_col), 256)


def _masked_words() -> Column:
    def mask_token(token: Column, position: Column) -> Column:
        return F.when(F.array_contains("blanks", position), None).otherwise(token)

    return F.transform("words", mask_token)
