"""Boilerplate removal: drop lines whose template recurs across documents.

Lines are parsed as in a fixed-depth log-template tree (He et al., "Drain", 2017). Tokens that look
variable are masked, and each line is routed to a leaf by its token count and leading tokens. Within a
leaf, the positions at which similar lines differ become wildcards.

The tree is represented by grouping keys. Templates are derived from the document frequency of each
token at each position, rather than by inserting lines one by one. The result is therefore independent
of row order, and a leaf of any size is distributed across all tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_set,
    concat,
    count_distinct,
    exists,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

from swellhouse.llm.corpus import (
    DOC_KEY,
    WORD,
    with_document_key,
    settle,
    join_annotations,
)
from swellhouse.llm.simhash import fingerprint
from swellhouse.operators.frames import (
    with_columns,
    with_columns_evaluated_once,
    join_lookup,
)

WILDCARD = "<*>"

# Characters that indicate a number, date, address, path or URL.
_VARIABLE_CHARS = "0-9@/"
_VARIABLE_PATTERN = f"[{_VARIABLE_CHARS}]"
_LINE_KEY = ["leaf", "line"]


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for grouping lines into templates and classifying templates as boilerplate."""

    min_documents: int = 5
    """Minimum number of documents a template must occur in. Documents with identical text count once."""
    depth: int = 2
    """Number of leading tokens used to route a line to a leaf."""
    similarity: float = 0.6
    """Minimum fraction of a line's tokens that must match its template: at least `depth` + 1 tokens, or all if fewer."""


def _mask_variable_tokens(line: Column) -> Column:
    """Replace a line's variable tokens with wildcards. Lines with no constant word, such as data rows, are not masked."""
    tokens = regexp_extract_all(line, lit(WORD), 0)
    has_constant_word = exists(
        tokens, lambda token: ~token.rlike(_VARIABLE_PATTERN) & token.rlike(r"\p{L}")
    )
    masked = transform(
        tokens,
        lambda token: when(token.rlike(_VARIABLE_PATTERN), WILDCARD).otherwise(token),
    )
    # Fast path: most lines have nothing to mask and only single spaces, so a cheap scan avoids tokenizing them.
    needs_tokenizing = line.rlike(rf"[\x09-\x0D{_VARIABLE_CHARS}]") | line.contains(
        "  "
    )
    return when(
        needs_tokenizing,
        array_join(when(has_constant_word, masked).otherwise(tokens), " "),
    ).otherwise(trim(line))


def _parse_lines(documents: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return one row per non-blank line, with its document key, `number`, masked `tokens`, and `leaf` and `line` hashes."""
    lines = with_document_key(documents).select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("number", "raw")
    )
    lines = with_columns_evaluated_once(
        lines, tokens=_mask_variable_tokens(col("raw"))
    ).filter("tokens <> ''")
    token_count_expr = "octet_length(tokens) - octet_length(replace(tokens, ' ')) + 1"
    leaf_expr = (
        f"xxhash64({token_count_expr}, substring_index(tokens, ' ', {rules.depth}))"
    )
    return lines.selectExpr(
        *DOC_KEY, "number", "tokens", f"{leaf_expr} AS leaf", "xxhash64(tokens) AS line"
    )


def _find_frequent_groups(
    df: DataFrame, group_columns: list[str], rules: TemplateRules
) -> DataFrame:
    """Return groups found in at least `rules.min_documents` distinct texts, with their `documents` count and `first_id`."""
    counts = df.groupBy(*group_columns).agg(
        count_distinct("key_text").alias("documents"), F.min("key_id").alias("first_id")
    )
    return counts.filter(col("documents") >= rules.min_documents)


def _assign_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Assign a `template` to each line that shares enough tokens with other lines in its leaf.

    The line's top `min_shared_tokens` tokens by support stay constant. Any other token needs at least half the
    lowest support among those, so a field can become a wildcard even if some of its values are frequent.
    """
    distinct_lines = lines.groupBy(*_LINE_KEY, "tokens").agg(
        count_distinct("key_text").alias("documents")
    )
    fields = settle(distinct_lines).selectExpr(
        *_LINE_KEY, "documents", "posexplode(split(tokens, ' ')) AS (position, token)"
    )
    fields = fields.selectExpr(
        *_LINE_KEY, "documents", "position", "xxhash64(leaf, position, token) AS field"
    )
    support = fields.groupBy("field").agg(F.sum("documents").alias("support"))
    frequent_fields = join_lookup(
        fields, support.filter(col("support") >= rules.min_documents), ["field"]
    )
    frequent_fields = frequent_fields.groupBy(*_LINE_KEY).agg(
        expr("sort_array(collect_list(struct(support, position)), false) AS shared")
    )

    token_count = size("tokens")
    min_shared_tokens = greatest(
        ceil(token_count * rules.similarity), least(token_count, lit(rules.depth + 1))
    ).cast("int")
    similar_lines = with_columns(
        join_lookup(lines, frequent_fields, _LINE_KEY), tokens="split(tokens, ' ')"
    )
    similar_lines = with_columns_evaluated_once(
        similar_lines, weakest=try_element_at("shared", min_shared_tokens).support
    ).filter("weakest IS NOT NULL")
    constants_expr = "transform(filter(shared, f -> 2 * f.support >= weakest), f -> (f.position, tokens[f.position]))"
    wildcards_expr = f"transform(array_except(sequence(0, size(tokens) - 1), constants.position), p -> (p, '{WILDCARD}'))"
    token_array_type = "ARRAY<STRUCT<position: INT, token: STRING>>"
    similar_lines = with_columns_evaluated_once(
        similar_lines, constants=expr(constants_expr).cast(token_array_type)
    )
    template = array_join(
        sort_array(
            concat("constants", expr(wildcards_expr).cast(token_array_type))
        ).token,
        " ",
    )
    return similar_lines.select(*DOC_KEY, "number", template.alias("template"))


def _mine_templates(
    documents: DataFrame, rules: TemplateRules
) -> tuple[DataFrame, DataFrame]:
    """Return the lines that were assigned a `template`, and the frequent templates."""
    lines = _parse_lines(documents, rules)
    frequent_leaves = settle(
        _find_frequent_groups(lines, ["leaf"], rules).select("leaf")
    )
    templated_lines = settle(
        _assign_templates(
            settle(lines.join(frequent_leaves, "leaf", "left_semi")), rules
        )
    )
    return templated_lines, _find_frequent_groups(templated_lines, ["template"], rules)


def find_boilerplate_lines(
    documents: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return every line with a frequent template: its document key, zero-based line `number` and `template`,
    plus the template's document count (`documents`) and lowest document id (`first_id`).
    """
    return join_lookup(*_mine_templates(documents, rules), ["template"])


def _find_boilerplate_except_first(
    documents: DataFrame, rules: TemplateRules, copy_bits: int
) -> DataFrame:
    """Like `find_boilerplate_lines`, but exclude documents whose fingerprint is within `copy_bits` of that of `first_id`."""
    templated_lines, frequent_templates = _mine_templates(documents, rules)
    fingerprints = settle(
        with_document_key(documents).select(
            *DOC_KEY, fingerprint("text").alias("fingerprint")
        )
    ).distinct()
    first_fingerprints = fingerprints.groupBy(col("key_id").alias("first_id")).agg(
        F.min("fingerprint").alias("first_print")
    )
    lines = join_lookup(
        templated_lines,
        settle(join_lookup(frequent_templates, first_fingerprints, ["first_id"])),
        ["template"],
    )
    return join_lookup(lines, fingerprints, DOC_KEY).filter(
        f"bit_count(fingerprint ^ first_print) > {copy_bits}"
    )


def _remove_lines(documents: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Remove `lines_to_drop`, returning each input `row` with its `kept` text, `n_lines` and `dropped` line numbers."""
    dropped_by_document = settle(
        lines_to_drop.groupBy(*DOC_KEY).agg(
            sort_array(collect_set("number")).alias("dropped")
        )
    )
    annotated = with_columns_evaluated_once(
        join_annotations(with_document_key(documents), dropped_by_document),
        lines=split(col("row.text"), "\n"),
    )
    remaining_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
    return annotated.selectExpr(
        "row",
        f"IF(dropped IS NULL, row.text, array_join({remaining_lines_expr}, '\\n')) AS kept",
        "bigint(IF(row.text <> '', size(lines), 0)) AS n_lines",
        "coalesce(dropped, array()) AS dropped",
    )


def boilerplate_report(
    documents: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Drop every line with a frequent template and report which lines were removed.

    Returns one row per input row: `doc_id`, `n_lines`, `n_dropped`, the zero-based `dropped_lines`, and the
    remaining `text`. Texts are split on line feeds; blank lines are kept, and kept lines are unchanged. A null
    text stays null and has no lines. Null ids get no special handling, duplicate rows count once and get the
    same result, and other columns are ignored. Tokens with equal support are kept or masked together. Texts
    and lines are never truncated, and empty input produces empty output.
    """
    return _remove_lines(
        documents, find_boilerplate_lines(documents, rules)
    ).selectExpr(
        "row.doc_id",
        "n_lines",
        "bigint(size(dropped)) AS n_dropped",
        "dropped AS dropped_lines",
        "kept AS text",
    )


def drop_boilerplate(
    documents: DataFrame,
    rules: TemplateRules = TemplateRules(),
    keep_first: bool = False,
    copy_bits: int | None = None,
) -> DataFrame:
    """Remove boilerplate from `text` as in `boilerplate_report`, leaving other columns unchanged.

    Documents that become blank are dropped; those that were already blank are kept. With `keep_first`, each
    template's lines are kept in the document with the lowest id, so one copy of a widely duplicated article remains.
    With `copy_bits`, they are also kept in its near-duplicates, whose SimHash fingerprints are within that many bits.
    This leaves them intact for a near-duplicate removal stage, which would otherwise miss the leftover fragments.
    """
    lines = (
        find_boilerplate_lines(documents, rules)
        if copy_bits is None
        else _find_boilerplate_except_first(documents, rules, copy_bits)
    )
    lines_to_drop = lines.filter("key_id <> first_id") if keep_first else lines
    cleaned = _remove_lines(documents, lines_to_drop).filter(
        r"size(dropped) = 0 OR kept RLIKE '\\S'"
    )
    return cleaned.select(
        col("row").withField("text", col("kept")).alias("row")
    ).select("row.*")
