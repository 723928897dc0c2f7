"""Parse heat records from fetched contest pages.

Tracking element nesting requires a stack of open tags, so only that step runs in Python,
page by page in Arrow batches. It returns raw strings; all cleaning is done in Spark.
"""

import re
import sys
from functools import cache
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, posexplode
from pyspark.sql.pandas.types import to_arrow_type

from swellhouse.operators.frames import (
    with_columns,
    with_columns_evaluated_once,
    repartition_for_parsing,
)
from swellhouse.sources.schemas import columns_ddl

# Serialize this module with the task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# CSS classes that identify the elements of a results page.
ROUND_CLASS = "post-event-watch-heat-grid__round"
HEAT_CLASS = "post-event-watch-heat-grid__heat"
ATHLETE_CLASS = "hot-heat-athlete"
FLAG_CLASS = "athlete-country-flag"
TEXT_CLASSES = {
    "hot-heat-athlete__name--full": "name",
    "hot-heat-athlete__score": "score",
    "hot-heat-athlete__num-waves": "wave_count",
    "hot-heat-athlete__counted-waves": "counted_waves",
}

# HTML void elements, which never have a closing tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TOKEN = re.compile(
    r"""(?: <!--.*?(?:-->|\Z)                                           # a comment,
          | <(script|style)\b.*?(?:</\1\s*>|\Z)                         # code,
          | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>  # or a tag,
        )? (<(?![a-z/!])[^<]*|[^<]*)                                    # and the text after it
    """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

_ATHLETE_FIELDS = (
    "round_id",
    "heat_number",
    "athlete_id",
    "country",
    *TEXT_CLASSES.values(),
)
_MARKUP_TYPE = f"round_links ARRAY<STRING>, athletes ARRAY<STRUCT<{columns_ddl(_ATHLETE_FIELDS, 'STRING')}>>"
_NUMBER = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(text)
    }


def _enter_element(
    class_name: str, attributes: dict[str, str], scope: dict, athletes: list[dict]
) -> dict:
    """Return an element's scope (round, heat, athlete and target text fields), updating `athletes` in place."""
    athlete = scope.get("athlete")
    if class_name == ROUND_CLASS:
        return {**scope, "round_id": attributes.get("data-round-id")}
    if class_name == HEAT_CLASS:
        return {
            **scope,
            "heat": {
                "round_id": scope.get("round_id"),
                "heat_number": attributes.get("data-heat-number"),
            },
        }
    if class_name == ATHLETE_CLASS and "heat" in scope:
        athletes.append(
            {**scope["heat"], "athlete_id": attributes.get("data-athlete-id")}
        )
        return {**scope, "athlete": athletes[-1]}
    if athlete and class_name == FLAG_CLASS:
        athlete.setdefault("country", attributes.get("title"))
    elif athlete and (field := TEXT_CLASSES.get(class_name)) and field not in athlete:
        athlete[field] = ""
        return {**scope, "fills": (*scope["fills"], (athlete, field))}
    return scope


def _parse_markup(html: str | None) -> dict:
    """Extract a page's round links and heat athletes as raw strings, skipping athletes with no name element."""
    round_links, athletes = [], []
    open_tags = []
    scopes = [{"fills": ()}]
    parse_attributes_cached = cache(_parse_attributes)
    for _, closing_slash, tag, raw_attributes, text in _TOKEN.findall(html or ""):
        tag = tag.lower()
        if closing_slash and tag in open_tags:
            while open_tags.pop() != tag:
                scopes.pop()
            scopes.pop()
        elif tag and not closing_slash:
            attributes = parse_attributes_cached(raw_attributes)
            scope = scopes[-1]
            if tag == "a" and "data-gtm-event" in attributes:
                round_links.append(attributes["data-gtm-event"])
            for class_name in attributes.get("class", "").split():
                scope = _enter_element(class_name, attributes, scope, athletes)
            if tag not in VOID_TAGS and not raw_attributes.endswith("/"):
                open_tags.append(tag)
                scopes.append(scope)
        for athlete, field in scopes[-1]["fills"]:
            athlete[field] += unescape(text)
    named_athletes = [
        {
            field: text.strip() if field in TEXT_CLASSES.values() else text
            for field, text in athlete.items()
        }
        for athlete in athletes
        if "name" in athlete
    ]
    return {"round_links": round_links, "athletes": named_athletes}


def validate_pages(pages: DataFrame, wanted: str = "true") -> DataFrame:
    """Parse pages, adding cleaned `records` in document order and an `error` message for invalid pages.

    Pages that do not match the SQL predicate `wanted` are not parsed and have no records.
    """

    @arrow_udf(f"STRUCT<{_MARKUP_TYPE}>")
    def parse_markup_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(_parse_markup, html_batch.to_pylist()), markup_type)

    markup_type = to_arrow_type(parse_markup_udf.returnType)

    def extract_link_field(name: str) -> str:
        return f"""nullif(regexp_extract(link, '"{name}":"([^"]+)"'), '')"""

    def extract_wave_score(position: int) -> str:
        waves_sql = (
            "IF(contains(it.counted_waves, '+'), split(it.counted_waves, '[+]'), NULL)"
        )
        return f"try_cast(get({waves_sql}, {position}) AS DOUBLE)"

    parsed_df = with_columns_evaluated_once(
        repartition_for_parsing(pages),
        markup=parse_markup_udf(expr(f"IF({wanted}, html, NULL)")),
        last_links_first=f"""reverse(filter(
            transform(markup.round_links, link -> named_struct('id', {extract_link_field("round_ids")},
                'name', {extract_link_field("round_names")}, 'number', {extract_link_field("round_numbers")})),
            link -> link.name IS NOT NULL AND link.number IS NOT NULL))""",
        records=f"""transform(markup.athletes, it -> named_struct(
            'round_name', get(filter(last_links_first, link -> link.id = it.round_id), 0).name,
            'heat_number', try_cast(it.heat_number AS INT),
            'surfer_id', it.athlete_id,
            'surfer_name', it.name,
            'surfer_country', it.country,
            'heat_score', try_cast(it.score AS DOUBLE),
            'waves_count', try_cast(regexp_substr(it.wave_count, '[0-9]+') AS INT),
            'best_wave_1', {extract_wave_score(0)},
            'best_wave_2', {extract_wave_score(1)}))""",
    )
    error_sql = f"""CASE
        WHEN html IS NULL THEN 'the page is missing'
        WHEN exists(records, it -> it.heat_number IS NULL) THEN 'a heat has no whole number'
        WHEN exists(markup.athletes, it -> it.score NOT RLIKE r'{_NUMBER}') THEN 'a score is no number'
        WHEN exists(markup.athletes, it -> it.counted_waves <> ''
            AND exists(split(it.counted_waves, '[+]'), wave -> wave NOT RLIKE r'{_NUMBER}'))
            THEN 'a counted wave is no number'
        END"""
    return with_columns(parsed_df, error=error_sql).drop("markup", "last_links_first")


def explode_page_records(validated_df: DataFrame) -> DataFrame:
    """Explode valid pages into one row per record, numbered from 1, keeping the page's metadata columns."""
    page_columns = [
        name
        for name in validated_df.columns
        if name not in ("html", "records", "error")
    ]
    exploded_df = validated_df.where("error IS NULL").select(
        *page_columns, posexplode("records").alias("position", "record")
    )
    return exploded_df.selectExpr(
        *page_columns, "position + 1 AS record_number", "record.*"
    )
