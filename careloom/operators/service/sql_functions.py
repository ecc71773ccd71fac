"""Register text functions and model calls for use in Spark SQL.

The text functions are SQL UDFs that Catalyst inlines. Their results match those of ``careloom.functions``
and the keyword rule operators. They are evaluated per row, without joins.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from careloom.functions.elements import HEADING_PREFIX, MARKDOWN_BLOCK
from careloom.functions.masking import ENTITY_PREFILTER_PATTERN, ENTITY_PATTERNS, MASK
from careloom.functions.text import (
    ASCII_WHITE_SPACE,
    SENTENCE_BREAK,
    CLEANUP_RULES,
    TOKEN,
)
from careloom.operators.models.backends import make_request_udf
from careloom.operators.models.inference import Backends, as_backend_list
from careloom.sources.catalog import qualified_name, quote_text, scan_table

# Tables read by the SQL functions.
TABLES = ("term_rules", "prompt_templates")
# Keyword rules are inlined in the function definitions. For larger rule sets, use the join-based operators.
MAX_RULES = 20_000
# Up to this many tokens, counting frequencies by pairwise comparison is cheaper than sorting.
SHORT_TEXT_TOKENS = 100

_TOKEN = quote_text(TOKEN)
# Matches a template placeholder or a segment of literal text.
_TEMPLATE_PIECE = quote_text(r"[^{]+|\{\{\w+\}\}|\{")

_PREPARE_TEXTS = """
    WITH texts AS (
        SELECT 'support_tickets' AS source, ticket_id AS row_id, description AS text, string(NULL) AS generated,
               text_similarity(description, resolution) AS similarity,
               array_join(parse_document(resolution).element_type, ',') AS element_types
        FROM {tickets}
        UNION ALL
        SELECT 'cust_service_data', string(interaction_id), issue_description,
               fill_template(
                   prompt_template('reply_draft'),
                   map('name', name, 'issue_category', issue_category, 'issue_description', issue_description)),
               NULL, NULL
        FROM {messages}
    )
    SELECT source, row_id, classify(text, 'category') AS category, analyze_sentiment(text) AS sentiment,
           mask_entities(text) AS masked, fix_grammar(text) AS fixed_text, translate_text(text) AS translated,
           summarize(text) AS summary,
           fields['Device'] AS device, fields['Location'] AS location, fields['Callback'] AS callback,
           generated, similarity, element_types
    FROM (SELECT *, extract_fields(text, array('Device', 'Location', 'Callback')) AS fields FROM texts)
"""


def _let(body: str, **bindings: str) -> str:
    """Wrap the SQL ``body`` in let-bindings. Each binding is evaluated once and may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _replace_sql(text: str, rules: Sequence[tuple[str, str]]) -> str:
    for pattern, replacement in rules:
        text = (
            f"regexp_replace({text}, {quote_text(pattern)}, {quote_text(replacement)})"
        )
    return text


def _tokenize_sql(text: str) -> str:
    return f"regexp_extract_all(lower({text}), {_TOKEN}, 0)"


def _for_each_run(sorted_values: str, body: str) -> str:
    """Build SQL that evaluates ``body`` for each run of equal values, with start index ``head`` and length ``n``."""
    run_sql = _let(body, head="borders[run]", n="stop - head")
    return _let(
        f"transform(slice(borders, 2, size(borders)), (stop, run) -> {run_sql})",
        items=sorted_values,
        borders="filter(sequence(0, size(items)), place -> NOT get(items, place - 1) <=> get(items, place))",
    )


def _sentence_scores_by_scan() -> str:
    """Build SQL that scores each of ``sentences`` by the mean frequency of its tokens in ``tokens``."""
    frequency_sql = "size(tokens) - size(array_remove(tokens, token))"
    return f"transform(sentences, own -> aggregate(own, 0, (total, token) -> total + {frequency_sql}) / size(own))"


def _sentence_scores_by_sort() -> str:
    """Build a sort-based, ``O(n log n)`` equivalent of ``_sentence_scores_by_scan``."""
    mean_sql = "aggregate(slice(by_sentence, head + 1, n).frequency, 0D, (total, part) -> total + part) / n"
    return _let(
        _for_each_run("by_sentence.sentence", mean_sql),
        by_token="""sort_array(flatten(transform(sentences, (own, sentence) ->
            transform(own, token -> named_struct('token', token, 'sentence', sentence)))))""",
        frequencies=f"flatten({_for_each_run('by_token.token', 'array_repeat(n, n)')})",
        by_sentence="""sort_array(zip_with(by_token.sentence, frequencies,
            (sentence, frequency) -> named_struct('sentence', sentence, 'frequency', frequency)))""",
    )


def _summary_sql() -> str:
    best_index_sql = _let(
        "int(array_position(scores, array_max(scores))) - 1",
        sentences=f"transform(pieces, piece -> {_tokenize_sql('piece')})",
        tokens="flatten(sentences)",
        scores=f"if(size(tokens) <= {SHORT_TEXT_TOKENS}, {_sentence_scores_by_scan()}, {_sentence_scores_by_sort()})",
    )
    return _let(
        f"trim(get(pieces, if(size(pieces) > 1, {best_index_sql}, 0)))",
        pieces=f"filter(split(text, {quote_text(SENTENCE_BREAK)}), piece -> piece RLIKE {_TOKEN})",
    )


def _parse_elements_sql() -> str:
    heading_pattern = quote_text(rf"\A{HEADING_PREFIX}")
    lines_sql = rf"transform(split(text, '[\\n\\f]'), line -> btrim(line, {quote_text(ASCII_WHITE_SPACE)}))"
    return rf"""
        transform(
            regexp_extract_all(array_join({lines_sql}, '\n'), {quote_text(MARKDOWN_BLOCK)}, 0),
            block -> named_struct(
                'element_type', CASE WHEN startswith(block, '|') THEN 'table' WHEN startswith(block, '# ') THEN 'title'
                                     WHEN block RLIKE {heading_pattern} THEN 'section_header' ELSE 'text' END,
                'content', regexp_replace(block, {heading_pattern}, '')))"""


def _read_rules(term_rules: DataFrame) -> list[Row]:
    rules = term_rules.selectExpr(
        "lower(term) AS term", "rule_set", "label", "weight", "rule_id"
    ).take(MAX_RULES + 1)
    if len(rules) > MAX_RULES:
        raise ValueError(f"The SQL functions can hold {MAX_RULES} keyword rules.")
    return rules


def _is_term(token_sql: str, rules: Sequence[Row]) -> str:
    """Build a SQL predicate that checks whether a token matches any rule term, using a hash set lookup."""
    terms = dict.fromkeys(["", *(rule.term for rule in rules)])
    return f"{token_sql} IN ({', '.join(map(quote_text, terms))})"


def _lookup_rules_sql(token_sql: str, rules: Sequence[Row]) -> str:
    """Build SQL that looks up the rules for a token. Map lookups are linear, so prefilter with ``_is_term``."""
    rules_by_term: dict[str, list[dict]] = {}
    for term, rule_set, label, weight, rule_id in rules:
        rules_by_term.setdefault(term, []).append(
            {"weight": weight, "age": -rule_id, "label": label, "rule_set": rule_set}
        )
    schema = "map<string, array<struct<weight: bigint, age: bigint, label: string, rule_set: string>>>"
    # Escape dollar signs to prevent Spark SQL variable substitution.
    rules_json = quote_text(json.dumps(rules_by_term).replace("$", r"\u0024"))
    return f"from_json({rules_json}, '{schema}')[{token_sql}]"


def _matching_rules_sql(rules: Sequence[Row]) -> str:
    """Build SQL that returns the rules whose terms occur in ``text``, once per rule."""
    terms_sql = f"array_distinct(filter({_tokenize_sql('text')}, word -> {_is_term('word', rules)}))"
    return (
        f"flatten(transform({terms_sql}, word -> {_lookup_rules_sql('word', rules)}))"
    )


def _rule_functions(rules: Sequence[Row]) -> dict[str, str]:
    sentiment_rules, glossary_rules = (
        [rule for rule in rules if rule.rule_set == name]
        for name in ("sentiment", "glossary")
    )
    token_sql = "lower(written)"
    translation_sql = f"if({_is_term(token_sql, glossary_rules)}, array_max({_lookup_rules_sql(token_sql, glossary_rules)}).label, NULL)"
    return {
        "classify(text STRING, rules STRING) RETURNS STRING": _let(
            """if(size(hits) > 1,
                array_min(transform(array_distinct(hits.label), label -> named_struct(
                    'deficit', aggregate(hits, 0L, (total, hit) -> total - if(hit.label = label, hit.weight, 0)),
                    'label', label))).label,
                get(hits, 0).label)""",
            hits=f"filter({_matching_rules_sql(rules)}, rule -> rule.rule_set = rules)",
        ),
        "analyze_sentiment(text STRING) RETURNS STRING": _let(
            """CASE WHEN array_contains(moods, 'positive')
                         THEN if(array_contains(moods, 'negative'), 'mixed', 'positive')
                    WHEN array_contains(moods, 'negative') THEN 'negative'
                    WHEN moods IS NOT NULL THEN 'neutral' END""",
            moods=f"{_matching_rules_sql(sentiment_rules)}.label",
        ),
        "translate_text(text STRING) RETURNS STRING": _let(
            f"""if(
                2 * array_size(array_compact(glosses)) >= array_size(words),
                array_join(transform(split(text, {_TOKEN}), (gap, place) ->
                    concat_ws('', gap, coalesce(get(glosses, place), get(words, place)))), ''),
                text)""",
            words=f"regexp_extract_all(text, {_TOKEN}, 0)",
            glosses=f"transform(words, written -> {translation_sql})",
        ),
    }


def _function_definitions(templates_table: str) -> dict[str, str]:
    first_tokens_sql, second_tokens_sql = (
        f"array_distinct({_tokenize_sql(text)})"
        for text in ("first_text", "second_text")
    )
    value_sql = r"get(array_remove(array(trim(regexp_extract(text, '(?dimu)^\\Q' || label || '\\E:(.*)', 1))), ''), 0)"
    # Spark recompiles the regex whenever the label changes, so skip texts that contain no colon.
    field_sql = f"if(contains(text, ':'), {value_sql}, NULL)"
    masked_sql = _replace_sql(
        "text", [(pattern, MASK) for pattern in ENTITY_PATTERNS.values()]
    )
    placeholder_sql = "substr(piece, 3, length(piece) - 4)"
    return {
        # regexp_replace also repairs invalid UTF-8, so the prefilter must not skip such texts.
        "mask_entities(text STRING) RETURNS STRING": f"""
            if(text RLIKE {quote_text(ENTITY_PREFILTER_PATTERN)} OR NOT is_valid_utf8(text), {masked_sql}, text)""",
        "fix_grammar(text STRING) RETURNS STRING": _let(
            "if(left(fixed, 1) BETWEEN 'a' AND 'z', upper(left(fixed, 1)) || substr(fixed, 2), fixed)",
            fixed=_replace_sql("text", CLEANUP_RULES),
        ),
        "text_similarity(first_text STRING, second_text STRING) RETURNS DOUBLE": _let(
            "array_size(array_intersect(one, other)) / sqrt(greatest(double(array_size(one)) * array_size(other), 1))",
            one=first_tokens_sql,
            other=second_tokens_sql,
        ),
        "extract_field(text STRING, label STRING) RETURNS STRING": field_sql,
        "extract_fields(text STRING, labels ARRAY<STRING>) RETURNS MAP<STRING, STRING>": f"""
            map_from_entries(transform(array_distinct(labels), label -> struct(label, {field_sql})))""",
        "summarize(text STRING) RETURNS STRING": _summary_sql(),
        "parse_document(text STRING) RETURNS ARRAY<STRUCT<element_type: STRING, content: STRING>>": _parse_elements_sql(),
        "prompt_template(wanted STRING) RETURNS STRING": f"""
            (SELECT map_from_entries(collect_list(struct(prompt_name, newest)))
             FROM (SELECT prompt_name, max_by(template, struct(version, template_id)) AS newest
                   FROM {templates_table} GROUP BY prompt_name))[wanted]""",
        "fill_template(template STRING, fillers MAP<STRING, STRING>) RETURNS STRING": f"""
            array_join(transform(regexp_extract_all(template, {_TEMPLATE_PIECE}, 0), piece ->
                if(startswith(piece, '{{{{') AND map_contains_key(fillers, {placeholder_sql}), fillers[{placeholder_sql}], piece)), '')""",
    }


def register_text_functions(
    spark: SparkSession, namespace: str, backend: Backends | None = None
) -> list[str]:
    """Create or replace the text functions over the ``TABLES`` in ``namespace`` and return their signatures.

    Keyword rules are captured at registration time. Also registers ``query_model`` via ``register_model_function``.
    """
    definitions = _function_definitions(qualified_name(namespace, "prompt_templates"))
    definitions |= _rule_functions(
        _read_rules(scan_table(spark, namespace, "term_rules"))
    )
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    register_model_function(spark, "query_model", backend)
    return list(definitions)


def register_model_function(
    spark: SparkSession, name: str, backend: Backends | None
) -> None:
    """Register a UDF ``name(request)`` that sends the request unchanged and returns ``struct<attempt, response, error>``.

    Intended for prompt experiments: it makes one call per row and persists nothing. Use ``Model`` for batch inference.
    Without a backend, every request fails with ``no_backend``.
    """
    backends = as_backend_list(backend)
    if any(model_backend.request for model_backend in backends):
        raise ValueError(
            "In SQL the caller builds the request, so the backends must not have their own."
        )
    spark.udf.register(name, make_request_udf(backends))


def prepare_texts(tickets: DataFrame, messages: DataFrame) -> DataFrame:
    """Apply the registered text functions to every ticket and every customer message in one statement."""
    return tickets.sparkSession.sql(_PREPARE_TEXTS, tickets=tickets, messages=messages)
