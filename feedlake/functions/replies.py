"""Parse and validate a chat model's function-call responses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    schema_of_variant,
    sha2,
    struct,
    when,
)

from feedlake.functions.binding import bind_value

# The function the model is forced to call, and its only required argument.
FUNCTION_NAME = "summarize"
SUMMARY_FIELD = "summary"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MAX_TOKENS = 2**31 - 1


def _is_json_object(text: Column) -> Column:
    """Return whether the entire text is a single JSON object. Duplicate keys are allowed.

    Spark's parsers stop after the first value, so the text is parsed as the first of two array
    elements. The second is a sentinel holding the text's own hash, which the input cannot forge.
    """

    def check_with_sentinel(sentinel: Column) -> Column:
        wrapped = concat(
            lit('{"both":['), text, lit(',{"seal":"'), sentinel, lit('"}]}')
        )
        options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "broken"}
        return bind_value(
            from_json(
                wrapped, "both array<struct<seal: string>>, broken string", options
            ),
            lambda parsed: parsed["broken"].isNull()
            & (get(parsed["both"], 1)["seal"] == sentinel),
        )

    return bind_value(sha2(text, 256), check_with_sentinel)


def _variant_value_if_type(value: Column, data_type: str) -> Column:
    """Return a variant's value if its type is `data_type`, else null. Types are never coerced."""
    return bind_value(
        value, lambda v: when(schema_of_variant(v) == data_type, v.try_cast(data_type))
    )


def extract_summary(status: Column, body_col: str) -> Column:
    """Return the summary from a successful response with a valid function call, else null."""
    body = col(body_col)

    def parse_arguments(arguments: Column) -> Column:
        value = from_json(arguments, f"{SUMMARY_FIELD} variant")[SUMMARY_FIELD]
        return when(_is_json_object(arguments), _variant_value_if_type(value, "STRING"))

    def parse_function_call(call: Column) -> Column:
        name_matches = _variant_value_if_type(call["name"], "STRING") == FUNCTION_NAME
        return when(
            name_matches,
            bind_value(
                _variant_value_if_type(call["arguments"], "STRING"), parse_arguments
            ),
        )

    message = get_json_object(body, "$.choices[0].message")
    parsed_message = from_json(
        message, "function_call struct<name: variant, arguments: variant>"
    )
    # Distinguish a message that is a JSON object from a string containing serialized JSON.
    has_nested_call = get_json_object(
        body, "$.choices[0].message.function_call.name"
    ).isNotNull()
    is_valid = (status == 200) & has_nested_call & _is_json_object(body)
    return when(
        is_valid, bind_value(parsed_message["function_call"], parse_function_call)
    )


def extract_token_usage(body_col: str) -> Column:
    """Return `prompt_tokens` and `completion_tokens`; null unless the JSON and both are valid."""
    body = col(body_col)
    field_names = ("prompt_tokens", "completion_tokens")

    def parse_usage(usage: Column) -> Column:
        prompt, completion = (
            _variant_value_if_type(usage[name], "BIGINT") for name in field_names
        )
        is_valid = prompt.between(0, _MAX_TOKENS) & completion.between(0, _MAX_TOKENS)
        return when(
            is_valid,
            struct(prompt.alias(field_names[0]), completion.alias(field_names[1])),
        )

    parsed = from_json(
        body, "usage struct<{}: variant, {}: variant>".format(*field_names)
    )
    return when(_is_json_object(body), bind_value(parsed["usage"], parse_usage))


def classify_response_error(status: Column, summary: Column) -> Column:
    """Classify a failed response as 'no_reply', 'http_error' or 'bad_reply'; null on success."""
    return (
        when(status.isNull(), "no_reply")
        .when(status != 200, "http_error")
        .when(summary.isNull(), "bad_reply")
    )
