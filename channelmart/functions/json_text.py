"""Split JSON text into its raw array elements or object members using built-in expressions.

Spark's JSON readers cannot do this: they reformat numbers, ignore trailing garbage, and reject an entire document
because of one very long or deeply nested value.

A single regex matches any valid value nested up to ``_MAX_REGEX_DEPTH`` levels, so an array of typical records is split
and validated in one pass. Any other text is tokenised into such values and the punctuation between them, and a
stack-based parser folds over the tokens to handle arbitrary nesting depth.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelmart.functions.evaluation import let

_MAX_REGEX_DEPTH = 4

# JSON whitespace, strings and other scalars, as defined by RFC 8259.
_WHITESPACE = " \t\n\r"
_OPTIONAL_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR = rf"{_STRING}|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+|true|false|null"


def _value_pattern(depth: int) -> str:
    if not depth:
        return _SCALAR
    inner_pattern = f"(?>{_value_pattern(depth - 1)}){_OPTIONAL_WHITESPACE}"
    array_pattern = rf"\[{_OPTIONAL_WHITESPACE}(?:{inner_pattern}(?:,{_OPTIONAL_WHITESPACE}(?!\])|(?=\])))*+\]"
    object_pattern = rf'\{{{_OPTIONAL_WHITESPACE}(?:{_STRING}{_OPTIONAL_WHITESPACE}:{_OPTIONAL_WHITESPACE}{inner_pattern}(?:,{_OPTIONAL_WHITESPACE}(?=")|(?=\}})))*+\}}'
    return f"{_SCALAR}|{object_pattern}|{array_pattern}"


_VALUE = _value_pattern(_MAX_REGEX_DEPTH)
# Each match captures the next element or token. If there is none, a final match consumes the rest and captures nothing.
_NEXT_ELEMENT = rf"(?:\A{_OPTIONAL_WHITESPACE}\[|(?!\A),){_OPTIONAL_WHITESPACE}((?>{_VALUE})){_OPTIONAL_WHITESPACE}(?:(?=,)|\]{_OPTIONAL_WHITESPACE}\z)|(?s:.+)"
_NEXT_TOKEN = rf"((?>\A[\[{{]|{_VALUE}|[\[\]{{}},:]){_OPTIONAL_WHITESPACE})|(?s:.+)"

# The parser stack holds one-letter states, innermost first, that encode the expected token. In an array: first value
# (a), later value (b) or comma (c). In an object: first key (m), later key (n), colon (o), value (p) or comma (q). At
# the top level: one value (y), then end of input (z). A transition maps the top state and a token type to the states
# that replace it.
_STATE_AFTER_VALUE = {"a": "c", "b": "c", "p": "q", "y": "z"}
_TRANSITIONS = {
    "a]": "",
    "c]": "",
    "c,": "b",
    "m}": "",
    "q}": "",
    "q,": "n",
    'm"': "o",
    'n"': "o",
    "o:": "p",
} | {
    state + token_type: pushed_state + next_state
    for state, next_state in _STATE_AFTER_VALUE.items()
    for token_type, pushed_state in {'"': "", "0": "", "[": "a", "{": "m"}.items()
}


def is_array(document: Column) -> Column:
    """Check whether a valid JSON document is an array."""
    return document.rlike(rf"\A{_OPTIONAL_WHITESPACE}\[")


def children(document: Column) -> Column:
    """Return array elements or object members verbatim. Scalars give an empty array and malformed JSON gives null."""
    elements = F.regexp_extract_all(document, F.lit(_NEXT_ELEMENT))
    fast_path_elements = let(
        elements,
        lambda matches: F.when(F.try_element_at(matches, F.lit(-1)) != "", matches),
    )
    return F.coalesce(fast_path_elements, _extract_children_any_depth(document))


def members(record: Column) -> Column:
    """Return the ``name`` and ``value`` of each object member, both as JSON text."""

    def split_member(member: Column) -> Column:
        name = F.regexp_extract(member, _STRING, 0)
        value = F.regexp_replace(
            member, rf"\A{_STRING}{_OPTIONAL_WHITESPACE}:{_OPTIONAL_WHITESPACE}", ""
        )
        return F.struct(name.alias("name"), value.alias("value"))

    return F.transform(_extract_children_any_depth(record), split_member)


def _extract_children_any_depth(document: Column) -> Column:
    def parse_tokens(tokens: Column) -> Column:
        initial_state = F.struct(F.lit(b"y").alias("stack"), F.lit("").alias("ends"))
        typed_tokens = F.transform(
            tokens,
            lambda token, index: F.struct(
                _token_type(token).alias("kind"), index.alias("at")
            ),
        )
        return F.aggregate(
            typed_tokens,
            initial_state,
            _advance_parser,
            lambda state: F.when(
                state["stack"] == b"z", build_children(tokens, state["ends"])
            ),
        )

    def build_children(tokens: Column, end_indices_text: Column) -> Column:
        def join_tokens(previous_end: Column, end: Column) -> Column:
            return F.rtrim(
                F.array_join(
                    F.slice(tokens, previous_end + 2, end - previous_end - 1), ""
                ),
                F.lit(_WHITESPACE),
            )

        def split_at_indices(end_indices: Column) -> Column:
            return F.transform(
                end_indices,
                lambda end, index: join_tokens(
                    F.coalesce(F.get(end_indices, index - 1), F.lit(0)), end
                ),
            )

        return let(
            F.regexp_extract_all(end_indices_text, F.lit(r"(\d+)")).cast("array<int>"),
            split_at_indices,
        )

    return let(
        F.regexp_extract_all(F.ltrim(document, F.lit(_WHITESPACE)), F.lit(_NEXT_TOKEN)),
        parse_tokens,
    )


def _token_type(token: Column) -> Column:
    """Return a token's type code: the character itself for punctuation, a quote for strings, ``0`` for other values."""
    return F.when(
        token.rlike(rf'\A(?:"|[\[\]{{}},:]?{_OPTIONAL_WHITESPACE}\z)'),
        F.substring(token, 1, 1),
    ).otherwise("0")


def _advance_parser(state: Column, token: Column) -> Column:
    """Consume a token, recording its index if it ends a top-level child. An unexpected token sets the stack to null."""
    stack, end_indices = state["stack"], state["ends"]
    transitions = F.expr(
        f"map({', '.join(repr(text) for transition in _TRANSITIONS.items() for text in transition)})"
    )
    next_states = F.try_element_at(
        transitions, F.concat(F.substring(stack, 1, 1).cast("string"), token["kind"])
    )
    # Store the indices in a string: appending is a plain copy, whereas an array is rebuilt element by element.
    updated_end_indices = F.concat_ws(" ", end_indices, token["at"])
    return F.struct(
        F.concat(next_states.cast("binary"), F.substr(stack, F.lit(2))).alias("stack"),
        F.when((stack == b"cz") | (stack == b"qz"), updated_end_indices)
        .otherwise(end_indices)
        .alias("ends"),
    )
