"""Recover complete readings from truncated messages.

The shortest suffix that could complete the JSON array is appended, and the standard message parser
validates the result. Payloads that are malformed in any other way still yield null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    concat,
    decode,
    encode,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    translate,
    when,
)

from vitalsieve.functions.arrays import let
from vitalsieve.functions.messages import parse_message_readings
from vitalsieve.rules import ScreeningRules

# This charset maps each byte to one character, so any byte sequence can be decoded.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Maximum nesting depth the JSON parser accepts.
_MAX_DEPTH = 1000

# Patterns for an incomplete trailing token, mapped to the replacements that complete it: a UTF-8
# character, a string (possibly with a partial escape), a number, and a literal such as true.
_TRUNCATED_TOKENS = {
    r"(?:[\xC2-\xDF]|\xE0[\xA0-\xBF]?|\xED[\x80-\x9F]?|[\xE1-\xEC\xEE\xEF][\x80-\xBF]?|[\xF0-\xF4]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]?)\z": "?",
    rf'^((?:[^"]++|{_JSON_STRING})*+"(?:[^"\\]++|\\u\p{{XDigit}}{{4}}|\\[^u])*+)'
    r"(?:\\(?:u\p{XDigit}{0,3})?)?\z": '$1"',
    r"([-+.]|\d[eE])\z": r"$1\0",
    r"(?<=[:,\[ \t\r\n])(?:t|tr|tru|f|fa|fal|fals|n|nu|nul|N|Na)\z": "0",
}


def recover_truncated_readings(
    payload: Column, validation_rules: ScreeningRules = ScreeningRules()
) -> Column:
    """Parse the complete readings in a truncated ``payload``; return null if it is not truncated."""
    text = decode(payload, _SINGLE_BYTE_CHARSET)

    def recover(closing_brackets: Column) -> Column:
        is_truncated = (closing_brackets != "") & text.rlike(rf"^{_JSON_WHITESPACE}\[")
        repaired = text
        for pattern, replacement in _TRUNCATED_TOKENS.items():
            repaired = regexp_replace(repaired, pattern, replacement)
        return when(
            is_truncated,
            let(
                repaired,
                lambda json_text: _parse_complete_readings(
                    json_text, closing_brackets, validation_rules
                ),
            ),
        )

    return let(_missing_closing_brackets(text), recover)


def _missing_closing_brackets(text: Column) -> Column:
    """Return the brackets needed to close all open arrays and objects, innermost first."""
    brackets = regexp_replace(text, rf'{_JSON_STRING}?|[^"\[\]{{}}]++', "")
    bracket_tokens = regexp_extract_all(replace(brackets, lit("{}")), lit("."), 0)

    def update_stack(stack: Column, bracket: Column) -> Column:
        pushed = concat(translate(bracket, "[{", "]}"), left(stack, lit(_MAX_DEPTH)))
        return when(bracket.isin("[", "{"), pushed).otherwise(substr(stack, lit(2)))

    return aggregate(bracket_tokens, lit(""), update_stack)


def _parse_complete_readings(
    text: Column, closing_brackets: Column, validation_rules: ScreeningRules
) -> Column:
    """Parse JSON truncated at a token boundary, dropping the last object if it was incomplete."""
    in_object = closing_brackets.startswith("}")
    after_comma = text.rlike(rf",{_JSON_WHITESPACE}\z")
    after_key = regexp_replace(text, _JSON_STRING, '"').rlike(
        rf'[{{,]{_JSON_WHITESPACE}"{_JSON_WHITESPACE}\z'
    )
    placeholder = (
        when(after_comma, when(in_object, '"":0').otherwise("{}"))
        .when(in_object & after_key, ":0")
        .when(text.rlike(rf":{_JSON_WHITESPACE}\z"), "0")
        .otherwise("")
    )
    repaired_payload = encode(
        concat(text, placeholder, closing_brackets), _SINGLE_BYTE_CHARSET
    )
    incomplete_count = ((length(closing_brackets) > 1) | after_comma).cast("int")
    return let(
        parse_message_readings(repaired_payload, validation_rules),
        lambda readings: F.slice(readings, 1, array_size(readings) - incomplete_count),
    )
