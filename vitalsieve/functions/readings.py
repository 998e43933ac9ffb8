"""Type conversion and validation of a single reading, from a table row or a message element."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from vitalsieve.functions.values import PARSERS, all_not_null, count_true, present_text
from vitalsieve.rules import PLAUSIBLE_RANGES, ScreeningRules
from vitalsieve.schema import FIELD_TYPES, FIELDS, LABELS

# A struct column or a DataFrame: both support field access with ``reading[name]``.
Reading = Column | DataFrame

OK, SPARSE, NO_KEY = "ok", "sparse", "no_key"


def parse_field(name: str, text: Column, validation_rules: ScreeningRules) -> Column:
    """Parse a field to its schema type, returning null if the text is missing or unparseable."""
    if name == "id":
        return present_text(text, validation_rules.missing_ids)
    if name in LABELS:
        return present_text(text, validation_rules.missing_labels)
    return PARSERS[FIELD_TYPES[name]](text)


def null_if_implausible(measure: str) -> Column:
    """Return the named measure, or null if it is outside its physiologically plausible range."""
    return when(col(measure).between(*PLAUSIBLE_RANGES[measure]), col(measure))


def validation_status(reading: Reading, validation_rules: ScreeningRules) -> Column:
    """Return ``sparse`` for too many nulls, else ``no_key`` for a null required field, else ``ok``."""
    null_count = count_true(reading[name].isNull() for name in FIELDS)
    has_required_fields = all_not_null(
        reading[name] for name in validation_rules.required
    )
    return (
        when(null_count > validation_rules.max_missing, SPARSE)
        .when(has_required_fields, OK)
        .otherwise(NO_KEY)
    )
