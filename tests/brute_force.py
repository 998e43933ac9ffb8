"""Pure-Python reference implementations of parsing and per-group cleaning to verify Spark jobs."""

import json
import math
import statistics
from collections import Counter
from datetime import date
from fractions import Fraction

from vitalsieve.schema import FIELD_TYPES, MEASURES


def parse_message(message: bytes) -> list[dict] | None:
    """Return a message's typed readings, or None if malformed. Dates must not include a time."""
    try:
        payload = json.loads(
            message.decode(),
            parse_float=str,
            parse_int=str,
            parse_constant=lambda name: {"NaN": "NaN"}[name],
        )
    except (ValueError, KeyError):
        return None
    records = [payload] if isinstance(payload, dict) else payload
    if not isinstance(records, list) or not all(
        isinstance(item, dict) for item in records
    ):
        return None
    return [
        {n: _parse_value(item.get(n), dtype) for n, dtype in FIELD_TYPES.items()}
        for item in records
    ]


def _parse_value(text, dtype: str):
    if not isinstance(text, str) or text in ("", "NaN", '"NaN"'):
        return None
    if dtype == "string":
        return text
    text = text.strip(" ")
    try:
        if dtype == "date":
            return date.fromisoformat(text) if text[4:5] == text[7:8] == "-" else None
        number = float(text) if set(text) <= set("0123456789+-.eE") else math.nan
    except ValueError:
        return None
    if dtype == "int":
        return int(number) if -(2**31) - 1 < number < 2**31 else None
    return number if math.isfinite(number) else None


def drop_nulls(values) -> list:
    return [value for value in values if value is not None]


def quantile(values, q: float):
    sorted_values = sorted(drop_nulls(values))
    return (
        sorted_values[math.ceil(Fraction(str(q)) * len(sorted_values)) - 1]
        if sorted_values
        else None
    )


def cap_outliers(measure: str, values: list) -> list:
    non_null = drop_nulls(values)
    if measure == "temperature" or len(non_null) < 2:
        low, high = -math.inf, math.inf
    elif measure == "bpm":
        mean = statistics.mean(non_null)
        max_deviation = 3 * statistics.stdev(non_null)
        low, high = mean - max_deviation, mean + max_deviation
    else:
        q1 = quantile(non_null, 0.25)
        q3 = quantile(non_null, 0.75)
        low, high = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
    return [
        None if value is None else float(min(max(value, low), high)) for value in values
    ]


def mode(labels: list):
    counts = Counter(labels)
    return min(counts, key=lambda label: (-counts[label], label is None, label or ""))


def clean_group(group: list[dict]) -> list[dict]:
    """Return the group's cleaned measures, age and gender; bmi imputation is left unspecified."""
    columns = {}
    for name in MEASURES:
        values = cap_outliers(name, [reading.get(name) for reading in group])
        mean = statistics.fmean(drop_nulls(values) or [0.0])
        columns[name] = [mean if value is None else value for value in values]
    for name, default in (("age", "<30"), ("gender", "MALE")):
        labels = [reading.get(name) for reading in group]
        fill_value = mode(labels) or default
        columns[name] = [label or fill_value for label in labels]
    return [dict(zip(columns, values)) for values in zip(*columns.values())]


def sigma_clipped_baseline(values: list[float]) -> dict:
    """Apply three-sigma clipping until convergence and return the baseline statistics."""
    retained, rounds = values, 0
    while len(set(retained)) > 1:
        mean, max_deviation = statistics.mean(retained), 3 * statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= max_deviation]
        if inliers == retained:
            break
        retained, rounds = inliers, rounds + 1
    return {
        "n": len(values),
        "kept": len(retained),
        "rounds": rounds,
        "bpm_mean": statistics.mean(retained),
        "bpm_stddev": statistics.stdev(retained) if len(retained) > 1 else None,
    }
