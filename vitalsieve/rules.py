"""Rules for missing-value detection, outlier capping and imputation."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from vitalsieve.schema import KEY_FIELDS, MEASURES

# Tokens that senders use for missing values. A bare NaN in JSON is read as a string with quotes.
MISSING_VALUE_TOKENS = ("", "NaN", '"NaN"')


@dataclass(frozen=True)
class ScreeningRules:
    """Missing-value tokens and the completeness requirements a reading must meet."""

    missing_ids: tuple[str, ...] = MISSING_VALUE_TOKENS
    missing_labels: tuple[str, ...] = MISSING_VALUE_TOKENS
    max_missing: int = 6
    required: tuple[str, ...] = KEY_FIELDS


@dataclass(frozen=True)
class CappingRules:
    """Columns to clamp to IQR fences or to sigma limits around the mean.

    Quartiles are exact unless ``rank_error`` sets a relative rank error for approximating them.
    """

    iqr_columns: tuple[str, ...] = ()
    sigma_columns: tuple[str, ...] = ()
    iqr_factor: float = 3.0
    sigma_factor: float = 3.0
    rank_error: float | None = None

    def __post_init__(self):
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(f"a column can be capped by one rule only: {self.columns}")
        if min(self.iqr_factor, self.sigma_factor) < 0:
            raise ValueError("the factors of outlier limits must not be negative")
        if self.rank_error is not None and not 0 < self.rank_error < 1:
            raise ValueError("the rank error must lie between 0 and 1")

    @property
    def columns(self) -> tuple[str, ...]:
        """All capped columns."""
        return (*self.iqr_columns, *self.sigma_columns)


@dataclass(frozen=True)
class ImputationRules:
    """Columns to impute with the group mean, the group mode or a value sampled from the group."""

    mean_columns: tuple[str, ...] = ()
    mode_defaults: Mapping[str, str] = field(default_factory=dict)
    donor_columns: tuple[str, ...] = ()
    mean_default: float = 0.0
    seed: int = 0


@dataclass(frozen=True)
class Rules:
    """The screening, capping and imputation rules for cleaning a feed."""

    screening: ScreeningRules = ScreeningRules()
    capping: CappingRules = CappingRules()
    filling: ImputationRules = field(default_factory=ImputationRules)

    def with_rank_error(self, rank_error: float | None) -> "Rules":
        """Return a copy that uses approximate quartiles, or exact ones if given ``None``."""
        return replace(self, capping=replace(self.capping, rank_error=rank_error))

    def with_filling(self, **overrides) -> "Rules":
        """Return a copy with the given fields of ``filling`` overridden."""
        return replace(self, filling=replace(self.filling, **overrides))


# Physiologically plausible hourly ranges. Models ignore spikes and sentinel values outside them.
PLAUSIBLE_RANGES = {
    "temperature": (-8.0, 8.0),
    "calories": (1.0, 1_500.0),
    "distance": (0.0, 15_000.0),
    "bpm": (35.0, 200.0),
    "steps": (0.0, 15_000.0),
}

# Maximum rank error of an approximate quartile, as a fraction of the batch size.
QUARTILE_RANK_ERROR = 0.01

STANDARD_RULES = Rules(
    capping=CappingRules(
        iqr_columns=("calories", "distance", "steps"), sigma_columns=("bpm",)
    ),
    filling=ImputationRules(
        mean_columns=MEASURES,
        mode_defaults={"age": "<30", "gender": "MALE"},
        donor_columns=("bmi",),
    ),
)

# For senders that leave missing values blank: NaN is ordinary text and the default age is "less30".
BLANK_FEED_RULES = Rules(
    screening=ScreeningRules(missing_ids=(), missing_labels=("",)),
    capping=STANDARD_RULES.capping,
    filling=replace(
        STANDARD_RULES.filling, mode_defaults={"age": "less30", "gender": "MALE"}
    ),
)

PRESETS = {"standard": STANDARD_RULES, "blank_feed": BLANK_FEED_RULES}
