"""Deployment settings loaded from TOML files, keeping addresses and credentials out of the code.

In any string value, ``${NAME}`` expands to the environment variable of that name. See the
repository's ``examples`` directory for a commented file for each use case.
"""

import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from typing import Any

from vitalsieve.rules import PRESETS, Rules
from vitalsieve.sources.endpoints import Endpoint, create_endpoint
from vitalsieve.streaming.cleaner import CleanerSettings, StatisticsScope

_ENV_VAR_PATTERN = re.compile(r"\$\{(\w+)\}")


class SettingsError(ValueError):
    """Raised for invalid or unreadable settings. The message names the setting, never a secret."""


@dataclass(frozen=True)
class Settings:
    """A parsed settings file. ``spark`` may hold credentials and is excluded from the repr."""

    spark: Mapping[str, str] = field(repr=False)
    source: Endpoint | None
    sinks: tuple[Endpoint, ...]
    report: Endpoint | None
    dashboard: str | None
    checkpoint: str | None
    interval: str
    scope: StatisticsScope
    rules: Rules

    def require(self, *names: str) -> None:
        """Raise ``SettingsError`` if any of the named settings is missing or empty."""
        if missing := [name for name in names if not getattr(self, name)]:
            raise SettingsError(f"the settings lack: {', '.join(missing)}")

    def cleaner(self) -> CleanerSettings:
        """Build the settings for the streaming cleaner."""
        self.require("source", "sinks", "checkpoint")
        try:
            return CleanerSettings(
                self.source,
                self.sinks,
                self.checkpoint,
                self.rules,
                self.scope,
                self.report,
            )
        except ValueError as error:
            raise SettingsError(str(error)) from error


def load_settings(path: str, environment: Mapping[str, str] = os.environ) -> Settings:
    """Load a settings file, rejecting unknown keys so typos don't silently fall back to defaults."""
    try:
        with open(path, "rb") as file:
            config = _expand_env_vars(tomllib.load(file), environment)
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"cannot read {path}: {error}") from error
    _reject_unknown_keys(
        config, {section.name for section in fields(Settings)}, "the settings"
    )
    scopes = {scope.value: scope for scope in StatisticsScope}
    return Settings(
        spark=_flatten_options(config.get("spark", {})),
        source=_parse_endpoint(config["source"]) if "source" in config else None,
        sinks=tuple(map(_parse_endpoint, config.get("sinks", ()))),
        report=_parse_endpoint(config["report"]) if "report" in config else None,
        dashboard=config.get("dashboard"),
        checkpoint=config.get("checkpoint"),
        interval=config.get("interval", "0 seconds"),
        scope=_resolve_choice(
            scopes, config.get("scope", StatisticsScope.MESSAGE.value), "scope"
        ),
        rules=_parse_rules(config.get("rules", {})),
    )


def _parse_endpoint(table: Mapping[str, Any]) -> Endpoint:
    _reject_unknown_keys(table, {"format", "options"}, "a source or sink")
    if "format" not in table:
        raise SettingsError("a source or sink needs a format")
    return create_endpoint(table["format"], _flatten_options(table.get("options", {})))


def _parse_rules(table: Mapping[str, Any]) -> Rules:
    """Build rules from a preset, applying any screening, capping or filling overrides."""
    section_names = {section.name for section in fields(Rules)}
    _reject_unknown_keys(table, {"preset", *section_names}, "rules")
    rules = _resolve_choice(PRESETS, table.get("preset", "standard"), "preset")
    for name in section_names & table.keys():
        section = getattr(rules, name)
        _reject_unknown_keys(
            table[name], {setting.name for setting in fields(section)}, f"rules.{name}"
        )
        overrides = {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in table[name].items()
        }
        try:
            rules = replace(rules, **{name: replace(section, **overrides)})
        except (TypeError, ValueError) as error:
            raise SettingsError(f"in rules.{name}: {error}") from error
    return rules


def _flatten_options(table: Mapping[str, Any], prefix: str = "") -> dict[str, str]:
    """Flatten a table into Spark string options, since TOML parses dotted keys as nested tables."""
    options = {}
    for name, value in table.items():
        if isinstance(value, dict):
            options.update(_flatten_options(value, f"{prefix}{name}."))
        else:
            options[prefix + name] = (
                str(value).lower() if isinstance(value, bool) else str(value)
            )
    return options


def _expand_env_vars(value: Any, environment: Mapping[str, str]) -> Any:
    def resolve_env_var(match: re.Match) -> str:
        if match[1] not in environment:
            raise SettingsError(f"the environment variable {match[1]} is not set")
        return environment[match[1]]

    if isinstance(value, dict):
        return {key: _expand_env_vars(item, environment) for key, item in value.items()}
    if isinstance(value, list):
        return [_expand_env_vars(item, environment) for item in value]
    return (
        _ENV_VAR_PATTERN.sub(resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_choice(choices: Mapping[str, Any], choice: str, setting_name: str) -> Any:
    if choice not in choices:
        raise SettingsError(
            f"unknown {setting_name} {choice!r}; choose from {', '.join(choices)}"
        )
    return choices[choice]


def _reject_unknown_keys(
    table: Mapping[str, Any], allowed_keys: set[str], section_name: str
) -> None:
    if unknown_keys := sorted(table.keys() - allowed_keys):
        raise SettingsError(
            f"unknown keys in {section_name}: {', '.join(unknown_keys)}"
        )
