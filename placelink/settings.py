"""Crosswalk job settings, built in code or read from a TOML file."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from string import Template
from typing import Any

from placelink.sources.inputs import (
    CsvInput,
    DatabaseInput,
    Input,
    LinesInput,
    ParquetInput,
)
from placelink.specs import (
    ANCHOR_SOURCE,
    FEEDS,
    FILE_FEEDS,
    PASSES,
    REVIEWS,
    Comparison,
    FeedSpec,
    ComparisonMethod,
    ModelFile,
    PassSpec,
    Repair,
    RescueRule,
    TableSpec,
)

_INPUT_FORMATS = {
    "parquet": ParquetInput,
    "csv": CsvInput,
    "lines": LinesInput,
    "jdbc": DatabaseInput,
}


@dataclass(frozen=True)
class JobSettings:
    """Configuration for a run of the crosswalk job."""

    output: str
    """Output directory for published files."""
    data_dir: str | None = None
    """Directory of standard tables, used for any table without an entry in ``inputs``."""
    inputs: Mapping[str, Input] = field(default_factory=dict)
    """Input overrides by table name. Models are read from the ``model_leaves`` table."""
    delivery: Input | None = None
    """Raw lines of delivered CSV files, used instead of the tables of ``delivered_sources``."""
    delivered_sources: Sequence[str] = tuple(feed.source for feed in FILE_FEEDS)
    feeds: Sequence[FeedSpec] = FEEDS
    """The anchor table and the external feeds, in crosswalk column order."""
    passes: Sequence[PassSpec] = PASSES
    state_source: str = REVIEWS.source
    """Feed to derive the list of states from when ``state_list`` is not set."""
    state_list: Input | None = None
    """Table with a ``state`` column, such as a ``SELECT DISTINCT`` query that avoids reading a whole feed."""
    states: Sequence[str] | None = None
    """Process only these states, if they are in the state list. Files for other states are left unchanged."""
    wave_starts: Sequence[str] = ()
    """Publish states in alphabetical batches starting at these values, so a failure loses only one batch."""
    resume: bool = False
    """Resume an interrupted run, skipping states that were fully published."""
    rows_per_file: int | None = None
    """Maximum rows per file. If set, each state is published as numbered files instead of a single file."""

    def __post_init__(self) -> None:
        sources = [feed.source for feed in self.feeds]
        if len(set(sources)) < len(sources) or ANCHOR_SOURCE not in sources:
            raise ValueError(f"feeds must be distinct and include {ANCHOR_SOURCE!r}")
        if self.state_list is None and self.state_source not in sources:
            raise ValueError(f"state_source {self.state_source!r} is none of the feeds")
        pass_numbers = [spec.number for spec in self.passes]
        if not pass_numbers or pass_numbers != sorted(set(pass_numbers)):
            raise ValueError(
                "there must be at least one pass, and pass numbers must ascend"
            )
        if self.rows_per_file is not None and self.rows_per_file < 1:
            raise ValueError("rows_per_file must be positive")


def parse_settings(text: str) -> JobSettings:
    """Parse settings from TOML. A feed or pass with a preset only needs to specify overrides."""
    config = tomllib.loads(text)
    parsers = {
        "inputs": lambda inputs: {
            name: _parse_input(**entry) for name, entry in inputs.items()
        },
        "delivery": lambda entry: _parse_input(**entry),
        "state_list": lambda entry: _parse_input(**entry),
        "feeds": lambda feeds: tuple(_parse_feed(**entry) for entry in feeds),
        "passes": lambda passes: tuple(_parse_pass(**entry) for entry in passes),
    }
    return JobSettings(
        **config
        | {key: parse(config[key]) for key, parse in parsers.items() if key in config}
    )


def _parse_input(**config: Any) -> Input:
    input_format = config.pop("format", "parquet")
    if input_format not in _INPUT_FORMATS:
        raise ValueError(
            f"unknown input format {input_format!r}; choose from {sorted(_INPUT_FORMATS)}"
        )
    if "options" in config:
        # Substitute ${NAME} from environment variables to keep credentials out of the file.
        config["options"] = {
            key: Template(str(text)).substitute(os.environ)
            for key, text in config["options"].items()
        }
    return _INPUT_FORMATS[input_format](**config)


def _parse_feed(source: str, **config: Any) -> FeedSpec:
    if "tables" in config:
        config["tables"] = tuple(
            TableSpec(**{"order_column": None} | table) for table in config["tables"]
        )
    if "repairs" in config:
        config["repairs"] = frozenset(map(Repair, config["repairs"]))
    preset = next((feed for feed in FEEDS if feed.source == source), None)
    return replace(preset, **config) if preset else FeedSpec(source, **config)


def _parse_pass(number: int, **config: Any) -> PassSpec:
    if "keys" in config:
        config["keys"] = tuple(config["keys"])
    if "comparisons" in config:
        config["comparisons"] = tuple(
            Comparison(**c | {"method": ComparisonMethod(c["method"])})
            for c in config["comparisons"]
        )
    if "rescue" in config:
        config["rescue"] = (
            None if config["rescue"] is False else RescueRule(**config["rescue"])
        )
    if "model_file" in config:
        config["model_file"] = ModelFile(**config["model_file"])
    preset = next((spec for spec in PASSES if spec.number == number), None)
    return replace(preset, **config) if preset else PassSpec(number, **config)
