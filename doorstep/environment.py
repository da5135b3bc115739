"""Configuration for deployment environments, such as staging and production."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field

CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Delivery:
    """Supplier-specific overrides for a feed's `location`, `name` and `columns`.

    `columns` maps declared column names to the supplier's column names.
    """

    location: str | None = None
    name: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)

    def column(self, declared_name: str) -> str:
        return self.columns.get(declared_name, declared_name)


@dataclass(frozen=True)
class Environment:
    """Warehouse configuration: input and output locations, and the names exposed to consumers.

    `source_location` is a directory, or 'catalog:<database>' for feeds that are catalog tables. If
    `landing_location` is set, jobs read the landed feeds instead of the raw ones.
    If `database` is set, tables are registered in the Spark catalog, with their id columns renamed to
    `household_column` and `group_column`. `threads` is the number of tables a run builds concurrently. `deliveries`
    holds overrides for feeds that don't arrive in the source location under their declared names.
    """

    source_location: str
    target_location: str
    database: str | None = None
    landing_location: str | None = None
    household_column: str = "household_id"
    group_column: str = "hh_group_id"
    threads: int = 8
    deliveries: Mapping[str, Delivery] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.source_location or not self.target_location:
            raise ValueError(
                "an environment needs a source location and a target location"
            )
        if self.target_location.startswith(CATALOG_PREFIX):
            raise ValueError(
                "feeds in a catalog need a folder as their target location"
            )

    @property
    def id_names(self) -> dict[str, str]:
        """Mapping from stored id column names to their consumer-facing aliases."""
        return {"household_id": self.household_column, "hh_group_id": self.group_column}

    @classmethod
    def of(cls, location: "Location") -> "Environment":
        return (
            location if isinstance(location, cls) else cls(str(location), str(location))
        )

    @classmethod
    def from_file(cls, path: str, name: str) -> "Environment":
        """Load an environment from section `name` of a TOML file whose keys match this class's fields."""
        with open(path, "rb") as file:
            sections = tomllib.load(file)
        if name not in sections:
            raise ValueError(
                f"{path} has no environment {name!r}, only {sorted(sections)}"
            )
        deliveries = {
            feed: Delivery(**entry)
            for feed, entry in sections[name].pop("deliveries", {}).items()
        }
        return cls(**sections[name], deliveries=deliveries)


# A job's data location: an environment, or a single directory containing the feeds and any built tables.
Location = str | Environment
