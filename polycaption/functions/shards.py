"""Sharding rules for dataset files, and shard naming conventions for queues and stores."""

from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, format_string, lit, nullif, regexp_extract

# Composite key that uniquely identifies a shard.
SHARD_KEY = ("source_file", "shard_id")

# Work requests have the form ``[ADDRESS/]FILE:SHARD``. Published shards are named
# ``FILE_SHARD.parquet`` and appear as the last field of a listing line.
REQUEST_FORMAT = "%s:%d"
REQUEST_PATTERN = r"(?:\A|/)([^/]*\.parquet):([0-9]{1,9})\z"
OUTPUT_FORMAT = "%s_%d.parquet"
OUTPUT_PATTERN = r"(?:\A|\s)(\S+)_([0-9]{1,9})\.parquet\s*\z"


class ShardRule(ABC):
    """Splits a file into contiguous shards whose sizes differ by at most one row, larger first.

    The expressions read the file's row count from a ``file_rows`` column. They are pure
    arithmetic, so assigning shards does not require shuffling a file's rows into one partition.
    """

    @abstractmethod
    def _count_sql(self) -> str:
        """Return a SQL expression for the shard count, which is at least 1."""

    def to_json(self) -> dict:
        """Serialise the rule for storage alongside its shards."""
        return {"name": type(self).__name__, "settings": asdict(self)}

    @staticmethod
    def from_json(config: dict) -> "ShardRule":
        """Deserialise a rule from the output of ``to_json``."""
        rule_classes = {
            rule_cls.__name__: rule_cls for rule_cls in ShardRule.__subclasses__()
        }
        return rule_classes[config["name"]](**config["settings"])

    def n_shards(self) -> Column:
        """Return the number of non-empty shards in the file."""
        return expr(f"bigint(least({self._count_sql()}, file_rows))")

    def shard_at(self, position: str) -> Column:
        """Return the shard id for a 0-based row position, given as a SQL expression."""
        base_size, remainder = self._sizes_sql()
        return expr(
            f"int(if(({position}) < {remainder} * ({base_size} + 1),"
            f" ({position}) div ({base_size} + 1), (({position}) - {remainder}) div {base_size}))"
        )

    def shard_start(self) -> Column:
        """Return the starting row offset of the shard identified by ``shard_id``."""
        base_size, remainder = self._sizes_sql()
        return expr(f"shard_id * {base_size} + least(shard_id, {remainder})")

    def shard_rows(self) -> Column:
        """Return the row count of shard ``shard_id``, or 0 if it is beyond the last shard."""
        base_size, remainder = self._sizes_sql()
        return expr(
            f"if(shard_id < {self._count_sql()}, {base_size} + int(shard_id < {remainder}), 0)"
        )

    def _sizes_sql(self) -> tuple[str, str]:
        """Return SQL for the base shard size and the number of shards with one extra row."""
        count = self._count_sql()
        return f"(file_rows div {count})", f"mod(file_rows, {count})"


@dataclass(frozen=True)
class FixedCount(ShardRule):
    """Splits every file into ``count`` shards. Trailing shards are empty if it has too few rows."""

    count: int = 360

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError(f"the shard count must be positive, not {self.count}")

    def _count_sql(self) -> str:
        return f"{self.count:d}"


@dataclass(frozen=True)
class TargetSize(ShardRule):
    """Splits a file into shards of ``[size, 2 * size)`` rows. A smaller file is a single shard."""

    size: int = 50_000

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError(f"the shard size must be positive, not {self.size}")

    def _count_sql(self) -> str:
        return f"greatest(file_rows div {self.size:d}, 1)"


def request_name() -> Column:
    """Format a queue entry from the ``source_file`` and ``shard_id`` columns."""
    return format_string(REQUEST_FORMAT, *SHARD_KEY)


def output_name() -> Column:
    """Format a shard's output file name from the ``source_file`` and ``shard_id`` columns."""
    return format_string(OUTPUT_FORMAT, *SHARD_KEY)


def parse_request_shard(request: Column) -> list[Column]:
    """Parse ``source_file`` and ``shard_id`` from a queue entry; both null if it is malformed."""
    return _extract_shard(request, REQUEST_PATTERN)


def parse_listing_shard(line: Column) -> list[Column]:
    """Parse ``source_file`` and ``shard_id`` from a listing line; both null if it has no shard."""
    return _extract_shard(line, OUTPUT_PATTERN)


def _extract_shard(text: Column, pattern: str) -> list[Column]:
    return [
        nullif(regexp_extract(text, pattern, 1), lit("")).alias("source_file"),
        regexp_extract(text, pattern, 2).try_cast("int").alias("shard_id"),
    ]
