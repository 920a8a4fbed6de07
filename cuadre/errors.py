"""Exceptions for expected job failures. Published tables are unchanged when one is raised."""

import re
from collections.abc import Mapping, Sequence


class CuadreError(Exception):
    """Base class that lets callers distinguish expected failures from unexpected errors."""


class MissingInputError(CuadreError, FileNotFoundError):
    """An input path, table or report doesn't exist."""


class LayoutError(CuadreError, ValueError):
    """An input's columns don't match the expected schema."""


class MissingColumnError(LayoutError):
    """An input is missing required columns."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"the input lacks required columns: {', '.join(columns)}")
        self.columns = tuple(columns)


class MalformedFileError(CuadreError, ValueError):
    """An input file isn't valid UTF-8, or has a record with more fields than its header."""


class NullValueError(CuadreError, ValueError):
    """A load violates the not-null constraint."""

    def __init__(self, null_rows: int, nulls_by_column: Mapping[str, int]):
        detail = ", ".join(
            f"{name} ({count})" for name, count in nulls_by_column.items()
        )
        super().__init__(f"{null_rows} rows hold a null, in columns {detail}")
        self.null_rows = null_rows
        self.nulls_by_column = dict(nulls_by_column)


class TruncatedInputError(CuadreError, ValueError):
    """An input is missing so many of the currently published sales that it is likely truncated."""


class LocationInUseError(CuadreError, ValueError):
    """A location contains the checkpoint state of a different streaming job."""


class ConcurrentWriteError(CuadreError, RuntimeError):
    """Another run published to the same location while this run was in progress."""


class NoSharedFolderError(CuadreError, RuntimeError):
    """A cluster session has no configured directory that all executors can access."""


def format_error(error: Exception) -> str:
    """Format the exception type and message on one line, without the stack trace."""
    message = re.split(r"\n\s+at |\n+JVM stacktrace", str(error))[0]
    return f"{type(error).__name__}: {' '.join(message.split())}"
