"""Exceptions for failures that a user of the lake can act on."""


class LakeError(Exception):
    """Base class for all errors that this library raises explicitly."""


class SchemaError(LakeError):
    """Columns or types do not match between a table spec, a source and a stored table."""


class MissingColumnsError(SchemaError):
    """An input is missing `columns` declared in the table spec."""

    def __init__(self, table: str, columns: list[str]) -> None:
        super().__init__(
            f"the input of {table} lacks the declared column {', '.join(columns)}"
        )
        self.columns = columns


class MissingTableError(LakeError):
    """A required table has not been created by a full load yet."""


class MergeConflictError(LakeError):
    """A strict merge found target keys that match multiple source rows."""


class ConcurrentWriteError(LakeError):
    """Another job committed to the table after this job read it."""


class ErasedSnapshotError(LakeError):
    """A job requested a table snapshot that predates a purge."""


class PartialFailureError(LakeError):
    """Some tables in a job failed while the rest succeeded. `reasons` maps each failed table's name to its error."""

    def __init__(self, reasons: dict[str, Exception]) -> None:
        super().__init__(
            "; ".join(
                f"{name} was refused: {reason}" for name, reason in reasons.items()
            )
        )
        self.reasons = reasons
