"""Exceptions raised by the library."""


class TallylakeError(Exception):
    """Base class for all tallylake exceptions."""


class SchemaError(TallylakeError):
    """Rows do not match the declared schema, or a schema change would lose data."""


class AuditError(TallylakeError):
    """A data quality check failed."""


class VersionError(TallylakeError):
    """The requested table, branch or version does not exist or has expired."""


class ConflictError(TallylakeError):
    """A change is based on a stale version or has already been applied."""
