"""Exceptions raised by validating jobs before they produce output."""


class TriageError(Exception):
    """Base class of every error a triage job raises on purpose."""


class SchemaError(TriageError):
    """A table lacks a column the job requires."""


class ValidationError(TriageError):
    """Input data breaks a rule the job checks before it writes anything."""


class ConfigError(TriageError):
    """A gate configuration is unknown, incomplete or names an unknown rule."""
