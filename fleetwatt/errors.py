"""Exceptions for user-correctable errors."""


class InvalidLocationError(Exception):
    """Raised when a job cannot start because a folder is missing required data or is unsafe to use."""


class InvalidQueryError(Exception):
    """Raised when a named query is requested with an unknown name or invalid parameters."""
