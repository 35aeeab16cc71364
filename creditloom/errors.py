"""User-facing exceptions."""


class CreditloomError(Exception):
    """Base class for this package's exceptions."""


class InputError(CreditloomError):
    """A table is missing, is incomplete or lacks a required column."""


class ModelError(CreditloomError):
    """A saved model is missing or malformed, or the data is insufficient to fit one."""


class StageError(CreditloomError):
    """A pipeline stage failed, so downstream stages were not started."""
