"""Errors raised for bad inputs and bad arguments."""


class MissingInputError(FileNotFoundError):
    """An input table or file does not exist."""


class SchemaError(ValueError):
    """A table lacks columns the operator needs."""


class InvalidArgumentError(ValueError):
    """A parameter lies outside its allowed range."""
