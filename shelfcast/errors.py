"""Exceptions raised by shelfcast jobs."""


class ShelfcastError(Exception):
    """Base class for all shelfcast exceptions."""


class InputError(ShelfcastError):
    """An input is missing a column, has malformed records or is inconsistent with another input."""


class TrainingError(ShelfcastError):
    """The history contains no usable training or validation data."""


class ModelError(ShelfcastError):
    """A saved model is missing, incomplete or incompatible."""
