"""Exceptions for job failures that the user can act on."""


class LendlensError(Exception):
    """Base class for lendlens errors."""


class InputError(LendlensError):
    """An input is missing, incomplete or not in the expected format."""


class ReleaseError(LendlensError):
    """A stored model release is incomplete or inconsistent."""


class TrainingError(LendlensError):
    """The available data cannot be used to train or validate a model."""
