"""Exceptions for job failures that the user can fix."""


class TxnScoreError(Exception):
    """Base class for errors that the CLI prints as one line instead of a stack trace."""


class SettingsError(TxnScoreError):
    """A job's settings are missing, conflicting or unsafe."""


class MissingInputError(TxnScoreError):
    """An input location does not exist."""


class ModelError(TxnScoreError):
    """A model cannot be found, read or held in memory."""


class TrainingError(TxnScoreError):
    """The training data cannot produce a meaningful model."""
