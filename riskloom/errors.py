"""Failures that a caller can tell apart and act on."""


class RiskloomError(Exception):
    """Base of all failures that a job reports on purpose."""


class ConfigurationError(RiskloomError, ValueError):
    """A job's arguments or the session's settings cannot work."""


class MissingInputError(RiskloomError, FileNotFoundError):
    """A file or table that a job needs does not exist."""


class SchemaError(RiskloomError, ValueError):
    """A table's columns or types make the requested step impossible."""


class ContractError(RiskloomError, ValueError):
    """Predictions break the output contract and must not be published."""


class TrainingError(RiskloomError, ValueError):
    """No model can be fitted on, or loaded from, the given rows."""


class SizeLimitError(RiskloomError, RuntimeError):
    """Data that has to be small, such as a list of models, is not."""


class LayerError(RiskloomError, RuntimeError):
    """A layer of the batch flow failed; the original error is its ``__cause__``."""

    def __init__(self, layer: str, cause: Exception):
        super().__init__(f"Layer {layer} failed: {cause}")
        self.layer = layer
