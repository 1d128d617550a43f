"""Custom exceptions raised by the library."""


class PlatewatchError(Exception):
    """Base class for all platewatch exceptions."""


class SettingsError(PlatewatchError, ValueError):
    """A setting is missing or invalid. Raised before processing starts."""


class DataError(PlatewatchError):
    """A required data quality check failed."""


class MissingInputError(PlatewatchError):
    """A required input table has not been written yet."""


class DownloadError(PlatewatchError):
    """A paginated download failed to complete."""


class StageError(PlatewatchError):
    """A pipeline stage failed. The original exception is chained."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"Stage '{stage}' failed: {cause}")
        self.stage = stage
