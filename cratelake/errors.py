"""Custom exceptions raised by the library. Invalid arguments raise ``ValueError``."""

from py4j.protocol import Py4JJavaError


class ReadError(OSError):
    """A path could not be read as a table."""


class FormatUnavailableError(RuntimeError):
    """The session has no connector for a file format."""


class LayerError(RuntimeError):
    """A layer job failed. Tables completed before the failure remain readable."""

    def __init__(
        self, layer: str, table_name: str, path: str, cause: Exception
    ) -> None:
        super().__init__(
            f"The {layer} layer stopped at {table_name} ({path}): {summarize_error(cause)}"
        )
        self.layer = layer
        self.table_name = table_name


def summarize_error(error: Exception) -> str:
    """Return the first line of the error message, omitting any JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
