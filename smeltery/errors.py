"""Exceptions raised by the jobs, and helpers for reporting failures per table."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_FAILURES = (PySparkException, Py4JJavaError)

SUCCESS = "SUCCESS"
FAILED = "FAILED"


class InvalidInputError(ValueError):
    """Raised when a job's input fails validation, before anything is written."""


def format_error(error: Exception) -> str:
    """Return a one-line error message without the stack trace."""
    is_java_error = isinstance(error, Py4JJavaError)
    message = error.java_exception.toString() if is_java_error else str(error)
    return message.strip().partition("\n")[0] or type(error).__name__
