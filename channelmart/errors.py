"""Errors that callers are expected to handle."""


class UnknownChannelError(LookupError):
    """A report was requested for a channel that has no dated posts."""


class ChecksFailedError(RuntimeError):
    """At least one data-quality check found violations."""


class StepFailedError(RuntimeError):
    """A step of the nightly run failed on every attempt."""


def require_between(
    name: str, value: int, min_value: int, max_value: int | None = None
) -> None:
    """Raise ``ValueError`` unless ``value`` is an integer between ``min_value`` and ``max_value``, inclusive."""
    is_integer = isinstance(value, int) and not isinstance(value, bool)
    if (
        not is_integer
        or value < min_value
        or (max_value is not None and value > max_value)
    ):
        bounds = (
            f"of at least {min_value}"
            if max_value is None
            else f"from {min_value} to {max_value}"
        )
        raise ValueError(f"{name} must be an integer {bounds}, not {value!r}")


class IncompleteExportError(RuntimeError):
    """A CSV directory contains files from two runs because the later run was interrupted or is still writing."""
