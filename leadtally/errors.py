"""Failures that stop a job before it can publish wrong money."""


class InputError(ValueError):
    """An input table or setting is not what the job needs."""


class HeldMonthError(InputError):
    """A month cannot be computed, since a delivery that it depends on has a damaged file."""


class TieOutError(RuntimeError):
    """Two figures that must agree do not."""


def tie_out(what: str, expected: object, found: object) -> None:
    """Raise :class:`TieOutError` unless ``found`` equals ``expected``."""
    if found != expected:
        raise TieOutError(f"{what}: expected {expected}, found {found}")
