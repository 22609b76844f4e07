"""Registry of functions exposed as CLI commands."""

from collections.abc import Callable
from typing import TypeVar

Function = TypeVar("Function", bound=Callable)

COMMANDS: dict[str, Callable] = {}


def command(function: Function) -> Function:
    """Register a function taking ``(spark, ...)`` as a CLI command; its remaining parameters become options."""
    name = function.__name__.replace("_", "-")
    if COMMANDS.setdefault(name, function).__module__ != function.__module__:
        raise ValueError(f"two commands are named {name}")
    return function
