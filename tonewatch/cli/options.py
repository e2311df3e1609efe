"""How commands are declared, and the options that several of them share."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from tonewatch.schemas import COMMENTS, SUBMISSIONS

Action = Callable[[SparkSession, Namespace], None]


class UsageError(ValueError):
    """The given options do not go together."""


class Option:
    """One option of a command. ``settings`` are those of ``argparse``."""

    def __init__(self, name: str, meaning: str, **settings):
        has_default = settings.get("default") not in (None, [])
        self._name = name
        self._settings = {
            "help": meaning + " (default: %(default)s)" * has_default,
            **settings,
        }

    def add_to(self, parser: ArgumentParser) -> None:
        """Let a command's parser take this option."""
        parser.add_argument(self._name, **self._settings)


@dataclass(frozen=True)
class Command:
    """A job that can be started from the command line."""

    name: str
    summary: str
    options: Sequence[Option]
    run: Action


class CommandRegistry(list[Command]):
    """The commands of one module."""

    def taking(self, *options: Option) -> Callable[[Action], Action]:
        """Make a function a command, named after it and described by its docstring."""

        def add(run: Action) -> Action:
            self.append(
                Command(run.__name__.replace("_", "-"), run.__doc__, options, run)
            )
            return run

        return add


def key_value_option(name: str, meaning: str) -> Option:
    """An option that takes ``KEY=VALUE`` and can be repeated."""

    def pair(text: str) -> tuple[str, str]:
        key, equals, value = text.partition("=")
        if not equals:
            raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
        return key, value

    return Option(
        name, meaning, type=pair, action="append", default=[], metavar="KEY=VALUE"
    )


def instant(text: str) -> datetime:
    """An ISO 8601 time, in UTC unless it names its offset."""
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def read_secret(path: str | None) -> str | None:
    """A password or token from a local file, which keeps it out of the list of processes."""
    return Path(path).read_text().strip() if path else None


FEEDS = {feed.name: feed for feed in (COMMENTS, SUBMISSIONS)}

CONF_OPTION = key_value_option("--conf", "a Spark setting")
FEED_OPTION = Option("feed", "the kind of post", choices=FEEDS)
FETCHED_OPTION = Option(
    "--fetched", "the Parquet folder of fetched posts", required=True
)
