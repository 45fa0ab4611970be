"""Persist the settings and progress of a batch run so that another application can resume it.

Entries are small, immutable files that are written atomically::

    journal/batch=<id>/<run>/settings.json
    journal/batch=<id>/<run>/tries/<task>.<number>.{begun,ended}.json
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any, NamedTuple
from urllib.parse import quote

from laurelink.sources.files import Folder, unique_folder_name

SUCCESS = "success"
FAILED = "failed"
UNFINISHED = "unfinished"

# Tasks that call external systems can fail transiently. Retrying a quality gate or a transform would not help.
DEFAULT_MAX_ATTEMPTS = {"read_catalogue": 3, "read_awards": 3, "load": 3, "kpis": 2}
FIRST_WAIT_SECONDS, LONGEST_WAIT_SECONDS = 60, 600


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per task each time a run is started or resumed. Unlisted tasks get one attempt."""

    tries: Mapping[str, int] = field(default_factory=DEFAULT_MAX_ATTEMPTS.copy)
    first_wait: float = FIRST_WAIT_SECONDS
    longest_wait: float = LONGEST_WAIT_SECONDS

    def waits(self, task: str) -> list[float]:
        """Return the delay in seconds before each attempt: zero for the first, then capped exponential backoff."""
        retries = self.tries.get(task, 1) - 1
        return [
            0,
            *[
                min(self.first_wait * 2**retry, self.longest_wait)
                for retry in range(retries)
            ],
        ]


NO_RETRIES = RetryPolicy({})


class TaskAttempt(NamedTuple):
    """A single task attempt. It is unfinished while running, and stays so permanently if its application crashes.

    ``version`` is the commit in which the task published its output, if any.
    """

    task: str
    number: int
    state: str
    started_at: datetime
    finished_at: datetime | None = None
    row_count: int | None = None
    version: int | None = None
    error: str | None = None


ATTEMPT_SCHEMA = (
    "task string, number int, state string, started_at timestamp, finished_at timestamp, "
    "row_count bigint, version bigint, error string"
)


class Journal:
    """The persisted settings and task attempts of one run."""

    def __init__(self, folder: Folder):
        self.name = folder.path.rpartition("/")[2]
        self.settings: dict[str, Any] = folder.read_json("settings.json")
        self._entries = folder / "tries"
        # An attempt's "ended" entry sorts after its "begun" entry and therefore overrides it.
        attempts = (
            _parse_attempt(self._entries.read_json(name))
            for name in self._entries.names()
        )
        self._tries = {attempt[:2]: attempt for attempt in attempts}

    @classmethod
    def start(
        cls, output_dir: Folder, batch_id: str, settings: Mapping[str, Any]
    ) -> "Journal":
        """Create the journal for a new run, preserving those of the batch's earlier runs."""
        folder = _batch_journal_dir(output_dir, batch_id) / unique_folder_name()
        folder.write_json("settings.json", settings)
        return cls(folder)

    @classmethod
    def latest(cls, output_dir: Folder, batch_id: str) -> "Journal":
        """Load the journal of the batch's most recent run."""
        batch_dir = _batch_journal_dir(output_dir, batch_id)
        for name in reversed(batch_dir.names()):
            if "settings.json" in (batch_dir / name).names():
                return cls(batch_dir / name)
        raise FileNotFoundError(
            f"{output_dir.path} holds no run of the batch {batch_id!r}"
        )

    def tries(self, task: str | None = None) -> list[TaskAttempt]:
        """Return the attempts of one task, or of all tasks, sorted by task and attempt number."""
        return [
            attempt
            for _, attempt in sorted(self._tries.copy().items())
            if task in (None, attempt.task)
        ]

    def success(self, task: str) -> TaskAttempt | None:
        return next(
            (attempt for attempt in self.tries(task) if attempt.state == SUCCESS), None
        )

    def begin(self, task: str) -> TaskAttempt:
        """Record the start of a task's next attempt. Fails if another application has already started that attempt."""
        return self._note(
            TaskAttempt(task, len(self.tries(task)) + 1, UNFINISHED, datetime.now(UTC)),
            "begun",
        )

    def end(
        self, attempt: TaskAttempt, state: str, **result_fields: Any
    ) -> TaskAttempt:
        return self._note(
            attempt._replace(
                state=state, finished_at=datetime.now(UTC), **result_fields
            ),
            "ended",
        )

    def _note(self, attempt: TaskAttempt, event: str) -> TaskAttempt:
        self._entries.write_json(
            f"{attempt.task}.{attempt.number}.{event}.json", attempt._asdict()
        )
        self._tries[attempt[:2]] = attempt
        return attempt


def _batch_journal_dir(output_dir: Folder, batch_id: str) -> Folder:
    return output_dir / "journal" / f"batch={quote(batch_id, safe='')}"


def _parse_attempt(entry: dict[str, Any]) -> TaskAttempt:
    timestamps = {
        name: datetime.fromisoformat(entry[name])
        for name in ("started_at", "finished_at")
        if entry[name]
    }
    return TaskAttempt(**entry | timestamps)
