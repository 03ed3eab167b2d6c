"""Sets of tables that are published together.

<target>/builds/build-000000003-<id>/   the tables of one build
<target>/builds/begun/                  a record for each build that was started
<target>/builds/published/              the latest record points to the build visible to readers
"""

from dataclasses import asdict, dataclass

from daybook.storage.files import HadoopFolder, Journal
from daybook.storage.tables import Warehouse

# Intermediate tables of a build: typed inputs, daily payment totals and the compact history.
ACCOUNTS = "work/accounts"
PAYMENTS = "work/payments"
WRITE_OFFS = "work/write_offs"
DAILY_PAYMENTS = "work/daily_payments"
TIMELINE = "work/timeline"

# Risk model inputs derived from the history. Each is much smaller and shared by several models.
SEGMENTS = "work/segments"
SPELL_ENDS = "work/spell_ends"
OUTCOMES = "work/outcomes"


@dataclass(frozen=True)
class BuildRecord:
    number: int
    folder: str
    inputs: dict


class BuildStore:
    """Manages a target's builds. Each is isolated in its own folder, so readers of other builds are unaffected."""

    def __init__(self, target: Warehouse):
        self._root = target.inside("builds")
        self._folder = HadoopFolder(target.spark, self._root.path)
        self._begun = Journal(target.spark, f"{self._root.path}/begun")
        self._published = Journal(target.spark, f"{self._root.path}/published")

    def last_begun(self) -> BuildRecord | None:
        return _read_latest_record(self._begun)

    def published(self) -> BuildRecord | None:
        return _read_latest_record(self._published)

    def tables(self, record: BuildRecord) -> Warehouse:
        return self._root.inside(record.folder)

    def begin(self, inputs: dict) -> BuildRecord:
        """Record a new build before any of its data is written."""
        last_build = self.last_begun()
        build_number = last_build.number + 1 if last_build else 1
        record = BuildRecord(
            build_number, self._folder.new_name(f"build-{build_number:09d}"), inputs
        )
        self._begun.add(build_number, asdict(record))
        return record

    def publish(self, record: BuildRecord) -> None:
        if self.published() != record:
            self._published.add(record.number, asdict(record))

    def tidy(self) -> list[str]:
        """Delete builds started by this run that are older than the published build, complete or not.

        Returns the paths of older builds from previous runs, which are left to a retention job.
        """
        published_build = self.published()
        stale_folders = [
            name
            for name in self._folder.names("build-*")
            if published_build and name < published_build.folder
        ]
        return [
            f"{self._root.path}/{name}"
            for name in stale_folders
            if not self._folder.remove_own(name)
        ]


def _read_latest_record(journal: Journal) -> BuildRecord | None:
    latest = journal.latest()
    return BuildRecord(**latest) if latest else None
