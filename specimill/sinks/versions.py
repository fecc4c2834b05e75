"""Metadata files that track a keyed table's versions and the consumers that still need them."""

import json
from dataclasses import dataclass
from urllib.parse import quote, unquote

from specimill.runtime import files


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modifies a table while a commit is being prepared."""


@dataclass(frozen=True)
class VersionLog:
    """Version log of the table at ``path``. Versions start at 1; version 0 means no commits yet."""

    path: str

    def newest(self) -> int:
        return max(map(int, self._names("versions")), default=0)

    def parts(self, version: int) -> list[dict]:
        return self._read("versions", f"{version:012}") if version else []

    def origin(self, version: int) -> dict:
        """Return a version's provenance metadata, or an empty dict if none was recorded."""
        has_origin = files.exists(self._file("origins", f"{version:012}"))
        return self._read("origins", f"{version:012}") if has_origin else {}

    def publish(self, parts: list[dict], origin: dict, base_version: int) -> None:
        """Commit the version after ``base_version``, failing if another writer committed first.

        If a crash occurs between the two writes, the next writer overwrites the origin file.
        """
        if (latest_version := self.newest()) != base_version:
            raise ConcurrentWriteError(
                f"{self.path} went from version {base_version} to {latest_version} meanwhile"
            )
        name = f"{base_version + 1:012}"
        self._write("origins", name, origin)
        self._write("versions", name, parts)

    def bookmarks(self) -> dict[str, list[int]]:
        """Return the versions bookmarked by each consumer of the table."""
        return {
            unquote(name): self._read("bookmarks", name)
            for name in self._names("bookmarks")
        }

    def bookmark(self, consumer: str, *versions: int) -> None:
        """Retain these versions and all later ones. Pass no versions to clear the bookmark."""
        self._write("bookmarks", quote(consumer, safe=""), versions)

    def needed(self) -> range:
        """Return the versions to retain, from the oldest bookmark (if any) through the latest."""
        bookmarked = [
            version
            for versions in self.bookmarks().values()
            for version in versions
            if version
        ]
        latest_version = self.newest()
        return range(min(bookmarked, default=latest_version), latest_version + 1)

    def _names(self, folder: str) -> list[str]:
        names = files.children(files.join(self.path, folder))
        return [name.removesuffix(".json") for name in names if name.endswith(".json")]

    def _file(self, folder: str, name: str) -> str:
        return files.join(self.path, folder, f"{name}.json")

    def _read(self, folder: str, name: str):
        return json.loads(files.read_bytes(self._file(folder, name)))

    def _write(self, folder: str, name: str, content) -> None:
        files.write_bytes(self._file(folder, name), json.dumps(content).encode())
