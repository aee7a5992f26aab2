"""Sequential version numbers for jobs that may publish concurrently, on storage without locks.

A job writes a claim marker for a version and then lists the markers. Two jobs can't both see only their own claim, so
the one that does acquires the version. On conflict, all jobs remove their claims and retry after a random backoff.
"""

from __future__ import annotations

import random
import time

from pickwise.sources.folders import Folder

# A claim that blocks a version for this long is considered stale. The version is left for the stopped job to reclaim.
PATIENCE_SECONDS = 60.0


def claim_version(folder: Folder, owner: str, above: int) -> int:
    """Allocate the next version after ``above`` and all those allocated in ``folder``. Idempotent per ``owner``."""
    version, started_at = above + 1, time.monotonic()
    while True:
        markers = _list_version_markers(folder)
        allocated = {
            claimant: marker_version
            for marker_version, claimant, state in markers
            if state == "taken"
        }
        if owner in allocated:
            return allocated[owner]
        is_stale = time.monotonic() - started_at > PATIENCE_SECONDS
        next_free = max(
            version + is_stale, above + 1, max(allocated.values(), default=0) + 1
        )
        if (
            candidate := next(
                (
                    marker_version
                    for marker_version, claimant, _ in markers
                    if claimant == owner
                ),
                next_free,
            )
        ) != version:
            version, started_at = candidate, time.monotonic()

        folder.write(f"{version}.{owner}.claim", b"")
        if all(
            claimant == owner
            for marker_version, claimant, _ in _list_version_markers(folder)
            if marker_version == version
        ):
            folder.write(f"{version}.{owner}.taken", b"")
            return version
        folder.remove(f"{version}.{owner}.claim")
        time.sleep(random.uniform(0.01, 0.2))


def _list_version_markers(folder: Folder) -> list[tuple[int, str, str]]:
    name_parts = (
        entry.base_name.split(".")
        for entry in folder.entries()
        if entry.base_name[0].isdigit()
    )
    return [(int(version), owner, state) for version, owner, state in name_parts]
