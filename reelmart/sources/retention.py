"""Table compaction and release expiration to limit storage growth."""

import json
from functools import partial

from reelmart.operators.parallel import run_concurrently
from reelmart.sources.releases import MANIFEST_DIR, OLDEST_MARKER, Draft, Release


def compact_all(draft: Draft) -> Release:
    """Compact every table to one directory per partition and publish the result."""
    run_concurrently(
        draft.spark, *(partial(draft.compact, name) for name in draft.names)
    )
    return draft.publish()


def expire_releases(release: Release, keep: int) -> list[str]:
    """Expire all but the latest `keep` releases and clean up data that is no longer referenced.

    Only directories written by the given draft are deleted. The library never deletes data from
    earlier runs; those paths are returned for the storage owner to remove. Releases are expired
    atomically before any deletion, so an interruption leaves the retained releases intact.
    """
    if keep < 1:
        raise ValueError("at least the newest release must be kept")
    folder = release.folder
    oldest_retained = release.oldest_retained()
    if release.number - keep + 1 > oldest_retained:
        oldest_retained = release.number - keep + 1
        folder.publish_text(f"{MANIFEST_DIR}/{oldest_retained:010d}{OLDEST_MARKER}", "")

    expired_dirs, retained_dirs = set(), set()
    for name in folder.matches(f"{MANIFEST_DIR}/*.json"):
        manifest = json.loads(folder.read_text(f"{MANIFEST_DIR}/{name}"))
        for table in manifest["tables"].values():
            (
                expired_dirs if manifest["number"] < oldest_retained else retained_dirs
            ).update(table["folders"])
    active_roots = set(map(_write_root, retained_dirs))
    unreferenced_dirs = {
        d if _write_root(d) in active_roots else _write_root(d)
        for d in expired_dirs - retained_dirs
    }
    unowned_dirs = [
        name for name in sorted(unreferenced_dirs) if not folder.remove_if_own(name)
    ]
    return [folder.locate(name) for name in unowned_dirs if folder.matches(name)]


def _write_root(folder: str) -> str:
    """Return the `<table>/<write id>` prefix of a partition directory."""
    return "/".join(folder.split("/")[:2])
