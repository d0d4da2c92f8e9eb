"""Options that the submitted jobs share."""

from __future__ import annotations

import argparse
import os

from roadflow.config import resolve_path

#: Storage that paths without a scheme lie on, unless HDFS_BASE names another.
STORAGE_BASE = "hdfs://namenode:8020"


def parser(description: str) -> argparse.ArgumentParser:
    return argparse.ArgumentParser(description=description, formatter_class=argparse.ArgumentDefaultsHelpFormatter)


def stored(path: str) -> str | None:
    """A path option on the storage base; an empty one turns its output off."""
    return resolve_path(path, os.environ.get("HDFS_BASE", STORAGE_BASE))


def truth(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise argparse.ArgumentTypeError(f"true or false, not {text!r}")
    return text.lower() == "true"
