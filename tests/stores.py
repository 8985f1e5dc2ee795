"""A key-value store in files, standing in for an external one in tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from pathlib import Path


class FolderStore:
    """Keeps the items of each run date in one JSON file under ``folder``.

    ``failures`` calls of ``put`` write half of their items and then fail, as a
    store does that loses its connection. ``leftovers`` calls take one item
    less than they get.
    """

    def __init__(self, folder: str, member: str, failures: int = 0, leftovers: int = 0):
        self.folder, self.member = Path(folder), member
        self.faults = ["fail"] * failures + ["leave"] * leftovers

    def _next_fault(self):
        """The faults are shared by all tasks, which may run in different processes."""
        for number, fault in enumerate(self.faults):
            try:
                os.close(os.open(self.folder / f"fault-{number}", os.O_CREAT | os.O_EXCL))
                return fault
            except FileExistsError:
                continue
        return None

    def _read(self, run_date: dt.date) -> dict:
        path = self.folder / f"{run_date}.json"
        return json.loads(path.read_text()) if path.exists() else {}

    def _write(self, run_date: dt.date, items: dict) -> None:
        draft = self.folder / f"draft-{uuid.uuid4().hex}"
        draft.write_text(json.dumps(items))
        draft.replace(self.folder / f"{run_date}.json")

    def _add(self, items: list[dict]) -> None:
        for run_date in {item["run_date"] for item in items}:
            new = {str(i[self.member]): {k: str(v) for k, v in i.items()} for i in items if i["run_date"] == run_date}
            self._write(run_date, self._read(run_date) | new)

    def put(self, items):
        self.folder.mkdir(parents=True, exist_ok=True)
        fault = self._next_fault()
        if fault == "fail":
            self._add(items[: len(items) // 2])
            raise ConnectionError("the store went away")
        taken = items[:-1] if fault == "leave" else items
        self._add(taken)
        return items[len(taken) :]

    def members(self, run_date):
        return [int(m) for m in self._read(run_date)]

    def delete(self, run_date, members):
        self._write(run_date, {m: item for m, item in self._read(run_date).items() if int(m) not in members})

    def items(self) -> set[tuple]:
        """All items as sorted (name, text) pairs."""
        files = self.folder.glob("*-*-*.json")
        return {tuple(sorted(item.items())) for path in files for item in json.loads(path.read_text()).values()}
