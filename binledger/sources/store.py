"""Stored tables that change in steps, each of which counts wholly or not at all.

A store is a folder of its own beside the tables it starts from, which are never changed. A step writes its rows to new
folders and then adds its lines to the store's log, in one file: only with that file the step counts. A step that stopped
before it has changed nothing, and is simply run again; one that is in the log is never run twice. New rows are stored beside
the old ones, so adding a few ledger rows does not copy the ledger. One job at a time may write to a store.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from binledger.sources.tables import STORED_TABLES, Inventory, inventory_of, read_table, table_schema

_LINE = "line long, step string, kind string, name string, value string"


class Store:
    """The tables of ``base`` with all steps logged in ``folder``; ``run_time`` stays that of the first run."""

    def __init__(self, spark: SparkSession, folder: str, base: str | None = None, run_time: str | None = None):
        self.spark, self.folder = spark, folder.rstrip("/")
        try:
            self.log: list[Row] = spark.read.schema(_LINE).parquet(f"{self.folder}/log").orderBy("line").collect()  # some lines a step
        except AnalysisException:  # no log yet
            if base is None:
                raise ValueError(f"{folder} is not a store, and no tables to start from are given") from None
            self.log = []
            self._add("", [("base", "", base), ("time", "", run_time)])
        start = {r["kind"]: r["value"] for r in self.log if r["step"] == ""}
        self.base, self.run_time = start["base"], start["time"]

    def _add(self, step: str, entries: list[tuple[str, str, str | None]]) -> None:
        rows = [Row(line=len(self.log) + i, step=step, kind=k, name=n, value=v) for i, (k, n, v) in enumerate(entries)]
        self.spark.createDataFrame(rows, _LINE).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
        self.log += rows

    def finished(self, step: str) -> bool:
        return any(r["step"] == step for r in self.log)

    def commit(
        self,
        step: str,
        replaced: dict[str, DataFrame] | None = None,
        appended: dict[str, DataFrame] | None = None,
        results: dict[str, DataFrame] | None = None,
    ) -> None:
        """Write new versions of tables, rows added to tables, and tables of results; then log the step."""
        if self.finished(step):
            raise ValueError(f"step {step} is already stored")
        attempt, entries = f"{self.folder}/{step}-{uuid.uuid4().hex}", [("step", "", None)]
        for kind, tables in (("replace", replaced), ("append", appended), ("result", results)):
            for name, df in (tables or {}).items():
                path = f"{attempt}/{kind}/{name}.parquet"
                df.write.parquet(path)
                entries.append((kind, name, path))
        self._add(step, entries)

    def table(self, name: str) -> DataFrame:
        """A stored table after all logged steps."""
        base, paths = True, []
        for r in self.log:
            if r["name"] == name and r["kind"] == "replace":
                base, paths = False, [r["value"]]
            elif r["name"] == name and r["kind"] == "append":
                paths.append(r["value"])
        parts = [read_table(self.spark, self.base, name)] if base else []
        if paths:
            parts.append(self.spark.read.schema(table_schema(name)).parquet(*paths))
        return reduce(DataFrame.unionByName, parts)

    def inventory(self) -> Inventory:
        """All stored tables after all logged steps, each read on first use."""
        return inventory_of({name: (lambda name=name: self.table(name)) for name in STORED_TABLES})

    def added(self, step: str, name: str) -> DataFrame:
        """The rows that a step added to a table."""
        return self.spark.read.schema(table_schema(name)).parquet(self._path(step, "append", name))

    def result(self, step: str, name: str) -> DataFrame:
        """A table of results that a step wrote."""
        return self.spark.read.parquet(self._path(step, "result", name))

    def _path(self, step: str, kind: str, name: str) -> str:
        return next(r["value"] for r in self.log if (r["step"], r["kind"], r["name"]) == (step, kind, name))
