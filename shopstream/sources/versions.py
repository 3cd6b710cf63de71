"""Tables for readers that change together, in one step, and take each batch once.

Every commit writes its rows to folders of its own, notes itself in a log and
then replaces one catalog view that shows all tables of the set at that
commit. Readers use plain views on top of it, so they find either everything
of a commit or nothing, and nobody waits. No file is changed or removed, and
what a failed attempt left behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_SCHEMA = "version bigint, batch string, commit string, restated array<string>, replaced array<string>"


@dataclass
class TableSet:
    """A set of tables stored under ``path`` and shown as the views ``NAME_TABLE``.

    ``schemas`` declares what readers see of each table. ``keys`` names the
    key of tables whose rows may be replaced. One writer at a time.
    """

    spark: SparkSession
    path: str
    name: str
    schemas: Mapping[str, StructType]
    keys: Mapping[str, str]

    def view(self, table: str) -> str:
        return f"{self.name}_{table}"

    def log(self) -> list:
        """All commits, oldest first."""
        empty = self.spark.createDataFrame([], LOG_SCHEMA)
        empty.write.mode("ignore").parquet(f"{self.path}/log")
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log").orderBy("version").collect()

    def _folder(self, table: str, commits: list[str]) -> str:
        """SQL for the stored rows of some commits; one alone is read without listing the others."""
        if len(commits) == 1:
            return f"(SELECT *, '{commits[0]}' AS commit FROM parquet.`{self.path}/{table}/commit={commits[0]}`)"
        first, last = (int(c.split("_")[0][1:]) for c in (commits[0], commits[-1]))
        noted = f"SELECT commit FROM parquet.`{self.path}/log` WHERE version BETWEEN {first} AND {last}"
        return f"(SELECT * FROM parquet.`{self.path}/{table}` WHERE commit IN ({noted}))"

    def _query(self, table: str, log: list, columns: str) -> str:
        since = max((i for i, r in enumerate(log) if table in r["restated"]), default=0)
        rows = self._folder(table, [r["commit"] for r in log[since:]])
        replacing = [r["commit"] for r in log[since:] if table in r["replaced"]]
        if not replacing:
            return f"SELECT {columns} FROM {rows}"
        key = self.keys[table]
        gone = f"(SELECT {key} AS gone_key, old_commit FROM {self._folder(f'{table}_replaced', replacing)})"
        return f"SELECT {columns} FROM {rows} LEFT ANTI JOIN {gone} ON {key} = gone_key AND commit = old_commit"

    def stored(self, table: str) -> DataFrame:
        """The current rows of a table with all stored columns, and ``commit``, the one that brought them."""
        return self.spark.sql(self._query(table, self.log(), "*"))

    def show(self) -> None:
        """Point all views at the last commit: the view that holds every table changes in one statement."""
        log, parts = self.log(), []
        fields = [(t, f) for t, schema in self.schemas.items() for f in schema]
        for table in self.schemas:
            columns = [
                f"`{f.name}` AS `{t}__{f.name}`" if t == table else f"CAST(NULL AS {f.dataType.simpleString()}) AS `{t}__{f.name}`"
                for t, f in fields
            ]
            parts.append(self._query(table, log, f"'{table}' AS table_name, {', '.join(columns)}"))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {' UNION ALL '.join(parts)}")
        for table, schema in self.schemas.items():
            if not self.spark.catalog.tableExists(self.view(table)):
                columns = ", ".join(f"`{table}__{f.name}` AS `{f.name}`" for f in schema)
                self.spark.sql(f"CREATE VIEW {self.view(table)} AS SELECT {columns} FROM {self.name} WHERE table_name = '{table}'")

    def commit(
        self,
        batch: str,
        added: Mapping[str, DataFrame] = {},
        restated: Mapping[str, DataFrame | Callable[[Mapping[str, DataFrame]], DataFrame]] = {},
        replaced: Mapping[str, DataFrame] = {},
    ) -> bool:
        """Add rows to some tables, restate others whole, and show the result; false if ``batch`` is already in.

        ``replaced`` names rows that make way, by key and by ``old_commit``,
        the commit that brought them. The first commit has to fill all tables.
        A restated table may be a function of the added rows as written, which
        spares computing them again.
        """
        log = self.log()
        if any(r["batch"] == batch for r in log):
            self.show()
            return False
        version = log[-1]["version"] + 1 if log else 1
        if version == 1 and set(self.schemas) - {*added, *restated}:
            raise ValueError("the first batch has to fill all tables")
        commit = f"c{version}_{uuid.uuid4().hex}"
        written = {}
        for table, rows in {**added, **restated}.items():
            folder = f"{self.path}/{table}/commit={commit}"
            rows = rows(written) if callable(rows) else rows
            rows.write.parquet(folder)
            written[table] = self.spark.read.schema(rows.schema).parquet(folder)
        for table, rows in replaced.items():
            rows.select(self.keys[table], "old_commit").write.parquet(f"{self.path}/{table}_replaced/commit={commit}")
        row = (version, batch, commit, sorted(restated), sorted(replaced))
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        self.show()
        return True
