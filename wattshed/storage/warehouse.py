"""Tables and views, grouped by layer under one root folder."""

from __future__ import annotations

import re
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wattshed.storage import catalog
from wattshed.storage.files import VersionedDocument, FileStore
from wattshed.storage.layout import Layout
from wattshed.storage.scratch import scratch_path
from wattshed.storage.table import MissingTableError, Table

_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_PLACEHOLDER_OR_BRACE = re.compile(r"\{(?P<layer>[A-Za-z]\w*)\.(?P<name>\w+)\}|[{}]")


def validate_name(name: str) -> str:
    """Reject names that could allow path traversal or that Spark would treat as hidden."""
    if not _NAME.fullmatch(name):
        raise ValueError(
            f"{name!r} must start with a letter and hold only letters, digits and '_'."
        )
    return name


class View(NamedTuple):
    """A view definition: a query and the source table (layer, name) for each of its ``{placeholders}``."""

    query: str
    sources: dict[str, tuple[str, str]]


class Warehouse:
    """A per-run handle to the tables at ``<root>/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileStore(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch folder, for jobs run without one."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def table(self, layer: str, name: str, layout: Layout | None = None) -> Table:
        """Return a handle to a table, which need not exist yet. ``layout`` defaults to its current layout."""
        layer = validate_name(layer)
        name = validate_name(name)
        return Table(
            self.spark,
            self.files,
            self.root,
            layer,
            name,
            layout,
            partial(catalog.follow_change, self),
        )

    def find(self, qualified_name: str) -> Table:
        """Resolve a qualified 'layer.name' to a table."""
        layer, _, name = qualified_name.partition(".")
        return self.table(layer, name)

    def tables(self) -> list[Table]:
        """Return all existing tables, discovered by listing the layer folders."""
        return [
            table
            for table in (self.table(*entry) for entry in self.entries())
            if table.exists()
        ]

    def entries(self) -> list[tuple[str, str]]:
        """List the layer and name of every table or view folder, including dropped ones."""
        return [
            (layer, name)
            for layer in filter(_NAME.fullmatch, self.files.names(self.root))
            for name in filter(
                _NAME.fullmatch, self.files.names(f"{self.root}/{layer}")
            )
        ]

    def define_view(self, layer: str, name: str, query: str, **sources: Table) -> None:
        """Save a view definition; the ``{placeholders}`` in ``query`` refer to ``sources``."""
        view = View(
            query,
            {alias: (table.layer, table.name) for alias, table in sources.items()},
        )
        if self._stored_view(layer, name) != view:
            self._view_definition(layer, name).save(view._asdict())

    def create_view(self, layer: str, name: str, query: str, **sources: Table) -> None:
        """Call :meth:`define_view` and register the view's current snapshot as a temp view for ``spark.sql``."""
        self.define_view(layer, name, query, **sources)
        self.view(layer, name).createOrReplaceTempView(name)

    def view(self, layer: str, name: str) -> DataFrame:
        """Read a saved view against the current data in its source tables."""
        view = self._stored_view(layer, name)
        if view is None:
            raise MissingTableError(f"There is no view {layer}.{name}.")
        return self.spark.sql(
            view.query,
            **{
                alias: self.table(*entry).read()
                for alias, entry in view.sources.items()
            },
        )

    def views(self) -> dict[tuple[str, str], View]:
        """Return all saved views, keyed by layer and name."""
        return {
            entry: view
            for entry in self.entries()
            if (view := self._stored_view(*entry))
        }

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query that references warehouse tables and views as ``{layer.name}``."""
        tables: dict[str, DataFrame] = {}

        def resolve_or_escape(match: re.Match) -> str:
            if match["layer"] is None:
                return match[0] * 2
            alias = f"table_{len(tables)}"
            tables[alias] = self.read(match["layer"], match["name"])
            return f"{{{alias}}}"

        template = _PLACEHOLDER_OR_BRACE.sub(resolve_or_escape, query)
        return self.spark.sql(template, **tables) if tables else self.spark.sql(query)

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table (including its partition column) or a view."""
        if self._stored_view(layer, name):
            return self.view(layer, name)
        return self.table(layer, name).read(with_period=True)

    def document(self, name: str) -> VersionedDocument:
        """Return a warehouse-level JSON document, such as the source catalog."""
        return VersionedDocument(
            self.files, f"{self.root}/_documents/{validate_name(name)}"
        )

    def streams(self) -> list[str]:
        """List the names of the streams that have run in this warehouse."""
        return self.files.names(f"{self.root}/_streams")

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return f"{self.root}/_streams/{validate_name(name)}"

    def _stored_view(self, layer: str, name: str) -> View | None:
        data = self._view_definition(layer, name).load()
        return data and View(
            data["query"],
            {alias: tuple(entry) for alias, entry in data["sources"].items()},
        )

    def _view_definition(self, layer: str, name: str) -> VersionedDocument:
        folder = f"{self.root}/{validate_name(layer)}/{validate_name(name)}"
        return VersionedDocument(self.files, f"{folder}/_view")
