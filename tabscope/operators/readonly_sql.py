"""A guard for SQL that somebody else wrote, such as a language model.

A text is parsed, and its plan compared with lists of what may appear in it, before Spark
looks anything up or works anything out. It may read the one table it is given and its own
named subqueries, and call functions that only compute. What runs is the plan that was
checked, not the text.
"""

from __future__ import annotations

import re

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from .sqlops import is_single_read_query

#: Steps of a query that read and compute.
STEPS = {
    "Aggregate", "Distinct", "Except", "Filter", "Generate", "GlobalLimit", "Intersect", "Join", "LateralJoin", "LocalLimit", "LocalRelation",
    "Offset", "OneRowRelation", "PipeOperator", "Pivot", "Project", "Sample", "Sort", "SubqueryAlias", "Union", "Unpivot", "UnresolvedHaving",
    "UnresolvedHint", "UnresolvedInlineTable", "UnresolvedRelation", "UnresolvedSubqueryColumnAliases", "UnresolvedTVFAliases",
    "UnresolvedTableValuedFunction", "UnresolvedWith", "WithWindowDefinition",
}
#: Groups of Spark's built-in functions that are left out: they call Java methods or read files. The second set is harmless all the same.
CLOSED_GROUPS = {"misc_funcs", "xml_funcs"}
HARMLESS = {"assert_true", "bitmap_bit_position", "bitmap_bucket_number", "bitmap_count", "hll_sketch_estimate", "hll_union",
            "monotonically_increasing_id", "raise_error", "spark_partition_id", "typeof", "uuid"}
TABLE_FUNCTIONS = {"explode", "explode_outer", "inline", "inline_outer", "json_tuple", "posexplode", "posexplode_outer", "range", "stack",
                   "variant_explode", "variant_explode_outer"}
_PACKAGE = "org.apache.spark.sql.catalyst."


class NotReadOnly(ValueError):
    """The text is not a single query that only reads the given table."""


def _items(found) -> list:
    return [found.apply(i) for i in range(found.size())]


class _Guard:
    def __init__(self, spark: SparkSession):
        catalyst = spark._jvm.org.apache.spark.sql.catalyst
        self.functions, self.identifier = catalyst.analysis.FunctionRegistry.builtin(), catalyst.FunctionIdentifier

    def step(self, plan, tables: frozenset[str]) -> None:
        """Raise NotReadOnly unless `plan` and all below it only read `tables`."""
        kind = plan.getClass().getSimpleName()
        if kind not in STEPS:
            raise NotReadOnly(f"{kind} is not part of a query that only reads")
        if kind == "UnresolvedRelation":
            name = _items(plan.multipartIdentifier())
            if len(name) != 1 or name[0].lower() not in tables:
                raise NotReadOnly(f"unknown table {'.'.join(name)}")
        if kind == "UnresolvedTableValuedFunction":
            name = _items(plan.name())
            if len(name) != 1 or name[0].lower() not in TABLE_FUNCTIONS:
                raise NotReadOnly(f"table function {'.'.join(name)} is not allowed")
        if kind == "UnresolvedWith":
            for named in _items(plan.cteRelations()):
                own = named._1().lower()
                self.step(named._2(), tables | {own} if plan.allowRecursion() else tables)
                tables = tables | {own}
        if kind == "WithWindowDefinition":
            for window in _items(plan.windowDefinitions().values().toSeq()):
                self.expression(window, tables)
        for expression in _items(plan.expressions()):
            self.expression(expression, tables)
        for below in _items(plan.children()):
            self.step(below, tables)

    def expression(self, part, tables: frozenset[str]) -> None:
        package, _, kind = part.getClass().getName().removeprefix(_PACKAGE).rpartition(".")
        if package not in ("expressions", "expressions.aggregate") and not (
                package == "analysis" and kind.startswith(("Unresolved", "MultiAlias", "NamedParameter", "PosParameter"))):
            raise NotReadOnly(f"{kind} is not allowed")
        if kind in ("UnresolvedFunction", "UnresolvedGenerator"):
            name = _items(part.nameParts()) if kind == "UnresolvedFunction" else [part.name().funcName()]
            self.function(name)
        if kind in ("Exists", "ListQuery", "ScalarSubquery", "LateralSubquery"):
            self.step(part.plan(), tables)
        for below in _items(part.children()):
            self.expression(below, tables)

    def function(self, name: list[str]) -> None:
        known = self.functions.lookupFunction(self.identifier(name[0].lower())) if len(name) == 1 else None
        if known is None or known.isDefined() and known.get().getGroup() in CLOSED_GROUPS and name[0].lower() not in HARMLESS:
            raise NotReadOnly(f"function {'.'.join(name)} is not allowed")
        if known.isEmpty():
            raise LookupError(f"unknown function {name[0]}")


def read_only_query(spark: SparkSession, text: str, table: str) -> DataFrame:
    """The result of the query `text`, which may read the view `table` alone.

    Raises NotReadOnly, without running any of it, unless the text begins with SELECT or WITH
    and is one statement that only reads. Any other error is the query's own.
    """
    if not re.match(r"\s*(select|with)\b", text, re.IGNORECASE):
        raise NotReadOnly("a query begins with SELECT or WITH")
    session = spark._jsparkSession
    try:
        plan = session.sessionState().sqlParser().parsePlan(text)
    except ParseException:
        if not is_single_read_query(text):
            raise NotReadOnly("more than one statement") from None
        raise
    _Guard(spark).step(plan, frozenset([table.lower()]))
    return DataFrame(spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(session, plan), spark)
